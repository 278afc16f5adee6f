"""Medallion warehouse loading on Apache Spark: bronze ingestion, silver history and gold star schemas."""

from tierhouse.operators.versions import ScdColumns
from tierhouse.session import build_session
from tierhouse.sources.audit import LoadFailed, LoadRun
from tierhouse.sources.warehouse import Warehouse

__all__ = ["LoadFailed", "LoadRun", "ScdColumns", "Warehouse", "build_session"]
