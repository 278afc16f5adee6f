"""Spark session configuration and helpers for small datasets and concurrent jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DEFAULT_SPARK_CONF = {
    # Row hashes are computed from string values, and timezone-aware timestamps are formatted in the session time zone.
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording a Python call site for every column expression dominates planning time for short loads.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Each load generates dozens of classes, which the next load of the same table reuses.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

MAX_METADATA_ROWS = 100_000


def build_session(
    name: str = "tierhouse",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended settings. Leave ``master`` unset under spark-submit."""
    builder = SparkSession.builder.appName(name).config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame with known size statistics from Python rows, without starting Python workers."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def collect_metadata(rows: DataFrame, description: str) -> list[Row]:
    """Collect metadata such as load dates or column names to the driver, raising if it exceeds ``MAX_METADATA_ROWS``."""
    collected_rows = rows.limit(MAX_METADATA_ROWS + 1).collect()
    if len(collected_rows) > MAX_METADATA_ROWS:
        raise ValueError(f"more than {MAX_METADATA_ROWS} {description}; split the job")
    return collected_rows


def run_concurrently(
    spark: SparkSession, tasks: Sequence[Callable[[], Any]], at_once: int = 4
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order.

    All tasks finish before the first error is raised.
    """
    if len(tasks) <= 1:
        return [task() for task in tasks]
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
    return [future.result() for future in futures]
