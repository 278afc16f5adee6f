"""Table lineage reports, limited to the dependencies recorded in the audit log."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tierhouse.operators.graphs import compute_dependency_levels, find_reachable_nodes
from tierhouse.reports.runs import get_latest_run_value


def get_lineage_edges(log: DataFrame) -> DataFrame:
    """Return a source-to-target edge for every run that records both, regardless of run status."""
    runs_with_lineage = log.filter(
        "source_object IS NOT NULL AND target_object IS NOT NULL"
    )
    return runs_with_lineage.selectExpr(
        "workspace_id", "source_object AS source", "target_object AS target"
    )


def stale_downstream(log: DataFrame) -> DataFrame:
    """Find direct and transitive dependents of tables whose latest load failed, with the minimum hop count."""
    failed_tables = (
        get_latest_run_value(log, "status")
        .filter("status = 'Failure'")
        .withColumnRenamed("target_object", "origin")
    )
    downstream_tables = find_reachable_nodes(
        get_lineage_edges(log), failed_tables, ["workspace_id"]
    )
    return downstream_tables.withColumnsRenamed(
        {"origin": "failed_object", "node": "downstream_object"}
    )


def load_order(log: DataFrame) -> DataFrame:
    """Return each table's topological rebuild level. Tables in or downstream of a cycle are ``blocked``."""
    levels = compute_dependency_levels(get_lineage_edges(log), ["workspace_id"])
    return levels.selectExpr(
        "workspace_id", "node AS object_name", "level", "level IS NULL AS blocked"
    )
