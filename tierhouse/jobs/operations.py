"""Jobs that report on warehouse operations: loads, lineage, table sizes and files."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tierhouse.plans.upkeep import write_maintenance_report
from tierhouse.rental.feeds import NATURAL_KEYS
from tierhouse.reports import files, lineage, runs, sizing
from tierhouse.sources.inputs import list_input_names, read_control_sheet, read_input
from tierhouse.sources.warehouse import Warehouse

# Export timestamp of the audit log and the file listings.
AS_OF = datetime(2025, 7, 1)
MONITORED_TABLES = (*NATURAL_KEYS, "bronze_leases", "absent_table")


def load_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize load statuses and row counts per workspace and load type."""
    return runs.status_summary(read_input(spark, data_dir, "load_log"))


def load_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Find active targets that have not been loaded for a week or have never been loaded."""
    control = read_control_sheet(spark, data_dir, "bronze", "silver", "gold")
    return runs.check_freshness(control, read_input(spark, data_dir, "load_log"), as_of)


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each table's consecutive load failures and time to recovery."""
    return runs.failure_streaks(read_input(spark, data_dir, "load_log"))


def load_duration_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit load duration against row count for each load type."""
    return runs.duration_fit(read_input(spark, data_dir, "load_log"))


def row_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each rebuilt table's row count with the count reported by its last load."""
    row_counts = sizing.get_manifest_row_counts(
        read_input(spark, data_dir, "lake_files")
    )
    return runs.reconcile_row_counts(
        read_input(spark, data_dir, "load_log"), row_counts
    )


def stale_downstream_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every table downstream of a table whose last load failed."""
    return lineage.stale_downstream(read_input(spark, data_dir, "load_log"))


def load_order_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each table's topological level in the load order, flagging tables blocked by a cycle."""
    return lineage.load_order(read_input(spark, data_dir, "load_log"))


def table_counts_and_watermarks(
    spark: SparkSession, data_dir: str, names: tuple[str, ...] = MONITORED_TABLES
) -> DataFrame:
    """Report the row count and watermark of each monitored table, tolerating missing tables."""
    input_names = list_input_names(spark, data_dir)
    tables = {
        name: read_input(spark, data_dir, name) if name in input_names else None
        for name in names
    }
    return sizing.get_table_row_counts(spark, tables)


def change_log_estimate(
    spark: SparkSession,
    data_dir: str,
    assumptions: sizing.ChangeAssumptions = sizing.ChangeAssumptions(),
) -> DataFrame:
    """Estimate each table's daily changed rows and change-log growth from its size."""
    return sizing.estimate_change_volume(
        sizing.get_manifest_row_counts(read_input(spark, data_dir, "lake_files")),
        assumptions,
    )


def change_log_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the change-log estimates per workspace."""
    return sizing.sum_change_volume(
        change_log_estimate(spark, data_dir), ["workspace_id"]
    )


def largest_change_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top 20 tables by estimated change-log growth."""
    return sizing.largest_change_volume(
        change_log_estimate(spark, data_dir), files.TABLE_KEY
    ).drop("daily_change_rows")


def observed_change_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the actual daily change rate of the price feed."""
    return sizing.observed_change_rate(
        read_input(spark, data_dir, "availability_history")
    )


def weekly_upkeep_report(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Report each lake table's file health and cleanup candidates, and write the totals."""
    report = files.upkeep_report(read_input(spark, data_dir, "lake_files"), as_of)
    return write_maintenance_report(Warehouse.scratch(spark), report)


def unreferenced_files(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    retention_hours: float = files.RETENTION_HOURS,
) -> DataFrame:
    """List files that are not referenced by any table and are past the retention period."""
    return files.find_unreferenced_files(
        read_input(spark, data_dir, "lake_files"), as_of, retention_hours
    )
