"""Pre-load and post-load data quality jobs: key checks, change detection, data loss audits and profiling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tierhouse.operators import changes
from tierhouse.operators.history import scd2_accumulate
from tierhouse.operators.unions import union_all
from tierhouse.operators.versions import to_scd_versions
from tierhouse.rental.feeds import NATURAL_KEYS, PERIOD_KEY, UNIT_KEY
from tierhouse.rental.star import build_unit_dimension
from tierhouse.reports import quality, sketches
from tierhouse.sources.inputs import read_input

MERGE_KEYS = {
    "availability_history": UNIT_KEY,
    "availability_periods": UNIT_KEY,
    "bronze_leases": "lease_id",
}


def classify_incoming_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each period key as new, changed, unchanged or missing in the latest snapshot."""
    return changes.classify_keys(
        read_input(spark, data_dir, "availability_periods"), PERIOD_KEY
    )


def attribute_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each lease's column-level changes, with old and new values."""
    return changes.get_attribute_changes(
        read_input(spark, data_dir, "bronze_leases").drop("batch_no"), "lease_id"
    )


def late_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each lease delivery that a strict date watermark accepts and drops."""
    report = quality.report_late_rows(
        read_input(spark, data_dir, "bronze_leases"), "lease_id", "batch_no"
    )
    return report.withColumnRenamed("keys", "leases")


def row_hash_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lease changes that go undetected when the row hash skips nulls."""
    return quality.find_hash_collisions(
        read_input(spark, data_dir, "bronze_leases"), "lease_id", "load_date, batch_no"
    )


def fact_append_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the price facts that would be dropped by matching on the row hash alone."""
    return quality.report_append_losses(
        read_input(spark, data_dir, "availability_history"), PERIOD_KEY
    )


def key_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each rental feed's natural key per snapshot."""
    return quality.report_key_quality(
        {
            name: (read_input(spark, data_dir, name), keys)
            for name, keys in NATURAL_KEYS.items()
        }
    )


def history_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare validity gaps and overlaps in the unit history under each SCD2 rule, before facts depend on it."""
    units = read_input(spark, data_dir, "rental_units")
    versions = to_scd_versions(units, "unit_id", "load_date")
    histories = {
        "silver, closed next day": scd2_accumulate(None, versions, "unit_id"),
        "silver, closed at successor": scd2_accumulate(
            None, versions, "unit_id", "successor"
        ),
        "gold": build_unit_dimension(units),
    }
    reports = {
        rule: quality.check_history_integrity(history, "unit_id")
        for rule, history in histories.items()
    }
    return union_all(
        [
            report.select(lit(rule).alias("rule"), "*")
            for rule, report in reports.items()
        ]
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls and distinct values in each lease column to help choose a key."""
    return sketches.profile_columns(read_input(spark, data_dir, "bronze_leases"))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find skewed merge keys that account for at least 1% of their table's rows."""
    return sketches.hot_keys(
        {
            name: (read_input(spark, data_dir, name), key)
            for name, key in MERGE_KEYS.items()
        }
    )


def approx_fact_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the growth per snapshot of an append-only price fact table."""
    return sketches.estimate_fact_growth(
        read_input(spark, data_dir, "availability_history")
    )
