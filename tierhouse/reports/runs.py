"""Reports over the audit log. A run may be logged more than once; duplicates are counted once."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    regr_intercept,
    regr_r2,
    regr_slope,
    struct,
    when,
)

from tierhouse.functions.dates import (
    truncate_to_hour,
    seconds_between,
    timestamp_ntz_literal,
)
from tierhouse.operators.control import target_object
from tierhouse.operators.joins import lookup_join

TARGET_KEY = ["workspace_id", "target_object"]
# These loads overwrite their target, so their insert count equals its row count.
FULL_REFRESH_LOADS = ("stage_current", "snapshot_dimension", "copy_table")


def deduplicate_runs(log: DataFrame, *columns: str) -> DataFrame:
    """Return one row per run, selecting only ``run_id`` and the given columns."""
    return log.select("run_id", *columns).distinct()


def get_latest_run_value(log: DataFrame, column_name: str) -> DataFrame:
    """Return a column's value from each target's latest run, ordered by end time and then run ID."""
    latest_value = F.max(struct("end_time", "run_id", column_name))[column_name]
    return (
        log.filter("target_object IS NOT NULL")
        .groupBy(*TARGET_KEY)
        .agg(latest_value.alias(column_name))
    )


def get_reported_watermarks(log: DataFrame, process_name: str) -> DataFrame:
    """Return the ``load_time`` last reported for each target by a successful run of the given process."""
    successful_df = log.filter("status = 'Success' AND load_time IS NOT NULL").filter(
        col("process_name") == process_name
    )
    return get_latest_run_value(successful_df, "load_time")


def status_summary(
    log: DataFrame, by: Sequence[str] = ("workspace_id", "process_name")
) -> DataFrame:
    """Summarize run counts by status, the success rate, and the rows inserted and closed by successful runs."""
    return (
        deduplicate_runs(log, *by, "status", "insert_count", "close_count", "end_time")
        .withColumn("good", expr("status = 'Success'"))
        .groupBy(*by)
        .agg(
            expr("count(*) AS runs"),
            expr("count_if(good) AS successes"),
            expr("count_if(status = 'Failure') AS failures"),
            expr("count_if(status NOT IN ('Success', 'Failure')) AS others"),
            expr("count_if(good) / count(*) AS success_rate"),
            expr("coalesce(sum(insert_count) FILTER (WHERE good), 0) AS rows_inserted"),
            expr("coalesce(sum(close_count) FILTER (WHERE good), 0) AS rows_closed"),
            expr("max(end_time) FILTER (WHERE good) AS last_success"),
        )
    )


def aggregate_hourly_metrics(
    runs_df: DataFrame, previous_metrics_df: DataFrame | None = None
) -> DataFrame:
    """Aggregate runs, failures and inserted rows by process and hour, adding ``previous_metrics_df`` if given.

    ``runs_df`` is not deduplicated, so it must not contain duplicates or runs that were already counted.
    """
    counts_df = runs_df.select(
        "process_name",
        truncate_to_hour(col("end_time")).alias("hour_start"),
        expr("1L AS runs"),
        expr("IF(status = 'Failure', 1L, 0L) AS failures"),
        expr("IF(status = 'Success', coalesce(insert_count, 0), 0) AS rows_inserted"),
    )
    if previous_metrics_df is not None:
        counts_df = counts_df.unionByName(previous_metrics_df.drop("failure_rate"))
    return counts_df.groupBy("process_name", "hour_start").agg(
        F.sum("runs").alias("runs"),
        F.sum("failures").alias("failures"),
        expr("sum(failures) / sum(runs) AS failure_rate"),
        F.sum("rows_inserted").alias("rows_inserted"),
    )


def reconcile_row_counts(log: DataFrame, row_counts_df: DataFrame) -> DataFrame:
    """Compare each table's last full-refresh insert count with ``row_count`` in ``row_counts_df``, joined on ``folder``."""
    full_refreshes_df = log.filter("status = 'Success'").filter(
        col("process_name").isin(*FULL_REFRESH_LOADS)
    )
    actual_df = row_counts_df.selectExpr(
        "workspace_id", "folder AS target_object", "row_count"
    )
    return (
        get_latest_run_value(full_refreshes_df, "insert_count")
        .join(actual_df, TARGET_KEY, "left")
        .selectExpr(
            *TARGET_KEY,
            "insert_count AS expected_rows",
            "row_count AS actual_rows",
            "row_count - insert_count AS difference",
        )
        .withColumn(
            "verdict",
            expr(
                "IF(difference IS NULL, 'unknown', IF(difference = 0, 'match', 'mismatch'))"
            ),
        )
    )


def check_freshness(
    control_df: DataFrame,
    log: DataFrame,
    as_of: datetime,
    max_age: timedelta = timedelta(days=7),
) -> DataFrame:
    """Classify each active control target as ``fresh``, ``stale`` or ``never`` loaded, as of the given time."""
    active_df = control_df.filter("active_ind = 1").select(
        "workspace_id", target_object().alias("target_object")
    )
    targets_df = active_df.filter("target_object IS NOT NULL").distinct()
    finished_df = log.filter(col("end_time") <= timestamp_ntz_literal(as_of))
    successes_df = (
        finished_df.filter("status = 'Success'")
        .groupBy(*TARGET_KEY)
        .agg(F.max("end_time").alias("last_success"))
    )
    failures_df = (
        lookup_join(
            deduplicate_runs(
                finished_df.filter("status = 'Failure'"), *TARGET_KEY, "end_time"
            ),
            successes_df,
            TARGET_KEY,
        )
        .filter("last_success IS NULL OR end_time > last_success")
        .groupBy(*TARGET_KEY)
        .count()
    )
    last_success = col("last_success")
    freshness = (
        when(last_success.isNull(), "never")
        .when(last_success < timestamp_ntz_literal(as_of - max_age), "stale")
        .otherwise("fresh")
    )
    return (
        targets_df.join(successes_df, TARGET_KEY, "left")
        .join(failures_df, TARGET_KEY, "left")
        .select(
            *TARGET_KEY,
            last_success,
            coalesce("count", lit(0)).alias("failures_since"),
            freshness.alias("freshness"),
        )
    )


def _merge_streaks(segments_df: DataFrame, partition_columns: list[str]) -> DataFrame:
    """Merge consecutive segments up to and including each recovery, numbering the groups in ``streak``."""
    preceding_window = (
        Window.partitionBy(*partition_columns)
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        segments_df.withColumn("streak", count("recovered_at").over(preceding_window))
        .groupBy(*partition_columns, "streak")
        .agg(
            F.min("position").alias("position"),
            F.min("first_failure").alias("first_failure"),
            F.sum("failures").alias("failures"),
            F.max("recovered_at").alias("recovered_at"),
        )
    )


def failure_streaks(log: DataFrame) -> DataFrame:
    """Return one row per streak of consecutive failures for a table, with its recovery time, if any.

    Streaks are first computed within each hour. Only an hour's first and last segments can belong to a
    longer streak, so the task that merges them gets at most two rows per hour, even for a heavily loaded table.
    """
    completed_df = log.filter(
        "target_object IS NOT NULL AND status IN ('Success', 'Failure')"
    )
    runs_df = deduplicate_runs(
        completed_df, *TARGET_KEY, "status", "start_time", "end_time", "error_class"
    )
    segments_df = runs_df.select(
        *TARGET_KEY,
        truncate_to_hour(col("start_time")).alias("hour"),
        expr("struct(start_time, run_id) AS position"),
        expr(
            "IF(status = 'Failure', struct(start_time, run_id, error_class), NULL) AS first_failure"
        ),
        expr("IF(status = 'Failure', 1L, 0L) AS failures"),
        expr("IF(status = 'Success', end_time, NULL) AS recovered_at"),
    )
    hourly_streaks_df = (
        _merge_streaks(segments_df, [*TARGET_KEY, "hour"])
        .withColumn(
            "complete",
            expr("IF(streak > 0 AND recovered_at IS NOT NULL, position.run_id, NULL)"),
        )
        .filter("complete IS NULL OR failures > 0")
    )
    started_at = col("first_failure.start_time")
    return (
        _merge_streaks(hourly_streaks_df, [*TARGET_KEY, "complete"])
        .filter("failures > 0")
        .select(
            col("first_failure.run_id").alias("first_run_id"),
            *TARGET_KEY,
            started_at.alias("started_at"),
            "first_failure.error_class",
            "failures",
            "recovered_at",
            seconds_between(started_at, col("recovered_at")).alias("outage_seconds"),
        )
    )


def duration_fit(log: DataFrame) -> DataFrame:
    """Fit a least-squares regression of run duration on inserted rows (in millions) for each process."""
    valid_runs_df = log.filter(
        "status = 'Success' AND insert_count IS NOT NULL AND end_time >= start_time"
    )
    observations_df = deduplicate_runs(
        valid_runs_df, "process_name", "insert_count", "start_time", "end_time"
    ).withColumns(
        {
            "x": col("insert_count") / 1e6,
            "y": seconds_between(col("start_time"), col("end_time")),
        }
    )
    row_counts_vary = F.min("insert_count") < F.max("insert_count")
    durations_vary = F.min("y") < F.max("y")
    return observations_df.groupBy("process_name").agg(
        count("*").alias("runs"),
        when(row_counts_vary, regr_intercept("y", "x")).alias("base_seconds"),
        when(row_counts_vary, regr_slope("y", "x")).alias("seconds_per_million"),
        when(row_counts_vary & durations_vary, regr_r2("y", "x")).alias("r_squared"),
    )
