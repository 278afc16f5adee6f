"""Reports on file health and vacuum candidates, based on file listings. No files are deleted.

A listing has ``workspace_id``, ``folder``, a folder-relative ``path``, ``size_bytes``, ``modified_at`` and
``listing``: ``storage`` for files in storage, ``manifest`` for files the table currently references.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    bround,
    coalesce,
    col,
    expr,
    lit,
    try_divide,
    when,
)

from tierhouse.functions.dates import timestamp_ntz_literal
from tierhouse.operators.joins import lookup_join

MB, GB = 1024**2, 1024**3

# A table is fragmented if it has more than FILE_COUNT_THRESHOLD files averaging under SMALL_FILE_MB, and
# oversized if its files average over LARGE_FILE_MB. Unreferenced files are kept for RETENTION_HOURS.
FILE_COUNT_THRESHOLD = 10
SMALL_FILE_MB = 25
LARGE_FILE_MB = 2048
RETENTION_HOURS = 168

OK = "OK"
FRAGMENTED = "FRAGMENTED"
OVERSIZED = "OVERSIZED FILES"
DELTA_LOG = "_delta_log/"
TABLE_KEY = ["workspace_id", "folder"]


def classify_table_health(num_files: int, size_bytes: int) -> str:
    """Return the health flag for a single table. See :func:`report_file_health` for a whole data lake."""
    if num_files > FILE_COUNT_THRESHOLD and size_bytes < num_files * SMALL_FILE_MB * MB:
        return FRAGMENTED
    return OVERSIZED if size_bytes > num_files * LARGE_FILE_MB * MB else OK


def _exclude_hidden_folders(listing: DataFrame) -> DataFrame:
    return listing.filter("substring(folder, 1, 1) NOT IN ('_', '.')")


def _is_table_marker(log_folder: str) -> Column:
    return expr("listing = 'manifest'") | (
        expr("listing = 'storage'") & col("path").startswith(log_folder)
    )


def report_file_health(listing: DataFrame, log_folder: str = DELTA_LOG) -> DataFrame:
    """Report the size, file count, mean file size and health flag of each non-hidden folder.

    A folder is a table if it has a manifest or files under ``log_folder``. Otherwise its metrics are null.
    """
    folder_stats = (
        _exclude_hidden_folders(listing)
        .groupBy(*TABLE_KEY)
        .agg(
            bool_or(_is_table_marker(log_folder)).alias("is_table"),
            expr("count_if(listing = 'manifest') AS files"),
            expr("coalesce(sum(IF(listing = 'manifest', size_bytes, 0)), 0) AS bytes"),
        )
    )
    avg_file_mb = coalesce(try_divide("bytes", "files"), lit(0.0)) / MB
    is_fragmented = (avg_file_mb < SMALL_FILE_MB) & (
        col("files") > FILE_COUNT_THRESHOLD
    )
    metrics = {
        "size_gb": bround(col("bytes") / GB, 3),
        "num_files": col("files"),
        "avg_file_mb": bround(avg_file_mb, 2),
        "health_flag": when(is_fragmented, FRAGMENTED)
        .when(avg_file_mb > LARGE_FILE_MB, OVERSIZED)
        .otherwise(OK),
    }
    return folder_stats.select(
        *TABLE_KEY,
        *(when(col("is_table"), value).alias(name) for name, value in metrics.items()),
    )


def _find_expired_orphan_files(
    listing: DataFrame, now: datetime, retention_hours: float
) -> DataFrame:
    if retention_hours < 0:
        raise ValueError("retention_hours must not be negative")
    visible_listing = _exclude_hidden_folders(listing)
    is_expired = col("modified_at") < timestamp_ntz_literal(
        now - timedelta(hours=retention_hours)
    )
    candidates = visible_listing.filter("listing = 'storage'").filter(
        is_expired & ~col("path").rlike("(^|/)[_.]")
    )
    return candidates.join(
        visible_listing.filter("listing = 'manifest'"),
        [*TABLE_KEY, "path"],
        "left_anti",
    )


def find_unreferenced_files(
    listing: DataFrame,
    now: datetime,
    retention_hours: float = RETENTION_HOURS,
    log_folder: str = DELTA_LOG,
) -> DataFrame:
    """Find non-hidden files in table folders that are unreferenced and older than the retention period."""
    tables = listing.filter(_is_table_marker(log_folder)).select(*TABLE_KEY).distinct()
    orphan_files = _find_expired_orphan_files(listing, now, retention_hours).select(
        *TABLE_KEY, "path", "size_bytes", "modified_at"
    )
    return lookup_join(orphan_files, tables, TABLE_KEY, "left_semi")


def upkeep_report(
    listing: DataFrame,
    now: datetime,
    retention_hours: float = RETENTION_HOURS,
    log_folder: str = DELTA_LOG,
) -> DataFrame:
    """Build a dry-run maintenance report with each folder's health and number of files eligible for vacuum."""
    eligible_counts = (
        _find_expired_orphan_files(listing, now, retention_hours)
        .groupBy(*TABLE_KEY)
        .count()
    )
    is_table = col("health_flag").isNotNull()
    return (
        report_file_health(listing, log_folder)
        .join(eligible_counts, TABLE_KEY, "left")
        .select(
            *TABLE_KEY,
            "size_gb",
            "num_files",
            "avg_file_mb",
            coalesce("health_flag", lit("NOT DELTA")).alias("health_flag"),
            when(is_table, "DRY RUN").otherwise("SKIPPED").alias("vacuum_status"),
            when(is_table, coalesce("count", lit(0))).alias("files_eligible"),
            when(is_table, "").otherwise("Not a Delta table").alias("error"),
        )
    )


def summarize_maintenance(report: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`upkeep_report` into a single summary row."""
    return report.selectExpr(
        "count(*) AS tables",
        "count_if(vacuum_status = 'DRY RUN') AS dry_runs",
        "count_if(vacuum_status = 'SKIPPED') AS skipped",
        f"count_if(health_flag = '{FRAGMENTED}') AS fragmented",
    )
