"""Table maintenance: file compaction and the weekly maintenance report."""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime
from functools import partial
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tierhouse.operators.unions import union_all
from tierhouse.reports import files
from tierhouse.session import collect_metadata, run_concurrently
from tierhouse.sources.audit import MAX_MESSAGE_LENGTH, LoadRun, utc_now
from tierhouse.sources.listing import list_files, list_lake
from tierhouse.sources.table import VERSIONS_DIR, MissingTable, Table
from tierhouse.sources.warehouse import Warehouse

TARGET_FILE_MB = 256


class FileStats(NamedTuple):
    """File count and total size in bytes."""

    files: int = 0
    size_bytes: int = 0

    @property
    def health(self) -> str:
        return files.classify_table_health(self.files, self.size_bytes)


class CompactionResult(NamedTuple):
    """Result of a compaction. ``status`` is ``HEALTHY`` if no rewrite was needed, else ``DRY RUN`` or ``COMPACTED``."""

    status: str
    before: FileStats
    after: FileStats


class MaintenanceResult(NamedTuple):
    """Maintenance result for one folder: ``SKIPPED``, ``NO CHANGE``, ``DRY RUN``, ``UPDATED`` or ``ERROR``."""

    folder: str
    status: str
    health_flag: str | None = None
    files_before: int | None = None
    files_after: int | None = None
    error: str | None = None


class MaintenanceRun(NamedTuple):
    """Per-folder results and the number of folders per status."""

    folders: list[MaintenanceResult]
    totals: dict[str, int]


def _get_file_stats(table: Table) -> dict[str, FileStats]:
    """Return file statistics for each partition, based on a storage listing."""
    listings = [
        list_files(table.spark, table.folders([name])).withColumn("section", lit(name))
        for name in table.version.sections
    ]
    if not listings:
        return {}
    stats_df = (
        union_all(listings).groupBy("section").agg(count("*"), F.sum("size_bytes"))
    )
    return {
        name: FileStats(*stats)
        for name, *stats in collect_metadata(stats_df, "sections")
    }


def _sum_file_stats(partition_stats: dict[str, FileStats]) -> FileStats:
    return FileStats(*map(sum, zip(*partition_stats.values())))


def compact_table(
    warehouse: Warehouse,
    name: str,
    target_file_mb: float = TARGET_FILE_MB,
    dry_run: bool = False,
) -> CompactionResult:
    """Rewrite a table's fragmented or oversized files toward the target size without changing its rows.

    Only partitions whose file count would change are rewritten. Small files are coalesced without a
    shuffle. Readers keep seeing the old files until all the new ones are complete.
    """
    table = warehouse.table(name)
    if not table.exists:
        raise MissingTable(f"table {name} does not exist")
    partition_stats = _get_file_stats(table)
    before = _sum_file_stats(partition_stats)
    rewrites = {}
    # A few small files still count as healthy, so avoid forcing a small table through a single task.
    min_files = max(files.FILE_COUNT_THRESHOLD // 2 // max(len(partition_stats), 1), 1)
    for partition, stats in partition_stats.items():
        target_files = max(
            math.ceil(stats.size_bytes / (target_file_mb * files.MB)), min_files
        )
        if before.health == files.FRAGMENTED and target_files < stats.files:
            rewrites[partition] = table.read([partition]).coalesce(target_files)
        elif before.health == files.OVERSIZED and target_files > stats.files:
            rewrites[partition] = table.read([partition]).repartition(target_files)
    if not rewrites or dry_run:
        return CompactionResult("DRY RUN" if rewrites else "HEALTHY", before, before)
    with warehouse.audit.record("compact_table", None, name):
        table.rewrite(rewrites)
    return CompactionResult(
        "COMPACTED", before, _sum_file_stats(_get_file_stats(table))
    )


def compact_warehouse(
    warehouse: Warehouse,
    target_file_mb: float = TARGET_FILE_MB,
    dry_run: bool = False,
    at_once: int = 4,
) -> MaintenanceRun:
    """Discover all tables, collect their file statistics and compact the fragmented ones.

    Hidden folders are ignored and non-table folders are reported as skipped. A table that fails is left
    unchanged and does not stop the others.
    """

    def maintain_table(name: str) -> MaintenanceResult:
        result = MaintenanceResult(name, "SKIPPED")
        try:
            table = warehouse.table(name)
            if not table.exists:
                return result
            before = _sum_file_stats(_get_file_stats(table))
            result = MaintenanceResult(
                name, "NO CHANGE", before.health, before.files, before.files
            )
            if before.health != files.FRAGMENTED:
                return result
            status, _, after = compact_table(warehouse, name, target_file_mb, dry_run)
        except Exception as error:
            return result._replace(
                status="ERROR", error=str(error)[:MAX_MESSAGE_LENGTH]
            )
        status = {"COMPACTED": "UPDATED", "HEALTHY": "NO CHANGE"}.get(status, status)
        return MaintenanceResult(name, status, after.health, before.files, after.files)

    names = [
        unquote(folder)
        for folder in warehouse.storage.names(warehouse.root)
        if folder[0] not in "._"
    ]
    results = run_concurrently(
        warehouse.spark, [partial(maintain_table, name) for name in names], at_once
    )
    return MaintenanceRun(results, dict(Counter(result.status for result in results)))


def compact_audit_log(warehouse: Warehouse) -> LoadRun:
    """Compact audit log files from previous days, so that reports read few files regardless of the number of runs."""
    with warehouse.audit.record("compact_audit_log", None, None) as run:
        run.records_processed = warehouse.audit.compact()
    return run


def write_maintenance_report(
    warehouse: Warehouse, report_df: DataFrame, target: str = "upkeep.weekly"
) -> DataFrame:
    """Write a maintenance report to ``target`` and its totals to ``<target>_totals``; return the stored report."""
    with warehouse.audit.record("upkeep_report", None, target) as run:
        run.insert_count = warehouse.overwrite_table(target, report_df)
        warehouse.overwrite_table(
            f"{target}_totals", files.summarize_maintenance(warehouse.read(target))
        )
    return warehouse.read(target)


def inspect_warehouse(
    warehouse: Warehouse,
    retention_hours: float = files.RETENTION_HOURS,
    now: datetime | None = None,
) -> DataFrame:
    """Return the maintenance report for this warehouse's tables. Nothing is deleted."""
    return files.upkeep_report(
        list_lake(warehouse), now or utc_now(), retention_hours, f"{VERSIONS_DIR}/"
    )
