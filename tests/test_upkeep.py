"""Tests for file health, compaction and maintenance reports on a warehouse's physical files."""

from datetime import timedelta

import pytest
from pyspark.sql.functions import expr, xxhash64

from tests.compare import assert_rows_equal, collect_rows
from tests.storage import corrupt_files
from tierhouse import LoadFailed
from tierhouse.plans.upkeep import (
    compact_table,
    compact_warehouse,
    inspect_warehouse,
    write_maintenance_report,
)
from tierhouse.reports import files
from tierhouse.sources.audit import utc_now

BOUNDARY_CASES = [
    (10, 1, "OK"),
    (11, 1, "FRAGMENTED"),
    (11, 25, "OK"),
    (1, 2048, "OK"),
    (1, 2049, "OVERSIZED FILES"),
]


def test_health_thresholds(frame):
    listing = [
        (1, f"{n} x {mb}", str(i), "manifest", mb * files.MB)
        for n, mb, _ in BOUNDARY_CASES
        for i in range(n)
    ]
    health_df = files.report_file_health(
        frame(
            "workspace_id int, folder string, path string, listing string, size_bytes long",
            *listing,
        )
    )
    assert_rows_equal(
        health_df.select("num_files", "avg_file_mb", "health_flag"), BOUNDARY_CASES
    )
    assert all(
        files.classify_table_health(n, n * mb * files.MB) == flag
        for n, mb, flag in BOUNDARY_CASES
    )


def test_compaction_preserves_rows_and_skips_unnecessary_rewrites(
    spark, warehouse, stop_before_publishing
):
    df = spark.range(400, numPartitions=40).selectExpr(
        "id % 7 AS a", "NULLIF(id % 3, 0) AS b"
    )
    warehouse.overwrite_table("t", df)
    assert compact_table(warehouse, "t", dry_run=True).status == "DRY RUN"
    stop_before_publishing("t")
    with pytest.raises(LoadFailed):
        compact_table(warehouse, "t")
    assert len(warehouse.read("t").inputFiles()) == 40

    status, before, after = compact_table(warehouse, "t")
    assert (status, before.files, before.health, after.health) == (
        "COMPACTED",
        40,
        "FRAGMENTED",
        "OK",
    )
    assert_rows_equal(warehouse.read("t"), df)
    assert compact_table(warehouse, "t").status == "HEALTHY"
    assert warehouse.table("t").version.number == 2


def test_compaction_preserves_partitions_and_version_metadata(spark, warehouse):
    table = warehouse.table("t")
    table.publish(
        table.write(
            spark.range(100, numPartitions=8), expr("IF(id % 4 = 0, 'a', 'b')")
        ),
        notes={"mark": 1},
    )
    assert compact_table(warehouse, "t").after.files <= 10
    table = warehouse.table("t")
    assert (table.read(["a"]).count(), table.read().count(), table.version.notes) == (
        25,
        100,
        {"mark": 1},
    )


def test_oversized_files_are_split(spark, warehouse, monkeypatch):
    monkeypatch.setattr(files, "LARGE_FILE_MB", 0.1)
    warehouse.overwrite_table(
        "t", spark.range(50_000, numPartitions=1).select(xxhash64("id").alias("noise"))
    )
    _, before, after = compact_table(warehouse, "t", target_file_mb=0.05)
    assert (before.health, after.health, warehouse.read("t").count()) == (
        "OVERSIZED FILES",
        "OK",
        50_000,
    )


def test_replaced_files_are_eligible_for_cleanup_after_retention_but_not_deleted(
    spark, warehouse
):
    warehouse.overwrite_table("a table", spark.range(30, numPartitions=3))
    previous_df = warehouse.read("a table")
    warehouse.overwrite_table("a table", spark.range(120, numPartitions=12))
    warehouse.overwrite_table("empty", spark.range(0))
    columns = ("folder", "num_files", "health_flag", "files_eligible")
    assert_rows_equal(
        inspect_warehouse(warehouse).select(*columns),
        [("a table", 12, "FRAGMENTED", 0), ("empty", 0, "OK", 0)],
    )
    report_df = write_maintenance_report(
        warehouse, inspect_warehouse(warehouse, now=utc_now() + timedelta(days=8))
    )
    assert collect_rows(report_df.filter("folder = 'a table'"), "files_eligible") == [
        (3,)
    ]
    assert_rows_equal(warehouse.read("upkeep.weekly_totals"), [(2, 2, 0, 1)])
    assert previous_df.count() == 30


def test_compacts_all_fragmented_tables_and_continues_after_failure(spark, warehouse):
    for name, num_partitions in {"broken": 12, "fine": 2, "scattered": 12}.items():
        warehouse.overwrite_table(name, spark.range(120, numPartitions=num_partitions))
    corrupt_files(warehouse.table("broken").folders())
    warehouse.storage.make_folder(f"{warehouse.root}/uploads")
    assert compact_warehouse(warehouse, dry_run=True).totals == {
        "DRY RUN": 2,
        "NO CHANGE": 1,
        "SKIPPED": 1,
    }
    assert [result[:5] for result in compact_warehouse(warehouse).folders] == [
        ("broken", "ERROR", "FRAGMENTED", 12, 12),
        ("fine", "NO CHANGE", "OK", 2, 2),
        ("scattered", "UPDATED", "OK", 12, 5),
        ("uploads", "SKIPPED", None, None, None),
    ]
    assert_rows_equal(warehouse.read("scattered"), spark.range(120))
