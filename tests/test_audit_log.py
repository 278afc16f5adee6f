"""Tests for audit log compaction and batches that span multiple days."""

from datetime import datetime

import pytest

from tests.compare import assert_rows_equal
from tierhouse import LoadFailed
from tierhouse.plans.upkeep import compact_audit_log
from tierhouse.sources import audit


@pytest.fixture
def log_on(monkeypatch):
    """Return a helper that freezes the clock on a day in July 2025 and logs one run per target."""

    def log_runs(day, warehouse, *targets):
        monkeypatch.setattr(audit, "utc_now", lambda: datetime(2025, 7, day, 12))
        for target in targets:
            with warehouse.audit.record("copy_table", "source", target):
                pass

    return log_runs


def read_copy_audit_records(warehouse):
    return warehouse.audit.read().filter("process_name = 'copy_table'")


def test_compaction_preserves_each_run_once_and_skips_recent_days(
    warehouse, log_on, stop_before_publishing
):
    assert warehouse.audit.compact() == 0
    for day, targets in enumerate(["abc", "de", "f", "g"], start=1):
        log_on(day, warehouse.in_batch("night") if day == 2 else warehouse, *targets)
    original_df = read_copy_audit_records(warehouse)
    stop_before_publishing("audit archive")
    with pytest.raises(LoadFailed):
        compact_audit_log(warehouse)
    assert_rows_equal(read_copy_audit_records(warehouse), original_df)

    assert [
        compact_audit_log(warehouse).records_processed,
        warehouse.audit.compact(),
    ] == [5, 0]
    assert_rows_equal(read_copy_audit_records(warehouse), original_df)
    scanned_dirs = [
        path.partition("/runs/")[2].partition("/")[0]
        for path in read_copy_audit_records(warehouse).inputFiles()
    ]
    assert sorted(scanned_dirs) == ["2025-07-03", *["2025-07-04"] * 3, "_archive"]

    log_on(3, warehouse, "from a slow clock")
    log_on(9, warehouse)
    compact_audit_log(warehouse)
    assert read_copy_audit_records(warehouse).count() == 8


def test_batch_runs_are_found_across_days_and_after_compaction(warehouse, log_on):
    batch_warehouse = warehouse.in_batch("night {1}*")
    assert batch_warehouse.audit.batch_runs() == []
    log_on(1, batch_warehouse, "a")
    log_on(1, warehouse.in_batch("night 1"), "other")
    log_on(5, batch_warehouse, "b")
    assert warehouse.audit.compact() == 2
    assert [run.target_object for run in batch_warehouse.audit.batch_runs()] == [
        "a",
        "b",
    ]


def test_reads_batch_stored_outside_date_directories(warehouse, log_on):
    batch_warehouse = warehouse.in_batch("old")
    audit_dir = warehouse.audit.folder
    log_on(1, batch_warehouse, "a")
    warehouse.storage.rename(
        f"{audit_dir}/2025-07-01/batch-old", f"{audit_dir}/batch-old"
    )
    log_on(5, batch_warehouse, "b")
    warehouse.audit.compact()
    assert [run.target_object for run in batch_warehouse.audit.batch_runs()] == [
        "a",
        "b",
    ] and read_copy_audit_records(warehouse).count() == 2
