"""Tests for persisted silver loads: watermarks, quarantine, schema drift, retries and history repair."""

from datetime import date, datetime

import pytest

from tests.compare import assert_rows_equal, collect_rows
from tests.plans import get_physical_plan
from tests.storage import corrupt_files
from tierhouse import LoadFailed, session
from tierhouse.operators.watermarks import (
    filter_after_watermark,
    get_high_watermark,
    get_latest_snapshot,
)
from tierhouse.plans import silver
from tierhouse.plans.repair import repair_history
from tierhouse.plans.silver import bronze_to_silver
from tierhouse.plans.tables import copy_table

BRONZE_SCHEMA = "id int, tier string, load_date string"


@pytest.fixture
def load(warehouse, frame):
    def run_load(*rows, schema=BRONZE_SCHEMA, keys="id", target="silver.t"):
        warehouse.attach("bronze.t", frame(schema, *rows))
        return bronze_to_silver(warehouse, "bronze.t", target, keys)

    return run_load


def test_run_reports_row_counts_and_watermark(load):
    first = load((1, "A", "20240101"), (2, "A", "20240101"), (3, "B", None))
    second = load((1, "A", "20240110"), (2, "B", "20240110"), (4, "A", "20240110"))
    assert (first.first_run, first.records_processed, first.load_time) == (
        True,
        3,
        datetime(2024, 1, 1),
    )
    assert (second.insert_count, second.close_count, second.records_processed) == (
        3,
        1,
        5,
    )
    assert (second.first_run, second.load_time) == (False, datetime(2024, 1, 10))


def test_run_without_new_rows_writes_only_quarantine_and_audit_log(load, warehouse):
    load((1, "A", "20240110"))
    # The malformed date is synthetic test data.
    run = load(
        (2, "same day", "20240110"),
        (3, "late", "20240101"),
        (4, "undated", None),
        (5, "bad", "2024-02-01"),
    )
    assert (run.records_processed, run.reject_count, run.load_time) == (
        0,
        1,
        datetime(2024, 1, 10),
    )
    assert warehouse.table("silver.t").version.number == 1
    assert collect_rows(
        warehouse.read("silver.t__quarantine"), "id", "reject_reason"
    ) == [(5, "unusable load date")]
    assert warehouse.audit.read().count() == 2


@pytest.mark.parametrize("kinds, listed", [(3, 100), (300, 1000), (300, 100)])
def test_quarantines_all_malformed_dates_regardless_of_cardinality(
    load, monkeypatch, kinds, listed
):
    monkeypatch.setattr(session, "MAX_METADATA_ROWS", listed)
    # The malformed dates are synthetic test data.
    run = load((0, "A", "20240101"), *((i, "A", f"bad {i}") for i in range(kinds)))
    assert (run.insert_count, run.reject_count) == (1, kinds)


def test_incremental_load_skips_already_validated_bronze_files(warehouse, frame):
    # The malformed dates are synthetic test data.
    bronze = warehouse.table("bronze.t")
    rules = silver.SilverRules(require_key=True)
    bronze.append(
        frame(BRONZE_SCHEMA, (1, "A", "20240101"), (2, "A", "n/a"), (None, "A", None))
    )
    bronze_to_silver(warehouse, "bronze.t", "silver.t", "id", rules=rules)
    corrupt_files(bronze.folders())
    bronze.append(frame(BRONZE_SCHEMA, (1, "B", "20240102"), (3, "A", "?")))
    run = bronze_to_silver(warehouse, "bronze.t", "silver.t", "id", rules=rules)
    assert (run.insert_count, run.close_count, run.reject_count) == (1, 1, 1)
    rejected_df = warehouse.read("silver.t__quarantine").select("id", "reject_reason")
    assert_rows_equal(
        rejected_df,
        [(2, "unusable load date"), (3, "unusable load date"), (None, "null key")],
    )


def test_rows_after_cutoff_are_loaded_by_next_run(warehouse, frame):
    warehouse.overwrite_table(
        "bronze.t", frame(BRONZE_SCHEMA, (1, "A", "20240101"), (1, "B", "20240102"))
    )
    assert (
        bronze_to_silver(
            warehouse, "bronze.t", "silver.t", "id", until=date(2024, 1, 1)
        ).insert_count
        == 1
    )
    assert bronze_to_silver(warehouse, "bronze.t", "silver.t", "id").insert_count == 1


def test_single_key_repair_rewrites_only_its_bucket(warehouse, frame):
    def repair(*rows):
        warehouse.attach("bronze.t", frame(f"{BRONZE_SCHEMA}, batch int", *rows))
        repair_history(warehouse, "bronze.t", "silver.t", "id", "batch")
        return set(warehouse.table("silver.t").folders())

    before = repair(*((key, "A", "20240105", 1) for key in range(100)))
    after = repair((7, "B", "20240101", 2))
    assert (len(before), len(before - after), warehouse.read("silver.t").count()) == (
        8,
        1,
        101,
    )


def test_interrupted_run_is_atomic_and_retry_loses_no_data(
    load, warehouse, stop_before_publishing
):
    load((1, "A", "20240101"))
    stop_before_publishing("silver.t")
    with pytest.raises(LoadFailed) as exc_info:
        load((1, "B", "20240110"))
    assert (exc_info.value.run.records_processed, exc_info.value.run.load_time) == (
        0,
        datetime(2024, 1, 1),
    )
    assert collect_rows(warehouse.read("silver.t"), "tier") == [("A",)]
    assert [load((1, "B", "20240110")).records_processed for _ in range(2)] == [2, 0]


def test_closed_rows_are_written_once(load, warehouse):
    load((1, "A", "20240101"), (1, "B", "20240102"))
    closed_files = set(warehouse.table("silver.t").read(["closed"]).inputFiles())
    load((1, "C", "20240103"))
    assert closed_files and closed_files < set(warehouse.read("silver.t").inputFiles())


def test_schema_drift_handles_added_dropped_and_retyped_columns(load, warehouse):
    load(
        (1, 5, "20240101"),
        (1, 6, "20240102"),
        schema="id int, size int, load_date string",
    )
    load(
        (1, 6, None, "20240103"),
        schema="id int, size int, note string, load_date string",
    )
    load((1, "big", "20240104"), schema="ID bigint, size string, load_date string")
    history_df = warehouse.read("silver.t").select(
        "id", "size", "note", "load_date", "current_record_flag"
    )
    assert_rows_equal(
        history_df,
        [
            (1, "5", None, "20240101", 0),
            (1, "6", None, "20240103", 0),
            (1, "big", None, "20240104", 1),
        ],
    )


def test_incremental_load_resumes_from_copied_history(load, warehouse):
    load((1, "A", "20240101"), (1, "B", "20240102"))
    copy_table(warehouse, "silver.t", "silver.copy")
    run = load((1, "old", "20240102"), (1, "C", "20240103"), target="silver.copy")
    assert (run.records_processed, run.close_count) == (3, 1)
    assert_rows_equal(
        warehouse.read("silver.copy").select("tier", "current_record_flag"),
        [("A", 0), ("B", 0), ("C", 1)],
    )


def test_table_without_keys_is_append_only(load, warehouse):
    load((1, "A", "20240101"), keys="")
    assert (
        load((1, "A", "20240102"), (1, "A", "20240102"), keys="").records_processed == 3
    )
    assert warehouse.read("silver.t").filter("current_record_flag = 1").count() == 3


def test_raises_on_missing_parameters_or_columns(load, warehouse):
    with pytest.raises(ValueError, match="missing parameter: target, keys"):
        bronze_to_silver(warehouse, "bronze.t", "", None)
    with pytest.raises(LoadFailed, match="no such column: nope"):
        load((1, "A", "20240101"), keys="nope")


@pytest.mark.parametrize(
    "kind, values",
    [
        ("string", ["20240101", "20240102"]),
        ("int", [20240101, 20240102]),
        ("date", [date(2024, 1, 1), date(2024, 1, 2)]),
        ("timestamp_ntz", [datetime(2024, 1, 1, 23), datetime(2024, 1, 2)]),
    ],
)
def test_watermark_filter_is_pushed_down_to_file_scan(warehouse, frame, kind, values):
    warehouse.overwrite_table("bronze.t", frame(f"load_date {kind}", *zip(values)))
    bronze_df = warehouse.read("bronze.t")
    incremental_df = filter_after_watermark(bronze_df, date(2024, 1, 1))
    assert (
        collect_rows(incremental_df)
        == collect_rows(get_latest_snapshot(bronze_df))
        == [(values[1],)]
    )
    assert "GreaterThanOrEqual(load_date" in get_physical_plan(incremental_df)
    assert (
        get_high_watermark(bronze_df),
        get_high_watermark(bronze_df.limit(0)),
        get_high_watermark(None),
    ) == (date(2024, 1, 2), None, None)


def test_late_rows_split_a_version_and_corrections_merge_it_again(
    warehouse, frame, stop_before_publishing
):
    def repair(*rows):
        warehouse.attach("bronze.t", frame(f"{BRONZE_SCHEMA}, delivery int", *rows))
        repair_history(warehouse, "bronze.t", "silver.t", "id", "delivery")
        return [
            (tier, start.day)
            for start, tier in sorted(
                collect_rows(warehouse.read("silver.t"), "elt_valid_from", "tier")
            )
        ]

    assert repair((1, "A", "20240101", 1), (1, "A", "20240120", 1)) == [("A", 1)]
    stop_before_publishing("silver.t")
    with pytest.raises(LoadFailed):
        repair((1, "B", "20240110", 2))
    assert repair((1, "B", "20240110", 2)) == [("A", 1), ("B", 10), ("A", 20)]
    assert repair((1, "A", "20240110", 3)) == [("A", 1)]
    assert repair((1, "B", "20240110", 2)) == [("A", 1)]
    assert warehouse.read("silver.t__observations").count() == 4
