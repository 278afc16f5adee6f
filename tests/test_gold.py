"""Tests for persisted gold-layer loads."""

from datetime import date

import pytest

from tests.compare import assert_rows_equal, collect_rows
from tests.storage import list_parquet_files, corrupt_files
from tierhouse import LoadFailed
from tierhouse.jobs.gold import gold_scd2_upsert
from tierhouse.jobs.previews import new_or_changed_rows
from tierhouse.operators.keys import validate_keys
from tierhouse.operators.versions import to_scd_versions
from tierhouse.plans import gold
from tierhouse.plans.nightly import bronze_to_gold

SOURCE_SCHEMA = "id int, tier string, load_date date"


def jan(day):
    return date(2024, 1, day)


@pytest.fixture
def stage(warehouse, frame):
    def stage_rows(*rows):
        warehouse.attach(
            "staging.t", to_scd_versions(frame(SOURCE_SCHEMA, *rows), "id", "load_date")
        )
        return warehouse, "staging.t", "gold.t", "id"

    return stage_rows


def test_upsert_logs_counts_and_quarantines_invalid_keys(stage, warehouse):
    first_run = gold.load_scd2_dimension(
        *stage((1, "A", jan(1)), (2, "A", jan(1)), (3, "A", jan(1)))
    )
    rows = [
        (1, "B", jan(2)),
        (1, "B", jan(2)),
        (2, "B", jan(2)),
        (2, "C", jan(2)),
        (None, "A", jan(2)),
        (4, "A", jan(2)),
    ]
    second_run, rerun = (gold.load_scd2_dimension(*stage(*rows)) for _ in range(2))
    counts = [
        (run.first_run, run.close_count, run.insert_count, run.reject_count)
        for run in (first_run, second_run, rerun)
    ]
    assert counts == [(True, 0, 0, 0), (False, 1, 2, 3), (False, 0, 0, 0)]
    assert warehouse.table("gold.t").version.number == 2
    assert collect_rows(
        warehouse.read("gold.t").filter("id = 2"), "tier", "current_record_flag"
    ) == [("A", 1)]


def test_schema_validation_rejects_reordered_columns(stage, warehouse):
    gold.load_scd2_dimension(*stage((1, "A", jan(1))))
    stage((1, "B", jan(2)))
    staging_df = warehouse.read("staging.t")
    warehouse.attach("staging.t", staging_df.select(*reversed(staging_df.columns)))
    with pytest.raises(LoadFailed, match="columns differ at position 1"):
        gold.load_scd2_dimension(warehouse, "staging.t", "gold.t", "id")
    assert collect_rows(warehouse.read("gold.t"), "tier") == [("A",)]


def test_scd2_close_and_insert_are_atomic(stage, warehouse, stop_before_publishing):
    gold.load_scd2_dimension(*stage((1, "A", jan(1))))
    stop_before_publishing("gold.t")
    with pytest.raises(LoadFailed):
        gold.load_scd2_dimension(*stage((1, "B", jan(2))))
    assert collect_rows(warehouse.read("gold.t"), "tier", "current_record_flag") == [
        ("A", 1)
    ]


@pytest.mark.parametrize(
    "loader", [gold.stage_current, gold.load_scd2_dimension, gold.backfill_dimension]
)
def test_rejects_empty_key_list(stage, loader):
    with pytest.raises(LoadFailed, match="key list is empty"):
        loader(*stage((1, "A", jan(1)))[:3], " ")


def test_upsert_extends_backfilled_history(stage, warehouse):
    run = gold.backfill_dimension(
        *stage((1, "A", jan(1)), (1, "B", jan(2)), (1, "B", jan(3)), (1, "A", jan(4)))
    )
    assert (run.insert_count, run.close_count) == (3, 2)
    gold.load_scd2_dimension(*stage((1, "C", jan(9))))
    intervals_df = warehouse.read("gold.t").selectExpr(
        "tier", "day(elt_valid_from)", "day(elt_valid_to)"
    )
    assert_rows_equal(
        intervals_df, [("A", 1, 2), ("B", 2, 4), ("A", 4, 9), ("C", 9, 31)]
    )


def test_staging_overwrites_rows_and_regenerates_surrogate_key(warehouse, frame):
    schema = (
        "id int, elt_valid_from date, current_record_flag int, surrogate_key string"
    )
    warehouse.overwrite_table("staging.t", frame("left_over int", (1,)))
    warehouse.attach(
        "silver.t", frame(schema, (1, jan(1), 1, "old"), (2, jan(1), 0, "old"))
    )
    assert (
        gold.stage_current(warehouse, "silver.t", "staging.t", "id").insert_count == 1
    )
    assert_rows_equal(warehouse.read("staging.t"), [(1, jan(1), 1, 384259231389108614)])


def test_snapshot_dimension_drops_missing_keys_and_logs_failures(warehouse, frame):
    warehouse.attach(
        "silver.t",
        frame(SOURCE_SCHEMA, (1, "A", jan(1)), (2, "A", jan(2)), (2, "A", jan(2))),
    )
    gold.load_snapshot_dimension(warehouse, "silver.t", "gold.t")
    with pytest.raises(LoadFailed):
        gold.load_snapshot_dimension(warehouse, "silver.absent", "gold.t")
    assert collect_rows(warehouse.read("gold.t"), "id") == [(2,), (2,)]
    assert_rows_equal(
        warehouse.audit.read().select("status", "insert_count"),
        [("Success", 2), ("Failure", 0)],
    )


def test_fact_append_matches_on_hash_only_unless_keys_are_given(warehouse, frame):
    def append_facts(df, **options):
        warehouse.attach("silver.t", df)
        return gold.append_new_facts(
            warehouse, "silver.t", "gold.t", "id, load_date", **options
        ).insert_count

    batch_df = frame(
        SOURCE_SCHEMA,
        (1, "A", jan(1)),
        (2, "A", jan(2)),
        (3, "B", jan(2)),
        (4, "B", jan(2)),
    )
    assert append_facts(frame(SOURCE_SCHEMA, (1, "A", jan(1)))) == 1
    assert [
        append_facts(batch_df),
        append_facts(batch_df),
        append_facts(batch_df, match_on="id"),
    ] == [2, 0, 1]
    with pytest.raises(LoadFailed, match="columns differ"):
        append_facts(batch_df.withColumnRenamed("tier", "grade"))


@pytest.mark.parametrize("layer", ["silver", "staging", "gold"])
def test_retry_after_failure_in_any_layer_produces_same_dimension(
    warehouse, frame, stop_before_publishing, layer
):
    warehouse.attach("bronze.t", frame(SOURCE_SCHEMA, (1, "A", jan(1))))
    bronze_to_gold(warehouse, "bronze.t", "t", "id")
    warehouse.attach(
        "bronze.t", frame(SOURCE_SCHEMA, (1, "B", jan(5)), (None, "B", jan(5)))
    )
    stop_before_publishing(f"{layer}.t")
    with pytest.raises(LoadFailed):
        bronze_to_gold(warehouse, "bronze.t", "t", "id")
    bronze_to_gold(warehouse, "bronze.t", "t", "id")
    assert_rows_equal(
        warehouse.read("gold.t").select("tier", "elt_valid_to"),
        [("A", jan(5)), ("B", date.max)],
    )
    assert collect_rows(warehouse.read("silver.t__quarantine"), "reject_reason") == [
        ("null key",)
    ]


def test_upsert_without_changes_writes_no_files(stage, warehouse):
    gold.load_scd2_dimension(*stage((1, "A", jan(1)), (2, "A", jan(1))))
    files_before = list_parquet_files([warehouse.folder("gold.t")])
    assert (
        gold.load_scd2_dimension(
            *stage((1, "A", jan(2)), (1, "A", jan(2)))
        ).insert_count
        == 0
    )
    assert (
        list_parquet_files(
            [warehouse.folder("gold.t"), warehouse.folder("gold.t__quarantine")]
        )
        == files_before
    )


def test_key_validation_compares_nested_values_and_null_positions(frame):
    rows = [
        (1, {"a": 1}, "x", None),
        (1, {"a": 1}, "x", None),
        (2, {"a": 1}, None, None),
        (2, {"a": 2}, None, None),
    ]
    rows += [(3, {}, "x", None), (3, {}, None, "x")]
    result = validate_keys(
        frame("id int, m map<string,int>, a string, b string", *rows), "id"
    )
    assert list(map(tuple, result.accepted.collect())) == rows[:1]
    assert sorted(collect_rows(result.rejected, "id")) == [(2,), (2,), (3,), (3,)]


def test_backfill_counts_late_arriving_rows_as_skipped(stage):
    assert (
        gold.backfill_dimension(*stage((1, "A", jan(1)), (1, "B", jan(5)))).insert_count
        == 2
    )
    run = gold.backfill_dimension(
        *stage((2, "A", jan(4)), (2, "A", jan(5)), (1, "C", jan(6)))
    )
    assert (run.insert_count, run.close_count, run.skip_count) == (1, 1, 2)


def test_fact_append_reads_only_new_source_files(warehouse, frame):
    silver_table = warehouse.table("silver.t")
    silver_table.append(
        to_scd_versions(frame(SOURCE_SCHEMA, (1, "A", jan(1))), "id", "load_date")
    )
    gold.append_new_facts(warehouse, "silver.t", "gold.t")
    corrupt_files(silver_table.folders())
    silver_table.append(
        to_scd_versions(
            frame(SOURCE_SCHEMA, (1, "A", jan(2)), (2, "B", jan(2))), "id", "load_date"
        )
    )
    assert gold.append_new_facts(warehouse, "silver.t", "gold.t").insert_count == 1


def test_preview_matches_versions_inserted_by_load(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    preview_rows = collect_rows(
        new_or_changed_rows(spark, data_dir), "unit_id", "elt_scd_hash", "load_date"
    )
    loaded_rows = collect_rows(
        gold_scd2_upsert(spark, data_dir), "unit_id", "elt_scd_hash", "elt_valid_from"
    )
    assert_rows_equal(
        preview_rows, [row for row in loaded_rows if row[2] == preview_rows[0][2]]
    )
