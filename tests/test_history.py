"""Test the silver and gold SCD Type 2 rules against hand-computed cases and Python reference implementations."""

import random
from datetime import date, timedelta

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col

from tests.compare import assert_rows_equal
from tierhouse import ScdColumns
from tierhouse.operators.changes import (
    get_changed_rows,
    get_new_or_changed_rows,
    unseen_hash_rows,
    get_untouched_rows,
)
from tierhouse.operators.history import (
    scd2_accumulate,
    scd2_backfill,
    scd2_from_snapshots,
    scd2_upsert,
)
from tierhouse.operators.versions import to_scd_versions, closed_rows, get_current_rows
from tierhouse.reports.quality import check_history_integrity
from tierhouse.sources.scratch import materialize

OPEN_END_DATE = date(9999, 12, 31)
OUTPUT_COLUMNS = ["id", "tier", "elt_valid_from", "elt_valid_to", "current_record_flag"]
HISTORY_SCHEMA = "id int, elt_scd_hash string, elt_valid_from date, elt_valid_to date, current_record_flag int"


def jan(day):
    return date(2024, 1, day)


@pytest.fixture
def versions(frame):
    return lambda *rows: to_scd_versions(
        frame("id int, tier string, day date", *rows), "id", "day"
    )


@pytest.fixture
def two_loads(versions):
    """Return two batches. In the second, key 1 is unchanged, 2 is updated, 3 is missing and 4 is new."""
    initial_df = versions((1, "A", jan(1)), (2, "A", jan(1)), (3, "B", jan(1)))
    return initial_df, versions((1, "A", jan(10)), (2, "B", jan(10)), (4, "A", jan(10)))


def test_silver_replaces_unchanged_rows_and_closes_versions_day_after_start(two_loads):
    expected = [
        (1, "A", jan(10), OPEN_END_DATE, 1),
        (2, "A", jan(1), jan(2), 0),
        (2, "B", jan(10), OPEN_END_DATE, 1),
    ]
    expected += [
        (3, "B", jan(1), OPEN_END_DATE, 1),
        (4, "A", jan(10), OPEN_END_DATE, 1),
    ]
    for one_date in (False, True):
        assert_rows_equal(
            scd2_accumulate(*two_loads, "id", one_date=one_date).select(OUTPUT_COLUMNS),
            expected,
        )


def test_gold_ignores_unchanged_rows_and_closes_versions_at_successor_start(two_loads):
    expected = [
        (1, "A", jan(1), OPEN_END_DATE, 1),
        (2, "A", jan(1), jan(10), 0),
        (2, "B", jan(10), OPEN_END_DATE, 1),
    ]
    expected += [
        (3, "B", jan(1), OPEN_END_DATE, 1),
        (4, "A", jan(10), OPEN_END_DATE, 1),
    ]
    assert_rows_equal(scd2_upsert(*two_loads, "id").select(OUTPUT_COLUMNS), expected)


def test_change_previews(two_loads):
    current_df, incoming_df = two_loads
    assert_rows_equal(
        get_changed_rows(current_df, incoming_df, "id").select("id", "tier"), [(2, "A")]
    )
    assert_rows_equal(
        get_untouched_rows(current_df, incoming_df, "id").select("id"), [(3,)]
    )
    assert_rows_equal(
        get_new_or_changed_rows(incoming_df, current_df, "id").select("id", "tier"),
        [(2, "B"), (4, "A")],
    )
    assert unseen_hash_rows(incoming_df, current_df).isEmpty()
    assert_rows_equal(
        unseen_hash_rows(incoming_df, current_df, match_on="id").select("id"),
        [(2,), (4,)],
    )


def build_expected_history(rows, close_at):
    closed, current = [], []
    for day in sorted(
        {row[2] for row in rows}, key=lambda load_date: load_date or date.min
    ):
        batch = [row for row in rows if row[2] == day]
        still_current = []
        for key, tier, start in current:
            incoming_tiers = {
                row[1] for row in batch if key is not None and row[0] == key
            }
            if not incoming_tiers:
                still_current.append((key, tier, start))
            elif incoming_tiers != {tier}:
                closed.append(
                    (
                        key,
                        tier,
                        start,
                        (
                            day
                            if close_at == "successor"
                            else start and start + timedelta(1)
                        ),
                        0,
                    )
                )
        current = still_current + batch
    return closed + [(*row, OPEN_END_DATE, 1) for row in current]


@pytest.mark.parametrize("close_at", ["next_day", "successor"])
def test_silver_history_is_independent_of_date_batching(versions, close_at):
    rng = random.Random(7)
    days = [None, jan(1), jan(8), jan(15), jan(22)]
    rows = [
        (
            rng.choice([None, *range(60)]),
            rng.choice(["A", "A", "B", None]),
            rng.choice(days),
        )
        for _ in range(400)
    ]
    expected = build_expected_history(rows, close_at)
    assert_rows_equal(
        scd2_accumulate(None, versions(*rows), "id", close_at).select(OUTPUT_COLUMNS),
        expected,
    )
    first_df, second_df = (
        versions(*(row for row in rows if row[2] in batch_days))
        for batch_days in (days[:3], days[3:])
    )
    history_df = materialize(scd2_accumulate(None, first_df, "id", close_at), "test")
    assert_rows_equal(
        scd2_accumulate(history_df, second_df, "id", close_at).select(OUTPUT_COLUMNS),
        expected,
    )


def test_backfill_matches_sequential_upserts(versions):
    rng = random.Random(3)
    days = [jan(1), jan(8), jan(15), jan(22)]
    rows = [
        (key, rng.choice(["A", "B", None]), day)
        for key in range(60)
        for day in days
        if rng.random() < 0.7
    ]
    snapshots = [versions(*(row for row in rows if row[2] == day)) for day in days]
    dimension_df = snapshots[0]
    for snapshot_df in [*snapshots[1:], snapshots[-1]]:
        dimension_df = materialize(scd2_upsert(dimension_df, snapshot_df, "id"), "test")
    assert_rows_equal(scd2_backfill(versions(*rows), "id"), dimension_df)
    assert get_current_rows(dimension_df).count() == len({key for key, _, _ in rows})


def test_upsert_treats_null_hashes_as_equal_and_preserves_invalid_flags(frame):
    dimension_df = frame(
        HISTORY_SCHEMA,
        (1, None, jan(1), OPEN_END_DATE, 1),
        (2, "x", jan(1), OPEN_END_DATE, 7),
        (3, "x", jan(1), OPEN_END_DATE, None),
    )
    assert_rows_equal(
        scd2_upsert(
            dimension_df,
            frame(HISTORY_SCHEMA, (1, None, jan(5), OPEN_END_DATE, 1)),
            "id",
        ),
        dimension_df,
    )
    assert closed_rows(dimension_df).isEmpty()
    assert unseen_hash_rows(dimension_df, dimension_df).count() == 1


@pytest.mark.parametrize(
    "rows", [[(None, "A", jan(5))], [(1, "A", jan(5)), (1, "B", jan(5))]]
)
def test_upsert_raises_on_null_or_conflicting_keys_in_unvalidated_staging(
    versions, rows
):
    with pytest.raises(SparkRuntimeException, match="null key|conflicting"):
        scd2_upsert(versions((1, "A", jan(1))), versions(*rows), "id").collect()


def test_supports_custom_scd_column_names_and_nested_values(frame):
    scd = ScdColumns("Row Hash", "Valid.From", "Valid.To", "Is Current")
    schema = "`Member No` int, tags map<string,int>, day date"
    old_df, new_df = (
        to_scd_versions(frame(schema, (1, {"a": n}, jan(n))), "member no", "day", scd)
        for n in (1, 5)
    )
    for operator, valid_to in ((scd2_accumulate, jan(2)), (scd2_upsert, jan(5))):
        history_df = operator(old_df, new_df, "member no", scd=scd)
        assert_rows_equal(
            history_df.select(col("tags")["a"], "`Valid.To`", "Is Current"),
            [(1, valid_to, 0), (5, OPEN_END_DATE, 1)],
        )


def test_integrity_check_counts_gaps_overlaps_and_keys_with_multiple_current_rows(
    frame,
):
    intervals = [
        (1, 1, 5, 0),
        (1, 5, 31, 1),
        (2, 1, 2, 0),
        (2, 4, 9, 0),
        (3, 1, 31, 1),
        (3, 2, 3, 0),
        (3, 6, 31, 1),
    ]
    rows = [
        (key, "x", jan(start), jan(end), flag)
        for key, start, end, flag in [*intervals, (None, 1, 31, 1)]
    ]
    assert_rows_equal(
        check_history_integrity(frame(HISTORY_SCHEMA, *rows), "id"),
        [(8, 1, 3, 1, 1, 1, 2)],
    )


def test_snapshots_close_deleted_keys_and_reopen_reappearing_keys(frame):
    rows = [
        (1, "A", jan(1)),
        (1, "A", jan(2)),
        (1, "A", jan(4)),
        (2, "A", jan(2)),
        (2, None, jan(3)),
        (2, "B", jan(3)),
    ]
    expected = [
        (1, "A", jan(1), jan(3), 0, "deleted"),
        (1, "A", jan(4), OPEN_END_DATE, 1, None),
    ]
    expected += [
        (2, "A", jan(2), jan(3), 0, "changed"),
        (2, None, jan(3), jan(4), 0, "deleted"),
    ]
    assert_rows_equal(
        scd2_from_snapshots(frame("id int, tier string, load_date date", *rows), "id"),
        expected,
    )
