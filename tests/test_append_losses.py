"""Tests for the append loss report's counts and shuffle volume."""

from datetime import date

import pytest

from tests.compare import assert_rows_equal
from tests.plans import count_shuffled_rows
from tierhouse.functions.hashing import fingerprint
from tierhouse.reports import quality

DAYS = [date(2024, 1, day) for day in range(1, 11)]
SCHEMA = "id int, a string, b string, load_date date"


def make_snapshots(spark, num_rows, key_expr):
    df = spark.range(num_rows, numPartitions=4).selectExpr(
        f"{key_expr} AS member", "int(id % 10) + 1 AS day"
    )
    return df.selectExpr(
        "member AS id", "member AS value", "make_date(2024, 1, day) AS load_date"
    )


def test_resent_rows_are_shuffled_once(spark):
    report_df = quality.report_append_losses(
        make_snapshots(spark, 5000, "id DIV 10"), "id"
    )
    expected = [(DAYS[0], 500, 500, 0, 0), *((day, 500, 0, 500, 0) for day in DAYS[1:])]
    assert_rows_equal(map(tuple, report_df.collect()), expected)
    assert 5000 <= count_shuffled_rows(report_df) < 7000


def test_hot_key_duplicates_are_aggregated_before_shuffle(spark):
    report_df = quality.report_append_losses(
        make_snapshots(spark, 50_000, "least(id DIV 10, 100)"), "id"
    )
    expected = [
        (DAYS[0], 5000, 5000, 0, 0),
        *((day, 5000, 0, 5000, 0) for day in DAYS[1:]),
    ]
    assert_rows_equal(map(tuple, report_df.collect()), expected)
    assert count_shuffled_rows(report_df) < 2000


@pytest.mark.parametrize("is_hot", ["false", "id IS NULL OR id = 1"])
def test_handles_duplicates_and_null_keys_values_and_dates(frame, monkeypatch, is_hot):
    day1, day2 = DAYS[:2]
    null_date_rows = [(1, "x", None, None), (3, "y", None, None)]
    initial_rows = [(1, "x", None, day1)] * 2 + [(None, None, None, day1)]
    resent_rows = [(1, None, "x", day2)] * 2 + [(None, "", None, day2)]
    lost_rows = [(2, "x", None, day2), (2, None, None, day2)]
    df = frame(
        SCHEMA,
        *null_date_rows,
        *initial_rows,
        *resent_rows,
        *lost_rows,
        (3, "y", None, day2),
    )
    hot_keys = [
        key for (key,) in df.filter(is_hot).select(fingerprint(df, ["id"])).collect()
    ]
    monkeypatch.setattr(quality, "hot_keys", lambda *_: hot_keys)
    assert_rows_equal(
        quality.report_append_losses(df, "id"),
        [(None, 2, 0, 0, 2), (day1, 3, 3, 0, 0), (day2, 6, 1, 3, 2)],
    )


def test_empty_table_returns_empty_report(frame):
    assert_rows_equal(quality.report_append_losses(frame(SCHEMA), "id"), [])
