"""Tests for the key quality report's metrics and shuffle volume."""

from datetime import date

import pytest

from tests.compare import assert_rows_equal
from tests.plans import count_shuffled_rows
from tierhouse.functions.hashing import fingerprint
from tierhouse.reports import quality

DAY = date(2024, 1, 1)
SCHEMA = "id int, a string, b string, load_date date"


def build_key_quality_report(df, keys="id"):
    return quality.report_key_quality({"t": (df, keys)})


def make_snapshot(spark, num_rows, *exprs):
    return (
        spark.range(num_rows, numPartitions=4)
        .toDF("n")
        .selectExpr(*exprs, f"DATE '{DAY}' AS load_date")
    )


def test_rows_are_shuffled_once(spark):
    report_df = build_key_quality_report(
        make_snapshot(spark, 1000, "n % 990 AS id", "n % 7 AS value")
    )
    assert_rows_equal(
        map(tuple, report_df.collect()), [("t", DAY, 1000, 0, 0, 990, 10)]
    )
    assert 1000 <= count_shuffled_rows(report_df) < 1100


def test_hot_key_rows_are_not_all_shuffled_to_one_task(spark):
    report_df = build_key_quality_report(
        make_snapshot(spark, 50_000, "least(n, 100) AS id", "n % 3 AS value")
    )
    assert_rows_equal(
        map(tuple, report_df.collect()), [("t", DAY, 50_000, 0, 50_000 - 103, 101, 1)]
    )
    assert count_shuffled_rows(report_df) < 200


@pytest.mark.parametrize("is_hot", ["false", "id IS NULL OR id = 1"])
def test_report_handles_nulls_duplicates_and_conflicts(frame, monkeypatch, is_hot):
    conflicting_rows = [
        (1, "x", None, DAY),
        (1, None, "x", DAY),
        (1, "X", None, DAY),
        (1, "x ", None, DAY),
    ] * 2
    null_key_rows = [
        (None, "x", None, DAY),
        (None, "x", None, DAY),
        (None, "", None, DAY),
    ]
    df = frame(
        SCHEMA,
        *conflicting_rows,
        *null_key_rows,
        *[(2, None, None, DAY)] * 2,
        (1, "x", None, None),
    )
    hot_keys = [
        key
        for (key,) in df.filter(is_hot)
        .select(fingerprint(df, ["id", "load_date"]))
        .collect()
    ]
    monkeypatch.setattr(quality, "hot_keys", lambda *_: hot_keys)
    assert_rows_equal(
        build_key_quality_report(df),
        [("t", DAY, 13, 3, 6, 2, 1), ("t", None, 1, 0, 0, 1, 0)],
    )


@pytest.mark.parametrize(
    "value", ["map('k', n % 2)", "double(elt(int(n) + 1, '0.0', '-0.0', 'NaN', 'NaN'))"]
)
def test_maps_and_special_floats_compare_by_value(spark, value):
    assert_rows_equal(
        build_key_quality_report(
            make_snapshot(spark, 4, "n DIV 4 AS id", f"{value} AS value")
        ),
        [("t", DAY, 4, 0, 2, 1, 1)],
    )


def test_composite_key_can_include_all_columns(spark):
    assert_rows_equal(
        build_key_quality_report(
            make_snapshot(spark, 4, "n % 3 AS id"), "id, load_date"
        ),
        [("t", DAY, 4, 0, 1, 3, 0)],
    )


def test_empty_table_produces_empty_report(frame):
    assert_rows_equal(build_key_quality_report(frame(SCHEMA)), [])
