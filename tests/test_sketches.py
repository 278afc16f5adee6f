"""Tests comparing sketch-based estimates with exact results."""

import math
from collections import Counter, defaultdict

import pytest

from tests.compare import collect_rows, run_sql
from tierhouse.jobs import quality, rental
from tierhouse.reports import sketches
from tierhouse.sources.inputs import read_input


def is_close(estimate, exact):
    return abs(estimate - exact) <= max(0.05 * exact, 2)


@pytest.fixture(params=["odd", "typical"])
def data_dir(request, odd_dir, data_root):
    return odd_dir if request.param == "odd" else str(data_root / "sf0.01")


def test_column_profile(spark, data_dir):
    leases = read_input(spark, data_dir, "bronze_leases").toArrow().to_pydict()
    profile = collect_rows(quality.approx_column_profile(spark, data_dir))
    assert [column for column, *_ in profile] == list(leases)
    for column, row_count, null_count, distinct_count in profile:
        assert (row_count, null_count) == (
            len(leases[column]),
            leases[column].count(None),
        )
        assert is_close(distinct_count, len(set(leases[column]) - {None}))


def test_profiles_empty_strings_null_columns_and_empty_tables(frame):
    df = frame("a string, b int", ("", None), (" ", None))
    assert collect_rows(sketches.profile_columns(df)) == [
        ("a", 2, 0, 2),
        ("b", 2, 2, 0),
    ]
    assert collect_rows(sketches.profile_columns(df.limit(0))) == [
        ("a", 0, 0, 0),
        ("b", 0, 0, 0),
    ]


def assert_hot_keys(report, counts):
    total = counts.total()
    reported = {key: (row_count, estimate) for _, key, row_count, estimate in report}
    assert {key for key, count in counts.items() if count >= 0.01 * total} <= set(
        reported
    )
    for key, (row_count, estimate) in reported.items():
        assert (
            row_count == total
            and counts[key] >= 0.005 * total
            and abs(estimate - counts[key]) <= 0.005 * total
        )


def test_hot_keys(spark, data_dir):
    report = collect_rows(quality.approx_hot_keys(spark, data_dir))
    for name, key in quality.MERGE_KEYS.items():
        counts = Counter(
            value for (value,) in collect_rows(read_input(spark, data_dir, name), key)
        )
        assert_hot_keys([row for row in report if row[0] == name], counts)


def test_hot_key_thresholds_with_high_cardinality(spark):
    df = spark.range(300_000).selectExpr(
        "CASE WHEN id < 3000 THEN NULL WHEN id % 201 = 0 THEN -1 ELSE id END AS key"
    )
    report = collect_rows(sketches.hot_keys({"t": (df, "key")}))
    assert [key for _, key, _, _ in report] == [None]
    assert_hot_keys(report, Counter(key for (key,) in collect_rows(df)))


def test_fact_growth(spark, data_dir):
    facts_by_date, seen = defaultdict(list), set()
    for *fact, day in collect_rows(read_input(spark, data_dir, "availability_history")):
        facts_by_date[day].append(tuple(fact))
    growth = sorted(collect_rows(quality.approx_fact_growth(spark, data_dir)))
    assert [day for day, *_ in growth] == sorted(facts_by_date)
    for day, row_count, snapshot_distinct, cumulative_distinct in growth:
        seen.update(facts_by_date[day])
        assert (
            row_count == len(facts_by_date[day])
            and is_close(snapshot_distinct, len(set(facts_by_date[day])))
            and is_close(cumulative_distinct, len(seen))
        )


def test_rent_quantiles(spark, data_dir):
    _, groups = run_sql(
        """SELECT load_date, beds, list_sort(list(coalesce(price, max_price)::DOUBLE / sqft))
           FROM availability_history JOIN (
               SELECT unit_id AS building_availability_id, load_date, max(sqft) AS sqft, max(beds) AS beds
               FROM rental_units GROUP BY ALL) USING (building_availability_id, load_date)
           WHERE sqft > 0 AND coalesce(price, max_price) IS NOT NULL GROUP BY load_date, beds""",
        data_dir,
    )
    estimates = {
        (day, beds): rest
        for day, beds, *rest in collect_rows(
            rental.approx_rent_quantiles(spark, data_dir)
        )
    }
    assert len(estimates) == len(groups)
    for day, beds, rates in groups:
        count, *quantiles = estimates[day, beds]
        assert count == len(rates) and quantiles == sorted(quantiles)
        for prob, estimate in zip((0.1, 0.5, 0.9), quantiles):
            low = max(math.floor((prob - 0.01) * count), 1)
            high = min(math.ceil((prob + 0.01) * count) + 1, count)
            assert rates[low - 1] <= estimate <= rates[high - 1]
