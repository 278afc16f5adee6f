"""Tests for fact table edge cases, the star schema refresh, and the rent and lease-up models on held-out listings."""

import math
from bisect import bisect_left, bisect_right
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, isnull, when

from tests.compare import assert_rows_equal, collect_rows
from tierhouse.jobs import rental as jobs
from tierhouse.rental import models, star
from tierhouse.rental.feeds import NATURAL_KEYS, PERIOD_KEY, Feeds
from tierhouse.sources.inputs import SCHEMAS

TODAY = date(2025, 6, 30)
RENT_CUTOFF = date(2025, 4, 1)
LEASE_CUTOFF = date(2025, 3, 1)


def days_ago(days):
    return TODAY - timedelta(days)


@pytest.fixture
def small_feeds(frame):
    rows_by_feed = {
        "availability_periods": [
            (1, 10, None, None, None, None, TODAY),
            (2, 20, None, days_ago(40), days_ago(30), None, TODAY),
            (3, 30, None, days_ago(40), days_ago(31), 5, TODAY),
            (4, 40, None, days_ago(40), days_ago(-9), 5, days_ago(7)),
        ],
        "availability_history": [
            (1, 10, days_ago(9), days_ago(2), None, Decimal("1.00"), None, None, TODAY),
            (
                2,
                20,
                days_ago(40),
                days_ago(35),
                Decimal("900.00"),
                None,
                None,
                None,
                TODAY,
            ),
        ],
        "rental_units": [
            (1, 100, "Comp", "A", 1, 8, TODAY),
            (2, 100, "Subject", "A", 1, 0, TODAY),
        ],
        "comp_portfolio": [
            (100, 7, "a", TODAY),
            (100, 7, "b", TODAY),
            (100, 7, "a", days_ago(-7)),
            (100, 8, "a", days_ago(-7)),
        ],
        "rental_properties": [],
    }
    return Feeds(lambda name: frame(SCHEMAS[name], *rows_by_feed[name]))


FACT_COLUMNS = [
    "unit_id",
    "subject_id",
    "days_on_market",
    "price_per_sqft",
    "leased_up",
    "vacant",
    "period_id",
]
SMALL_FACT = [
    (1, 7, 7, Decimal("0.13"), 0, 1, 10),
    (2, 100, 10, None, 1, 1, 20),
    (3, None, 5, None, 0, 0, None),
]


def test_fact_measures(small_feeds):
    assert_rows_equal(
        star.unit_history_fact(small_feeds).select(FACT_COLUMNS), SMALL_FACT
    )


def test_feed_failure_cancels_fact_load_and_rerun_completes_it(
    warehouse, small_feeds, stop_before_publishing
):
    for name in NATURAL_KEYS:
        warehouse.attach(f"bronze.{name}", small_feeds.open(name))
    stop_before_publishing("silver.rental_units")
    incomplete_targets = [
        run.target_object for run in star.refresh_star(warehouse) if not run.succeeded
    ]
    assert incomplete_targets == [
        "silver.rental_units",
        "staging.rental_units",
        "gold.fact_unit_history",
    ]
    assert all(run.succeeded for run in star.refresh_star(warehouse))
    assert_rows_equal(
        warehouse.read("gold.fact_unit_history").select(FACT_COLUMNS), SMALL_FACT
    )


def test_missing_feed_is_logged_as_failure(warehouse, small_feeds):
    warehouse.attach("bronze.availability_periods", small_feeds.periods)
    assert [run.status for run in star.refresh_star(warehouse)].count("Failure") == 4


def test_rent_model_outperforms_mean_price_baseline(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    training_df = (
        Feeds.read(spark, data_dir)
        .at(TODAY)
        .history.filter(col("from_date") < RENT_CUTOFF)
    )
    ((mean_price,),) = collect_rows(
        training_df.filter("price BETWEEN 200 AND 20000")
        .distinct()
        .selectExpr("double(avg(price))")
    )
    estimates = collect_rows(
        jobs.rent_estimate_model(spark, data_dir), "actual_price", "predicted_price"
    )
    assert len(estimates) >= 200
    assert sum(abs(actual - predicted) for actual, predicted in estimates) <= 0.4 * sum(
        abs(row[0] - mean_price) for row in estimates
    )


def test_lease_up_model_meets_minimum_auc(spark, data_root):
    predictions = collect_rows(
        jobs.lease_up_model(spark, str(data_root / "sf0.01")), "leased", "probability"
    )
    positive_scores, negative_scores = (
        sorted(score for leased, score in predictions if leased == label)
        for label in (1, 0)
    )
    auc = sum(
        bisect_left(negative_scores, score) + bisect_right(negative_scores, score)
        for score in positive_scores
    ) / (2 * len(positive_scores) * len(negative_scores))
    assert len(predictions) >= 300 and auc >= 0.65


def override_feed(feeds, name, df):
    return Feeds(
        lambda requested_name: (
            df if requested_name == name else feeds.open(requested_name)
        )
    )


def test_rent_model_handles_edge_cases_without_target_leakage(spark, odd_dir):
    snapshot = Feeds.read(spark, odd_dir).at(TODAY)
    is_held_out = (col("from_date") >= RENT_CUTOFF) & col("price").between(
        *models.PLAUSIBLE_RENT_RANGE
    )
    masked_df = snapshot.history.withColumn(
        "price", when(is_held_out, 777).otherwise(col("price"))
    )
    estimates = collect_rows(
        models.estimate_rents(snapshot, RENT_CUTOFF), "unit_id", "predicted_price"
    )
    assert estimates and all(math.isfinite(price) for _, price in estimates)
    rescored_df = models.estimate_rents(
        override_feed(snapshot, "availability_history", masked_df), RENT_CUTOFF
    )
    assert_rows_equal(rescored_df.drop("actual_price"), estimates)


def test_lease_up_model_handles_edge_cases_without_target_leakage(spark, odd_dir):
    snapshot = Feeds.read(spark, odd_dir).at(TODAY)
    scored_df = models.predict_lease_up(snapshot, TODAY, LEASE_CUTOFF).drop("leased")
    predictions = collect_rows(scored_df)
    assert predictions and all(
        0 <= probability <= 1 for _, _, probability in predictions
    )
    masked_df = snapshot.periods.join(scored_df, PERIOD_KEY, "left").withColumn(
        "exit_market", when(isnull("probability"), col("exit_market"))
    )
    rescored_df = models.predict_lease_up(
        override_feed(snapshot, "availability_periods", masked_df), TODAY, LEASE_CUTOFF
    )
    assert_rows_equal(rescored_df.drop("leased"), predictions)


def test_models_handle_empty_or_minimal_training_data(small_feeds, frame):
    snapshot = small_feeds.at(TODAY)
    assert collect_rows(models.estimate_rents(snapshot, RENT_CUTOFF)) == [
        (2, 900.0, None)
    ]
    assert_rows_equal(
        models.predict_lease_up(snapshot, TODAY, LEASE_CUTOFF),
        [(2, 20, 1, 0.5), (3, 30, 1, 0.5)],
    )
    training_row_df = frame(
        SCHEMAS["availability_history"],
        (9, 90, days_ago(200), None, Decimal(1000), None, None, None, TODAY),
    )
    augmented_snapshot = override_feed(
        snapshot, "availability_history", snapshot.history.union(training_row_df)
    )
    assert_rows_equal(
        models.estimate_rents(augmented_snapshot, RENT_CUTOFF), [(2, 900.0, 1000.0)]
    )
