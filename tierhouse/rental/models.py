"""Rent estimation and lease-up prediction models for a single snapshot.

Both train on listings before a cutoff date and score listings on or after it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    cos,
    count,
    datediff,
    dayofyear,
    exp,
    expr,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    log,
    lower,
    sin,
    struct,
    trim,
    try_divide,
    when,
)

from tierhouse.functions.dates import date_literal
from tierhouse.operators.joins import lookup_join
from tierhouse.rental.feeds import PERIOD_KEY, UNIT_KEY, Feeds, get_unit_attributes
from tierhouse.sources.scratch import materialize, materialize_measured

# Asking prices outside this range are placeholders or data entry errors.
PLAUSIBLE_RENT_RANGE = (200, 20000)
LEASE_UP_DAYS = 30
TYPICAL_SQFT = 900
DAYS_PER_YEAR = 365.25

# Shrinkage pseudo-counts, coarsest level first. A group with this many training units has its premium halved.
PREMIUM_PRIORS = {"city": 1.0, "property_id": 0.5, UNIT_KEY: 0.15}
RIDGE_PENALTY = 1e-4


def _size_features() -> list[Column]:
    """Return log size and bedroom features, each with an indicator so the model can fit missing values."""
    log_size = log(col("sqft") / TYPICAL_SQFT)
    return [log_size, log_size.isNull(), col("beds"), isnull("beds")]


def _feature_array(features: Sequence[Column]) -> Column:
    return array(
        *(coalesce(feature.cast("double"), lit(0.0)) for feature in features)
    ).alias("features")


def _fit_linear_model(
    estimator: LinearRegression | LogisticRegression, train_df: DataFrame
) -> Column:
    """Fit a model on ``features`` and ``label`` and return its linear predictor as a column expression."""
    model = estimator.fit(
        train_df.select(array_to_vector("features").alias("features"), "label")
    )
    terms = (
        get("features", i) * float(weight)
        for i, weight in enumerate(model.coefficients)
    )
    return sum(terms, lit(model.intercept))


def estimate_rents(snapshot: Feeds, cutoff: date) -> DataFrame:
    """Return the actual and predicted mean asking rent for each unit priced on or after the cutoff.

    Log rent is regressed on size. City, property and unit premiums are then fitted to the residuals in
    that order, with smaller groups shrunk more towards zero. A unit with no price history falls back
    on its property and city premiums. Predictions are null if there is no training data.
    """
    is_training = col("from_date") < date_literal(cutoff)
    prices = (
        snapshot.history.filter(
            col("from_date").isNotNull() & col("price").between(*PLAUSIBLE_RENT_RANGE)
        )
        .distinct()
        .withColumn("price", col("price").cast("double"))
        .groupBy(UNIT_KEY)
        .agg(
            avg(when(is_training, log("price"))).alias("label"),
            avg(when(~is_training, col("price"))).alias("actual_price"),
        )
    )
    cities = snapshot.properties.groupBy("property_id").agg(
        F.max(lower(trim("city"))).alias("city")
    )
    units = prices.join(
        get_unit_attributes(snapshot.units, "property_id", "sqft", "beds"),
        UNIT_KEY,
        "left",
    )
    units, metrics = materialize_measured(
        lookup_join(units, cities, ["property_id"]).select(
            *PREMIUM_PRIORS, "label", "actual_price", _feature_array(_size_features())
        ),
        "rent-model",
        examples=count("label"),
    )
    base_score = (
        _fit_linear_model(
            LinearRegression(regParam=RIDGE_PENALTY), units.dropna(subset="label")
        )
        if metrics["examples"]
        else lit(None)
    )
    units = units.withColumn("score", base_score.cast("double")).drop("features")
    for group_col, prior in PREMIUM_PRIORS.items():
        premiums = units.groupBy(group_col).agg(
            expr(f"sum(label - score) / (count(label) + {prior}D) AS premium")
        )
        units = lookup_join(units, premiums, [group_col]).withColumn(
            "score", expr("score + coalesce(premium, 0)")
        )
        units = materialize(units.drop("premium"), "rent-model")
    return units.filter("actual_price IS NOT NULL").select(
        col(UNIT_KEY).alias("unit_id"),
        "actual_price",
        when(isnotnull("score"), _clamp(exp("score"), *PLAUSIBLE_RENT_RANGE)).alias(
            "predicted_price"
        ),
    )


def _clamp(value: Column, low: float, high: float) -> Column:
    return least(greatest(value, lit(float(low))), lit(float(high)))


def predict_lease_up(snapshot: Feeds, as_of: date, cutoff: date) -> DataFrame:
    """Return the 30-day lease-up label and predicted probability for periods starting on or after the cutoff.

    Only periods with a full observation window at ``as_of`` are included. The logistic regression uses
    features available on the listing date: unit size, seasonality and the initial concession discount.
    """
    periods = (
        snapshot.periods.groupBy(*PERIOD_KEY)
        .agg(
            F.min("enter_market").alias("entered"), F.min("exit_market").alias("exited")
        )
        .filter(datediff(date_literal(as_of), "entered") >= LEASE_UP_DAYS)
    )
    effective_ratio = coalesce(
        try_divide("effective_price", "price"),
        try_divide("max_effective_price", "max_price"),
    )
    initial_ratios = (
        snapshot.history.filter("from_date IS NOT NULL")
        .groupBy(*PERIOD_KEY)
        .agg(
            F.min(struct("from_date", effective_ratio.cast("double").alias("share")))[
                "share"
            ].alias("paid_share")
        )
    )
    discount = when(col("paid_share").between(0.5, 1), 1 - col("paid_share"))
    season_angle = dayofyear("entered") * (2 * math.pi / DAYS_PER_YEAR)
    listings = lookup_join(
        periods.join(initial_ratios, PERIOD_KEY, "left"),
        get_unit_attributes(snapshot.units, "sqft", "beds"),
        [UNIT_KEY],
    )
    listings, metrics = materialize_measured(
        listings.select(
            *PERIOD_KEY,
            expr(f"IF(datediff(exited, entered) <= {LEASE_UP_DAYS}, 1, 0) AS label"),
            (col("entered") < date_literal(cutoff)).alias("known"),
            _feature_array(
                [
                    *_size_features(),
                    discount,
                    discount.isNull(),
                    sin(season_angle),
                    cos(season_angle),
                ]
            ),
        ),
        "lease-up-model",
        base_rate=expr("avg(IF(known, label, NULL))"),
    )
    base_rate = metrics["base_rate"]
    if base_rate in (None, 0, 1):
        probability = lit(0.5 if base_rate is None else base_rate)
    else:
        probability = 1 / (
            1
            + exp(
                -_fit_linear_model(
                    LogisticRegression(regParam=0.01, tol=1e-4),
                    listings.filter("known"),
                )
            )
        )
    return listings.filter("NOT known").select(
        *PERIOD_KEY, col("label").alias("leased"), probability.alias("probability")
    )
