"""Rent and vacancy reports. Functions that take a ``snapshot`` expect all feeds at the same load date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_from_unix_date,
    datediff,
    expr,
    get,
    greatest,
    grouping_id,
    isnull,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    percentile_approx,
    struct,
    trunc,
    try_divide,
    when,
)

from tierhouse.functions.dates import date_literal, end_of_week
from tierhouse.operators import calendars
from tierhouse.operators.calendars import CALENDAR_END, CALENDAR_START
from tierhouse.operators.graphs import find_chain_roots, connected_components
from tierhouse.operators.joins import lookup_join, salted_join
from tierhouse.operators.merge import in_date_range
from tierhouse.rental import feeds as rental
from tierhouse.rental.feeds import (
    PERIOD_KEY,
    UNIT_KEY,
    Feeds,
    get_unit_attributes,
    with_location,
)

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def benchmark_against_comps(snapshot: Feeds) -> DataFrame:
    """Compare each subject property's mean rent per square foot with its comps, using each unit's latest rent."""
    latest_rents = (
        snapshot.history.select(
            UNIT_KEY, "from_date", rental.asking_price().alias("rent")
        )
        .dropna()
        .groupBy(UNIT_KEY)
        .agg(F.max(struct("from_date", "rent"))["rent"].cast("double").alias("rent"))
    )
    property_totals = (
        latest_rents.join(
            get_unit_attributes(snapshot.units, "property_id", "sqft").filter(
                "sqft > 0"
            ),
            UNIT_KEY,
        )
        .groupBy("property_id")
        .agg(count("*").alias("units"), expr("sum(rent / sqft) AS rates"))
    )
    comp_set_members = (
        snapshot.portfolio.filter("subject_id IS NOT NULL")
        .selectExpr("subject_id", "explode(array(subject_id, comp_id)) AS property_id")
        .distinct()
    )
    agg_exprs = []
    for prefix, condition in {
        "own": "property_id = subject_id",
        "comp": "property_id <> subject_id",
    }.items():
        unit_count_sql = f"sum(units) FILTER (WHERE {condition})"
        agg_exprs.append(expr(f"coalesce({unit_count_sql}, 0) AS {prefix}_units"))
        agg_exprs.append(
            expr(
                f"sum(rates) FILTER (WHERE {condition}) / {unit_count_sql} AS {prefix}_rate"
            )
        )
    subject_metrics = (
        lookup_join(comp_set_members, property_totals, ["property_id"])
        .groupBy("subject_id")
        .agg(*agg_exprs)
    )
    return subject_metrics.withColumn("rent_index", try_divide("own_rate", "comp_rate"))


def build_rent_rollup(snapshot: Feeds) -> DataFrame:
    """Aggregate effective rents by state and fiscal month, with quarter, year and state subtotals."""
    from_date = col("from_date")
    price_intervals = snapshot.history.filter(
        in_date_range(snapshot.history, "from_date", CALENDAR_START, CALENDAR_END)
    )
    unit_months = (
        price_intervals.filter(rental.effective_price().isNotNull())
        .distinct()
        .groupBy(UNIT_KEY, trunc(from_date, "month").alias("from_date"))
        .agg(count("*").alias("spans"), F.sum(rental.effective_price()).alias("rents"))
    )
    calendar_cols = {
        "fiscal_year_name": calendars.fiscal_year_name(from_date),
        "quarter_name": calendars.quarter_name(from_date),
        "year_month": calendars.year_month(from_date),
    }
    rollup_level = get(
        lit(["month", "quarter", "year", "state", "total"]), bit_count(grouping_id())
    )
    return (
        with_location(unit_months, snapshot, "state")
        .withColumns(calendar_cols)
        .rollup("state", *calendar_cols)
        .agg(
            rollup_level.alias("level"),
            F.sum("spans").alias("price_rows"),
            count_distinct(UNIT_KEY).alias("units"),
            (F.sum("rents").cast("double") / F.sum("spans")).alias("avg_rent"),
        )
        .select("level", "state", *calendar_cols, "price_rows", "units", "avg_rent")
    )


def count_units_on_market(
    snapshot: Feeds, start_date: date, end_date: date
) -> DataFrame:
    """Count distinct units on the market per city and day over an inclusive date range.

    To avoid exploding every period into daily rows, each unit's periods are trimmed to remove overlaps
    and converted to +1/-1 events. Only the per-city running totals are exploded.
    """
    intervals = (
        snapshot.periods.filter("enter_market IS NOT NULL")
        .groupBy(
            UNIT_KEY, greatest("enter_market", date_literal(start_date)).alias("start")
        )
        .agg(
            F.max(least("exit_market", date_add(date_literal(end_date), 1))).alias(
                "stop"
            )
        )
        .filter("start < stop")
    )
    preceding_window = (
        Window.partitionBy(UNIT_KEY)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    disjoint_intervals = intervals.withColumn(
        "start", greatest("start", F.max("stop").over(preceding_window))
    ).filter("start < stop")
    daily_changes = (
        with_location(disjoint_intervals, snapshot, "city")
        .selectExpr("city", "stack(2, start, 1, stop, -1) AS (day, step)")
        .groupBy("city", "day")
        .agg(F.sum("step").alias("step"))
    )
    city_window = Window.partitionBy("city").orderBy("day")
    running_totals = daily_changes.withColumns(
        {
            "units_on_market": F.sum("step").over(city_window),
            "until": lead("day").over(city_window),
        }
    )
    return (
        running_totals.filter("units_on_market > 0")
        .selectExpr(
            "city",
            "explode(sequence(unix_date(day), unix_date(until) - 1)) AS day",
            "units_on_market",
        )
        .withColumn("day", date_from_unix_date("day"))
    )


def compute_vacancy_trend(units: DataFrame, periods: DataFrame) -> DataFrame:
    """Count open and recently leased units per property and snapshot, with the change in open units."""
    unit_statuses = periods.groupBy(UNIT_KEY, "load_date").agg(
        bool_or(isnull("exit_market")).alias("is_open"),
        bool_or(rental.leased_up()).alias("is_leased_up"),
    )
    counts = (
        get_unit_attributes(
            units.filter("property_id IS NOT NULL"), "property_id", by=("load_date",)
        )
        .join(unit_statuses, [UNIT_KEY, "load_date"], "left")
        .groupBy("property_id", "load_date")
        .agg(
            count("*").alias("units"),
            count_if("is_open").alias("open_units"),
            count_if("is_leased_up").alias("leased_up_units"),
        )
    )
    open_units = col("open_units")
    previous_open_units = lag(open_units).over(
        Window.partitionBy("property_id").orderBy("load_date")
    )
    return counts.withColumns(
        {
            "vacancy_rate": open_units / col("units"),
            "open_change": open_units - previous_open_units,
        }
    )


def compute_leasing_velocity(snapshot: Feeds) -> DataFrame:
    """Count market exits by week and bedroom count, with the exact mean and median days on market.

    The median is computed from a frequency table to avoid collecting all of a week's rows in one task.
    """
    first_price_dates = snapshot.history.groupBy(*PERIOD_KEY).agg(
        F.min("from_date").alias("first_date")
    )
    exits = lookup_join(
        snapshot.periods.filter("exit_market IS NOT NULL").distinct(),
        first_price_dates,
        PERIOD_KEY,
    ).select(
        UNIT_KEY,
        end_of_week(col("exit_market")).alias("end_of_week"),
        coalesce(
            "days_on_market",
            datediff("exit_market", coalesce("enter_market", "first_date")),
        ).alias("days"),
    )
    return (
        lookup_join(
            exits.filter("days >= 0"),
            get_unit_attributes(snapshot.units, "beds"),
            [UNIT_KEY],
        )
        .groupBy("end_of_week", "beds", "days")
        .agg(count("*").alias("times"))
        .groupBy("end_of_week", "beds")
        .agg(
            F.sum("times").alias("exits"),
            expr("sum(CAST(days AS DOUBLE) * times) / sum(times) AS avg_days"),
            expr("percentile(days, 0.5, times) AS median_days"),
        )
    )


def summarize_price_changes(history: DataFrame) -> DataFrame:
    """Summarize each period in a snapshot: date bounds, first and last rent, and price change counts.

    Prices are ordered by date, then rent, so each additional distinct rent on a date counts as an
    increase. The window therefore sorts only one row per date, however many rows the period has.
    """
    has_date_and_price = (
        col("from_date").isNotNull() & rental.asking_price().isNotNull()
    )
    daily_prices = (
        history.filter("period_id IS NOT NULL")
        .distinct()
        .withColumn("rent", when(has_date_and_price, rental.asking_price()))
        .groupBy(*PERIOD_KEY, when(has_date_and_price, col("from_date")).alias("day"))
        .agg(
            F.min("from_date").alias("first_date"),
            F.max("to_date").alias("last_date"),
            count("rent").alias("spans"),
            count_distinct("rent").alias("rents"),
            F.min("rent").alias("low"),
            F.max("rent").alias("high"),
        )
    )
    return (
        daily_prices.withColumn(
            "before", lag("high").over(Window.partitionBy(*PERIOD_KEY).orderBy("day"))
        )
        .groupBy(*PERIOD_KEY)
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.sum("spans").alias("path_rows"),
            min_by("low", "day").alias("first_price"),
            max_by("high", "day").alias("last_price"),
            expr("count_if(low < before) AS cuts"),
            expr("count_if(low > before) + sum(greatest(rents - 1, 0)) AS raises"),
        )
    )


def estimate_rent_quantiles(history: DataFrame, units: DataFrame) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of rent per square foot by snapshot and bedroom count."""
    unit_sizes = get_unit_attributes(units, "sqft", "beds", by=("load_date",)).filter(
        "sqft > 0"
    )
    prices = history.select(
        UNIT_KEY, "load_date", rental.asking_price().cast("double").alias("rent")
    ).dropna()
    quantiles = percentile_approx(
        col("rent") / col("sqft"), [0.1, 0.5, 0.9], QUANTILE_ACCURACY
    )
    return (
        salted_join(prices, unit_sizes, [UNIT_KEY, "load_date"], "inner")
        .groupBy("load_date", "beds")
        .agg(
            count("*").alias("price_rows"),
            quantiles[0].alias("p10"),
            quantiles[1].alias("p50"),
            quantiles[2].alias("p90"),
        )
    )


def find_market_clusters(portfolio: DataFrame) -> DataFrame:
    """Cluster a snapshot's properties into markets using the connected components of the comp graph."""
    components = connected_components(
        portfolio.selectExpr("comp_id AS a", "subject_id AS b")
    )
    components = components.toDF("property_id", "cluster_id")
    return lookup_join(
        components,
        components.groupBy("cluster_id").agg(count("*").alias("cluster_size")),
        ["cluster_id"],
    )


def resolve_renewal_chains(leases: DataFrame) -> DataFrame:
    """Find each lease's original lease and renewal count. On a cycle, both are null and ``looped`` is true."""
    parents = (
        leases.filter("lease_id IS NOT NULL")
        .groupBy("lease_id")
        .agg(F.max("prior_lease_id"))
    )
    return find_chain_roots(parents.toDF("node", "parent")).selectExpr(
        "node AS lease_id",
        "root AS first_lease_id",
        "steps AS renewals",
        "root IS NULL AS looped",
    )
