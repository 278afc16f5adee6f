"""The unit history fact table: one row per asking-price interval, with period, unit and property attributes."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    expr,
    sort_array,
    struct,
    when,
)

from tierhouse.operators.history import scd2_backfill
from tierhouse.operators.joins import hot_keys, lookup_join, salted_join
from tierhouse.operators.keys import get_valid_rows
from tierhouse.operators.versions import SCD, add_surrogate_key, to_scd_versions
from tierhouse.operators.watermarks import get_high_watermark
from tierhouse.plans.batch import Batch
from tierhouse.plans.gold import STAGE_CURRENT, stage_current
from tierhouse.plans.silver import BRONZE_TO_SILVER, bronze_to_silver
from tierhouse.rental import feeds as rental
from tierhouse.rental.feeds import NATURAL_KEYS, PERIOD_KEY, UNIT_KEY, Feeds
from tierhouse.session import run_concurrently
from tierhouse.sources.audit import LoadRun
from tierhouse.sources.warehouse import Warehouse

PERIOD_SNAPSHOT_KEY = [*PERIOD_KEY, "load_date"]
UNIT_SNAPSHOT_KEY = [UNIT_KEY, "load_date"]
PROPERTY_SNAPSHOT_KEY = ["property_id", "load_date"]
REBUILD_FACT = "unit_history_fact"


def build_comp_bridge(portfolio: DataFrame) -> DataFrame:
    """Return the comp-to-subject links in each snapshot, deduplicated across portfolios."""
    return portfolio.select("comp_id", "subject_id", "load_date").distinct()


def get_period_bounds(history: DataFrame) -> DataFrame:
    """Return the price row count and date bounds for each period and snapshot."""
    return history.groupBy(*PERIOD_SNAPSHOT_KEY).agg(
        count("*").alias("price_rows"),
        F.min("from_date").alias("first_date"),
        F.max("to_date").alias("last_date"),
    )


def enrich_snapshot(feeds: Feeds) -> DataFrame:
    """Left join periods to their prices, date bounds, unit, comp links and property within each snapshot.

    The three dimension feeds are joined first so that the much larger price history is shuffled only twice.
    Hot keys are detected up front, concurrently for all feeds.
    """
    periods, history = feeds.periods, feeds.history
    units = feeds.units.withColumnRenamed("unit_id", UNIT_KEY)
    comp_bridge = build_comp_bridge(feeds.portfolio).withColumnRenamed(
        "comp_id", "property_id"
    )
    skew_inputs = {
        "periods": (periods, PERIOD_SNAPSHOT_KEY),
        "prices": (history.dropna(subset=PERIOD_SNAPSHOT_KEY), PERIOD_SNAPSHOT_KEY),
        "homes": (units, PROPERTY_SNAPSHOT_KEY),
        "links": (
            comp_bridge.dropna(subset=PROPERTY_SNAPSHOT_KEY),
            PROPERTY_SNAPSHOT_KEY,
        ),
        "properties": (
            feeds.properties.dropna(subset=PROPERTY_SNAPSHOT_KEY),
            PROPERTY_SNAPSHOT_KEY,
        ),
        "spans": (
            periods.select(UNIT_SNAPSHOT_KEY).union(history.select(UNIT_SNAPSHOT_KEY)),
            UNIT_SNAPSHOT_KEY,
        ),
        "units": (units.dropna(subset=UNIT_SNAPSHOT_KEY), UNIT_SNAPSHOT_KEY),
    }
    results = run_concurrently(
        periods.sparkSession,
        [partial(hot_keys, *args) for args in skew_inputs.values()],
        len(skew_inputs),
    )
    skewed_keys = dict(zip(skew_inputs, results, strict=True))
    periods_with_bounds = salted_join(
        periods,
        get_period_bounds(history),
        PERIOD_SNAPSHOT_KEY,
        hot=skewed_keys["periods"],
    )
    price_intervals = salted_join(
        periods_with_bounds,
        history,
        PERIOD_SNAPSHOT_KEY,
        hot=skewed_keys["periods"],
        many=skewed_keys["prices"],
    )
    units_with_comps = salted_join(
        units,
        comp_bridge,
        PROPERTY_SNAPSHOT_KEY,
        hot=skewed_keys["homes"],
        many=skewed_keys["links"],
    )
    enriched_units = salted_join(
        units_with_comps,
        feeds.properties,
        PROPERTY_SNAPSHOT_KEY,
        hot=skewed_keys["homes"],
        many=skewed_keys["properties"],
    )
    return salted_join(
        price_intervals,
        enriched_units,
        UNIT_SNAPSHOT_KEY,
        hot=skewed_keys["spans"],
        many=skewed_keys["units"],
    )


def select_fact_columns(enriched_df: DataFrame) -> DataFrame:
    """Select the fact table columns, falling back to price history bounds for missing period dates."""
    enter_date = coalesce("enter_market", "first_date")
    has_prices = col("price_rows").isNotNull()
    days_on_market = coalesce(
        "days_on_market", datediff(coalesce("exit_market", "last_date"), enter_date)
    )
    return enriched_df.select(
        col(UNIT_KEY).alias("unit_id"),
        "property_id",
        "building_name",
        col("lat").alias("latitude"),
        col("lon").alias("longitude"),
        "street_address",
        "city",
        "state",
        "zip",
        expr("IF(property_type = 'Comp', subject_id, property_id) AS subject_id"),
        "deposit",
        enter_date.alias("enter_market"),
        "exit_market",
        days_on_market.alias("days_on_market"),
        rental.effective_price().alias("effective_price"),
        rental.per_sqft(rental.effective_price()).alias("effective_price_per_sqft"),
        rental.asking_price().alias("price"),
        rental.per_sqft(rental.asking_price()).alias("price_per_sqft"),
        "sqft",
        rental.leased_up().cast("int").alias("leased_up"),
        rental.is_vacant().cast("int").alias("vacant"),
        "from_date",
        "to_date",
        when(has_prices, col("period_id")).alias("period_id"),
        "property_type",
        when(has_prices, col("load_date")).alias("load_date"),
    )


def unit_history_fact(feeds: Feeds) -> DataFrame:
    """Build the fact table as of the latest periods snapshot. Duplicates and multiple subjects cause fan-out."""
    return select_fact_columns(enrich_snapshot(feeds.at_latest_of(feeds.periods)))


def rebuild_fact(warehouse: Warehouse, layer: str, target: str) -> LoadRun:
    """Replace the stored fact from the five feeds of a layer, such as ``staging.rental_units``."""
    with warehouse.audit.record(REBUILD_FACT, layer, target) as run:
        feeds = Feeds(lambda name: warehouse.read(f"{layer}.{name}").drop(*SCD.names))
        run.insert_count = warehouse.overwrite_table(target, unit_history_fact(feeds))
    return run


def refresh_star(
    warehouse: Warehouse, target: str = "gold.fact_unit_history"
) -> list[LoadRun]:
    """Load the five ``bronze`` feeds through silver and staging concurrently, then rebuild the fact table.

    Every feed is loaded only up to the periods feed's high watermark; otherwise its current rows could
    be newer than the snapshot being joined. A rerun after an interruption loads only the data missing
    from silver. If any feed fails, the rebuild is cancelled and the fact table is left unchanged.
    """
    watermark = (
        get_high_watermark(warehouse.scan_table("bronze.availability_periods"))
        or date.min
    )
    batch = Batch(warehouse)

    def load_feed(name: str) -> list[LoadRun]:
        bronze, silver, staging = (
            f"{layer}.{name}" for layer in ("bronze", "silver", "staging")
        )
        return [
            batch.step(
                BRONZE_TO_SILVER,
                partial(bronze_to_silver, until=watermark),
                bronze,
                silver,
                NATURAL_KEYS[name],
            ),
            batch.step(
                STAGE_CURRENT, stage_current, silver, staging, NATURAL_KEYS[name]
            ),
        ]

    feed_runs = run_concurrently(
        warehouse.spark,
        [partial(load_feed, name) for name in NATURAL_KEYS],
        len(NATURAL_KEYS),
    )
    fact_run = batch.step(
        REBUILD_FACT,
        rebuild_fact,
        "staging",
        target,
        needs=[f"staging.{name}" for name in NATURAL_KEYS],
    )
    return [*(run for runs in feed_runs for run in runs), fact_run]


def audit_joins(feeds: Feeds) -> DataFrame:
    """Report unmatched period counts and the expected fact table row count for each snapshot.

    Join cardinality is computed by multiplying per-key match counts, without running the full join.
    """
    comp_bridge = build_comp_bridge(feeds.portfolio).selectExpr(
        "comp_id AS property_id", "load_date", "true AS is_link"
    )
    property_match_counts = (
        comp_bridge.union(feeds.properties.selectExpr(*PROPERTY_SNAPSHOT_KEY, "false"))
        .groupBy(*PROPERTY_SNAPSHOT_KEY)
        .agg(
            expr("count_if(is_link) AS links"),
            expr("count_if(NOT is_link) AS properties"),
        )
    )
    unit_counts = (
        lookup_join(
            feeds.units.groupBy("unit_id", *PROPERTY_SNAPSHOT_KEY).agg(
                count("*").alias("copies")
            ),
            property_match_counts,
            PROPERTY_SNAPSHOT_KEY,
        )
        .groupBy(col("unit_id").alias(UNIT_KEY), "load_date")
        .agg(
            expr(
                "sum(copies * greatest(links, 1) * greatest(properties, 1)) AS unit_rows"
            ),
            expr("count_if(properties > 0) = 0 AS homeless"),
        )
    )
    period_counts = feeds.periods.groupBy(*PERIOD_SNAPSHOT_KEY).agg(
        count("*").alias("copies")
    )
    return (
        lookup_join(
            period_counts.join(
                get_period_bounds(feeds.history), PERIOD_SNAPSHOT_KEY, "left"
            ),
            unit_counts,
            UNIT_SNAPSHOT_KEY,
        )
        .groupBy("load_date")
        .agg(
            expr("sum(copies) AS period_rows"),
            expr("sum(IF(price_rows IS NULL, copies, 0)) AS without_history"),
            expr("sum(IF(unit_rows IS NULL, copies, 0)) AS without_unit"),
            expr("sum(IF(homeless, copies, 0)) AS without_property"),
            expr(
                "sum(copies * coalesce(price_rows, 1) * coalesce(unit_rows, 1)) AS fact_rows"
            ),
        )
    )


def build_unit_dimension(units: DataFrame) -> DataFrame:
    """Build the SCD Type 2 unit dimension with surrogate keys, skipping dates where a unit's rows conflict."""
    valid_units = get_valid_rows(units, ["unit_id", "load_date"])
    history = scd2_backfill(
        to_scd_versions(valid_units, "unit_id", "load_date"), "unit_id", screened=True
    )
    return add_surrogate_key(history, "unit_id")


def assign_unit_versions(prices: DataFrame, dimension: DataFrame) -> DataFrame:
    """Join each price row to the unit version valid on its ``from_date`` (``match_kind`` is ``in_force``).

    Rows that predate the unit's history get the ``earliest`` version; those with no date or unit get ``none``.
    The point-in-time lookup uses one sorted array of versions per unit, with at most one entry per load date.
    """
    version = struct(
        col(SCD.valid_from).alias("version_from"), "sqft", SCD.surrogate_key
    )
    unit_versions = dimension.groupBy(col("unit_id").alias(UNIT_KEY)).agg(
        sort_array(collect_list(version)).alias("timeline")
    )
    started_version_count = expr(
        "IF(from_date IS NULL, NULL, array_size(filter(timeline, v -> v.version_from <= from_date)))"
    )
    joined_df = salted_join(prices, unit_versions, [UNIT_KEY]).withColumn(
        "started", started_version_count
    )
    return joined_df.selectExpr(
        *prices.columns,
        "CASE WHEN started > 0 THEN 'in_force' WHEN started = 0 THEN 'earliest' ELSE 'none' END AS match_kind",
        "get(timeline, IF(started = 0, 0, started - 1)) AS version",
    ).select(*prices.columns, "match_kind", "version.*")
