"""Jobs that build the rental star schema and run rental market analytics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tierhouse.operators.calendars import CALENDAR_END, CALENDAR_START
from tierhouse.operators.watermarks import get_high_watermark, get_latest_snapshot
from tierhouse.plans.batch import require_success
from tierhouse.rental import market, models, star
from tierhouse.rental.feeds import NATURAL_KEYS, PERIOD_KEY, Feeds
from tierhouse.sources.inputs import read_input
from tierhouse.sources.warehouse import Warehouse


def _create_warehouse_with_feeds(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    for name in NATURAL_KEYS:
        warehouse.attach(f"bronze.{name}", read_input(spark, data_dir, name))
    return warehouse


def unit_history_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the unit history fact table from the latest snapshot of the five feeds."""
    warehouse = _create_warehouse_with_feeds(spark, data_dir)
    star.rebuild_fact(warehouse, "bronze", "gold.fact_unit_history")
    return warehouse.read("gold.fact_unit_history")


def rental_star_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all five feeds through silver and staging, then rebuild the fact table from staging."""
    warehouse = _create_warehouse_with_feeds(spark, data_dir)
    require_success(star.refresh_star(warehouse, "gold.fact_unit_history"))
    return warehouse.read("gold.fact_unit_history")


def star_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unmatched period counts and join fan-out in the star schema, per snapshot."""
    return star.audit_joins(Feeds.read(spark, data_dir))


def fact_surrogate_key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the surrogate key of the unit version valid as of each price row's start date."""
    feeds = Feeds.read(spark, data_dir)
    prices = feeds.history.select(*PERIOD_KEY, "load_date", "from_date", "price")
    return star.assign_unit_versions(prices, star.build_unit_dimension(feeds.units))


def comp_rent_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark each subject property's rent per square foot against its comparable properties."""
    feeds = Feeds.read(spark, data_dir)
    return market.benchmark_against_comps(feeds.at_latest_of(feeds.history))


def rent_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up effective rents by state and fiscal period, with subtotals."""
    feeds = Feeds.read(spark, data_dir)
    return market.build_rent_rollup(feeds.at_latest_of(feeds.history))


def daily_units_on_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the units on the market per city and calendar day, up to the latest load date."""
    feeds = Feeds.read(spark, data_dir)
    latest_date = get_high_watermark(feeds.periods)
    return market.count_units_on_market(
        feeds.at(latest_date),
        CALENDAR_START,
        min(latest_date or CALENDAR_END, CALENDAR_END),
    )


def property_vacancy_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each property's available and recently leased units across all snapshots."""
    feeds = Feeds.read(spark, data_dir)
    return market.compute_vacancy_trend(feeds.units, feeds.periods)


def weekly_leasing_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many units left the market each week and their time on market, by bedroom count."""
    feeds = Feeds.read(spark, data_dir)
    return market.compute_leasing_velocity(feeds.at_latest_of(feeds.periods))


def period_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize asking price changes per availability period."""
    return market.summarize_price_changes(
        get_latest_snapshot(read_input(spark, data_dir, "availability_history"))
    )


def approx_rent_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of rent per square foot by snapshot and bedroom count."""
    feeds = Feeds.read(spark, data_dir)
    return market.estimate_rent_quantiles(feeds.history, feeds.units)


def comp_market_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster properties into markets using the connected components of the latest comp graph."""
    return market.find_market_clusters(
        get_latest_snapshot(read_input(spark, data_dir, "comp_portfolio"))
    )


def lease_renewal_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each renewal chain to its original lease, giving each tenancy one durable key."""
    return market.resolve_renewal_chains(read_input(spark, data_dir, "bronze_leases"))


def rent_estimate_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 4, 1)
) -> DataFrame:
    """Train on listings before the cutoff and predict rents for units listed since then."""
    feeds = Feeds.read(spark, data_dir)
    return models.estimate_rents(feeds.at_latest_of(feeds.history), cutoff)


def lease_up_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 3, 1)
) -> DataFrame:
    """Train on earlier listings and predict the probability that a new listing is leased within 30 days."""
    feeds = Feeds.read(spark, data_dir)
    latest_date = get_high_watermark(feeds.periods)
    return models.predict_lease_up(feeds.at(latest_date), latest_date or cutoff, cutoff)
