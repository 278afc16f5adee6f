"""Jobs that build gold dimensions and facts."""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tierhouse.functions.dates import date_literal
from tierhouse.operators.deliveries import split_by_date, split_by_delivery
from tierhouse.operators.unions import union_all
from tierhouse.operators.versions import (
    SCD,
    add_surrogate_key,
    to_scd_versions,
    add_scd_columns,
)
from tierhouse.operators.watermarks import get_latest_per_key, get_load_dates
from tierhouse.plans import gold
from tierhouse.plans.nightly import bronze_to_gold
from tierhouse.plans.silver import SilverRules
from tierhouse.plans.tables import append_table, copy_table
from tierhouse.rental.feeds import PERIOD_KEY
from tierhouse.sources.inputs import read_input
from tierhouse.sources.scratch import materialize, new_scratch_path
from tierhouse.sources.warehouse import Warehouse

FIRST_RUN_UNTIL = date(2025, 6, 9)
# Pre-aggregate prices to one row per unit and date, so units with many price rows do not skew the join.
PROPERTY_PRICES_SQL = """
    SELECT property_id, load_date, sum(price_rows) AS price_rows, count(*) AS units,
        double(sum(total)) / nullif(sum(priced), 0) AS avg_price
    FROM (
        SELECT building_availability_id AS unit_id, load_date, count(*) AS price_rows, count(price) AS priced,
            sum(price) AS total
        FROM {fact} GROUP BY ALL
    )
    LEFT JOIN (SELECT unit_id, max(property_id) AS property_id FROM {dimension} GROUP BY unit_id) USING (unit_id)
    GROUP BY property_id, load_date
"""


def gold_stage_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the latest rows per unit and lease, with deterministic surrogate keys."""
    warehouse = Warehouse.scratch(spark)
    keys = "unit_id, lease_id"
    leases = add_scd_columns(
        read_input(spark, data_dir, "bronze_leases").drop("batch_no"), "load_date"
    )
    warehouse.attach(
        "silver.leases",
        get_latest_per_key(leases.dropna(subset=SCD.valid_from), keys, SCD.valid_from),
    )
    gold.stage_current(warehouse, "silver.leases", "staging.leases", keys)
    return warehouse.read("staging.leases").drop(SCD.valid_to, SCD.current)


def gold_scd2_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the SCD2 unit dimension with one upsert per snapshot."""
    warehouse = Warehouse.scratch(spark)
    units = to_scd_versions(
        read_input(spark, data_dir, "rental_units"), "unit_id", "load_date"
    )
    for snapshot in split_by_date(add_surrogate_key(units, "unit_id")):
        warehouse.attach("staging.units", snapshot.drop("load_date"))
        gold.load_scd2_dimension(warehouse, "staging.units", "gold.dim_unit", "unit_id")
    return warehouse.read("gold.dim_unit")


def gold_snapshot_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the property dimension with the latest snapshot as new snapshots arrive."""
    warehouse = Warehouse.scratch(spark)
    properties = read_input(spark, data_dir, "rental_properties")
    for source_df in (
        properties.filter(col("load_date") <= FIRST_RUN_UNTIL),
        properties,
    ):
        warehouse.attach("silver.properties", source_df)
        gold.load_snapshot_dimension(
            warehouse, "silver.properties", "gold.dim_property"
        )
    return warehouse.read("gold.dim_property")


def gold_fact_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """After each snapshot, append the price rows whose row hash is not yet in the fact table."""
    warehouse = Warehouse.scratch(spark)
    prices = read_input(spark, data_dir, "availability_history")
    for load_date in get_load_dates(prices) or [date.max]:
        warehouse.attach(
            "silver.prices", prices.filter(col("load_date") <= date_literal(load_date))
        )
        gold.append_new_facts(
            warehouse,
            "silver.prices",
            "gold.fact_price",
            [*PERIOD_KEY, "load_date"],
            grows_by="load_date",
        )
    return warehouse.read("gold.fact_price")


def bronze_to_gold_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each lease delivery through silver and staging into an SCD2 dimension."""
    warehouse = Warehouse.scratch(spark)
    rules = SilverRules(delivery_column="batch_no", require_date=True, require_key=True)
    for batch_no, delivery in split_by_delivery(
        read_input(spark, data_dir, "bronze_leases"), "batch_no"
    ).items():
        warehouse.attach("bronze.leases", delivery)
        bronze_to_gold(
            warehouse.in_batch(f"delivery {batch_no}"),
            "bronze.leases",
            "leases",
            "lease_id",
            rules=rules,
        )
    return warehouse.read("gold.leases")


def scd2_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the full SCD2 history of availability periods from all snapshots in one run."""
    warehouse = Warehouse.scratch(spark)
    periods = read_input(spark, data_dir, "availability_periods")
    warehouse.attach(
        "staging.periods",
        to_scd_versions(periods, PERIOD_KEY, "load_date").drop("load_date"),
    )
    gold.backfill_dimension(warehouse, "staging.periods", "gold.dim_period", PERIOD_KEY)
    return warehouse.read("gold.dim_period")


def scd2_with_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD2 unit history, soft-deleting units that are no longer in the feed."""
    warehouse = Warehouse.scratch(spark)
    warehouse.attach("bronze.units", read_input(spark, data_dir, "rental_units"))
    gold.rebuild_from_snapshots(warehouse, "bronze.units", "gold.dim_unit", "unit_id")
    return warehouse.read("gold.dim_unit")


def publish_gold_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a fact and a dimension twice, querying the same persistent catalog view over them after each load."""
    warehouse = Warehouse(
        spark,
        new_scratch_path(spark, "warehouse"),
        catalog_prefix=f"run_{uuid.uuid4().hex}_",
    )
    prices, units = (
        read_input(spark, data_dir, name)
        for name in ("availability_history", "rental_units")
    )
    in_first_load = col("load_date") <= FIRST_RUN_UNTIL
    results = []
    loads = [
        (prices.filter(in_first_load), units.filter(in_first_load).drop("floor_plan")),
        (prices.filter(~in_first_load), units),
    ]
    for load_no, (new_prices, cumulative_units) in enumerate(loads, start=1):
        warehouse.attach("bronze.prices", new_prices)
        warehouse.attach("bronze.units", cumulative_units)
        append_table(warehouse, "bronze.prices", "gold.fact_price")
        copy_table(warehouse, "bronze.units", "silver.units")
        gold.load_snapshot_dimension(warehouse, "silver.units", "gold.dim_unit")
        if load_no == 1:
            names = {
                "fact": warehouse.sql_name("gold.fact_price"),
                "dimension": warehouse.sql_name("gold.dim_unit"),
            }
            warehouse.create_view(
                "gold.vw_property_prices", PROPERTY_PRICES_SQL.format(**names)
            )
        view_df = spark.sql(
            f"SELECT {load_no} AS load_no, * FROM {warehouse.sql_name('gold.vw_property_prices')}"
        )
        results.append(materialize(view_df, "reading"))
    return union_all(results)
