"""Jobs that build silver history tables."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tierhouse.functions.schemas import conform_to_schema
from tierhouse.operators.deliveries import split_by_delivery
from tierhouse.operators.versions import SCD
from tierhouse.plans.repair import repair_history
from tierhouse.plans.silver import SilverRules, bronze_to_silver
from tierhouse.rental.feeds import UNIT_KEY
from tierhouse.sources.inputs import LEDGER_FEEDS, read_input
from tierhouse.sources.json_lines import landed_tables
from tierhouse.sources.warehouse import Warehouse

LEASE_RULES = SilverRules(delivery_column="batch_no")
FIRST_RUN_UNTIL = date(2025, 6, 9)
LEDGER_HISTORY_SCHEMA = """
    line_id bigint, feed string, id string, account string, amount string, costcenter string, currency string,
    memo string, payee string, elt_scd_hash string, elt_valid_from date, elt_valid_to date, current_record_flag int
"""


def _load_lease_deliveries(
    spark: SparkSession, data_dir: str, keys: list[str]
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    for delivery in split_by_delivery(
        read_input(spark, data_dir, "bronze_leases"), "batch_no"
    ).values():
        warehouse.attach("bronze.leases", delivery)
        bronze_to_silver(
            warehouse, "bronze.leases", "silver.leases", keys, rules=LEASE_RULES
        )
    return warehouse.read("silver.leases")


def bronze_to_silver_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load each lease delivery into a silver history table using a date watermark."""
    return _load_lease_deliveries(spark, data_dir, ["lease_id"])


def silver_load_keyless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the lease deliveries without a key, appending rows newer than the watermark."""
    return _load_lease_deliveries(spark, data_dir, [])


def silver_load_parent_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load price history keyed by unit only, so each key can have multiple current rows."""
    warehouse = Warehouse.scratch(spark)
    prices = read_input(spark, data_dir, "availability_history")
    for source_df in (prices.filter(col("load_date") <= FIRST_RUN_UNTIL), prices):
        warehouse.attach("bronze.prices", source_df)
        bronze_to_silver(warehouse, "bronze.prices", "silver.prices", UNIT_KEY)
    return warehouse.read("silver.prices")


def silver_catch_up_null_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all lease load dates in one run, with a null-safe row hash and contiguous validity intervals."""
    warehouse = Warehouse.scratch(spark)
    warehouse.attach("bronze.leases", read_input(spark, data_dir, "bronze_leases"))
    rules = replace(
        LEASE_RULES, null_token="<null>", close_at="successor", require_date=True
    )
    bronze_to_silver(
        warehouse, "bronze.leases", "silver.leases", "lease_id", rules=rules
    )
    return warehouse.read("silver.leases")


def silver_load_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the regional ledgers into one history table, handling schema drift between loads."""
    warehouse = Warehouse.scratch(spark)
    lines = read_input(spark, data_dir, "landed_lines").filter(
        col("feed").isin(LEDGER_FEEDS)
    )
    loads, malformed_df = landed_tables(
        lines, by="load_date", required=["id"], reserved=SCD.names
    )
    warehouse.table("silver.ledger").set_aside(malformed_df)
    for source_df in loads.values():
        warehouse.attach("bronze.ledger", source_df)
        bronze_to_silver(
            warehouse,
            "bronze.ledger",
            "silver.ledger",
            "feed, id",
            rules=SilverRules(unhashed=("line_id",)),
        )
    return conform_to_schema(
        warehouse.read("silver.ledger") if loads else lines,
        StructType.fromDDL(LEDGER_HISTORY_SCHEMA),
    )


def late_row_history_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge late-arriving and corrected lease rows into the existing history instead of dropping them."""
    warehouse = Warehouse.scratch(spark)
    for delivery in split_by_delivery(
        read_input(spark, data_dir, "bronze_leases"), "batch_no"
    ).values():
        warehouse.attach("bronze.leases", delivery)
        repair_history(
            warehouse, "bronze.leases", "silver.leases", "lease_id", "batch_no"
        )
    history = warehouse.read("silver.leases")
    return history.select(
        "lease_id",
        "elt_scd_hash",
        "elt_valid_from",
        "elt_valid_to",
        "current_record_flag",
    )
