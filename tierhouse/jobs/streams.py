"""Jobs that backfill the streaming loads by replaying stored inputs, restarting after each delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, pmod, xxhash64

from tierhouse.operators.deliveries import bucket_load_dates
from tierhouse.operators.versions import SCD
from tierhouse.sources.inputs import read_input
from tierhouse.sources.warehouse import Warehouse
from tierhouse.streaming import ingest, tables
from tierhouse.streaming.landing import DeliveryReplay, run_replays
from tierhouse.streaming.monitor import load_monitor_stream
from tierhouse.streaming.unit_prices import unit_prices_stream

NUM_MICRO_BATCHES = 3


def _replay_in_date_order(
    rows: DataFrame, num_batches: int = NUM_MICRO_BATCHES
) -> DeliveryReplay:
    return DeliveryReplay(rows, bucket_load_dates(rows, num_batches))


def _replay_out_of_order(rows: DataFrame) -> DeliveryReplay:
    return DeliveryReplay(rows, pmod(xxhash64("*"), NUM_MICRO_BATCHES))


def stream_bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the silver lease history from a stream of deliveries, tracking progress per lease."""
    warehouse = Warehouse.scratch(spark)
    run_replays(
        lambda leases: tables.bronze_to_silver_stream(
            leases, warehouse, "silver.leases", "lease_id", "batch_no"
        ),
        DeliveryReplay(read_input(spark, data_dir, "bronze_leases"), col("batch_no")),
    )
    return warehouse.read("silver.leases")


def stream_scd2_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the SCD2 property dimension as snapshots arrive."""
    warehouse = Warehouse.scratch(spark)
    run_replays(
        lambda properties: tables.scd2_dimension_stream(
            properties, warehouse, "gold.dim_property", "property_id"
        ),
        _replay_in_date_order(read_input(spark, data_dir, "rental_properties")),
    )
    return warehouse.read("gold.dim_property").drop(SCD.hash)


def stream_fact_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each price fact exactly once from a stream of full snapshots."""
    warehouse = Warehouse.scratch(spark)
    run_replays(
        lambda prices: tables.fact_append_stream(prices, warehouse, "gold.fact_price"),
        _replay_in_date_order(read_input(spark, data_dir, "availability_history")),
    )
    return warehouse.read("gold.fact_price")


def stream_latest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each unit's latest values from an out-of-order stream."""
    warehouse = Warehouse.scratch(spark)
    run_replays(
        lambda units: tables.latest_values_stream(
            units, warehouse, "gold.units", "unit_id"
        ),
        _replay_out_of_order(read_input(spark, data_dir, "rental_units")),
    )
    return warehouse.read("gold.units")


def stream_unit_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the period and price streams with the static units table, with periods arriving ahead of prices."""
    warehouse = Warehouse.scratch(spark)
    warehouse.attach("gold.units", read_input(spark, data_dir, "rental_units"))
    run_replays(
        lambda periods, prices: unit_prices_stream(
            periods, prices, warehouse, "gold.units", "gold.fact_unit_price"
        ),
        _replay_in_date_order(
            read_input(spark, data_dir, "availability_periods"), NUM_MICRO_BATCHES - 1
        ),
        _replay_in_date_order(read_input(spark, data_dir, "availability_history")),
    )
    return warehouse.read("gold.fact_unit_price")


def stream_landing_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route landed ``erp`` lines into bronze, and report each feed's lines and columns by date."""
    warehouse = Warehouse.scratch(spark)
    run_replays(
        lambda lines: ingest.ingest_lines_stream(
            lines, warehouse, "landed.erp", feed_prefix="erp_"
        ),
        _replay_out_of_order(read_input(spark, data_dir, "landed_lines")),
    )
    return ingest.summarize_feeds(ingest.read_routed_lines(warehouse, "landed.erp"))


def stream_load_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly metrics per load type from the audit log stream."""
    warehouse = Warehouse.scratch(spark)
    run_replays(
        lambda load_log: load_monitor_stream(
            load_log, warehouse, "monitor.hourly_loads"
        ),
        _replay_out_of_order(read_input(spark, data_dir, "load_log")),
    )
    return warehouse.read("monitor.hourly_loads")
