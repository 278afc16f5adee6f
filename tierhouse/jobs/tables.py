"""Jobs that copy, merge and restate non-SCD tables, and maintain the date dimensions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tierhouse.functions.dates import date_literal
from tierhouse.operators.calendars import CALENDAR_END, CALENDAR_START
from tierhouse.operators.deliveries import split_by_date
from tierhouse.operators.joins import lookup_join
from tierhouse.operators.watermarks import get_high_watermark, get_snapshot_at
from tierhouse.plans import calendars, tables
from tierhouse.rental.feeds import PERIOD_KEY
from tierhouse.sources.inputs import read_input
from tierhouse.sources.warehouse import Warehouse


def copy_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy a table and then a view to the same target; a missing source leaves the target unchanged."""
    warehouse = Warehouse.scratch(spark)
    warehouse.attach("comp_portfolio", read_input(spark, data_dir, "comp_portfolio"))
    read_input(spark, data_dir, "availability_periods").createOrReplaceTempView(
        "v_availability_periods"
    )
    for source in ("comp_portfolio", "v_availability_periods", "absent_table"):
        tables.copy_table(warehouse, source, "mart.published")
    return warehouse.read("mart.published")


def replace_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate price intervals starting between 1 April and 15 June 2025 using the latest snapshot."""
    warehouse = Warehouse.scratch(spark)
    prices = read_input(spark, data_dir, "availability_history")
    latest_date = get_high_watermark(prices) or date.max
    warehouse.attach(
        "silver.earlier_prices",
        prices.filter(col("load_date") < date_literal(latest_date)),
    )
    warehouse.attach("silver.latest_prices", get_snapshot_at(prices, latest_date))
    tables.write_partitioned_by_month(
        warehouse, "silver.earlier_prices", "gold.prices", "from_date"
    )
    date_range = (date(2025, 4, 1), date(2025, 6, 15))
    tables.restate_date_range(
        warehouse, "silver.latest_prices", "gold.prices", "from_date", *date_range
    )
    return warehouse.read("gold.prices")


def upsert_large_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each snapshot into a table with one row per period, preserving each row's first load date."""
    warehouse = Warehouse.scratch(spark)
    periods = read_input(spark, data_dir, "availability_periods")
    for snapshot in split_by_date(
        periods.withColumn("first_load_date", col("load_date"))
    ):
        warehouse.attach("silver.periods", snapshot)
        tables.merge_into(
            warehouse,
            "silver.periods",
            "gold.periods",
            PERIOD_KEY,
            insert_only="first_load_date",
        )
    return warehouse.read("gold.periods")


def date_dimension(
    spark: SparkSession,
    data_dir: str,
    start: date = CALENDAR_START,
    end: date = CALENDAR_END,
) -> DataFrame:
    """Build the date dimension (2024 to 2040 by default) and count the price intervals starting on each day."""
    warehouse = Warehouse.scratch(spark)
    prices = read_input(spark, data_dir, "availability_history")
    calendars.load_calendar(warehouse, "gold.dim_date", start, end)
    daily_counts = prices.groupBy(col("from_date").alias("day")).agg(
        count("*").alias("price_rows")
    )
    return lookup_join(
        warehouse.read("gold.dim_date"), daily_counts, {"date": "day"}
    ).fillna({"price_rows": 0})


def fiscal_date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fiscal date dimension for 2024 to 2026, then regenerate it from the latest load date through 2030."""
    warehouse = Warehouse.scratch(spark)
    latest_date = (
        get_high_watermark(read_input(spark, data_dir, "availability_periods"))
        or date.max
    )
    for start, end in (
        (date(2024, 1, 1), date(2026, 12, 31)),
        (latest_date, date(2030, 12, 31)),
    ):
        calendars.extend_fiscal_calendar(warehouse, "gold.dim_fiscal_date", start, end)
    return warehouse.read("gold.dim_fiscal_date")


def relative_date_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the date dimension through a view with labels relative to the latest load date."""
    warehouse = Warehouse.scratch(spark)
    calendars.load_calendar(warehouse, "gold.dim_date")
    as_of_date = get_high_watermark(read_input(spark, data_dir, "availability_periods"))
    view_df = calendars.register_relative_view(
        warehouse, "gold.dim_date", "relative_dates", as_of_date
    )
    return view_df.select(
        "date", "future_date_flag", "relative_days", "month_display", "year_display"
    )
