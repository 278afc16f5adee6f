"""Build unit price facts by joining two streams, either of which may lag behind the other."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tierhouse.operators.joins import hot_keys, salted_join
from tierhouse.rental import feeds as rental
from tierhouse.rental.feeds import PERIOD_KEY, get_unit_attributes
from tierhouse.rental.star import PERIOD_SNAPSHOT_KEY, UNIT_SNAPSHOT_KEY
from tierhouse.session import run_concurrently
from tierhouse.sources.warehouse import Warehouse
from tierhouse.streaming.inbox import Inbox
from tierhouse.streaming.landing import start_foreach_batch


def build_price_facts(
    period_prices_df: DataFrame,
    units_df: DataFrame,
    hot_unit_keys: Sequence[int] | None = None,
) -> DataFrame:
    """Enrich joined period and price rows with unit square footage and select the fact columns."""
    return salted_join(
        period_prices_df,
        get_unit_attributes(units_df, "sqft", by=("load_date",)),
        UNIT_SNAPSHOT_KEY,
        hot=hot_unit_keys,
    ).select(
        *PERIOD_KEY,
        "load_date",
        "from_date",
        "to_date",
        "exit_market",
        "deposit",
        rental.asking_price().alias("price"),
        "sqft",
        rental.per_sqft(rental.asking_price()).alias("price_per_sqft"),
        rental.is_vacant().cast("int").alias("vacant"),
    )


def unit_prices_stream(
    period_stream_df: DataFrame,
    price_stream_df: DataFrame,
    warehouse: Warehouse,
    units_table: str,
    target: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append one fact for each distinct pair of period and price rows, joined on period and load date.

    A fact is appended once both rows have arrived, and each micro-batch reads only the affected load
    dates. ``units_table`` names the stored unit dimension, which is reloaded for each micro-batch.
    """

    def process_batch(batch_df: DataFrame) -> None:
        with warehouse.audit.record("append_facts", f"stream.{target}", target) as run:
            inbox = Inbox(warehouse, target)
            received_df = inbox.receive(batch_df, col("load_date").cast("string"))
            if received_df is None:
                return
            periods_df = received_df.filter("is_period").select(
                *period_stream_df.columns, "is_new"
            )
            prices_df = received_df.filter("NOT is_period").select(
                *price_stream_df.columns, "is_new"
            )
            skew_checks = [
                (prices_df, PERIOD_SNAPSHOT_KEY),
                (periods_df, PERIOD_SNAPSHOT_KEY),
                (received_df, UNIT_SNAPSHOT_KEY),
            ]
            hot_price_keys, hot_period_keys, hot_unit_keys = run_concurrently(
                warehouse.spark, [partial(hot_keys, *check) for check in skew_checks]
            )
            new_period_prices_df, existing_period_prices_df = (
                salted_join(
                    price_subset_df.drop("is_new"),
                    period_subset_df.drop("is_new"),
                    PERIOD_SNAPSHOT_KEY,
                    "inner",
                    hot=hot_price_keys,
                    many=hot_period_keys,
                )
                for period_subset_df, price_subset_df in (
                    (periods_df.filter("is_new"), prices_df),
                    (periods_df.filter("NOT is_new"), prices_df.filter("is_new")),
                )
            )
            period_prices_df = new_period_prices_df.union(existing_period_prices_df)
            units_df = warehouse.read(units_table).filter(
                col("load_date").isin([*map(date.fromisoformat, inbox.sections)])
            )
            run.insert_count = inbox.deliver(
                build_price_facts(period_prices_df, units_df, hot_unit_keys),
                append=True,
            )

    combined_stream_df = period_stream_df.withColumn(
        "is_period", lit(True)
    ).unionByName(
        price_stream_df.withColumn("is_period", lit(False)), allowMissingColumns=True
    )
    return start_foreach_batch(
        combined_stream_df.dropna(subset=PERIOD_SNAPSHOT_KEY),
        warehouse,
        target,
        every,
        process_batch,
    )
