"""Dry-run jobs that preview the next load's row-level changes without writing anything."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tierhouse.functions.dates import date_literal
from tierhouse.operators import changes
from tierhouse.operators.keys import get_valid_rows
from tierhouse.operators.versions import add_row_hash
from tierhouse.operators.watermarks import (
    get_high_watermark,
    get_latest_per_key,
    get_snapshot_at,
)
from tierhouse.rental.feeds import PERIOD_KEY
from tierhouse.sources.inputs import read_input


def _split_loaded_and_incoming(
    feed: DataFrame, keys: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Add row hashes and split the feed into rows before its latest load date and rows on that date."""
    latest_date = get_high_watermark(feed) or date.max
    hashed_df = add_row_hash(feed, [*keys, "load_date"])
    return hashed_df.filter(
        col("load_date") < date_literal(latest_date)
    ), get_snapshot_at(hashed_df, latest_date)


def _get_current_and_incoming_units(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    loaded_df, incoming_df = _split_loaded_and_incoming(
        read_input(spark, data_dir, "rental_units"), ["unit_id"]
    )
    return get_latest_per_key(loaded_df, "unit_id"), incoming_df


def changed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the current unit rows that loading the latest snapshot would expire."""
    return changes.get_changed_rows(
        *_get_current_and_incoming_units(spark, data_dir), "unit_id"
    )


def untouched_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the current unit rows whose key is missing from the latest snapshot."""
    return changes.get_untouched_rows(
        *_get_current_and_incoming_units(spark, data_dir), "unit_id"
    )


def new_or_changed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rows of the latest unit snapshot that would create a new version in the unit dimension."""
    loaded_df, incoming_df = _split_loaded_and_incoming(
        read_input(spark, data_dir, "rental_units"), ["unit_id"]
    )
    # Match the actual load, which deduplicates rows and skips dates on which a unit has conflicting rows.
    current_df = get_latest_per_key(
        get_valid_rows(loaded_df, "unit_id, load_date"), "unit_id"
    )
    return changes.get_new_or_changed_rows(
        get_valid_rows(incoming_df, "unit_id"), current_df, "unit_id"
    )


def unseen_hash_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the latest price rows that a fact load matching on period key and row hash would append."""
    loaded_df, incoming_df = _split_loaded_and_incoming(
        read_input(spark, data_dir, "availability_history"), PERIOD_KEY
    )
    return changes.unseen_hash_rows(incoming_df, loaded_df, match_on=PERIOD_KEY)
