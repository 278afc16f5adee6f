"""Split an accumulated table into its original deliveries (load batches).

An empty table counts as one empty delivery, so that loading it still creates the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, when

from tierhouse.functions.dates import date_literal, parse_load_date
from tierhouse.functions.names import column
from tierhouse.operators.watermarks import get_load_dates, get_snapshot_at
from tierhouse.session import collect_metadata


def split_by_delivery(
    df: DataFrame, delivery_column: str
) -> dict[int | None, DataFrame]:
    """Return a mapping from each delivery ID to its rows, in ascending order."""
    delivery_col = column(delivery_column)
    delivery_ids = [
        delivery_id
        for (delivery_id,) in collect_metadata(
            df.select(delivery_col).distinct(), "deliveries"
        )
    ]
    if None in delivery_ids:
        raise ValueError(f"some rows have no {delivery_column}")
    return {
        delivery_id: df.filter(delivery_col == delivery_id)
        for delivery_id in sorted(delivery_ids)
    } or {None: df}


def split_by_date(df: DataFrame, date_column: str = "load_date") -> list[DataFrame]:
    """Return one DataFrame per load date, in ascending order."""
    return [
        get_snapshot_at(df, load_date, date_column)
        for load_date in get_load_dates(df, date_column) or [None]
    ]


def bucket_load_dates(
    df: DataFrame, num_buckets: int, date_column: str = "load_date"
) -> Column:
    """Return a delivery ID column that groups consecutive load dates into buckets with roughly equal date counts."""
    load_dates = get_load_dates(df, date_column)
    load_date = parse_load_date(df, date_column)
    boundaries = (
        {load_dates[len(load_dates) * i // num_buckets] for i in range(1, num_buckets)}
        if load_dates
        else set()
    )
    return sum(
        (
            when(load_date >= date_literal(boundary), 1).otherwise(0)
            for boundary in sorted(boundaries)
        ),
        lit(0),
    )
