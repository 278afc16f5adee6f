"""Load date and watermark filters. Dates are compared as literals so that scans can skip files."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit

from tierhouse.functions.dates import (
    date_literal,
    is_timestamp,
    is_temporal,
    parse_load_date,
    get_column_type,
)
from tierhouse.functions.names import (
    ColumnNames,
    any_null,
    column,
    quote_all,
    resolve_keys,
)
from tierhouse.operators.joins import salted_join
from tierhouse.session import collect_metadata, create_local_df


def get_high_watermark(
    df: DataFrame | None, date_column: str = "load_date"
) -> date | None:
    """Return the latest load date, or ``None`` if the table is missing, empty or has no valid date."""
    if df is None:
        return None
    return df.agg(F.max(parse_load_date(df, date_column))).collect()[0][0]


def get_load_dates(df: DataFrame, date_column: str = "load_date") -> list[date]:
    """Return the distinct valid load dates in ascending order."""
    dates_df = df.select(parse_load_date(df, date_column)).distinct()
    return sorted(
        day for (day,) in collect_metadata(dates_df, "load dates") if day is not None
    )


def get_next_load_dates(df: DataFrame, date_column: str = "load_date") -> DataFrame:
    """Return each load date with its ``next_date`` (null for the last), with a broadcast hint.

    :func:`get_load_dates` has already checked that the list is small.
    """
    load_dates = get_load_dates(df, date_column)
    date_pairs_df = create_local_df(
        df.sparkSession,
        zip(load_dates, [*load_dates[1:], None]),
        "day date, next_date date",
    )
    return broadcast(date_pairs_df.withColumnRenamed("day", date_column))


def _to_stored_date_literal(df: DataFrame, date_column: str, day: date) -> Column:
    """Return the start of ``day`` as a literal of the column's type. Filtering on a parsed value prevents file skipping."""
    date_str = (
        day.isoformat()
        if is_temporal(df, date_column)
        else day.isoformat().replace("-", "")
    )
    return lit(date_str).cast(get_column_type(df, date_column))


def on_dates(
    df: DataFrame, load_dates: Collection[date | None], date_column: str = "load_date"
) -> Column:
    """Return a predicate for the given load dates. A ``None`` entry matches rows with a null date."""
    date_expr = column(date_column)
    non_null_dates = sorted(filter(None, load_dates))
    if non_null_dates and is_timestamp(df, date_column):
        predicate = (
            date_expr >= _to_stored_date_literal(df, date_column, non_null_dates[0])
        ) & date_expr.cast("date").isin([*map(date_literal, non_null_dates)])
    else:
        predicate = date_expr.isin(
            [_to_stored_date_literal(df, date_column, day) for day in non_null_dates]
        )
    return predicate | date_expr.isNull() if None in load_dates else predicate


def after_watermark(
    df: DataFrame, watermark: date | None, date_column: str = "load_date"
) -> Column:
    """Return a predicate for rows dated strictly after the watermark, or for all rows if it is ``None``."""
    if watermark is None:
        return lit(True)
    pushdown_predicate = column(date_column) >= _to_stored_date_literal(
        df, date_column, watermark
    )
    return pushdown_predicate & (
        parse_load_date(df, date_column) > date_literal(watermark)
    )


def filter_after_watermark(
    df: DataFrame, watermark: date | None, date_column: str = "load_date"
) -> DataFrame:
    """Keep the rows dated strictly after the watermark, excluding same-day, late-arriving and undated rows."""
    return df.filter(after_watermark(df, watermark, date_column))


def get_snapshot_at(
    df: DataFrame, load_date: date | None, date_column: str = "load_date"
) -> DataFrame:
    """Return the rows for ``load_date``, or no rows if it is ``None``."""
    return df.filter(on_dates(df, [load_date] if load_date else [], date_column))


def get_latest_snapshot(df: DataFrame, date_column: str = "load_date") -> DataFrame:
    """Return all rows of the table's latest load. Keys absent from that load are excluded.

    A timestamp column is compared at full precision to distinguish loads on the same day.
    """
    if is_timestamp(df, date_column):
        return df.filter(
            column(date_column) == df.select(F.max(column(date_column))).scalar()
        )
    return get_snapshot_at(df, get_high_watermark(df, date_column), date_column)


def get_latest_per_key(
    df: DataFrame, keys: ColumnNames, date_column: str = "load_date"
) -> DataFrame:
    """Return all rows from each key's latest load date. Rows with a null in any key column are always kept."""
    keys = resolve_keys(df, keys)
    load_date = parse_load_date(df, date_column)
    latest_dates_df = df.groupBy(*quote_all(keys)).agg(
        F.max(load_date).alias("elt_latest")
    )
    predicate = any_null(keys) | load_date.eqNullSafe(col("elt_latest"))
    return salted_join(df, latest_dates_df, keys).filter(predicate).drop("elt_latest")
