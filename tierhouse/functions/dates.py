"""Strict date parsing and week arithmetic, independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_add,
    datediff,
    dayofweek,
    expr,
    floor,
    get,
    lit,
    make_timestamp_ntz,
    split,
    trunc,
    try_make_timestamp_ntz,
    when,
)
from pyspark.sql.types import DataType, DateType, TimestampNTZType, TimestampType

from tierhouse.functions.names import quote, resolve

SHEET_TIME_PATTERN = r"\A[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4} [0-9]{1,2}:[0-9]{2}\z"


def parse_compact_date(col_name: str) -> Column:
    """Parse an eight-digit yyyyMMdd column as a date, returning null for invalid or padded values.

    This runs on every bronze row, and integer arithmetic is three times as fast as a date parser. The
    checks are nested because ``make_date`` raises an error on invalid dates.
    """
    str_expr = f"CAST({quote(col_name)} AS STRING)"
    int_expr = f"try_cast({quote(col_name)} AS INT)"
    year = f"{int_expr} div 10000"
    month = f"{int_expr} div 100 % 100"
    day = f"{int_expr} % 100"
    format_check = f"octet_length({str_expr}) = 8 AND ({int_expr} >= 10000000 OR {str_expr} RLIKE '(?!0000)[0-9]{{8}}')"
    return expr(f"""CASE WHEN {format_check} AND {month} >= 1 AND {month} <= 12 THEN
                CASE WHEN {day} >= 1 AND {day} <= day(last_day(make_date({year}, {month}, 1)))
                     THEN make_date({year}, {month}, {day}) END
            END""")


def parse_sheet_time(text: Column) -> Column:
    """Parse a spreadsheet timestamp (M/d/yyyy H:mm), returning null for invalid or padded values."""
    month, day, year, hour, minute = (
        get(split(text, "[/ :]"), i).try_cast("int") for i in range(5)
    )
    return when(
        text.rlike(SHEET_TIME_PATTERN),
        try_make_timestamp_ntz(year, month, day, hour, minute, lit(0)),
    )


def get_column_type(df: DataFrame, col_name: str) -> DataType:
    return df.schema[resolve(df, [col_name])[0]].dataType


def is_timestamp(df: DataFrame, col_name: str) -> bool:
    return isinstance(get_column_type(df, col_name), (TimestampType, TimestampNTZType))


def is_temporal(df: DataFrame, col_name: str) -> bool:
    """Return whether a column has a date or timestamp type, which rules out malformed values."""
    return isinstance(get_column_type(df, col_name), DateType) or is_timestamp(
        df, col_name
    )


def parse_load_date(df: DataFrame, col_name: str) -> Column:
    """Convert a load date stored as a date, timestamp, or yyyyMMdd string or number to a date."""
    return (
        expr(f"CAST({quote(col_name)} AS DATE)")
        if is_temporal(df, col_name)
        else parse_compact_date(col_name)
    )


def date_literal(day: date) -> Column:
    """Return a date literal that is correct for dates in any century."""
    return expr(f"DATE '{day.isoformat()}'")


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal for a wall-clock time."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the wall-clock difference in fractional seconds, negative if ``end`` precedes ``start``."""
    return (end - start).cast("decimal(20,6)").cast("double")


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour, avoiding the session time zone conversion in ``date_trunc``."""
    zero = lit(0)
    return make_timestamp_ntz(
        F.year(timestamp),
        F.month(timestamp),
        F.day(timestamp),
        F.hour(timestamp),
        zero,
        zero,
    )


def week_of_period(day: Column, period: str) -> Column:
    """Return the week of the ``"year"`` or ``"month"``. Week 1 starts on day 1; later weeks start on Sunday."""
    period_start = trunc(day, period)
    return (
        floor((datediff(day, period_start) + dayofweek(period_start) - 1) / 7) + 1
    ).cast("int")


def end_of_week(day: Column) -> Column:
    """Return the Friday of the Sunday-to-Saturday week. A Saturday maps to the previous day."""
    return date_add(day, 6 - dayofweek(day))
