"""Date dimensions. Weeks start on Sunday and 1 January is in week 1, so a year can have up to 54 weeks."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    concat,
    date_add,
    date_format,
    dayofweek,
    dayofyear,
    last_day,
    lit,
    month,
    quarter,
    trunc,
    weekday,
    when,
)

from tierhouse.functions.dates import date_literal, end_of_week, week_of_period

# Default date range of the reporting calendar.
CALENDAR_START = date(2024, 1, 1)
CALENDAR_END = date(2040, 12, 31)


def _build_calendar(
    spark: SparkSession, start: date, end: date, columns: dict[str, Column]
) -> DataFrame:
    """Build one row per day in an inclusive range, with columns derived from ``date``. Empty if ``start > end``."""
    offsets = spark.range(max((end - start).days + 1, 0))
    days = offsets.select(
        date_add(date_literal(start), col("id").cast("int")).alias("date")
    )
    return days.select(*(expr.alias(name) for name, expr in columns.items()))


def build_date_dimension(
    spark: SparkSession, start: date = CALENDAR_START, end: date = CALENDAR_END
) -> DataFrame:
    """Build the reporting date dimension, with labels, sort keys, and month, quarter and week end dates."""
    day = col("date")
    year = F.year(day)
    week = week_of_period(day, "year")
    columns = {
        "date_key": date_format(day, "yyyyMMdd"),
        "date": day,
        "year": year,
        "month_sort": year * 100 + month(day),
        "month_num": month(day),
        "month": date_format(day, "MMMM"),
        "month_year": date_format(day, "MMM yyyy"),
        "end_of_month": last_day(day),
        "quarter_num": quarter(day),
        "quarter": date_format(day, "'Q'Q"),
        "quarter_year": date_format(day, "'Q'Q yyyy"),
        "quarter_sort": year * 100 + quarter(day),
        "end_of_quarter": last_day(add_months(trunc(day, "quarter"), 2)),
        "week_day_sort": weekday(day) + 1,
        "week_day": date_format(day, "EEEE"),
        "end_of_week": end_of_week(day),
        "week_num": week,
        "week_sort": year * 100 + week,
    }
    return _build_calendar(spark, start, end, columns)


def fiscal_year_name(day: Column) -> Column:
    return concat(lit("FY"), F.year(day))


def quarter_name(day: Column) -> Column:
    return concat(lit("Q"), quarter(day))


def year_month(day: Column) -> Column:
    return F.year(day) * 100 + month(day)


def build_fiscal_date_dimension(
    spark: SparkSession, start: date, end: date
) -> DataFrame:
    """Build the fiscal date dimension. The fiscal year is the calendar year, and only weekends count as holidays."""
    day = col("date")
    quarter_full_name = concat(lit("Quarter "), quarter(day))
    is_weekend = weekday(day) >= 5
    columns = {
        "date_sk": year_month(day) * 100 + F.day(day),
        "date": day,
        "day": F.day(day).cast("smallint"),
        "day_of_week": dayofweek(day).cast("smallint"),
        "day_of_week_full_name": date_format(day, "EEEE"),
        "day_of_week_short_name": date_format(day, "EEE"),
        "day_of_month": F.day(day).cast("smallint"),
        "day_of_year": dayofyear(day).cast("smallint"),
        "week_of_month": week_of_period(day, "month").cast("smallint"),
        "week_of_year": week_of_period(day, "year").cast("smallint"),
        "month": month(day).cast("smallint"),
        "month_full_name": date_format(day, "MMMM"),
        "month_short_name": date_format(day, "MMM"),
        "quarter": quarter(day).cast("smallint"),
        "quarter_short_name": quarter_name(day),
        "quarter_full_name": quarter_full_name,
        "year": F.year(day),
        "year_month": year_month(day),
        "month_year_name": date_format(day, "MMM yyyy"),
        "fiscal_year": F.year(day),
        "fiscal_year_name": fiscal_year_name(day),
        "fiscal_month": month(day),
        "fiscal_year_month": date_format(day, "yyyy-M"),
        "fiscal_month_full_name": date_format(day, "MMM-'FY'yyyy"),
        "fiscal_half_year_name": when(quarter(day) <= 2, "HY1").otherwise("HY2"),
        "fiscal_quarter": quarter(day).cast("string"),
        "fiscal_quarter_short_name": quarter_name(day),
        "fiscal_quarter_full_name": quarter_full_name,
        "is_weekend": is_weekend,
        "is_holiday": is_weekend,
    }
    return _build_calendar(spark, start, end, columns)


def relative_date_exprs(today: date | None = None) -> list[str]:
    """Return SQL expressions for the columns relative to ``today``, which defaults to the date at query time."""
    today_sql = f"DATE '{today.isoformat()}'" if today else "current_date()"
    return [
        f"IF(date > {today_sql}, 'Yes', 'No') AS future_date_flag",
        f"datediff(date, {today_sql}) AS relative_days",
        f"IF(trunc(date, 'month') = trunc({today_sql}, 'month'), 'Current Month', month_year) AS month_display",
        f"IF(trunc(date, 'year') = trunc({today_sql}, 'year'), 'Current Year', string(year)) AS year_display",
    ]


def add_relative_date_columns(
    calendar: DataFrame, today: date | None = None
) -> DataFrame:
    """Add the columns from :func:`relative_date_exprs` to a date dimension."""
    return calendar.selectExpr("*", *relative_date_exprs(today))
