"""Date dimension loads, and a view that adds relative date columns."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from tierhouse.operators import calendars
from tierhouse.operators.calendars import CALENDAR_END, CALENDAR_START
from tierhouse.plans.tables import restate_date_range
from tierhouse.sources.audit import LoadRun
from tierhouse.sources.warehouse import Warehouse


def load_calendar(
    warehouse: Warehouse,
    target: str,
    start: date = CALENDAR_START,
    end: date = CALENDAR_END,
) -> LoadRun:
    """Rebuild the reporting date dimension for an inclusive date range."""
    with warehouse.audit.record("date_dimension", None, target) as run:
        run.insert_count = warehouse.overwrite_table(
            target, calendars.build_date_dimension(warehouse.spark, start, end)
        )
    return run


def extend_fiscal_calendar(
    warehouse: Warehouse, target: str, start: date, end: date
) -> LoadRun:
    """Insert or replace an inclusive date range in the fiscal calendar, leaving other dates unchanged."""
    warehouse.attach(
        "generated.fiscal_dates",
        calendars.build_fiscal_date_dimension(warehouse.spark, start, end),
    )
    return restate_date_range(
        warehouse, "generated.fiscal_dates", target, "date", start, end, by_month=False
    )


def register_relative_view(
    warehouse: Warehouse, calendar_table: str, view_name: str, today: date | None = None
) -> DataFrame:
    """Register a SQL view of a calendar table with columns relative to ``today`` (the current date by default).

    If the warehouse is in the catalog, the view is persistent and reflects later loads; otherwise it is temporary.
    """
    if warehouse.catalog_prefix is None:
        calendars.add_relative_date_columns(
            warehouse.read(calendar_table), today
        ).createOrReplaceTempView(view_name)
        return warehouse.spark.table(view_name)
    columns_sql = ", ".join(calendars.relative_date_exprs(today))
    warehouse.create_view(
        view_name, f"SELECT *, {columns_sql} FROM {warehouse.sql_name(calendar_table)}"
    )
    return warehouse.spark.table(warehouse.sql_name(view_name))
