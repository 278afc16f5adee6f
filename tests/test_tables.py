"""Tests for table merges, copies, restatements and date dimensions."""

from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException

from tests.compare import assert_rows_equal, collect_rows
from tierhouse import LoadFailed, Warehouse
from tierhouse.operators.calendars import (
    build_date_dimension,
    build_fiscal_date_dimension,
)
from tierhouse.operators.merge import upsert
from tierhouse.plans import calendars, tables

TWO_VALUE_SCHEMA = "id int, a string, b string"


@pytest.mark.parametrize("unique_target", [False, True])
def test_upsert_overwrites_with_nulls_inserts_and_never_deletes(frame, unique_target):
    target_df = frame(
        TWO_VALUE_SCHEMA, (1, "old", "old"), (2, "old", "old"), (None, "old", "old")
    )
    source_df = frame(
        TWO_VALUE_SCHEMA, (1, None, "new"), (3, "new", "new"), (3, "new", "new")
    )
    unmatched = [(2, "old", "old"), (None, "old", "old"), (3, "new", "new")]
    cases = [
        ({}, (1, None, "new")),
        ({"update": "b"}, (1, "old", "new")),
        ({"insert_only": "B"}, (1, None, "old")),
    ]
    for options, matched in cases:
        assert_rows_equal(
            upsert(target_df, source_df, "id", **options, unique_target=unique_target),
            [matched, *unmatched],
        )


def test_upsert_raises_on_conflicting_source_rows(frame):
    with pytest.raises(
        SparkRuntimeException, match='conflicting rows for one key: {"id":1}'
    ):
        upsert(
            frame(TWO_VALUE_SCHEMA),
            frame(TWO_VALUE_SCHEMA, (1, "x", None), (1, None, "x")),
            "id",
        ).collect()


def test_merge_keeps_target_duplicates_quarantines_conflicts_and_is_atomic(
    warehouse, frame, stop_before_publishing
):
    initial_rows = [(1, "old", None), (1, "old", None), (2, "old", None)]
    warehouse.overwrite_table("t", frame(TWO_VALUE_SCHEMA, *initial_rows))
    warehouse.attach(
        "s", frame(TWO_VALUE_SCHEMA, (1, "new", None), (2, "x", None), (2, "y", None))
    )
    stop_before_publishing("t")
    with pytest.raises(LoadFailed):
        tables.merge_into(warehouse, "s", "t", "id")
    assert_rows_equal(warehouse.read("t"), initial_rows)
    tables.merge_into(warehouse, "s", "t", "id")
    assert_rows_equal(
        warehouse.read("t"), [(1, "new", None), (1, "new", None), (2, "old", None)]
    )
    assert_rows_equal(warehouse.read("t__quarantine").select("a"), [("x",), ("y",)])


def test_copy_reports_missing_source_and_leaves_target_unchanged(warehouse, frame):
    warehouse.overwrite_table("t", frame("a int", (1,)))
    run = tables.copy_table(warehouse, "absent", "t")
    assert run.status == "Cancelled" and "absent does not exist" in run.error_message
    assert_rows_equal(warehouse.read("t"), [(1,)])


def test_reload_copies_current_rows_from_tables_matching_literal_prefix(
    spark, warehouse, frame, tmp_path
):
    lake = Warehouse(spark, str(tmp_path / "lake"))
    df = frame("id int, current_record_flag int", (1, 1), (2, 0))
    for name in ("sf_unit", "sf_building", "sfx_comp"):
        lake.overwrite_table(name, df)
    warehouse.overwrite_table("unit", df)
    runs = tables.reload_by_prefix(lake, warehouse, "sf_")
    assert [(run.target_object, run.first_run) for run in runs] == [
        ("building", True),
        ("unit", False),
    ]
    assert_rows_equal(warehouse.read("unit"), [(1, 1)])


def test_reload_finds_tables_in_a_catalog_database(spark, warehouse, frame, tmp_path):
    spark.sql(f"CREATE DATABASE reload_lake LOCATION '{tmp_path}/lake'")
    frame("id int, current_record_flag int", (1, 1)).write.saveAsTable(
        "reload_lake.sf_unit"
    )
    tables.reload_by_prefix(warehouse, warehouse, "reload_lake.sf_", "mart.")
    assert warehouse.list_tables() == ["mart.unit"]


def test_restatement_rewrites_only_affected_month_partitions(warehouse, frame):
    days = [
        date(2025, 3, 31),
        date(2025, 4, 1),
        date(2025, 5, 5),
        date(2025, 6, 15),
        date(2025, 6, 16),
        None,
    ]
    warehouse.attach(
        "old", frame("day date, value string", *((day, "old") for day in days))
    )
    warehouse.attach(
        "new", frame("value string, day date", ("new", days[3]), ("outside", days[4]))
    )
    tables.write_partitioned_by_month(warehouse, "old", "t", "day")
    initial_files = set(warehouse.read("t").inputFiles())
    for _ in range(2):
        tables.restate_date_range(warehouse, "new", "t", "day", days[1], days[3])
        assert_rows_equal(
            warehouse.read("t"),
            [(days[0], "old"), (days[3], "new"), (days[4], "old"), (None, "old")],
        )
    assert len(initial_files & set(warehouse.read("t").inputFiles())) == 2


def test_weeks_start_on_sunday_and_end_on_friday(spark):
    expected = [
        (date(2024, 1, 1), 1, 1, 1, date(2024, 1, 5), date(2024, 3, 31)),
        (date(2024, 1, 6), 1, 1, 6, date(2024, 1, 5), date(2024, 3, 31)),
        (date(2024, 1, 7), 2, 2, 7, date(2024, 1, 12), date(2024, 3, 31)),
        (date(2024, 2, 29), 9, 5, 4, date(2024, 3, 1), date(2024, 3, 31)),
        (date(2028, 12, 31), 54, 6, 7, date(2029, 1, 5), date(2028, 12, 31)),
    ]
    calendar_df = build_date_dimension(spark)
    joined_df = calendar_df.join(
        build_fiscal_date_dimension(spark, date(2024, 1, 1), date(2028, 12, 31)), "date"
    )
    actual = collect_rows(
        joined_df,
        "date",
        "week_num",
        "week_of_month",
        "week_day_sort",
        "end_of_week",
        "end_of_quarter",
    )
    assert set(expected) < set(actual)
    assert (calendar_df.count(), len(calendar_df.columns)) == (6210, 18)


def test_fiscal_calendar_extends_incrementally(warehouse):
    for start_day, end_day in ((1, 10), (5, 12), (20, 15)):
        calendars.extend_fiscal_calendar(
            warehouse, "dates", date(2024, 1, start_day), date(2024, 1, end_day)
        )
    assert_rows_equal(warehouse.read("dates").select("day"), zip(range(1, 13)))


def test_relative_view_uses_current_date_and_is_not_materialized(spark, warehouse):
    year = date.today().year
    calendars.load_calendar(
        warehouse, "dates", date(year - 1, 12, 1), date(year + 1, 1, 31)
    )
    calendars.register_relative_view(warehouse, "dates", "dates_today")
    today_df = spark.sql("SELECT * FROM dates_today WHERE date = current_date")
    actual = collect_rows(
        today_df, "future_date_flag", "relative_days", "month_display", "year_display"
    )
    assert actual == [("No", 0, "Current Month", "Current Year")]
    assert "relative_days" not in warehouse.read("dates").columns
