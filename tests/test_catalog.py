"""Tests for SQL catalog access, partitioned tables and the row counts logged by basic loads."""

import uuid
from datetime import date

import pytest

from tests.compare import assert_rows_equal, collect_rows
from tests.storage import corrupt_files
from tierhouse import LoadFailed, Warehouse
from tierhouse.plans import calendars, tables
from tierhouse.plans.silver import bronze_to_silver


@pytest.fixture
def published(spark, tmp_path):
    return Warehouse(
        spark, str(tmp_path / "ware house"), catalog_prefix=f"t{uuid.uuid4().hex}_"
    )


def test_catalog_exposes_committed_loads_and_new_columns_to_other_sessions(
    spark, published, frame, stop_before_publishing
):
    def load_silver(schema, *rows):
        published.attach(
            "bronze.t", frame(f"id int, load_date string, {schema}", *rows)
        )
        bronze_to_silver(published, "bronze.t", "silver.t", "id")

    reader_session = spark.newSession()
    table_name = f"{published.catalog_prefix}silver.t"
    load_silver("tier string", (1, "20240101", "A"))
    published.create_view(
        "gold.current", f"SELECT * FROM {table_name} WHERE current_record_flag = 1"
    )
    assert collect_rows(reader_session.table(table_name), "tier") == [("A",)]
    load_silver("tier string, note string", (1, "20240102", "B", "new"))
    stop_before_publishing("silver.t")
    with pytest.raises(LoadFailed):
        load_silver("tier string", (1, "20240103", "C"))
    assert_rows_equal(
        reader_session.table(table_name).select("tier", "note"),
        [("A", None), ("B", "new")],
    )
    assert collect_rows(
        reader_session.table(published.sql_name("gold.current")), "tier", "note"
    ) == [("B", "new")]


def test_opening_warehouse_registers_existing_tables(spark, warehouse, frame):
    warehouse.overwrite_table(
        "db.gold.odd name", frame("id int, `a b` struct<`c d`: int>", (1, None))
    )
    warehouse.overwrite_table("empty", frame("id int"))
    reopened = Warehouse(spark, warehouse.root, catalog_prefix=f"t{uuid.uuid4().hex}_")
    assert [
        spark.table(reopened.sql_name(name)).count()
        for name in ("db.gold.odd name", "empty")
    ] == [1, 0]


def test_relative_view_reflects_reloaded_calendar(spark, published):
    calendars.load_calendar(published, "gold.dates", date(2024, 1, 1), date(2024, 1, 1))
    calendars.register_relative_view(
        published, "gold.dates", "gold.relative", date(2024, 1, 1)
    )
    calendars.load_calendar(published, "gold.dates", date(2024, 1, 1), date(2024, 1, 2))
    assert_rows_equal(
        spark.table(published.sql_name("gold.relative")).select("future_date_flag"),
        [("No",), ("Yes",)],
    )


def test_partition_filter_prunes_other_partitions(spark, published, frame):
    df = frame(
        "load_date date, id int",
        (date(2024, 1, 1), 1),
        (date(2024, 1, 2), 2),
        (None, 3),
    )
    published.overwrite_table("bronze.t", df, partition_by="load_date")
    assert_rows_equal(published.read("bronze.t"), df)
    corrupt_files(
        f"{folder}/load_date=2024-01-01"
        for folder in published.table("bronze.t").folders()
    )
    for stored_df in (
        published.read("bronze.t"),
        spark.table(published.sql_name("bronze.t")),
    ):
        assert_rows_equal(
            stored_df.filter("load_date > DATE '2024-01-01'"), [(date(2024, 1, 2), 2)]
        )


def test_merge_restate_and_append_log_insert_counts(warehouse, frame):
    def attach_source(*days):
        warehouse.attach(
            "source",
            frame("id int, day date", *((day, date(2024, 1, day)) for day in days)),
        )
        return warehouse, "source"

    assert [
        tables.merge_into(*attach_source(*days), "merged", "id").insert_count
        for days in ((1, 2), (2, 3))
    ] == [2, 1]
    restate_run = tables.restate_date_range(
        *attach_source(3, 4, 9), "merged", "day", date(2024, 1, 2), date(2024, 1, 5)
    )
    assert (restate_run.insert_count, restate_run.records_processed) == (2, 3)
    assert tables.append_table(*attach_source(1, 1), "merged").insert_count == 2
