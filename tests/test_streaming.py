"""Tests for streaming loads under interruptions, restarts and duplicate batches."""

from datetime import date, datetime
from decimal import Decimal
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_rows_equal
from tierhouse.sources.inputs import SCHEMAS
from tierhouse.streaming import ingest, tables
from tierhouse.streaming.landing import read_landing_stream
from tierhouse.streaming.monitor import load_monitor_stream
from tierhouse.streaming.unit_prices import unit_prices_stream

SOURCE_SCHEMA = "id int, tier string, load_date date"


def jan(day):
    return date(2024, 1, day)


@pytest.fixture
def landing(spark, frame, tmp_path_factory):
    """Provide a factory that creates a landing directory and returns its stream and a batch writer."""

    def create_landing(schema):
        landing_dir = tmp_path_factory.mktemp("landing")
        batch_ids = count()

        def write_batch(*rows):
            frame(schema, *rows).write.parquet(f"{landing_dir}/{next(batch_ids)}")

        return read_landing_stream(spark, str(landing_dir), schema), write_batch

    return create_landing


@pytest.fixture
def run_with_a_stop(stop_before_publishing):
    def fail_and_restart(start_query, target):
        stop_before_publishing(target)
        with pytest.raises(StreamingQueryException, match="stopped"):
            start_query().awaitTermination()
        start_query().awaitTermination()

    return fail_and_restart


def test_silver_tracks_progress_per_key(warehouse, landing, run_with_a_stop):
    stream, write_batch = landing(f"{SOURCE_SCHEMA}, batch int")

    def start_query():
        return tables.bronze_to_silver_stream(
            stream, warehouse, "silver.t", "id", "batch"
        )

    second_batch = [
        (1, "late", jan(5), 2),
        (2, "B", jan(5), 2),
        (None, "A", jan(5), 2),
        (3, "undated", None, 2),
    ]
    write_batch((1, "A", jan(9), 1), (2, "A", jan(1), 1))
    write_batch(*second_batch)
    run_with_a_stop(start_query, "silver.t")
    write_batch(*second_batch)
    start_query().awaitTermination()
    history_df = warehouse.read("silver.t").select("id", "tier", "current_record_flag")
    assert_rows_equal(
        history_df, [(1, "A", 1), (2, "A", 0), (2, "B", 1), (None, "A", 1)]
    )
    assert_rows_equal(warehouse.read("silver.t__quarantine").select("id"), [(3,)])


def test_scd2_dimension_ignores_replayed_dates(warehouse, landing, run_with_a_stop):
    stream, write_batch = landing(SOURCE_SCHEMA)

    def start_query():
        return tables.scd2_dimension_stream(stream, warehouse, "gold.t", "id")

    first_batch = [(1, "A", jan(1)), (1, "B", jan(2)), (1, "B", jan(3))]
    write_batch(*first_batch)
    start_query().awaitTermination()
    write_batch(
        *first_batch,
        (1, "A", jan(4)),
        (2, "x", jan(4)),
        (2, "y", jan(4)),
        (3, "undated", None),
    )
    run_with_a_stop(start_query, "gold.t")
    assert_rows_equal(
        warehouse.read("gold.t").select("tier", "elt_valid_to"),
        [("A", jan(2)), ("B", jan(4)), ("A", date.max)],
    )
    assert warehouse.read("gold.t__quarantine").count() == 3


def test_facts_are_appended_once_and_never_rewritten(
    warehouse, landing, run_with_a_stop
):
    stream, write_batch = landing(SOURCE_SCHEMA)
    write_batch((1, None, jan(1)), (1, None, jan(2)))
    tables.fact_append_stream(stream, warehouse, "gold.t").awaitTermination()
    initial_files = set(warehouse.read("gold.t").inputFiles())
    write_batch((1, None, jan(3)), (2, None, jan(3)), (2, None, jan(3)))
    run_with_a_stop(
        lambda: tables.fact_append_stream(stream, warehouse, "gold.t"), "gold.t"
    )
    assert_rows_equal(warehouse.read("gold.t"), [(1, None, jan(1)), (2, None, jan(3))])
    assert initial_files < set(warehouse.read("gold.t").inputFiles())


def test_late_row_does_not_overwrite_newer_row_in_running_stream(warehouse, landing):
    stream, write_batch = landing(SOURCE_SCHEMA)
    query = tables.latest_values_stream(
        stream, warehouse, "gold.t", "id", every="100 milliseconds"
    )
    try:
        for row in [(1, None, jan(9)), (1, "late", jan(2))]:
            write_batch(row)
            query.processAllAvailable()
    finally:
        query.stop()
    tables.latest_values_stream(stream, warehouse, "gold.t", "id").awaitTermination()
    assert_rows_equal(warehouse.read("gold.t"), [(1, None, jan(9), jan(2))])


def test_stream_join_emits_each_match_once_regardless_of_arrival_order(
    warehouse, frame, landing, run_with_a_stop
):
    (periods, write_periods), (prices, write_prices) = (
        landing(SCHEMAS[name])
        for name in ("availability_periods", "availability_history")
    )
    warehouse.attach(
        "units", frame(SCHEMAS["rental_units"], (1, None, None, None, None, 8, jan(1)))
    )

    def start_query():
        return unit_prices_stream(periods, prices, warehouse, "units", "gold.t")

    def make_period(day):
        return (1, 10, None, None, None, None, jan(day))

    def make_price(amount, day):
        return (1, 10, None, None, Decimal(amount), None, None, None, jan(day))

    write_periods(make_period(1))
    write_prices(make_price(1, 1), make_price(3, 30))
    start_query().awaitTermination()
    write_periods(make_period(1), make_period(30))
    write_prices(make_price(1, 1), make_price(2, 1))
    run_with_a_stop(start_query, "gold.t")
    joined_df = warehouse.read("gold.t").select("price", "price_per_sqft")
    assert_rows_equal(
        joined_df, [(1, Decimal("0.13")), (2, Decimal("0.25")), (3, None)]
    )


def test_monitor_counts_late_runs_and_ignores_duplicates(
    warehouse, landing, run_with_a_stop
):
    stream, write_batch = landing(
        "run_id string, process_name string, status string, insert_count bigint, end_time timestamp_ntz"
    )
    hour = datetime(2024, 1, 1, 5)
    next_year = datetime(2025, 1, 1)
    write_batch(
        ("a", "extract", "Success", 7, hour),
        ("b", "extract", "Success", None, next_year),
    )
    load_monitor_stream(stream, warehouse, "hours").awaitTermination()
    write_batch(
        ("a", "extract", "Success", 7, hour),
        ("c", "extract", "Failure", 9, hour.replace(minute=59)),
    )
    run_with_a_stop(lambda: load_monitor_stream(stream, warehouse, "hours"), "hours")
    assert_rows_equal(
        warehouse.read("hours"),
        [("extract", hour, 2, 1, 0.5, 7), ("extract", next_year, 1, 0, 0.0, 0)],
    )


def test_lines_are_partitioned_by_zone_feed_and_date(warehouse, landing):
    stream, write_batch = landing(SCHEMAS["landed_lines"])
    # The truncated line is synthetic test data.
    for rows in (
        [(1, "erp_a", jan(1), '{"B":1}'), (2, "erp_a", jan(1), '{"cut')],
        [(3, "erp_a", jan(1), '{"a":null}')],
    ):
        write_batch(*rows, (9, "erpx", jan(1), "{}"))
        ingest.ingest_lines_stream(
            stream, warehouse, "landed", "erp_"
        ).awaitTermination()
    routed_df = ingest.read_routed_lines(warehouse, "landed")
    assert_rows_equal(
        routed_df.select("line_id", "zone"),
        [(1, "bronze"), (2, "quarantine"), (3, "bronze")],
    )
    assert_rows_equal(
        ingest.summarize_feeds(routed_df), [("erp_a", jan(1), 2, 1, "a,b")]
    )
    assert warehouse.storage.exists(
        f"{warehouse.folder('landed')}/zone=bronze/feed=erp_a/load_date=2024-01-01"
    )


def test_multipart_batch_loads_completely_with_accurate_audit_counts(
    warehouse, landing
):
    stream, write_batch = landing(f"{SOURCE_SCHEMA}, batch int")
    first_part = [(1, "C", jan(7), 2), (2, "A", jan(5), 2), (None, "A", jan(5), 2)]
    second_part = [(1, "B", jan(5), 2), (2, "B", jan(5), 2), (2, "late", jan(1), 2)]
    for rows in (
        [(1, "A", jan(2), 1)],
        [(2, "A", jan(2), 1)],
        first_part,
        second_part,
        first_part + second_part,
    ):
        write_batch(*rows)
        tables.bronze_to_silver_stream(
            stream, warehouse, "silver.t", "id", "batch"
        ).awaitTermination()
    history_df = warehouse.read("silver.t").select("id", "tier", "current_record_flag")
    assert_rows_equal(
        history_df,
        [
            (1, "A", 0),
            (1, "B", 0),
            (1, "C", 1),
            (2, "A", 0),
            (2, "A", 1),
            (2, "B", 1),
            (None, "A", 1),
        ],
    )
    runs = warehouse.audit.read().orderBy("start_time").collect()
    assert [(run.insert_count, run.skip_count) for run in runs] == [
        (1, 0),
        (1, 0),
        (3, 0),
        (2, 1),
        (0, 0),
    ]
    assert sum(run.close_count for run in runs) == 3 and runs[-1].status == "Cancelled"


def test_single_key_update_rewrites_only_its_bucket(warehouse, landing):
    stream, write_batch = landing(SOURCE_SCHEMA)

    def load(*rows):
        write_batch(*rows)
        tables.latest_values_stream(
            stream, warehouse, "gold.t", "id"
        ).awaitTermination()
        return set(warehouse.table("gold.t").folders())

    before = load(*((key, "A", jan(1)) for key in range(100)))
    after = load((7, "B", jan(2)))
    assert (len(before), len(before - after), warehouse.read("gold.t").count()) == (
        8,
        1,
        100,
    )
    assert_rows_equal(warehouse.audit.read().select("insert_count"), [(100,), (0,)])
