"""Tests for the shuffle and write volume of loads whose inputs are too large to broadcast."""

from datetime import date
from hashlib import sha256
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import explode, expr, lit, spark_partition_id

from tests.compare import assert_rows_equal
from tests.plans import get_physical_plan, count_shuffled_bytes, count_shuffled_rows
from tests.storage import list_parquet_files
from tierhouse import LoadFailed
from tierhouse.functions.hashing import fingerprint
from tierhouse.operators import joins, keys
from tierhouse.operators.history import scd2_accumulate
from tierhouse.operators.versions import to_scd_versions, business_hash
from tierhouse.plans.gold import load_scd2_dimension
from tierhouse.plans.repair import repair_history
from tierhouse.plans.silver import SilverRules, bronze_to_silver
from tierhouse.reports import sizing
from tierhouse.sources.table import Table
from tierhouse.streaming.tables import DeliveryPart, apply_delivery_part

NUM_KEYS = 500
HASH_LENGTH = 64


@pytest.fixture(autouse=True)
def no_broadcasts(settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})


@pytest.fixture
def written(monkeypatch):
    """Record the DataFrames passed to Table.write, keyed by table name."""
    writes_by_table, original_write = {}, Table.write

    def record_and_write(table, df, *args, **kwargs):
        writes_by_table.setdefault(table.name, []).append(df)
        return original_write(table, df, *args, **kwargs)

    monkeypatch.setattr(Table, "write", record_and_write)
    return writes_by_table


@pytest.fixture
def snapshots(spark):
    """Return a factory that builds one row per key for each given day in January."""

    def make_snapshots(*days, value="id"):
        ids_df = spark.range(NUM_KEYS, numPartitions=2).selectExpr(
            f"{NUM_KEYS - 1} - id AS id"
        )
        df = ids_df.withColumn("day", explode(lit(list(days))))
        return df.selectExpr(
            "id", f"{value} AS value", "make_date(2024, 1, day) AS load_date"
        )

    return make_snapshots


def test_catch_up_shuffles_rows_once_without_hashes_and_writes_only_retained_rows(
    warehouse, snapshots, written
):
    warehouse.attach("bronze.t", snapshots(1, 2, 3))
    assert (
        bronze_to_silver(warehouse, "bronze.t", "silver.t", "id").insert_count
        == 3 * NUM_KEYS
    )
    assert [len(df.collect()) for df in written["silver.t"]] == [NUM_KEYS]
    (history_df,) = written["silver.t"]
    assert (
        count_shuffled_rows(history_df) == 3 * NUM_KEYS
        and count_shuffled_bytes(history_df) < 3 * NUM_KEYS * HASH_LENGTH
    )
    assert_rows_equal(
        warehouse.read("silver.t").select("id", "load_date"),
        [(key, date(2024, 1, 3)) for key in range(NUM_KEYS)],
    )


def test_repair_shuffles_each_observation_once(warehouse, snapshots, written):
    for batch_id, days in enumerate([range(2, 12), [1]]):
        warehouse.attach(
            "bronze.t", snapshots(*days).withColumn("batch", lit(batch_id))
        )
        repair_history(warehouse, "bronze.t", "silver.t", "id", "batch", buckets=2)
    history_df = written["silver.t"][-1]
    observations_df = written["silver.t__observations"][-1]
    assert len(history_df.collect()) == len(observations_df.collect()) == NUM_KEYS
    # Shuffled rows per key: 11 observations, the key for each of two joins, the existing version and the new version.
    assert (
        count_shuffled_rows(history_df) <= 15 * NUM_KEYS
        and count_shuffled_rows(observations_df) == NUM_KEYS
    )


def test_repair_preserves_existing_hashes_after_type_widening(warehouse, frame):
    for batch_id, (data_type, value) in enumerate(
        [("int", 5), ("double", 6.0), ("int", 7)], start=1
    ):
        schema = f"id int, value {data_type}, load_date date, batch int"
        warehouse.attach(
            "bronze.t", frame(schema, (1, value, date(2024, 1, batch_id), batch_id))
        )
        repair_history(warehouse, "bronze.t", "silver.t", "id", "batch")
    expected = [
        (float(text), sha256(text.encode()).hexdigest()) for text in ("5", "6.0", "7")
    ]
    assert_rows_equal(
        warehouse.read("silver.t").select("value", "elt_scd_hash"), expected
    )


def test_row_size_on_disk_is_smaller_than_hex_hash(warehouse, snapshots):
    warehouse.attach("bronze.t", snapshots(*range(1, 11), value="id * 100 + day"))
    row_count = bronze_to_silver(warehouse, "bronze.t", "silver.t", []).insert_count
    total_bytes = sum(
        path.stat().st_size
        for path in list_parquet_files(warehouse.table("silver.t").folders())
    )
    assert row_count == 10 * NUM_KEYS and total_bytes < 0.75 * HASH_LENGTH * row_count


def test_key_validation_against_existing_rows_shuffles_each_side_once(
    snapshots, monkeypatch
):
    write_spy = Mock(wraps=keys.write_pieces)
    monkeypatch.setattr(keys, "write_pieces", write_spy)
    result = keys.validate_keys(
        snapshots(2, value="greatest(id, 10)"), "id", snapshots(1).select("id", "value")
    )
    summary_df = write_spy.call_args.args[0]
    assert (
        result.accepted_count == len(summary_df.collect()) == 10
        and count_shuffled_rows(summary_df) == 2 * NUM_KEYS
    )


def test_dimension_preserves_arbitrary_hash_strings(warehouse, frame):
    # These hash values are synthetic test data.
    hash_values = [None, "", "ab" * 32, "AB" * 32, " " * 32, "é" * 16, "ab" * 32 + "\n"]
    schema = "id int, elt_scd_hash string, elt_valid_from date, elt_valid_to date, current_record_flag int"
    expected = []
    for flag, hashes in enumerate([hash_values, hash_values[1:] + hash_values[:1]]):
        rows = [
            (key, row_hash, date(2024, 1, flag + 1), date.max, 1)
            for key, row_hash in enumerate(hashes)
        ]
        warehouse.attach("staging.t", frame(schema, *rows))
        load_scd2_dimension(warehouse, "staging.t", "gold.t", "id")
        expected += [(key, row_hash, flag) for key, row_hash in enumerate(hashes)]
    assert_rows_equal(
        warehouse.read("gold.t").select("id", "elt_scd_hash", "current_record_flag"),
        expected,
    )


def test_streaming_delivery_checks_progress_without_shuffling_hashes(
    warehouse, snapshots, written
):
    for batch_id, days in enumerate([[1], [1, 2, 3]]):
        part = DeliveryPart(
            snapshots(*days), batch_id, checksum=batch_id, usable=len(days) * NUM_KEYS
        )
        apply_delivery_part(
            warehouse, part, "silver.t", ["id"], "load_date", SilverRules()
        )
    accepted_df = written["silver.t"][1]
    assert len(accepted_df.collect()) == 2 * NUM_KEYS and count_shuffled_bytes(
        accepted_df
    ) < HASH_LENGTH * count_shuffled_rows(accepted_df)


def test_failed_load_and_retry_write_only_retained_rows(
    warehouse, snapshots, written, stop_before_publishing
):
    warehouse.attach("bronze.t", snapshots(1))
    bronze_to_silver(warehouse, "bronze.t", "silver.t", "id")
    warehouse.attach("bronze.t", snapshots(2, 3))
    stop_before_publishing("silver.t")
    with pytest.raises(LoadFailed):
        bronze_to_silver(warehouse, "bronze.t", "silver.t", "id")
    assert (
        bronze_to_silver(warehouse, "bronze.t", "silver.t", "id").records_processed
        == NUM_KEYS
    )
    assert [df.count() for df in written["silver.t"]] == [NUM_KEYS] * 3


def test_existing_hashes_are_preserved_when_hash_rules_change(warehouse, frame):
    schema = "id int, value string, load_date string"
    warehouse.attach(
        "bronze.t", frame(schema, (1, None, "20240101"), (2, None, "20240101"))
    )
    bronze_to_silver(
        warehouse, "bronze.t", "silver.t", "id", rules=SilverRules(null_token="?")
    )
    warehouse.attach("bronze.t", frame(schema, (1, None, "20240102")))
    bronze_to_silver(warehouse, "bronze.t", "silver.t", "id")
    old_hash = sha256(b"?").hexdigest()
    new_hash = sha256(b"").hexdigest()
    history_df = warehouse.read("silver.t").select(
        "id", "elt_scd_hash", "current_record_flag"
    )
    assert_rows_equal(
        history_df, [(1, old_hash, 0), (2, old_hash, 1), (1, new_hash, 1)]
    )


@pytest.mark.parametrize("days", [[2], [2, 3, 4]])
def test_skew_handling_does_not_change_parent_keyed_history(snapshots, days):
    def make_child_versions(*days):
        df = snapshots(
            *days, value="CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN day div 3 ELSE id END"
        )
        return to_scd_versions(
            df.withColumn("id", expr("nullif(id % 9, 8)")), "id", "load_date"
        )

    existing_df = make_child_versions(1)
    incoming_df = make_child_versions(*days)
    digest = business_hash(incoming_df, ["id", "load_date"])
    hot_keys = [
        key
        for (key,) in existing_df.filter("id < 3")
        .select(fingerprint(existing_df, ["id"]))
        .distinct()
        .collect()
    ]
    baseline_df, skew_aware_df = (
        scd2_accumulate(
            existing_df,
            incoming_df,
            "id",
            one_date=len(days) == 1,
            hot=known_hot_keys,
            digest=digest,
        )
        for known_hot_keys in ([], hot_keys)
    )
    assert_rows_equal(skew_aware_df, [tuple(row) for row in baseline_df.collect()])
    assert count_shuffled_rows(baseline_df) <= (1 + 2 * len(days)) * NUM_KEYS


def test_catch_up_partition_count_scales_with_input_size(
    warehouse, snapshots, written, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_TASK_ROWS", NUM_KEYS)
    warehouse.attach("bronze.t", snapshots(1, 2, 3))
    bronze_to_silver(warehouse, "bronze.t", "silver.t", "id")
    assert written["silver.t"][-1].rdd.getNumPartitions() == 3


def test_failed_load_and_retry_shuffle_each_row_once(
    warehouse, snapshots, written, stop_before_publishing
):
    warehouse.attach("bronze.t", snapshots(1))
    bronze_to_silver(warehouse, "bronze.t", "silver.t", "id")
    warehouse.attach("bronze.t", snapshots(2, 3))
    stop_before_publishing("silver.t")
    with pytest.raises(LoadFailed):
        bronze_to_silver(warehouse, "bronze.t", "silver.t", "id")
    bronze_to_silver(warehouse, "bronze.t", "silver.t", "id")
    _, failed_df, retry_df = written["silver.t"]
    for history_df in (failed_df, retry_df):
        assert (
            len(history_df.collect()) == NUM_KEYS
            and count_shuffled_rows(history_df) == 3 * NUM_KEYS
        )


@pytest.mark.parametrize("days", [[2], [2, 3, 4]])
def test_partition_count_accounts_for_existing_rows(
    warehouse, snapshots, written, monkeypatch, days
):
    monkeypatch.setattr(joins, "MAX_TASK_ROWS", NUM_KEYS // 2)
    for batch_df in (snapshots(1), snapshots(*days, value="day")):
        warehouse.attach("bronze.t", batch_df)
        bronze_to_silver(warehouse, "bronze.t", "silver.t", "id")
    history_df = written["silver.t"][-1]
    row_count = (1 + len(days)) * NUM_KEYS
    assert (
        history_df.select(spark_partition_id()).distinct().count()
        == row_count // joins.MAX_TASK_ROWS
    )
    assert history_df.collect() and count_shuffled_rows(history_df) == row_count


def test_small_catch_up_does_not_shuffle_existing_rows(
    warehouse, snapshots, written, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "10m"})
    for batch_df in (snapshots(1), snapshots(2, 3).filter("id < 5")):
        warehouse.attach("bronze.t", batch_df)
        bronze_to_silver(warehouse, "bronze.t", "silver.t", "id")
    history_df = written["silver.t"][-1]
    assert (
        len(history_df.collect()) == NUM_KEYS and count_shuffled_rows(history_df) <= 20
    )


@pytest.mark.parametrize("hot_ids", ["false", "id IS NULL OR id < 4"])
@pytest.mark.parametrize("digest_known", [True, False])
def test_processing_existing_and_incoming_rows_together_follows_scd2_rules(
    frame, hot_ids, digest_known
):
    def make_versions(*rows):
        dated_rows = [
            (key, value, day and date(2024, 1, day)) for key, value, day in rows
        ]
        return to_scd_versions(
            frame("id int, value string, load_date date", *dated_rows),
            "id",
            "load_date",
        )

    existing_df = make_versions(
        (1, "a", 1),
        (1, "b", None),
        (2, "a", 1),
        (3, "old", 1),
        (4, "a", 1),
        (4, "a", 1),
        (None, "a", 1),
    )
    existing_df = existing_df.withColumn(
        "elt_scd_hash", expr("IF(id = 3, NULL, elt_scd_hash)")
    )
    resent_rows = [
        (1, "a", None),
        (1, "a", 2),
        (1, "a", 3),
        (1, "a", 3),
        (3, "old", 3),
        (None, "a", 2),
    ]
    incoming_df = make_versions(
        *resent_rows, (2, "a", 2), (2, "b", 2), (2, "b", 3), (4, "b", None)
    )
    hot_keys = [
        key
        for (key,) in existing_df.filter(hot_ids)
        .select(fingerprint(existing_df, ["id"]))
        .collect()
    ]
    digest = business_hash(incoming_df, ["id", "load_date"]) if digest_known else None
    history_df = scd2_accumulate(
        existing_df,
        incoming_df,
        "id",
        "successor",
        hot=hot_keys,
        digest=digest,
        tasks=2,
        together=True,
    )
    end_day_expr = "IF(current_record_flag = 0, day(elt_valid_to), NULL)"
    hash_matches_expr = "elt_scd_hash = sha2(value, 256)"
    closed_rows = [(1, "b", None, 2), (2, "a", 1, 2), (2, "a", 2, 3)]
    current_rows = [(1, "a", 3), (4, "a", 1)] * 2 + [
        (2, "b", 3),
        (3, "old", 3),
        (4, "b", None),
    ]
    null_key_rows = [(None, "a", 1), (None, "a", 2)]
    assert_rows_equal(
        history_df.selectExpr(
            "id", "value", "day(load_date)", end_day_expr, hash_matches_expr
        ),
        [
            (3, "old", 1, 3, None),
            *((*row, True) for row in closed_rows),
            *((*row, None, True) for row in current_rows + null_key_rows),
        ],
    )


def test_change_rate_scales_partitions_with_table_size_and_avoids_skew_from_duplicates(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_TASK_ROWS", 5000)
    # Each of three days has 1,000 values unique to that day, 1,000 shared by all days and 18,000 identical rows.
    df = spark.range(60_000, numPartitions=3).selectExpr(
        "CASE id % 20000 div 1000 WHEN 0 THEN -id WHEN 1 THEN id % 20000 END AS value",
        "make_date(2024, 1, int(id div 20000) + 1) AS load_date",
    )
    rates_df = sizing.observed_change_rate(df)
    assert [row[2:5] for row in rates_df.collect()] == [(20_000, 1000, 1000)] * 2
    assert count_shuffled_rows(
        rates_df
    ) < 6100 and ", 12), REPARTITION_BY_NUM" in get_physical_plan(rates_df)
