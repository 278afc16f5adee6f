"""Test that skewed joins return correct results and distribute hot keys across tasks."""

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tests.compare import assert_matches_sql, assert_rows_equal, collect_rows
from tests.plans import largest_task_share, count_shuffled_rows
from tierhouse.functions.schemas import conform_to_schema, merge_schemas
from tierhouse.jobs import expected_sql
from tierhouse.jobs.index import all_jobs
from tierhouse.operators import joins
from tierhouse.operators.changes import unseen_hash_rows
from tierhouse.operators.history import scd2_accumulate, scd2_upsert
from tierhouse.operators.joins import find_frequent_values, lookup_join, salted_join
from tierhouse.operators.merge import upsert_latest, upsert
from tierhouse.operators.versions import add_row_hash, to_scd_versions
from tierhouse.rental.feeds import UNIT_KEY
from tierhouse.sources.inputs import SCHEMAS
from tierhouse.sources.scratch import materialize
from tierhouse.streaming.unit_prices import build_price_facts


@pytest.fixture(autouse=True)
def without_broadcasts(settings):
    """Disable automatic broadcast joins to simulate large inputs."""
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})


@pytest.fixture
def few_rows_can_be_hot(monkeypatch):
    """Sample every row and lower the threshold so hot keys are detected in small inputs."""
    monkeypatch.setattr(joins, "MIN_HOT_ROWS", 1)
    monkeypatch.setattr(joins, "PROBE_FRACTION", 1.0)


@pytest.fixture
def fixed_tasks(settings):
    settings(
        {
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )


@pytest.mark.usefixtures("fixed_tasks")
@pytest.mark.parametrize("hot_key", ["7L", "NULL"])
def test_salted_join_distributes_duplicate_rows_across_tasks(spark, hot_key):
    left_df = spark.range(90_000, numPartitions=32).selectExpr(
        f"IF(id % 3 = 0, {hot_key}, id) AS key"
    )
    right_df = spark.range(50_000).selectExpr("id AS key", "id * 2 AS value")
    unsalted_df = left_df.join(right_df, "key", "left")
    salted_df = salted_join(left_df, right_df, ["key"])
    assert largest_task_share(unsalted_df) > 1 / 3
    assert largest_task_share(salted_df) < 0.1
    assert_rows_equal(salted_df, unsalted_df)


@pytest.mark.usefixtures("fixed_tasks")
def test_salted_left_join_distributes_right_side_hot_key(spark):
    right_df = spark.range(90_000, numPartitions=32).selectExpr(
        "IF(id % 3 = 0, 7, id) AS key", "id AS value"
    )
    assert (
        largest_task_share(
            salted_join(spark.range(90_000).toDF("key"), right_df, ["key"], many=True)
        )
        < 0.1
    )


@pytest.mark.parametrize(
    "how, many",
    [("left", True), ("inner", True), ("left_semi", False), ("left_anti", False)],
)
def test_salted_join_matches_unsalted_join(spark, few_rows_can_be_hot, how, many):
    # Key 1 and null are hot on both sides, 2 only on the left (with no match), and 3 only on the right.
    left_df = spark.range(300).selectExpr(
        "element_at(array(1, 2, NULL, id, id), int(id % 5) + 1) AS key", "id AS a"
    )
    right_df = spark.range(200, numPartitions=3).selectExpr(
        "get(array(1, 3, NULL, id + 9), int(id % 4)) AS key", "id AS b"
    )
    assert_rows_equal(
        salted_join(left_df, right_df, ["key"], how, many=many),
        left_df.join(right_df, "key", how),
    )


def test_salted_join_matches_equal_keys_with_different_hashes(
    spark, few_rows_can_be_hot
):
    for left_key, right_key in (
        ("7", "7L"),
        ("'a' COLLATE UTF8_LCASE", "'A' COLLATE UTF8_LCASE"),
    ):
        left_df = spark.range(100).selectExpr(f"{left_key} AS key")
        right_df = spark.range(1).selectExpr(f"{right_key} AS key")
        assert salted_join(left_df, right_df, ["key"], "inner").count() == 100


def test_aqe_splits_skewed_lookup_join_against_aggregate(spark, settings):
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
        }
    )
    df = spark.range(40_000).selectExpr(
        "IF(id % 4 > 0, 7, id) AS key", "xxhash64(id) AS payload"
    )
    joined_df = lookup_join(df, df.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 40_000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "merge",
    [
        lambda target_df, batch_df: scd2_upsert(target_df, batch_df, "id"),
        lambda target_df, batch_df: scd2_accumulate(
            target_df, batch_df, "id", one_date=True
        ),
        lambda target_df, batch_df: scd2_accumulate(target_df, batch_df, "id"),
        lambda target_df, batch_df: unseen_hash_rows(
            batch_df, target_df, match_on="id"
        ),
        lambda target_df, batch_df: upsert(
            target_df, batch_df, "id", unique_target=True
        ),
        lambda target_df, batch_df: upsert(target_df, batch_df, "id"),
        lambda target_df, batch_df: upsert_latest(
            target_df.withColumn("first_load_date", col("load_date")), batch_df, "id"
        ),
    ],
    ids=["gold", "silver", "catch-up", "facts", "unique upsert", "upsert", "latest"],
)
def test_small_batch_does_not_shuffle_large_target(spark, settings, merge):
    def make_versions(ids_df, day):
        return to_scd_versions(
            ids_df.selectExpr(
                "id", f"id * {day} AS value", f"DATE '2024-01-0{day}' load_date"
            ),
            "id",
            "load_date",
        )

    target_df = materialize(make_versions(spark.range(20_000), 1), "test")
    batch_df = make_versions(spark.range(19_990, 20_010), 2)
    without_broadcast_df = merge(target_df, batch_df)
    expected = collect_rows(without_broadcast_df)
    settings({"spark.sql.autoBroadcastJoinThreshold": 10_000})
    merged_df = merge(target_df, batch_df)
    assert_rows_equal(merged_df, expected)
    assert (
        count_shuffled_rows(merged_df) < 100
        and count_shuffled_rows(without_broadcast_df) >= 20_000
    )


@pytest.mark.parametrize("threshold", [-1, 10_000_000])
def test_upsert_latest_preserves_unmatched_duplicates_with_or_without_broadcast(
    frame, settings, threshold
):
    settings({"spark.sql.autoBroadcastJoinThreshold": threshold})
    target_df = frame(
        "id int, load_date int, first_load_date int", (1, 1, 1), (1, 2, 1), (2, 1, 1)
    )
    assert_rows_equal(
        upsert_latest(target_df, frame("id int, load_date int", (2, 3)), "id"),
        [(1, 1, 1), (1, 2, 1), (2, 3, 1)],
    )


def test_fact_append_shuffles_each_side_once(spark):
    fact_df, batch_df = (
        add_row_hash(spark.range(*bounds), [])
        for bounds in ((0, 20_000), (15_000, 25_000))
    )
    new_rows_df = unseen_hash_rows(batch_df, fact_df, read_once=True)
    assert (
        len(new_rows_df.collect()) == 5000
        and count_shuffled_rows(new_rows_df) == 30_000
    )


@pytest.mark.usefixtures("fixed_tasks")
@pytest.mark.parametrize("known_from, expected", [(0, 56_666), (8, 86_672)])
def test_hot_hash_is_filtered_out_or_distributed_across_tasks(
    spark, known_from, expected
):
    batch_df = spark.range(90_000, numPartitions=32).selectExpr(
        "IF(id % 3 = 2, 7, id) AS value"
    )
    fact_df = spark.range(known_from, 5000).selectExpr("id AS value")
    new_rows_df = unseen_hash_rows(
        add_row_hash(batch_df, []), add_row_hash(fact_df, [])
    )
    assert new_rows_df.count() == expected and largest_task_share(new_rows_df) < 0.1


@pytest.mark.usefixtures("fixed_tasks")
def test_price_fact_join_distributes_hot_unit_key(spark):
    load_date_expr = "DATE '2024-01-01' AS load_date"
    prices_df = spark.range(90_000, numPartitions=32).selectExpr(
        f"IF(id % 3 = 0, 7, id) AS {UNIT_KEY}", load_date_expr
    )
    schema = merge_schemas(
        StructType.fromDDL(SCHEMAS[f"availability_{name}"])
        for name in ("periods", "history")
    )
    units_df = spark.range(50_000).selectExpr(
        "id AS unit_id", "500 AS sqft", load_date_expr
    )
    assert (
        largest_task_share(
            build_price_facts(conform_to_schema(prices_df, schema), units_df).filter(
                "NOT sqft <=> 1"
            )
        )
        < 0.1
    )


def test_empty_input_has_no_frequent_values(spark):
    assert find_frequent_values(
        spark.range(10).filter("id < 0"), col("id"), 0.1
    ).isEmpty()


@pytest.mark.parametrize(
    "name",
    [
        "unit_history_fact",
        "silver_load_parent_keyed",
        "scd2_backfill",
        "gold_stage_current",
        "unseen_hash_rows",
    ],
)
def test_jobs_match_reference_sql_when_salted_and_shuffled(
    spark, odd_dir, settings, few_rows_can_be_hot, name
):
    settings({"spark.sql.shuffle.partitions": 64})
    assert_matches_sql(all_jobs()[name](spark, odd_dir), expected_sql(name), odd_dir)
