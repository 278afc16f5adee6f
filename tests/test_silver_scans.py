"""Tests for silver load source scan counts and batches with few or no loadable rows."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from tests.compare import assert_rows_equal
from tierhouse.plans.silver import SilverRules, bronze_to_silver

SCHEMA = "id int, value string, load_date string"
STRICT_RULES = SilverRules(require_date=True, require_key=True)


@pytest.fixture
def load(warehouse):
    def run_load(df, rules=SilverRules()):
        warehouse.attach("bronze.t", df)
        return bronze_to_silver(warehouse, "bronze.t", "silver.t", "id", rules=rules)

    return run_load


def test_single_scan_identifies_rows_to_load_and_quarantine(spark, load):
    scan_count = spark.sparkContext.accumulator(0)

    def scan_source(_):
        scan_count.add(1)
        return [(1, "a", "20240101"), (1, "b", "20240102")]

    df = spark.createDataFrame(
        spark.sparkContext.parallelize([0], 1).flatMap(scan_source), SCHEMA
    )
    assert load(df).insert_count == 2
    # The other two scans detect hot keys and write the history.
    assert scan_count.value == 3
    assert not load(df).insert_count
    assert scan_count.value == 4


def test_rejected_late_and_empty_batches_leave_silver_unchanged(warehouse, frame, load):
    assert (
        load(frame(SCHEMA), STRICT_RULES).first_run
        and warehouse.read("silver.t").isEmpty()
    )
    assert (
        load(frame(SCHEMA, *[(1, None, "20240102")] * 2), STRICT_RULES).insert_count
        == 2
    )
    version = warehouse.table("silver.t").version
    invalid_rows = [
        (None, "a", "20240103"),
        (None, "a", "20240103"),
        (1, "a", None),
        (1, "a", "20241301"),
    ]
    assert (
        load(
            frame(SCHEMA, *invalid_rows, (1, "a", "20240101")), STRICT_RULES
        ).reject_count
        == 3
    )
    assert load(frame(SCHEMA), STRICT_RULES).reject_count == 0
    assert warehouse.table("silver.t").version == version


def test_initial_load_with_null_date_is_not_treated_as_single_date_batch(
    warehouse, frame, load
):
    assert load(frame(SCHEMA, (1, "a", None), (1, "b", "20240101"))).insert_count == 2
    current_df = warehouse.read("silver.t").filter(col("current_record_flag") == 1)
    assert_rows_equal(
        current_df.select("value", "elt_valid_from"), [("b", date(2024, 1, 1))]
    )
