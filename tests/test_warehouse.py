"""Tests for warehouse tables, the audit log and the checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from tests.compare import assert_rows_equal, collect_rows
from tierhouse import LoadFailed, Warehouse, session
from tierhouse.reports.runs import status_summary
from tierhouse.sources.scratch import get_checkpoint_dir
from tierhouse.sources.table import MissingTable


def test_table_can_be_overwritten_with_rows_derived_from_itself(
    spark, warehouse, frame
):
    warehouse.overwrite_table("db.t", frame("a int", (1,), (2,)))
    previous_df = warehouse.read("db.t")
    assert (
        warehouse.overwrite_table("DB.T", previous_df.selectExpr("string(a * 10) AS b"))
        == 2
    )
    assert_rows_equal(Warehouse(spark, warehouse.root).read("db.t"), [("10",), ("20",)])
    assert_rows_equal(previous_df, [(1,), (2,)])


def test_failed_write_leaves_table_unchanged(spark, warehouse, frame):
    warehouse.overwrite_table("t", frame("a int", (1,)))
    with pytest.raises(PySparkException):
        warehouse.overwrite_table(
            "t",
            spark.range(100).selectExpr("IF(id = 99, raise_error('boom'), id) AS a"),
        )
    assert_rows_equal(warehouse.read("t"), [(1,)])


def test_second_concurrent_writer_fails_on_commit_conflict(warehouse, frame):
    first_writer = warehouse.table("t")
    second_writer = warehouse.table("t")
    first_writer.append(frame("a int", (1,)))
    with pytest.raises(FileExistsError):
        second_writer.append(frame("a int", (2,)))
    assert_rows_equal(warehouse.read("t"), [(1,)])


def test_append_rewrites_existing_files_only_on_type_widening(warehouse, frame):
    table = warehouse.table("t")
    table.append(frame("a int", (1,)))
    initial_files = set(table.read().inputFiles())
    table.append(frame("B string, A int", ("x", 2)))
    assert initial_files < set(table.read().inputFiles())
    table.append(frame("a string, c int", ("three", 3)))
    assert table.read().dtypes == [("a", "string"), ("B", "string"), ("c", "int")]
    assert_rows_equal(
        table.read(), [("1", None, None), ("2", "x", None), ("three", None, 3)]
    )


def test_empty_table_preserves_schema(warehouse, frame):
    warehouse.overwrite_table("t", frame("a int, b date"))
    assert warehouse.read("t").dtypes == [("a", "int"), ("b", "date")]
    assert warehouse.read("t").isEmpty()


def test_special_characters_in_names_do_not_allow_path_traversal(warehouse, frame):
    table = warehouse.table("a/../b *%é")
    table.replace(frame("part string", ("x/y=%",), ("z",)), col("part"))
    assert warehouse.list_tables() == ["a/../b *%é"]
    assert_rows_equal(table.read(["x/y=%"]), [("x/y=%",)])
    for name in ("", "..", "_audit"):
        with pytest.raises(ValueError, match="not a table name"):
            warehouse.table(name)


def test_resolves_catalog_sources_and_registers_sql_views(spark, warehouse, frame):
    frame("a int", (5,)).createOrReplaceTempView("a_view")
    warehouse.overwrite_table("gold.copy", warehouse.read("a_view"))
    assert warehouse.register_views() == ["gold_copy"]
    assert_rows_equal(spark.sql("SELECT a FROM gold_copy"), [(5,)])
    assert [warehouse.scan_table(name) for name in ("nope", "no.pe", "n.o.pe")] == [
        None
    ] * 3
    with pytest.raises(MissingTable):
        warehouse.read("nope")


def test_corrupt_table_is_not_treated_as_missing(warehouse, frame, tmp_path):
    warehouse.overwrite_table("t", frame("a int", (1,)))
    # Write a deliberately corrupt version file.
    Path(tmp_path, "warehouse/t/_versions/0000000002.json").write_text("{cut off")
    with pytest.raises(ValueError):
        warehouse.scan_table("t")


def test_quarantine_counts_duplicates_and_is_idempotent(warehouse, frame):
    table = warehouse.table("t")
    rejected_df = frame("a int, b int", (1, None), (1, None), (None, 1))
    assert [table.set_aside(rejected_df), table.set_aside(rejected_df)] == [2, 0]
    assert_rows_equal(
        table.quarantine().read().select("a", "b", "reject_copies"),
        [(1, None, 2), (None, 1, 1)],
    )
    assert warehouse.list_tables() == []


def test_audit_log_records_success_and_failure(warehouse):
    assert warehouse.audit.read().isEmpty()
    with warehouse.audit.record("copy_table", "a", "b") as run:
        run.insert_count = 3
    with pytest.raises(LoadFailed) as exc_info, warehouse.audit.record(
        "copy_table", "a", "b"
    ):
        raise KeyError("x" * 5000)
    assert isinstance(exc_info.value.__cause__, KeyError)
    audit_df = warehouse.audit.read()
    actual_df = audit_df.selectExpr(
        "status", "error_class", "length(error_message)", "start_time <= end_time"
    )
    assert_rows_equal(
        actual_df, [("Success", None, None, True), ("Failure", "KeyError", 4000, True)]
    )
    assert collect_rows(
        status_summary(audit_df), "runs", "success_rate", "rows_inserted"
    ) == [(2, 0.5, 3)]


def make_mock_session(master, checkpoint_dir):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_cluster_requires_checkpoint_dir():
    assert (
        get_checkpoint_dir(make_mock_session("yarn", "hdfs:///shared/"))
        == "hdfs:///shared"
    )
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            get_checkpoint_dir(make_mock_session(master, None))


def test_collect_metadata_raises_over_limit_instead_of_truncating(spark, monkeypatch):
    monkeypatch.setattr(session, "MAX_METADATA_ROWS", 3)
    assert len(session.collect_metadata(spark.range(3), "things")) == 3
    with pytest.raises(ValueError, match="more than 3 things"):
        session.collect_metadata(spark.range(4), "things")
