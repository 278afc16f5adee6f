"""Tests for the CLI, including the README example."""

import inspect
import json
from pathlib import Path

import pytest

from tests.compare import assert_rows_equal
from tierhouse import Warehouse
from tierhouse.cli import COMMANDS, main

EXAMPLES = Path(__file__).parents[1] / "examples"


@pytest.fixture
def run(spark, data_root, tmp_path, capsys):
    def invoke_cli(*args):
        exit_code = main(
            [
                "--warehouse",
                str(tmp_path / "w"),
                "--inputs",
                str(data_root / "sf0.001"),
                *map(str, args),
            ]
        )
        return exit_code, capsys.readouterr().out

    return invoke_cli


def test_command_arguments_match_handler_signatures():
    for handler, arg_spec in COMMANDS.values():
        inspect.signature(handler).bind(
            None,
            **{name.lstrip("-").replace("-", "_"): None for name in arg_spec.split()}
        )


def test_load_prints_run_record_and_failure_sets_exit_code(run):
    exit_code, stdout = run(
        "silver", "rental_units", "silver.units", "--keys", "unit_id"
    )
    assert (exit_code, json.loads(stdout)["load_time"]) == (0, "2025-06-30 00:00:00")
    exit_code, stdout = run("snapshot", "absent", "gold.absent")
    assert (exit_code, json.loads(stdout)["error_class"]) == (1, "MissingTable")
    assert "bronze_to_silver" in run("status")[1]
    assert (
        json.loads(run("compact", "silver.units", "--dry-run")[1])["status"]
        == "HEALTHY"
    )


def test_example_nightly_pipeline_loads_gold_tables(run):
    exit_code, stdout = run(
        "night",
        EXAMPLES / "bronze_control.csv",
        EXAMPLES / "gold_control.csv",
        "--night",
        "2025-07-01",
    )
    targets = {json.loads(line)["target_object"] for line in stdout.splitlines()}
    assert (
        exit_code == 0
        and {
            "gold.dim_contact",
            "gold.dim_unit",
            "gold.dim_property",
            "gold.fact_price",
        }
        < targets
    )


def test_reports_use_warehouse_metadata(run, spark, frame, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "w"))
    warehouse.overwrite_table("staging.t", frame("id int, extra string"))
    warehouse.overwrite_table("gold.t", frame("id int"))
    assert "extra|added" in run("drift")[1]
    run("copy", "gold.t", "mart.t")
    assert run("dimension", "staging.t", "gold.t", "--keys", "id")[0] == 1
    assert "mart.t" in run("status", "--report", "stale")[1]


def test_sources_command_stages_and_unions_tables(run, spark, frame, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "w"))
    for name in ("raw.erp_us__ledger", "raw.erp_ca__ledger", "raw.erp_ca__levy"):
        warehouse.overwrite_table(name, frame("ID int", (1,)))
    assert json.loads(run("sources", "raw.erp")[1])["skipped"] == ["levy"]
    assert len(warehouse.list_tables("stg_erp_")) == 3
    assert_rows_equal(
        warehouse.read("int_erp__ledger_all"), [(1, "erp_ca"), (1, "erp_us")]
    )


def test_job_command_writes_parquet_output(run, spark, tmp_path):
    assert run("--output", tmp_path / "out", "job", "largest_change_volume")[0] == 0
    assert spark.read.parquet(str(tmp_path / "out")).count() == 20


@pytest.mark.parametrize(
    "arguments",
    [["status"], ["job", "load_freshness"], ["--warehouse", "w", "silver", "a", "b"]],
)
def test_missing_arguments_exit_with_usage_error(arguments):
    with pytest.raises(SystemExit, match="2"):
        main(arguments)
