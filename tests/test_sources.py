"""Tests for JSON Lines ingestion, legacy type conversion, staging and unions."""

from datetime import date, datetime

import pytest

from tests.compare import assert_rows_equal, collect_rows
from tierhouse import LoadFailed
from tierhouse.jobs.sources import stage_source_tables
from tierhouse.operators.staging import (
    normalize_columns,
    stage_source,
    staging_model_name,
)
from tierhouse.operators.unions import union_sources, union_with_schema_drift
from tierhouse.plans.staging import (
    SourceModels,
    UnionPlan,
    build_source_models,
    build_unions,
    stage_tables,
)
from tierhouse.sources.inputs import SCHEMAS
from tierhouse.sources.json_lines import landed_tables
from tierhouse.sources.table import MissingTable


def test_infers_columns_per_feed(frame):
    # The malformed lines are synthetic test data.
    lines = [
        ("a", '{"ID":1,"x.y":"z"}'),
        ("a", '{"id":2,"Feed":"own","":0}'),
        ("b", '{"n":null}'),
        ("c", '{"n":1}]'),
    ]
    tables, rejected_df = landed_tables(
        frame("feed string, line string", *lines, ("a", None)), by="feed"
    )
    assert tables["a"].columns == ["feed", "_field", "feed_field", "id", "x.y"]
    assert_rows_equal(
        tables["a"], [("a", None, None, "1", "z"), ("a", "0", "own", "2", None)]
    )
    assert_rows_equal(tables["b"], [("b", None)])
    assert tables["c"].isEmpty()
    assert_rows_equal(rejected_df.select("line"), [('{"n":1}]',), (None,)])


def test_converts_columns_by_source_type_and_preserves_datetimes(frame):
    schema = "raw binary, photo binary, version binary, at timestamp_ntz, phone string"
    df = frame(
        schema,
        (b"\x00\xab", b"\x01", b"\x02", datetime(2025, 1, 1), "n/a"),
        (b"", None, None, None, None),
    )
    converted_df = normalize_columns(
        df, {"Photo": "IMAGE", "version": "timestamp", "phone": "alias"}
    )
    assert converted_df.columns == ["raw_Hex", "photo", "at"]
    assert_rows_equal(
        converted_df, [("00AB", b"\x01", datetime(2025, 1, 1)), ("", None, None)]
    )


def test_staging_lowercases_names_and_preserves_declared_order(warehouse, frame):
    df = frame("ID int, `Due Date` int", (1, 2))
    assert stage_source(df, "due date, id").columns == ["due date", "id"]
    stage_tables(
        warehouse,
        {"ERP_us__Ledger": df},
        lambda table: staging_model_name("erp", table, split="__"),
    )
    assert warehouse.read("stg_erp__ledger").columns == ["id", "due date"]


def test_model_names():
    assert staging_model_name("erp", "us__a__b", split="__") == "stg_erp__a"
    assert (
        staging_model_name("erp", "plain", split="__", suffix="_v2")
        == "stg_erp__plain_v2"
    )
    assert staging_model_name("erp", "raw_Ledger", remove="raw_") == "stg_erp__ledger"
    with pytest.raises(ValueError, match="not both"):
        staging_model_name("erp", "t", split="_", remove="t")


def test_union_fills_missing_columns_and_widens_conflicting_types(frame):
    union_df = union_with_schema_drift(
        frame("account int, a int", (4440, 1)),
        frame("ACCOUNT string, b int", ("04250-B", 2)),
    )
    assert_rows_equal(union_df, [("4440", 1, None), ("04250-B", None, 2)])


def test_union_renames_column_that_collides_with_source_tag(frame):
    union_df = union_sources(
        {"east": frame("source_system int, source_system_field int", (1, 2))}
    )
    assert collect_rows(
        union_df, "source_system_field", "source_system_field_field", "source_system"
    ) == [(1, 2, "east")]


def test_unions_separate_entities_by_case_and_isolate_failures(warehouse, frame):
    names = [
        f"erp_{region}__{entity}"
        for region in ("east", "west")
        for entity in ("Broken", "Ledger", "ledger")
    ]
    tables = {
        name: frame("entity string", (name.partition("__")[2],)) for name in names
    }
    tables["erp_east__Broken"] = frame("entity string", ("",)).selectExpr(
        "string(raise_error('broken')) AS entity"
    )
    with pytest.raises(LoadFailed, match="broken"):
        build_unions(warehouse, "erp", tables)
    stored_rows = [
        collect_rows(warehouse.read(name), "entity") for name in warehouse.list_tables()
    ]
    assert stored_rows == [[("ledger",)] * 2, [("Ledger",)] * 2]


def test_staging_preserves_field_names_and_rejects_spoofed_end_sentinel(
    spark, frame, tmp_path
):
    # The second line is crafted to look complete to a parser that stops early.
    lines = [
        '{"":"a","elt_feed":"b","elt_line_id":"c","_field":"d"}',
        '{"a":"1"},{"elt_end_of_line":""}] junk',
    ]
    landed_df = frame(
        SCHEMAS["landed_lines"],
        *((i, "erp_x", date(2025, 1, 1), line) for i, line in enumerate(lines)),
    )
    landed_df.write.parquet(str(tmp_path / "landed_lines.parquet"))
    staged_df = stage_source_tables(spark, str(tmp_path)).select("column_name", "value")
    assert_rows_equal(
        staged_df, [("", "a"), ("elt_feed", "b"), ("elt_line_id", "c"), ("_field", "d")]
    )


def test_source_models_apply_naming_options_and_skip_existing_tables(warehouse, frame):
    def build(value, *sources, **options):
        tables = {
            name: frame("Name string", (value,))
            for name in ("erp_a__x", "erp_a__y", "erp_b__x", "erp_b__y")
        }
        return build_source_models(
            warehouse, "erp", tables, sources, "origin", "UTF8_BINARY", **options
        )

    source_a = SourceModels("erp_a", split="__")
    source_b = SourceModels("erp_b", "erp_b__x", remove="erp_b__")
    with pytest.raises(MissingTable, match="erp_b__z"):
        build("old", source_a, SourceModels("erp_b", "erp_b__x, erp_b__z"))
    assert warehouse.list_tables() == []
    build("old", source_a)
    assert build("OLD", source_a, source_b) == UnionPlan(
        {"int_erp__x_all": ["erp_a__x", "erp_b__x"]}, ["y"]
    )
    assert_rows_equal(
        warehouse.read("int_erp__x_all").filter("name = 'old'"), [("old", "erp_a")]
    )
    build("new", source_a, overwrite=True)
    assert_rows_equal(
        warehouse.read("int_erp__x_all"), [("new", "erp_a"), ("OLD", "erp_b")]
    )


def test_shared_entities_are_unioned_with_case_insensitive_collation(warehouse, frame):
    tables = {
        "erp_east__payee": frame("Name string", ("Éclair",), ("Eclair",)),
        "erp_west__payee": frame(
            "NAME string, terms int", ("éCLAIR", 30), ("Ｅclair", 15)
        ),
        "erp_west__levy": frame("rate int"),
        "erpx_test__levy": frame("rate int"),
    }
    expected_plan = UnionPlan(
        {"int_erp__payee_all": ["erp_east__payee", "erp_west__payee"]}, ["levy"]
    )
    assert build_unions(warehouse, "erp", tables, dry_run=True) == expected_plan
    assert not warehouse.storage.exists(warehouse.root)
    assert build_unions(warehouse, "erp", tables) == expected_plan
    union_df = warehouse.read("int_erp__payee_all")
    assert_rows_equal(
        union_df.filter("name = 'ÉCLAIR'").select("source_system", "terms"),
        [("erp_east", None), ("erp_west", 30)],
    )
    assert union_df.select("name").distinct().count() == 3
    assert collect_rows(
        warehouse.audit.read().filter("status = 'Cancelled'"), "target_object"
    ) == [("int_erp__levy_all",)]
