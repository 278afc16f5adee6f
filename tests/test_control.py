"""Tests for control sheet parsing, control-driven loads and the nightly pipeline."""

import csv
import io
import random
from datetime import date, datetime

import pytest
from pyspark.errors import SparkRuntimeException

from tests.compare import assert_rows_equal, collect_rows
from tierhouse.operators.control import derive_silver_control
from tierhouse.plans import control as control_plans
from tierhouse.plans.control import import_sheet_lines, load_from_control
from tierhouse.plans.nightly import run_nightly_pipeline
from tierhouse.sources.control_csv import parse_sheet_lines, scan_control_csv

RUN_DATE = date(2025, 7, 1)
WATERMARK = datetime(2025, 6, 1)
JUST_AFTER_WATERMARK = datetime(2025, 6, 1, 0, 0, 0, 1)
PEOPLE_SCHEMA = "id int, tier string, changed timestamp_ntz"
EXTRACT_HEADER = "control_key,active_ind,src_table,src_columns,tgt_db,tgt_table,incremental_ind,incremental_field,last_extract"
LOAD_HEADER = (
    "control_key,active_ind,src_db,src_table,tgt_db,tgt_table,key_field,loader"
)


@pytest.fixture
def sheet(tmp_path_factory):
    def write_csv(*lines):
        path = tmp_path_factory.mktemp("sheet") / "control.csv"
        path.write_text("\r\n".join(lines), encoding="utf-8")
        return str(path)

    return write_csv


def get_statuses(outcomes):
    return [(row.key, run.status) for row, run in outcomes]


def test_control_csv_resolves_header_aliases(spark, sheet):
    path = sheet(
        "\ufeffELT_PIPELINE_DK,NOTES,ELT_PIPELINE_ACTIVE_IND,FIN_TABLE_NAME,NATURAL_KEYS,SRC_LAST_EXTRACT_DTM",
        '7,"a ""quoted"", note",1,dim_unit,"a, b",1/1/1900 0:00',
    )
    control_df = scan_control_csv(spark, path, workspace_id=3)
    actual = collect_rows(
        control_df,
        "workspace_id",
        "control_key",
        "active_ind",
        "tgt_table",
        "key_field",
        "last_extract",
        "loader",
    )
    assert actual == [(3, "7", 1, "dim_unit", "a, b", datetime(1900, 1, 1), None)]
    with pytest.raises(SparkRuntimeException, match="cannot read active_ind"):
        scan_control_csv(spark, sheet("control_key,active_ind", "1,yes")).collect()


def test_csv_writer_records_round_trip(frame):
    rng = random.Random(5)
    records = [
        ["".join(rng.choices('a ,"é\\', k=rng.randrange(5))) for _ in range(3)]
        for _ in range(500)
    ]
    records.append(['x"' * 20_000, "", "y" * 50_000])
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    parsed_df = parse_sheet_lines(
        frame("line string", *zip(buffer.getvalue().splitlines())),
        "p string, q string, r string",
    )
    assert_rows_equal(
        parsed_df.drop("line"),
        [(True, *(cell or None for cell in record)) for record in records],
    )


def test_sheet_import_quarantines_malformed_lines_with_raw_text(warehouse, frame):
    # The malformed lines are synthetic test data.
    warehouse.attach(
        "lines",
        frame(
            "line string", ("n,name",), ("1,a",), ("x,b",), ("2,b,c",), ("",), (None,)
        ),
    )
    import_sheet_lines(warehouse, "lines", "sheet", "n int, name string")
    assert_rows_equal(warehouse.read("sheet"), [(1, "a")])
    assert_rows_equal(
        warehouse.read("sheet__quarantine").select("line"), [("x,b",), ("2,b,c",)]
    )


def test_prefix_rules_are_treated_as_literals(frame):
    schema = "workspace_id int, control_key string, active_ind int, src_system string, src_db string, "
    schema += "src_schema string, src_table string, tgt_db string, tgt_schema string, tgt_table string"
    upstream_df = frame(
        schema, *((1, name, 1, *[None] * 6, name) for name in ("A.b_X", "axb_X"))
    )
    merge_result = derive_silver_control(
        frame(schema), upstream_df, "silver", prefix_rules=[("a.B", "$1\\")]
    )
    assert_rows_equal(merge_result.rows.select("tgt_table"), [("$1\\_X",), ("axb_X",)])


def test_extraction_commits_watermark_after_data_and_is_idempotent(
    warehouse, frame, sheet, stop_before_publishing
):
    warehouse.attach(
        "people",
        frame(
            PEOPLE_SCHEMA,
            (1, "A", WATERMARK),
            (2, "B", JUST_AFTER_WATERMARK),
            (3, "C", None),
        ),
    )
    path = sheet(EXTRACT_HEADER, "1,1,people,ID,bronze,people,1,changed,6/1/2025 0:00")
    stop_before_publishing("bronze.people")
    assert get_statuses(load_from_control(warehouse, "bronze", path, RUN_DATE)) == [
        ("1", "Failure")
    ]
    assert collect_rows(warehouse.read("control.bronze"), "last_extract") == [
        (WATERMARK,)
    ]
    for _ in range(2):
        load_from_control(warehouse, "bronze", path, RUN_DATE)
        assert_rows_equal(warehouse.read("bronze.people"), [(2, "20250701")])
        assert collect_rows(warehouse.read("control.bronze"), "last_extract") == [
            (JUST_AFTER_WATERMARK,)
        ]


def test_invalid_control_rows_do_not_block_other_loads(warehouse, frame, sheet):
    warehouse.attach("people", frame(PEOPLE_SCHEMA, (1, "A", WATERMARK)))
    path = sheet(
        EXTRACT_HEADER,
        "1,1,people,nope,bronze,a,0,,",
        "2,1,people,,bronze,b,1,,",
        "3,1,people,,bronze,c,1,tier,",
        "4,1,people,,bronze,,0,,",
        "5,0,people,,bronze,e,0,,",
        "10,1,people,,bronze,f,0,,",
    )
    for _ in range(2):
        outcomes = load_from_control(warehouse, "bronze", path, RUN_DATE)
        assert get_statuses(outcomes) == [(key, "Failure") for key in "1234"] + [
            ("10", "Success")
        ]
    assert warehouse.list_tables("bronze.") == ["bronze.f"]
    assert warehouse.read("bronze.f").count() == 1


def test_silver_watermarks_are_stored_only_for_successful_loads(
    warehouse, frame, sheet
):
    warehouse.attach("bronze.t", frame("id int, load_date string", (1, "20250601")))
    path = sheet(
        LOAD_HEADER, "1,1,bronze,t,silver,t,id,", "2,1,bronze,absent,silver,absent,id,"
    )
    first_outcomes, rerun_outcomes = (
        load_from_control(warehouse, "silver", path) for _ in range(2)
    )
    assert [
        outcomes[0].run.insert_count for outcomes in (first_outcomes, rerun_outcomes)
    ] == [1, 0]
    assert_rows_equal(
        warehouse.read("control.silver").select("control_key", "last_extract"),
        [("1", WATERMARK), ("2", None)],
    )


def test_gold_loader_is_selected_by_loader_name_not_table_name(warehouse, frame, sheet):
    warehouse.attach(
        "silver.t",
        frame(
            "id int, tier string, load_date string",
            (1, "A", "20250601"),
            (1, "B", "20250602"),
        ),
    )
    path = sheet(
        LOAD_HEADER,
        "1,1,silver,t,gold,dim_named_like_a_dimension,id,old_append_name",
        "2,1,silver,t,gold,fact_named_like_a_fact,,snapshot_dimension",
        "3,1,silver,t,gold,history,id,scd2_upsert",
        "4,1,silver,t,gold,unknown,id,mystery",
    )
    for _ in range(2):
        outcomes = load_from_control(
            warehouse, "gold", path, loader_aliases={"old_append_name": "append_facts"}
        )
        assert [warehouse.read(row.target).count() for row, _ in outcomes[:3]] == [
            2,
            1,
            1,
        ]
        assert "no known loader: mystery" in outcomes[3].run.error_message


def test_nightly_pipeline_resumes_after_failure_and_loads_next_day_incrementally(
    spark, warehouse, frame, sheet, stop_before_publishing
):
    bronze_csv = sheet(
        f"{EXTRACT_HEADER},key_field",
        "1,1,people,,bronze,a,1,changed,,id",
        "2,1,people,,bronze,b,0,,,id",
    )
    gold_csv = sheet(
        LOAD_HEADER,
        "1,1,silver,a,gold,a,id,scd2_upsert",
        "2,1,silver,b,gold,b,,snapshot_dimension",
    )
    warehouse.attach("bronze_sheet", scan_control_csv(spark, bronze_csv))
    warehouse.attach("gold_sheet", scan_control_csv(spark, gold_csv))

    def run_pipeline(run_date, *people):
        warehouse.attach("people", frame(PEOPLE_SCHEMA, *people))
        return {
            run.target_object: run
            for run in run_nightly_pipeline(
                warehouse, run_date, "bronze_sheet", "gold_sheet"
            )
        }

    stop_before_publishing("silver.a")
    initial_runs = run_pipeline(RUN_DATE, (1, "A", WATERMARK))
    assert [initial_runs[name].status for name in ("silver.a", "gold.a", "gold.b")] == [
        "Failure",
        "Cancelled",
        "Success",
    ]
    resumed_runs = run_pipeline(RUN_DATE, (1, "A", WATERMARK))
    assert all(run.succeeded for run in resumed_runs.values())
    assert [
        resumed_runs[name].run_id == initial_runs[name].run_id
        for name in ("bronze.a", "gold.b", "gold.a")
    ] == [True, True, False]

    run_pipeline(
        date(2025, 7, 2), (1, "B", JUST_AFTER_WATERMARK), (2, "unmodified", WATERMARK)
    )
    assert_rows_equal(
        warehouse.read("gold.a").select("tier", "elt_valid_to"),
        [("A", date(2025, 7, 2)), ("B", date.max)],
    )
    assert_rows_equal(
        warehouse.read("gold.b").select("tier"), [("B",), ("unmodified",)]
    )
    run_pipeline(RUN_DATE, (1, "A", WATERMARK))
    assert collect_rows(
        warehouse.read("control.bronze").filter("control_key = '1'"), "last_extract"
    ) == [(JUST_AFTER_WATERMARK,)]


@pytest.mark.parametrize("line", ["1,1,Table,a,b", "2,1,Table,a,c,k1,k2"])
def test_wrong_field_count_fails_when_header_has_unused_columns(spark, sheet, line):
    path = sheet("control_key,active_ind,src_type,src_table,tgt_table,key_field", line)
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        scan_control_csv(spark, path).select("key_field").collect()


def test_source_column_lists_are_concatenated(spark, sheet):
    control_df = scan_control_csv(
        spark,
        sheet("control_key,SRC_COLUMN_LIST1,SRC_COLUMN_LIST2", '1,"a,b",c', "2,,"),
    )
    assert collect_rows(control_df, "src_columns") == [("a,b,c",), (None,)]


def test_crash_before_watermark_commit_does_not_duplicate_rows_next_day(
    warehouse, frame, sheet, monkeypatch
):
    path = sheet(EXTRACT_HEADER, "1,1,people,id,bronze,a,1,changed,")
    warehouse.attach("people", frame(PEOPLE_SCHEMA, (1, "A", WATERMARK)))
    with monkeypatch.context() as patch:
        patch.setattr(control_plans, "store_watermarks", lambda *_: None)
        load_from_control(warehouse, "bronze", path, RUN_DATE)
    warehouse.attach(
        "people",
        frame(PEOPLE_SCHEMA, (1, "A", WATERMARK), (2, "A", JUST_AFTER_WATERMARK)),
    )
    load_from_control(warehouse, "bronze", path, date(2025, 7, 2))
    assert_rows_equal(warehouse.read("bronze.a"), [(1, "20250701"), (2, "20250702")])
    assert collect_rows(warehouse.read("control.bronze"), "last_extract") == [
        (JUST_AFTER_WATERMARK,)
    ]


@pytest.mark.parametrize("corrected", ["bronze", "silver"])
def test_nightly_pipeline_recovers_after_key_field_is_corrected(
    spark, warehouse, frame, sheet, corrected
):
    def attach_control_sheet(layer, *lines):
        warehouse.attach(layer, scan_control_csv(spark, sheet(LOAD_HEADER, *lines)))

    warehouse.attach("people", frame(PEOPLE_SCHEMA, (1, "A", WATERMARK)))
    attach_control_sheet("bronze", "1,1,,people,bronze,a,idd,")
    attach_control_sheet("gold")
    assert (
        "idd"
        in run_nightly_pipeline(warehouse, RUN_DATE, "bronze", "gold")[-1].error_message
    )
    attach_control_sheet(
        corrected,
        {"bronze": "1,1,,people,bronze,a,id,", "silver": "1,1,bronze,a,silver,a,id,"}[
            corrected
        ],
    )
    runs = run_nightly_pipeline(
        warehouse,
        RUN_DATE,
        "bronze",
        "gold",
        silver_sheet="silver" if corrected == "silver" else None,
    )
    assert (
        all(run.succeeded for run in runs) and warehouse.read("silver.a").count() == 1
    )
