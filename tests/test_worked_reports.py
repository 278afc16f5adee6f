"""Test reports against hand-computed results covering nulls, ties and boundary conditions."""

import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.compare import assert_rows_equal
from tierhouse.jobs.index import all_jobs
from tierhouse.sources.inputs import SCHEMAS

# Change log growth in MB per changed row, assuming twice the 200-byte row size.
MB_PER_CHANGE = 400 / 1024**2


def mar(day):
    return date(2025, 3, day)


TODAY = mar(31)


def price_row(unit_id, start_date=None, rent=None, period=1, day=TODAY, **overrides):
    row = {
        "building_availability_id": unit_id,
        "period_id": period,
        "from_date": start_date,
        "price": rent,
    }
    return "availability_history", {**row, "load_date": day, **overrides}


def period_row(unit_id, enter_date=None, leave=None, period=1, day=TODAY, **overrides):
    row = {
        "building_availability_id": unit_id,
        "period_id": period,
        "enter_market": enter_date,
        "exit_market": leave,
    }
    return "availability_periods", {**row, "load_date": day, **overrides}


def unit_row(unit_id, property_id=None, day=TODAY, **overrides):
    return "rental_units", {
        "unit_id": unit_id,
        "property_id": property_id,
        "load_date": day,
        **overrides,
    }


def property_row(property_id, **overrides):
    return "rental_properties", {
        "property_id": property_id,
        "load_date": TODAY,
        **overrides,
    }


def comp_row(comp_id, subject_id, day=TODAY):
    return "comp_portfolio", {
        "comp_id": comp_id,
        "subject_id": subject_id,
        "load_date": day,
    }


def lease_row(lease_id, day, batch=1, **overrides):
    return "bronze_leases", {
        "lease_id": lease_id,
        "load_date": day,
        "batch_no": batch,
        **overrides,
    }


def columns(schema, table, *names, kinds=(), workspace=1):
    base_row = {"workspace_id": workspace, "table_schema": schema, "table_name": table}
    return [
        (
            "column_catalog",
            {
                **base_row,
                "ordinal": i,
                "column_name": name,
                "data_type": dtype,
                "is_alias": dtype == "own",
            },
        )
        for i, (name, dtype) in enumerate(
            zip(names, kinds or ["int"] * len(names), strict=True), start=1
        )
    ]


def run(
    run_id, target, end, status="Success", rows=None, seconds=0, process="copy_table"
):
    row = {
        "run_id": run_id,
        "workspace_id": 1,
        "target_object": target,
        "process_name": process,
        "status": status,
    }
    return "load_log", {
        **row,
        "start_time": end - timedelta(seconds=seconds),
        "end_time": end,
        "insert_count": rows,
    }


def file_row(folder, rows, listing="manifest"):
    return "lake_files", {
        "workspace_id": 1,
        "folder": folder,
        "path": str(rows),
        "listing": listing,
        "row_count": rows,
    }


def control_row(sheet, key=None, **overrides):
    return "load_control", {
        "workspace_id": 1,
        "sheet": sheet,
        "control_key": key,
        **overrides,
    }


@pytest.fixture
def job(spark, tmp_path_factory):
    """Run a job against a temporary input directory containing only the given rows."""

    def run_job(name, *rows):
        input_dir = tmp_path_factory.mktemp("inputs")
        for table in {table for table, _ in rows}:
            schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
            arrow_table = pa.Table.from_pylist(
                [row for row_table, row in rows if row_table == table], schema
            )
            pq.write_table(arrow_table, input_dir / f"{table}.parquet")
        return all_jobs()[name](spark, str(input_dir))

    return run_job


def test_comp_rent_benchmark(job):
    prices = [
        price_row(1, mar(1), 900),
        price_row(1, mar(2), 100),
        price_row(1, mar(2), 300),
        price_row(1, mar(3)),
    ]
    prices += [
        price_row(2, mar(1), max_price=100),
        price_row(3, mar(1), 300),
        price_row(4, mar(1), 999),
    ]
    units = [
        unit_row(1, 10, sqft=50),
        unit_row(1, None, sqft=100),
        unit_row(2, 20, sqft=100),
        unit_row(3, 20, sqft=100),
    ]
    comps = [
        comp_row(20, 10),
        comp_row(20, 10),
        comp_row(10, 10),
        comp_row(10, 30),
        comp_row(20, None),
        comp_row(20, 40, date(2025, 4, 1)),
    ]
    result_df = job(
        "comp_rent_benchmark", *prices, *units, unit_row(4, 20, sqft=0), *comps
    )
    assert_rows_equal(
        result_df, [(10, 1, 3.0, 2, 2.0, 1.5), (30, 0, None, 1, 3.0, None)]
    )


def test_rent_calendar_rollup(job):
    included = [price_row(1, date(2024, 1, 1), effective_price=10)] * 2
    included += [price_row(1, date(2024, 3, 31), max_effective_price=20)]
    excluded = [
        price_row(1, date(2023, 12, 31), effective_price=99),
        price_row(2, mar(1), 99),
    ]
    assert_rows_equal(
        job(
            "rent_calendar_rollup",
            *included,
            *excluded,
            unit_row(1, 10),
            property_row(10),
        ),
        [
            ("month", "Unknown", "FY2024", "Q1", 202401, 1, 1, 10.0),
            ("month", "Unknown", "FY2024", "Q1", 202403, 1, 1, 20.0),
            ("quarter", "Unknown", "FY2024", "Q1", None, 2, 1, 15.0),
            ("year", "Unknown", "FY2024", None, None, 2, 1, 15.0),
            ("state", "Unknown", None, None, None, 2, 1, 15.0),
            ("total", None, None, None, None, 2, 1, 15.0),
        ],
    )


def test_daily_units_on_market(job):
    periods = [
        period_row(1, mar(28), mar(30)),
        period_row(1, mar(29), mar(31), 2),
        period_row(2, mar(30)),
        period_row(2, None, mar(9), 2),
    ]
    periods += [
        period_row(3, date(2023, 12, 30), date(2024, 1, 2)),
        period_row(3, mar(5), mar(4), 2),
    ]
    dimensions = [
        unit_row(1, 10),
        unit_row(2, 10),
        property_row(10, city="Zug"),
        property_row(10, city="arth"),
    ]
    assert_rows_equal(
        job("daily_units_on_market", *periods, *dimensions),
        [
            ("Unknown", date(2024, 1, 1), 1),
            *(("arth", mar(day), 1 + (day == 30)) for day in (28, 29, 30, 31)),
        ],
    )


def test_property_vacancy_trend(job):
    units = [
        unit_row(1, 10, mar(1)),
        unit_row(1, 10),
        unit_row(1, 9),
        unit_row(2, 10),
        unit_row(3, 10),
        unit_row(4, 10),
        unit_row(5),
    ]
    periods = [
        period_row(1),
        period_row(1, leave=mar(1), period=2),
        period_row(2, leave=date(2025, 2, 28)),
    ]
    result_df = job(
        "property_vacancy_trend",
        *units,
        *periods,
        period_row(3, leave=date(2026, 1, 1)),
        period_row(5),
    )
    assert_rows_equal(
        result_df, [(10, mar(1), 1, 0, 0, 0.0, None), (10, TODAY, 4, 1, 2, 0.25, 1)]
    )


def test_weekly_leasing_velocity(job):
    same_week = [period_row(1, None, mar(2), days_on_market=1)] * 2 + [
        period_row(1, mar(6), mar(8), 2),
        period_row(1, None, mar(7), 3),
    ]
    other_periods = [
        period_row(1, None, mar(3), 4, days_on_market=11),
        period_row(1, mar(9), mar(8), 5),
        period_row(2, mar(9), mar(9)),
    ]
    result_df = job(
        "weekly_leasing_velocity",
        *same_week,
        *other_periods,
        price_row(1, mar(1), period=3),
        unit_row(1, beds=2),
        unit_row(1),
    )
    assert_rows_equal(
        result_df, [(mar(7), 2, 4, 5.0, 4.0), (mar(14), None, 1, 0.0, 0.0)]
    )


def test_period_price_changes(job):
    prices = [
        price_row(1, mar(2), 30),
        price_row(1, mar(2), 20),
        price_row(1, mar(2), 20),
        price_row(1, mar(3), max_price=10),
    ]
    result_df = job(
        "period_price_changes",
        *prices,
        price_row(1, mar(1), to_date=mar(9)),
        price_row(2),
        price_row(3, mar(1), 5, None),
    )
    assert_rows_equal(
        result_df,
        [
            (1, 1, mar(1), mar(9), 3, 20, 10, 1, 1),
            (2, 1, None, None, 0, None, None, 0, 0),
        ],
    )


def test_star_join_audit(job):
    periods = [period_row(1), period_row(1), period_row(2), period_row(3)]
    prices = [price_row(1), price_row(1), price_row(1), price_row(2, day=mar(1))]
    dimensions = [
        unit_row(1, 10),
        unit_row(2),
        property_row(10),
        comp_row(10, 20),
        comp_row(10, 20),
        comp_row(10, None),
    ]
    assert_rows_equal(
        job("star_join_audit", *periods, *prices, *dimensions),
        [(TODAY, 4, 2, 1, 1, 2 * 3 * 2 + 1 + 1)],
    )


def test_fact_surrogate_key_lookup(job):
    def compute_expected_key(day):
        return abs(
            int.from_bytes(sha256(f"1|{day}".encode()).digest()[:8], signed=True)
        )

    units = [
        unit_row(1, 10, mar(day), sqft=sqft)
        for day, sqft in ((2, 50), (3, 50), (4, 60), (4, 61), (6, 70))
    ]
    prices = [
        price_row(1, mar(1)),
        price_row(1, mar(5)),
        price_row(1, mar(6)),
        price_row(1),
        price_row(2, mar(9)),
    ]
    assert_rows_equal(
        job("fact_surrogate_key_lookup", *units, *prices).select(
            "from_date", "match_kind", "sqft", "surrogate_key"
        ),
        [
            (mar(1), "earliest", 50, compute_expected_key(mar(2))),
            (mar(5), "in_force", 50, compute_expected_key(mar(2))),
            (mar(6), "in_force", 70, compute_expected_key(mar(6))),
            (None, "none", None, None),
            (mar(9), "none", None, None),
        ],
    )


def test_classify_incoming_keys(job):
    existing = [
        period_row(1, day=mar(1), deposit=5),
        period_row(1, day=mar(2)),
        period_row(2, day=mar(1)),
        period_row(3, day=mar(1)),
    ]
    result_df = job(
        "classify_incoming_keys",
        *existing,
        period_row(1),
        period_row(1),
        period_row(2),
        period_row(2, deposit=0),
        period_row(4),
    )
    expected = [
        (1, "unchanged", 1, 2),
        (2, "changed", 1, 2),
        (3, "untouched", 1, 0),
        (4, "new", 0, 1),
    ]
    assert_rows_equal(result_df.drop("period_id"), expected)


def test_attribute_change_log(job):
    valid_rows = [
        lease_row(1, "20250301", rent=5),
        lease_row(1, "20250301", 2, rent=5),
        lease_row(1, "20250303", notes=""),
    ]
    skipped_rows = [
        lease_row(1, "20250302", rent=6),
        lease_row(1, "20250302", rent=7),
        lease_row(1, "20250230"),
    ]
    result_df = job(
        "attribute_change_log", *valid_rows, *skipped_rows, lease_row(None, "20250304")
    )
    assert_rows_equal(
        result_df,
        [
            (1, mar(3), "rent", mar(1), "5.00", None),
            (1, mar(3), "notes", mar(1), None, ""),
        ],
    )


def test_late_rows_report(job):
    last_batch = [
        lease_row(1, "20250305", 3),
        lease_row(1, "20250301", 3),
        lease_row(None, "20250304", 3),
        lease_row(2, "20250306", 3),
    ]
    assert_rows_equal(
        job(
            "late_rows_report",
            lease_row(1, "20250305"),
            lease_row(1, None, 2),
            lease_row(1, " 20250309", 2),
            *last_batch,
        ),
        [
            (1, "taken", None, 1, 1, None),
            (2, "undated", mar(5), 1, 1, None),
            (2, "malformed", mar(5), 1, 1, None),
            (3, "same_day", mar(5), 1, 1, None),
            (3, "late", mar(5), 2, 1, 4),
            (3, "taken", mar(5), 1, 1, None),
        ],
    )


def test_row_hash_collisions(job):
    colliding_rows = [
        lease_row(1, None, home_phone="5"),
        lease_row(1, "20250301", home_phone="5"),
        lease_row(1, None, work_phone="5"),
    ]
    other_rows = [
        lease_row(2, None, work_phone="5"),
        lease_row(None, None, home_phone="5"),
        lease_row(None, None, notes="5"),
    ]
    assert_rows_equal(
        job("row_hash_collisions", *colliding_rows, *other_rows),
        [(1, sha256(b"5").hexdigest(), 2, 3)],
    )


def test_fact_append_loss_audit(job):
    first_batch = [
        price_row(1, rent=5, period=None, day=mar(1)),
        price_row(2, rent=5, day=mar(1)),
    ]
    second_batch = [
        price_row(1, rent=5, period=None),
        price_row(1, rent=5),
        price_row(3, max_price=5),
        price_row(1, rent=6),
        price_row(3, rent=6),
    ]
    assert_rows_equal(
        job("fact_append_loss_audit", *first_batch, *second_batch),
        [(mar(1), 2, 2, 0, 0), (TODAY, 5, 2, 1, 2)],
    )


def test_key_quality_report(job):
    properties = [
        property_row(1, city="a"),
        property_row(1, city="A"),
        property_row(2),
        property_row(2),
    ]
    result_df = job(
        "key_quality_report",
        *properties,
        comp_row(1, None),
        comp_row(1, None),
        unit_row(1),
        period_row(1),
        price_row(1),
    )
    assert_rows_equal(
        result_df.drop("load_date"),
        [
            ("rental_properties", 4, 0, 1, 2, 1),
            ("comp_portfolio", 2, 2, 1, 0, 0),
            ("rental_units", 1, 0, 0, 1, 0),
            ("availability_periods", 1, 0, 0, 1, 0),
            ("availability_history", 1, 1, 0, 0, 0),
        ],
    )


def test_discover_source_tables(job):
    shared_entity_columns = [
        *columns("source", "ERP_a__X__old", "B", "a"),
        *columns("source", "erp_b__x", "c"),
    ]
    other_columns = [
        *columns("source", "erp_c__x", "c", workspace=2),
        *columns("source", "erp_solo", "c"),
    ]
    other_columns += [
        *columns("source", "erpx__x", "c"),
        *columns("gold", "erp_d", "c"),
    ]
    assert_rows_equal(
        job("discover_source_tables", *shared_entity_columns, *other_columns),
        [
            (1, "ERP_a__X__old", "erp_a", "x", "b,a", "stg_erp_a__x", "int_erp__x_all"),
            (1, "erp_b__x", "erp_b", "x", "c", "stg_erp_b__x", "int_erp__x_all"),
            (2, "erp_c__x", "erp_c", "x", "c", "stg_erp_c__x", None),
            (
                1,
                "erp_solo",
                "erp_solo",
                "erp_solo",
                "c",
                "stg_erp_solo__erp_solo",
                None,
            ),
        ],
    )


def test_extract_column_plan(job):
    source_columns = columns(
        "source",
        "t",
        *"abcdef",
        kinds=["TIMESTAMP", "VarBinary", "own", "ntext", "image", "xml "],
    )
    plan_df = job("extract_column_plan", *source_columns).select(
        "action", "output_name", "output_position"
    )
    retained_columns = [
        ("hex", "b_Hex", 1),
        ("string", "d", 2),
        ("bytes", "e", 3),
        ("keep", "f", 4),
    ]
    assert_rows_equal(
        plan_df, [*retained_columns, ("drop", None, None), ("drop", None, None)]
    )


def test_schema_guard_report(job):
    unmatched = [*columns("staging", "new", "a"), *columns("gold", "old", "a")]
    type_changed = [
        *columns("staging", "typed", "a"),
        *columns("gold", "typed", "a", kinds=["date"]),
    ]
    case_changed = [
        *columns("staging", "cased", "A", "b"),
        *columns("gold", "cased", "a"),
    ]
    assert_rows_equal(
        job("schema_guard_report", *unmatched, *type_changed, *case_changed).drop(
            "workspace_id"
        ),
        [
            ("new", 0, 1, 1, "first_run"),
            ("old", 1, 0, 1, "no_staging"),
            ("typed", 1, 1, 0, "ok"),
            ("cased", 1, 2, 2, "mismatch"),
        ],
    )


def test_union_totals_ignoring_case(job):
    entries = [
        ("east", {"id": 1, "payee": "gone", "amount": "9.00"}),
        ("east", {"ID": 1, "Payee": "Élan", "amount": "1.50"}),
        ("west", {"id": 1, "payee": "éLAN", "amount": "-0.25"}),
        ("west", {"id": 2, "payee": "Elan", "amount": 7}),
        ("west", {"id": 3, "amount": "1.5"}),
        ("west", {"id": None, "payee": "Elan", "amount": "9.00"}),
    ]
    lines = [
        (
            "landed_lines",
            {
                "line_id": i,
                "feed": f"erp_{variant}__ledger",
                "load_date": TODAY,
                "line": json.dumps(entry),
            },
        )
        for i, (variant, entry) in enumerate(entries)
    ]
    result_df = job("union_totals_ignoring_case", *lines)
    assert_rows_equal(
        result_df, [("élan", 2, 2, Decimal("1.25")), ("elan", 1, 1, 0), (None, 1, 1, 0)]
    )


def test_derive_enriched_control(job):
    existing_rows = [control_row("enriched", "1", active_ind=1, tgt_db="own")] * 2 + [
        control_row("enriched", "3", active_ind=1)
    ]
    new_row = control_row(
        "bronze",
        "2",
        active_ind=1,
        src_system="sf",
        tgt_db="raw",
        last_extract="6/1/2025 0:00",
    )
    invalid_rows = [
        control_row("bronze", "3", active_ind=0),
        control_row("bronze", "3"),
        control_row("bronze"),
    ]
    merged_df = job(
        "derive_enriched_control",
        *existing_rows,
        control_row("bronze", "1", tgt_db="raw"),
        new_row,
        *invalid_rows,
    )
    assert_rows_equal(
        merged_df.select(
            "control_key",
            "active_ind",
            "load_group",
            "src_db",
            "tgt_db",
            "incremental_field",
        ),
        [
            *[("1", None, None, None, "own", None)] * 2,
            ("2", 1, "SF_TABLES", "raw", "Enriched_Lakehouse", "6/1/2025 0:00"),
            ("3", 1, None, None, None, None),
        ],
    )


def test_row_count_reconciliation(job):
    noon = datetime(2025, 6, 1, 12)
    runs = [
        run("a", "tied", noon, rows=1),
        run("b", "tied", noon, rows=5),
        run("c", "tied", noon, "Failure", 9),
    ]
    runs += [
        run("d", "short", noon, rows=5),
        run("e", "bare", noon, rows=5),
        run("f", "x", noon, process="extract"),
    ]
    files = [
        file_row("tied", 2),
        file_row("tied", 3),
        file_row("tied", None),
        file_row("short", 4),
        file_row("bare", 5, "storage"),
    ]
    assert_rows_equal(
        job("row_count_reconciliation", *runs, *files).drop("workspace_id"),
        [
            ("tied", 5, 5, 0, "match"),
            ("short", 5, 4, -1, "mismatch"),
            ("bare", 5, None, None, "unknown"),
        ],
    )


def test_load_freshness(job):
    cutoff = datetime(2025, 6, 24)
    now = datetime(2025, 7, 1)
    epsilon = timedelta(microseconds=1)
    targets = [
        control_row("gold", active_ind=int(name != "z"), tgt_db="d", tgt_table=name)
        for name in "abcz"
    ]
    runs = [
        run("1", "d.a", cutoff),
        run("2", "d.a", cutoff, "Failure"),
        run("3", "d.b", cutoff - epsilon),
    ]
    runs += [
        run("4", "d.b", now + epsilon),
        run("5", "d.c", now, "Failure"),
        run("5", "d.c", now, "Failure"),
    ]
    result_df = job("load_freshness", *targets, *runs).drop("workspace_id")
    assert_rows_equal(
        result_df,
        [
            ("d.a", cutoff, 0, "fresh"),
            ("d.b", cutoff - epsilon, 0, "stale"),
            ("d.c", None, 1, "never"),
        ],
    )


def test_load_duration_fit(job):
    points = [("line", 0, 1), ("line", 1, 3), ("line", 2, 2), ("line", 3, -1)]
    points += [("flat", 0, 4), ("flat", 1, 4), ("one", 1, 1)]
    runs = [
        run(
            str(i),
            "t",
            datetime(2025, 6, 1),
            rows=million_rows * 10**6,
            seconds=seconds,
            process=process,
        )
        for i, (process, million_rows, seconds) in enumerate(points)
    ]
    result_df = job("load_duration_fit", *runs, runs[0])
    assert_rows_equal(
        result_df,
        [
            ("line", 3, 1.5, 0.5, 0.25),
            ("flat", 2, 4.0, 0.0, None),
            ("one", 1, None, None, None),
        ],
    )


def test_table_counts_and_watermarks(job):
    rows = [
        unit_row(1),
        unit_row(1),
        unit_row(1, day=mar(1)),
        lease_row(1, "20250231"),
        lease_row(1, None),
    ]
    result_df = job(
        "table_counts_and_watermarks",
        *rows,
        price_row(1),
        period_row(1),
        property_row(1),
        comp_row(1, 2),
    )
    assert_rows_equal(
        result_df.where("NOT row_count <=> 1"),
        [
            ("rental_units", True, 3, TODAY, 2),
            ("bronze_leases", True, 2, None, 0),
            ("absent_table", False, None, None, None),
        ],
    )


def test_change_log_estimate_and_total(job):
    files = [
        file_row("a", 100),
        file_row("a", 99),
        file_row("A", 99),
        file_row("b", None),
        file_row("c", 500, "storage"),
    ]
    assert_rows_equal(
        job("change_log_estimate", *files).drop("workspace_id"),
        [
            ("a", 199, 1, 1.99 * MB_PER_CHANGE),
            ("A", 99, 0, 0.99 * MB_PER_CHANGE),
            ("b", 0, 0, 0.0),
        ],
    )
    assert_rows_equal(
        job("change_log_total", *files), [(1, 3, 1, 2.98 * MB_PER_CHANGE)]
    )


def test_observed_change_rate(job):
    result_df = job(
        "observed_change_rate",
        price_row(1, day=mar(29)),
        price_row(2, day=mar(29)),
        price_row(1),
        price_row(1),
        price_row(1),
    )
    assert_rows_equal(result_df, [(TODAY, mar(29), 2, 2, 1, 75.0, 1.5 * MB_PER_CHANGE)])
