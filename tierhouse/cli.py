"""Command-line interface with one subcommand per load, for use from any scheduler.

Each load prints one JSON line per run. The exit status is 1 if any run failed.
"""

from __future__ import annotations

import argparse
import json
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame

from tierhouse.jobs.index import all_jobs
from tierhouse.operators.unions import CASE_INSENSITIVE_COLLATION
from tierhouse.plans import (
    calendars,
    control,
    gold,
    nightly,
    silver,
    staging,
    tables,
    upkeep,
)
from tierhouse.rental.star import refresh_star
from tierhouse.reports.catalog import detect_column_drift
from tierhouse.reports.files import RETENTION_HOURS
from tierhouse.reports.lineage import load_order, stale_downstream
from tierhouse.reports.quality import check_history_integrity
from tierhouse.reports.runs import duration_fit, failure_streaks, status_summary
from tierhouse.session import build_session
from tierhouse.sources.audit import FAILURE, LoadFailed, LoadRun
from tierhouse.sources.control_csv import scan_control_csv
from tierhouse.sources.listing import list_columns
from tierhouse.sources.warehouse import Warehouse

LOG_REPORTS = {
    "summary": status_summary,
    "outages": failure_streaks,
    "durations": duration_fit,
    "stale": stale_downstream,
    "order": load_order,
}

ARGUMENTS = {
    "source": {
        "help": "a stored table, an input, or a table or view of Spark's catalog"
    },
    "target": {"help": "the table to write"},
    "name": {"help": "a stored table"},
    "prefix": {"help": "the literal start of the source tables' names"},
    "base": {"help": "the source whose tables are named <base>_<variant>__<entity>"},
    "layer": {"choices": list(control.CONTROL_TABLES)},
    "sheet_path": {"help": "a control CSV"},
    "bronze_sheet": {"help": "the control CSV for extraction"},
    "gold_sheet": {"help": "the control CSV for gold"},
    "variant": {
        "help": "the source variant whose tables are named <variant>__<entity>"
    },
    "--silver-sheet": {
        "help": "a control CSV that overrides the silver rows derived from bronze's"
    },
    "--tables": {"help": "the only tables to stage, comma-separated"},
    "--split": {
        "help": "name a model by the piece of its table's name after this text"
    },
    "--remove": {"help": "name a model by its table's name without this text"},
    "--suffix": {"default": "", "help": "put after each model's name"},
    "--tag-column": {"default": "source_system"},
    "--collation": {
        "default": CASE_INSENSITIVE_COLLATION,
        "help": "how text compares in union tables",
    },
    "--overwrite": {"action": "store_true"},
    "--keys": {"required": True, "help": "comma-separated key columns"},
    "--date-column": {"default": "load_date"},
    "--close-at": {"choices": ["next_day", "successor"], "default": "next_day"},
    "--null-token": {"help": "text that stands for null in the row hash"},
    "--unhashed": {"help": "columns to leave out of the hash, if the source has none"},
    "--match-on": {"help": "columns to match on besides the hash"},
    "--update": {"help": "the only columns that a match changes"},
    "--insert-only": {"help": "columns that a match never changes"},
    "--start": {"type": date.fromisoformat, "required": True},
    "--end": {"type": date.fromisoformat, "required": True},
    "--night": {"type": date.fromisoformat, "required": True},
    "--load-date": {"type": date.fromisoformat},
    "--loader-alias": {
        "nargs": 2,
        "action": "append",
        "default": [],
        "metavar": ("NAME", "LOADER"),
    },
    "--target-prefix": {"default": ""},
    "--retention-hours": {"type": float, "default": RETENTION_HOURS},
    "--report": {"choices": list(LOG_REPORTS), "default": "summary"},
    "--staging-prefix": {"default": "staging."},
    "--gold-prefix": {"default": "gold."},
    "--dry-run": {"action": "store_true"},
}


def _run_silver(
    warehouse: Warehouse, close_at: str, null_token: str | None, **names: str
) -> LoadRun:
    """Load bronze rows newer than the watermark into a silver history table."""
    return silver.bronze_to_silver(
        warehouse, **names, rules=silver.SilverRules(close_at, null_token)
    )


def _run_reload(warehouse: Warehouse, prefix: str, target_prefix: str) -> list[LoadRun]:
    """Reload current rows from each table matching a prefix, stripping that prefix from the target name."""
    return tables.reload_by_prefix(warehouse, warehouse, prefix, target_prefix)


def _find_source_tables(
    warehouse: Warehouse, base: str
) -> tuple[str, dict[str, DataFrame]]:
    source_tables = {
        name.rpartition(".")[2]: warehouse.read(name)
        for name in warehouse.list_sources(f"{base}_")
    }
    return base.rpartition(".")[2].lower(), source_tables


def _run_sources(
    warehouse: Warehouse, base: str, tag_column: str, collation: str, dry_run: bool
) -> staging.UnionPlan:
    """Stage all tables from a source and union the entities shared across its variants."""
    base, source_tables = _find_source_tables(warehouse, base)
    if not dry_run:
        staging.stage_tables(warehouse, source_tables)
    return staging.build_unions(
        warehouse, base, source_tables, tag_column, collation, dry_run
    )


def _run_models(
    warehouse: Warehouse,
    base: str,
    variant: str,
    tag_column: str,
    collation: str,
    overwrite: bool,
    **naming: str,
) -> staging.UnionPlan:
    """Stage one source variant with custom model names and union it with previously staged variants."""
    models = [staging.SourceModels(variant.lower(), **naming)]
    base, source_tables = _find_source_tables(warehouse, base)
    return staging.build_source_models(
        warehouse, base, source_tables, models, tag_column, collation, overwrite
    )


def _run_layer(
    warehouse: Warehouse, loader_alias: list[list[str]], **settings: object
) -> list[LoadRun]:
    """Run the load for each active row in a control sheet."""
    outcomes = control.load_from_control(
        warehouse, loader_aliases=dict(loader_alias), **settings
    )
    return [outcome.run for outcome in outcomes]


def _run_nightly(
    warehouse: Warehouse,
    night: date,
    loader_alias: list[list[str]],
    **paths: str | None,
) -> list[LoadRun]:
    """Run or resume the nightly pipeline: control sheets, extraction, silver and gold."""
    sheets = {
        sheet: f"upload.{sheet.removesuffix('_sheet')}"
        for sheet, path in paths.items()
        if path
    }
    for sheet, name in sheets.items():
        warehouse.attach(
            name,
            scan_control_csv(warehouse.spark, paths[sheet], warehouse.workspace_id),
        )
    return nightly.run_nightly_pipeline(
        warehouse, night, loader_aliases=dict(loader_alias), **sheets
    )


def _report_status(warehouse: Warehouse, report: str) -> DataFrame:
    """Build a report from the warehouse's audit log."""
    return LOG_REPORTS[report](warehouse.audit.read())


def _report_schema_drift(
    warehouse: Warehouse, staging_prefix: str, gold_prefix: str
) -> DataFrame:
    """Report schema drift between staging and gold tables with matching names."""
    return detect_column_drift(
        list_columns(warehouse, gold_prefix), list_columns(warehouse, staging_prefix)
    )


def _check_history(warehouse: Warehouse, name: str, keys: str) -> DataFrame:
    """Count gaps, overlaps and keys with multiple current rows in an SCD Type 2 table."""
    return check_history_integrity(warehouse.read(name), keys)


def _show_table(warehouse: Warehouse, name: str) -> DataFrame:
    """Show a table, or export it with --output."""
    return warehouse.read(name)


COMMANDS: dict[str, tuple[Callable, str]] = {
    "silver": (
        _run_silver,
        "source target --keys --date-column --close-at --null-token",
    ),
    "stage": (gold.stage_current, "source target --keys --date-column"),
    "dimension": (gold.load_scd2_dimension, "source target --keys"),
    "snapshot": (gold.load_snapshot_dimension, "source target --date-column"),
    "append": (gold.append_new_facts, "source target --unhashed --match-on"),
    "merge": (tables.merge_into, "source target --keys --update --insert-only"),
    "restate": (tables.restate_date_range, "source target --date-column --start --end"),
    "copy": (tables.copy_table, "source target"),
    "reload": (_run_reload, "prefix --target-prefix"),
    "sources": (_run_sources, "base --tag-column --collation --dry-run"),
    "models": (
        _run_models,
        "base variant --tables --split --remove --suffix --tag-column --collation --overwrite",
    ),
    "calendar": (calendars.load_calendar, "target --start --end"),
    "fiscal-calendar": (calendars.extend_fiscal_calendar, "target --start --end"),
    "layer": (_run_layer, "layer sheet_path --load-date --date-column --loader-alias"),
    "night": (
        _run_nightly,
        "bronze_sheet gold_sheet --night --silver-sheet --loader-alias",
    ),
    "star": (refresh_star, "target"),
    "compact": (upkeep.compact_table, "name --dry-run"),
    "compact-all": (upkeep.compact_warehouse, "--dry-run"),
    "compact-log": (upkeep.compact_audit_log, ""),
    "upkeep": (upkeep.inspect_warehouse, "--retention-hours"),
    "status": (_report_status, "--report"),
    "drift": (_report_schema_drift, "--staging-prefix --gold-prefix"),
    "check-history": (_check_history, "name --keys"),
    "show": (_show_table, "name"),
}


def _get_docstring_summary(func: Callable) -> str:
    return func.__doc__.splitlines()[0].replace("``", "")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("tierhouse", description=__doc__)
    parser.add_argument("--warehouse", help="the warehouse's root folder")
    parser.add_argument(
        "--workspace-id", type=int, default=0, help="whose control rows to run"
    )
    parser.add_argument(
        "--catalog-prefix",
        help="publish tables in Spark's catalog, with this before their names",
    )
    parser.add_argument("--inputs", help="a folder of <name>.parquet sources")
    parser.add_argument(
        "--input-prefix",
        default="",
        help="put before each input's name, as in 'bronze.'",
    )
    parser.add_argument(
        "--output",
        help="a new folder for a report's rows; without it the first few are shown",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, arg_spec) in COMMANDS.items():
        command_parser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(handler),
            description=_get_docstring_summary(handler),
        )
        for argument in arg_spec.split():
            command_parser.add_argument(argument, **ARGUMENTS[argument])
    job_parser = subparsers.add_parser(
        "job", help="Run a ready-made job over --inputs."
    )
    job_subparsers = job_parser.add_subparsers(
        dest="name", required=True, metavar="name"
    )
    for name, handler in all_jobs().items():
        job_subparsers.add_parser(name, help=_get_docstring_summary(handler))
    return parser


def _report_result(
    result: DataFrame | LoadRun | list[LoadRun] | tuple, output_path: str | None
) -> int:
    if isinstance(result, DataFrame):
        if output_path:
            result.write.parquet(output_path)
        else:
            result.show(truncate=60)
        return 0
    if isinstance(result, tuple):
        print(json.dumps(result._asdict()))
        return 0
    runs = [result] if isinstance(result, LoadRun) else result
    for run in runs:
        print(json.dumps(asdict(run), default=str))
    return int(any(run.status == FAILURE for run in runs))


def main(argv: Sequence[str] | None = None) -> int:
    parser = build_parser()
    args = parser.parse_args(argv)
    required_option = "inputs" if args.command == "job" else "warehouse"
    if not getattr(args, required_option):
        parser.error(f"{args.command} needs --{required_option}")
    spark = build_session()
    if args.command == "job":
        return _report_result(all_jobs()[args.name](spark, args.inputs), args.output)

    warehouse = Warehouse(spark, args.warehouse, args.workspace_id, args.catalog_prefix)
    if args.inputs:
        warehouse.attach_folder(args.inputs, args.input_prefix)
    handler, arg_spec = COMMANDS[args.command]
    param_names = [
        argument.removeprefix("--").replace("-", "_") for argument in arg_spec.split()
    ]
    try:
        result = handler(
            warehouse, **{name: getattr(args, name) for name in param_names}
        )
    except LoadFailed as exc:
        result = exc.run
    return _report_result(result, args.output)
