"""Control table maintenance and metadata-driven load orchestration."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from tierhouse.functions.names import parse_names
from tierhouse.functions.schemas import conform_to_schema
from tierhouse.operators.control import (
    MergeResult,
    advance_watermark,
    upsert_keep_watermark,
    upsert_sheet,
)
from tierhouse.operators.keys import REJECT_REASON
from tierhouse.operators.versions import SCD, ScdColumns
from tierhouse.plans import gold
from tierhouse.plans.batch import Batch
from tierhouse.plans.extract import EXTRACT, extract_incremental
from tierhouse.plans.silver import BRONZE_TO_SILVER, SilverRules, bronze_to_silver
from tierhouse.reports.runs import get_reported_watermarks
from tierhouse.session import collect_metadata, create_local_df, run_concurrently
from tierhouse.sources.audit import LoadRun
from tierhouse.sources.control_csv import (
    CONTROL_SCHEMA,
    parse_sheet_lines,
    scan_control_csv,
)
from tierhouse.sources.warehouse import Warehouse

CONTROL_TABLES = {
    "bronze": "control.bronze",
    "silver": "control.silver",
    "gold": "control.gold",
}


@dataclass(frozen=True)
class ControlRow:
    """Configuration for a single load, parsed from a control table row."""

    key: str | None
    source: str
    staging: str
    target: str
    keys: list[str]
    columns: list[str]
    incremental: bool
    incremental_field: str | None
    last_extract: datetime | None
    loader: str | None
    date_column: str
    scd: ScdColumns

    @classmethod
    def of(cls, row: Row) -> ControlRow:
        source, staging, target = (
            (
                ".".join(
                    filter(
                        None,
                        (row[f"{prefix}_{part}"] for part in ("db", "schema", "table")),
                    )
                )
                if row[f"{prefix}_table"]
                else ""
            )
            for prefix in ("src", "stg", "tgt")
        )
        scd_overrides = {
            "hash": row.hash_col,
            "valid_from": row.valid_from_col,
            "valid_to": row.valid_to_col,
            "current": row.is_current_col,
            "surrogate_key": row.sk_col,
        }
        return cls(
            key=row.control_key,
            source=source,
            staging=staging or f"{target}__staging",
            target=target,
            keys=parse_names(row.key_field),
            columns=parse_names(row.src_columns),
            incremental=row.incremental_ind == 1,
            incremental_field=row.incremental_field,
            last_extract=row.last_extract,
            loader=row.loader,
            date_column=row.load_date_col or "load_date",
            scd=replace(
                SCD, **{field: name for field, name in scd_overrides.items() if name}
            ),
        )


class LoadOutcome(NamedTuple):
    """A control row and the run that wrote, or failed to write, its target."""

    row: ControlRow
    run: LoadRun


def target_name() -> Column:
    """Return an expression for the qualified name of a control row's target table."""
    return expr("concat_ws('.', nullif(tgt_db, ''), nullif(tgt_schema, ''), tgt_table)")


def import_sheet_lines(
    warehouse: Warehouse, source: str, target: str, schema: str
) -> LoadRun:
    """Overwrite a typed table with the source's valid CSV lines, quarantining malformed lines as raw text."""
    with warehouse.audit.record("import_sheet", source, target) as run:
        lines_df = warehouse.read(source)
        parsed_df = parse_sheet_lines(lines_df, schema)
        rejected_df = parsed_df.filter("NOT accepted").select(
            *lines_df.columns, lit("malformed line").alias(REJECT_REASON)
        )
        draft = warehouse.table(target).replace(
            parsed_df.filter("accepted").drop("line", "accepted"), rejected=rejected_df
        )
        run.insert_count, run.reject_count = draft.row_count, draft.reject_count
    return run


def merge_control(
    warehouse: Warehouse,
    source: str,
    target: str,
    merge: Callable[[DataFrame, DataFrame], MergeResult] = upsert_sheet,
) -> LoadRun:
    """Apply a merge function from :mod:`tierhouse.operators.control` to a stored control table."""
    with warehouse.audit.record("merge_control", source, target) as run:
        sheet_df = warehouse.read(source)
        control_table = warehouse.table(target)
        run.first_run = not control_table.exists
        merged_df, rejected_df = merge(
            control_table.read() if control_table.exists else sheet_df.limit(0),
            sheet_df,
        )
        draft = control_table.replace(merged_df, rejected=rejected_df)
        run.records_processed, run.reject_count = draft.row_count, draft.reject_count
    return run


def active_rows(warehouse: Warehouse, table_name: str) -> list[ControlRow]:
    """Return this workspace's active control rows, sorted by control key."""
    control_df = conform_to_schema(
        warehouse.read(table_name), StructType.fromDDL(CONTROL_SCHEMA)
    )
    active_df = control_df.filter(
        (col("workspace_id") == warehouse.workspace_id) & (col("active_ind") == 1)
    )
    rows = [
        ControlRow.of(row)
        for row in dict.fromkeys(collect_metadata(active_df, "active control rows"))
    ]
    return sorted(rows, key=lambda row: ((row.key or "").strip().zfill(20), row.target))


def _extract(batch: Batch, row: ControlRow, load_date: date) -> LoadRun:
    if row.incremental and not row.incremental_field:
        return batch.refuse(
            EXTRACT,
            row.source,
            row.target,
            f"control row {row.key} names no incremental field",
        )
    incremental_field = row.incremental_field if row.incremental else None
    load_args = (
        load_date,
        row.columns,
        incremental_field,
        row.last_extract,
        row.date_column,
    )
    return batch.step(EXTRACT, extract_incremental, row.source, row.target, *load_args)


def _load_silver(batch: Batch, row: ControlRow) -> LoadRun:
    load_args = (row.keys, row.date_column, SilverRules(scd=row.scd))
    return batch.step(
        BRONZE_TO_SILVER, bronze_to_silver, row.source, row.target, *load_args
    )


def _load_gold(
    batch: Batch, row: ControlRow, loader_aliases: Mapping[str, str]
) -> LoadRun:
    match loader := loader_aliases.get(row.loader, row.loader):
        case gold.SNAPSHOT_DIMENSION:
            return batch.step(
                loader,
                gold.load_snapshot_dimension,
                row.source,
                row.target,
                row.date_column,
            )
        case gold.APPEND_FACTS:
            append_facts = partial(
                gold.append_new_facts,
                unhashed=[*row.keys, row.date_column],
                scd=row.scd,
            )
            return batch.step(loader, append_facts, row.source, row.target)
        case gold.SCD2_UPSERT:
            load_args = (row.keys, row.date_column, row.scd)
            batch.step(
                gold.STAGE_CURRENT,
                gold.stage_current,
                row.source,
                row.staging,
                *load_args,
            )
            return batch.step(
                loader,
                gold.load_scd2_dimension,
                row.staging,
                row.target,
                row.keys,
                row.scd,
            )
    return batch.refuse(
        "load_gold",
        row.source,
        row.target,
        f"control row {row.key} names no known loader: {loader}",
    )


def store_watermarks(
    warehouse: Warehouse, table_name: str, outcomes: Sequence[LoadOutcome]
) -> None:
    """Write the watermarks of successful runs to the control rows for their targets.

    Watermarks only advance, so resuming an old batch cannot roll back the progress of later batches.
    """
    new_watermarks = {
        row.target: run.load_time
        for row, run in outcomes
        if run.succeeded
        and run.load_time
        and (row.last_extract is None or run.load_time > row.last_extract)
    }
    if new_watermarks:
        watermark_rows = [
            (warehouse.workspace_id, *item) for item in new_watermarks.items()
        ]
        schema = "workspace_id bigint, target_object string, load_time timestamp_ntz"
        control_table = warehouse.table(table_name)
        updated_df = advance_watermark(
            control_table.read(),
            create_local_df(warehouse.spark, watermark_rows, schema),
            target_name(),
        )
        control_table.replace(updated_df.drop("updated"))


def sync_watermarks(
    warehouse: Warehouse,
    source: str,
    target: str,
    audit_log_df: DataFrame,
    process: str,
) -> LoadRun:
    """Write control rows with the watermarks last reported in an audit log, flagging the rows that had one.

    Use this for loads that ran externally. ``source`` and ``target`` may be the same table.
    """
    with warehouse.audit.record("advance_watermarks", source, target) as run:
        updated_df = advance_watermark(
            warehouse.read(source), get_reported_watermarks(audit_log_df, process)
        )
        run.records_processed = warehouse.overwrite_table(target, updated_df)
    return run


def load_layer(
    batch: Batch,
    layer: str,
    load_date: date | None = None,
    loader_aliases: Mapping[str, str] | None = None,
    max_concurrency: int = 4,
) -> list[LoadOutcome]:
    """Run the load for every active row in a layer's control table, then store the new watermarks.

    Up to ``max_concurrency`` targets load concurrently; rows that share a target run sequentially.
    A row should therefore not read a table that another row of the same layer writes.
    """
    load_fn = {
        "bronze": partial(_extract, load_date=load_date or date.today()),
        "silver": _load_silver,
        "gold": partial(_load_gold, loader_aliases=loader_aliases or {}),
    }[layer]

    def run_load(row: ControlRow) -> LoadOutcome:
        if row.source and row.target:
            return LoadOutcome(row, load_fn(batch, row))
        return LoadOutcome(
            row,
            batch.refuse(
                f"load_{layer}",
                row.source,
                row.target,
                f"control row {row.key} lacks a table",
            ),
        )

    rows_by_target = defaultdict(list)
    for row in active_rows(batch.warehouse, CONTROL_TABLES[layer]):
        rows_by_target[row.target.lower()].append(row)
    tasks = [partial(list, map(run_load, rows)) for rows in rows_by_target.values()]
    outcomes = [
        outcome
        for results in run_concurrently(batch.warehouse.spark, tasks, max_concurrency)
        for outcome in results
    ]
    store_watermarks(batch.warehouse, CONTROL_TABLES[layer], outcomes)
    return outcomes


def load_from_control(
    warehouse: Warehouse,
    layer: str,
    sheet_path: str,
    load_date: date | None = None,
    loader_aliases: Mapping[str, str] | None = None,
    date_column: str = "load_date",
) -> list[LoadOutcome]:
    """Merge a control CSV into the ``bronze``, ``silver`` or ``gold`` control table and load that layer.

    A gold row's loader is ``snapshot_dimension``, ``append_facts`` or ``scd2_upsert``, or a name that
    ``loader_aliases`` maps to one of them. ``date_column`` is the default for rows that do not specify one.
    A failed load is logged and does not stop the others.
    """
    if layer not in CONTROL_TABLES:
        raise ValueError(f"layer must be one of {', '.join(CONTROL_TABLES)}")
    sheet_df = scan_control_csv(warehouse.spark, sheet_path, warehouse.workspace_id)
    warehouse.attach(f"upload.{layer}", sheet_df.fillna({"load_date_col": date_column}))
    merge_control(
        warehouse, f"upload.{layer}", CONTROL_TABLES[layer], upsert_keep_watermark
    )
    return load_layer(Batch(warehouse), layer, load_date, loader_aliases)
