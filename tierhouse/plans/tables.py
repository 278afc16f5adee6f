"""Loads without history tracking: copies, reloads by prefix, upserts and date range restatements."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, count_if, lit, substring

from tierhouse.functions.dates import parse_load_date
from tierhouse.functions.names import ColumnNames, resolve_keys
from tierhouse.functions.schemas import conform_to_schema, require_same_names
from tierhouse.operators.keys import validate_keys
from tierhouse.operators.merge import (
    INSERTED_COLUMN,
    in_date_range,
    replace_date_range,
    upsert,
)
from tierhouse.operators.versions import SCD, ScdColumns, get_current_rows
from tierhouse.session import run_concurrently
from tierhouse.sources.audit import LoadRun
from tierhouse.sources.history_table import CLOSED
from tierhouse.sources.table import StagedWrite, Table
from tierhouse.sources.warehouse import Warehouse


def copy_table(warehouse: Warehouse, source: str, target: str) -> LoadRun:
    """Overwrite the target's data and schema with a table or view. A missing source cancels the run."""
    with warehouse.audit.record("copy_table", source, target) as run:
        source_df = warehouse.scan_table(source)
        if source_df is None:
            run.cancel(f"{source} does not exist, so {target} was left as it is")
        else:
            run.insert_count = warehouse.overwrite_table(target, source_df)
    return run


def append_table(warehouse: Warehouse, source: str, target: str) -> LoadRun:
    """Append all source rows to the target, including duplicates. Unlike other loads, this is not idempotent."""
    with warehouse.audit.record("append_table", source, target) as run:
        table = warehouse.table(target)
        run.first_run, run.insert_count = (
            not table.exists,
            table.append(warehouse.read(source)).row_count,
        )
    return run


def reload_by_prefix(
    lake: Warehouse,
    warehouse: Warehouse,
    prefix: str,
    target_prefix: str = "",
    scd: ScdColumns = SCD,
) -> list[LoadRun]:
    """Reload the current rows of each lake table matching the literal ``prefix``, replacing it with ``target_prefix``."""

    def reload_table(source: str) -> LoadRun:
        target = target_prefix + source[len(prefix) :]
        with warehouse.audit.record("reload_current", source, target) as run:
            current_df = get_current_rows(lake.read(source, skip=[CLOSED]), scd)
            table = warehouse.table(target)
            run.first_run = not table.exists
            if table.exists:
                require_same_names(table.version.schema.names, current_df.columns)
            run.insert_count = table.replace(current_df).row_count
        return run

    return run_concurrently(
        warehouse.spark,
        [partial(reload_table, name) for name in lake.list_sources(prefix)],
    )


def merge_into(
    warehouse: Warehouse,
    source: str,
    target: str,
    keys: ColumnNames,
    update: ColumnNames = None,
    insert_only: ColumnNames = None,
) -> LoadRun:
    """Upsert a source into a stored table of any size, quarantining null and conflicting source keys."""
    with warehouse.audit.record("upsert", source, target) as run:
        df, table = warehouse.read(source), warehouse.table(target)
        keys = resolve_keys(df, keys)
        validation, run.first_run = validate_keys(df, keys), not table.exists
        # A table written only by these merges is known to have unique keys, so it has no key skew.
        has_unique_keys = run.first_run or table.version.notes.get("unique_on") == keys
        if run.first_run:
            df = validation.accepted.withColumn(INSERTED_COLUMN, lit(True))
        else:
            options = {
                "screened": True,
                "unique_target": has_unique_keys,
                "mark_inserts": True,
            }
            df = upsert(
                table.read(), validation.accepted, keys, update, insert_only, **options
            )
        metrics = {"inserts": count_if(INSERTED_COLUMN)}
        staged = table.write(
            df,
            rejected=validation.to_set_aside,
            measures=metrics,
            unstored=[INSERTED_COLUMN],
        )
        table.publish(staged, notes={"unique_on": keys} if has_unique_keys else None)
        run.insert_count, run.reject_count = (
            staged.measures["inserts"],
            staged.reject_count,
        )
        run.records_processed = staged.row_count
    return run


def _write_by_month(
    table: Table, rows: DataFrame, date_column: str, **measures: Column
) -> StagedWrite:
    month = substring(parse_load_date(rows, date_column).cast("string"), 1, 7)
    with_month_df = rows.withColumn(
        "elt_month", concat(lit(f"{date_column}."), coalesce(month, lit("undated")))
    )
    rebalanced_df = with_month_df.hint("rebalance", "elt_month")
    return table.write(
        rebalanced_df, col("elt_month"), measures=measures, unstored=["elt_month"]
    )


def write_partitioned_by_month(
    warehouse: Warehouse, source: str, target: str, date_column: str
) -> LoadRun:
    """Overwrite a table, partitioning by month so that later restatements rewrite only the affected months."""
    with warehouse.audit.record("copy_table", source, target) as run:
        table = warehouse.table(target)
        staged = _write_by_month(table, warehouse.read(source), date_column)
        table.publish(staged)
        run.insert_count = staged.row_count
    return run


def restate_date_range(
    warehouse: Warehouse,
    source: str,
    target: str,
    date_column: str,
    start: date,
    end: date,
    by_month: bool = True,
) -> LoadRun:
    """Atomically replace the target's rows in an inclusive date range with the source's.

    Existing monthly partitions outside the range are neither read nor written. Disable
    ``by_month`` for tables too small to benefit from partitioning.
    """
    with warehouse.audit.record("replace_date_range", source, target) as run:
        source_df = warehouse.read(source)
        table = warehouse.table(target)
        first_month, last_month = (
            f"{date_column}.{day.isoformat()[:7]}" for day in (start, end)
        )
        unaffected_partitions = [
            name
            for name in table.version.sections
            if name.startswith(f"{date_column}.")
            and not first_month <= name <= last_month
        ]
        existing_df = (
            table.read(table.sections_except(unaffected_partitions))
            if table.exists
            else source_df.limit(0)
        )
        require_same_names(existing_df.columns, source_df.columns)
        df = replace_date_range(
            existing_df,
            conform_to_schema(source_df, existing_df.schema),
            date_column,
            start,
            end,
        )
        metrics = {"inserts": count_if(in_date_range(df, date_column, start, end))}
        staged = (
            _write_by_month(table, df, date_column, **metrics)
            if by_month
            else table.write(df, measures=metrics)
        )
        run.first_run = not table.exists
        table.publish(staged, keep=unaffected_partitions)
        run.insert_count, run.records_processed = (
            staged.measures["inserts"],
            staged.row_count,
        )
    return run
