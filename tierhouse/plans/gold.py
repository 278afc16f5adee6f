"""Silver-to-gold loads: staging, SCD Type 2 dimensions, snapshot dimensions and append-only facts."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StringType

from tierhouse.functions.dates import parse_load_date, get_column_type
from tierhouse.functions.hashing import pack_hash, unpack_hash
from tierhouse.functions.names import (
    ColumnNames,
    column,
    has_column,
    parse_names,
    quote_all,
    resolve_keys,
)
from tierhouse.functions.schemas import (
    conform_to_schema,
    require_same_names,
    require_same_positions,
)
from tierhouse.operators.changes import unseen_hash_rows
from tierhouse.operators.history import (
    ACTION_COLUMN,
    scd2_backfill,
    scd2_from_snapshots,
    start_versions,
)
from tierhouse.operators.joins import lookup_join
from tierhouse.operators.keys import validate_keys
from tierhouse.operators.versions import (
    SCD,
    ScdColumns,
    add_row_hash,
    add_surrogate_key,
    to_scd_versions,
    get_current_rows,
    get_non_current_rows,
    with_hash,
)
from tierhouse.operators.watermarks import (
    after_watermark,
    filter_after_watermark,
    get_latest_per_key,
    get_latest_snapshot,
)
from tierhouse.sources.audit import LoadRun
from tierhouse.sources.history_table import CLOSED, HistoryTable
from tierhouse.sources.warehouse import Warehouse

STAGE_CURRENT = "stage_current"
SCD2_UPSERT = "scd2_upsert"
SNAPSHOT_DIMENSION = "snapshot_dimension"
APPEND_FACTS = "append_facts"


def build_staging_rows(
    source: DataFrame,
    keys: ColumnNames,
    date_column: str = "load_date",
    scd: ScdColumns = SCD,
) -> DataFrame:
    """Return the source's current rows with surrogate keys added.

    If the source has no current flag, the rows with the latest date for each key are treated as current.
    """
    keys = resolve_keys(source, keys)
    if not has_column(source, scd.current):
        source = to_scd_versions(
            get_latest_per_key(source, keys, date_column), keys, date_column, scd
        )
    return add_surrogate_key(get_current_rows(source, scd), keys, scd)


def stage_current(
    warehouse: Warehouse,
    source: str,
    target: str,
    keys: ColumnNames,
    date_column: str = "load_date",
    scd: ScdColumns = SCD,
) -> LoadRun:
    """Rebuild a staging table from its source's current rows, with surrogate keys."""
    with warehouse.audit.record(STAGE_CURRENT, source, target) as run:
        staging_df = build_staging_rows(
            warehouse.read(source, skip=[CLOSED]), keys, date_column, scd
        )
        run.insert_count = warehouse.overwrite_table(target, staging_df)
    return run


def load_scd2_dimension(
    warehouse: Warehouse,
    source: str,
    target: str,
    keys: ColumnNames,
    scd: ScdColumns = SCD,
) -> LoadRun:
    """Upsert a staging table into an SCD Type 2 dimension, closing and inserting versions atomically.

    The first run copies staging and logs no insert or close counts. Later runs fail if the column names
    differ by position. Rows with null or conflicting keys are quarantined, leaving their dimension member
    unchanged. Changes are detected by key and hash first, and the write is skipped if there are none.
    String hashes are packed to reduce shuffle size.
    """
    with warehouse.audit.record(SCD2_UPSERT, source, target) as run:
        staging_df = warehouse.read(source)
        dimension = HistoryTable(warehouse.table(target), scd)
        keys, existing_df = resolve_keys(staging_df, keys), dimension.open_rows()
        input_dfs = [staging_df] if existing_df is None else [staging_df, existing_df]
        should_pack = all(
            has_column(df, scd.hash) and get_column_type(df, scd.hash) == StringType()
            for df in input_dfs
        )

        def convert_hash(
            df: DataFrame, converter: Callable[[Column], Column]
        ) -> DataFrame:
            return (
                with_hash(df, converter(column(scd.hash)), scd) if should_pack else df
            )

        current_hashes_df = None
        if existing_df is not None:
            require_same_positions(existing_df.columns, staging_df.columns)
            existing_df = convert_hash(existing_df, pack_hash)
            current_hashes_df = get_current_rows(existing_df, scd).select(
                *quote_all([*keys, scd.hash])
            )
        changes = validate_keys(
            convert_hash(staging_df, pack_hash), keys, current_hashes_df
        )
        rejected_df = (
            convert_hash(changes.rejected, unpack_hash)
            if changes.rejected_count
            else None
        )
        if existing_df is None:
            staged = dimension.write(
                convert_hash(changes.accepted, unpack_hash), rejected_df
            )
            dimension.publish(staged)
            run.first_run, run.reject_count = True, staged.reject_count
        elif changes.accepted_count:
            history_df = start_versions(existing_df, changes.accepted, keys, scd).drop(
                ACTION_COLUMN
            )
            staged = dimension.write(convert_hash(history_df, unpack_hash), rejected_df)
            run.close_count = dimension.publish(staged)
            run.insert_count, run.reject_count = (
                changes.accepted_count,
                staged.reject_count,
            )
        elif changes.rejected_count:
            run.reject_count = dimension.table.set_aside(rejected_df)
    return run


def backfill_dimension(
    warehouse: Warehouse,
    source: str,
    target: str,
    keys: ColumnNames,
    scd: ScdColumns = SCD,
) -> LoadRun:
    """Upsert multiple dates in one run, with the same result as loading each date separately.

    The source must already have hash and SCD columns. Only rows after the watermark are loaded; the rest
    are counted as skipped. Incremental upserts can continue from the backfilled table.
    Rows with a null date, a null key or conflicting values for the same key and date are quarantined.
    """
    with warehouse.audit.record("scd2_backfill", source, target) as run:
        dimension = HistoryTable(warehouse.table(target), scd)
        run.first_run = not dimension.table.exists
        source_df = warehouse.read(source)
        is_new = (
            after_watermark(source_df, dimension.watermark, scd.valid_from)
            | column(scd.valid_from).isNull()
        )
        if dimension.watermark:
            run.skip_count = source_df.filter(~is_new).count()
        keys = resolve_keys(source_df, keys)
        validation = validate_keys(source_df.filter(is_new), [*keys, scd.valid_from])
        if not validation.accepted_count and not run.first_run:
            run.reject_count = (
                dimension.table.set_aside(validation.rejected)
                if validation.rejected_count
                else 0
            )
            return run
        incoming_df = validation.accepted.withColumn(ACTION_COLUMN, lit("insert"))
        if run.first_run:
            history_df = scd2_backfill(incoming_df, keys, scd, screened=True)
        else:
            existing_df = dimension.open_rows().withColumn(ACTION_COLUMN, lit(None))
            matched_df, unmatched_df = (
                lookup_join(
                    get_current_rows(existing_df, scd),
                    incoming_df.select(*quote_all(keys)),
                    keys,
                    how,
                )
                for how in ("left_semi", "left_anti")
            )
            history_df = scd2_backfill(
                matched_df.unionByName(incoming_df), keys, scd, screened=True
            )
            history_df = history_df.union(unmatched_df).union(
                get_non_current_rows(existing_df, scd)
            )
        staged = dimension.write(
            history_df,
            validation.to_set_aside,
            {"insert": count(ACTION_COLUMN)},
            unstored=[ACTION_COLUMN],
        )
        if staged.measures["insert"] or run.first_run:
            run.close_count = dimension.publish(staged)
        run.insert_count, run.reject_count = (
            staged.measures["insert"],
            staged.reject_count,
        )
    return run


def rebuild_from_snapshots(
    warehouse: Warehouse,
    source: str,
    target: str,
    keys: ColumnNames,
    date_column: str = "load_date",
    scd: ScdColumns = SCD,
) -> LoadRun:
    """Rebuild SCD Type 2 history from full snapshots, also closing versions whose key is missing from a snapshot."""
    with warehouse.audit.record("scd2_from_snapshots", source, target) as run:
        history_df = scd2_from_snapshots(warehouse.read(source), keys, date_column, scd)
        run.insert_count = warehouse.overwrite_table(target, history_df)
    return run


def load_snapshot_dimension(
    warehouse: Warehouse, source: str, target: str, date_column: str = "load_date"
) -> LoadRun:
    """Overwrite a dimension's data and schema with its source's latest snapshot."""
    with warehouse.audit.record(SNAPSHOT_DIMENSION, source, target) as run:
        run.insert_count = warehouse.overwrite_table(
            target, get_latest_snapshot(warehouse.read(source), date_column)
        )
    return run


def append_new_facts(
    warehouse: Warehouse,
    source: str,
    target: str,
    unhashed: ColumnNames = None,
    match_on: ColumnNames = None,
    grows_by: str | None = None,
    scd: ScdColumns = SCD,
) -> LoadRun:
    """Create the fact table, or append the source rows with a new hash. Existing rows are never updated.

    If the source has no hash, one is computed over all columns except ``unhashed``. ``match_on`` adds key
    columns to the comparison. For a stored source table, only files written since the last append are read.
    Other sources can load incrementally if new rows always have later dates: pass that column as ``grows_by``.
    """
    with warehouse.audit.record(APPEND_FACTS, source, target) as run:
        fact_table = warehouse.table(target)
        # The checkpoint is only valid for the same match settings; previously skipped rows may otherwise be new.
        match_config = [parse_names(unhashed), parse_names(match_on), scd.hash]
        checkpoint = (
            fact_table.version.notes
            if fact_table.version.notes.get("matching") == match_config
            else {}
        )
        df, source_offsets = warehouse.read_new(source, checkpoint.get("sources", {}))
        needs_hash = not has_column(df, scd.hash)
        if needs_hash:
            df = add_row_hash(df, unhashed, scd=scd)
        run.first_run = not fact_table.exists
        if fact_table.exists:
            require_same_names(fact_table.version.schema.names, df.columns)
            watermark = checkpoint.get("seen_until") if grows_by else None
            df = filter_after_watermark(
                df, watermark and date.fromisoformat(watermark), grows_by
            )
            df = conform_to_schema(df, fact_table.version.schema)
            df = unseen_hash_rows(
                df, fact_table.read(), match_on, scd, read_once=needs_hash
            )
        metrics = (
            {"seen_until": F.max(parse_load_date(df, grows_by)).cast("string")}
            if grows_by
            else {}
        )
        staged = fact_table.write(df, measures=metrics)
        if staged.row_count or run.first_run:
            fact_table.publish(
                staged,
                fact_table.version.sections,
                {
                    **staged.measures,
                    "sources": source_offsets,
                    "matching": match_config,
                },
            )
        run.insert_count = staged.row_count
    return run
