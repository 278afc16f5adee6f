"""Bronze-to-silver loads: add the rows after the watermark to the history table."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lit, when

from tierhouse.functions.dates import is_temporal, parse_load_date
from tierhouse.functions.names import ColumnNames, any_null, column, resolve
from tierhouse.functions.schemas import is_additive_change
from tierhouse.operators.history import CloseAt, scd2_accumulate
from tierhouse.operators.joins import hot_keys, estimate_task_count
from tierhouse.operators.keys import NULL_KEY_REASON, REJECT_REASON
from tierhouse.operators.unions import union_with_schema_drift
from tierhouse.operators.versions import SCD, ScdColumns, business_hash, add_scd_columns
from tierhouse.operators.watermarks import after_watermark
from tierhouse.session import run_concurrently
from tierhouse.sources.audit import LoadRun
from tierhouse.sources.history_table import HistoryTable
from tierhouse.sources.table import StagedWrite
from tierhouse.sources.warehouse import Warehouse

BRONZE_TO_SILVER = "bronze_to_silver"
BAD_DATE_REASON = "unusable load date"

# Ratio of incoming to open rows at which shuffling the open rows costs about as much as the batch itself.
TOGETHER_SHARE = 0.5


@dataclass(frozen=True)
class SilverRules:
    """Rules for hashing, closing and validating a silver table's rows.

    Attributes:
        close_at: whether a superseded row ends the day after its start or when its successor starts.
        null_token: placeholder for nulls in the hash; if unset, nulls are skipped.
        unhashed: columns that are stored but excluded from change detection.
        delivery_column: the bronze delivery sequence column; retained only in quarantined rows.
        require_date: quarantine rows with a null date, which an initial load would otherwise accept.
        require_key: quarantine rows with a null in the key, which would otherwise stay current.
    """

    close_at: CloseAt = "next_day"
    null_token: str | None = None
    unhashed: tuple[str, ...] = ()
    delivery_column: str | None = None
    require_date: bool = False
    require_key: bool = False
    scd: ScdColumns = SCD

    def bad_date(self, bronze_df: DataFrame, date_column: str) -> Column:
        """Return a predicate matching rows rejected for an invalid load date."""
        is_null = column(date_column).isNull()
        if is_temporal(bronze_df, date_column):
            return is_null if self.require_date else lit(False)
        is_unparseable = parse_load_date(bronze_df, date_column).isNull()
        return is_unparseable if self.require_date else is_unparseable & ~is_null

    def unkeyed(self, keys: list[str]) -> Column:
        """Return a predicate matching rows rejected for a null in their key."""
        return any_null(keys if self.require_key else [])

    def refuses(
        self, bronze_df: DataFrame, keys: list[str], date_column: str
    ) -> Column:
        """Return a predicate matching all rows to quarantine."""
        return self.bad_date(bronze_df, date_column) | self.unkeyed(keys)

    def rejected(
        self, bronze_df: DataFrame, keys: list[str], date_column: str
    ) -> DataFrame:
        """Return the rejected rows with a ``reject_reason`` column."""
        reason = when(self.bad_date(bronze_df, date_column), BAD_DATE_REASON).otherwise(
            NULL_KEY_REASON
        )
        return bronze_df.filter(self.refuses(bronze_df, keys, date_column)).withColumn(
            REJECT_REASON, reason
        )

    def digest(self, bronze_df: DataFrame, keys: list[str], date_column: str) -> Column:
        """Return the hash expression for bronze rows."""
        df = bronze_df.drop(self.delivery_column) if self.delivery_column else bronze_df
        return business_hash(
            df, [*keys, date_column, *self.unhashed], self.null_token, self.scd
        )

    def versions(
        self, valid_df: DataFrame, keys: list[str], date_column: str
    ) -> DataFrame:
        """Add the row hash and SCD columns to valid bronze rows, marking them as current."""
        df = valid_df.drop(self.delivery_column) if self.delivery_column else valid_df
        hashed_df = df.withColumn(self.scd.hash, self.digest(df, keys, date_column))
        return add_scd_columns(hashed_df, date_column, self.scd)


class WriteResult(NamedTuple):
    """The staged writes (``drafts``) that replace the open rows, and the number of incoming versions.

    ``added`` is the staged write containing only the incoming versions, if they were written separately.
    """

    drafts: list[StagedWrite]
    added_count: int
    added: StagedWrite | None


class VersionStats(NamedTuple):
    """The number of incoming versions, and whether they all share one start date."""

    size: int
    one_date: bool


def _version_stats_exprs(start_date: Column, condition: Column) -> list[Column]:
    """Return the aggregate expressions that compute :class:`VersionStats` for rows matching ``condition``."""
    row_count = count_if(condition)
    start_date = when(condition, start_date)
    return [
        row_count,
        (count(start_date) == row_count)
        & F.min(start_date).eqNullSafe(F.max(start_date)),
    ]


def write_versions(
    silver: HistoryTable,
    versions: DataFrame,
    keys: list[str],
    rules: SilverRules,
    digest: Column | None = None,
    store_first: bool = False,
    shape: VersionStats | None = None,
) -> WriteResult:
    """Merge ``versions`` into the open rows by key and stage the result. ``digest`` is their hash expression, if known.

    A single-date batch is written directly to its final location. For multiple dates, only versions retained by
    the merge are written, unless ``store_first`` is set to stage them all. Pass precomputed ``shape`` to avoid a scan.
    """
    source_schema = versions.schema
    versions = silver.table.make_room_for(versions)
    existing_df = silver.open_rows()
    # Type widening can change a value's string form, and therefore its hash.
    digest = digest if is_additive_change(source_schema, versions.schema) else None
    staged_versions = silver.write_current(versions) if store_first else None
    versions = silver.table.read_draft(staged_versions) if staged_versions else versions
    combined_df = (
        versions
        if existing_df is None
        else union_with_schema_drift(versions, existing_df)
    )
    if shape is None:
        stats_df = versions.agg(
            *_version_stats_exprs(column(rules.scd.valid_from), lit(True))
        )
        (shape,), skewed_keys = run_concurrently(
            versions.sparkSession,
            [stats_df.collect, partial(hot_keys, combined_df, keys)],
        )
    else:
        skewed_keys = hot_keys(combined_df, keys)
    new_count, is_single_date = shape
    if is_single_date and not staged_versions:
        staged_versions = silver.write_current(versions)
        versions = silver.table.read_draft(staged_versions)
    if is_single_date and existing_df is None:
        return WriteResult([staged_versions], new_count, staged_versions)
    options = {
        "one_date": is_single_date,
        "without_incoming": is_single_date,
        "hot": skewed_keys,
        "digest": digest,
    }
    open_count = silver.totals["row_count"] - silver.totals["filed_rows"]
    shuffle_all = new_count >= TOGETHER_SHARE * open_count
    options |= {
        "together": shuffle_all,
        "tasks": estimate_task_count(
            versions, new_count + open_count if shuffle_all else new_count
        ),
    }
    history_df = scd2_accumulate(
        existing_df, versions, keys, rules.close_at, rules.scd, **options
    )
    return WriteResult(
        [silver.write(history_df), *[staged_versions] * is_single_date],
        new_count,
        staged_versions,
    )


def bronze_to_silver(
    warehouse: Warehouse,
    source: str,
    target: str,
    keys: ColumnNames,
    date_column: str = "load_date",
    rules: SilverRules = SilverRules(),
    until: date | None = None,
) -> LoadRun:
    """Load the source rows dated after the target's watermark, applying pending dates in order.

    A missing target triggers a full initial load. An empty key list makes the load append-only.
    Rows with malformed dates are quarantined. Silver is left unchanged if there are no new rows
    or the load fails. Rows dated after ``until`` are deferred to a later run. For a stored bronze
    table, only files written since the last load are read.
    """
    required_params = {
        "source": source,
        "target": target,
        "keys": keys is not None,
        "date_column": date_column,
    }
    missing = [name for name, value in required_params.items() if not value]
    if missing:
        raise ValueError(f"missing parameter: {', '.join(missing)}")

    with warehouse.audit.record(BRONZE_TO_SILVER, source, target) as run:
        silver = HistoryTable(warehouse.table(target), rules.scd)
        run.first_run, run.load_time = not silver.table.exists, silver.load_time
        bronze_df, source_offsets = warehouse.read_new(
            source, silver.totals.get("sources", {})
        )
        if until:
            bronze_df = bronze_df.filter(
                ~after_watermark(bronze_df, until, date_column).eqNullSafe(True)
            )
            source_offsets = silver.totals.get("sources", {})
        keys = resolve(bronze_df, keys)
        is_rejected = rules.refuses(bronze_df, keys, date_column)
        is_new = (
            after_watermark(bronze_df, silver.watermark, date_column) & ~is_rejected
        )
        # Count the rows to load and to quarantine in a single scan of the key and date columns.
        stats_df = bronze_df.agg(
            *_version_stats_exprs(parse_load_date(bronze_df, date_column), is_new),
            count_if(is_rejected),
        )
        ((new_count, is_single_date, rejected_count),) = stats_df.collect()

        def write_new_rows() -> WriteResult | None:
            if silver.table.exists and not new_count:
                return None
            versions = rules.versions(bronze_df.filter(is_new), keys, date_column)
            if keys:
                digest = rules.digest(bronze_df, keys, date_column)
                return write_versions(
                    silver,
                    versions,
                    keys,
                    rules,
                    digest,
                    shape=VersionStats(new_count, is_single_date),
                )
            staged = silver.write_current(silver.table.make_room_for(versions))
            return WriteResult([staged], staged.row_count, staged)

        def quarantine_rows() -> int:
            return (
                silver.table.set_aside(rules.rejected(bronze_df, keys, date_column))
                if rejected_count
                else 0
            )

        result, run.reject_count = run_concurrently(
            warehouse.spark, [write_new_rows, quarantine_rows]
        )
        if result:
            run.close_count = silver.publish(
                *result.drafts, append=not keys, sources=source_offsets
            )
            run.insert_count = result.added_count
            run.records_processed, run.load_time = (
                silver.totals["row_count"],
                silver.load_time,
            )
    return run
