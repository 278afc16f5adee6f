"""Slowly changing dimension (SCD) Type 2 history, with different semantics for silver and gold.

*Silver* (:func:`scd2_accumulate`) records what was delivered: every incoming row is kept, a key may
have many current rows, and a re-sent unchanged row replaces the old one.

*Gold* (:func:`scd2_upsert`, :func:`scd2_backfill`) records when values changed: one current row per
key, contiguous half-open intervals, and an unchanged row is a no-op.

For hot keys, windows process only one row per date, so window size is bounded by the number of dates
regardless of row count. Closed rows bypass all joins and windows.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lag, lead, lit, struct, when

from tierhouse.functions.dates import parse_load_date, get_column_type
from tierhouse.functions.hashing import pack_hash, unpack_hash
from tierhouse.functions.names import (
    ColumnNames,
    any_null,
    column,
    columns_except,
    quote,
    quote_all,
    resolve_keys,
)
from tierhouse.functions.schemas import (
    conform_to_schema,
    merge_schemas,
    is_additive_change,
    require_same_positions,
)
from tierhouse.operators.joins import (
    hot_keys,
    is_hot_key,
    lookup_join,
    filter_by_batch_keys,
    salted_join,
)
from tierhouse.operators.keys import require_unique_keys
from tierhouse.operators.unions import union_all
from tierhouse.operators.versions import (
    SCD,
    ScdColumns,
    get_current_rows,
    open_end_date,
    get_non_current_rows,
    restore_hash,
    shed_hash,
    with_hash,
)
from tierhouse.operators.watermarks import get_next_load_dates

CloseAt = Literal["next_day", "successor"]
ACTION_COLUMN = "elt_action"


def _hash_or_empty(scd: ScdColumns) -> Column:
    return coalesce(column(scd.hash).cast("string"), lit(""))


def _get_successor_candidates(
    incoming: DataFrame, keys: list[str], scd: ScdColumns
) -> DataFrame:
    """Return the key, date and packed hash of each incoming row that can supersede another."""
    return incoming.filter(~any_null([*keys, scd.valid_from])).select(
        *quote_all(keys),
        column(scd.valid_from).alias("elt_next_date"),
        pack_hash(_hash_or_empty(scd)).alias("elt_packed"),
    )


def _resolve_successors(candidates: DataFrame, keys: list[str]) -> DataFrame:
    """Return the packed hash shared by all candidates for each key and date, or null if their hashes differ."""
    shared_hash_expr = (
        "IF(min(elt_packed) = max(elt_packed), min(elt_packed), NULL) AS elt_packed"
    )
    return candidates.groupBy(*quote_all(keys), "elt_next_date").agg(
        expr(shared_hash_expr)
    )


def _unpack_next_hash(df: DataFrame) -> DataFrame:
    return df.withColumn("elt_next_hash", unpack_hash(col("elt_packed")))


def _repartition_by_key(df: DataFrame, keys: list[str], tasks: int | None) -> DataFrame:
    return df.repartition(tasks, *quote_all(keys)) if tasks else df


def _union_with_current(
    incoming: DataFrame, current: DataFrame, scd: ScdColumns, digest: Column | None
) -> DataFrame:
    """Union both inputs without recomputable hashes. ``elt_follows`` is the start date, or null for current rows."""
    incoming = incoming if digest is None else with_hash(incoming, lit(None), scd)
    dated = incoming.selectExpr("*", f"{quote(scd.valid_from)} AS elt_follows")
    return dated.union(shed_hash(current, digest, scd).selectExpr("*", "NULL"))


def _attach_first_incoming(
    current: DataFrame,
    incoming: DataFrame,
    keys: list[str],
    scd: ScdColumns,
    digest: Column | None,
    tasks: int | None,
) -> DataFrame:
    """Join current rows to their key's earliest incoming date and its shared hash. Each side is shuffled once."""
    candidates = _get_successor_candidates(incoming, keys, scd)
    successors = _resolve_successors(
        (
            _repartition_by_key(candidates, keys, tasks)
            if tasks
            else candidates.repartition(*quote_all(keys))
        ),
        keys,
    )
    earliest = successors.groupBy(*quote_all(keys)).agg(
        expr("min(struct(elt_next_date, elt_packed)) AS elt_first")
    )
    existing = _repartition_by_key(shed_hash(current, digest, scd), keys, tasks)
    joined = existing.join(
        earliest.select(*quote_all(keys), "elt_first.*"), keys, "left"
    )
    return _unpack_next_hash(restore_hash(joined, digest, scd))


def _attach_next_incoming(
    current: DataFrame | None,
    incoming: DataFrame,
    keys: list[str],
    scd: ScdColumns,
    digest: Column | None,
    tasks: int | None,
) -> DataFrame:
    """Add the key's next incoming date and its shared hash to incoming rows and, if given, current rows.

    All windows share one shuffle and sort.
    """
    if current is None:
        df = incoming
        date_column = scd.valid_from
        rehash = with_hash
    else:
        df = _union_with_current(incoming, current, scd, digest)
        date_column = "elt_follows"
        rehash = restore_hash
    df = _repartition_by_key(df, keys, tasks)
    start_date = column(date_column)
    key_window = Window.partitionBy(*quote_all(keys)).orderBy(start_date)
    key_date_window = Window.partitionBy(*quote_all(keys), start_date)
    df = df.withColumn(
        "elt_opens",
        ~start_date.eqNullSafe(lag(start_date).over(key_window)) & ~any_null(keys),
    )
    if digest is not None:
        df = rehash(df, digest, scd)
    df = df.withColumn("elt_content", _hash_or_empty(scd))
    min_hash = F.min("elt_content").over(key_date_window)
    max_hash = F.max("elt_content").over(key_date_window)
    df = df.withColumn("elt_alike", min_hash == max_hash)
    candidate = struct(
        start_date.alias("elt_next_date"),
        expr("IF(elt_alike, elt_content, NULL) AS elt_next_hash"),
    )
    window_sql = (
        f"PARTITION BY {', '.join(quote_all(keys))} ORDER BY {quote(date_column)}"
    )
    return (
        df.withColumn("elt_offer", when(col("elt_opens"), candidate))
        .selectExpr(
            "*", f"lead(elt_offer) IGNORE NULLS OVER ({window_sql}) AS elt_next"
        )
        .select("*", "elt_next.*")
    )


def _attach_next_incoming_salted(
    current: DataFrame,
    incoming: DataFrame,
    keys: list[str],
    scd: ScdColumns,
    digest: Column | None,
    one_date: bool,
    hot: Sequence[int],
) -> DataFrame:
    """Like :func:`_attach_next_incoming`, but salt hot keys across tasks. Omit incoming rows if ``one_date`` is set."""
    successors = _resolve_successors(
        _get_successor_candidates(incoming, keys, scd), keys
    )
    if one_date:
        joined = salted_join(shed_hash(current, digest, scd), successors, keys, hot=hot)
        return _unpack_next_hash(restore_hash(joined, digest, scd))
    # A key's first date has a null predecessor, so the null-safe join matches it to current and undated rows.
    key_window = Window.partitionBy(*quote_all(keys)).orderBy("elt_next_date")
    combined = _union_with_current(incoming, current, scd, digest)
    with_previous_date = successors.withColumn(
        "elt_follows", lag("elt_next_date").over(key_window)
    )
    joined = salted_join(
        combined,
        with_previous_date,
        keys,
        nulls_match=True,
        hot=hot,
        also=["elt_follows"],
    )
    return _unpack_next_hash(restore_hash(joined, digest, scd))


def scd2_accumulate(
    history: DataFrame | None,
    incoming: DataFrame,
    keys: ColumnNames,
    close_at: CloseAt = "next_day",
    scd: ScdColumns = SCD,
    *,
    one_date: bool = False,
    without_incoming: bool = False,
    hot: Sequence[int] | None = None,
    digest: Column | None = None,
    tasks: int | None = None,
    together: bool = False,
) -> DataFrame:
    """Merge rows with hash and SCD columns, from any number of later dates, into a silver history in one pass.

    Each row is compared with the incoming rows on its key's next date. It stays current if there is no
    such date, is closed if any of them differs, and is replaced if all are equal. Rows with a null in
    the key stay current. Schema evolution is supported: columns may be added, removed or change type.

    A closed row ends the day after its own start (``"next_day"``) or on that next date
    (``"successor"``). Set ``one_date`` if all incoming rows share a date, so that they skip the join;
    ``without_incoming`` then omits them from the result, for callers that have already written them.
    ``hot`` accepts precomputed hot keys. If ``digest``, the hash expression used for the incoming rows,
    is given, hashes are stripped before the shuffle and recomputed afterwards. ``tasks`` sets the number
    of partitions used to compare incoming dates with each other.

    Existing rows are joined to the incoming hashes, so they are not shuffled if Spark can broadcast the batch.
    Set ``together`` when the batch is about as large as the history: both are then co-partitioned into
    ``tasks`` partitions, and no row or hash is shuffled twice.
    """
    valid_from, valid_to, current_flag = quote_all(
        [scd.valid_from, scd.valid_to, scd.current]
    )
    end_date_exprs = {
        "next_day": f"date_add({valid_from}, 1)",
        "successor": "elt_next_date",
    }
    if close_at not in end_date_exprs:
        raise ValueError(f"close_at must be one of {', '.join(end_date_exprs)}")
    is_initial_load = history is None
    if is_initial_load:
        if one_date:
            return incoming.limit(0) if without_incoming else incoming
        history = incoming.limit(0)
    schema = merge_schemas([history.schema, incoming.schema])
    digest = digest if is_additive_change(incoming.schema, schema) else None
    history = conform_to_schema(history, schema)
    incoming = conform_to_schema(incoming, schema)
    keys = resolve_keys(incoming, keys)

    current = get_current_rows(history, scd)
    hot = hot_keys(incoming.union(current), keys) if hot is None else hot
    is_hot = is_hot_key(incoming, keys, hot)
    comparisons = []
    non_hot_current = None if is_initial_load else current.filter(~is_hot)
    non_hot_incoming = incoming.filter(~is_hot)
    if not is_initial_load and (one_date or not together):
        comparisons.append(
            _attach_first_incoming(
                non_hot_current,
                non_hot_incoming,
                keys,
                scd,
                digest,
                tasks if together else None,
            )
        )
    if not one_date:
        comparisons.append(
            _attach_next_incoming(
                non_hot_current if together else None,
                non_hot_incoming,
                keys,
                scd,
                digest,
                tasks,
            )
        )
    if hot:
        salted = _attach_next_incoming_salted(
            current.filter(is_hot),
            incoming.filter(is_hot),
            keys,
            scd,
            digest,
            one_date,
            hot,
        )
        comparisons.append(salted)
    close_exprs = {
        valid_to.lower(): f"IF(elt_next_date IS NULL, {valid_to}, {end_date_exprs[close_at]})",
        current_flag.lower(): f"IF(elt_next_date IS NULL, {current_flag}, 0)",
    }
    is_replaced = col("elt_next_hash").eqNullSafe(_hash_or_empty(scd))
    select_exprs = [
        close_exprs.get(name.lower(), name) for name in quote_all(schema.names)
    ]
    retained = [df.filter(~is_replaced).selectExpr(*select_exprs) for df in comparisons]
    passthrough = [incoming] if one_date and not without_incoming else []
    return union_all([get_non_current_rows(history, scd), *retained, *passthrough])


def scd2_upsert(
    dimension: DataFrame,
    staging: DataFrame,
    keys: ColumnNames,
    scd: ScdColumns = SCD,
    *,
    screened: bool = False,
    with_action: bool = False,
) -> DataFrame:
    """Close the current rows whose hash changed, and insert new and changed staging rows.

    Column names must match by position. Null or conflicting staging keys raise an error, unless
    ``screened`` indicates they were already removed. Both sides then have one row per key, so no join can
    be skewed. ``with_action`` adds an ``elt_action`` column containing ``close``, ``insert`` or null for an
    untouched row.
    """
    require_same_positions(dimension.columns, staging.columns)
    keys = resolve_keys(staging, keys)
    staging = conform_to_schema(
        staging if screened else require_unique_keys(staging, keys), dimension.schema
    )
    current_hashes = filter_by_batch_keys(
        get_current_rows(dimension, scd).select(*quote_all([*keys, scd.hash])),
        staging,
        keys,
    )
    changes = lookup_join(
        staging, current_hashes, [*keys, scd.hash], "left_anti", nulls_match=True
    )
    merged = start_versions(dimension, changes, keys, scd)
    return merged if with_action else merged.drop(ACTION_COLUMN)


def start_versions(
    dimension: DataFrame, changes: DataFrame, keys: list[str], scd: ScdColumns = SCD
) -> DataFrame:
    """Insert one new or changed row per key, close the superseded current rows, and add an ``elt_action`` column."""
    changes = conform_to_schema(changes, dimension.schema)
    valid_to, current_flag = quote_all([scd.valid_to, scd.current])
    close_updates = changes.select(
        *quote_all(keys),
        column(scd.valid_from)
        .cast(get_column_type(dimension, scd.valid_to))
        .alias("elt_end"),
        lit(0).cast(get_column_type(dimension, scd.current)).alias("elt_flag"),
    )
    close_exprs = {
        valid_to.lower(): f"IF(elt_flag IS NULL, {valid_to}, elt_end)",
        current_flag.lower(): f"coalesce(elt_flag, {current_flag})",
    }
    select_exprs = [
        close_exprs.get(name.lower(), name) for name in quote_all(dimension.columns)
    ]
    joined = get_current_rows(dimension, scd).join(close_updates, keys, "left")
    return union_all(
        [
            changes.selectExpr("*", f"'insert' AS {ACTION_COLUMN}"),
            joined.selectExpr(*select_exprs, "IF(elt_flag IS NULL, NULL, 'close')"),
            get_non_current_rows(dimension, scd).selectExpr("*", "NULL"),
        ]
    )


def scd2_backfill(
    versions: DataFrame,
    keys: ColumnNames,
    scd: ScdColumns = SCD,
    *,
    screened: bool = False,
) -> DataFrame:
    """Build history from rows with hash and SCD columns in one pass, equivalent to upserting them date by date.

    Each key must have one row per date. Violations raise an error, unless ``screened`` marks the input as validated.
    """
    keys = resolve_keys(versions, keys)
    if not screened:
        versions = require_unique_keys(versions, [*keys, scd.valid_from])
    key_window = Window.partitionBy(*quote_all(keys)).orderBy(quote(scd.valid_from))
    row_hash = struct(quote(scd.hash))
    flagged = versions.withColumn(
        "elt_repeat", row_hash.eqNullSafe(lag(row_hash).over(key_window))
    )
    next_start = lead(quote(scd.valid_from)).over(key_window)
    return (
        flagged.filter("NOT elt_repeat")
        .drop("elt_repeat")
        .withColumns(
            {
                scd.valid_to: coalesce(next_start, open_end_date()),
                scd.current: next_start.isNull().cast("int"),
            }
        )
    )


def scd2_from_snapshots(
    snapshots: DataFrame,
    keys: ColumnNames,
    date_column: str = "load_date",
    scd: ScdColumns = SCD,
) -> DataFrame:
    """Build history from full snapshots, treating a key missing from a snapshot as deleted.

    A version is a maximal run of consecutive snapshots with equal values. Its ``end_reason`` is ``changed``,
    ``deleted`` or null while current. Duplicate keys within a snapshot resolve to the row that sorts first.
    """
    keys = resolve_keys(snapshots, keys)
    value_columns = columns_except(snapshots, [*keys, date_column])
    snapshot_dates = get_next_load_dates(snapshots, date_column).toDF(
        "elt_day", "elt_next_day"
    )
    deduplicated = (
        snapshots.groupBy(
            *quote_all(keys), parse_load_date(snapshots, date_column).alias("elt_day")
        )
        .agg(F.min(struct(*quote_all(value_columns))).alias("elt_values"))
        .join(snapshot_dates, "elt_day")
    )
    key_window = Window.partitionBy(*quote_all(keys)).orderBy("elt_day")
    load_date = col("elt_day")
    next_load_date = col("elt_next_day")
    values = col("elt_values")
    in_next_snapshot = lead(load_date).over(key_window).eqNullSafe(next_load_date)
    run_boundaries = deduplicated.withColumns(
        {
            "elt_stays": in_next_snapshot,
            "elt_first": ~(
                lag(next_load_date).over(key_window).eqNullSafe(load_date)
                & lag(values).over(key_window).eqNullSafe(values)
            ),
            "elt_last": ~(
                in_next_snapshot & lead(values).over(key_window).eqNullSafe(values)
            ),
        }
    ).filter("elt_first OR elt_last")

    # Only boundary rows remain, so each run ends on either its first row or the next one.
    end_info = struct("elt_next_day", "elt_stays")
    runs = run_boundaries.withColumn(
        "elt_end",
        when(col("elt_last"), end_info).otherwise(lead(end_info).over(key_window)),
    )
    end_date = col("elt_end.elt_next_day")
    return runs.filter("elt_first").select(
        *quote_all(keys),
        "elt_values.*",
        load_date.alias(scd.valid_from),
        coalesce(end_date, open_end_date()).alias(scd.valid_to),
        end_date.isNull().cast("int").alias(scd.current),
        when(
            end_date.isNotNull(),
            when(col("elt_end.elt_stays"), "changed").otherwise("deleted"),
        ).alias("end_reason"),
    )
