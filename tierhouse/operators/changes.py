"""Change detection for incoming batches and historical snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    inline,
    lag,
    lit,
    struct,
    when,
)

from tierhouse.functions.dates import date_literal, parse_load_date, get_column_type
from tierhouse.functions.hashing import fingerprint
from tierhouse.functions.names import (
    ColumnNames,
    column,
    parse_names,
    columns_except,
    quote,
    quote_all,
    resolve,
    resolve_keys,
)
from tierhouse.operators.joins import (
    hot_keys,
    filter_by_batch_keys,
    partition_salt,
    salted_join,
)
from tierhouse.operators.keys import get_valid_rows
from tierhouse.operators.versions import SCD, ScdColumns
from tierhouse.operators.watermarks import get_high_watermark


def _filter_hash_mismatches(
    df: DataFrame, other: DataFrame, keys: ColumnNames, how: str, scd: ScdColumns
) -> DataFrame:
    """Return rows whose hash differs from any hash in ``other`` for that key. A left join also keeps unmatched rows."""
    keys = resolve_keys(df, keys)
    hash_expr = f"coalesce({quote(scd.hash)}, '')"
    hash_bounds = other.groupBy(*quote_all(keys)).agg(
        expr(f"min({hash_expr}) elt_low"), expr(f"max({hash_expr}) elt_high")
    )
    joined = salted_join(df, hash_bounds, keys, how)
    return joined.filter(
        f"NOT (elt_low <=> {hash_expr} AND elt_high <=> {hash_expr})"
    ).drop("elt_low", "elt_high")


def get_changed_rows(
    current: DataFrame, incoming: DataFrame, keys: ColumnNames, scd: ScdColumns = SCD
) -> DataFrame:
    """Return the current rows a batch would close, once each: those with any differing incoming hash for their key."""
    return _filter_hash_mismatches(current, incoming, keys, "inner", scd)


def get_new_or_changed_rows(
    incoming: DataFrame, current: DataFrame, keys: ColumnNames, scd: ScdColumns = SCD
) -> DataFrame:
    """Return incoming rows whose key has no current row, or has a current row with a different hash."""
    return _filter_hash_mismatches(incoming, current, keys, "left", scd)


def get_untouched_rows(
    current: DataFrame, incoming: DataFrame, keys: ColumnNames
) -> DataFrame:
    """Return current rows whose key is absent from the batch. Rows with null keys are always returned."""
    keys = resolve_keys(current, keys)
    return salted_join(
        current, incoming.select(*quote_all(keys)).distinct(), keys, "left_anti"
    )


def unseen_hash_rows(
    source: DataFrame,
    target: DataFrame,
    match_on: ColumnNames = None,
    scd: ScdColumns = SCD,
    *,
    read_once: bool = False,
) -> DataFrame:
    """Return source rows whose hash is not in the target, including duplicates.

    The hash excludes key columns, so a new key with existing values is treated as already loaded. Pass
    key columns in ``match_on`` to distinguish such rows; these columns use null-safe equality.

    Target hashes are shuffled once, packed into 32 bytes each. Unless ``read_once`` is set, they are first
    semi-joined to the source hashes, which avoids that shuffle if Spark can broadcast the source hashes.
    """
    key_exprs = {"elt_digest": column(scd.hash).cast("string")}
    if match_columns := resolve(source, parse_names(match_on)):
        fields = (
            column(name).cast(get_column_type(source, name)).alias(f"part_{i}")
            for i, name in enumerate(match_columns)
        )
        key_exprs["elt_others"] = struct(*fields)
    keys = list(key_exprs)
    candidates = source.withColumns(key_exprs)
    existing = (
        target.filter(column(scd.hash).isNotNull()).withColumns(key_exprs).select(keys)
    )
    # Pad values that are not SHA-256 hex strings beyond 32 bytes so they cannot collide with a packed hash.
    packed_hash = source_key = expr(
        r"IF(elt_digest RLIKE r'\A[0-9a-f]{64}\z', unhex(elt_digest), binary(space(33) || elt_digest))"
    )
    if hot := hot_keys(candidates, keys):
        # Broadcast anti-join the few hot hashes. Their remaining rows join on a salt too short to match any hash.
        is_hot = fingerprint(candidates, keys).isin(hot)
        candidates = candidates.join(
            broadcast(existing.filter(is_hot).distinct()), keys, "left_anti"
        )
        source_key = when(
            is_hot, partition_salt(candidates, keys, hot).cast("string").cast("binary")
        ).otherwise(packed_hash)
    candidates = candidates.withColumn("elt_digest", source_key)
    existing = existing.withColumn("elt_digest", packed_hash)
    existing = (
        existing if read_once else filter_by_batch_keys(existing, candidates, keys)
    )
    return candidates.join(existing.distinct(), keys, "left_anti").drop(*keys)


def classify_keys(
    snapshots: DataFrame, keys: ColumnNames, date_column: str = "load_date"
) -> DataFrame:
    """Preview the latest load by classifying each key as ``new``, ``changed``, ``unchanged`` or ``untouched``.

    A key's current rows come from the most recent earlier date on which that key appears.
    """
    keys = quote_all(resolve_keys(snapshots, keys))
    latest_date = get_high_watermark(snapshots, date_column)
    values = struct(
        *(
            name
            for name in quote_all(columns_except(snapshots, [date_column]))
            if name not in keys
        )
    )
    daily_stats = snapshots.groupBy(
        *keys, parse_load_date(snapshots, date_column).alias("elt_day")
    ).agg(
        count("*").alias("size"),
        F.min(values).alias("low"),
        F.max(values).alias("high"),
    )
    is_incoming = col("elt_day") == (
        date_literal(latest_date) if latest_date else lit(None)
    )
    summary = struct("elt_day", "size", "low", "high")
    comparison = daily_stats.groupBy(*keys).agg(
        F.max(when(~is_incoming, summary)).alias("old"),
        F.max(when(is_incoming, summary)).alias("new"),
    )
    change_kind = (
        when(col("old").isNull(), "new")
        .when(col("new").isNull(), "untouched")
        .when(expr("old.low <=> new.high AND old.high <=> new.low"), "unchanged")
        .otherwise("changed")
    )
    return comparison.select(
        *keys,
        change_kind.alias("change_kind"),
        coalesce("old.size", lit(0)).alias("current_rows"),
        coalesce("new.size", lit(0)).alias("incoming_rows"),
    )


def get_attribute_changes(
    df: DataFrame, keys: ColumnNames, date_column: str = "load_date"
) -> DataFrame:
    """Return one row per key, date and column that changed since the key's previous date, with values as strings.

    Rows with a missing key or invalid date are skipped, as are dates on which a key has conflicting rows.
    """
    keys = resolve_keys(df, keys)
    tracked_columns = columns_except(df, [*keys, date_column])
    dated = df.select(
        *quote_all([*keys, *tracked_columns]),
        parse_load_date(df, date_column).alias("changed_on"),
    )
    key_window = Window.partitionBy(*quote_all(keys)).orderBy("changed_on")
    with_previous = get_valid_rows(dated, [*keys, "changed_on"]).withColumn(
        "elt_old",
        lag(struct("changed_on", *quote_all(tracked_columns))).over(key_window),
    )
    previous = col("elt_old")
    changes = [
        when(
            ~previous[name].eqNullSafe(column(name)),
            struct(
                lit(name).alias("column_name"),
                previous["changed_on"].alias("previous_date"),
                previous[name].cast("string").alias("old_value"),
                column(name).cast("string").alias("new_value"),
            ),
        )
        for name in tracked_columns
    ]
    return with_previous.filter(previous.isNotNull()).select(
        *quote_all(keys), "changed_on", inline(array_compact(array(*changes)))
    )
