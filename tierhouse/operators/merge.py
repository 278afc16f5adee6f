"""Upserts without history tracking, and date range replacement."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from tierhouse.functions.dates import date_literal, parse_load_date
from tierhouse.functions.names import (
    ColumnNames,
    column,
    columns_except,
    quote,
    quote_all,
    resolve,
    resolve_keys,
)
from tierhouse.functions.schemas import conform_to_schema
from tierhouse.operators.joins import lookup_join, filter_by_batch_keys, salted_join
from tierhouse.operators.keys import require_unique_keys

# Flag column added when ``mark_inserts`` is set; true for the rows that a merge inserts.
INSERTED_COLUMN = "elt_inserted"


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: ColumnNames,
    update: ColumnNames = None,
    insert_only: ColumnNames = None,
    *,
    screened: bool = False,
    unique_target: bool = False,
    mark_inserts: bool = False,
) -> DataFrame:
    """Update matched target rows with the source values, including nulls, and insert unmatched source rows.

    ``update`` limits which columns are updated; it defaults to all columns common to both sides.
    ``insert_only`` columns are set on insert and never updated. Nothing is deleted, so duplicate and
    null target keys are preserved. Null or conflicting source keys raise an error; set ``screened``
    to skip this check if the source is already validated.

    Updates use a left join, which unlike a full outer join can be broadcast or salted. Inserts use an
    anti join against the keys alone. Set ``unique_target`` to skip hot key detection if target keys are unique.
    """
    keys = resolve_keys(target, keys)
    if not screened:
        source = require_unique_keys(source, keys)
    common_columns = columns_except(target, columns_except(target, source.columns))
    update_columns = set(
        common_columns if update is None else resolve(target, resolve(source, update))
    )
    update_columns -= {*keys, *resolve(target, insert_only)}
    source = conform_to_schema(source, target.schema)
    updates_df = source.selectExpr(*quote_all(keys), "struct(*) AS elt_new")
    joined_df = salted_join(target, updates_df, keys, hot=[] if unique_target else None)

    def build_merge_expr(name: str) -> str:
        quoted = quote(name)
        return (
            f"IF(elt_new IS NULL, {quoted}, elt_new.{quoted}) AS {quoted}"
            if name in update_columns
            else quoted
        )

    target_keys_df = target.select(*quote_all(keys))
    matched_keys_df = filter_by_batch_keys(target_keys_df, source, keys).distinct()
    inserts_df = source.join(matched_keys_df, keys, "left_anti").selectExpr(
        *quote_all(target.columns), "true"
    )
    merged_df = joined_df.selectExpr(
        *map(build_merge_expr, target.columns), f"false AS {INSERTED_COLUMN}"
    ).union(inserts_df)
    return merged_df if mark_inserts else merged_df.drop(INSERTED_COLUMN)


def upsert_latest(
    target: DataFrame | None,
    source: DataFrame,
    keys: ColumnNames,
    date_column: str = "load_date",
    first_seen_column: str = "first_load_date",
    *,
    mark_inserts: bool = False,
) -> DataFrame:
    """Keep the entire latest row for each key, along with the date the key was first seen.

    Ties are broken by the greatest row value. The merge is idempotent and does not depend on how the
    input is ordered or batched. Target rows whose keys are absent from the source are unchanged.
    """
    keys = resolve_keys(source, keys)
    ordering_struct = struct(
        *quote_all([date_column, *columns_except(source, [*keys, date_column])])
    )
    incoming_df = source.withColumn(first_seen_column, column(date_column))
    matched_df = unmatched_df = incoming_df.limit(0)
    if target is not None:
        source_keys_df = incoming_df.select(*quote_all(keys)).distinct()
        matched_df, unmatched_df = (
            lookup_join(target, source_keys_df, keys, how, nulls_match=True)
            for how in ("left_semi", "left_anti")
        )
    latest_df = (
        matched_df.selectExpr("*", f"false AS {INSERTED_COLUMN}")
        .unionByName(incoming_df.selectExpr("*", f"true AS {INSERTED_COLUMN}"))
        .groupBy(*quote_all(keys))
        .agg(
            F.max(ordering_struct).alias("elt_latest"),
            *(
                F.min(quote(name)).alias(name)
                for name in (first_seen_column, INSERTED_COLUMN)
            ),
        )
    )
    merged_df = latest_df.select("*", "elt_latest.*").select(
        *quote_all(unmatched_df.columns), INSERTED_COLUMN
    )
    merged_df = merged_df.union(unmatched_df.selectExpr("*", "false"))
    return merged_df if mark_inserts else merged_df.drop(INSERTED_COLUMN)


def in_date_range(df: DataFrame, date_column: str, start: date, end: date) -> Column:
    """Return a predicate for dates from ``start`` to ``end`` inclusive. Null dates evaluate to false."""
    return (
        parse_load_date(df, date_column)
        .between(date_literal(start), date_literal(end))
        .eqNullSafe(True)
    )


def replace_date_range(
    target: DataFrame, source: DataFrame, date_column: str, start: date, end: date
) -> DataFrame:
    """Replace the target rows in an inclusive date range with the source rows in that range."""
    retained_df = target.filter(~in_date_range(target, date_column, start, end))
    return retained_df.unionByName(
        source.filter(in_date_range(source, date_column, start, end))
    )
