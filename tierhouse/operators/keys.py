"""Key validation and deduplication of a batch before it is merged."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, raise_error, struct, to_json, when

from tierhouse.functions.hashing import comparable_exprs, fingerprint
from tierhouse.functions.names import (
    ColumnNames,
    any_null,
    columns_except,
    quote,
    quote_all,
    resolve_keys,
)
from tierhouse.operators.joins import hot_key_threshold, salted_join
from tierhouse.sources.scratch import materialize, new_scratch_path, write_pieces

REJECT_REASON = "reject_reason"
NULL_KEY_REASON = "null key"
KEY_CONFLICT_REASON = "conflicting rows for one key"


class KeyValidationResult(NamedTuple):
    """Accepted rows (one per valid key), rejected rows with their ``reject_reason``, and the count of each."""

    accepted: DataFrame
    rejected: DataFrame
    accepted_count: int
    rejected_count: int

    @property
    def to_set_aside(self) -> DataFrame | None:
        """The rejected rows to quarantine, or ``None`` if there are none."""
        return self.rejected if self.rejected_count else None


def _deduplicate_and_flag_conflicts(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Return one row per key, with its row count in ``elt_rows`` and ``elt_conflict`` set if its rows differ.

    A key's rows are identical when their min and max are equal. Unlike a window count, this allows
    partial aggregation before the shuffle, so each task emits only one row per key.
    """
    value_columns = columns_except(rows, keys)
    value_exprs = comparable_exprs(rows, value_columns)
    struct_expr = f"struct(0, {', '.join(f'{expr} AS value_{i}' for i, expr in enumerate(value_exprs)) or 0})"
    nested_columns = [
        quote(name)
        for name, expr in zip(value_columns, value_exprs, strict=True)
        if expr != quote(name)
    ]
    deduped_df = rows.groupBy(*quote_all(keys)).agg(
        F.expr(f"min({struct_expr}) AS elt_low"),
        F.expr(f"max({struct_expr}) AS elt_high"),
        F.expr("count(*) AS elt_rows"),
        *(F.expr(f"first({name}) AS {name}") for name in nested_columns),
    )
    field_exprs = {
        name: f"elt_low.value_{i} AS {name}"
        for i, name in enumerate(quote_all(value_columns))
        if name not in nested_columns
    }
    select_exprs = [field_exprs.get(name, name) for name in quote_all(rows.columns)]
    return deduped_df.selectExpr(
        *select_exprs, "elt_low <> elt_high AS elt_conflict", "elt_rows"
    )


def get_valid_rows(rows: DataFrame, keys: ColumnNames) -> DataFrame:
    """Return one row per key, excluding keys that contain a null or have conflicting rows."""
    keys = resolve_keys(rows, keys)
    deduped_df = _deduplicate_and_flag_conflicts(rows.filter(~any_null(keys)), keys)
    return deduped_df.filter("NOT elt_conflict").selectExpr(*quote_all(rows.columns))


def validate_keys(
    rows: DataFrame, keys: ColumnNames, existing_df: DataFrame | None = None
) -> KeyValidationResult:
    """Deduplicate identical rows, and reject all rows with a null or conflicting key.

    The rows are shuffled by key once, and the result is materialized so that later joins have size statistics.
    ``existing_df`` has one row per key, with the keys and the columns to compare. Valid rows that match it are skipped.
    """
    keys, spark = resolve_keys(rows, keys), rows.sparkSession
    deduped_df = _deduplicate_and_flag_conflicts(rows, keys).withColumn(
        "elt_refused", any_null(keys) | col("elt_conflict")
    )
    if existing_df is not None:
        match_columns = quote_all([*keys, *columns_except(existing_df, keys)])
        match_exprs = [
            f"{name} {'=' if i < len(keys) else '<=>'} elt_known_{i}"
            for i, name in enumerate(match_columns)
        ]
        existing_df = existing_df.selectExpr(
            *(f"{name} AS elt_known_{i}" for i, name in enumerate(match_columns))
        )
        # Wrapping the non-key comparisons in least() stops them from becoming join keys and forcing another shuffle.
        unchanged_expr = f"least({', '.join(['true', 'NOT elt_refused', *match_exprs[len(keys) :]])})"
        deduped_df = deduped_df.join(
            existing_df,
            F.expr(" AND ".join([*match_exprs[: len(keys)], unchanged_expr])),
            "left_anti",
        )
    observation = Observation()
    metric_exprs = (
        "count_if(NOT elt_refused) AS accepted",
        "sum(elt_rows * int(elt_refused)) AS refused",
    )
    deduped_df = deduped_df.observe(observation, *map(F.expr, metric_exprs))
    partition_paths = write_pieces(
        deduped_df, col("elt_refused").cast("int"), new_scratch_path(spark, "screened")
    )
    accepted_df, invalid_keys_df = (
        spark.read.schema(deduped_df.schema).parquet(
            *([partition_paths[flag]] if flag in partition_paths else [])
        )
        for flag in (0, 1)
    )
    accepted_count = observation.get["accepted"]
    rejected_count = observation.get["refused"] or 0
    rejected_df = rows.limit(0)
    if rejected_count:
        threshold = hot_key_threshold(rows, rejected_count)
        hot_keys_df = invalid_keys_df.filter(col("elt_rows") >= threshold).select(
            fingerprint(invalid_keys_df, keys)
        )
        hot_keys = (
            [key for (key,) in hot_keys_df.collect()]
            if rejected_count >= threshold
            else []
        )
        rejected_df = salted_join(
            rows,
            invalid_keys_df.select(*quote_all(keys)),
            keys,
            "left_semi",
            nulls_match=True,
            hot=hot_keys,
        )
    rejected_df = rejected_df.withColumn(
        REJECT_REASON,
        when(any_null(keys), NULL_KEY_REASON).otherwise(KEY_CONFLICT_REASON),
    )
    return KeyValidationResult(
        accepted_df.selectExpr(*quote_all(rows.columns)),
        rejected_df,
        accepted_count,
        rejected_count,
    )


def require_unique_keys(rows: DataFrame, keys: ColumnNames) -> DataFrame:
    """Deduplicate identical rows and materialize the result, raising on a null or conflicting key."""
    keys = resolve_keys(rows, keys)
    reject_reason = when(any_null(keys), NULL_KEY_REASON).when(
        col("elt_conflict"), KEY_CONFLICT_REASON
    )
    error = raise_error(
        concat(reject_reason, lit(": "), to_json(struct(*quote_all(keys))))
    )
    # Input already partitioned by key would skip the shuffle that coalesces small partitions. A small batch would
    # then be written as so many files that it looks too large to broadcast. inline() hides that partitioning from Spark.
    rows = rows.selectExpr("inline(array(struct(*)))")
    validated_df = _deduplicate_and_flag_conflicts(rows, keys).filter(
        when(reject_reason.isNull(), True).otherwise(error)
    )
    return materialize(validated_df.selectExpr(*quote_all(rows.columns)), "unique")
