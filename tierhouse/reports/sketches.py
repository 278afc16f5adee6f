"""Single-pass data profiling with mergeable sketches. Only the sketches are shuffled, never the rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    struct,
    when,
)

from tierhouse.functions.hashing import fingerprint
from tierhouse.functions.names import column, columns_except, quote
from tierhouse.operators.joins import find_frequent_values, sketch_merge_group
from tierhouse.operators.unions import union_all

# 2^14 HyperLogLog buckets give distinct counts a standard error of 0.8 percent.
SKETCH_BITS = 14


def profile_columns(df: DataFrame) -> DataFrame:
    """Return exact row and null counts and an approximate count of distinct non-null values for each column."""
    partial_aggs = [count("*").alias("size")]
    profiles = []
    for index, name in enumerate(df.columns):
        digest = when(column(name).isNotNull(), fingerprint(df, [name]))
        partial_aggs += [
            count(quote(name)).alias(f"filled_{index}"),
            hll_sketch_agg(digest, SKETCH_BITS).alias(f"sketch_{index}"),
        ]
        metrics = [
            "coalesce(sum(size), 0) AS row_count",
            f"coalesce(sum(size - filled_{index}), 0) AS null_count",
            f"coalesce(hll_sketch_estimate(hll_union_agg(sketch_{index})), 0) AS distinct_estimate",
        ]
        profiles.append(struct(lit(name).alias("column_name"), *map(expr, metrics)))
    return (
        df.groupBy(sketch_merge_group())
        .agg(*partial_aggs)
        .agg(array(*profiles).alias("all"))
        .select(inline("all"))
    )


def hot_keys(
    tables: Mapping[str, tuple[DataFrame, str]], share: float = 0.01
) -> DataFrame:
    """Find the values of each table's key column, including null, that account for at least ``share`` of its rows.

    The threshold is lowered by 25% so that estimation error cannot cause false negatives.
    """
    if not 0 < share <= 1:
        raise ValueError("share must lie above 0 and not above 1")
    reports = [
        find_frequent_values(df, column(key), share * 0.75).select(
            lit(name), "item", "total", "count"
        )
        for name, (df, key) in tables.items()
    ]
    return union_all(reports).toDF(
        "table_name", "key_value", "table_rows", "row_estimate"
    )


def estimate_fact_growth(
    snapshots_df: DataFrame, date_column: str = "load_date"
) -> DataFrame:
    """Estimate the number of distinct facts for each load date, both per snapshot and cumulatively."""
    fact_hash = fingerprint(snapshots_df, columns_except(snapshots_df, [date_column]))
    daily_sketches_df = (
        snapshots_df.groupBy(quote(date_column), sketch_merge_group())
        .agg(
            count("*").alias("size"),
            hll_sketch_agg(fact_hash, SKETCH_BITS).alias("sketch"),
        )
        .groupBy(quote(date_column))
        .agg(F.sum("size").alias("row_count"), hll_union_agg("sketch").alias("sketch"))
    )
    # The unpartitioned window is safe because its input has only one sketch per date.
    cumulative_sketch = hll_union_agg("sketch").over(Window.orderBy(quote(date_column)))
    return daily_sketches_df.select(
        quote(date_column),
        "row_count",
        hll_sketch_estimate("sketch").alias("snapshot_facts"),
        hll_sketch_estimate(cumulative_sketch).alias("cumulative_facts"),
    )
