"""Table row counts and change rates for change log capacity planning."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    datediff,
    desc,
    expr,
    lit,
    max_by,
    row_number,
)

from tierhouse.functions.dates import parse_load_date
from tierhouse.functions.names import columns_except, quote_all
from tierhouse.operators.joins import hot_keys, is_hot_key, estimate_task_count
from tierhouse.operators.unions import union_all
from tierhouse.operators.watermarks import get_next_load_dates
from tierhouse.reports.files import MB, TABLE_KEY
from tierhouse.session import create_local_df


@dataclass(frozen=True)
class ChangeAssumptions:
    """Capacity planning inputs: daily change percentage, row size and log overhead factor."""

    change_percent: float = 1.0
    row_bytes: int = 200
    overhead: float = 2.0

    def log_mb(self, changed_rows: Column) -> Column:
        return changed_rows.cast("double") * self.row_bytes * self.overhead / MB


def get_table_row_counts(
    spark: SparkSession,
    tables: Mapping[str, DataFrame | None],
    date_column: str = "load_date",
) -> DataFrame:
    """Compute each table's row count, watermark and rows at the watermark in one job. Pass ``None`` for a missing table."""
    # One seed row per table keeps missing and empty tables in the result.
    seed_rows = [(name, None, None if df is None else 0) for name, df in tables.items()]
    count_dfs = [
        df.groupBy(lit(name), parse_load_date(df, date_column)).count()
        for name, df in tables.items()
        if df is not None
    ]
    daily_counts_df = union_all(
        [
            create_local_df(
                spark, seed_rows, "table_name string, day date, size bigint"
            ),
            *count_dfs,
        ]
    )
    return daily_counts_df.groupBy("table_name").agg(
        expr("count(size) > 0 AS table_exists"),
        F.sum("size").alias("row_count"),
        F.max("day").alias("watermark"),
        coalesce(max_by("size", "day"), F.min("size")).alias("rows_at_watermark"),
    )


def get_manifest_row_counts(listing_df: DataFrame) -> DataFrame:
    """Return each table's row count from its manifest, or null if no file has a count."""
    return (
        listing_df.filter("listing = 'manifest'")
        .groupBy(*TABLE_KEY)
        .agg(F.sum("row_count").alias("row_count"))
    )


def estimate_change_volume(
    row_counts_df: DataFrame, assumptions: ChangeAssumptions = ChangeAssumptions()
) -> DataFrame:
    """Add estimated daily changed rows and log growth based on ``row_count``, treating null as 0."""
    row_count = coalesce("row_count", lit(0))
    change_percent = assumptions.change_percent
    return row_counts_df.withColumns(
        {
            "row_count": row_count,
            "daily_change_rows": call_function(
                "div", row_count * lit(Decimal(str(change_percent))), lit(100)
            ),
            "estimated_log_growth_mb": assumptions.log_mb(
                row_count * float(change_percent) / 100
            ),
        }
    )


def sum_change_volume(estimates_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum the output of :func:`estimate_change_volume`, overall or per group."""
    return estimates_df.groupBy(*by).agg(
        count("*").alias("table_count"),
        F.sum("daily_change_rows").alias("total_daily_change_rows"),
        F.sum("estimated_log_growth_mb").alias("total_log_growth_mb"),
    )


def largest_change_volume(
    estimates_df: DataFrame, tiebreak_columns: Sequence[str], limit: int = 20
) -> DataFrame:
    """Return the top tables by log growth with their rank in ``place``, breaking ties by ``tiebreak_columns``."""
    sort_order = [desc("estimated_log_growth_mb"), *tiebreak_columns]
    top_df = estimates_df.orderBy(*sort_order).limit(limit)
    return top_df.select(
        row_number().over(Window.orderBy(*sort_order)).alias("place"), "*"
    )


def observed_change_rate(
    snapshots_df: DataFrame,
    date_column: str = "load_date",
    assumptions: ChangeAssumptions = ChangeAssumptions(),
) -> DataFrame:
    """Count the rows added and removed between consecutive snapshots, comparing them as multisets.

    Each row contributes +1 to its own date and -1 to the next, so one aggregation compares all consecutive
    snapshots without a self-join. Rows are first repartitioned by value, so that no task holds the aggregation
    state of a whole input split. Skewed values produce few groups and skip the repartition.
    """
    value_columns = columns_except(snapshots_df, [date_column])
    quoted_columns = quote_all(value_columns)
    date_pairs_df = get_next_load_dates(snapshots_df, date_column).toDF(
        "elt_day", "elt_next_day"
    )

    def compute_net_changes(df: DataFrame) -> DataFrame:
        deltas_df = df.join(date_pairs_df, "elt_day").selectExpr(
            *quoted_columns,
            "stack(2, elt_day, 1, elt_next_day, -1) AS (elt_next_day, elt_vote)",
        )
        return (
            deltas_df.join(date_pairs_df, "elt_next_day")
            .groupBy("elt_next_day", "elt_day", *quoted_columns)
            .agg(
                F.sum("elt_vote").alias("elt_gain"),
                expr("count_if(elt_vote < 0) AS elt_before"),
            )
        )

    dated_df = snapshots_df.select(
        *quoted_columns, parse_load_date(snapshots_df, date_column).alias("elt_day")
    )
    if value_columns:
        is_skewed = is_hot_key(
            dated_df, value_columns, hot_keys(dated_df, value_columns)
        )
        num_partitions = estimate_task_count(dated_df, dated_df.count())
        net_df = compute_net_changes(
            dated_df.filter(~is_skewed).repartition(num_partitions, *quoted_columns)
        ).union(compute_net_changes(dated_df.filter(is_skewed)))
    else:
        net_df = compute_net_changes(dated_df)
    changes_df = net_df.groupBy(
        col("elt_next_day").alias(date_column), col("elt_day").alias("previous_date")
    ).agg(
        F.sum("elt_before").alias("previous_rows"),
        expr("sum(greatest(elt_gain, 0)) AS added_rows"),
        expr("sum(greatest(-elt_gain, 0)) AS removed_rows"),
    )
    changed_rows = expr("added_rows + removed_rows")
    elapsed_days = datediff(date_column, "previous_date")
    return changes_df.withColumns(
        {
            "daily_change_percent": 100.0
            * changed_rows
            / col("previous_rows")
            / elapsed_days,
            "daily_log_mb": assumptions.log_mb(changed_rows) / elapsed_days,
        }
    )
