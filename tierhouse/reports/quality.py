"""Data quality checks for late-arriving rows, key violations, SCD history integrity and row hash collisions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    dense_rank,
    lit,
    rank,
    when,
)

from tierhouse.functions.dates import parse_load_date
from tierhouse.functions.hashing import row_hash, serialize_row
from tierhouse.functions.names import (
    ColumnNames,
    any_null,
    column,
    parse_names,
    columns_except,
    quote_all,
    resolve_keys,
)
from tierhouse.operators.joins import hot_keys, is_hot_key, lookup_join
from tierhouse.operators.unions import union_all
from tierhouse.operators.versions import SCD, ScdColumns
from tierhouse.sources.scratch import materialize


def report_late_rows(
    bronze: DataFrame, key: str, delivery_column: str, date_column: str = "load_date"
) -> DataFrame:
    """Count the rows and distinct ``keys`` that a strict date watermark loads or drops in each delivery.

    The outcomes are ``taken``, ``same_day``, ``late``, ``undated`` and ``malformed``.
    """
    dated_df = bronze.select(
        column(delivery_column).alias("delivery"),
        column(key).alias("key"),
        column(date_column).isNull().alias("undated"),
        parse_load_date(bronze, date_column).alias("day"),
    )
    # The unpartitioned window is safe because its input has only one row per delivery.
    preceding_window = Window.orderBy("delivery").rowsBetween(
        Window.unboundedPreceding, -1
    )
    max_dates_df = dated_df.groupBy("delivery").agg(F.max("day").alias("latest"))
    watermarks_df = max_dates_df.select(
        "delivery", F.max("latest").over(preceding_window).alias("watermark")
    )
    outcome = F.expr(
        """CASE WHEN undated THEN 'undated' WHEN day IS NULL THEN 'malformed'
                WHEN day < watermark THEN 'late' WHEN day = watermark THEN 'same_day' ELSE 'taken' END"""
    )
    return (
        lookup_join(
            dated_df, materialize(watermarks_df, "watermarks"), ["delivery"], "inner"
        )
        .groupBy(
            col("delivery").alias(delivery_column),
            outcome.alias("outcome"),
            "watermark",
        )
        .agg(
            count("*").alias("row_count"),
            count_distinct("key").alias("keys"),
            F.expr(
                "max(IF(day < watermark, datediff(watermark, day), NULL)) AS max_days_late"
            ),
        )
    )


def find_hash_collisions(
    rows: DataFrame, keys: ColumnNames, unhashed: ColumnNames = None
) -> DataFrame:
    """Find keys with distinct rows that share a row hash, e.g. when a value moves to a previously null column."""
    keys = resolve_keys(rows, keys)
    hashed_columns = columns_except(rows, [*keys, *parse_names(unhashed)])
    variants_df = (
        rows.filter(~any_null(keys))
        .groupBy(*quote_all([*keys, *hashed_columns]))
        .agg(count("*").alias("elt_copies"))
    )
    # Group by the serialized row first so that SHA-256 is computed only for collisions.
    grouped_df = variants_df.groupBy(
        *quote_all(keys), serialize_row(variants_df, hashed_columns).alias("elt_text")
    ).agg(count("*").alias("variants"), F.sum("elt_copies").alias("row_count"))
    digest = row_hash(grouped_df, ["elt_text"]).alias(SCD.hash)
    return grouped_df.filter("variants > 1").select(
        *quote_all(keys), digest, "variants", "row_count"
    )


def report_append_losses(
    snapshots_df: DataFrame, keys: ColumnNames, date_column: str = "load_date"
) -> DataFrame:
    """Count row outcomes per load date for an append that deduplicates on the row hash alone.

    Rows are ``appended`` if their values are new, ``resent`` if the same key had those values
    on an earlier date, and ``lost`` if only a different key did.
    """
    keys = resolve_keys(snapshots_df, keys)
    serialized_df = snapshots_df.select(
        serialize_row(
            snapshots_df, columns_except(snapshots_df, [*keys, date_column])
        ).alias("elt_text"),
        *quote_all(keys),
        column(date_column).alias("elt_day"),
    )
    incoming_df = serialized_df.withColumn("offered", lit(1))
    if skewed_keys := hot_keys(snapshots_df, keys):
        # Pre-aggregate only hot keys, since no other key can have enough duplicates to overload a window partition.
        is_skewed = is_hot_key(serialized_df, keys, skewed_keys)
        skewed_df = (
            serialized_df.filter(is_skewed)
            .groupBy(*quote_all(serialized_df.columns))
            .agg(count("*").alias("offered"))
        )
        incoming_df = incoming_df.filter(~is_skewed).union(skewed_df)

    # A resent row is never the first occurrence of its payload, so null out its text and keep one total per date.
    is_resent = col("elt_day") > F.min("elt_day").over(
        Window.partitionBy("elt_text", *quote_all(keys))
    )
    payload_counts_df = (
        incoming_df.withColumn("resent", when(is_resent, col("offered")).otherwise(0))
        .groupBy(when(col("resent") == 0, col("elt_text")).alias("elt_text"), "elt_day")
        .agg(F.sum("offered").alias("offered"), F.sum("resent").alias("resent"))
    )
    # Each window partition has at most one row per date, even for a very frequent payload.
    is_new = col("elt_day") == F.min("elt_day").over(Window.partitionBy("elt_text"))
    return (
        payload_counts_df.withColumn(
            "appended", when(is_new, col("offered") - col("resent")).otherwise(0)
        )
        .groupBy(col("elt_day").alias(date_column))
        .agg(*(F.sum(name).alias(name) for name in ("offered", "appended", "resent")))
        .withColumn("lost", F.expr("offered - appended - resent"))
    )


def check_history_integrity(
    history_df: DataFrame, keys: ColumnNames, scd: ScdColumns = SCD
) -> DataFrame:
    """Return one row of metrics showing whether an SCD Type 2 table is safe for point-in-time joins.

    The table is safe if each member has exactly one current version and no overlaps or gaps between versions.
    Rows with a null key or start date are counted but excluded from these checks.
    """
    keys = resolve_keys(history_df, keys)
    intervals_df = history_df.groupBy(
        *quote_all(keys),
        column(scd.valid_from).alias("start"),
        any_null([*keys, scd.valid_from]).alias("stray"),
    ).agg(
        count("*").alias("size"),
        count_if(column(scd.current) == 1).alias("open"),
        F.max(column(scd.valid_to)).alias("stop"),
    )
    partition_columns = [*quote_all(keys), "stray"]
    preceding_window = (
        Window.partitionBy(*partition_columns)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    members_df = (
        intervals_df.withColumn("reached", F.max("stop").over(preceding_window))
        .groupBy(*partition_columns)
        .agg(
            F.expr("sum(size) AS size"),
            F.expr("sum(open) AS open"),
            F.expr("count_if(start > reached) AS gaps"),
            F.expr("sum(IF(start < reached, size, size - 1)) AS overlapping"),
        )
    )
    metrics = {
        "members": "1",
        "members_without_current": "int(open = 0)",
        "members_with_several_current": "int(open > 1)",
        "gaps": "gaps",
        "overlapping_versions": "overlapping",
    }
    return members_df.selectExpr(
        "coalesce(sum(size), 0) AS versions",
        "coalesce(sum(size) FILTER (WHERE stray), 0) AS stray_versions",
        *(
            f"coalesce(sum({expr}) FILTER (WHERE NOT stray), 0) AS {name}"
            for name, expr in metrics.items()
        ),
    )


def _count_keys_by_sorting(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Compute each row's contribution to the row, distinct row, key and conflicting key counts in one shuffle."""
    key_window = Window.partitionBy(*quote_all(keys)).orderBy(
        *quote_all(columns_except(rows, keys) or keys)
    )
    row_number = F.row_number().over(key_window)
    variant_rank = dense_rank().over(key_window)
    is_first_occurrence = row_number == rank().over(key_window)
    return rows.select(
        *quote_all(keys),
        lit(1).alias("elt_rows"),
        is_first_occurrence.cast("int").alias("elt_variants"),
        (row_number == 1).alias("elt_new_key"),
        (is_first_occurrence & (variant_rank == 2)).alias("elt_conflict"),
    )


def _count_keys_by_grouping(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Compute key quality counts per key in two shuffles, without sorting or sending all of a key's rows to one task."""
    distinct_df = rows.groupBy(*quote_all(rows.columns)).agg(
        count("*").alias("elt_copies")
    )
    key_counts_df = distinct_df.groupBy(*quote_all(keys)).agg(
        F.sum("elt_copies").alias("elt_rows"), count("*").alias("elt_variants")
    )
    return key_counts_df.selectExpr(
        "*", "true AS elt_new_key", "elt_variants > 1 AS elt_conflict"
    )


def _count_keys(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Count keys by sorting, falling back to grouping for hot keys and for map columns, which are not orderable."""
    if any("map<" in dtype for _, dtype in rows.dtypes):
        return _count_keys_by_grouping(rows, keys)
    if skewed_keys := hot_keys(rows, keys):
        is_skewed = is_hot_key(rows, keys, skewed_keys)
        return _count_keys_by_sorting(rows.filter(~is_skewed), keys).union(
            _count_keys_by_grouping(rows.filter(is_skewed), keys)
        )
    return _count_keys_by_sorting(rows, keys)


def _compute_key_quality(
    rows: DataFrame, keys: ColumnNames, date_column: str
) -> DataFrame:
    keys = resolve_keys(rows, keys)
    return (
        _count_keys(
            rows, [*keys, *columns_except(rows.select(column(date_column)), keys)]
        )
        .withColumn("elt_keyed", ~any_null(keys))
        .groupBy(column(date_column))
        .agg(
            F.expr("sum(elt_rows) AS row_count"),
            F.expr("sum(IF(elt_keyed, 0, elt_rows)) AS null_key_rows"),
            F.expr("sum(elt_rows - elt_variants) AS repeated_rows"),
            F.expr("count_if(elt_keyed AND elt_new_key) AS distinct_keys"),
            F.expr("count_if(elt_keyed AND elt_conflict) AS conflicting_keys"),
        )
    )


def report_key_quality(
    tables: Mapping[str, tuple[DataFrame, ColumnNames]], date_column: str = "load_date"
) -> DataFrame:
    """Count null keys, duplicate rows and conflicting keys per table and load date, given each table's key."""
    reports = {
        name: _compute_key_quality(df, keys, date_column)
        for name, (df, keys) in tables.items()
    }
    return union_all(
        [
            report_df.select(lit(name).alias("table_name"), "*")
            for name, report_df in reports.items()
        ]
    )
