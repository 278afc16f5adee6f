"""Column catalog reports covering all tables across all workspaces.

A catalog has one row per ``workspace_id``, ``table_name`` and ``ordinal``, with ``column_name``,
``data_type`` and, for source databases, ``is_alias``.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    create_map,
    expr,
    floor,
    get,
    lit,
    lower,
    sort_array,
    split,
    struct,
    when,
)

from tierhouse.operators.joins import lookup_join
from tierhouse.operators.staging import HEX_SUFFIX, NAME_SEPARATOR, TYPE_ACTIONS

TABLE_KEY = ["workspace_id", "table_name"]
ORDINALS_PER_BLOCK = 4096


def discover_tables(catalog: DataFrame, source_prefix: str) -> DataFrame:
    """List the tables of all variants of a source, with their columns and staging and union model names."""
    table_name = lower("table_name")
    name_parts = split(table_name, NAME_SEPARATOR)
    sorted_columns = sort_array(
        collect_list(struct("ordinal", lower("column_name").alias("name")))
    )
    source_columns = catalog.filter(
        table_name.startswith(f"{source_prefix.lower()}_")
    ).withColumns(
        {
            "source_name": get(name_parts, 0),
            "entity": coalesce(get(name_parts, 1), table_name),
        }
    )
    tables = source_columns.groupBy(*TABLE_KEY, "source_name", "entity").agg(
        array_join(sorted_columns["name"], ",").alias("column_names")
    )
    entities = source_columns.groupBy("workspace_id", "entity").agg(
        expr("min(source_name) < max(source_name) AS shared")
    )
    union_model = concat(
        lit(f"int_{source_prefix.lower()}{NAME_SEPARATOR}"), "entity", lit("_all")
    )
    return lookup_join(tables, entities, ["workspace_id", "entity"]).select(
        *tables.columns,
        concat(lit("stg_"), "source_name", lit(NAME_SEPARATOR), "entity").alias(
            "staging_model"
        ),
        when(col("shared"), union_model).alias("union_model"),
    )


def build_extraction_plan(catalog: DataFrame) -> DataFrame:
    """Return the extraction action, output name and output position for each source column.

    Positions are computed within blocks of ordinals and offset by the sizes of the preceding blocks,
    so a very wide table does not have to fit in a single task.
    """
    action_by_type = create_map(*map(lit, chain.from_iterable(TYPE_ACTIONS.items())))
    action = when(col("is_alias"), "drop").otherwise(
        coalesce(action_by_type[lower("data_type")], lit("keep"))
    )
    plan_df = catalog.withColumns(
        {"action": action, "block": floor(col("ordinal") / ORDINALS_PER_BLOCK)}
    )
    is_included = col("action") != "drop"
    preceding_window = (
        Window.partitionBy(*TABLE_KEY)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = (
        plan_df.groupBy(*TABLE_KEY, "block")
        .agg(count_if(is_included).alias("size"))
        .select(
            *TABLE_KEY, "block", F.sum("size").over(preceding_window).alias("shift")
        )
        .filter("shift > 0")
    )
    position_in_block = count_if(is_included).over(
        Window.partitionBy(*TABLE_KEY, "block").orderBy("ordinal")
    )
    suffix = when(col("action") == "hex", HEX_SUFFIX).otherwise("")
    return plan_df.join(block_offsets, [*TABLE_KEY, "block"], "left").select(
        *TABLE_KEY,
        "ordinal",
        "column_name",
        "action",
        when(is_included, concat("column_name", suffix)).alias("output_name"),
        when(is_included, position_in_block + coalesce("shift", lit(0)))
        .cast("int")
        .alias("output_position"),
    )


def detect_schema_drift(
    target_catalog: DataFrame, staging_catalog: DataFrame
) -> DataFrame:
    """Check whether each table's staging and target column names match by position. Types are ignored."""
    target_columns = target_catalog.selectExpr(
        *TABLE_KEY, "ordinal", "column_name AS ours"
    )
    staging_columns = staging_catalog.selectExpr(
        *TABLE_KEY, "ordinal", "column_name AS theirs"
    )
    counts = (
        target_columns.join(staging_columns, [*TABLE_KEY, "ordinal"], "full")
        .groupBy(*TABLE_KEY)
        .agg(
            count("ours").alias("target_columns"),
            count("theirs").alias("staging_columns"),
            expr("count_if(NOT ours <=> theirs) AS mismatches"),
        )
    )
    drift_status = (
        when(col("target_columns") == 0, "first_run")
        .when(col("staging_columns") == 0, "no_staging")
        .when(col("mismatches") == 0, "ok")
        .otherwise("mismatch")
    )
    return counts.withColumn("verdict", drift_status)


def detect_column_drift(
    gold_catalog: DataFrame, staging_catalog: DataFrame
) -> DataFrame:
    """Find ``added``, ``removed``, ``retyped`` or ``moved`` columns in tables present in both catalogs."""
    combined_catalog = staging_catalog.withColumn("is_gold", lit(False)).unionByName(
        gold_catalog.withColumn("is_gold", lit(True))
    )
    column_pairs = combined_catalog.groupBy(*TABLE_KEY, "column_name").agg(
        expr("min(IF(is_gold, NULL, struct(ordinal, data_type))) AS new"),
        expr("min(IF(is_gold, struct(ordinal, data_type), NULL)) AS old"),
    )
    drifted_columns = column_pairs.selectExpr(
        *TABLE_KEY,
        "column_name",
        """CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed'
                WHEN old.data_type <> new.data_type THEN 'retyped' WHEN old.ordinal <> new.ordinal THEN 'moved'
           END AS drift""",
        "new.data_type AS staging_type",
        "old.data_type AS gold_type",
        "new.ordinal AS staging_ordinal",
        "old.ordinal AS gold_ordinal",
    ).filter("drift IS NOT NULL")
    common_tables = (
        combined_catalog.groupBy(*TABLE_KEY)
        .agg(expr("min(is_gold) <> max(is_gold) AS paired"))
        .filter("paired")
    )
    return lookup_join(drifted_columns, common_tables, TABLE_KEY, "left_semi")
