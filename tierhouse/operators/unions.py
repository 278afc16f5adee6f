"""Stacking tables whose columns differ."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StringType

from tierhouse.functions.names import column, escape_reserved_name
from tierhouse.functions.schemas import conform_to_schema, merge_schemas

# Case-insensitive, but accent-sensitive and width-sensitive.
CASE_INSENSITIVE_COLLATION = "UTF8_LCASE"


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames with the same schema. A balanced tree keeps the plan shallow with hundreds of inputs."""
    if not dfs:
        raise ValueError("nothing to union")
    if len(dfs) == 1:
        return dfs[0]
    middle = len(dfs) // 2
    return union_all(dfs[:middle]).union(union_all(dfs[middle:]))


def union_with_schema_drift(*dfs: DataFrame) -> DataFrame:
    """Union by column name. Missing columns are null; conflicting types are widened or cast to string."""
    schema = merge_schemas(df.schema for df in dfs)
    return union_all([conform_to_schema(df, schema) for df in dfs])


def union_sources(
    dfs_by_source: Mapping[str, DataFrame],
    tag_column: str = "source_system",
    collation: str = CASE_INSENSITIVE_COLLATION,
) -> DataFrame:
    """Union an entity across sources, tagging each row with its source and applying ``collation`` to string columns.

    An input column whose name collides with ``tag_column`` is renamed to ``<tag>_field``.
    """

    def add_source_tag(source: str) -> DataFrame:
        df = dfs_by_source[source]
        renamed_df = df.toDF(
            *(escape_reserved_name(name, [tag_column.lower()]) for name in df.columns)
        )
        return renamed_df.select("*", lit(source).alias(tag_column))

    unioned_df = union_with_schema_drift(*map(add_source_tag, sorted(dfs_by_source)))
    string_columns = [
        field.name
        for field in unioned_df.schema
        if isinstance(field.dataType, StringType)
    ]
    return unioned_df.withColumns(
        {name: column(name).cast(StringType(collation)) for name in string_columns}
    )
