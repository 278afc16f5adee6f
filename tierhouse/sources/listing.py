"""File and column listings for a warehouse, in the schemas that the reports expect."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, substring

from tierhouse.operators.unions import union_all
from tierhouse.session import create_local_df
from tierhouse.sources.table import VERSIONS_DIR, Table
from tierhouse.sources.warehouse import Warehouse

FILE_SCHEMA = "path string, size_bytes bigint, modified_at timestamp_ntz"
COLUMN_SCHEMA = "workspace_id bigint, table_name string, ordinal int, column_name string, data_type string, is_alias boolean"


def list_files(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """List the path, size and UTC modification time of data files under ``folders`` without reading their content."""
    if not folders:
        return create_local_df(spark, [], FILE_SCHEMA)
    files_df = spark.read.format("binaryFile").load(
        list(folders), recursiveFileLookup=True
    )
    modified_at = expr(
        "timestampadd(MICROSECOND, unix_micros(modificationTime), TIMESTAMP_NTZ '1970-01-01')"
    )
    return files_df.select(
        "path", col("length").alias("size_bytes"), modified_at.alias("modified_at")
    )


def _list_table_files(table: Table, folders: Sequence[str], listing: str) -> DataFrame:
    relative_path = substring("path", len(table.path) + 2, 2**31 - 1)
    return list_files(table.spark, folders).select(
        lit(table.name).alias("folder"),
        relative_path.alias("path"),
        lit(listing),
        "size_bytes",
        "modified_at",
    )


def list_columns(warehouse: Warehouse, prefix: str) -> DataFrame:
    """Build a column catalog for tables matching a prefix such as ``gold.``, stripping it from their names."""
    columns = [
        (warehouse.workspace_id, name[len(prefix) :], ordinal, column, data_type, False)
        for name in warehouse.list_sources(prefix)
        for ordinal, (column, data_type) in enumerate(
            warehouse.read(name).dtypes, start=1
        )
    ]
    return create_local_df(warehouse.spark, columns, COLUMN_SCHEMA)


def list_lake(warehouse: Warehouse) -> DataFrame:
    """Return two listings per table: the files in ``storage`` and those referenced by the current ``manifest``."""
    tables = [warehouse.table(name) for name in warehouse.list_tables(quarantines=True)]
    manifest_files = [
        (
            table.name,
            f"{VERSIONS_DIR}/{table.version.number:010d}.json",
            "storage",
            None,
            None,
        )
        for table in tables
    ]
    schema = "folder string, path string, listing string, size_bytes bigint, modified_at timestamp_ntz"
    listings = [
        create_local_df(warehouse.spark, manifest_files, schema),
        *(_list_table_files(table, [table.path], "storage") for table in tables),
        *(_list_table_files(table, table.folders(), "manifest") for table in tables),
    ]
    return union_all(listings).select(
        lit(warehouse.workspace_id).cast("bigint").alias("workspace_id"), "*"
    )
