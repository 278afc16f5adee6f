"""Register warehouse tables in the Spark catalog so that every load is visible to SQL queries.

Each table is exposed as a view over an external table that points to one version's folders. Sessions cache
tables but not views, so replacing the view makes the new rows visible to all sessions at once.
"""

from __future__ import annotations

import re
import zlib

from tierhouse.functions.names import quote_all
from tierhouse.sources.table import PARTITIONED, Table


def catalog_name(prefix: str, name: str) -> tuple[str, str]:
    """The database and table for a warehouse name: ``gold.dim_unit`` is ``<prefix>gold`` and ``dim_unit``.

    A name with characters that a catalog refuses loses them, and gains a checksum that keeps it unique.
    """
    *layers, table = (
        re.sub(r"[^a-z0-9_]", "_", part) for part in name.lower().split(".")
    )
    if ".".join([*layers, table]) != name.lower():
        table += f"_{zlib.crc32(name.lower().encode()):08x}"
    return prefix + ("__".join(layers) or "default"), table


def publish_in_catalog(table: Table, prefix: str) -> None:
    """Point the table's catalog view at its current version. Only catalog entries are dropped, never files."""
    spark, (database, name) = table.spark, catalog_name(prefix, table.name)
    # Include a checksum of the path to avoid colliding with the same version number from another warehouse.
    format_versioned_name = f"`{database}__versions`.`{name}_{zlib.crc32(table.path.encode()):08x}_{{}}`".format
    for required_database in (database, f"{database}__versions"):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{required_database}`")
    current_table = format_versioned_name(table.version.number)
    partition_columns = (
        table.version.notes["partition_by"]
        if PARTITIONED in table.version.sections
        else []
    )
    partition_clause = (
        f"PARTITIONED BY ({', '.join(quote_all(partition_columns))})"
        if partition_columns
        else ""
    )
    schema_ddl = table.version.schema.toNullable().toDDL()
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {current_table} ({schema_ddl}) USING parquet {partition_clause} LOCATION {_location(table)!r}"
    )
    if partition_columns:
        spark.catalog.recoverPartitions(current_table)
    select_list = ", ".join(quote_all(table.version.schema.names))
    spark.sql(
        f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS SELECT {select_list} FROM {current_table}"
    )
    # Keep the previous version for in-flight queries that have resolved the view but not yet its table.
    spark.sql(
        f"DROP TABLE IF EXISTS {format_versioned_name(max(table.version.number - 2, 0))}"
    )


def _location(table: Table) -> str:
    """Return a path or glob pattern that matches exactly the table's folders."""
    folders = [folder.removeprefix(f"{table.path}/") for folder in table.folders()]
    if not folders:
        table.storage.make_folder(f"{table.path}/empty")
        return f"{table.path}/empty"
    if len(folders) == 1:
        return f"{table.path}/{folders[0]}"
    return f"{table.path}/{{{','.join(re.sub(r'[,{}]', '?', folder) for folder in folders)}}}"
