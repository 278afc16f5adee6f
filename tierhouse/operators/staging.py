"""Staging helpers for source tables: legacy type conversion, column naming and model naming."""

from __future__ import annotations

import zlib
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from tierhouse.functions.names import ColumnNames, column, resolve

# Extraction action for each source database type; unlisted types are kept as is. In these databases
# "timestamp" is a row version, not a time.
TYPE_ACTIONS = {
    "binary": "hex",
    "varbinary": "hex",
    "text": "string",
    "ntext": "string",
    "image": "bytes",
    "timestamp": "drop",
    "sql_variant": "drop",
    "xml": "drop",
    "hierarchyid": "drop",
    "geometry": "drop",
    "geography": "drop",
}
# Placeholder for any user-defined type; these columns are also dropped.
ALIAS_TYPE = "alias"
HEX_SUFFIX = "_Hex"
NAME_SEPARATOR = "__"


def normalize_columns(
    rows: DataFrame,
    source_types: Mapping[str, str] | None = None,
    hex_suffix: str = HEX_SUFFIX,
) -> DataFrame:
    """Convert or drop each column based on its source database type, preserving column order.

    ``source_types`` is needed because a Spark schema cannot distinguish images from other binary data,
    or XML from text. Columns it does not list are hex-encoded if binary and otherwise kept as is.
    """
    source_types = source_types or {}
    declared_types = dict(zip(resolve(rows, source_types), source_types.values()))
    columns = []
    for field in rows.schema:
        source_type = declared_types.get(
            field.name, "binary" if isinstance(field.dataType, BinaryType) else ""
        ).lower()
        value = column(field.name)
        match (
            "drop"
            if source_type == ALIAS_TYPE
            else TYPE_ACTIONS.get(source_type, "keep")
        ):
            case "hex":
                columns.append(F.hex(value).alias(field.name + hex_suffix))
            case "string":
                columns.append(value.cast("string"))
            case "bytes":
                columns.append(value.cast("binary"))
            case "keep":
                columns.append(value)
    return rows.select(*columns)


def stage_source(rows: DataFrame, columns: ColumnNames = None) -> DataFrame:
    """Select the given columns (all by default) in order and lowercase their names."""
    names = rows.columns if columns is None else resolve(rows, columns)
    return rows.select(*(column(name).alias(name.lower()) for name in names))


def staging_model_name(
    source: str,
    table: str,
    split: str | None = None,
    remove: str | None = None,
    suffix: str = "",
) -> str:
    """Return ``stg_<source>__<name><suffix>`` in lowercase.

    The name is ``table``, optionally reduced to its second ``split``-delimited segment or with ``remove`` removed.
    """
    if split and remove:
        raise ValueError("give split or remove, not both")
    if split and split in table:
        table = table.split(split)[1]
    return (
        f"stg_{source}{NAME_SEPARATOR}{table.replace(remove or '', '')}{suffix}".lower()
    )


def union_model_name(base: str, entity: str) -> str:
    """Return ``int_<base>__<entity>_all``, the name of the table that unions an entity across source variants.

    Table names are case-insensitive, so an entity with uppercase letters gets a checksum suffix to avoid collisions.
    """
    checksum_suffix = (
        "" if entity == entity.lower() else f"_{zlib.crc32(entity.encode()):08x}"
    )
    return f"int_{base}{NAME_SEPARATOR}{entity}_all{checksum_suffix}".lower()
