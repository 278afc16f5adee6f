"""Parsing, quoting and case-insensitive resolution of user-supplied column names."""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

ColumnNames = str | Iterable[str] | None
FIELD_SUFFIX = "_field"


def quote(name: str) -> str:
    """Quote an identifier with backticks so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def quote_all(names: Iterable[str]) -> list[str]:
    return [quote(name) for name in names]


def column(name: str) -> Column:
    return col(quote(name))


def parse_names(names: ColumnNames) -> list[str]:
    """Parse ``"a, b"`` or ``["a", "b"]`` into a list of names."""
    if isinstance(names, str):
        return [name.strip() for name in names.split(",") if name.strip()]
    return list(names or [])


def resolve(df: DataFrame, names: ColumnNames) -> list[str]:
    """Resolve names case-insensitively to the columns of ``df``, raising ``ValueError`` if any are missing."""
    name_lookup = {name.lower(): name for name in df.columns}
    requested = parse_names(names)
    missing = [name for name in requested if name.lower() not in name_lookup]
    if missing:
        raise ValueError(
            f"no such column: {', '.join(missing)} (found {', '.join(df.columns)})"
        )
    return [name_lookup[name.lower()] for name in requested]


def resolve_keys(df: DataFrame, keys: ColumnNames) -> list[str]:
    """Resolve the natural key columns, requiring at least one."""
    key_cols = resolve(df, keys)
    if not key_cols:
        raise ValueError("the natural key list is empty")
    return key_cols


def columns_except(df: DataFrame, excluded: Iterable[str]) -> list[str]:
    """Return the column names in schema order, omitting those in ``excluded`` (case-insensitive)."""
    excluded_lower = {name.lower() for name in excluded}
    return [name for name in df.columns if name.lower() not in excluded_lower]


def has_column(df: DataFrame, name: str) -> bool:
    return name.lower() in (col_name.lower() for col_name in df.columns)


def any_null(names: Iterable[str]) -> Column:
    """Return a predicate that is true when any of the columns is null."""
    return expr(" OR ".join(f"{quote(name)} IS NULL" for name in names) or "false")


def escape_reserved_name(name: str, reserved: Collection[str]) -> str:
    """Add a suffix if needed to avoid lowercase ``reserved`` names. Reversed by :func:`unescape_reserved_name`."""
    base_name = re.sub(rf"(?:{FIELD_SUFFIX})*\Z", "", name.lower(), count=1)
    return name + FIELD_SUFFIX if base_name in reserved else name


def unescape_reserved_name(name: str, reserved: Collection[str]) -> str:
    """Restore a column name escaped by :func:`escape_reserved_name`."""
    return (
        name.removesuffix(FIELD_SUFFIX)
        if escape_reserved_name(name, reserved) != name
        else name
    )
