"""Row hashes for change detection, and deterministic surrogate keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    conv,
    length,
    lit,
    lower,
    sha2,
    substr,
    substring,
    translate,
    unhex,
    when,
)
from pyspark.sql.types import ArrayType, MapType, StructType

from tierhouse.functions.dates import is_timestamp
from tierhouse.functions.names import column, quote

# Separators between the values of a row hash and between the parts of a surrogate key.
VALUE_SEPARATOR = "||"
KEY_SEPARATOR = "|"

HASH_BYTES = 32


def comparable_exprs(df: DataFrame, col_names: Sequence[str]) -> list[str]:
    """Return a SQL expression for each column, serializing nested types to JSON."""
    nested_cols = {
        f.name.lower()
        for f in df.schema
        if isinstance(f.dataType, (ArrayType, MapType, StructType))
    }
    return [
        f"to_json({quote(name)})" if name.lower() in nested_cols else quote(name)
        for name in col_names
    ]


def _concat_columns(
    df: DataFrame, col_names: Sequence[str], separator: str, null_token: str | None
) -> Column:
    str_exprs = [f"CAST({expr} AS STRING)" for expr in comparable_exprs(df, col_names)]
    if null_token is None:
        return F.expr(f"concat_ws({', '.join([repr(separator), *str_exprs])})")
    return concat_ws(
        separator, *(coalesce(F.expr(expr), lit(null_token)) for expr in str_exprs)
    )


def serialize_row(
    df: DataFrame, col_names: Sequence[str], null_token: str | None = None
) -> Column:
    """Concatenate the column values into a delimited string.

    Nulls are skipped, so adding an all-null column does not change the result, but a value moving to an
    adjacent null column is not detected. If ``null_token`` is set, it is substituted for nulls instead.
    """
    return _concat_columns(df, col_names, VALUE_SEPARATOR, null_token)


def row_hash(
    df: DataFrame, col_names: Sequence[str], null_token: str | None = None
) -> Column:
    """Return the lowercase hex SHA-256 digest of :func:`serialize_row`."""
    return sha2(serialize_row(df, col_names, null_token), 256)


def pack_hash(text: Column) -> Column:
    """Pack a lowercase hex SHA-256 into 32 bytes. Other strings are padded past 32 bytes to avoid collisions."""
    padded = concat(lit(" " * (HASH_BYTES + 1)), text).cast("binary")
    return when(text.rlike(r"\A[0-9a-f]{64}\z"), unhex(text)).otherwise(padded)


def unpack_hash(packed: Column) -> Column:
    """Restore the original string from the output of :func:`pack_hash`."""
    unpadded = substr(packed.cast("string"), lit(HASH_BYTES + 2))
    return when(length(packed) == HASH_BYTES, lower(F.hex(packed))).otherwise(unpadded)


def fingerprint(df: DataFrame, col_names: Sequence[str]) -> Column:
    """Compute a fast 64-bit hash of the column values and their null flags."""
    hash_inputs = [
        f"{expr}, {expr} IS NULL" for expr in comparable_exprs(df, col_names)
    ]
    return F.expr(f"xxhash64({', '.join(hash_inputs) or 0})")


def surrogate_key(df: DataFrame, keys: Sequence[str], valid_from: str) -> Column:
    """Derive a non-negative 64-bit key from a string like ``17|2025-06-02``, or null if ``valid_from`` is null.

    The key is the absolute value of the first eight SHA-256 bytes read as a signed big-endian integer,
    so any task can compute it without a shared counter. Null key values are treated as empty strings.
    """
    valid_from_str = column(valid_from).cast("string")
    if is_timestamp(df, valid_from):
        valid_from_str = translate(valid_from_str, " ", "T")
    hash_input = concat(
        _concat_columns(df, keys, KEY_SEPARATOR, ""), lit(KEY_SEPARATOR), valid_from_str
    )
    return F.abs(conv(substring(sha2(hash_input, 256), 1, 16), 16, -10).cast("long"))
