"""Column expressions shared by the corpus operators. All use only built-in Spark functions."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    call_function,
    coalesce,
    col,
    greatest,
    lit,
    log2,
    make_valid_utf8,
    sequence,
    sha2,
    size,
    split,
    substring,
    transform,
    unhex,
    when,
)

WHITESPACE_CHARS = r"\x20\x09-\x0D"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def valid_utf8_text() -> Column:
    """Return :func:`text_or_empty` as valid UTF-8. Spark tolerates malformed UTF-8, but Python does not."""
    return make_valid_utf8(text_or_empty())


def text_digest() -> Column:
    """Return the first 16 bytes of the SHA-256 digest of the ``text`` column."""
    return unhex(substring(sha2(text_or_empty(), 256), 1, 32))


def has_word(text: Column) -> Column:
    """Check whether the text contains any character other than ASCII whitespace."""
    return text.rlike(f"[^{WHITESPACE_CHARS}]")


def split_words(text: Column) -> Column:
    """Split the text on ASCII whitespace, dropping empty tokens."""
    return array_remove(split(text, f"[{WHITESPACE_CHARS}]+"), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body``.

    With a plain column, the optimizer may inline the expression into a lambda, where it would be
    re-evaluated for every array element.
    """
    return transform(array(value), body)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array in O(log n) passes. ``combine`` must be associative."""

    def apply_pass(acc: Column, exponent: Column) -> Column:
        stride = call_function("shiftleft", lit(1), exponent)
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(initial: Column) -> Column:
        max_exponent = log2(greatest(size(initial), lit(1))).cast("int")
        return aggregate(sequence(lit(0), max_exponent), initial, apply_pass)

    return let(values, scan)


def temp_column_name() -> str:
    """Generate a unique temporary column name to avoid collisions with input columns."""
    return f"spare_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Append the fields of a struct as top-level columns, replacing existing columns with the same names."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, struct_col)
    return (
        df.drop(*df.schema[temp_col].dataType.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )
