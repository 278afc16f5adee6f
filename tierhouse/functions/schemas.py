"""Comparing and reconciling table schemas."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import zip_longest

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import (
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    IntegralType,
    LongType,
    NullType,
    NumericType,
    ShortType,
    StringType,
    StructField,
    StructType,
)

from tierhouse.functions.names import column, quote

# Decimal precision required by each integer type.
INTEGER_DIGITS = {ByteType(): 3, ShortType(): 5, IntegerType(): 10, LongType(): 19}
MAX_DECIMAL_DIGITS = 38
EXACT_DOUBLE_DIGITS = 15


class SchemaMismatch(ValueError):
    """Raised when incoming columns do not match the target table's fixed schema."""


def _same_type(left: DataType, right: DataType) -> bool:
    return left.simpleString() == right.simpleString()


def _get_digit_counts(dtype: DataType) -> tuple[int, int]:
    """Return the integer and fractional digit counts of an integral or decimal type."""
    if isinstance(dtype, DecimalType):
        return dtype.precision - dtype.scale, dtype.scale
    return INTEGER_DIGITS[dtype], 0


def common_type(left: DataType, right: DataType) -> DataType:
    """Return a type that can represent both inputs, widening numeric types or falling back to string."""
    if _same_type(left, right) or isinstance(right, NullType):
        return left
    if isinstance(left, NullType):
        return right
    dtypes = (left, right)
    if not all(isinstance(dtype, NumericType) for dtype in dtypes):
        return StringType()
    if all(isinstance(dtype, IntegralType) for dtype in dtypes):
        return max(dtypes, key=INTEGER_DIGITS.get)
    digit_counts = [
        _get_digit_counts(dtype)
        for dtype in dtypes
        if not isinstance(dtype, (FloatType, DoubleType))
    ]
    if len(digit_counts) < 2:
        return (
            DoubleType()
            if all(sum(digits) <= EXACT_DOUBLE_DIGITS for digits in digit_counts)
            else StringType()
        )
    int_digits, scale = map(max, zip(*digit_counts))
    return (
        DecimalType(int_digits + scale, scale)
        if int_digits + scale <= MAX_DECIMAL_DIGITS
        else StringType()
    )


def merge_schemas(schemas: Iterable[StructType]) -> StructType:
    """Merge schemas by case-insensitive column name, keeping columns in order of first appearance."""
    fields: dict[str, StructField] = {}
    for schema in schemas:
        for field in schema:
            existing = fields.get(field.name.lower(), field)
            fields[field.name.lower()] = StructField(
                existing.name, common_type(existing.dataType, field.dataType)
            )
    return StructType(list(fields.values()))


def is_additive_change(old_schema: StructType, new_schema: StructType) -> bool:
    """Return whether files written with ``old_schema`` can be read with ``new_schema`` without a rewrite."""
    new_types = {field.name.lower(): field.dataType for field in new_schema}
    return all(
        _same_type(field.dataType, new_types.get(field.name.lower(), NullType()))
        for field in old_schema
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, reorder and cast columns to match ``schema``, filling missing columns with nulls."""
    if _same_type(df.schema, schema):
        return df
    source_fields = {field.name.lower(): field for field in df.schema}
    columns = []
    for field in schema:
        match = source_fields.get(field.name.lower())
        if (
            match
            and match.name == field.name
            and _same_type(match.dataType, field.dataType)
        ):
            columns.append(quote(field.name))
        else:
            columns.append(
                (column(match.name) if match else lit(None))
                .cast(field.dataType)
                .alias(field.name)
            )
    return df.select(*columns)


def require_same_positions(
    target_cols: Sequence[str], incoming_cols: Sequence[str]
) -> None:
    """Raise ``SchemaMismatch`` unless the column names match the target's at every position."""
    differences = [
        f"position {position}: target has {expected!r}, incoming has {actual!r}"
        for position, (expected, actual) in enumerate(
            zip_longest(target_cols, incoming_cols), start=1
        )
        if expected != actual
    ]
    if differences:
        raise SchemaMismatch("columns differ at " + "; ".join(differences))


def require_same_names(
    target_cols: Sequence[str], incoming_cols: Sequence[str]
) -> None:
    """Raise ``SchemaMismatch`` unless the column names match the target's, ignoring order and case."""
    expected, actual = (
        {name.lower() for name in names} for names in (target_cols, incoming_cols)
    )
    if expected != actual:
        raise SchemaMismatch(
            f"columns differ: missing {sorted(expected - actual)}, extra {sorted(actual - expected)}"
        )
