"""SCD Type 2 metadata columns: row hash, validity dates, current flag and surrogate key."""

from __future__ import annotations

from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, lit, when

from tierhouse.functions.dates import parse_load_date
from tierhouse.functions.hashing import row_hash, surrogate_key
from tierhouse.functions.names import (
    ColumnNames,
    column,
    parse_names,
    columns_except,
    resolve,
    resolve_keys,
)

# The valid-to date of a version that is still current.
OPEN_END_DATE = "9999-12-31"


@dataclass(frozen=True)
class ScdColumns:
    """Names of the SCD metadata columns."""

    hash: str = "elt_scd_hash"
    valid_from: str = "elt_valid_from"
    valid_to: str = "elt_valid_to"
    current: str = "current_record_flag"
    surrogate_key: str = "surrogate_key"

    @property
    def names(self) -> tuple[str, ...]:
        return astuple(self)


SCD = ScdColumns()


def open_end_date() -> Column:
    return expr(f"DATE '{OPEN_END_DATE}'")


def business_hash(
    rows: DataFrame,
    exclude: ColumnNames,
    null_token: str | None = None,
    scd: ScdColumns = SCD,
) -> Column:
    """Hash the business columns: all except ``exclude`` (keys, load date) and the SCD metadata columns."""
    return row_hash(
        rows, columns_except(rows, [*parse_names(exclude), *scd.names]), null_token
    )


def add_row_hash(
    rows: DataFrame,
    exclude: ColumnNames,
    null_token: str | None = None,
    scd: ScdColumns = SCD,
) -> DataFrame:
    """Add the hash column, computed with :func:`business_hash`."""
    return rows.withColumn(scd.hash, business_hash(rows, exclude, null_token, scd))


def with_hash(rows: DataFrame, value: Column, scd: ScdColumns = SCD) -> DataFrame:
    """Replace the values of the hash column, preserving its position and the case of its name."""
    return rows.withColumn(resolve(rows, [scd.hash])[0], value)


def shed_hash(
    rows: DataFrame, digest: Column | None, scd: ScdColumns = SCD
) -> DataFrame:
    """Null out hashes that :func:`restore_hash` can recompute from ``digest``; wrap any other hash in an array.

    Hashes do not compress, so they often take more shuffle space than the rest of the row.
    """
    stored_hash = column(scd.hash)
    return (
        rows
        if digest is None
        else with_hash(
            rows, when(~stored_hash.eqNullSafe(digest), array(stored_hash)), scd
        )
    )


def restore_hash(
    rows: DataFrame, digest: Column | None, scd: ScdColumns = SCD
) -> DataFrame:
    """Undo :func:`shed_hash`. The columns that ``digest`` reads must still have their original types."""
    wrapped_hash = column(scd.hash)
    return (
        rows
        if digest is None
        else with_hash(
            rows, when(wrapped_hash.isNull(), digest).otherwise(wrapped_hash[0]), scd
        )
    )


def add_scd_columns(
    rows: DataFrame, date_column: str, scd: ScdColumns = SCD
) -> DataFrame:
    """Mark each row as a current version, valid from its load date."""
    return rows.withColumns(
        {
            scd.valid_from: parse_load_date(rows, date_column),
            scd.valid_to: open_end_date(),
            scd.current: lit(1),
        }
    )


def to_scd_versions(
    rows: DataFrame, keys: ColumnNames, date_column: str, scd: ScdColumns = SCD
) -> DataFrame:
    """Prepare raw rows for the history operators by adding the row hash, validity dates and current flag."""
    return add_scd_columns(
        add_row_hash(rows, [*parse_names(keys), date_column], scd=scd), date_column, scd
    )


def add_surrogate_key(
    rows: DataFrame, keys: ColumnNames, scd: ScdColumns = SCD
) -> DataFrame:
    """Add or replace the surrogate key, which identifies one version of a business key."""
    return rows.withColumn(
        scd.surrogate_key, surrogate_key(rows, resolve_keys(rows, keys), scd.valid_from)
    )


def get_current_rows(history_df: DataFrame, scd: ScdColumns = SCD) -> DataFrame:
    """Return the versions whose current flag is 1."""
    return history_df.filter(column(scd.current) == 1)


def closed_rows(history_df: DataFrame, scd: ScdColumns = SCD) -> DataFrame:
    """Return the versions whose current flag is 0. A flag other than 0 or 1 is neither current nor closed."""
    return history_df.filter(column(scd.current) == 0)


def get_non_current_rows(history_df: DataFrame, scd: ScdColumns = SCD) -> DataFrame:
    """Return the versions whose current flag is not 1, including nulls. Loads pass these through unchanged."""
    return history_df.filter(~column(scd.current).eqNullSafe(1))
