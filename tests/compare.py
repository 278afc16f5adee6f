"""Order-insensitive comparison of DataFrames with Python rows and DuckDB query results."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so that floating-point error cannot reorder rows."""
    exact_values = [
        (value is not None, value)
        for value in (None if isinstance(v, float) else v for v in row)
    ]
    return exact_values, [value for value in row if isinstance(value, float)]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that the rows match in any order, including duplicates. Only floats are compared with a tolerance."""
    actual_counts, expected_counts = (
        Counter(collect_rows(data) if isinstance(data, DataFrame) else data)
        for data in (actual, expected)
    )
    extra, missing = (
        sorted(diff.elements(), key=_sort_key)
        for diff in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    assert len(extra) == len(
        missing
    ), f"{len(extra)} unexpected, {extra[:3]}; {len(missing)} missing, {missing[:3]}"
    for left, right in zip(extra, missing):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"got {left}, expected {right}"


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the Parquet files in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    columns, expected = run_sql(sql, data_dir)
    assert df.columns == columns
    assert_rows_equal(df, expected)
