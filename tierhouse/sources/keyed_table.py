"""Hash bucketing by key for stored tables, so that a batch rewrites only the affected buckets."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, expr, lit

from tierhouse.functions.names import quote_all
from tierhouse.sources.table import StagedWrite, Table

DEFAULT_NUM_BUCKETS = 8


class KeyBuckets:
    """Assigns rows to buckets by key hash. Use more buckets when a table is large relative to its batches."""

    def __init__(self, keys: list[str], count: int = DEFAULT_NUM_BUCKETS):
        self._prefix = f"by {' '.join(keys).lower()} in {count}."
        # Casting to string keeps buckets stable under type widening; lowercasing handles case-insensitive collations.
        keys_sql = ", ".join(f"binary(lower(string({key})))" for key in quote_all(keys))
        self._section = concat(
            lit(self._prefix), expr(f"pmod(xxhash64({keys_sql}), {count})")
        )

    def touched_by(self, rows: DataFrame) -> set[str]:
        """Return the sections that the keys in ``rows`` hash to."""
        return {name for (name,) in rows.select(self._section).distinct().collect()}

    def spared(self, table: Table, affected: set[str]) -> list[str]:
        """Return the sections that cannot contain an affected key. Sections with another layout never qualify."""
        return [
            name
            for name in table.version.sections
            if name.startswith(self._prefix) and name not in affected
        ]

    def write(
        self,
        table: Table,
        rows: DataFrame,
        unstored: Sequence[str] = (),
        finish: Callable[[DataFrame], DataFrame] | None = None,
        **options: Any,
    ) -> StagedWrite:
        """Like :meth:`Table.write`, with each row's bucket as its section.

        ``finish`` computes derived values after the rebalance by bucket, which keeps them out of the shuffle.
        """
        bucketed_df = rows.withColumn("elt_bucket", self._section).hint(
            "rebalance", "elt_bucket"
        )
        bucketed_df = finish(bucketed_df) if finish else bucketed_df
        return table.write(
            bucketed_df,
            col("elt_bucket"),
            unstored=[*unstored, "elt_bucket"],
            **options,
        )
