"""Table-backed streaming deduplication with no time limit.

Spark's stateful operators either drop late rows behind a watermark or keep their state indefinitely,
and they cannot split a hot key across tasks. An inbox is an ordinary table instead. It is partitioned
by time, so that a micro-batch reads only the affected sections, and is processed with batch queries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tierhouse.operators.joins import lookup_join
from tierhouse.session import collect_metadata
from tierhouse.sources.warehouse import Warehouse

INBOX_SUFFIX = "__inbox"
ARRIVAL_VERSION_COLUMN = "elt_arrival"


class Inbox:
    """Tracks the distinct rows received for a target table. Each instance is scoped to one micro-batch.

    Each row is tagged with the inbox version that added it. The target commits the last processed inbox
    version atomically with its own rows, so a failure at any point causes no data loss or duplicates.
    """

    def __init__(self, warehouse: Warehouse, target: str):
        self.target = warehouse.table(target)
        self._seen = warehouse.table(target + INBOX_SUFFIX)
        self.sections: list[str] = []

    def receive(self, batch_df: DataFrame, section: Column) -> DataFrame | None:
        """Store a batch's new rows and return all rows in its sections, or ``None`` if the target is up to date.

        An added ``is_new`` column flags rows that have not yet been applied to the target.
        """
        inbox_table = self._seen
        new_df = batch_df.distinct()
        self.sections = [
            name
            for (name,) in collect_metadata(
                batch_df.select(section).distinct(), "sections"
            )
        ]
        if None in self.sections:
            raise ValueError(
                f"rows for {self.target.name} arrived without a time to file them by"
            )
        if inbox_table.folders(self.sections):
            new_df = lookup_join(
                new_df,
                inbox_table.read(self.sections),
                batch_df.columns,
                "left_anti",
                nulls_match=True,
            )
        staged = inbox_table.write(
            new_df.withColumn(
                ARRIVAL_VERSION_COLUMN, lit(inbox_table.version.number + 1)
            ),
            section,
        )
        if staged.row_count or not inbox_table.exists:
            inbox_table.publish(staged, keep=inbox_table.version.sections)
        processed_version = self.target.version.notes.get("complete_to", 0)
        if processed_version == inbox_table.version.number:
            return None
        return (
            inbox_table.read(self.sections)
            .withColumn("is_new", col(ARRIVAL_VERSION_COLUMN) > processed_version)
            .drop(ARRIVAL_VERSION_COLUMN)
        )

    def deliver(self, df: DataFrame, append: bool) -> int:
        """Append to or overwrite the target, mark all received rows as processed and return the written row count."""
        staged = self.target.write(df)
        retained_sections = self.target.version.sections if append else ()
        self.target.publish(
            staged, retained_sections, notes={"complete_to": self._seen.version.number}
        )
        return staged.row_count
