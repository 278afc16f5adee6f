"""SCD Type 2 history table whose closed rows are written once and never rewritten."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Mapping
from dataclasses import replace
from datetime import date, datetime
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tierhouse.functions.names import quote
from tierhouse.operators.versions import SCD, ScdColumns
from tierhouse.sources.table import StagedWrite, Table

CURRENT, CLOSED = "current", "closed"


class HistoryTable:
    """Stores current and closed rows in separate sections so load cost does not grow with history size."""

    def __init__(self, table: Table, scd: ScdColumns = SCD):
        self.table = table
        self._is_closed = f"NOT {quote(scd.current)} <=> 1"
        self._latest = f"CAST(CAST(max({quote(scd.valid_from)}) AS DATE) AS STRING)"

    @cached_property
    def totals(self) -> Mapping[str, Any]:
        """The watermark and the counts of all rows, closed rows and rows in the closed section.

        Each load saves these in the version metadata. The table is scanned only if another type of writer
        has committed since.
        """
        if not self.table.exists:
            return {
                "watermark": None,
                "row_count": 0,
                "closed_rows": 0,
                "filed_rows": 0,
            }
        if "filed_rows" in self.table.version.notes:
            return self.table.version.notes
        agg_exprs = [
            f"{self._latest} AS watermark",
            "count(*) AS row_count",
            f"count_if({self._is_closed}) AS closed_rows",
        ]
        (stats,) = self.table.read().selectExpr(*agg_exprs).collect()
        return {**stats.asDict(), "filed_rows": self.table.read([CLOSED]).count()}

    @property
    def load_time(self) -> datetime | None:
        """The start of the latest load date in the table."""
        return (
            datetime.fromisoformat(self.totals["watermark"])
            if self.totals["watermark"]
            else None
        )

    @property
    def watermark(self) -> date | None:
        return self.load_time.date() if self.load_time else None

    def open_rows(self) -> DataFrame | None:
        """Return all rows outside the closed section, or ``None`` before the first load."""
        return (
            self.table.read(self.table.sections_except([CLOSED]))
            if self.table.exists
            else None
        )

    def rewind(self, version_number: int) -> None:
        """Base the next load on an earlier version. Readers see no change until that load is committed."""
        base_version = self.table.version_at(version_number)
        self.table.version = replace(
            self.table.version, sections=base_version.sections, notes=base_version.notes
        )
        vars(self).pop("totals", None)

    def write(
        self,
        rows: DataFrame,
        rejected: DataFrame | None = None,
        measures: Mapping[str, Column] | None = None,
        unstored: Collection[str] = (),
    ) -> StagedWrite:
        """Stage the updated open rows in the current and closed sections without committing them."""
        section = expr(f"IF({self._is_closed}, '{CLOSED}', '{CURRENT}')")
        return self.table.write(
            rows,
            section,
            rejected=rejected,
            measures=self._measures() | dict(measures or {}),
            unstored=unstored,
        )

    def write_current(self, rows: DataFrame) -> StagedWrite:
        """Like :meth:`write`, but for rows that are all current and need no partitioning by section."""
        return self.table.write(rows, CURRENT, measures=self._measures())

    def _measures(self) -> dict[str, Column]:
        return {
            "closed_rows": expr(f"count_if({self._is_closed})"),
            "watermark": expr(self._latest),
        }

    def publish(
        self, *staged_writes: StagedWrite, append: bool = False, **notes: Any
    ) -> int:
        """Commit staged writes that share a schema and return the number of newly closed rows.

        The staged rows replace the open rows, or are added to them if ``append`` is set.
        """
        old_totals = self.totals
        closed_count = sum(staged.measures["closed_rows"] for staged in staged_writes)
        watermarks = [
            old_totals["watermark"],
            *(staged.measures["watermark"] for staged in staged_writes),
        ]
        new_totals = {
            **old_totals,
            **notes,
            "watermark": max(filter(None, watermarks), default=None),
            "row_count": old_totals["row_count" if append else "filed_rows"]
            + sum(staged.row_count for staged in staged_writes),
            "closed_rows": old_totals["closed_rows" if append else "filed_rows"]
            + closed_count,
            "filed_rows": old_totals["filed_rows"] + closed_count,
        }
        sections = defaultdict(list)
        for staged in staged_writes:
            for name, folders in staged.sections.items():
                sections[name] += folders
        retained_sections = self.table.version.sections if append else [CLOSED]
        self.table.publish(
            replace(staged_writes[0], sections=sections), retained_sections, new_totals
        )
        self.totals = new_totals
        return new_totals["closed_rows"] - old_totals["closed_rows"]
