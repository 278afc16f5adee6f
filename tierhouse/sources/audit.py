"""The audit log: one row for every load, whether it succeeds or fails."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime, timedelta
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from tierhouse.session import collect_metadata, create_local_df
from tierhouse.sources.storage import Storage
from tierhouse.sources.table import Table

SUCCESS = "Success"
FAILURE = "Failure"
CANCELLED = "Cancelled"
MAX_MESSAGE_LENGTH = 4000
# A daily partition is considered closed this long after the day ends, to allow for slow writers and clock skew.
DAY_GRACE_PERIOD = timedelta(days=1)

LOG_ARROW_SCHEMA = pa.schema(
    {
        "run_id": pa.string(),
        "workspace_id": pa.int64(),
        "batch": pa.string(),
        "process_name": pa.string(),
        "source_object": pa.string(),
        "target_object": pa.string(),
        "start_time": pa.timestamp("us"),
        "end_time": pa.timestamp("us"),
        "close_count": pa.int64(),
        "insert_count": pa.int64(),
        "reject_count": pa.int64(),
        "skip_count": pa.int64(),
        "records_processed": pa.int64(),
        "first_run": pa.bool_(),
        "status": pa.string(),
        "load_time": pa.timestamp("us"),
        "error_class": pa.string(),
        "error_message": pa.string(),
    }
)
LOG_SCHEMA = from_arrow_schema(LOG_ARROW_SCHEMA, prefer_timestamp_ntz=True)


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


@dataclass
class LoadRun:
    """The result of one load, written to the audit log and returned by loaders.

    ``load_time`` is the target's watermark after the load. ``records_processed`` is the row count of a silver
    table after a load that ingested rows, or the number of runs archived by log compaction. ``reject_count`` counts
    newly quarantined rows, and ``skip_count`` counts stale input rows skipped by a stream or backfill.
    """

    process_name: str
    source_object: str | None
    target_object: str | None
    workspace_id: int = 0
    batch: str | None = None
    run_id: str = field(default_factory=lambda: str(uuid.uuid4()))
    start_time: datetime = field(default_factory=utc_now)
    end_time: datetime | None = None
    close_count: int = 0
    insert_count: int = 0
    reject_count: int = 0
    skip_count: int = 0
    records_processed: int = 0
    first_run: bool = False
    status: str = SUCCESS
    load_time: datetime | None = None
    error_class: str | None = None
    error_message: str | None = None

    @property
    def succeeded(self) -> bool:
        return self.status == SUCCESS

    def cancel(self, reason: str) -> None:
        """Mark the load as cancelled, meaning it was skipped and its target is unchanged."""
        self.status, self.error_message = CANCELLED, reason[:MAX_MESSAGE_LENGTH]


class LoadFailed(RuntimeError):
    """Raised when a load fails and is logged. ``run`` is its audit record and ``__cause__`` is the original error."""

    def __init__(self, run: LoadRun):
        super().__init__(
            f"{run.process_name} into {run.target_object} failed: {run.error_message}"
        )
        self.run = run


@dataclass(frozen=True)
class AuditLog:
    """An audit log that writes one small Parquet file per run, so any number of loads can log concurrently.

    Files are partitioned by write date. Closed partitions can be archived with :meth:`compact`.
    """

    spark: SparkSession
    storage: Storage
    folder: str
    workspace_id: int = 0
    batch: str | None = None

    @contextmanager
    def record(
        self, process: str, source: str | None, target: str | None
    ) -> Iterator[LoadRun]:
        """Log the enclosed load. Errors are logged, then re-raised as :class:`LoadFailed`."""
        run = LoadRun(process, source, target, self.workspace_id, self.batch)
        try:
            yield run
        except BaseException as error:
            run.status, run.error_class = FAILURE, type(error).__name__
            run.error_message = (str(error) or run.error_class)[:MAX_MESSAGE_LENGTH]
            if isinstance(error, Exception):
                raise LoadFailed(run) from error
            raise
        finally:
            run.end_time = utc_now()
            self.append(run)

    def append(self, run: LoadRun) -> None:
        """Append one row without running a Spark job, so a failure is logged even if all executors are lost."""
        buffer = pa.BufferOutputStream()
        pq.write_table(pa.Table.from_pylist([asdict(run)], LOG_ARROW_SCHEMA), buffer)
        day_folder = f"{self.folder}/{utc_now().date()}"
        folder = f"{day_folder}/{self._batch_name()}" if self.batch else day_folder
        self.storage.create(f"{folder}/_{run.run_id}", buffer.getvalue().to_pybytes())
        self.storage.rename(f"{folder}/_{run.run_id}", f"{folder}/{run.run_id}.parquet")

    def _batch_name(self) -> str:
        return f"batch-{quote(self.batch, safe='')}"

    def _archive(self) -> Table:
        return Table(
            self.spark, self.storage, "audit archive", f"{self.folder}/_archive"
        )

    def _loose(self, archive: Table) -> list[str]:
        """Return the names of the folders not yet compacted into the archive."""
        last_archived_day = archive.version.notes.get("last_day", "")
        return [
            name
            for name in self.storage.names(self.folder)
            if name[0] not in "._" and name > last_archived_day
        ]

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return create_local_df(self.spark, [], LOG_SCHEMA)
        return self.spark.read.schema(LOG_SCHEMA).parquet(
            *folders, recursiveFileLookup=True
        )

    def read(self) -> DataFrame:
        """Return all runs logged for the warehouse."""
        archive = self._archive()
        recent_df = self._read(
            [f"{self.folder}/{name}" for name in self._loose(archive)]
        )
        return archive.read().unionByName(recent_df) if archive.exists else recent_df

    def compact(self) -> int:
        """Atomically compact closed daily partitions into a few files and return the number of runs archived.

        Afterwards, :meth:`read` no longer lists or opens their per-run files. Loads can keep logging during compaction.
        """
        archive = self._archive()
        first_open_day = str((utc_now() - DAY_GRACE_PERIOD).date())
        closed_days = [name for name in self._loose(archive) if name < first_open_day]
        if not closed_days:
            return 0
        staged_write = archive.write(
            self._read([f"{self.folder}/{day}" for day in closed_days]).hint(
                "rebalance"
            )
        )
        archive.publish(
            staged_write, archive.version.sections, {"last_day": closed_days[-1]}
        )
        return staged_write.row_count

    def batch_runs(self) -> list[LoadRun]:
        """Return the runs logged so far for this batch, oldest first, without reading any other runs."""
        if not self.batch:
            return []
        # Legacy logs store batch folders alongside the daily partitions instead of inside them.
        folders = self.storage.matching(self.folder, f"{{*/,}}{self._batch_name()}")
        rows = collect_metadata(self._read(folders), "runs in one batch")
        return sorted(
            (LoadRun(**row.asDict()) for row in rows), key=lambda run: run.start_time
        )
