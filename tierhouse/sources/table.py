"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet directory deletes it first, so a load that reads its own target, or that fails
midway, would destroy the table. Instead, each write is staged in a new directory and then committed
with a small manifest file listing the directories that make up the table. Existing files are immutable.

A write may assign its rows to a *section*, a logical partition such as ``closed`` or a month. The next
version can retain whole sections unchanged, so a load rewrites only the part of the table that it changes.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, sha2, to_json
from pyspark.sql.types import StructType

from tierhouse.functions.names import quote_all
from tierhouse.functions.schemas import (
    conform_to_schema,
    merge_schemas,
    is_additive_change,
)
from tierhouse.session import run_concurrently
from tierhouse.sources.storage import COMPRESSION, Storage

UNSORTED, PARTITIONED = "all", "partitioned"
SECTION_COLUMN = "elt_section"
VERSIONS_DIR = "_versions"
QUARANTINE_SUFFIX = "__quarantine"
REJECT_COPIES = "reject_copies"
REJECT_DIGEST = "reject_digest"

# JSON timestamps default to millisecond precision, which would serialize distinct values identically.
JSON_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


class MissingTable(LookupError):
    """Raised when no table or view exists with the given name."""


@dataclass(frozen=True)
class TableVersion:
    """Snapshot of a table's schema and sections. Version 0 means the table does not exist yet.

    ``notes`` holds loader metadata specific to this version's rows, such as a watermark.
    """

    number: int = 0
    schema: StructType = field(default_factory=StructType)
    sections: Mapping[str, list[str]] = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)


@dataclass(frozen=True)
class StagedWrite:
    """Rows that have been written but are not yet committed or visible to readers."""

    schema: StructType
    sections: Mapping[str, list[str]]
    row_count: int
    reject_count: int
    measures: Mapping[str, Any]


class Table:
    """Handle to a stored table, pinned to the version that it opened or last committed.

    Uses optimistic concurrency: if another writer commits first, :meth:`publish` fails rather than losing their rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        storage: Storage,
        name: str,
        path: str,
        on_publish: Callable[[Table], None] | None = None,
    ):
        self.spark = spark
        self.storage = storage
        self.name = name
        self.path = path
        self._published = on_publish
        self.version = self.version_at(
            int(
                (storage.last_name(f"{path}/{VERSIONS_DIR}") or "0").removesuffix(
                    ".json"
                )
            )
        )

    def version_at(self, version_number: int) -> TableVersion:
        if not version_number:
            return TableVersion()
        manifest = json.loads(
            self.storage.read(f"{self.path}/{VERSIONS_DIR}/{version_number:010d}.json")
        )
        return TableVersion(
            **{**manifest, "schema": StructType.fromJson(manifest["schema"])}
        )

    @property
    def exists(self) -> bool:
        return self.version.number > 0

    def sections_except(self, excluded: Collection[str]) -> list[str]:
        return [name for name in self.version.sections if name not in excluded]

    def folders(
        self, sections: Collection[str] | None = None, since: int = 0
    ) -> list[str]:
        selected_sections = self.version.sections if sections is None else sections
        relative_paths = [
            folder
            for name in selected_sections
            for folder in self.version.sections.get(name, [])
        ]
        return [
            f"{self.path}/{folder}"
            for folder in relative_paths
            if int(folder.partition("-")[0]) > since
        ]

    def read(
        self, sections: Collection[str] | None = None, since: int = 0
    ) -> DataFrame:
        """Read the table, optionally limited to the given sections or to files written after version ``since``."""
        if not self.exists:
            raise MissingTable(f"table {self.name} does not exist")
        return self._read(self.folders(sections, since), self.version.schema)

    def read_draft(self, staged: StagedWrite) -> DataFrame:
        return self._read(
            [
                f"{self.path}/{folder}"
                for folders in staged.sections.values()
                for folder in folders
            ],
            staged.schema,
        )

    def _read(self, folders: list[str], schema: StructType) -> DataFrame:
        if not folders:
            return conform_to_schema(self.spark.range(0).select(), schema)
        return conform_to_schema(
            self.spark.read.schema(schema).parquet(*folders), schema
        )

    def quarantine(self) -> Table:
        """Open the quarantine table, which holds rows rejected by loads into this table."""
        name = self.name + QUARANTINE_SUFFIX
        path = self.path + QUARANTINE_SUFFIX
        return Table(self.spark, self.storage, name, path, self._published)

    def set_aside(self, rejected: DataFrame) -> int:
        """Deduplicate rejected rows, quarantine them with occurrence counts and return the number added.

        Rows already quarantined by an earlier run are skipped.
        """
        quarantine = self.quarantine()
        columns = quote_all(rejected.columns)
        row_json = to_json(
            F.expr(f"struct({', '.join(sorted(columns))})"), JSON_TIMESTAMP_OPTIONS
        )
        deduped_df = rejected.groupBy(*columns).agg(
            count("*").alias(REJECT_COPIES), sha2(row_json, 256).alias(REJECT_DIGEST)
        )
        if quarantine.exists:
            deduped_df = deduped_df.join(
                quarantine.read().select(REJECT_DIGEST), REJECT_DIGEST, "left_anti"
            )
        return quarantine.append(deduped_df).row_count

    def write(
        self,
        rows: DataFrame,
        section: Column | str = UNSORTED,
        *,
        rejected: DataFrame | None = None,
        measures: Mapping[str, Column] | None = None,
        unstored: Collection[str] = (),
        partition_by: Sequence[str] = (),
    ) -> StagedWrite:
        """Stage rows in a new directory without committing them.

        ``measures`` are aggregate metrics observed during the write. They may reference ``unstored`` columns,
        which are dropped from the output. ``rejected`` rows are quarantined concurrently with the write.
        """
        folder = f"{self.version.number + 1:010d}-{uuid.uuid4().hex}"
        observation = Observation()
        metric_exprs = [
            expr.alias(name)
            for name, expr in {"row_count": count("*"), **(measures or {})}.items()
        ]
        output_df = rows.observe(observation, *metric_exprs)
        if not isinstance(section, str):
            output_df = output_df.withColumn(SECTION_COLUMN, section)
        if unstored:
            output_df = output_df.drop(*unstored)
        tasks = [partial(self._write_files, output_df, section, folder, partition_by)]
        if rejected is not None:
            tasks.append(partial(self.set_aside, rejected))
        sections, *reject_counts = run_concurrently(self.spark, tasks)
        metrics = observation.get
        row_count = metrics.pop("row_count")
        schema = StructType(
            [
                struct_field
                for struct_field in rows.schema
                if struct_field.name not in unstored
            ]
        )
        return StagedWrite(
            schema,
            sections if row_count else {},
            row_count,
            sum(reject_counts),
            metrics,
        )

    def _write_files(
        self,
        rows: DataFrame,
        section: Column | str,
        folder: str,
        partition_by: Sequence[str],
    ) -> dict[str, list[str]]:
        path = f"{self.path}/{folder}"
        if isinstance(section, str):
            rows.write.parquet(
                path, partitionBy=list(partition_by) or None, compression=COMPRESSION
            )
            return {section: [folder]}
        rows.write.partitionBy(SECTION_COLUMN).parquet(path, compression=COMPRESSION)
        subdirs = [
            name for name in self.storage.names(path) if name.startswith(SECTION_COLUMN)
        ]
        return {
            unquote(name.partition("=")[2]): [f"{folder}/{name}"] for name in subdirs
        }

    def publish(
        self,
        staged: StagedWrite,
        keep: Collection[str] = (),
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Commit a new version made up of the staged write and the existing rows of the ``keep`` sections."""
        sections = {
            name: list(folders)
            for name, folders in self.version.sections.items()
            if name in keep
        }
        if sections and not is_additive_change(self.version.schema, staged.schema):
            raise ValueError(
                f"stored rows of {self.name} cannot be kept: a column was dropped or retyped"
            )
        for name, folders in staged.sections.items():
            sections.setdefault(name, []).extend(folders)
        if PARTITIONED in sections and sum(map(len, sections.values())) > 1:
            raise ValueError(
                f"{self.name} is partitioned by column, so it can only be replaced whole"
            )
        version = TableVersion(
            self.version.number + 1, staged.schema, sections, dict(notes or {})
        )
        temp_path = f"{self.path}/_pending-{uuid.uuid4().hex}.json"
        self.storage.create(
            temp_path,
            json.dumps({**vars(version), "schema": staged.schema.jsonValue()}).encode(),
        )
        if not self.exists:
            self.storage.make_folder(f"{self.path}/{VERSIONS_DIR}")
        self.storage.rename(
            temp_path, f"{self.path}/{VERSIONS_DIR}/{version.number:010d}.json"
        )
        self.version = version
        if self._published:
            self._published(self)

    def replace(
        self,
        rows: DataFrame,
        section: Column | str = UNSORTED,
        rejected: DataFrame | None = None,
    ) -> StagedWrite:
        """Overwrite the table's rows and schema. The new rows may be derived from the old ones."""
        staged = self.write(rows, section, rejected=rejected)
        self.publish(staged)
        return staged

    def append(self, rows: DataFrame) -> StagedWrite:
        """Append rows, creating the table or evolving its schema as needed."""
        staged = self.write(self.make_room_for(rows))
        if staged.row_count or not self.exists:
            self.publish(staged, keep=self.version.sections)
        return staged

    def make_room_for(self, rows: DataFrame) -> DataFrame:
        """Merge the incoming schema with the table's and return ``rows`` conformed to the result.

        New columns need no rewrite because they read as null from older files. Existing rows are
        rewritten first only if a column's type must be widened.
        """
        if not self.exists:
            return rows
        merged_schema = merge_schemas([self.version.schema, rows.schema])
        if not is_additive_change(self.version.schema, merged_schema):
            widened_schema = merged_schema[: len(self.version.schema)]
            self.rewrite(
                {
                    name: conform_to_schema(self.read([name]), widened_schema)
                    for name in self.version.sections or [UNSORTED]
                }
            )
        return conform_to_schema(rows, merged_schema)

    def rewrite(self, sections: Mapping[str, DataFrame]) -> None:
        """Rewrite the existing rows of the given sections in a single commit, preserving the version's ``notes``."""
        write = partial(
            self.write, partition_by=self.version.notes.get("partition_by", ())
        )
        staged_writes = run_concurrently(
            self.spark, [partial(write, df, name) for name, df in sections.items()]
        )
        folders = {
            name: paths
            for staged in staged_writes
            for name, paths in staged.sections.items()
        }
        self.publish(
            replace(staged_writes[0], sections=folders),
            self.sections_except(sections),
            self.version.notes,
        )
