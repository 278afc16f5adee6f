"""A warehouse: a directory of tables with an audit log, and the sources that feed it."""

from __future__ import annotations

import copy
import re
from collections.abc import Collection, Mapping
from dataclasses import replace
from functools import partial
from urllib import parse

from pyspark.sql import DataFrame, SparkSession

from tierhouse.functions.names import ColumnNames, quote, quote_all, resolve
from tierhouse.session import collect_metadata
from tierhouse.sources.audit import AuditLog
from tierhouse.sources.catalog import catalog_name, publish_in_catalog
from tierhouse.sources.inputs import list_input_names, read_input
from tierhouse.sources.scratch import new_scratch_path
from tierhouse.sources.storage import Storage
from tierhouse.sources.table import (
    PARTITIONED,
    VERSIONS_DIR,
    QUARANTINE_SUFFIX,
    UNSORTED,
    MissingTable,
    Table,
)


class Warehouse:
    """The tables under one root directory, with case-insensitive ``layer.table`` or ``db.schema.table`` names.

    All state is stored under ``root``, so a new session can resume by opening the same root.

    If ``catalog_prefix`` is set, even to an empty string, tables are also registered in the Spark catalog:
    ``gold.dim_unit`` as ``<prefix>gold.dim_unit``. Existing tables are registered when the warehouse is opened,
    and each load registers the tables that it commits.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        workspace_id: int = 0,
        catalog_prefix: str | None = None,
    ):
        self.spark = spark
        self.storage = Storage(spark, root)
        self.root = self.storage.qualified(root)
        self.workspace_id = workspace_id
        self.audit = AuditLog(
            spark, self.storage, f"{self.root}/_audit/runs", workspace_id
        )
        self.catalog_prefix = catalog_prefix
        self._attached: dict[str, DataFrame] = {}
        self._published = (
            None
            if catalog_prefix is None
            else partial(publish_in_catalog, prefix=catalog_prefix)
        )
        if self._published:
            for name in self.list_tables(quarantines=True):
                self._published(self.table(name))

    @classmethod
    def scratch(cls, spark: SparkSession, workspace_id: int = 0) -> Warehouse:
        """Create an empty warehouse under the shared checkpoint directory."""
        return cls(spark, new_scratch_path(spark, "warehouse"), workspace_id)

    def in_batch(self, label: str) -> Warehouse:
        """Return a handle to this warehouse that logs its runs under a batch label, such as a nightly load."""
        batch_warehouse = copy.copy(self)
        batch_warehouse.audit = replace(self.audit, batch=label)
        return batch_warehouse

    def folder(self, name: str, subdir: str | None = None) -> str:
        """Return a table's path, or the path of its metadata under a ``subdir`` such as ``_streams``."""
        if not name or name[0] in "._":
            raise ValueError(f"{name!r} is not a table name")
        return "/".join(
            filter(None, [self.root, subdir, parse.quote(name.lower(), safe="")])
        )

    def table(self, name: str) -> Table:
        """Open a stored table, which need not exist yet. Raises if the table is unreadable."""
        return Table(self.spark, self.storage, name, self.folder(name), self._published)

    def list_tables(self, prefix: str = "", quarantines: bool = False) -> list[str]:
        """List the stored tables whose names start with the literal prefix."""
        folders_by_name = {
            parse.unquote(folder): folder for folder in self.storage.names(self.root)
        }
        return [
            name
            for name, folder in folders_by_name.items()
            if name.startswith(prefix.lower())
            and (quarantines or not name.endswith(QUARANTINE_SUFFIX))
            and self.storage.last_name(f"{self.root}/{folder}/{VERSIONS_DIR}")
        ]

    def attach(self, name: str, df: DataFrame) -> None:
        """Register an external DataFrame as a named source without storing it."""
        self._attached[name.lower()] = df

    def attach_folder(self, folder: str, prefix: str = "") -> None:
        """Attach each ``<name>.parquet`` in a directory as ``<prefix><name>``."""
        for name in list_input_names(self.spark, folder):
            self.attach(prefix + name, read_input(self.spark, folder, name))

    def list_sources(self, prefix: str) -> list[str]:
        """List all sources that start with the literal prefix, including those in the catalog database it names."""
        names = {*self._attached, *self.list_tables()}
        database = prefix.rpartition(".")[0]
        if (
            database
            and "." not in database
            and self.spark.catalog.databaseExists(quote(database))
        ):
            tables_df = self.spark.sql(f"SHOW TABLES IN {quote(database)}").filter(
                "NOT isTemporary"
            )
            names.update(
                f"{database}.{row.tableName}".lower()
                for row in collect_metadata(tables_df, "tables")
            )
        return sorted(name for name in names if name.startswith(prefix.lower()))

    def register_views(self) -> list[str]:
        """Offer the stored tables to SQL as they are now, ``gold.dim_unit`` as the view ``gold_dim_unit``."""
        views = {
            re.sub(r"\W", "_", name): name
            for name in self.list_tables(quarantines=True)
        }
        for view, name in views.items():
            self.table(name).read().createOrReplaceTempView(quote(view))
        return list(views)

    def sql_name(self, name: str) -> str:
        """Return the quoted SQL identifier for a table or view in this warehouse."""
        if self.catalog_prefix is None:
            raise ValueError(
                "open the warehouse with a catalog_prefix to use it from SQL"
            )
        return ".".join(quote_all(catalog_name(self.catalog_prefix, name)))

    def create_view(self, name: str, query: str) -> None:
        """Create a persistent catalog view. It reflects later loads if the query uses :meth:`sql_name` identifiers."""
        view = self.sql_name(name)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {view.partition('.')[0]}")
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view} WITH SCHEMA EVOLUTION AS {query}"
        )

    def scan_table(self, name: str, skip: Collection[str] = ()) -> DataFrame | None:
        """Resolve a name to an attached source, a stored table, or a Spark catalog table or view, in that order.

        Returns ``None`` if there is no match, and raises if the source exists but is unreadable. ``skip`` lists
        sections to prune from a stored table because the caller would filter them out anyway.
        """
        if name.lower() in self._attached:
            return self._attached[name.lower()]
        table = self.table(name)
        if table.exists:
            return table.read(table.sections_except(skip))
        parts = name.split(".")
        if len(parts) > 2 and not self.spark.conf.get(
            f"spark.sql.catalog.{parts[0]}", None
        ):
            return None
        identifier = ".".join(quote_all(parts))
        return (
            self.spark.table(identifier)
            if self.spark.catalog.tableExists(identifier)
            else None
        )

    def read(self, name: str, skip: Collection[str] = ()) -> DataFrame:
        """Like :meth:`scan_table`, but raise :class:`MissingTable` if the source does not exist."""
        df = self.scan_table(name, skip)
        if df is None:
            raise MissingTable(f"no table or view is named {name}")
        return df

    def read_new(
        self, name: str, offsets: Mapping[str, int]
    ) -> tuple[DataFrame, dict[str, int]]:
        """Read files added after the version recorded in ``offsets`` and return their rows and the updated offsets.

        Only stored tables support incremental reads; any other source is read in full.
        """
        if name.lower() in self._attached or not (table := self.table(name)).exists:
            return self.read(name), dict(offsets)
        offset = offsets.get(name.lower(), 0)
        latest_version = table.version.number
        return table.read(since=offset if offset <= latest_version else 0), {
            **offsets,
            name.lower(): latest_version,
        }

    def overwrite_table(
        self, name: str, df: DataFrame, partition_by: ColumnNames = None
    ) -> int:
        """Atomically overwrite a table's rows and schema and return the new row count.

        Filters on ``partition_by`` columns use partition pruning. As usual in Spark, empty strings in them become null.
        """
        table = self.table(name)
        partition_cols = resolve(df, partition_by)
        staged = table.write(
            df, PARTITIONED if partition_cols else UNSORTED, partition_by=partition_cols
        )
        table.publish(
            staged, notes={"partition_by": partition_cols} if partition_cols else None
        )
        return staged.row_count
