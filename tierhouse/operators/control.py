"""Merges that synchronize control tables with uploaded sheets and with each other.

A control table has one row per configured load, for any number of workspaces. Each merge is a
wrapper around :func:`tierhouse.operators.merge.upsert`.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnotnull,
    lit,
    regexp_replace,
    trim,
    when,
)

from tierhouse.operators.joins import salted_join
from tierhouse.operators.keys import validate_keys
from tierhouse.operators.merge import upsert

CONTROL_KEY = ["workspace_id", "control_key"]


class MergeResult(NamedTuple):
    """The merged target and the rejected source rows, with their ``reject_reason``."""

    rows: DataFrame
    rejected: DataFrame


def target_object() -> Column:
    """Return a control row's target as ``db.table``, or null if either part is null."""
    return concat("tgt_db", lit("."), "tgt_table")


def upsert_sheet(control: DataFrame, sheet: DataFrame) -> MergeResult:
    """Upsert an uploaded sheet into the control table, overwriting matched rows and inserting the rest."""
    accepted, rejected, *_ = validate_keys(sheet, CONTROL_KEY)
    return MergeResult(upsert(control, accepted, CONTROL_KEY, screened=True), rejected)


def upsert_keep_watermark(control: DataFrame, sheet: DataFrame) -> MergeResult:
    """Like :func:`upsert_sheet`, but match on the trimmed ``control_key`` and preserve existing watermarks."""
    keys = ["workspace_id", "elt_trimmed"]
    trimmed_key = {"elt_trimmed": trim("control_key")}
    accepted, rejected, *_ = validate_keys(sheet.withColumns(trimmed_key), keys)
    merged = upsert(
        control.withColumns(trimmed_key),
        accepted,
        keys,
        insert_only="last_extract",
        screened=True,
    )
    return MergeResult(merged.drop(*trimmed_key), rejected.drop(*trimmed_key))


def _derive_control_rows(
    control: DataFrame, upstream: DataFrame, overrides: Mapping[str, Column]
) -> MergeResult:
    """Insert new upstream rows with ``overrides`` applied. Existing rows keep their edits; only the active flag is updated."""
    accepted, rejected, *_ = validate_keys(upstream, CONTROL_KEY)
    derived = accepted.withColumns(dict(overrides))
    return MergeResult(
        upsert(control, derived, CONTROL_KEY, update="active_ind", screened=True),
        rejected,
    )


def derive_enriched_control(
    control: DataFrame,
    upstream: DataFrame,
    database: str,
    load_groups: Mapping[str, str] | None = None,
) -> MergeResult:
    """Configure a full load into ``database`` for each extracted table.

    ``load_groups`` maps source systems to load groups. The load group defaults to the source system's name.
    """
    source_system = col("src_system")
    group_cases = [
        when(source_system == name, group)
        for name, group in (load_groups or {}).items()
    ]
    overrides = {
        "load_group": coalesce(*group_cases, source_system),
        "src_db": col("tgt_db"),
        "src_table": col("tgt_table"),
        "tgt_db": lit(database),
        "incremental_ind": lit(0),
        "incremental_field": col("last_extract").cast("string"),
    }
    return _derive_control_rows(control, upstream, overrides)


def derive_silver_control(
    control: DataFrame,
    upstream: DataFrame,
    database: str,
    schema: str | None = None,
    prefix_rules: Sequence[tuple[str, str]] = (),
    exempt_systems: Collection[str] = (),
) -> MergeResult:
    """Configure a silver load for each bronze table, using the upstream target as the source.

    The first ``(old, new)`` rule that matches anywhere in the table name, case-insensitively, replaces
    every occurrence of ``old`` with ``new``. Tables from ``exempt_systems`` are not renamed.
    """
    table_name = col("tgt_table")
    renamed = when(col("src_system").isin(list(exempt_systems)), table_name)
    for old, new in prefix_rules:
        pattern = "(?i)" + re.escape(old)
        renamed = renamed.when(
            table_name.rlike(pattern),
            regexp_replace(table_name, pattern, re.sub(r"([\\$])", r"\\\1", new)),
        )
    overrides = {
        "src_db": col("tgt_db"),
        "src_schema": col("tgt_schema"),
        "src_table": table_name,
        "tgt_db": lit(database),
        "tgt_schema": lit(schema).cast("string"),
        "tgt_table": renamed.otherwise(table_name),
    }
    return _derive_control_rows(control, upstream, overrides)


def advance_watermark(
    control: DataFrame, watermarks: DataFrame, target: Column | None = None
) -> DataFrame:
    """Set ``last_extract`` wherever the target has a watermark, even an earlier one, and add an ``updated`` flag.

    ``watermarks`` has one ``load_time`` per ``workspace_id`` and ``target_object``.
    """
    with_target = control.withColumn(
        "target_object", target_object() if target is None else target
    )
    join_keys = ["workspace_id", "target_object"]
    return (
        salted_join(with_target, watermarks.select(*join_keys, "load_time"), join_keys)
        .withColumns(
            {
                "last_extract": coalesce("load_time", "last_extract"),
                "updated": isnotnull("load_time"),
            }
        )
        .drop("target_object", "load_time")
    )
