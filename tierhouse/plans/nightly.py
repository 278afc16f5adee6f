"""End-to-end pipelines that span multiple layers."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lower, when

from tierhouse.functions.names import ColumnNames
from tierhouse.operators.control import (
    CONTROL_KEY,
    MergeResult,
    derive_silver_control,
    upsert_keep_watermark,
    upsert_sheet,
)
from tierhouse.operators.joins import lookup_join
from tierhouse.operators.keys import get_valid_rows
from tierhouse.plans.batch import Batch
from tierhouse.plans.control import (
    CONTROL_TABLES,
    load_layer,
    merge_control,
    target_name,
)
from tierhouse.plans.gold import load_scd2_dimension, stage_current
from tierhouse.plans.silver import SilverRules, bronze_to_silver
from tierhouse.sources.audit import LoadRun
from tierhouse.sources.warehouse import Warehouse


def bronze_to_gold(
    warehouse: Warehouse,
    source: str,
    entity: str,
    keys: ColumnNames,
    date_column: str = "load_date",
    rules: SilverRules = SilverRules(require_date=True, require_key=True),
) -> list[LoadRun]:
    """Load a bronze source through ``silver.<entity>`` and ``staging.<entity>`` into ``gold.<entity>``.

    Each layer reads the previous layer's stored output, so rerunning the same call resumes an interrupted load.
    """
    silver, staging, gold = (
        f"{layer}.{entity}" for layer in ("silver", "staging", "gold")
    )
    return [
        bronze_to_silver(warehouse, source, silver, keys, date_column, rules),
        stage_current(warehouse, silver, staging, keys, date_column, rules.scd),
        load_scd2_dimension(warehouse, staging, gold, keys, rules.scd),
    ]


def _derive_with_upstream_keys(
    warehouse: Warehouse,
    derive: Callable[[DataFrame, DataFrame], MergeResult],
    control: DataFrame,
    upstream: DataFrame,
) -> MergeResult:
    """Derive control rows, refreshing ``key_field`` from upstream for targets that do not exist yet."""
    derived_df, rejected_df = derive(control, upstream)
    is_pending = (col("workspace_id") == warehouse.workspace_id) & ~lower(
        target_name()
    ).isin(warehouse.list_tables())
    keys_df = get_valid_rows(upstream, CONTROL_KEY).selectExpr(
        *CONTROL_KEY, "struct(key_field) AS elt_upstream"
    )
    key = when(
        is_pending & isnotnull("elt_upstream"), col("elt_upstream.key_field")
    ).otherwise(col("key_field"))
    return MergeResult(
        lookup_join(derived_df, keys_df, CONTROL_KEY)
        .withColumn("key_field", key)
        .drop("elt_upstream"),
        rejected_df,
    )


def run_nightly_pipeline(
    warehouse: Warehouse,
    night: date,
    bronze_sheet: str,
    gold_sheet: str,
    derive_silver: Callable[[DataFrame, DataFrame], MergeResult] = partial(
        derive_silver_control, database="silver"
    ),
    loader_aliases: Mapping[str, str] | None = None,
    silver_sheet: str | None = None,
) -> list[LoadRun]:
    """Merge the uploaded control sheets, then extract to bronze and load silver and gold, saving watermarks.

    The sheets are read as warehouse sources. Silver control rows are derived from bronze control rows and
    inherit their key corrections until the first load. A ``silver_sheet`` overrides the derived rows.
    A failed table cancels only its downstream loads. Rerunning the same ``night`` retries the loads
    that have not succeeded and returns all runs for that night. If a control table merge fails,
    nothing is loaded.
    """
    batch = Batch(warehouse, f"night {night}")
    merges = [
        (bronze_sheet, CONTROL_TABLES["bronze"], upsert_keep_watermark),
        (
            CONTROL_TABLES["bronze"],
            CONTROL_TABLES["silver"],
            partial(_derive_with_upstream_keys, warehouse, derive_silver),
        ),
        (silver_sheet, CONTROL_TABLES["silver"], upsert_keep_watermark),
        (gold_sheet, CONTROL_TABLES["gold"], upsert_sheet),
    ]
    # Merge the sheets on every attempt, since a failed run is usually fixed by correcting a sheet.
    runs = [merge_control(batch.warehouse, *merge) for merge in merges if merge[0]]
    for layer in CONTROL_TABLES:
        runs += [
            result.run for result in load_layer(batch, layer, night, loader_aliases)
        ]
    return runs
