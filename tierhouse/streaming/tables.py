"""Streaming loads that incrementally update warehouse tables.

All state lives in the target table, so it neither accumulates in executor memory nor expires. Spark may
reprocess a micro-batch after a restart, so each load is idempotent.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if
from pyspark.sql.streaming import StreamingQuery

from tierhouse.functions.hashing import fingerprint
from tierhouse.functions.names import (
    ColumnNames,
    column,
    columns_except,
    quote,
    quote_all,
    resolve_keys,
)
from tierhouse.operators.joins import lookup_join, salted_join
from tierhouse.operators.merge import INSERTED_COLUMN, upsert_latest
from tierhouse.operators.unions import union_with_schema_drift
from tierhouse.operators.versions import (
    SCD,
    ScdColumns,
    add_surrogate_key,
    to_scd_versions,
    with_hash,
)
from tierhouse.plans.gold import backfill_dimension
from tierhouse.plans.silver import BRONZE_TO_SILVER, SilverRules, write_versions
from tierhouse.session import collect_metadata, run_concurrently
from tierhouse.sources.history_table import CURRENT, HistoryTable
from tierhouse.sources.keyed_table import DEFAULT_NUM_BUCKETS, KeyBuckets
from tierhouse.sources.warehouse import Warehouse
from tierhouse.streaming.landing import start_foreach_batch


class DeliveryPart(NamedTuple):
    """One delivery's rows within a single micro-batch, with their checksum and valid row count."""

    rows: DataFrame
    delivery: int | None
    checksum: int
    usable: int


def _split_by_delivery(
    batch_df: DataFrame, delivery_column: str, is_rejected: Column
) -> list[DeliveryPart]:
    delivery_expr = column(delivery_column)
    checksum_expr = F.sum(fingerprint(batch_df, batch_df.columns).cast("decimal(28)"))
    stats = collect_metadata(
        batch_df.groupBy(delivery_expr).agg(checksum_expr, count_if(~is_rejected)),
        "deliveries",
    )
    if any(row[0] is None for row in stats):
        raise ValueError(f"some rows have no {delivery_column}")
    parts = [
        DeliveryPart(
            batch_df.filter(delivery_expr == number), number, int(checksum), valid_count
        )
        for number, checksum, valid_count in sorted(stats)
    ]
    # An empty micro-batch still creates the table.
    return parts or [DeliveryPart(batch_df, None, 0, 0)]


def apply_delivery_part(
    warehouse: Warehouse,
    part: DeliveryPart,
    target: str,
    keys: list[str],
    date_column: str,
    rules: SilverRules,
) -> None:
    """Merge a full or partial bronze delivery into the silver table.

    Previously applied parts, whether from a retried micro-batch or a redelivery, are detected by checksum
    and logged as a cancelled run. If a part continues the latest delivery, silver is rolled back to its
    version before that delivery and all parts are applied together, as if they had arrived in one batch.
    """
    with warehouse.audit.record(
        BRONZE_TO_SILVER, f"delivery {part.delivery}", target
    ) as run:
        silver = HistoryTable(warehouse.table(target), rules.scd)
        previous_totals, run.first_run = silver.totals, not silver.table.exists
        applied_checksums = previous_totals.get("checksums", {}).get(
            str(part.delivery), []
        )
        if applied_checksums and part.checksum in (
            *applied_checksums,
            sum(applied_checksums),
        ):
            run.cancel("these rows were applied before")
            return
        latest_delivery = previous_totals.get("latest_delivery", {})
        is_continuation = (
            latest_delivery.get("number"),
            latest_delivery.get("version"),
        ) == (str(part.delivery), silver.table.version.number)
        if is_continuation:
            silver.rewind(latest_delivery["base"])

        part_df = part.rows
        valid_from_column = quote(rules.scd.valid_from)
        incoming_df = rules.versions(
            part_df.filter(~rules.refuses(part_df, keys, date_column)),
            keys,
            date_column,
        )
        row_hash = rules.digest(part_df, keys, date_column)
        if silver.table.exists:
            high_water_marks_df = (
                silver.open_rows()
                .groupBy(*quote_all(keys))
                .agg(F.max(valid_from_column).alias("elt_reached"))
            )
            is_newer = f"elt_reached IS NULL OR {valid_from_column} > elt_reached"
            incoming_df = (
                salted_join(incoming_df, high_water_marks_df, keys)
                .filter(is_newer)
                .drop("elt_reached")
            )
            # Hash after the join to keep the hash column out of the shuffle.
            incoming_df = with_hash(incoming_df, row_hash, rules.scd)
        if is_continuation and latest_delivery["folders"]:
            previous_parts_df = warehouse.spark.read.parquet(
                *(
                    f"{silver.table.path}/{folder}"
                    for folder in latest_delivery["folders"]
                )
            )
            # Previous parts may have been hashed over a different set of columns.
            incoming_df, row_hash = (
                union_with_schema_drift(incoming_df, previous_parts_df),
                None,
            )
        (drafts, _, inserted), run.reject_count = run_concurrently(
            warehouse.spark,
            [
                partial(
                    write_versions,
                    silver,
                    incoming_df,
                    keys,
                    rules,
                    row_hash,
                    store_first=True,
                ),
                partial(
                    silver.table.set_aside, rules.rejected(part_df, keys, date_column)
                ),
            ],
        )
        current_version = silver.table.version.number
        silver.publish(
            *drafts,
            checksums={
                **previous_totals.get("checksums", {}),
                str(part.delivery): [*applied_checksums, part.checksum],
            },
            latest_delivery={
                "number": str(part.delivery),
                "version": current_version + 1,
                "base": latest_delivery["base"] if is_continuation else current_version,
                "folders": inserted.sections.get(CURRENT, []),
                "taken": inserted.row_count,
            },
        )
        run.insert_count = inserted.row_count - (
            latest_delivery["taken"] if is_continuation else 0
        )
        run.skip_count = part.usable - run.insert_count
        run.close_count = silver.totals["closed_rows"] - previous_totals["closed_rows"]
        run.records_processed, run.load_time = (
            silver.totals["row_count"],
            silver.load_time,
        )


def bronze_to_silver_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    target: str,
    keys: ColumnNames,
    delivery_column: str,
    date_column: str = "load_date",
    rules: SilverRules = SilverRules(),
    every: str | None = None,
) -> StreamingQuery:
    """Maintain silver history from full or partial deliveries that arrive in delivery number order.

    The high-water mark is tracked per key, so a row is accepted if it is newer than its own key's latest
    version, even when other keys have later dates. Rows without a valid date are quarantined.
    """
    rules = replace(rules, delivery_column=delivery_column, require_date=True)
    keys = resolve_keys(stream_df, keys)

    def process_batch(batch_df: DataFrame) -> None:
        for part in _split_by_delivery(
            batch_df, delivery_column, rules.refuses(batch_df, keys, date_column)
        ):
            apply_delivery_part(warehouse, part, target, keys, date_column, rules)

    return start_foreach_batch(stream_df, warehouse, target, every, process_batch)


def scd2_dimension_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    target: str,
    keys: ColumnNames,
    date_column: str = "load_date",
    scd: ScdColumns = SCD,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain an SCD Type 2 dimension with surrogate keys. Load dates must arrive complete and in order."""
    versions_df = add_surrogate_key(
        to_scd_versions(stream_df, keys, date_column, scd), keys, scd
    ).drop(date_column)

    def process_batch(batch_df: DataFrame) -> None:
        warehouse.attach(f"stream.{target}", batch_df)
        backfill_dimension(warehouse, f"stream.{target}", target, keys, scd)

    return start_foreach_batch(versions_df, warehouse, target, every, process_batch)


def fact_append_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    target: str,
    date_column: str = "load_date",
    every: str | None = None,
) -> StreamingQuery:
    """Append deduplicated rows with their first-seen load date. Rows are compared using null-safe equality."""
    dedup_columns = columns_except(stream_df, [date_column])

    def process_batch(batch_df: DataFrame) -> None:
        with warehouse.audit.record("append_facts", f"stream.{target}", target) as run:
            fact_table = warehouse.table(target)
            deduplicated_df = batch_df.groupBy(*quote_all(dedup_columns)).agg(
                F.min(quote(date_column)).alias(date_column)
            )
            if fact_table.exists:
                deduplicated_df = lookup_join(
                    deduplicated_df,
                    fact_table.read(),
                    dedup_columns,
                    "left_anti",
                    nulls_match=True,
                )
            run.first_run = not fact_table.exists
            run.insert_count = fact_table.append(
                deduplicated_df.select(*quote_all(stream_df.columns))
            ).row_count

    return start_foreach_batch(stream_df, warehouse, target, every, process_batch)


def latest_values_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    target: str,
    keys: ColumnNames,
    date_column: str = "load_date",
    every: str | None = None,
    num_buckets: int = DEFAULT_NUM_BUCKETS,
) -> StreamingQuery:
    """Upsert the latest row per key and retain the key's earliest load date, regardless of arrival order.

    The table is split by key into ``num_buckets`` buckets, and each micro-batch rewrites only the affected ones.
    """
    bucketing = KeyBuckets(resolve_keys(stream_df, keys), num_buckets)

    def process_batch(batch_df: DataFrame) -> None:
        with warehouse.audit.record("upsert", f"stream.{target}", target) as run:
            table = warehouse.table(target)
            run.first_run = not table.exists
            unaffected_buckets = (
                bucketing.spared(table, bucketing.touched_by(batch_df))
                if table.exists
                else []
            )
            existing_df = (
                table.read(table.sections_except(unaffected_buckets))
                if table.exists
                else None
            )
            merged_df = upsert_latest(
                existing_df, batch_df, keys, date_column, mark_inserts=True
            )
            draft = bucketing.write(
                table,
                merged_df,
                measures={"inserts": count_if(INSERTED_COLUMN)},
                unstored=[INSERTED_COLUMN],
            )
            table.publish(draft, keep=unaffected_buckets)
            run.insert_count, run.records_processed = (
                draft.measures["inserts"],
                draft.row_count,
            )

    return start_foreach_batch(stream_df, warehouse, target, every, process_batch)
