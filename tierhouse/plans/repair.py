"""SCD Type 2 history that supports late-arriving and corrected rows.

SCD history drops the dates on which nothing changed, but when a late row falls between two such dates,
the later one is needed to restore the previous value. Every observation is therefore kept in a companion
table, from which the keys in a delivery are rebuilt. Both tables are bucketed by key, and a delivery
reads and rewrites only the affected buckets. The row hash is dropped before shuffles wherever it can be
recomputed.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from tierhouse.functions.names import (
    ColumnNames,
    column,
    columns_except,
    quote_all,
    resolve_keys,
)
from tierhouse.functions.schemas import is_additive_change
from tierhouse.operators.history import scd2_backfill
from tierhouse.operators.versions import SCD, ScdColumns, restore_hash, shed_hash
from tierhouse.plans.silver import SilverRules
from tierhouse.session import run_concurrently
from tierhouse.sources.audit import LoadRun
from tierhouse.sources.keyed_table import DEFAULT_NUM_BUCKETS, KeyBuckets
from tierhouse.sources.scratch import materialize
from tierhouse.sources.warehouse import Warehouse

OBSERVATIONS_SUFFIX = "__observations"


def _deduplicate_by_precedence(
    df: DataFrame, dedup_keys: list[str], precedence: list[str]
) -> DataFrame:
    sort_struct = struct(
        *quote_all([*precedence, *columns_except(df, [*dedup_keys, *precedence])])
    )
    deduped_df = df.groupBy(*quote_all(dedup_keys)).agg(
        F.max(sort_struct).alias("elt_best")
    )
    return deduped_df.select("*", "elt_best.*").select(*quote_all(df.columns))


def _filter_to_delivery_range(
    existing_df: DataFrame, incoming_df: DataFrame, delivery_column: str
) -> DataFrame:
    """Return existing observations in the incoming delivery range. Only these can match a redelivered row."""
    delivery_number = column(delivery_column)
    return existing_df.filter(
        delivery_number.between(
            *(
                incoming_df.select(agg(delivery_number)).scalar()
                for agg in (F.min, F.max)
            )
        )
    )


def repair_history(
    warehouse: Warehouse,
    source: str,
    target: str,
    keys: ColumnNames,
    delivery_column: str,
    date_column: str = "load_date",
    scd: ScdColumns = SCD,
    buckets: int = DEFAULT_NUM_BUCKETS,
) -> LoadRun:
    """Merge a delivery with arbitrary dates into the history, with the same result as a full rebuild.

    Rows are deduplicated by key and date, preferring the latest delivery, then the highest hash. Rows with a
    null key or no valid date are quarantined. The run's insert count is the number of new observations.
    """
    rules = SilverRules(
        unhashed=(delivery_column,), require_date=True, require_key=True, scd=scd
    )
    with warehouse.audit.record("repair_history", source, target) as run:
        source_df = warehouse.read(source)
        keys = resolve_keys(source_df, keys)
        dedup_keys = [*keys, scd.valid_from]
        precedence = [delivery_column, scd.hash]
        history = warehouse.table(target)
        observations = warehouse.table(target + OBSERVATIONS_SUFFIX)
        if history.exists and not observations.exists:
            raise ValueError(
                f"{target} was built without observations, so it cannot be repaired"
            )

        valid_df = source_df.filter(~rules.refuses(source_df, keys, date_column))
        # Deduplicating each delivery to one row per key and date prevents key skew in the joins below.
        deduped_df = _deduplicate_by_precedence(
            rules.versions(valid_df, keys, date_column), dedup_keys, precedence
        )
        # Type widening can change a value's string form, so keep the original hashes when the schema changes.
        is_schema_stable = is_additive_change(
            history.version.schema, deduped_df.schema
        ) and (
            not observations.exists
            or observations.version.schema.simpleString()
            == deduped_df.schema.simpleString()
        )
        digest = rules.digest(valid_df, keys, date_column) if is_schema_stable else None
        strip_hash, recompute_hash = (
            partial(func, digest=digest, scd=scd) for func in (shed_hash, restore_hash)
        )
        incoming_df = new_df = materialize(strip_hash(deduped_df), "observed")
        observations_df = recompute_hash(incoming_df)
        bucketing = KeyBuckets(keys, buckets)
        affected_keys_df = incoming_df.select(*quote_all(keys)).distinct()
        affected_buckets = bucketing.touched_by(affected_keys_df)
        unaffected_partitions = bucketing.spared(history, affected_buckets)
        if observations.exists:
            existing_df = observations.read(
                observations.sections_except(
                    bucketing.spared(observations, affected_buckets)
                )
            )
            overlap_df = (
                _filter_to_delivery_range(existing_df, incoming_df, delivery_column)
                if is_schema_stable
                else existing_df
            )
            if not overlap_df.isEmpty():
                new_df = strip_hash(
                    observations_df.join(
                        overlap_df, [*dedup_keys, *precedence], "left_anti"
                    )
                )
            # An inner join is not pushed below the union, so later steps reuse its partitioning without a shuffle.
            combined_df = (
                incoming_df.unionByName(strip_hash(existing_df))
                .join(affected_keys_df, keys)
                .select(*quote_all(incoming_df.columns))
            )
            observations_df = _deduplicate_by_precedence(
                recompute_hash(combined_df), dedup_keys, precedence
            )
        history_df = strip_hash(
            scd2_backfill(observations_df, keys, scd, screened=True).drop(
                delivery_column
            )
        )
        if history.exists:
            existing_history_df = strip_hash(
                history.read(history.sections_except(unaffected_partitions))
            )
            history_df = history_df.unionByName(
                existing_history_df.join(affected_keys_df, keys, "left_anti")
            )

        new_df = new_df if is_schema_stable else observations.make_room_for(new_df)
        write = partial(bucketing.write, finish=recompute_hash)
        rejected_df = rules.rejected(source_df, keys, date_column)
        staged_observations, staged_history = run_concurrently(
            warehouse.spark,
            [
                partial(write, observations, new_df),
                partial(write, history, history_df, rejected=rejected_df),
            ],
        )
        run.first_run = not history.exists
        observations.publish(staged_observations, keep=observations.version.sections)
        history.publish(staged_history, keep=unaffected_partitions)
        run.insert_count, run.reject_count, run.records_processed = (
            staged_observations.row_count,
            staged_history.reject_count,
            staged_history.row_count,
        )
    return run
