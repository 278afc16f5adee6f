"""Split a corpus into shards balanced by bytes, tokens and rows, using vector bin packing.

Documents with identical text form a group and are assigned together. Groups are packed hardest to fit
first, each into the shard whose remaining capacity has the highest dot product with its load. A shard
that needs more rows therefore gets short documents, and one that needs more bytes gets long ones.

Groups are hash-partitioned into lanes of bounded size, which are packed in parallel, each into its own share
of every shard. The few groups too heavy for a lane are packed first, and the lanes split the remaining capacity.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    crc32,
    expr,
    greatest,
    lit,
    octet_length,
    pmod,
    row_number,
    size,
    when,
    xxhash64,
)
from pyspark.sql.window import Window

from tierhouse.llm.columns import (
    temp_column_name,
    text_digest,
    text_or_empty,
    split_words,
)
from tierhouse.llm.runtime import (
    ship_package_to_workers,
    get_shuffle_partitions,
    store,
    materialize_with_metrics,
)
from tierhouse.operators.joins import lookup_join

LOAD_METRICS = ("bytes", "tokens", "rows")
ROW_OVERHEAD_BYTES = 8
# The fraction of a lane's per-shard capacity above which a group is heavy, and the cap on the number of heavy groups.
HEAVY_SHARE, MOST_HEAVY = 0.1, 30_000
# The fraction by which a group may exceed a shard's target bytes before it is split, and the splits per shard.
OVERFLOW, PARTS = 0.05, 500
GROUPS_PER_PACKING_TASK = 5000
PLACEMENT_SCHEMA = "digest binary, part long, shard int"


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    token_count: Column | None = None,
    lane_groups: int = GROUPS_PER_PACKING_TASK,
) -> DataFrame:
    """Assign each document to a shard and to a slot within it, numbered consecutively from 0.

    Returns ``doc_id``, ``size``, ``n_tokens``, ``text_crc32``, ``shard`` and ``slot``. ``size`` is the text's
    UTF-8 byte length plus 8. ``token_count`` gives the tokens per row and defaults to the word count.

    Bytes take priority: a group is only assigned to a shard where its bytes fit, falling back to the shard
    with the fewest bytes. Identical texts share a shard, unless they would overflow it and there are at
    least as many of them as shards; such a group is split by ``doc_id``. Null and empty texts form one group.
    Duplicate rows each get their own slot. Ties are broken by hash, so the result does not depend on the
    order or partitioning of the input.
    """
    return _build_shard_assignments(docs, num_shards, token_count, lane_groups).drop(
        "digest"
    )


def write_shards(
    docs: DataFrame, path: str, num_shards: int, token_count: Column | None = None
) -> None:
    """Write the documents as Parquet, partitioned by ``shard`` and sorted by ``slot`` (see :func:`assign_shards`).

    ``path`` must not exist yet. Large shards are written by multiple tasks and so span multiple files.
    """
    digest_col = temp_column_name()
    row_num_col = temp_column_name()
    row_num = row_number().over(
        Window.partitionBy("doc_id", digest_col).orderBy(digest_col)
    )
    assignments = _build_shard_assignments(
        docs, num_shards, token_count, GROUPS_PER_PACKING_TASK
    ).select("doc_id", col("digest").alias(digest_col), "shard", "slot")
    keyed_docs = docs.drop("shard", "slot").withColumn(digest_col, text_digest())
    sharded_docs = lookup_join(
        keyed_docs.withColumn(row_num_col, row_num),
        assignments.withColumn(row_num_col, row_num),
        ["doc_id", digest_col, row_num_col],
        nulls_match=True,
    )
    sharded_docs.drop(digest_col, row_num_col).orderBy(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(path)


def _build_shard_assignments(
    docs: DataFrame, num_shards: int, token_count: Column | None, lane_groups: int
) -> DataFrame:
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    token_count = (
        size(split_words(text_or_empty())) if token_count is None else token_count
    )
    doc_sizes = docs.groupBy(
        "doc_id",
        text_digest().alias("digest"),
        (octet_length(text_or_empty()).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        greatest(token_count, lit(0)).cast("long").alias("n_tokens"),
        crc32(text_or_empty()).alias("text_crc32"),
    ).agg(count("*").alias("rows"))
    load_exprs = {
        "bytes": expr("sum(size * rows)"),
        "tokens": expr("sum(n_tokens * rows)"),
        "rows": F.sum("rows"),
    }
    doc_stats, totals = materialize_with_metrics(doc_sizes, "sizes", **load_exprs)
    target_load = np.array([totals[name] or 1 for name in LOAD_METRICS]) / num_shards

    is_oversized = (load_exprs["bytes"] > float(target_load[0]) * (1 + OVERFLOW)) & (
        count("*") >= num_shards
    )
    # Safe to broadcast: fewer than ``num_shards`` groups can be larger than a shard.
    oversized_groups = (
        doc_stats.groupBy("digest").agg(is_oversized.alias("cut")).filter("cut")
    )
    part = when(
        col("cut"), pmod(xxhash64("doc_id"), lit(num_shards * PARTS))
    ).otherwise(0)
    doc_stats = doc_stats.join(
        broadcast(store(oversized_groups, "overfull")), "digest", "left"
    ).withColumn("part", part)
    groups = doc_stats.groupBy("digest", "part").agg(
        *(load.alias(name) for name, load in load_exprs.items())
    )
    num_lanes = math.ceil((totals["rows"] or 1) / lane_groups)
    assignments = _assign_groups_to_shards(
        store(groups, "groups"), target_load, num_shards, num_lanes
    )
    return _assign_slots(
        store(lookup_join(doc_stats, assignments, ["digest", "part"]), "placed")
    )


def _assign_groups_to_shards(
    groups: DataFrame, target_load: np.ndarray, num_shards: int, num_lanes: int
) -> DataFrame:
    """Assign each group to a shard. Loads are normalized by ``target_load``, so every shard starts with capacity 1."""
    spark = groups.sparkSession
    ship_package_to_workers(spark)
    max_load = greatest(
        *(
            col(name) / float(target)
            for name, target in zip(LOAD_METRICS, target_load, strict=True)
        )
    )
    is_heavy = max_load > max(
        HEAVY_SHARE / num_lanes, len(LOAD_METRICS) * num_shards / MOST_HEAVY
    )

    def pack_table(
        table: pa.Table, capacity: np.ndarray, shard_ids: np.ndarray
    ) -> pa.Table:
        table = table.sort_by([("digest", "ascending"), ("part", "ascending")])
        assigned_shards = shard_ids[
            pack_bins(_normalize_loads(table, target_load), capacity)
        ].astype(np.int32)
        return pa.table(
            {"digest": table["digest"], "part": table["part"], "shard": assigned_shards}
        )

    free_capacity = np.ones((num_shards, len(LOAD_METRICS)))
    heavy_assignments = pack_table(
        groups.filter(is_heavy).toArrow(), free_capacity, np.arange(num_shards)
    )
    free_capacity = np.maximum(free_capacity, np.finfo(float).eps)

    def pack_lane(lane: pa.Table) -> pa.Table:
        # Permute the shards per lane so that lanes do not all break ties in favour of the same shard.
        shard_ids = np.random.default_rng(lane["lane"][0].as_py()).permutation(
            num_shards
        )
        return pack_table(
            lane,
            free_capacity[shard_ids]
            / free_capacity.sum(axis=0)
            * _normalize_loads(lane, target_load).sum(axis=0).round(9),
            shard_ids,
        )

    light_groups = groups.filter(~is_heavy).withColumn(
        "lane", pmod(xxhash64("digest", "part"), lit(num_lanes))
    )
    return (
        light_groups.groupBy("lane")
        .applyInArrow(pack_lane, PLACEMENT_SCHEMA)
        .union(spark.createDataFrame(heavy_assignments, PLACEMENT_SCHEMA))
    )


def _normalize_loads(groups: pa.Table, target_load: np.ndarray) -> np.ndarray:
    return (
        np.column_stack([groups[name].to_numpy() for name in LOAD_METRICS])
        / target_load
    )


def pack_bins(loads: np.ndarray, capacity: np.ndarray) -> np.ndarray:
    """Return a bin index for each row of ``loads``, subtracting the load from that bin's ``capacity`` in place.

    Each vector goes to the bin with the highest dot product among those that fit its first dimension. Large
    and skewed vectors are packed first, leaving small, balanced ones to fill the remaining gaps in all dimensions.
    """
    assignments = np.zeros(len(loads), np.int64)
    primary_capacity = capacity[:, 0]
    for idx in np.argsort(
        -np.linalg.norm(loads, axis=1) - np.ptp(loads, axis=1), kind="stable"
    ):
        load = loads[idx]
        assignments[idx] = best_bin = np.where(
            primary_capacity >= min(load[0], primary_capacity.max()),
            capacity @ load,
            -np.inf,
        ).argmax()
        capacity[best_bin] -= load
    return assignments


def _assign_slots(assignments: DataFrame) -> DataFrame:
    """Number the rows of each shard, using hash buckets (stripes) so that no task has to sort a whole shard."""
    num_stripes = get_shuffle_partitions(assignments.sparkSession)
    assignments = assignments.withColumn(
        "stripe", pmod(xxhash64("digest", "doc_id"), lit(num_stripes))
    )

    def count_preceding_rows(
        partition_cols: list[str], order_cols: list[str]
    ) -> Column:
        return F.sum("rows").over(
            Window.partitionBy(*partition_cols).orderBy(*order_cols)
        ) - col("rows")

    stripe_sizes = assignments.groupBy("shard", "stripe").agg(
        F.sum("rows").alias("rows")
    )
    stripe_offsets = stripe_sizes.select(
        "shard", "stripe", count_preceding_rows(["shard"], ["stripe"]).alias("start")
    )
    first_slot = col("start") + count_preceding_rows(
        ["shard", "stripe"], ["doc_id", "digest", "n_tokens"]
    )
    numbered = assignments.join(stripe_offsets, ["shard", "stripe"]).withColumn(
        "first", first_slot
    )
    slot_expr = "explode(sequence(first, first + rows - 1)) AS slot"
    return numbered.selectExpr(
        "doc_id", "digest", "size", "n_tokens", "text_crc32", "shard", slot_expr
    )
