"""Build the shingle sets of a corpus, with each shingle's document frequency across distinct texts.

Shuffling one row per shingle would move many times the size of the corpus. Instead, texts are
hash-partitioned into blocks, and each block sends its pre-aggregated shingle counts, packed into arrays,
to the buckets that sum them. Even a shingle found in a third of the corpus is shuffled only once per block.
The buckets return only shingles that occur in more than one text, since no others can be in an intersection.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from tierhouse.llm.arrays import (
    KeySet,
    Tokens,
    to_list_array,
    tokenize_whitespace,
    flatten,
    run_start_mask,
    value_counts,
)
from tierhouse.llm.columns import text_digest, valid_utf8_text
from tierhouse.llm.runtime import (
    ship_package_to_workers,
    get_shuffle_partitions,
    iter_slices,
)

BLOCK_BYTES = 8 * 1024**2
BLOCKS_PER_BUCKET = 2


class RankedShingleSets(NamedTuple):
    """Shingle sets for a batch of texts. A level ``l`` shingle is in at most ``2 ** l`` texts, so level 0 is unshared."""

    digests: pa.Array
    shingles: Tokens
    levels: np.ndarray


def map_ranked_shingle_sets(
    docs: DataFrame,
    total_bytes: int,
    shingle_words: int,
    func: Callable[[RankedShingleSets], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to the shingle sets of all distinct texts, in batches.

    Shingle counts are keyed by bucket and 32 bits of the hash. Collisions overestimate the level of about
    one shingle in a thousand, consistently across texts. Levels are never underestimated.
    """
    spark = docs.sparkSession
    ship_package_to_workers(spark)
    num_blocks = max(
        math.ceil(total_bytes / BLOCK_BYTES), get_shuffle_partitions(spark)
    )
    num_buckets = math.ceil(num_blocks / BLOCKS_PER_BUCKET)

    def iter_shingle_sets(block: pa.Table) -> Iterator[tuple[pa.Array, Tokens]]:
        digests, texts = (block[name].combine_chunks() for name in ("digest", "text"))
        for batch_slice in iter_slices(texts):
            yield digests[batch_slice], tokenize_whitespace(texts[batch_slice]).grams(
                shingle_words, keep_short=True
            ).counted()[0]

    def build_count_keys(shingles: Tokens) -> np.ndarray:
        return (
            (shingles.hashes >> 32) * np.uint64(num_buckets)
        ) >> 32 << 32 | shingles.hashes & 0xFFFFFFFF

    def count_shingles(block: pa.Table) -> pa.Table:
        count_keys, counts = value_counts(
            np.concatenate(
                [build_count_keys(shingles) for _, shingles in iter_shingle_sets(block)]
            )
        )
        bucket_starts = np.flatnonzero(run_start_mask(count_keys >> 32))
        offsets = np.append(bucket_starts, len(count_keys))
        return pa.table(
            {
                "block": pa.repeat(block["block"][0], len(bucket_starts)),
                "bucket": (count_keys[bucket_starts] >> 32).astype(np.int64),
                "keys": to_list_array(count_keys.astype(np.int32), offsets),
                "counts": to_list_array(counts.astype(np.int32), offsets),
            }
        )

    def rank_and_apply(block: pa.Table, block_levels: pa.Table) -> pa.Table:
        block_levels = block_levels.sort_by("bucket")
        keys, offsets = flatten(block_levels["keys"])
        bucket_ids = np.repeat(
            block_levels["bucket"].to_numpy().astype(np.uint64), np.diff(offsets)
        )
        shared_keys = KeySet(bucket_ids << 32 | keys.view(np.uint32))
        shared_levels = flatten(block_levels["levels"])[0]
        results = []
        for digests, shingles in iter_shingle_sets(block):
            match_positions, key_indices = shared_keys.find(build_count_keys(shingles))
            levels = np.zeros(len(shingles.hashes), np.int8)
            levels[match_positions] = shared_levels[key_indices]
            results.append(func(RankedShingleSets(digests, shingles, levels)))
        return pa.concat_tables(results)

    texts_by_block = (
        docs.select(text_digest().alias("digest"), valid_utf8_text().alias("text"))
        .mapInArrow(_deduplicate_within_partition, "digest binary, text string")
        .withColumn("block", pmod(xxhash64("digest"), lit(num_blocks)))
        .repartition("block")
        .select(
            "*",
            expr(
                "row_number() OVER (PARTITION BY block, digest ORDER BY digest) AS copy"
            ),
        )
        .filter("copy = 1")
        .drop("copy")
        .groupBy("block")
    )
    partial_counts = texts_by_block.applyInArrow(
        count_shingles, "block long, bucket long, keys array<int>, counts array<int>"
    )
    shingle_levels = partial_counts.groupBy("bucket").applyInArrow(
        _aggregate_shingle_counts,
        "block long, bucket long, keys array<int>, levels array<tinyint>",
    )
    return texts_by_block.cogroup(shingle_levels.groupBy("block")).applyInArrow(
        rank_and_apply, schema
    )


def _deduplicate_within_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate texts within each input partition, so that a heavily duplicated text cannot skew a block."""
    seen: set[bytes] = set()
    for batch in batches:
        unseen = {
            digest: idx
            for idx, digest in enumerate(batch["digest"].to_pylist())
            if digest not in seen
        }
        seen.update(unseen)
        yield batch.take(np.fromiter(unseen.values(), np.int64))


def _aggregate_shingle_counts(packets: pa.Table) -> pa.Table:
    """Sum one bucket's partial counts and return, per block, the keys found in multiple texts and their levels."""
    keys, offsets = flatten(packets["keys"])
    keys = keys.view(np.uint32).astype(np.uint64)
    packed_counts = np.sort(
        keys << 32 | flatten(packets["counts"])[0].astype(np.uint64)
    )
    key_starts = np.flatnonzero(run_start_mask(packed_counts >> 32))
    totals = np.add.reduceat(packed_counts & 0xFFFFFFFF, key_starts)
    match_positions, key_indices = KeySet(
        packed_counts[key_starts[totals > 1]] >> 32
    ).find(keys)
    levels = np.ceil(np.log2(totals[totals > 1])).astype(np.int8)
    shared_offsets = np.searchsorted(match_positions, offsets)
    columns = {
        "keys": to_list_array(keys[match_positions].astype(np.int32), shared_offsets),
        "levels": to_list_array(levels[key_indices], shared_offsets),
    }
    return pa.table(
        {"block": packets["block"], "bucket": packets["bucket"], **columns}
    ).filter(np.diff(shared_offsets) > 0)
