"""Select labelled documents for classifier training."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, xxhash64

from tierhouse.llm.columns import valid_utf8_text

# The sampled ids are broadcast, at 16 bytes each.
MAX_EXAMPLES = 1_000_000


def held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout set, or null for a null id."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def hash_sample(df: DataFrame, columns: Sequence[str], sample_size: int) -> DataFrame:
    """Return up to ``sample_size`` rows with the smallest hashes of ``columns``.

    A plain top-k would send that many rows from every partition to a single task. To avoid this,
    count the rows first and prefilter by hash to about twice the sample size.
    """
    row_hash = xxhash64(*columns)
    fraction = min((2 * sample_size + 50) / max(df.count(), 1), 1)
    return (
        df.filter(row_hash <= int(fraction * 2**64) - 2**63 - 1)
        .orderBy(row_hash, *columns)
        .limit(sample_size)
    )


def labelled_examples(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for up to ``max_examples`` documents, sampled by id hash.

    Null ids, labels other than 0 and 1, and ids with conflicting labels are excluded.
    Documents that share an id are deduplicated, keeping the lexicographically smallest text.
    """
    if not 0 < max_examples <= MAX_EXAMPLES:
        raise ValueError(f"max_examples must be from 1 to {MAX_EXAMPLES}")
    valid_labels = (
        labels.select("doc_id", col(label_col).cast("int").alias("label"))
        .filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
        .select("doc_id", "label")
    )
    sampled_labels = hash_sample(valid_labels, ["doc_id"], max_examples)
    labelled_docs = docs.select("doc_id", valid_utf8_text().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    return labelled_docs.groupBy(
        col("doc_id").cast("long").alias("doc_id"), "label"
    ).agg(F.min("text").alias("text"))
