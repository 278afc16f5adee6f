"""Skew-resistant joins that stay parallel when one key holds a large share of the rows.

:func:`lookup_join` relies on adaptive query execution (AQE) to split skewed partitions, which suits distinct
or aggregated rows. However, AQE measures skew in compressed bytes, so it can miss highly compressible
duplicates. Raw rows therefore go through :func:`salted_join`, which detects skew by row count.

Each join has the same logical plan at any input size. Broadcast decisions are left to Spark.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from tierhouse.functions.dates import get_column_type
from tierhouse.functions.hashing import fingerprint
from tierhouse.functions.names import any_null, quote, quote_all

JoinKeys = Sequence[str] | Mapping[str, str]

# A key is hot if it would fill a shuffle partition by itself and meets both of these minimums.
MIN_HOT_SHARE = 0.001
MIN_HOT_ROWS = 10_000
# Sampling fraction for hot key detection. The join itself still processes all rows.
PROBE_FRACTION = 0.05
# Sketches are first merged in this many groups, so that no single task merges all sketches of a large scan.
SKETCH_MERGE_GROUPS = 256
# Target minimum and maximum number of rows per task.
MIN_TASK_ROWS = 25_000
MAX_TASK_ROWS = 1_000_000


def _normalize_join_keys(on: JoinKeys) -> dict[str, str]:
    return dict(on) if isinstance(on, Mapping) else {name: name for name in on}


def lookup_join(
    rows: DataFrame,
    other: DataFrame,
    on: JoinKeys,
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Equi-join ``rows`` to a per-key aggregate while keeping the join eligible for AQE skew handling.

    Spark splits a skewed join partition only if both inputs come directly from a shuffle and nothing
    downstream depends on the join's partitioning. An aggregation on the same key directly before or
    after a plain join prevents this. Null-safe equality partitions on different expressions than the
    aggregation, which forces separate shuffles for this join. Spark still broadcasts ``other``
    instead if it is small enough.

    ``on`` lists shared join keys, or maps key columns in ``rows`` to those in ``other``. The result has
    the columns of ``rows`` followed by the non-key columns of ``other``.
    """
    key_map = _normalize_join_keys(on)
    aliases = {
        right_key: f"elt_key_{i}" for i, right_key in enumerate(key_map.values())
    }
    if not nulls_match:
        other = other.filter(~any_null(aliases))
    condition = " AND ".join(
        f"{quote(left_key)} <=> {aliases[right_key]}"
        for left_key, right_key in key_map.items()
    )
    return rows.join(other.withColumnsRenamed(aliases), expr(condition), how).drop(
        *aliases.values()
    )


def filter_by_batch_keys(
    table: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Semi-join the table to the batch's keys. If Spark broadcasts the batch, unmatched rows are never shuffled."""
    return table.join(batch.select(*quote_all(keys)), list(keys), "left_semi")


def sketch_merge_group() -> Column:
    """Return the grouping column for the first stage of a two-stage sketch merge."""
    return (spark_partition_id() % SKETCH_MERGE_GROUPS).alias("elt_group")


def find_frequent_values(rows: DataFrame, value: Column, min_share: float) -> DataFrame:
    """Return ``item``, ``count`` and ``total`` for values, including null, estimated to reach ``min_share`` of the rows.

    The count error is less than a fifth of that share. There are at most ``1 / min_share`` results.
    """
    top_k = math.ceil(1 / min_share)
    max_items_tracked = 20 * top_k
    sketches = (
        rows.select(value.alias("value"))
        .groupBy(sketch_merge_group())
        .agg(
            expr(f"approx_top_k_accumulate(value, {max_items_tracked}) AS sketch"),
            F.count("*").alias("size"),
        )
    )
    # Group by a constant so that empty input yields no rows; approx_top_k_combine cannot handle empty input.
    merged = sketches.groupBy(lit(True)).agg(
        expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        F.sum("size").alias("total"),
    )
    top_values = merged.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {top_k}))", "total"
    )
    return top_values.filter(col("count") >= col("total") * min_share)


def _get_num_salts(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(rows: DataFrame, row_count: int) -> int:
    """Estimate the task count for ``row_count`` rows, so that larger inputs get more tasks instead of larger ones.

    AQE sizes partitions by compressed bytes, which are a poor estimate of memory use when rows are similar.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(
        1, min(cores, row_count // MIN_TASK_ROWS), math.ceil(row_count / MAX_TASK_ROWS)
    )


def hot_key_threshold(rows: DataFrame, row_count: float) -> float:
    """Return how many of ``row_count`` rows a key needs to be hot. At most ``1 / MIN_HOT_SHARE`` keys can qualify."""
    return max(
        row_count / _get_num_salts(rows), row_count * MIN_HOT_SHARE, MIN_HOT_ROWS
    )


def hot_keys(rows: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return fingerprints of the keys worth salting. Sampling error affects only partitioning, never results."""
    observation = Observation()
    sample = rows.sample(PROBE_FRACTION, seed=0).select(
        fingerprint(rows, keys).alias("key")
    )
    counts = (
        sample.observe(observation, expr("count(*) AS size")).groupBy("key").count()
    )
    top_keys = (
        counts.orderBy(desc("count"))
        .limit(min(_get_num_salts(rows), round(1 / MIN_HOT_SHARE)))
        .collect()
    )
    if not top_keys:
        return []
    threshold = hot_key_threshold(rows, observation.get["size"] / PROBE_FRACTION)
    return [key for key, count in top_keys if count / PROBE_FRACTION >= threshold]


def is_hot_key(rows: DataFrame, keys: Sequence[str], hot: Sequence[int]) -> Column:
    """Return a predicate matching all rows of the :func:`hot_keys`. The rows of any other key fit in one task.

    Equal keys with a collation or nested floats may have different fingerprints, so any hot key then marks all rows as hot.
    """
    if hot and not any(
        re.search(
            "collate|<.*(float|double)", get_column_type(rows, key).simpleString()
        )
        for key in keys
    ):
        return fingerprint(rows, keys).isin(*hot)
    return lit(bool(hot))


def partition_salt(rows: DataFrame, keys: Sequence[str], hot: Sequence[int]) -> Column:
    """Return a salt derived from the input partition ID for hot keys, and 0 for all other keys.

    This distributes even exact duplicates and is deterministic across task retries.
    """
    return when(
        fingerprint(rows, keys).isin(*hot),
        expr(f"spark_partition_id() % {_get_num_salts(rows)}"),
    ).otherwise(0)


def _explode_salts(rows: DataFrame, keys: Sequence[str], hot: Sequence[int]) -> Column:
    max_salt = when(
        fingerprint(rows, keys).isin(*hot), _get_num_salts(rows) - 1
    ).otherwise(0)
    return explode(sequence(lit(0), max_salt))


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    on: JoinKeys,
    how: str = "left",
    nulls_match: bool = False,
    *,
    hot: Sequence[int] | None = None,
    many: bool | Sequence[int] = False,
    also: Sequence[str] = (),
) -> DataFrame:
    """Run a :func:`lookup_join` that salts the hot keys of ``rows``, replicating only their matches in ``other``.

    Pass precomputed :func:`hot_keys` as ``hot`` to avoid a scan. Inner and left joins can also salt keys
    that are hot in ``other``: list them in ``many``, or set it to true to detect them.
    Without ``many``, ``also`` can list additional join keys, which are ignored for hot key detection.
    """
    key_map = _normalize_join_keys(on)
    left_keys = list(key_map)
    right_keys = list(key_map.values())
    left_hot = hot_keys(rows, left_keys) if hot is None else hot
    right_hot = (
        hot_keys(other.filter(~any_null(right_keys)), right_keys)
        if many is True
        else many or []
    )
    if (left_hot or right_hot) and not all(
        _keys_hash_compatible(rows, other, *key_pair) for key_pair in key_map.items()
    ):
        left_hot = right_hot = []
    key_map |= _normalize_join_keys(also)
    if left_hot:
        rows = rows.withColumn("elt_salt", partition_salt(rows, left_keys, left_hot))
        other = other.withColumn(
            "elt_salt", _explode_salts(other, right_keys, left_hot)
        )
        key_map["elt_salt"] = "elt_salt"
    if not right_hot:
        return lookup_join(rows, other, key_map, how, nulls_match).drop("elt_salt")
    rows = rows.withColumn("elt_slice", _explode_salts(rows, left_keys, right_hot))
    other = other.withColumns(
        {
            "elt_slice": partition_salt(other, right_keys, right_hot),
            "elt_found": lit(True),
        }
    )
    joined = lookup_join(
        rows, other, {**key_map, "elt_slice": "elt_slice"}, how, nulls_match
    )
    # A key that is hot on the right always has matches, so drop its unmatched replicas as salting artifacts.
    should_keep = col("elt_found").isNotNull() | ~fingerprint(joined, left_keys).isin(
        *right_hot
    )
    return joined.filter(should_keep).drop("elt_salt", "elt_slice", "elt_found")


def _keys_hash_compatible(
    rows: DataFrame, other: DataFrame, left_key: str, right_key: str
) -> bool:
    """Check that equal keys have equal fingerprints, which is not guaranteed with differing types or with collations."""
    key_type = get_column_type(rows, left_key).simpleString()
    return (
        key_type == get_column_type(other, right_key).simpleString()
        and "collate" not in key_type
    )
