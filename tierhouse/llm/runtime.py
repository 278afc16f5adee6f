"""Spark runtime helpers for the corpus operators: materialization and size-bounded Arrow batches."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import pairwise
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tierhouse.llm.columns import valid_utf8_text
from tierhouse.sources.scratch import materialize, materialize_measured

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Vectorized code holds several per-word arrays in memory, so batches are processed in slices of about this size.
SLICE_BYTES = 1024**2


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_value)


def store(rows: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame to shared storage and read it back. Its shuffle files are cleaned up immediately."""
    with _shuffle_cleanup_enabled(rows.sparkSession):
        return materialize(rows, label)


def materialize_with_metrics(
    rows: DataFrame, label: str, /, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame like :func:`store` and compute named aggregates in the same pass."""
    with _shuffle_cleanup_enabled(rows.sparkSession):
        return materialize_measured(rows, label, **measures)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def ship_package_to_workers(spark: SparkSession) -> None:
    """Add the project root to the workers' ``PYTHONPATH`` so they can import this package from a source checkout."""
    environment = spark.sparkContext.environment
    root = str(Path(__file__).resolve().parents[2])
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])


def iter_slices(values: pa.Array, target_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of about ``target_size`` bytes (for strings) or elements (for lists), never splitting a value."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    slice_ids = (
        np.cumsum(lengths.fill_null(0).to_numpy(), dtype=np.int64) // target_size
    )
    for start, end in pairwise(
        [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(values)]
    ):
        yield slice(start, end)


def sliced_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    target_size: int = SLICE_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that splits each batch with :func:`iter_slices` and applies ``func`` to each slice."""
    ship_package_to_workers(spark)

    @arrow_udf(return_type)
    def apply_in_slices(values: pa.Array) -> pa.Array:
        result = pa.concat_arrays(
            [func(values[row_slice]) for row_slice in iter_slices(values, target_size)]
        )
        pa.default_memory_pool().release_unused()
        return result

    # Mark as nondeterministic so Spark does not inline the UDF into a downstream filter and evaluate it twice.
    return apply_in_slices.asNondeterministic()


def count_over_corpus(
    docs: DataFrame, count_func: Callable[[pa.Array], np.ndarray], n_counters: int
) -> np.ndarray:
    """Apply ``count_func`` to each slice of texts and sum its ``n_counters`` counts across the corpus."""
    ship_package_to_workers(docs.sparkSession)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_counters, np.int64)
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                counts += count_func(batch["text"][row_slice])
        yield pa.record_batch(
            {"counter": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = docs.select(valid_utf8_text().alias("text")).mapInArrow(
        count_partition, "counter long, count long"
    )
    merged_counts = (
        partial_counts.groupBy("counter").agg(F.sum("count").alias("count")).toArrow()
    )
    totals = np.zeros(n_counters, np.int64)
    totals[merged_counts["counter"].to_numpy()] = merged_counts["count"].to_numpy()
    return totals
