"""Intermediate results, stored in the shared checkpoint directory so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, lit

from tierhouse.session import create_local_df
from tierhouse.sources.storage import COMPRESSION, Storage

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
SPLIT_COLUMN = "elt_piece"


class SplitResult(NamedTuple):
    """One materialized DataFrame per group, plus the rows that matched no group."""

    groups: dict[str, DataFrame]
    rest: DataFrame


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tierhouse-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/tierhouse/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write rows to Parquet and read them back, truncating lineage and giving Spark accurate size statistics."""
    folder = new_scratch_path(rows.sparkSession, label)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize_measured(
    rows: DataFrame, label: str, /, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize rows and compute named aggregate metrics in the same pass."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(expr.alias(name) for name, expr in measures.items())
    )
    return materialize(observed_df, label), observation.get


def write_pieces(rows: DataFrame, piece: Column, folder: str) -> dict[int, str]:
    """Write rows in one pass, partitioned by the integer ``piece``, and return partition paths by ascending ID."""
    rows.withColumn(SPLIT_COLUMN, piece).write.partitionBy(SPLIT_COLUMN).parquet(
        folder, compression=COMPRESSION
    )
    subdirs = [
        name
        for name in Storage(rows.sparkSession, folder).names(folder)
        if name.startswith(SPLIT_COLUMN)
    ]
    return dict(
        sorted((int(name.partition("=")[2]), f"{folder}/{name}") for name in subdirs)
    )


def split_by(rows: DataFrame, group_key: Column, values: Sequence[str]) -> SplitResult:
    """Split rows in a single scan into one DataFrame per listed value, each reading only its own partition."""
    spark = rows.sparkSession
    lookup_df = create_local_df(
        spark, enumerate(values), "elt_number int, elt_value string"
    )
    indexed_df = rows.join(lookup_df, group_key == lookup_df["elt_value"], "left").drop(
        "elt_value"
    )
    paths = write_pieces(
        indexed_df.withColumnRenamed("elt_number", SPLIT_COLUMN),
        coalesce(SPLIT_COLUMN, lit(-1)),
        new_scratch_path(spark, "split"),
    )

    def read_partition(piece: int) -> DataFrame:
        return (
            spark.read.schema(rows.schema).parquet(paths[piece])
            if piece in paths
            else rows.limit(0)
        )

    return SplitResult(
        {name: read_partition(i) for i, name in enumerate(values)}, read_partition(-1)
    )
