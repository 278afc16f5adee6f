"""Helpers for streaming from landing directories and replaying stored tables through them."""

from __future__ import annotations

from collections.abc import Callable
from itertools import zip_longest

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tierhouse.sources.scratch import new_scratch_path, write_pieces
from tierhouse.sources.storage import Storage
from tierhouse.sources.warehouse import Warehouse


def read_landing_stream(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Stream the Parquet files under ``path``. Rename a subdirectory into place to land a delivery atomically."""
    return spark.readStream.schema(schema).parquet(path, recursiveFileLookup=True)


def start(
    writer: DataStreamWriter, warehouse: Warehouse, target: str, every: str | None
) -> StreamingQuery:
    """Start a streaming query that checkpoints in the warehouse.

    ``every`` is the trigger interval, e.g. ``"5 minutes"``. If unset, the query processes available data and stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        writer.option("checkpointLocation", warehouse.folder(target, "_streams"))
        .trigger(**trigger)
        .start()
    )


def start_foreach_batch(
    stream_df: DataFrame,
    warehouse: Warehouse,
    target: str,
    every: str | None,
    process_batch: Callable[[DataFrame], object],
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each micro-batch. A restart may reprocess a batch."""
    return start(
        stream_df.writeStream.foreachBatch(lambda batch_df, _: process_batch(batch_df)),
        warehouse,
        target,
        every,
    )


class DeliveryReplay:
    """Split a table into numbered deliveries and land them one at a time to backfill or test a stream."""

    def __init__(self, rows: DataFrame, delivery_expr: Column):
        self._spark = rows.sparkSession
        self._schema = rows.schema
        scratch_path = new_scratch_path(self._spark, "replay")
        self._storage = Storage(self._spark, scratch_path)
        self.folder = f"{scratch_path}/landing"
        self._storage.make_folder(self.folder)
        self.pending = write_pieces(rows, delivery_expr, f"{scratch_path}/pending")
        if not self.pending:
            rows.write.parquet(f"{scratch_path}/empty")
            self.pending = {0: f"{scratch_path}/empty"}

    def stream(self) -> DataFrame:
        return read_landing_stream(self._spark, self.folder, self._schema)

    def land(self, delivery_number: int) -> None:
        self._storage.rename(
            self.pending.pop(delivery_number),
            f"{self.folder}/delivery-{delivery_number}",
        )


def run_replays(
    start_query: Callable[..., StreamingQuery], *replays: DeliveryReplay
) -> None:
    """Land each replay's next delivery and run the query to completion, repeating until none are pending."""
    for delivery_numbers in zip_longest(*(list(replay.pending) for replay in replays)):
        for replay, delivery_number in zip(replays, delivery_numbers):
            if delivery_number is not None:
                replay.land(delivery_number)
        start_query(*(replay.stream() for replay in replays)).awaitTermination()
