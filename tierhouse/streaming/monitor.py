"""Streaming run metrics computed from the audit log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from tierhouse.reports.runs import aggregate_hourly_metrics
from tierhouse.sources.warehouse import Warehouse
from tierhouse.streaming.inbox import Inbox
from tierhouse.streaming.landing import start_foreach_batch


def load_monitor_stream(
    audit_log_df: DataFrame, warehouse: Warehouse, target: str, every: str | None = None
) -> StreamingQuery:
    """Maintain a table of hourly run, failure and inserted row counts per load type.

    Each run is counted once, even with late or duplicate records. The monitor does not audit its own
    runs, since that would create an infinite feedback loop.
    """

    def process_batch(batch_df: DataFrame) -> None:
        inbox = Inbox(warehouse, target)
        runs_df = inbox.receive(
            batch_df, expr("CAST(trunc(end_time, 'month') AS STRING)")
        )
        if runs_df is not None:
            existing_metrics_df = inbox.target.read() if inbox.target.exists else None
            inbox.deliver(
                aggregate_hourly_metrics(runs_df.filter("is_new"), existing_metrics_df),
                append=False,
            )

    projected_df = audit_log_df.select(
        "run_id", "process_name", "status", "insert_count", "end_time"
    )
    return start_foreach_batch(projected_df, warehouse, target, every, process_batch)
