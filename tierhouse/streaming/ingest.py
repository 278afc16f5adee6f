"""Streaming ingestion of JSON lines from the landing zone into partitioned bronze storage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    expr,
    posexplode_outer,
    sort_array,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tierhouse.sources.json_lines import FIELD_NAMES, is_object, parse_objects
from tierhouse.sources.warehouse import Warehouse
from tierhouse.streaming.landing import start

ROUTED_SCHEMA = f"line_id bigint, line string, {FIELD_NAMES} array<string>, zone string, feed string, load_date date"


def ingest_lines_stream(
    lines_df: DataFrame,
    warehouse: Warehouse,
    target: str,
    feed_prefix: str = "",
    every: str | None = None,
) -> StreamingQuery:
    """Write each line to ``zone=bronze`` or ``zone=quarantine``, further partitioned by feed and load date.

    Both zones share one file sink, so each line is parsed once and committed exactly once.
    """
    parsed_df = parse_objects(lines_df.filter(col("feed").startswith(feed_prefix)))
    zone = when(is_object(), "bronze").otherwise("quarantine").alias("zone")
    routed_df = parsed_df.select(
        "line_id", "line", FIELD_NAMES, zone, "feed", "load_date"
    )
    writer = routed_df.writeStream.format("parquet").partitionBy(
        "zone", "feed", "load_date"
    )
    return start(
        writer.option("path", warehouse.folder(target)), warehouse, target, every
    )


def read_routed_lines(warehouse: Warehouse, target: str) -> DataFrame:
    """Read all lines committed by the stream. Filters on zone, feed and load date use partition pruning."""
    return warehouse.spark.read.schema(ROUTED_SCHEMA).parquet(warehouse.folder(target))


def summarize_feeds(routed_df: DataFrame) -> DataFrame:
    """Return accepted and quarantined line counts and observed column names per feed and load date."""
    line_counts_df = routed_df.groupBy("feed", "load_date", "zone", FIELD_NAMES).agg(
        count("*").alias("lines")
    )
    exploded_df = line_counts_df.select(
        "*", posexplode_outer(FIELD_NAMES).alias("at", "name")
    )
    # Count each line only at its first field to avoid double counting after the explode.
    return exploded_df.groupBy("feed", "load_date").agg(
        expr("sum(IF(zone = 'bronze' AND coalesce(at, 0) = 0, lines, 0)) AS accepted"),
        expr("sum(IF(zone = 'quarantine', lines, 0)) AS quarantined"),
        array_join(sort_array(collect_set("name")), ",").alias("column_names"),
    )
