"""Aggregations over ledger records ingested as JSON from multiple source systems."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_distinct,
    lit,
    lower,
    struct,
    when,
)

from tierhouse.sources.json_lines import field_value, is_number_field, parse_objects

AMOUNT_PATTERN = r"\A-?[0-9]{1,12}\.[0-9]{2}\z"


def compute_payee_totals(lines: DataFrame) -> DataFrame:
    """Return entry count, feed count and total amount per lowercased payee, using each entry's latest record.

    Only amounts sent as strings with two decimal places are summed. JSON numbers are excluded from
    the total because they may have lost precision in an upstream floating-point conversion.
    """
    amount = field_value("amount")
    is_valid_amount = amount.rlike(AMOUNT_PATTERN) & ~is_number_field("amount")
    entry_version = struct(
        "load_date",
        "line_id",
        field_value("payee").alias("payee"),
        when(is_valid_amount, amount.try_cast("decimal(18,2)")).alias("amount"),
    )
    latest_entries = (
        parse_objects(lines)
        .select("feed", field_value("id").alias("id"), entry_version.alias("entry"))
        .filter("id IS NOT NULL")
        .groupBy("feed", "id")
        .agg(F.max("entry").alias("entry"))
    )
    return latest_entries.groupBy(lower("entry.payee").alias("payee")).agg(
        count("*").alias("entries"),
        count_distinct("feed").alias("source_systems"),
        coalesce(F.sum("entry.amount"), lit(0)).alias("total_amount"),
    )
