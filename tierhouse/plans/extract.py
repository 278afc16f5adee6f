"""Source-to-bronze extraction of selected columns, either in full or incrementally from a watermark."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tierhouse.functions.dates import (
    is_temporal,
    timestamp_ntz_literal,
    get_column_type,
)
from tierhouse.functions.names import ColumnNames, column, quote_all, resolve
from tierhouse.operators.staging import HEX_SUFFIX, normalize_columns
from tierhouse.sources.audit import LoadRun
from tierhouse.sources.warehouse import Warehouse

EXTRACT = "extract"


def modified_after(
    df: DataFrame, field: str, last_extract: datetime | None
) -> DataFrame:
    """Return the rows modified strictly after ``last_extract``.

    The column is compared without a cast so that the predicate is pushed down to files and databases.
    """
    data_type = get_column_type(df, field)
    if not is_temporal(df, field):
        raise ValueError(
            f"the incremental field {field} holds {data_type.simpleString()}, not dates or times"
        )
    return (
        df
        if last_extract is None
        else df.filter(
            column(field) > timestamp_ntz_literal(last_extract).cast(data_type)
        )
    )


def extract_incremental(
    warehouse: Warehouse,
    source: str,
    target: str,
    load_date: date,
    columns: ColumnNames = None,
    incremental_field: str | None = None,
    last_extract: datetime | None = None,
    date_column: str = "load_date",
) -> LoadRun:
    """Append an extract to a bronze table, adding the load date column unless the extract already has it.

    Without an ``incremental_field``, all rows are extracted. With one, only rows after ``last_extract`` are,
    and the run's ``load_time`` is the watermark for the next run. That watermark is committed to the bronze
    table atomically with the rows. The later of the committed watermark and ``last_extract`` is used, so a
    retry on any day creates no duplicates. A full extract replaces an earlier one with the same load date.
    """
    with warehouse.audit.record(EXTRACT, source, target) as run:
        df, bronze_table = warehouse.read(source), warehouse.table(target)
        selected_columns = resolve(df, columns) or df.columns
        modified_at, label = lit(None), "full"
        watermarks = dict(bronze_table.version.notes.get("reached", {}))
        watermark_key = f"{source} {incremental_field}".lower()
        if incremental_field:
            if watermark_key in watermarks:
                last_extract = max(
                    last_extract or datetime.min,
                    datetime.fromisoformat(watermarks[watermark_key]),
                )
            df = modified_after(df, incremental_field, last_extract)
            modified_at, label = column(incremental_field), f"after {last_extract}"
            run.load_time = last_extract
        df = df.select(
            *quote_all(selected_columns),
            modified_at.cast("timestamp_ntz").alias("elt_modified"),
        )
        if date_column.lower() not in map(str.lower, selected_columns):
            df, label = (
                df.withColumn(date_column, lit(f"{load_date:%Y%m%d}")),
                f"{load_date} {label}",
            )

        metrics = {"latest": F.max("elt_modified").cast("string")}
        draft = bronze_table.write(
            bronze_table.make_room_for(df),
            label,
            measures=metrics,
            unstored=["elt_modified"],
        )
        run.first_run = not bronze_table.exists
        if draft.measures["latest"]:
            watermarks[watermark_key] = draft.measures["latest"]
            run.load_time = datetime.fromisoformat(watermarks[watermark_key])
        if draft.row_count or run.first_run or not incremental_field:
            bronze_table.publish(
                draft,
                keep=bronze_table.sections_except([label]),
                notes={"reached": watermarks},
            )
        run.insert_count = draft.row_count
    return run


def extract_and_normalize(
    warehouse: Warehouse,
    source: str,
    target: str,
    source_types: Mapping[str, str],
    hex_suffix: str = HEX_SUFFIX,
) -> LoadRun:
    """Copy a legacy table into bronze, converting or dropping each column based on its source type."""
    with warehouse.audit.record(EXTRACT, source, target) as run:
        normalized_df = normalize_columns(
            warehouse.read(source), source_types, hex_suffix
        )
        run.insert_count = warehouse.overwrite_table(target, normalized_df)
    return run
