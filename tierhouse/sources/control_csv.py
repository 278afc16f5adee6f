"""Read manually maintained CSV control sheets against a declared schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    lit,
    nullif,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    when,
)
from pyspark.sql.types import DataType, IntegralType, StructType, TimestampNTZType

from tierhouse.functions.dates import parse_sheet_time
from tierhouse.functions.names import column

# All supported control columns. A sheet needs only the columns that its loads use.
CONTROL_SCHEMA = """
    workspace_id bigint, control_key string, load_group string, active_ind int, src_system string,
    src_db string, src_schema string, src_table string, src_columns string,
    stg_db string, stg_schema string, stg_table string, tgt_db string, tgt_schema string, tgt_table string,
    incremental_ind int, key_field string, incremental_field string, last_extract timestamp_ntz, loader string,
    load_date_col string, hash_col string, valid_from_col string, valid_to_col string, is_current_col string,
    sk_col string
"""

# Alternative headers that existing sheets use for these columns. The first match takes precedence.
HEADER_ALIASES = {
    "control_key": ["elt_pipeline_dk", "etl_pipeline_dk"],
    "load_group": ["elt_pipeline_group", "etl_pipeline_group", "ctrl_pipeline_group"],
    "active_ind": ["elt_pipeline_active_ind", "etl_pipeline_active_ind"],
    "src_system": ["src_system_abbr"],
    "src_db": ["src_db_name"],
    "src_schema": ["src_schema_name"],
    "src_table": ["src_table_name"],
    "src_columns": ["src_column_list1"],
    "stg_db": ["stg_db_name"],
    "stg_schema": ["stg_schema_name"],
    "stg_table": ["stg_table_name"],
    "tgt_db": ["tgt_db_name", "fin_db_name"],
    "tgt_schema": ["tgt_schema_name", "fin_schema_name"],
    "tgt_table": ["tgt_table_name", "fin_table_name"],
    "key_field": ["key_field1", "natural_keys"],
    "incremental_field": ["incremental_field1"],
    "last_extract": ["src_last_extract_dtm"],
    "loader": ["fin_sql_proc_name", "sql_procedure_name"],
}
# Header of the overflow column for long source column lists.
EXTRA_COLUMNS_HEADER = "src_column_list2"

BYTE_ORDER_MARK = "\ufeff"
# Matches one CSV field: either quoted with embedded quotes doubled, or unquoted with no commas or quotes.
CSV_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^,"]*+'


def _try_cast_cell(raw_value: Column, data_type: DataType) -> Column:
    """Cast a cell to its declared type, returning null if it cannot be parsed."""
    if isinstance(data_type, TimestampNTZType):
        return parse_sheet_time(raw_value)
    if isinstance(data_type, IntegralType):
        return when(raw_value.rlike(r"\A[0-9]+\z"), raw_value.try_cast(data_type))
    return raw_value.try_cast(data_type)


def scan_control_csv(
    spark: SparkSession, path: str, workspace_id: int = 0
) -> DataFrame:
    """Read a control sheet, matching columns by header name. Missing columns are null.

    A wrong field count or an unparseable cell fails the read, so that a load never silently loses its settings.
    """
    # With column pruning, the parser would skip unused fields and never validate the field count.
    raw_df = spark.read.option("columnPruning", False).csv(
        path, header=True, escape='"', mode="FAILFAST"
    )
    headers = {
        name.removeprefix(BYTE_ORDER_MARK).strip().lower(): name
        for name in raw_df.columns
    }
    columns = []
    for field in StructType.fromDDL(CONTROL_SCHEMA):
        matched_headers = [
            headers[name]
            for name in [field.name, *HEADER_ALIASES.get(field.name, [])]
            if name in headers
        ]
        raw_value = (
            column(matched_headers[0]) if matched_headers else lit(None).cast("string")
        )
        if field.name == "src_columns" and EXTRA_COLUMNS_HEADER in headers:
            raw_value = nullif(
                concat_ws(",", raw_value, column(headers[EXTRA_COLUMNS_HEADER])),
                lit(""),
            )
        error = raise_error(
            concat(lit(f"cannot read {field.name} in {path}: "), raw_value)
        )
        columns.append(
            when(
                raw_value.isNotNull(),
                coalesce(_try_cast_cell(raw_value, field.dataType), error),
            ).alias(field.name)
        )
    return raw_df.select(*columns).fillna({"workspace_id": workspace_id})


def parse_sheet_lines(lines_df: DataFrame, schema: str) -> DataFrame:
    """Parse each ``line`` as a CSV record, adding an ``accepted`` flag and typed fields for accepted lines.

    Null, empty and header lines are skipped. Spark's CSV reader silently repairs stray quotes and missing
    fields; this parser requires exactly the declared fields, each well formed.
    """
    fields = StructType.fromDDL(schema)
    header = ",".join(fields.names)
    record_pattern = (
        rf"\A(?:{CSV_FIELD_PATTERN})(?:,(?:{CSV_FIELD_PATTERN})){{{len(fields) - 1}}}\z"
    )
    line = col("line")
    cells = regexp_extract_all(concat(lit(","), line), lit(f",({CSV_FIELD_PATTERN})"))
    records_df = lines_df.filter(
        ~line.isin("", header, BYTE_ORDER_MARK + header)
    ).withColumn(
        "elt_cells", when(line.rlike(record_pattern), transform(cells, _unquote_cell))
    )
    raw_values = {
        field.name: get("elt_cells", index) for index, field in enumerate(fields)
    }
    typed_df = records_df.withColumns(
        {
            field.name: _try_cast_cell(raw_values[field.name], field.dataType)
            for field in fields
        }
    )
    is_valid = col("elt_cells").isNotNull()
    for name, raw_value in raw_values.items():
        is_valid &= raw_value.isNull() | column(name).isNotNull()
    return typed_df.select(
        *lines_df.columns,
        is_valid.alias("accepted"),
        *(when(is_valid, column(name)).alias(name) for name in raw_values),
    )


def _unquote_cell(cell: Column) -> Column:
    unquoted = replace(regexp_replace(cell, r'\A"|"\z', ""), lit('""'), lit('"'))
    return when(~cell.isin("", '""'), unquoted)
