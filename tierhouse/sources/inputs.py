"""Readers for raw warehouse inputs, stored as one ``<name>.parquet`` file or directory per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tierhouse.sources.storage import Storage

# Explicit schemas for the known inputs avoid a schema inference job on every read.
SCHEMAS = {
    "availability_history": """
        building_availability_id bigint, period_id bigint, from_date date, to_date date, price decimal(10,2),
        max_price decimal(10,2), effective_price decimal(10,2), max_effective_price decimal(10,2), load_date date""",
    "availability_periods": """
        building_availability_id bigint, period_id bigint, deposit decimal(10,2), enter_market date,
        exit_market date, days_on_market int, load_date date""",
    "rental_units": """
        unit_id bigint, property_id bigint, property_type string, floor_plan string, beds int, sqft int,
        load_date date""",
    "rental_properties": """
        property_id bigint, building_name string, lat double, lon double, street_address string, city string,
        state string, zip string, load_date date""",
    "comp_portfolio": "comp_id bigint, subject_id bigint, portfolio string, load_date date",
    "bronze_leases": """
        lease_id bigint, unit_id bigint, prior_lease_id bigint, resident string, status string, rent decimal(10,2),
        lease_start date, lease_end date, home_phone string, work_phone string, notes string, load_date string,
        batch_no int""",
    "crm_contacts": """
        contact_no bigint, company_id binary, full_name string, email string, phone string, badge binary,
        remarks string, prefs string, photo binary, org_node string, row_version binary, modified_at timestamp_ntz""",
    "landed_lines": "line_id bigint, feed string, load_date date, line string",
    "load_control": """
        workspace_id bigint, sheet string, control_key string, load_group string, active_ind int, src_system string,
        src_db string, src_schema string, src_table string, tgt_db string, tgt_schema string, tgt_table string,
        incremental_ind int, key_field string, incremental_field string, last_extract string, loader string""",
    "load_log": """
        run_id string, workspace_id bigint, process_name string, source_object string, target_object string,
        start_time timestamp_ntz, end_time timestamp_ntz, close_count bigint, insert_count bigint, first_run boolean,
        status string, load_time timestamp_ntz, error_class string, error_message string""",
    "column_catalog": """
        workspace_id bigint, table_schema string, table_name string, ordinal int, column_name string,
        data_type string, is_alias boolean""",
    "lake_files": """
        workspace_id bigint, folder string, path string, listing string, size_bytes bigint, row_count bigint,
        modified_at timestamp_ntz""",
}
SUFFIX = ".parquet"
LEDGER_FEEDS = ["erp_east__ledger", "erp_west__ledger", "erp_north__ledger"]


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{folder}/{name}{SUFFIX}")


def read_control_sheet(spark: SparkSession, folder: str, *sheets: str) -> DataFrame:
    """Read the rows of the given sheets (control tables and uploads) from ``load_control``."""
    return (
        read_input(spark, folder, "load_control")
        .filter(col("sheet").isin(*sheets))
        .drop("sheet")
    )


def read_catalog(spark: SparkSession, folder: str, table_schema: str) -> DataFrame:
    """Read the column catalog for the ``source``, ``staging`` or ``gold`` tables."""
    return read_input(spark, folder, "column_catalog").filter(
        col("table_schema") == table_schema
    )


def list_input_names(spark: SparkSession, folder: str) -> list[str]:
    return [
        name.removesuffix(SUFFIX)
        for name in Storage(spark, folder).names(folder)
        if name.endswith(SUFFIX)
    ]
