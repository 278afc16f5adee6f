"""Jobs that maintain the control tables of all workspaces."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tierhouse.functions.dates import parse_sheet_time
from tierhouse.operators import control
from tierhouse.plans.control import import_sheet_lines, merge_control, sync_watermarks
from tierhouse.plans.silver import BRONZE_TO_SILVER
from tierhouse.sources.inputs import read_control_sheet, read_input
from tierhouse.sources.warehouse import Warehouse

CONTROL_SHEET_SCHEMA = """
    workspace_id bigint, control_key int, active_ind int, src_server string, src_table string, src_columns string,
    tgt_table string, key_field string, last_extract timestamp_ntz
"""

# Deployment-specific naming rules: load groups by source system, silver table prefix replacements in
# order of precedence, and source systems exempt from renaming.
LOAD_GROUPS = {"sf": "SF_TABLES", "ns": "NS_TABLES"}
PREFIX_RULES = [("PMX_Fact", "pmx_fact_"), ("PMX_Dim", "pmx_dim_")]
EXEMPT_SYSTEMS = ["MKT"]


def _merge_sheets(
    spark: SparkSession, data_dir: str, source: str, target: str, merge: Callable
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    warehouse.overwrite_table(
        f"control.{target}", read_control_sheet(spark, data_dir, target)
    )
    warehouse.attach(f"sheet.{source}", read_control_sheet(spark, data_dir, source))
    merge_control(warehouse, f"sheet.{source}", f"control.{target}", merge)
    return warehouse.read(f"control.{target}")


def control_csv_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw control sheet lines into typed columns and flag each line as accepted or rejected."""
    warehouse = Warehouse.scratch(spark)
    lines_df = read_input(spark, data_dir, "landed_lines")
    warehouse.attach(
        "landed.control_csv",
        lines_df.filter("feed = 'control_csv'").select("line_id", "line"),
    )
    import_sheet_lines(
        warehouse, "landed.control_csv", "control.imported", CONTROL_SHEET_SCHEMA
    )
    imported_table = warehouse.table("control.imported")
    rejected_df = (
        imported_table.quarantine().read().selectExpr("line_id", "false AS accepted")
    )
    return rejected_df.unionByName(
        imported_table.read().withColumn("accepted", lit(True)),
        allowMissingColumns=True,
    )


def gold_control_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the uploaded gold sheet into the gold control table."""
    return _merge_sheets(spark, data_dir, "gold_upload", "gold", control.upsert_sheet)


def control_upsert_keep_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the uploaded extraction sheet on trimmed keys, preserving existing watermarks."""
    return _merge_sheets(
        spark, data_dir, "bronze_upload", "bronze", control.upsert_keep_watermark
    ).drop("loader")


def derive_enriched_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive an enriched-layer control row for each extracted table."""
    merge = partial(
        control.derive_enriched_control,
        database="Enriched_Lakehouse",
        load_groups=LOAD_GROUPS,
    )
    return _merge_sheets(spark, data_dir, "bronze", "enriched", merge).drop(
        "last_extract", "loader"
    )


def derive_silver_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a silver control row for each bronze table, applying the target naming conventions."""
    naming_rules = {
        "database": "SilverData",
        "schema": "dbo",
        "prefix_rules": PREFIX_RULES,
        "exempt_systems": EXEMPT_SYSTEMS,
    }
    merge = partial(control.derive_silver_control, **naming_rules)
    return _merge_sheets(spark, data_dir, "bronze", "silver", merge).drop("loader")


def advance_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the control table with each silver table's latest logged watermark."""
    warehouse = Warehouse.scratch(spark)
    sheet_df = read_control_sheet(spark, data_dir, "silver")
    warehouse.attach(
        "sheet.silver",
        sheet_df.withColumn("last_extract", parse_sheet_time(col("last_extract"))),
    )
    log_df = read_input(spark, data_dir, "load_log")
    sync_watermarks(
        warehouse, "sheet.silver", "control.silver", log_df, BRONZE_TO_SILVER
    )
    control_df = warehouse.read("control.silver")
    return control_df.select(
        "workspace_id", "control_key", "tgt_db", "tgt_table", "last_extract", "updated"
    )
