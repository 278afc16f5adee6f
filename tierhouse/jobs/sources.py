"""Jobs that discover, extract, stage and union source tables, and compare their schemas."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_distinct, inline, lit, struct
from pyspark.sql.types import StructType

from tierhouse.functions.names import column, unescape_reserved_name, columns_except
from tierhouse.functions.schemas import conform_to_schema
from tierhouse.operators.unions import union_all
from tierhouse.plans import staging
from tierhouse.plans.extract import extract_and_normalize
from tierhouse.plans.staging import SourceModels, build_unions, stage_tables
from tierhouse.reports import catalog
from tierhouse.reports.ledger import compute_payee_totals
from tierhouse.session import create_local_df
from tierhouse.sources.inputs import LEDGER_FEEDS, read_catalog, read_input
from tierhouse.sources.json_lines import landed_tables
from tierhouse.sources.warehouse import Warehouse

# Source database types of the contact table's non-standard columns.
CONTACT_TYPES = {
    "company_id": "binary",
    "phone": "alias",
    "badge": "varbinary",
    "remarks": "ntext",
    "prefs": "xml",
    "photo": "image",
    "org_node": "hierarchyid",
    "row_version": "timestamp",
}
# Prefix the line metadata columns to avoid name collisions with payload fields.
LINE_COLUMNS = {
    "line_id": "elt_line_id",
    "feed": "elt_feed",
    "load_date": "elt_load_date",
}
PASSTHROUGH_COLUMNS = ("elt_line_id", "elt_load_date")
UNPIVOTED_SCHEMA = "line_id bigint, column_name string, model_name string, value string"
ERP_MODELS = (
    SourceModels("erp_east", split="__"),
    SourceModels("erp_west", remove="erp_west__"),
    SourceModels("erp_north", "erp_north__ledger", split="__"),
    SourceModels("erp_north", "erp_north__levy", suffix="_ref"),
)
LEDGER_UNION_SCHEMA = """
    line_id bigint, source_system string, load_date date, id string, account string, amount string, payee string,
    memo string, currency string, costcenter string
"""


def _load_erp_tables(warehouse: Warehouse, data_dir: str) -> Mapping[str, DataFrame]:
    """Return one DataFrame per landed ``erp`` feed, quarantining malformed lines."""
    lines = read_input(warehouse.spark, data_dir, "landed_lines").filter(
        col("feed").startswith("erp_")
    )
    tables, malformed_df = landed_tables(
        lines.withColumnsRenamed(LINE_COLUMNS), by="elt_feed", keep_group=False
    )
    warehouse.table("landed.erp").set_aside(malformed_df)
    return tables


def _unpivot_model(warehouse: Warehouse, model_name: str) -> DataFrame:
    """Unpivot a model into name/value rows, keeping nulls and restoring the original field names."""
    df = warehouse.read(model_name)
    field_structs = [
        struct(
            lit(unescape_reserved_name(name, ("", *PASSTHROUGH_COLUMNS))).alias("name"),
            column(name).alias("value"),
        )
        for name in columns_except(df, PASSTHROUGH_COLUMNS)
    ]
    unpivoted_df = df.select(
        "elt_line_id",
        inline(
            array(*field_structs).cast("array<struct<name: string, value: string>>")
        ),
    )
    return unpivoted_df.select("elt_line_id", "name", lit(model_name), "value")


def extract_normalized_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the legacy contact table into bronze, converting or dropping columns based on their source type."""
    warehouse = Warehouse.scratch(spark)
    warehouse.attach("crm.contacts", read_input(spark, data_dir, "crm_contacts"))
    extract_and_normalize(
        warehouse, "crm.contacts", "bronze.contacts", CONTACT_TYPES, hex_suffix="_hex"
    )
    return warehouse.read("bronze.contacts")


def extract_column_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which columns of each cataloged source table are kept, converted or dropped during extraction."""
    return catalog.build_extraction_plan(read_catalog(spark, data_dir, "source"))


def discover_source_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ``erp`` tables in the catalogs and derive their staging and union model names."""
    return catalog.discover_tables(read_catalog(spark, data_dir, "source"), "erp")


def stage_source_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each ``erp`` feed as its own table and return the unpivoted non-null values."""
    warehouse = Warehouse.scratch(spark)
    runs = stage_tables(warehouse, _load_erp_tables(warehouse, data_dir))
    unpivoted_df = union_all(
        [
            create_local_df(spark, [], UNPIVOTED_SCHEMA),
            *(_unpivot_model(warehouse, run.target_object) for run in runs),
        ]
    )
    return unpivoted_df.dropna(subset="value")


def build_source_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the ``erp`` tables with per-region naming rules, union them, and profile each model's columns."""
    warehouse = Warehouse.scratch(spark)
    tables = _load_erp_tables(warehouse, data_dir)
    model_configs = [
        config
        for config in ERP_MODELS
        if config.tables is None or config.tables in tables
    ]
    staging.build_source_models(
        warehouse,
        "erp",
        tables,
        model_configs,
        tag_column="origin",
        collation="UTF8_BINARY",
    )
    model_names = [*warehouse.list_tables("stg_"), *warehouse.list_tables("int_")]
    unpivoted_df = union_all(
        [
            create_local_df(spark, [], UNPIVOTED_SCHEMA),
            *(_unpivot_model(warehouse, name) for name in model_names),
        ]
    )
    return unpivoted_df.groupBy("model_name", "column_name").agg(
        count("*").alias("row_count"),
        count("value").alias("filled_rows"),
        count_distinct("value").alias("distinct_values"),
    )


def union_source_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union each entity shared by multiple ``erp`` regions and return the unioned ledger."""
    warehouse = Warehouse.scratch(spark)
    plan = build_unions(warehouse, "erp", _load_erp_tables(warehouse, data_dir))
    if "int_erp__ledger_all" not in plan.unions:
        return create_local_df(spark, [], LEDGER_UNION_SCHEMA)
    metadata_columns = {
        name: col(LINE_COLUMNS[name]) for name in ("line_id", "load_date")
    }
    return conform_to_schema(
        warehouse.read("int_erp__ledger_all").withColumns(metadata_columns),
        StructType.fromDDL(LEDGER_UNION_SCHEMA),
    )


def union_totals_ignoring_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the regional ledgers by payee, using case-insensitive but accent- and width-sensitive grouping."""
    return compute_payee_totals(
        read_input(spark, data_dir, "landed_lines").filter(
            col("feed").isin(LEDGER_FEEDS)
        )
    )


def schema_guard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each table's staging schema is compatible with an SCD2 upsert into gold."""
    return catalog.detect_schema_drift(
        read_catalog(spark, data_dir, "gold"), read_catalog(spark, data_dir, "staging")
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns that differ between gold tables and their staging tables."""
    return catalog.detect_column_drift(
        read_catalog(spark, data_dir, "gold"), read_catalog(spark, data_dir, "staging")
    )
