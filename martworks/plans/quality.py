"""Data quality checks for the warehouse sources and marts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.functions.columns import union_all
from martworks.jobs.quarantine import Quarantine
from martworks.operators.warehouse import quality, sketches
from martworks.operators.warehouse.models import LINES, ORDERS
from martworks.operators.warehouse.staging import STAGING_MODELS
from martworks.plans.inputs import read_staged
from martworks.sources.tables import read_table, read_tables
from martworks.storage.scratch import scratch_location
from martworks.storage.versioned import VersionedTable

GROWING_SOURCES = (
    "src_supplier",
    "src_customer",
    "src_part",
    "src_partsupp",
    "src_orders",
    "src_lineitem",
)


def source_key_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate source primary and foreign keys, store the violations, and summarize each check."""
    tables = {
        name: read_table(spark, data_dir, name) for name in ("nation", *GROWING_SOURCES)
    }
    violations = VersionedTable(spark, scratch_location(spark, "failing_keys"))
    violations.replace(quality.failing_keys(tables))
    return quality.summarize_key_checks(tables, violations.read())


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null counts and approximate distinct counts for each source column."""
    return union_all(
        sketches.profile_columns(read_table(spark, data_dir, name)).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in GROWING_SOURCES
    )


def line_items_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split line items into valid and quarantined rows, and return the quarantined rows."""
    quarantine = Quarantine(spark, scratch_location(spark, "checked_lines"), "reasons")
    lines, orders = read_tables(spark, data_dir, "src_lineitem", "src_orders")
    quarantine.add(quality.with_line_errors(lines, orders))
    return quarantine.quarantined().selectExpr(
        "orderkey AS order_id",
        "linenumber AS line_number",
        "partkey AS part_id",
        "suppkey AS supplier_id",
        "reasons",
    )


def order_total_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose recorded total does not match the sum of their line items."""
    return quality.find_order_total_mismatches(
        *read_staged(spark, data_dir, LINES, ORDERS)
    )


def mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each mart's net revenue with the source line items and explain any difference."""
    staged = dict(zip(STAGING_MODELS, read_staged(spark, data_dir, *STAGING_MODELS)))
    return quality.reconcile_marts(staged)
