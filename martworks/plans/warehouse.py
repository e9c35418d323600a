"""Warehouse builds: single-model, full, scheduled and incremental."""

from datetime import date

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.functions.columns import union_all
from martworks.jobs.daily_run import DailyRun
from martworks.jobs.incremental_marts import (
    IncrementalCustomerValue,
    IncrementalOrderSummary,
)
from martworks.jobs.warehouse import Warehouse
from martworks.operators.warehouse.models import LINES, MARTS, SALES_INPUTS
from martworks.operators.warehouse.staging import STAGING_MODELS
from martworks.plans.inputs import read_staged
from martworks.storage.scratch import scratch_location

# Exclusive cutoff date for the initial load of the incremental marts.
INITIAL_LOAD_END = date(2023, 12, 1)
DRILL_FAILURE = "This publish is made to fail, to show that it leaves no trace"


def _build_and_read_model(spark: SparkSession, data_dir: str, model: str) -> DataFrame:
    warehouse = Warehouse.scratch(spark, data_dir)
    warehouse.build(model)
    return warehouse.read(model)


def stg_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and read the staging view of regions."""
    return _build_and_read_model(spark, data_dir, "stg_regions")


def stg_nations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and read the staging view of nations."""
    return _build_and_read_model(spark, data_dir, "stg_nations")


def stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and read the staging view of customers."""
    return _build_and_read_model(spark, data_dir, "stg_customers")


def stg_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and read the staging view of suppliers."""
    return _build_and_read_model(spark, data_dir, "stg_suppliers")


def stg_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and read the staging view of parts."""
    return _build_and_read_model(spark, data_dir, "stg_parts")


def stg_part_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and read the staging view of supplier offers."""
    return _build_and_read_model(spark, data_dir, "stg_part_suppliers")


def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and read the staging view of orders."""
    return _build_and_read_model(spark, data_dir, "stg_orders")


def stg_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and read the staging view of order lines."""
    return _build_and_read_model(spark, data_dir, "stg_line_items")


def revenue_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart of customers, orders and net revenue per region and nation."""
    return _build_and_read_model(spark, data_dir, "revenue_by_region")


def order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart of orders with their customer, geography and line totals."""
    return _build_and_read_model(spark, data_dir, "order_summary")


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart of spend, order frequency and purchase diversity per customer."""
    return _build_and_read_model(spark, data_dir, "customer_lifetime_value")


def shipping_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart of delivery times, late deliveries and returns per ship mode and nation."""
    return _build_and_read_model(spark, data_dir, "shipping_analysis")


def supplier_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart of orders, revenue, cost and stock for each supplier with sales."""
    return _build_and_read_model(spark, data_dir, "supplier_performance")


def part_pricing_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart of prices, margins, stock and sales per part category."""
    return _build_and_read_model(spark, data_dir, "part_pricing_analysis")


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all views and marts, and report the type, size and net revenue of each."""
    warehouse = Warehouse.scratch(spark, data_dir)
    warehouse.build()
    return warehouse.summary()


def _publish_two_versions(spark: SparkSession, data_dir: str) -> Warehouse:
    """Publish the marts from lines shipped before INITIAL_LOAD_END, then from all lines."""
    warehouse = Warehouse.scratch(spark, data_dir)
    warehouse.build(*STAGING_MODELS)
    initial_inputs = {
        LINES: warehouse.read(LINES).filter(F.col("ship_date") < INITIAL_LOAD_END)
    }
    warehouse.build_marts(initial_inputs)
    warehouse.build_marts()
    return warehouse


def mart_publish_versioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the marts twice, force a third publish to fail, and return the version history."""
    warehouse = _publish_two_versions(spark, data_dir)
    summary_df = warehouse.read("order_summary")
    failing_df = spark.range(1).select(
        F.raise_error(F.lit(DRILL_FAILURE)).alias("order_id")
    )
    try:
        warehouse.publish(
            "order_summary",
            union_all([summary_df, failing_df.filter("order_id IS NULL")]),
        )
    except SparkRuntimeException as error:
        if DRILL_FAILURE not in str(error):
            raise
    return warehouse.history()


def mart_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the marts twice and return the rows inserted, deleted or updated in version 2."""
    warehouse = _publish_two_versions(spark, data_dir)
    return union_all(warehouse.changes(mart, 1, 2) for mart in MARTS)


def warehouse_daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled job against an empty catalog and summarize the resulting contents."""
    daily_run = DailyRun(
        Warehouse.scratch(spark, data_dir), scratch_location(spark, "daily_run")
    )
    daily_run.run(f"scheduled__{date.today()}")
    return daily_run.overview()


def _split_initial_and_incremental(
    rows: DataFrame, date_column: str
) -> list[DataFrame]:
    is_initial_load = F.col(date_column) < INITIAL_LOAD_END
    return [
        rows.filter(is_initial_load),
        rows.filter(~is_initial_load | F.isnull(date_column)),
    ]


def order_summary_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order summary from lines shipped before INITIAL_LOAD_END, then upsert the rest."""
    lines, *dimensions = read_staged(spark, data_dir, *SALES_INPUTS)
    mart = IncrementalOrderSummary(
        scratch_location(spark, "order_summary"), *dimensions
    )
    for batch_id, batch_df in enumerate(
        _split_initial_and_incremental(lines, "ship_date")
    ):
        mart.merge(batch_df, batch_id)
    return mart.read()


def customer_value_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load customer lifetime values from orders before INITIAL_LOAD_END, then upsert the rest."""
    lines, orders, *dimensions = read_staged(spark, data_dir, *SALES_INPUTS)
    mart = IncrementalCustomerValue(
        scratch_location(spark, "customer_value"), *dimensions
    )
    for batch_id, batch_df in enumerate(
        _split_initial_and_incremental(orders, "order_date")
    ):
        mart.merge(lines, batch_df, batch_id)
    return mart.read()
