"""Dashboard reports on revenue, customers, suppliers and deliveries."""

from pyspark.sql import DataFrame, SparkSession

from martworks.operators.warehouse import revenue_reports, sketches, supply_reports
from martworks.operators.warehouse.models import (
    CUSTOMERS,
    LINES,
    NATIONS,
    OFFERS,
    ORDERS,
    PARTS,
    SALES_INPUTS,
    SUPPLIERS,
)
from martworks.plans.inputs import read_staged
from martworks.storage.scratch import scratch_location
from martworks.storage.versioned import VersionedTable


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, orders and customers by region, nation and year, with subtotals."""
    return revenue_reports.compute_revenue_rollup(
        *read_staged(spark, data_dir, *SALES_INPUTS)
    )


def revenue_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue per nation, with year-to-date and same-month-last-year values."""
    inputs = read_staged(spark, data_dir, LINES, ORDERS, CUSTOMERS, NATIONS)
    return revenue_reports.compute_monthly_revenue_trend(*inputs)


def top_customers_by_nation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by revenue in each nation, with their revenue share."""
    inputs = read_staged(spark, data_dir, LINES, ORDERS, CUSTOMERS, NATIONS)
    return revenue_reports.get_top_customers_by_nation(*inputs)


def dashboard_top_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top orders by net revenue, up to the dashboard row limit."""
    return revenue_reports.get_top_orders(*read_staged(spark, data_dir, *SALES_INPUTS))


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and cumulative revenue per customer for monthly first-order cohorts."""
    return revenue_reports.build_customer_cohorts(
        *read_staged(spark, data_dir, LINES, ORDERS, CUSTOMERS)
    )


def order_value_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each nation's mean and median order value with the mart's line-weighted mean."""
    return revenue_reports.compute_order_value_stats(
        *read_staged(spark, data_dir, *SALES_INPUTS)
    )


def revenue_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write sketches per nation and month, then estimate distinct counts from the sketches only."""
    sketch_table = VersionedTable(spark, scratch_location(spark, "reach_summaries"))
    sketch_table.replace(
        sketches.build_monthly_reach_sketches(
            *read_staged(spark, data_dir, *SALES_INPUTS)
        )
    )
    return sketches.estimate_reach_by_region(sketch_table.read())


def supplier_stock_per_offer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute supply cost, stock and unsold stock per supplier, counting each offer once."""
    inputs = read_staged(spark, data_dir, LINES, OFFERS, SUPPLIERS)
    return supply_reports.compute_supplier_stock(*inputs)


def part_pricing_per_part(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute prices, margins, stock and sales per part category, unweighted by sales volume."""
    return supply_reports.compute_unweighted_part_pricing(
        *read_staged(spark, data_dir, LINES, OFFERS, PARTS)
    )


def supplier_delivery_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each supplier's late delivery rate with the expected rate for its ship mode mix."""
    lines, suppliers = read_staged(spark, data_dir, LINES, SUPPLIERS)
    return supply_reports.build_supplier_delivery_scorecard(lines, suppliers)


def cheapest_supplier_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute potential savings per part from always using the cheapest in-stock supplier."""
    return supply_reports.compute_cheapest_supplier_savings(
        *read_staged(spark, data_dir, LINES, OFFERS)
    )


def delivery_days_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute p50, p90 and p99 transit days per ship mode and customer region."""
    return supply_reports.compute_delivery_days_quantiles(
        *read_staged(spark, data_dir, *SALES_INPUTS)
    )
