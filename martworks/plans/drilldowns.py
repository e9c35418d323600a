"""Drill-down queries that each isolate one join, aggregation or measure used by the marts.

Use them to inspect the underlying rows and intermediate values when debugging a mart metric.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.functions import measures
from martworks.functions.columns import cast_decimals_to_double, alias_columns
from martworks.operators.skew import skew_aware_join
from martworks.operators.warehouse.models import (
    CUSTOMERS,
    LINES,
    NATIONS,
    OFFERS,
    ORDERS,
    PARTS,
    REGIONS,
)
from martworks.operators.warehouse.sales import (
    PART_SUPPLIER_KEY,
    aggregate_lines,
    aggregate_offers,
    join_orders_with_totals,
    with_geography,
)
from martworks.plans.inputs import read_staged

LINE = ["order_id", "line_number"]


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_staged(spark, data_dir, LINES)[0]


def lines_with_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join line items to orders to add the customer ID and order date."""
    lines, orders = read_staged(spark, data_dir, LINES, ORDERS)
    return lines.join(orders, "order_id").select(*LINE, "customer_id", "order_date")


def customer_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return nation and region names for customers that match both dimensions."""
    enriched = with_geography(
        *read_staged(spark, data_dir, CUSTOMERS, NATIONS, REGIONS)
    )
    return enriched.select("customer_id", "nation_name", "region_name")


def lines_with_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line items that match an offer, with the offer count (the marts' join fan-out)."""
    lines, offers = read_staged(spark, data_dir, LINES, OFFERS)
    return skew_aware_join(
        lines, aggregate_offers(offers, *PART_SUPPLIER_KEY), PART_SUPPLIER_KEY
    ).select(*LINE, *PART_SUPPLIER_KEY, "offer_count")


def customer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders, non-empty orders and line items per customer; null if there are no orders."""
    lines, orders, customers = read_staged(spark, data_dir, LINES, ORDERS, CUSTOMERS)
    counts = alias_columns(
        orders=F.count("*"), with_lines=F.count("line_count"), lines=F.sum("line_count")
    )
    activity = (
        join_orders_with_totals(lines, orders, "left")
        .groupBy("customer_id")
        .agg(*counts)
    )
    return customers.select("customer_id").join(activity, "customer_id", "left")


def offer_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matching line items per offer; null for offers with no sales."""
    lines, offers = read_staged(spark, data_dir, LINES, OFFERS)
    return skew_aware_join(
        offers, aggregate_lines(lines, *PART_SUPPLIER_KEY), PART_SUPPLIER_KEY, "left"
    ).select(*PART_SUPPLIER_KEY, "line_count")


def orders_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by status and priority, without normalizing the source values."""
    (orders,) = read_staged(spark, data_dir, ORDERS)
    return orders.groupBy("order_status", "order_priority").agg(
        F.count("*").alias("order_count")
    )


def line_counts_by_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count line items per order, both in total and with a non-null line number, as the marts do."""
    totals = aggregate_lines(_lines(spark, data_dir), "order_id")
    return totals.select("order_id", "line_count", "line_item_count")


def variety_by_ship_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact distinct counts of orders, parts and suppliers per ship mode."""
    entities = ("order", "part", "supplier")
    counts = [
        F.count_distinct(f"{entity}_id").alias(f"{entity}s") for entity in entities
    ]
    return _lines(spark, data_dir).groupBy("ship_mode").agg(*counts)


def totals_by_ship_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum quantity and revenue per ship mode, before joins drop unmatched line items."""
    return cast_decimals_to_double(
        aggregate_lines(_lines(spark, data_dir), "ship_mode")
    )


def means_by_ship_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average line item quantity, price and discount per ship mode."""
    means = [
        measures.mean(c).alias(f"avg_{c}")
        for c in ("quantity", "extended_price", "discount")
    ]
    return _lines(spark, data_dir).groupBy("ship_mode").agg(*means)


def order_ranges_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the min and max order date and total price for each customer with orders."""
    (orders,) = read_staged(spark, data_dir, ORDERS)
    min_max_exprs = alias_columns(
        first_order_date=F.min("order_date"),
        last_order_date=F.max("order_date"),
        least_total=F.min("total_price"),
        greatest_total=F.max("total_price"),
    )
    return cast_decimals_to_double(orders.groupBy("customer_id").agg(*min_max_exprs))


def incidents_by_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late and returned line items per supplier."""
    late_count = F.count_if(measures.is_late())
    returned_count = F.count_if(measures.is_returned())
    return (
        _lines(spark, data_dir)
        .groupBy("supplier_id")
        .agg(*alias_columns(late=late_count, returned=returned_count))
    )


def incident_rates_by_ship_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the late delivery and return rates of line items per ship mode."""
    rates = alias_columns(
        late_rate=measures.safe_divide(F.count_if(measures.is_late()), F.count("*")),
        return_rate=measures.safe_divide(
            F.count_if(measures.is_returned()), F.count("*")
        ),
    )
    return _lines(spark, data_dir).groupBy("ship_mode").agg(*rates)


def line_net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line item's discounted price."""
    amount = measures.net_revenue().cast("double").alias("net_revenue")
    return _lines(spark, data_dir).select(*LINE, amount)


def line_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line item's discounted price including tax."""
    amount = measures.total_with_tax().cast("double").alias("total_with_tax")
    return _lines(spark, data_dir).select(*LINE, amount)


def offer_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retail price minus supply cost for each offer with a matching part."""
    offers, parts = read_staged(spark, data_dir, OFFERS, PARTS)
    margin = measures.margin().cast("double").alias("margin")
    return offers.join(parts, "part_id").select(*PART_SUPPLIER_KEY, margin)


def line_delivery_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line item's transit days and days past the commit date (negative if early)."""
    duration_cols = alias_columns(
        transit_days=measures.days_between("ship_date", "receipt_date"),
        days_late=measures.days_between("commit_date", "receipt_date"),
    )
    return _lines(spark, data_dir).select(*LINE, *duration_cols)


def line_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each line item's delivery and return status as the shipping mart does.

    A null date counts as on time, and a null return flag as not returned.
    """
    status_cols = alias_columns(
        delivery=F.when(measures.is_late(), "late").otherwise("on time"),
        disposition=F.when(measures.is_returned(), "returned").otherwise("kept"),
    )
    return _lines(spark, data_dir).select(*LINE, *status_cols)


def line_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each line item's quantity, price, discount and tax to double, the marts' output type."""
    amount_cols = ["quantity", "extended_price", "discount", "tax"]
    return cast_decimals_to_double(_lines(spark, data_dir).select(*LINE, *amount_cols))


def line_unit_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line item's unit price; null where the quantity is zero."""
    unit_price = measures.safe_divide("extended_price", "quantity").alias("unit_price")
    return _lines(spark, data_dir).select(*LINE, unit_price)


def part_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold and net revenue per part; zero for parts with no sales."""
    lines, parts = read_staged(spark, data_dir, LINES, PARTS)
    parts_with_sales = parts.join(aggregate_lines(lines, "part_id"), "part_id", "left")
    totals = [
        measures.coalesce_zero(name).alias(name)
        for name in ("total_quantity", "net_revenue")
    ]
    return cast_decimals_to_double(parts_with_sales.select("part_id", *totals))
