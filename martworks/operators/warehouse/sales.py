"""Shared joins and intermediate aggregates used to build marts and reports.

All inputs are staging DataFrames. Orders, customers, suppliers, parts, nations and regions have
unique keys; lines and offers may have duplicates. Where the measures allow, the many side of a
join is pre-aggregated by join key, so a skewed order or customer enters the join as a single row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martworks.functions.columns import alias_columns
from martworks.functions.measures import net_revenue, sum_columns, total_with_tax

PART_SUPPLIER_KEY = ["part_id", "supplier_id"]
PART_CATEGORY_COLUMNS = ["part_type", "brand", "manufacturer", "container"]


def with_nation(df: DataFrame, nations: DataFrame) -> DataFrame:
    """Add `nation_name` by joining on `nation_id`, dropping unmatched rows."""
    return df.join(nations.select("nation_id", "nation_name"), "nation_id")


def with_geography(df: DataFrame, nations: DataFrame, regions: DataFrame) -> DataFrame:
    """Add `nation_name` and `region_name` by `nation_id`, dropping rows unmatched in either table.

    Spark broadcasts the two lookup tables automatically based on their size.
    """
    geography = nations.join(regions, "region_id").select(
        "nation_id", "nation_name", "region_name"
    )
    return df.join(geography, "nation_id")


def alias_geography_columns(prefix: str) -> list[Column]:
    """Return the geography columns aliased as `<prefix>_nation` and `<prefix>_region`."""
    return [
        F.col(f"{level}_name").alias(f"{prefix}_{level}")
        for level in ("nation", "region")
    ]


def aggregate_lines(lines: DataFrame, *keys: str) -> DataFrame:
    """Aggregate line counts and sums per key. Spark prunes any unused measures."""
    return lines.groupBy(*keys).agg(
        *alias_columns(
            line_count=F.count("*"),
            line_item_count=F.count("line_number"),
            total_quantity=F.sum("quantity"),
            gross_revenue=F.sum("extended_price"),
            net_revenue=F.sum(net_revenue()),
            total_with_tax=F.sum(total_with_tax()),
        )
    )


def join_orders_with_totals(
    lines: DataFrame, orders: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join orders with their line totals; `how="left"` keeps orders without lines."""
    return orders.join(aggregate_lines(lines, "order_id"), "order_id", how)


def aggregate_customer_sales(
    lines: DataFrame, orders: DataFrame, customers: DataFrame, **periods: Column
) -> DataFrame:
    """Aggregate order count, line count and net revenue by known customer and optional periods."""
    return (
        join_orders_with_totals(lines, orders)
        .groupBy("customer_id", *alias_columns(**periods))
        .agg(
            F.count("*").alias("order_count"),
            *sum_columns("line_count", "net_revenue"),
        )
        .join(customers, "customer_id")
    )


def join_lines_with_customers(
    lines: DataFrame, orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Add the order date, customer and nation to each line, dropping unmatched lines.

    Both joins read their inputs directly from a shuffle, so adaptive query execution (AQE) splits
    the skewed partition of a hot order or customer key.
    """
    customer_orders = orders.join(customers, "customer_id")
    return lines.join(
        customer_orders.select("order_id", "order_date", "customer_id", "nation_id"),
        "order_id",
    )


def margin_total() -> Column:
    """Return a part's total margin. Requires the output of `aggregate_offers` joined with parts."""
    return F.expr("retail_price * cost_count - cost_sum")


def aggregate_offers(offers: DataFrame, *keys: str) -> DataFrame:
    """Aggregate offers to one row per key, with the counts and sums needed to weight duplicates."""
    return offers.groupBy(*keys).agg(
        *alias_columns(
            offer_count=F.count("*"),
            cost_count=F.count("supply_cost"),
            cost_sum=F.sum("supply_cost"),
            least_cost=F.min("supply_cost"),
            stock=F.sum("available_quantity"),
        )
    )
