"""The four customer-facing sales marts.

Marts with averages separate their additive aggregates, which can be merged across batches, from
the final formatting step. The incremental and streaming versions of the marts reuse both steps.

Measures are defined at the grain of the fully joined line items, so averages of an order's
recorded price are weighted by its line count.

Marts that are built together can share precomputed aggregates: `per_order` is the output of
`sales_per_order` and `per_customer` is that of `customer_totals`, for the same lines and orders.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martworks.functions.columns import cast_decimals_to_double, alias_columns
from martworks.functions.measures import (
    days_between,
    is_late,
    is_returned,
    net_revenue,
    coalesce_zero,
    safe_divide,
    sum_columns,
    sum_non_null_weights,
    weighted_sum,
)
from martworks.operators.skew import with_salt
from martworks.operators.warehouse.sales import (
    join_lines_with_customers,
    alias_geography_columns,
    join_orders_with_totals,
    with_geography,
)

GEOGRAPHY_COLUMNS = ["region_name", "nation_name"]
ORDER_DETAIL_COLUMNS = ["order_id", "order_date", "order_status", "order_priority"]
ORDER_TOTAL_COLUMNS = [
    "line_item_count",
    "total_quantity",
    "gross_revenue",
    "net_revenue",
    "total_with_tax",
]
DISTINCT_COUNT_COLUMNS = {
    "distinct_parts": "part_id",
    "distinct_suppliers": "supplier_id",
}
SHIPPING_GROUP_COLUMNS = ["ship_mode", "customer_region", "customer_nation"]
SHIPPING_DATE_INTERVALS = {
    "delivery_days": ("ship_date", "receipt_date"),
    "receipt_vs_commit_days": ("commit_date", "receipt_date"),
    "days_to_ship": ("order_date", "ship_date"),
}


def revenue_and_price_aggregates(weight: Column | str) -> list[Column]:
    """Return aggregates for net revenue and the average order value's numerator and denominator."""
    return alias_columns(
        net_revenue=F.sum("net_revenue"),
        price_sum=weighted_sum("total_price", weight),
        price_weight=sum_non_null_weights("total_price", weight),
    )


def sales_per_order(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Return every order with its line totals, which are null for orders without lines."""
    return join_orders_with_totals(lines, orders, "left").select(
        *ORDER_DETAIL_COLUMNS,
        "customer_id",
        "total_price",
        "line_count",
        *ORDER_TOTAL_COLUMNS,
    )


def revenue_by_region(
    lines: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    nations: DataFrame,
    regions: DataFrame,
    per_customer: DataFrame | None = None,
) -> DataFrame:
    """Compute customer and order counts, net revenue and average order value per nation with sales.

    Lines are aggregated by order, then customer, then nation, which replaces the two distinct
    counts with plain counts.
    """
    if per_customer is None:
        per_customer = customer_totals(lines, orders)
    sales_columns = alias_columns(
        customer_count=F.lit(1),
        order_count=F.col("sold_orders"),
        price_sum=F.col("sold_price_sum"),
        price_weight=F.col("sold_price_weight"),
    )
    customers_with_sales = (
        per_customer.filter("sold_orders > 0")
        .select("customer_id", "net_revenue", *sales_columns)
        .join(customers, "customer_id")
    )
    return format_region_mart(
        merge_region_totals(with_geography(customers_with_sales, nations, regions))
    )


def merge_region_totals(partial_totals: DataFrame) -> DataFrame:
    return partial_totals.groupBy(*GEOGRAPHY_COLUMNS).agg(
        *sum_columns(
            "customer_count", "order_count", "net_revenue", "price_sum", "price_weight"
        )
    )


def format_region_mart(totals: DataFrame) -> DataFrame:
    avg_order_value = safe_divide("price_sum", "price_weight").alias("avg_order_value")
    measures = ["customer_count", "order_count", "net_revenue", avg_order_value]
    return cast_decimals_to_double(totals.select(*GEOGRAPHY_COLUMNS, *measures))


def order_summary(
    lines: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    nations: DataFrame,
    regions: DataFrame,
    per_order: DataFrame | None = None,
) -> DataFrame:
    """Return one row per order that has lines, with its customer, geography and line totals."""
    return cast_decimals_to_double(
        compute_order_totals(lines, orders, customers, nations, regions, per_order)
    )


def compute_order_totals(
    lines: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    nations: DataFrame,
    regions: DataFrame,
    per_order: DataFrame | None = None,
) -> DataFrame:
    if per_order is None:
        per_order = sales_per_order(lines, orders)
    return (
        per_order.filter("line_count IS NOT NULL")
        .join(with_geography(customers, nations, regions), "customer_id")
        .select(
            *ORDER_DETAIL_COLUMNS,
            "customer_name",
            "market_segment",
            *alias_geography_columns("customer"),
            "total_price",
            *ORDER_TOTAL_COLUMNS,
        )
    )


def customer_lifetime_value(
    lines: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    nations: DataFrame,
    regions: DataFrame,
    per_customer: DataFrame | None = None,
) -> DataFrame:
    """Compute spend, order frequency and distinct part and supplier counts per customer.

    Customers without orders are included.
    """
    if per_customer is None:
        per_customer = customer_totals(lines, orders)
    distinct_counts = _variety(
        lines, orders, per_customer.select("customer_id", "line_count")
    )
    totals = per_customer.join(distinct_counts, "customer_id", "left")
    profiles = build_customer_profiles(customers, nations, regions)
    return format_customer_mart(profiles.join(totals, "customer_id", "left"))


def _variety(lines: DataFrame, orders: DataFrame, line_counts: DataFrame) -> DataFrame:
    """Count distinct parts and suppliers per customer, given the per-customer `line_counts`.

    Distinct counts are not additive across orders, so the IDs are shuffled as sets. Large
    customers are salted by ID value, which keeps their sets disjoint.
    """
    exploded_ids = F.posexplode(F.array(*DISTINCT_COUNT_COLUMNS.values())).alias(
        "kind", "id"
    )
    purchases = lines.join(orders, "order_id").select("customer_id", exploded_ids)
    count_exprs = [
        F.size(F.collect_set(F.when(F.col("kind") == position, F.col("id")))).alias(
            name
        )
        for position, name in enumerate(DISTINCT_COUNT_COLUMNS)
    ]
    salted_groups = with_salt(purchases, "customer_id", "id", line_counts).groupBy(
        "customer_id", "share"
    )
    return (
        salted_groups.agg(*count_exprs)
        .groupBy("customer_id")
        .agg(*sum_columns(*DISTINCT_COUNT_COLUMNS))
    )


def build_customer_profiles(
    customers: DataFrame, nations: DataFrame, regions: DataFrame
) -> DataFrame:
    return with_geography(customers, nations, regions).select(
        "customer_id",
        "customer_name",
        "market_segment",
        *alias_geography_columns("customer"),
        "account_balance",
    )


def customer_totals(
    lines: DataFrame, orders: DataFrame, per_order: DataFrame | None = None
) -> DataFrame:
    """Aggregate totals for each customer that has orders.

    An order without lines has weight 1 in the average order value; only `sold_` totals exclude it.
    """
    if per_order is None:
        per_order = sales_per_order(lines, orders)
    return per_order.groupBy("customer_id").agg(
        *alias_columns(
            total_orders=F.count("*"),
            first_order_date=F.min("order_date"),
            last_order_date=F.max("order_date"),
            sold_orders=F.count("line_count"),
            sold_price_sum=weighted_sum("total_price", "line_count"),
            sold_price_weight=sum_non_null_weights("total_price", "line_count"),
        ),
        *sum_columns("line_count", "line_item_count", "total_quantity"),
        *revenue_and_price_aggregates(F.coalesce("line_count", F.lit(1))),
    )


def format_customer_mart(totals: DataFrame, *extra_columns: Column) -> DataFrame:
    mart_df = totals.select(
        "customer_id",
        "customer_name",
        "market_segment",
        "customer_nation",
        "customer_region",
        "account_balance",
        coalesce_zero("total_orders").alias("total_orders"),
        "first_order_date",
        "last_order_date",
        *alias_columns(
            lifetime_net_revenue=F.col("net_revenue"),
            lifetime_quantity=F.col("total_quantity"),
            avg_order_value=safe_divide("price_sum", "price_weight"),
            revenue_per_order=safe_divide("net_revenue", "total_orders"),
            total_line_items=coalesce_zero("line_item_count"),
            distinct_parts_ordered=coalesce_zero("distinct_parts"),
            distinct_suppliers_used=coalesce_zero("distinct_suppliers"),
        ),
        *extra_columns,
    )
    return cast_decimals_to_double(mart_df)


def shipping_analysis(
    lines: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    nations: DataFrame,
    regions: DataFrame,
) -> DataFrame:
    """Compute delivery times, late deliveries and returns per ship mode and customer nation.

    A line with a null date counts as on time, and one with a null flag counts as not returned.
    """
    return format_shipping_mart(
        compute_shipping_totals(lines, orders, customers, nations, regions)
    )


def compute_shipping_totals(
    lines: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    nations: DataFrame,
    regions: DataFrame,
) -> DataFrame:
    intervals = {
        name: days_between(*dates) for name, dates in SHIPPING_DATE_INTERVALS.items()
    }
    # Derive flags and intervals before the join: they are smaller to shuffle than their inputs.
    line_intervals = {
        name: intervals[name]
        for name in intervals
        if "order_date" not in SHIPPING_DATE_INTERVALS[name]
    }
    intervals |= {name: F.col(name) for name in line_intervals}
    line_measures = alias_columns(
        **line_intervals, late=is_late(), returned=is_returned(), net=net_revenue()
    )
    shipments = lines.select(
        "order_id", "ship_date", "quantity", *line_measures, "ship_mode"
    )
    return (
        with_geography(
            join_lines_with_customers(shipments, orders, customers), nations, regions
        )
        .groupBy("ship_mode", *alias_geography_columns("customer"))
        .agg(
            *alias_columns(
                shipment_count=F.count("*"),
                total_quantity_shipped=F.sum("quantity"),
                net_revenue=F.sum("net"),
                late_deliveries=F.count_if("late"),
                returned_items=F.count_if("returned"),
            ),
            *(F.sum(days).alias(f"{name}_sum") for name, days in intervals.items()),
            *(F.count(days).alias(f"{name}_count") for name, days in intervals.items()),
        )
    )


def merge_shipping_totals(partial_totals: DataFrame) -> DataFrame:
    return partial_totals.groupBy(*SHIPPING_GROUP_COLUMNS).agg(
        *sum_columns(*partial_totals.drop(*SHIPPING_GROUP_COLUMNS).columns)
    )


def format_shipping_mart(totals: DataFrame) -> DataFrame:
    return cast_decimals_to_double(totals).select(
        *SHIPPING_GROUP_COLUMNS,
        "shipment_count",
        "total_quantity_shipped",
        "net_revenue",
        *(
            safe_divide(f"{name}_sum", f"{name}_count").alias(f"avg_{name}")
            for name in SHIPPING_DATE_INTERVALS
        ),
        "late_deliveries",
        safe_divide("late_deliveries", "shipment_count").alias("late_delivery_rate"),
        "returned_items",
        safe_divide("returned_items", "shipment_count").alias("return_rate"),
    )
