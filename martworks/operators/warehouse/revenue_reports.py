"""Dashboard reports on revenue, orders and customers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martworks.functions.columns import cast_decimals_to_double, alias_columns
from martworks.functions.measures import (
    mean,
    coalesce_zero,
    safe_divide,
    sum_columns,
    weighted_mean,
)
from martworks.operators.skew import get_n_smallest_rows, median_per_key
from martworks.operators.warehouse.customer_marts import GEOGRAPHY_COLUMNS
from martworks.operators.warehouse.sales import (
    aggregate_customer_sales,
    join_orders_with_totals,
    with_geography,
    with_nation,
)
from martworks.storage.scratch import materialize

DASHBOARD_ROW_LIMIT = 10_000
# In currency units; each bucket holds at most 100,000 distinct prices.
PRICE_BUCKET_WIDTH = 1000


def compute_revenue_rollup(
    lines: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    nations: DataFrame,
    regions: DataFrame,
) -> DataFrame:
    """Roll up revenue, orders and customers by region, nation and year; `grain` names the level."""
    yearly_sales = aggregate_customer_sales(
        lines, orders, customers, order_year=F.year("order_date")
    )
    grains = F.lit(["year", "nation", "region", "total"])
    totals = (
        with_geography(yearly_sales, nations, regions)
        .rollup(*GEOGRAPHY_COLUMNS, "order_year")
        .agg(
            F.get(grains, F.bit_count(F.grouping_id())).alias("grain"),
            F.count_distinct("customer_id").alias("customer_count"),
            *sum_columns("order_count", "line_count", "net_revenue"),
        )
    )
    return cast_decimals_to_double(totals).select(
        "grain", *totals.drop("grain").columns
    )


def compute_monthly_revenue_trend(
    lines: DataFrame, orders: DataFrame, customers: DataFrame, nations: DataFrame
) -> DataFrame:
    """Compute net revenue per nation and month, with year-to-date and prior-year values.

    Gaps between a nation's first and last month of sales are filled with zeros.
    """
    dated_orders = orders.filter("order_date IS NOT NULL")
    sales = aggregate_customer_sales(
        lines, dated_orders, customers, month=F.trunc("order_date", "month")
    )
    monthly_sales = (
        with_nation(sales, nations)
        .groupBy("nation_name", "month")
        .agg(*sum_columns("order_count", "net_revenue"))
    )

    nation_window = Window.partitionBy("nation_name")
    fill_end_month = F.add_months(
        F.lead("month").over(nation_window.orderBy("month")), -1
    )
    has_sales = F.col("month_start") == F.col("month")
    gap_filled_sales = (
        monthly_sales.withColumn("until", F.coalesce(fill_end_month, "month"))
        .withColumn(
            "month_start", F.expr("explode(sequence(month, until, INTERVAL 1 MONTH))")
        )
        .select(
            "nation_name",
            "month_start",
            *alias_columns(
                order_count=coalesce_zero(F.when(has_sales, F.col("order_count"))),
                net_revenue=coalesce_zero(F.when(has_sales, F.col("net_revenue"))),
            ),
        )
    )

    ytd_window = Window.partitionBy("nation_name", F.year("month_start")).orderBy(
        "month_start"
    )
    comparisons = {
        "year_to_date": F.sum("net_revenue").over(ytd_window),
        "year_before": F.lag("net_revenue", 12).over(
            nation_window.orderBy("month_start")
        ),
    }
    return cast_decimals_to_double(gap_filled_sales.withColumns(comparisons))


def get_top_customers_by_nation(
    lines: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    nations: DataFrame,
    top_n: int = 10,
) -> DataFrame:
    """Return each nation's top customers by net revenue, with their share of its revenue.

    Spark applies the rank limit within each task first, which avoids shuffling all of a nation's
    customers to a single task.
    """
    sales = with_nation(aggregate_customer_sales(lines, orders, customers), nations)
    customer_revenue = sales.filter("net_revenue IS NOT NULL")
    rank_window = Window.partitionBy("nation_name").orderBy(
        F.desc("net_revenue"), "customer_id"
    )
    top_customers = customer_revenue.withColumn(
        "revenue_rank", F.row_number().over(rank_window)
    ).filter(F.col("revenue_rank") <= top_n)
    nation_totals = customer_revenue.groupBy(F.col("nation_name").alias("nation")).agg(
        F.sum("net_revenue").alias("nation_revenue")
    )
    return top_customers.join(nation_totals, F.expr("nation_name <=> nation")).select(
        "nation_name",
        "revenue_rank",
        "customer_id",
        "customer_name",
        F.col("net_revenue").cast("double").alias("lifetime_net_revenue"),
        safe_divide("net_revenue", "nation_revenue").alias("nation_share"),
    )


def get_top_orders(
    lines: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    nations: DataFrame,
    regions: DataFrame,
    top_n: int = DASHBOARD_ROW_LIMIT,
) -> DataFrame:
    """Return the `top_n` orders by net revenue. Names are joined only after applying the limit."""
    sort_key = F.expr("struct(net_revenue IS NULL, -net_revenue, order_id)")
    enriched_customers = with_geography(customers, nations, regions)
    candidates = (
        join_orders_with_totals(lines, orders)
        .select("order_id", "customer_id", "order_date", "net_revenue")
        .join(enriched_customers, "customer_id", "left_semi")
    )
    top_orders = get_n_smallest_rows(candidates, sort_key, top_n).join(
        enriched_customers, "customer_id"
    )
    return top_orders.select(
        F.row_number().over(Window.orderBy(sort_key)).alias("revenue_rank"),
        "order_id",
        "order_date",
        "customer_name",
        *alias_columns(
            customer_nation=F.col("nation_name"),
            net_revenue=F.expr("double(net_revenue)"),
        ),
    )


def build_customer_cohorts(
    lines: DataFrame, orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compute retention and cumulative value for customer cohorts, by month of first order.

    Orders are aggregated by customer and month first, so every window holds one row per month.
    """
    active_months = (
        join_orders_with_totals(lines, orders.filter("order_date IS NOT NULL"), "left")
        .groupBy("customer_id", F.trunc("order_date", "month").alias("month"))
        .agg(*sum_columns("net_revenue"))
        .join(customers, "customer_id", "left_semi")
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    month_offset = (
        F.months_between("month", "cohort_month").cast("int").alias("month_offset")
    )
    cohorts = active_months.groupBy("cohort_month", month_offset).agg(
        *alias_columns(
            active_customers=F.count("*"),
            net_revenue=coalesce_zero(F.sum("net_revenue")),
        )
    )

    cohort_window = Window.partitionBy("cohort_month").orderBy("month_offset")
    return cohorts.withColumn(
        "cohort_size", F.first("active_customers").over(cohort_window)
    ).select(
        "cohort_month",
        "month_offset",
        "cohort_size",
        "active_customers",
        safe_divide("active_customers", "cohort_size").alias("retention"),
        F.col("net_revenue").cast("double").alias("net_revenue"),
        safe_divide(F.sum("net_revenue").over(cohort_window), "cohort_size").alias(
            "value_per_customer"
        ),
    )


def compute_order_value_stats(
    lines: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    nations: DataFrame,
    regions: DataFrame,
) -> DataFrame:
    """Compute each nation's unweighted mean and median order value, and the line-weighted mean."""
    order_values = materialize(
        join_orders_with_totals(lines, orders)
        .join(with_geography(customers, nations, regions), "customer_id")
        .select(
            F.struct(*GEOGRAPHY_COLUMNS).alias("place"), "total_price", "line_count"
        )
    )
    means = order_values.groupBy("place").agg(
        *alias_columns(
            order_count=F.count("*"),
            avg_per_order=mean("total_price"),
            avg_per_line=weighted_mean("total_price", "line_count"),
        )
    )
    medians = median_per_key(order_values, ["place"], "total_price", PRICE_BUCKET_WIDTH)
    return means.join(medians, "place", "left").selectExpr(
        "place.*",
        "order_count",
        "avg_per_order",
        "avg_per_line",
        "median AS median_per_order",
    )
