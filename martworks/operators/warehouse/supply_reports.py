"""Reports on suppliers, offers and deliveries, with each offer and line item counted once."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martworks.functions.columns import cast_decimals_to_double, alias_columns
from martworks.functions.measures import (
    days_between,
    is_late,
    is_returned,
    mean,
    coalesce_zero,
    safe_divide,
    sum_columns,
    sum_non_null_weights,
    weighted_sum,
)
from martworks.operators.skew import first_per_key, skew_aware_join
from martworks.operators.warehouse.sales import (
    PART_CATEGORY_COLUMNS,
    PART_SUPPLIER_KEY,
    join_lines_with_customers,
    aggregate_lines,
    margin_total,
    aggregate_offers,
    with_geography,
)
from martworks.storage.scratch import materialize

DELIVERY_PERCENTILES = (50, 90, 99)


def compute_supplier_stock(
    lines: DataFrame, offers: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Aggregate cost and stock across each supplier's offers, with subtotals for unsold offers."""
    is_unsold = F.col("line_count").isNull()
    stock_value = F.expr("available_quantity * supply_cost")
    totals = (
        skew_aware_join(
            offers,
            aggregate_lines(lines, *PART_SUPPLIER_KEY),
            PART_SUPPLIER_KEY,
            "left",
        )
        .groupBy("supplier_id")
        .agg(
            *alias_columns(
                offer_count=F.count("*"),
                min_supply_cost=F.min("supply_cost"),
                avg_supply_cost=mean("supply_cost"),
                total_available_quantity=F.sum("available_quantity"),
                stock_value=F.sum(stock_value),
                unsold_offers=F.count_if(is_unsold),
                unsold_stock_value=F.sum(F.when(is_unsold, stock_value)),
            )
        )
    )
    report = suppliers.select("supplier_id").join(totals, "supplier_id", "left")
    zero_fill_cols = [
        name for name in report.columns if not name.endswith("_supply_cost")
    ]
    return cast_decimals_to_double(report).fillna(0, zero_fill_cols)


def compute_unweighted_part_pricing(
    lines: DataFrame, offers: DataFrame, parts: DataFrame
) -> DataFrame:
    """Aggregate prices, margins, stock and sales per part category, without weighting by sales."""
    margin_sum = F.sum(margin_total())
    return cast_decimals_to_double(
        parts.join(aggregate_offers(offers, "part_id"), "part_id", "left")
        .join(aggregate_lines(lines, "part_id"), "part_id", "left")
        .groupBy(*PART_CATEGORY_COLUMNS)
        .agg(
            *alias_columns(
                part_count=F.count("*"),
                avg_retail_price=mean("retail_price"),
                avg_supply_cost=safe_divide(F.sum("cost_sum"), F.sum("cost_count")),
                avg_margin=safe_divide(
                    margin_sum, sum_non_null_weights("retail_price", "cost_count")
                ),
                total_available_inventory=coalesce_zero(F.sum("stock")),
                total_quantity_sold=coalesce_zero(F.sum("total_quantity")),
                total_net_revenue=coalesce_zero(F.sum("net_revenue")),
            )
        )
    )


def build_supplier_delivery_scorecard(
    lines: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Compare each supplier's late delivery rate with the expected rate for its ship mode mix."""
    days_late = F.when(is_late(), days_between("commit_date", "receipt_date"))
    # Wrap the ship mode in a struct to make the join key null-safe.
    supplier_mode_stats = materialize(
        lines.filter(is_late().isNotNull())
        .groupBy("supplier_id", F.struct("ship_mode").alias("mode"))
        .agg(
            *alias_columns(
                judged=F.count("*"),
                late=F.count_if(is_late()),
                days_late=F.sum(days_late),
                returned=F.count_if(is_returned()),
            )
        )
    )
    late_rate = safe_divide(F.sum("late"), F.sum("judged"))
    mode_rates = supplier_mode_stats.groupBy("mode").agg(late_rate.alias("mode_rate"))
    scores = (
        skew_aware_join(supplier_mode_stats, mode_rates, "mode")
        .groupBy("supplier_id")
        .agg(
            *alias_columns(
                judged_lines=F.sum("judged"),
                late_lines=F.sum("late"),
                late_rate=late_rate,
                expected_late_rate=F.expr("sum(mode_rate * judged) / sum(judged)"),
                avg_days_late=safe_divide(F.sum("days_late"), F.sum("late")),
                returned_lines=F.sum("returned"),
            )
        )
    )
    return suppliers.select("supplier_id", "supplier_name").join(scores, "supplier_id")


def compute_cheapest_supplier_savings(lines: DataFrame, offers: DataFrame) -> DataFrame:
    """Compute the potential savings from sourcing each part from its cheapest in-stock supplier."""
    priced_offers = offers.filter("supply_cost IS NOT NULL")
    in_stock_offers = priced_offers.filter("available_quantity > 0").selectExpr(
        "part_id", "supplier_id AS best_supplier_id", "supply_cost AS best_cost"
    )
    cheapest_offers = first_per_key(
        in_stock_offers, ["part_id"], "best_cost", "best_supplier_id"
    )
    sales_with_costs = aggregate_lines(
        lines.filter("quantity > 0"), *PART_SUPPLIER_KEY
    ).join(aggregate_offers(priced_offers, *PART_SUPPLIER_KEY), PART_SUPPLIER_KEY)

    unit_savings = F.expr("greatest(least_cost - best_cost, 0)")
    totals = (
        skew_aware_join(sales_with_costs, cheapest_offers, "part_id")
        .groupBy(*cheapest_offers.columns)
        .agg(
            *alias_columns(
                units_sold=F.sum("total_quantity"),
                actual_cost=weighted_sum("least_cost", "total_quantity"),
                possible_savings=weighted_sum(unit_savings, "total_quantity"),
            )
        )
    )
    return cast_decimals_to_double(totals)


def compute_delivery_days_quantiles(
    lines: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    nations: DataFrame,
    regions: DataFrame,
) -> DataFrame:
    """Compute median and tail percentiles of transit days per ship mode and customer region.

    Transit days have low cardinality, so an exact histogram is smaller than a quantile sketch.
    """
    transit_lines = lines.withColumn(
        "days", days_between("ship_date", "receipt_date")
    ).dropna(subset="days")
    group_cols = ["ship_mode", "customer_region"]
    histogram = (
        with_geography(
            join_lines_with_customers(transit_lines, orders, customers),
            nations,
            regions,
        )
        .withColumnRenamed("region_name", "customer_region")
        .groupBy(*group_cols, "days")
        .agg(F.count("*").alias("line_count"))
    )
    group_window = Window.partitionBy(*group_cols)
    cumulative_counts = histogram.withColumns(
        {
            "reached": F.sum("line_count").over(group_window.orderBy("days")),
            "total": F.sum("line_count").over(group_window),
        }
    )
    quantiles = [
        F.expr(
            f"min(days) FILTER (WHERE reached * 100 >= total * {percentile}) AS p{percentile}_days"
        )
        for percentile in DELIVERY_PERCENTILES
    ]
    return cumulative_counts.groupBy(*group_cols).agg(
        *sum_columns("line_count"), *quantiles
    )
