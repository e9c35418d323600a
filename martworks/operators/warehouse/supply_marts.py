"""Supplier performance and part pricing marts.

Measures are defined over the many-to-many join of line items and offers on part and supplier, so
duplicate keys fan out and an offer's cost and stock count once per line item. To avoid
materializing the fan-out, each side is weighted by the other side's row count.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martworks.functions.columns import cast_decimals_to_double, alias_columns
from martworks.functions.measures import (
    net_revenue,
    coalesce_zero,
    safe_divide,
    sum_columns,
    sum_non_null_weights,
    weighted_mean,
    weighted_sum,
)
from martworks.operators.skew import skew_aware_join, with_salt
from martworks.operators.warehouse.sales import (
    PART_CATEGORY_COLUMNS,
    PART_SUPPLIER_KEY,
    alias_geography_columns,
    margin_total,
    aggregate_offers,
    with_geography,
)


def _aggregate_part_supplier_sales(lines: DataFrame) -> DataFrame:
    return lines.groupBy(*PART_SUPPLIER_KEY).agg(
        *alias_columns(
            line_count=F.count("*"),
            quantity=F.sum("quantity"),
            net_revenue=F.sum(net_revenue()),
            discount_sum=F.sum("discount"),
            discount_count=F.count("discount"),
        )
    )


def _weighted_mean(measure: str, weight_col: str) -> Column:
    """Compute a weighted mean from pre-aggregated `<measure>_sum` and `<measure>_count` columns."""
    return safe_divide(
        weighted_sum(f"{measure}_sum", weight_col),
        F.expr(f"sum({measure}_count * {weight_col})"),
    )


def supplier_performance(
    lines: DataFrame,
    offers: DataFrame,
    suppliers: DataFrame,
    nations: DataFrame,
    regions: DataFrame,
) -> DataFrame:
    """Aggregate orders, revenue, supply cost and stock per supplier with sales of an offered part.

    Line items are shuffled only once, for the join with offers. After that, order IDs are
    shuffled as partially aggregated sets.
    """
    lines_with_offers = skew_aware_join(
        lines, aggregate_offers(offers, *PART_SUPPLIER_KEY), PART_SUPPLIER_KEY
    )
    additive_measures = {
        "orders_fulfilled": F.size(F.collect_set("order_id")),
        "total_quantity_supplied": weighted_sum("quantity", "offer_count"),
        "total_revenue": weighted_sum("extended_price", "offer_count"),
        "net_revenue": weighted_sum(net_revenue(), "offer_count"),
    }
    supplier_metrics = (
        with_salt(
            lines_with_offers,
            "supplier_id",
            "order_id",
            lines.groupBy("supplier_id").count(),
        )
        .groupBy("supplier_id", "share")
        .agg(
            *alias_columns(
                **additive_measures,
                price_count=sum_non_null_weights("extended_price", "offer_count"),
                least_cost=F.min("least_cost"),
            ),
            *sum_columns("cost_sum", "cost_count", "stock"),
        )
        .groupBy("supplier_id")
        .agg(
            *sum_columns(*additive_measures),
            *alias_columns(
                avg_item_price=safe_divide(
                    F.sum("total_revenue"), F.sum("price_count")
                ),
                min_supply_cost=F.min("least_cost"),
                avg_supply_cost=safe_divide(F.sum("cost_sum"), F.sum("cost_count")),
                total_available_quantity=F.sum("stock"),
            ),
        )
    )
    supplier_dim = with_geography(suppliers, nations, regions).select(
        "supplier_id", "supplier_name", *alias_geography_columns("supplier")
    )
    return cast_decimals_to_double(supplier_dim.join(supplier_metrics, "supplier_id"))


def part_pricing_analysis(
    lines: DataFrame, offers: DataFrame, parts: DataFrame
) -> DataFrame:
    """Aggregate prices, costs, margins, stock and sales of offered parts by category.

    Offers with no sales get the same weight as offers with one line item.
    """
    offer_sales = (
        aggregate_offers(offers, *PART_SUPPLIER_KEY)
        .join(_aggregate_part_supplier_sales(lines), PART_SUPPLIER_KEY, "left")
        .fillna({"line_count": 1})
        .join(parts, "part_id")
    )
    margin_weight = sum_non_null_weights(
        "retail_price", F.expr("cost_count * line_count")
    )
    totals = offer_sales.groupBy(*PART_CATEGORY_COLUMNS).agg(
        *alias_columns(
            part_count=F.count_distinct("part_id"),
            avg_retail_price=weighted_mean(
                "retail_price", F.expr("offer_count * line_count")
            ),
            min_retail_price=F.min("retail_price"),
            max_retail_price=F.max("retail_price"),
            supplier_count=F.count_distinct("supplier_id"),
            avg_supply_cost=_weighted_mean("cost", "line_count"),
            avg_margin=safe_divide(
                weighted_sum(margin_total(), "line_count"), margin_weight
            ),
            total_available_inventory=F.expr("sum(stock * line_count)"),
            total_quantity_sold=coalesce_zero(weighted_sum("quantity", "offer_count")),
            total_net_revenue=coalesce_zero(weighted_sum("net_revenue", "offer_count")),
            avg_discount_applied=coalesce_zero(
                _weighted_mean("discount", "offer_count")
            ),
        )
    )
    return cast_decimals_to_double(totals)
