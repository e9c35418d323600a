"""Seasonal forecasting of regional revenue."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from martworks.functions.columns import alias_columns
from martworks.functions.measures import coalesce_zero, safe_divide
from martworks.operators.warehouse.sales import aggregate_customer_sales, with_geography

HISTORY_YEARS = 10
# Exponent that damps the latest growth factor, since growth rarely continues at its full rate.
GROWTH_DAMPING = 0.5


def forecast_revenue(
    lines: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    nations: DataFrame,
    regions: DataFrame,
    year: int,
) -> DataFrame:
    """Return forecast and actual monthly net revenue per region for `year`.

    The forecast is the product of the region's mean monthly revenue in the previous year, that
    year's damped growth factor and the month's seasonal index. Growth and seasonality are estimated
    across all regions from years with sales in every month, and default to 1 without such years.
    """
    sales = aggregate_customer_sales(
        lines, orders, customers, month_start=F.trunc("order_date", "month")
    )
    first_month = F.lit(date(year - HISTORY_YEARS, 1, 1))
    last_month = F.lit(date(year, 12, 1))
    month_spine = F.explode(
        F.sequence(first_month, last_month, F.expr("INTERVAL 1 MONTH"))
    )
    monthly = (
        with_geography(sales, nations, regions)
        .select("region_name", "month_start", "net_revenue")
        .union(regions.select("region_name", month_spine, F.lit(0)))
        .groupBy("region_name", "month_start")
        .agg(coalesce_zero(F.sum("net_revenue")).alias("actual"))
        .withColumns({"year": F.year("month_start"), "month": F.month("month_start")})
    )

    # The windows below stay small: one row per region and month, regardless of sales volume.
    active_months = F.collect_set(F.expr("if(actual > 0, month, NULL)"))
    monthly = monthly.withColumn(
        "months", F.size(active_months.over(Window.partitionBy("year")))
    )
    global_window = Window.partitionBy()
    is_full_year = (F.col("year") < year) & (F.col("months") == 12)

    def sum_revenue_if(condition: Column, window: WindowSpec) -> Column:
        return F.sum(F.when(condition, F.expr("greatest(actual, 0)"))).over(window)

    def is_prior_year(years_back: int) -> Column:
        return F.col("year") == year - years_back

    level = safe_divide(
        sum_revenue_if(is_prior_year(1), Window.partitionBy("region_name")),
        F.max(F.when(is_prior_year(1), F.col("months"))).over(global_window),
    )
    growth = safe_divide(
        *(
            sum_revenue_if(is_full_year & is_prior_year(lag), global_window)
            for lag in (1, 2)
        )
    )
    seasonal_index = 12 * safe_divide(
        sum_revenue_if(is_full_year, Window.partitionBy("month")),
        sum_revenue_if(is_full_year, global_window),
    )
    default_factor = F.lit(1.0)
    forecast = (
        coalesce_zero(level)
        * F.coalesce(F.pow(growth, GROWTH_DAMPING), default_factor)
        * F.coalesce(seasonal_index, default_factor)
    )
    return monthly.select(
        "region_name",
        "month_start",
        *alias_columns(
            actual_net_revenue=F.expr("double(actual)"), forecast_net_revenue=forecast
        ),
    ).filter(F.year("month_start") == year)
