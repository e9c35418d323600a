"""ML queries that backtest predictions made as of the start of a year against actuals."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.functions.measures import is_late
from martworks.operators.learning.customers import (
    forecast_customer_value,
    segment_customers,
)
from martworks.operators.learning.late_delivery import (
    LateDeliveryModel,
    enrich_order_lines,
)
from martworks.operators.learning.revenue import forecast_revenue
from martworks.operators.warehouse.models import (
    CUSTOMERS,
    LINES,
    NATIONS,
    ORDERS,
    SALES_INPUTS,
    SUPPLIERS,
)
from martworks.plans.inputs import read_staged
from martworks.storage.scratch import scratch_location

HOLDOUT_YEAR = 2023


def late_delivery_prediction(
    spark: SparkSession, data_dir: str, year: int = HOLDOUT_YEAR
) -> DataFrame:
    """Train and save a model on deliveries before `year`, then score line items ordered since."""
    cutoff = date(year, 1, 1)
    inputs = read_staged(spark, data_dir, LINES, ORDERS, CUSTOMERS, SUPPLIERS, NATIONS)
    lines = enrich_order_lines(*inputs)
    location = scratch_location(spark, "late_delivery_model")
    LateDeliveryModel.train(lines, cutoff).save(location)
    model = LateDeliveryModel.load(spark, location)
    scored = model.score(lines.filter(F.col("order_date") >= cutoff))
    return scored.select(
        "order_id", "line_number", is_late().alias("was_late"), "late_probability"
    )


def customer_value_forecast(
    spark: SparkSession, data_dir: str, year: int = HOLDOUT_YEAR
) -> DataFrame:
    """Return each existing customer's predicted and actual net revenue for `year`."""
    inputs = read_staged(spark, data_dir, LINES, ORDERS, CUSTOMERS)
    return forecast_customer_value(*inputs, date(year, 1, 1))


def revenue_forecast(
    spark: SparkSession, data_dir: str, year: int = HOLDOUT_YEAR
) -> DataFrame:
    """Return forecast and actual net revenue by region and month for `year`."""
    return forecast_revenue(*read_staged(spark, data_dir, *SALES_INPUTS), year)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    return segment_customers(*read_staged(spark, data_dir, ORDERS, CUSTOMERS))
