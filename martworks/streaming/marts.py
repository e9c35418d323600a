"""Marts updated incrementally from a stream of staged order lines joined to static tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martworks.functions.columns import union_all
from martworks.functions.measures import net_revenue, sum_columns
from martworks.operators.warehouse import customer_marts
from martworks.operators.warehouse.sales import with_geography
from martworks.storage.keyed import build_key_pushdown_filter
from martworks.storage.ledger import DistinctCounter
from martworks.storage.scratch import cached
from martworks.storage.versioned import VersionedTable
from martworks.streaming.base import StreamingJob


class StreamingRevenueByRegion(StreamingJob):
    """Maintains the regional revenue mart, tracking order and customer IDs for distinct counts."""

    TOTALS = """
        region_name STRING, nation_name STRING, customer_count BIGINT, order_count BIGINT,
        net_revenue DECIMAL(38,4), price_sum DECIMAL(38,4), price_weight BIGINT
    """

    def __init__(
        self,
        location: str,
        orders: DataFrame,
        customers: DataFrame,
        nations: DataFrame,
        regions: DataFrame,
    ):
        spark = orders.sparkSession
        self._orders = orders
        self._customers = customers
        self._geography = (nations, regions)
        count_keys = {"customer_count": "customer_id", "order_count": "order_id"}
        self._seen = DistinctCounter(spark, f"{location}/seen", "nation_id", count_keys)
        self._totals = VersionedTable(spark, f"{location}/mart", self.TOTALS)
        super().__init__(spark, location, self._totals)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("order_id", net_revenue().alias("net_revenue"))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        orders = self._orders.filter(build_key_pushdown_filter(batch_df, "order_id"))
        order_totals_df = (
            batch_df.groupBy("order_id")
            .agg(F.count("*").alias("line_count"), *sum_columns("net_revenue"))
            .join(orders.select("order_id", "customer_id", "total_price"), "order_id")
            .join(self._customers.select("customer_id", "nation_id"), "customer_id")
        )
        with cached(order_totals_df):
            counts_df = self._seen.count_new(order_totals_df, batch_id)
            measures = customer_marts.revenue_and_price_aggregates("line_count")
            amounts_df = order_totals_df.groupBy("nation_id").agg(*measures)
            increment_df = with_geography(
                union_all([counts_df, amounts_df]), *self._geography
            )
            totals_df = customer_marts.merge_region_totals(
                union_all([self._totals.read(), increment_df])
            )
            self._totals.replace(totals_df, batch_id)

    def read(self) -> DataFrame:
        return customer_marts.format_region_mart(self._totals.read())


class StreamingShippingAnalysis(StreamingJob):
    """Maintains the shipping mart, storing sums and counts so that averages stay exact."""

    TOTALS = """
        ship_mode STRING, customer_region STRING, customer_nation STRING, shipment_count BIGINT,
        total_quantity_shipped DECIMAL(38,4), net_revenue DECIMAL(38,4), late_deliveries BIGINT,
        returned_items BIGINT, delivery_days_sum BIGINT, delivery_days_count BIGINT,
        receipt_vs_commit_days_sum BIGINT, receipt_vs_commit_days_count BIGINT,
        days_to_ship_sum BIGINT, days_to_ship_count BIGINT
    """

    def __init__(
        self,
        location: str,
        orders: DataFrame,
        customers: DataFrame,
        nations: DataFrame,
        regions: DataFrame,
    ):
        self._orders = orders
        self._dimensions = (customers, nations, regions)
        self._totals = VersionedTable(
            orders.sparkSession, f"{location}/mart", self.TOTALS
        )
        super().__init__(orders.sparkSession, location, self._totals)

    def prepare(self, stream: DataFrame) -> DataFrame:
        amount_cols = ["quantity", "extended_price", "discount"]
        date_cols = ["ship_date", "commit_date", "receipt_date"]
        return stream.select(
            "order_id", "ship_mode", "return_flag", *amount_cols, *date_cols
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        orders = self._orders.filter(build_key_pushdown_filter(batch_df, "order_id"))
        increment_df = customer_marts.compute_shipping_totals(
            batch_df, orders, *self._dimensions
        )
        totals_df = customer_marts.merge_shipping_totals(
            self._totals.read().unionByName(increment_df)
        )
        self._totals.replace(totals_df, batch_id)

    def read(self) -> DataFrame:
        return customer_marts.format_shipping_mart(self._totals.read())
