"""Incremental marts that merge numbered batches and always match a full rebuild.

They store sums and counts rather than averages, so earlier batches are never reprocessed.
Batch numbers must increase, and a batch that has already been merged is ignored.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martworks.functions.columns import (
    cast_decimals_to_double,
    alias_columns,
    union_all,
)
from martworks.functions.measures import sum_columns
from martworks.operators.warehouse import customer_marts
from martworks.operators.warehouse.customer_marts import (
    ORDER_TOTAL_COLUMNS,
    DISTINCT_COUNT_COLUMNS,
)
from martworks.storage.keyed import KeyedTable
from martworks.storage.ledger import DistinctCounter
from martworks.storage.versioned import VersionedTable


class IncrementalOrderSummary:
    """Order summary mart, partitioned by order date `period` to limit what a merge rewrites."""

    SCHEMA = """
        order_id BIGINT, order_date DATE, order_status STRING, order_priority STRING,
        customer_name STRING, market_segment STRING, customer_nation STRING, customer_region STRING,
        total_price DECIMAL(12,2), line_item_count BIGINT, total_quantity DECIMAL(38,2),
        gross_revenue DECIMAL(38,2), net_revenue DECIMAL(38,4), total_with_tax DECIMAL(38,6),
        first_batch BIGINT, last_batch BIGINT
    """

    def __init__(
        self,
        location: str,
        orders: DataFrame,
        customers: DataFrame,
        nations: DataFrame,
        regions: DataFrame,
        period: str = "quarter",
    ):
        self._dimensions = (orders, customers, nations, regions)
        self._table = VersionedTable(
            orders.sparkSession, location, self.SCHEMA, F.trunc("order_date", period)
        )

    def merge(self, line_items: DataFrame, batch: int) -> None:
        totals = customer_marts.compute_order_totals(line_items, *self._dimensions)
        batch_df = totals.withColumns(
            {"first_batch": F.lit(batch), "last_batch": F.lit(batch)}
        )
        self._table.merge(batch_df, self._add_up, batch)
        self._table.discard_superseded(keep_versions=2)

    @staticmethod
    def _add_up(partial_totals: DataFrame) -> DataFrame:
        header_columns = partial_totals.drop(
            "order_id", "first_batch", *ORDER_TOTAL_COLUMNS
        ).columns
        return (
            partial_totals.groupBy("order_id")
            .agg(
                *sum_columns(*ORDER_TOTAL_COLUMNS),
                *alias_columns(
                    first_batch=F.min("first_batch"),
                    newest=F.max_by(F.struct(*header_columns), "last_batch"),
                ),
            )
            .select("order_id", "first_batch", *ORDER_TOTAL_COLUMNS, "newest.*")
        )

    def read(self) -> DataFrame:
        """Return the mart with the `action` that the latest batch applied to each order."""
        latest_batch = self._table.version().last_batch
        action = (
            F.when(F.col("first_batch") == latest_batch, "inserted")
            .when(F.col("last_batch") == latest_batch, "updated")
            .otherwise("unchanged")
        )
        mart = (
            self._table.read()
            .withColumn("action", action)
            .drop("first_batch", "last_batch")
        )
        return cast_decimals_to_double(mart)


class IncrementalCustomerValue:
    """Customer lifetime value mart that tracks each customer's distinct parts and suppliers.

    The first batch writes all customers. Later batches upsert only those with orders in the batch.
    """

    SCHEMA = """
        customer_id BIGINT, customer_name STRING, market_segment STRING, customer_nation STRING,
        customer_region STRING, account_balance DECIMAL(12,2), first_order_date DATE,
        last_order_date DATE, last_batch BIGINT, total_orders BIGINT, net_revenue DECIMAL(38,4),
        total_quantity DECIMAL(38,2), line_item_count BIGINT, price_sum DECIMAL(38,2),
        price_weight BIGINT, distinct_parts BIGINT, distinct_suppliers BIGINT
    """

    def __init__(
        self,
        location: str,
        customers: DataFrame,
        nations: DataFrame,
        regions: DataFrame,
    ):
        spark = customers.sparkSession
        self._profiles = customer_marts.build_customer_profiles(
            customers, nations, regions
        )
        self._table = KeyedTable(
            spark, f"{location}/mart", self.SCHEMA, ["customer_id"]
        )
        self._variety = DistinctCounter(
            spark,
            f"{location}/variety",
            "customer_id",
            DISTINCT_COUNT_COLUMNS,
            many_groups=True,
        )

    def merge(self, line_items: DataFrame, orders: DataFrame, batch: int) -> None:
        """Merge orders not seen in earlier batches, with all their line items.

        Line items that do not belong to `orders` are ignored.
        """
        if self._table.changes.has_batch(batch):
            return
        new_distinct_counts = self._variety.count_new(
            line_items.join(orders, "order_id"), batch
        )
        batch_totals = (
            customer_marts.customer_totals(line_items, orders)
            .join(new_distinct_counts, "customer_id", "left")
            .withColumn("last_batch", F.lit(batch))
        )
        min_max_aggs = {
            "first_order_date": F.min,
            "last_order_date": F.max,
            "last_batch": F.max,
        }
        totals = (
            union_all([self._table.read(orders.select("customer_id")), batch_totals])
            .groupBy("customer_id")
            .agg(
                *(
                    agg_func(name).alias(name)
                    for name, agg_func in min_max_aggs.items()
                ),
                *sum_columns(*batch_totals.drop("customer_id", *min_max_aggs).columns),
            )
        )
        join_type = "inner" if self._table.changes.partitions() else "left"
        self._table.upsert(self._profiles.join(totals, "customer_id", join_type), batch)
        self._table.changes.discard_superseded(keep_versions=3)

    def read(self) -> DataFrame:
        """Return the mart with the `action` that the latest batch applied to each customer."""
        latest_batch = self._table.changes.version().last_batch
        action = F.when(F.col("last_batch") == latest_batch, "updated").otherwise(
            "unchanged"
        )
        return customer_marts.format_customer_mart(
            self._table.read(), action.alias("action")
        )
