"""Staging models that rename raw columns to their warehouse names without changing the data."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

# The geography tables have no comment column, so their staging models add a null one for consistency.
NULL_COMMENT_EXPR = "CAST(NULL AS STRING)"


@dataclass(frozen=True)
class StagingModel:
    """A projection of `source`, where `columns` maps each warehouse name to its source column."""

    source: str
    columns: dict[str, str]

    def select_list(self) -> list[str]:
        return [
            f"{source_expr} AS {name}" for name, source_expr in self.columns.items()
        ]

    def apply(self, raw_df: DataFrame) -> DataFrame:
        return raw_df.selectExpr(*self.select_list())


def _make_staging_model(source: str, /, **columns: str) -> StagingModel:
    return StagingModel(source, columns)


STAGING_MODELS = {
    "stg_regions": _make_staging_model(
        "region",
        region_id="r_regionkey",
        region_name="r_name",
        region_comment=NULL_COMMENT_EXPR,
    ),
    "stg_nations": _make_staging_model(
        "nation",
        nation_id="n_nationkey",
        nation_name="n_name",
        region_id="n_regionkey",
        nation_comment=NULL_COMMENT_EXPR,
    ),
    "stg_customers": _make_staging_model(
        "src_customer",
        customer_id="custkey",
        customer_name="name",
        customer_address="address",
        nation_id="nationkey",
        customer_phone="phone",
        account_balance="acctbal",
        market_segment="mktsegment",
        customer_comment="comment",
    ),
    "stg_suppliers": _make_staging_model(
        "src_supplier",
        supplier_id="suppkey",
        supplier_name="name",
        supplier_address="address",
        nation_id="nationkey",
        supplier_phone="phone",
        account_balance="acctbal",
        supplier_comment="comment",
    ),
    "stg_parts": _make_staging_model(
        "src_part",
        part_id="partkey",
        part_name="name",
        manufacturer="mfgr",
        brand="brand",
        part_type="type",
        part_size="size",
        container="container",
        retail_price="retailprice",
        part_comment="comment",
    ),
    "stg_part_suppliers": _make_staging_model(
        "src_partsupp",
        part_id="partkey",
        supplier_id="suppkey",
        available_quantity="availqty",
        supply_cost="supplycost",
        partsupplier_comment="comment",
    ),
    "stg_orders": _make_staging_model(
        "src_orders",
        order_id="orderkey",
        customer_id="custkey",
        order_status="orderstatus",
        total_price="totalprice",
        order_date="orderdate",
        order_priority="orderpriority",
        clerk="clerk",
        ship_priority="shippriority",
        order_comment="comment",
    ),
    "stg_line_items": _make_staging_model(
        "src_lineitem",
        order_id="orderkey",
        line_number="linenumber",
        part_id="partkey",
        supplier_id="suppkey",
        quantity="quantity",
        extended_price="extendedprice",
        discount="discount",
        tax="tax",
        return_flag="returnflag",
        line_status="linestatus",
        ship_date="shipdate",
        commit_date="commitdate",
        receipt_date="receiptdate",
        ship_instructions="shipinstruct",
        ship_mode="shipmode",
        line_item_comment="comment",
    ),
}
