"""The warehouse's fourteen models and their dependencies."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from martworks.operators.warehouse import customer_marts, supply_marts
from martworks.operators.warehouse.customer_marts import (
    GEOGRAPHY_COLUMNS,
    SHIPPING_GROUP_COLUMNS,
)
from martworks.operators.warehouse.sales import PART_CATEGORY_COLUMNS
from martworks.operators.warehouse.staging import STAGING_MODELS

LINES = "stg_line_items"
ORDERS = "stg_orders"
CUSTOMERS = "stg_customers"
OFFERS = "stg_part_suppliers"
SUPPLIERS = "stg_suppliers"
PARTS = "stg_parts"
NATIONS, REGIONS = "stg_nations", "stg_regions"
SALES_INPUTS = (LINES, ORDERS, CUSTOMERS, NATIONS, REGIONS)
SUPPLY_INPUTS = (LINES, OFFERS, SUPPLIERS, NATIONS, REGIONS)


@dataclass(frozen=True)
class SharedAggregate:
    """An intermediate aggregate used by several marts. Inputs are passed as for a `Mart`."""

    compute: Callable[..., DataFrame]
    reads: tuple[str, ...]
    subtotal: str | None = None


@dataclass(frozen=True)
class Mart:
    """A mart definition. `key` lists the columns that uniquely identify a row.

    `compute` takes the staging DataFrames named in `reads`, in order. It also accepts the shared
    aggregate named by `subtotal` as a keyword argument, and computes it if omitted.
    """

    compute: Callable[..., DataFrame]
    reads: tuple[str, ...]
    key: Sequence[str]
    revenue_column: str = "net_revenue"
    subtotal: str | None = None


# Listed in dependency order.
SHARED_AGGREGATES = {
    "per_order": SharedAggregate(customer_marts.sales_per_order, (LINES, ORDERS)),
    "per_customer": SharedAggregate(
        customer_marts.customer_totals, (LINES, ORDERS), "per_order"
    ),
}

MARTS = {
    "revenue_by_region": Mart(
        customer_marts.revenue_by_region,
        SALES_INPUTS,
        GEOGRAPHY_COLUMNS,
        subtotal="per_customer",
    ),
    "order_summary": Mart(
        customer_marts.order_summary, SALES_INPUTS, ["order_id"], subtotal="per_order"
    ),
    "customer_lifetime_value": Mart(
        customer_marts.customer_lifetime_value,
        SALES_INPUTS,
        ["customer_id"],
        "lifetime_net_revenue",
        subtotal="per_customer",
    ),
    "shipping_analysis": Mart(
        customer_marts.shipping_analysis, SALES_INPUTS, SHIPPING_GROUP_COLUMNS
    ),
    "supplier_performance": Mart(
        supply_marts.supplier_performance, SUPPLY_INPUTS, ["supplier_id"]
    ),
    "part_pricing_analysis": Mart(
        supply_marts.part_pricing_analysis,
        (LINES, OFFERS, PARTS),
        PART_CATEGORY_COLUMNS,
        "total_net_revenue",
    ),
}

# Models in a layer depend only on earlier layers, so they can be built concurrently.
LAYERS = (tuple(STAGING_MODELS), tuple(MARTS))
MODELS = (*STAGING_MODELS, *MARTS)


def get_model_dependencies(model: str) -> tuple[str, ...]:
    return MARTS[model].reads if model in MARTS else ()
