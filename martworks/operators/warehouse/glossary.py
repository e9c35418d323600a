"""Descriptions of the warehouse's relations and columns.

They are stored as table and column comments and published to the data catalog via the manifest.
Each column name has one description across relations; raw columns use that of their staging name.
"""

from pyspark.sql.types import StructField, StructType

from martworks.operators.warehouse.staging import STAGING_MODELS

RELATIONS = {
    "region": "Raw list of world regions.",
    "nation": "Raw list of nations, each within a region.",
    "src_customer": "Raw customer accounts.",
    "src_supplier": "Raw supplier accounts.",
    "src_part": "Raw list of the goods on sale.",
    "src_partsupp": "Raw offers of a good by a supplier; a pair may come more than once.",
    "src_orders": "Raw order headers.",
    "src_lineitem": "Raw order lines; a line may come more than once.",
    "stg_regions": "Regions under the warehouse's column names.",
    "stg_nations": "Nations under the warehouse's column names.",
    "stg_customers": "Customers under the warehouse's column names.",
    "stg_suppliers": "Suppliers under the warehouse's column names.",
    "stg_parts": "Parts under the warehouse's column names.",
    "stg_part_suppliers": "Suppliers' offers of parts under the warehouse's column names.",
    "stg_orders": "Orders under the warehouse's column names.",
    "stg_line_items": "Order lines under the warehouse's column names.",
    "revenue_by_region": "Customers, orders and net revenue of each nation that has sales.",
    "order_summary": "Each order that has lines, with its customer, geography and line totals.",
    "customer_lifetime_value": "What each customer has ordered so far, even if that is nothing.",
    "shipping_analysis": "Speed, lateness and returns by ship mode and the customer's nation.",
    "supplier_performance": "Sales of each supplier, with the cost and stock of what it sold.",
    "part_pricing_analysis": "Prices, margins, stock and sales of each category of offered parts.",
}

COLUMN_DESCRIPTIONS = {
    "region_id": "Key of the region.",
    "region_name": "What the region is called.",
    "region_comment": "Always null: regions arrive without remarks.",
    "nation_id": "Key of the nation.",
    "nation_name": "What the nation is called.",
    "nation_comment": "Always null: nations arrive without remarks.",
    "customer_id": "Key of the customer.",
    "customer_name": "What the customer is called.",
    "customer_address": "Where the customer gets its post.",
    "customer_phone": "Where to call the customer.",
    "customer_comment": "Remarks on the customer.",
    "customer_nation": "Name of the nation that the customer is in.",
    "customer_region": "Name of the region that the customer is in.",
    "account_balance": "Money on the account; negative when overdrawn.",
    "market_segment": "The customer's line of business.",
    "supplier_id": "Key of the supplier.",
    "supplier_name": "What the supplier is called.",
    "supplier_address": "Where the supplier gets its post.",
    "supplier_phone": "Where to call the supplier.",
    "supplier_comment": "Remarks on the supplier.",
    "supplier_nation": "Name of the nation that the supplier is in.",
    "supplier_region": "Name of the region that the supplier is in.",
    "part_id": "Key of the part.",
    "part_name": "What the part is called.",
    "manufacturer": "Who makes the part.",
    "brand": "The label under which the part is sold.",
    "part_type": "Grade, finish and material of the part.",
    "part_size": "Size class of the part.",
    "container": "What the part is packed in.",
    "retail_price": "List price of one unit.",
    "part_comment": "Remarks on the part.",
    "available_quantity": "Units of the part that the supplier has in stock.",
    "supply_cost": "What the supplier charges for one unit.",
    "partsupplier_comment": "Remarks on the offer.",
    "order_id": "Key of the order.",
    "order_status": "F when fulfilled, O while open, P in between.",
    "total_price": "The order's total with tax, as recorded on its header.",
    "order_date": "The day on which the order came in.",
    "order_priority": "Urgency, from 1-URGENT down to 5-LOW.",
    "clerk": "Who took the order.",
    "ship_priority": "The order's rank in the shipping queue.",
    "order_comment": "Remarks on the order.",
    "line_number": "Place of the line in its order; not unique.",
    "quantity": "Units on the line.",
    "extended_price": "Price of all units on the line, before discount and tax.",
    "discount": "Fraction taken off the line's price.",
    "tax": "Fraction added to the line's discounted price.",
    "return_flag": "R when sent back, A when accepted, N before receipt.",
    "line_status": "F once shipped, O before that.",
    "ship_date": "The day on which the line left the supplier.",
    "commit_date": "The day for which delivery was promised.",
    "receipt_date": "The day on which the line reached the customer.",
    "ship_instructions": "What the carrier is to do on delivery.",
    "ship_mode": "How the line travels.",
    "line_item_comment": "Remarks on the line.",
    "customer_count": "Different customers that bought.",
    "order_count": "Different orders that have lines.",
    "net_revenue": "Sum of the lines' prices after discount, without tax.",
    "avg_order_value": "Mean recorded order total, each order weighted by its number of lines.",
    "line_item_count": "Lines of the order that have a line number.",
    "total_quantity": "Units on all lines of the order.",
    "gross_revenue": "Sum of the lines' prices before discount.",
    "total_with_tax": "Sum of the lines' prices after discount and with tax.",
    "total_orders": "Orders of the customer, with or without lines.",
    "first_order_date": "The day of the customer's earliest order.",
    "last_order_date": "The day of the customer's latest order.",
    "lifetime_net_revenue": "Net revenue of everything the customer has ordered.",
    "lifetime_quantity": "Units that the customer has ordered.",
    "revenue_per_order": "Lifetime net revenue divided by the number of orders.",
    "total_line_items": "The customer's lines that have a line number.",
    "distinct_parts_ordered": "Different parts on the customer's lines.",
    "distinct_suppliers_used": "Different suppliers on the customer's lines.",
    "shipment_count": "Lines in the group.",
    "total_quantity_shipped": "Units on the group's lines.",
    "avg_delivery_days": "Mean days from shipping to receipt.",
    "avg_receipt_vs_commit_days": "Mean days from the promised day to receipt; negative if early.",
    "avg_days_to_ship": "Mean days from the order to shipping.",
    "late_deliveries": "Lines received after the promised day.",
    "late_delivery_rate": "Late lines as a share of all lines, received or not.",
    "returned_items": "Lines that were sent back.",
    "return_rate": "Returned lines as a share of all lines.",
    "orders_fulfilled": "Different orders with a line that matches one of the supplier's offers.",
    "total_quantity_supplied": "Units on the supplier's lines.",
    "total_revenue": "Sum of the prices of the supplier's lines before discount.",
    "avg_item_price": "Mean price of a line before discount.",
    "min_supply_cost": "Least unit cost among the offers that sold.",
    "avg_supply_cost": "Mean unit cost, each offer weighted by its number of lines.",
    "total_available_quantity": "Stock of the offers that sold, counted once per line.",
    "part_count": "Different parts that have an offer.",
    "avg_retail_price": "Mean list price, weighted by offers and their lines.",
    "min_retail_price": "List price of the cheapest part.",
    "max_retail_price": "List price of the dearest part.",
    "supplier_count": "Different suppliers that offer one of the parts.",
    "avg_margin": "Mean of list price less unit cost, each offer weighted by its lines.",
    "total_available_inventory": "Stock on offer, counted once per line and once if unsold.",
    "total_quantity_sold": "Units sold from the offers; 0 without sales.",
    "total_net_revenue": "Net revenue from the offers; 0 without sales.",
    "avg_discount_applied": "Mean discount of the lines sold; 0 without sales.",
}

_STAGING_NAMES = {
    (model.source, raw_name): staging_name
    for model in STAGING_MODELS.values()
    for staging_name, raw_name in model.columns.items()
}


def describe_column(relation: str, column: str) -> str:
    return COLUMN_DESCRIPTIONS[_STAGING_NAMES.get((relation, column), column)]


def add_column_comments(relation: str, schema: StructType) -> StructType:
    """Return the relation's table schema, with each column's description as its comment."""
    return StructType(
        [
            StructField(
                f.name,
                f.dataType,
                metadata={"comment": describe_column(relation, f.name)},
            )
            for f in schema
        ]
    )
