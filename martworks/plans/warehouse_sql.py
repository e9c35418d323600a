"""Reference DuckDB SQL for the warehouse models, written as unoptimized joins of the raw tables."""

NET_REVENUE_EXPR = "l.extendedprice * (1 - l.discount)"
CUSTOMER_GEOGRAPHY_JOIN = """
    JOIN nation ON n_nationkey = c.nationkey
    JOIN region ON r_regionkey = n_regionkey
"""
SALES_LINES_JOIN = f"""
    src_lineitem l JOIN src_orders o USING (orderkey) JOIN src_customer c USING (custkey)
    {CUSTOMER_GEOGRAPHY_JOIN}
"""

STG_REGIONS = """
    SELECT r_regionkey AS region_id, r_name AS region_name, NULL::VARCHAR AS region_comment
    FROM region
"""

STG_NATIONS = """
    SELECT n_nationkey AS nation_id, n_name AS nation_name, n_regionkey AS region_id,
        NULL::VARCHAR AS nation_comment
    FROM nation
"""

STG_CUSTOMERS = """
    SELECT * FROM src_customer AS renamed(customer_id, customer_name, customer_address, nation_id,
        customer_phone, account_balance, market_segment, customer_comment)
"""

STG_SUPPLIERS = """
    SELECT * FROM src_supplier AS renamed(supplier_id, supplier_name, supplier_address, nation_id,
        supplier_phone, account_balance, supplier_comment)
"""

STG_PARTS = """
    SELECT * FROM src_part AS renamed(part_id, part_name, manufacturer, brand, part_type, part_size,
        container, retail_price, part_comment)
"""

STG_PART_SUPPLIERS = """
    SELECT * FROM src_partsupp AS renamed(part_id, supplier_id, available_quantity, supply_cost,
        partsupplier_comment)
"""

STG_ORDERS = """
    SELECT * FROM src_orders AS renamed(order_id, customer_id, order_status, total_price,
        order_date, order_priority, clerk, ship_priority, order_comment)
"""

STG_LINE_ITEMS = """
    SELECT * FROM src_lineitem AS renamed(order_id, line_number, part_id, supplier_id, quantity,
        extended_price, discount, tax, return_flag, line_status, ship_date, commit_date,
        receipt_date, ship_instructions, ship_mode, line_item_comment)
"""

REVENUE_BY_REGION = f"""
    SELECT r_name AS region_name, n_name AS nation_name,
        count(DISTINCT custkey) AS customer_count, count(DISTINCT orderkey) AS order_count,
        sum({NET_REVENUE_EXPR})::DOUBLE AS net_revenue, avg(totalprice) AS avg_order_value
    FROM {SALES_LINES_JOIN}
    GROUP BY ALL
"""

ORDER_SUMMARY = f"""
    SELECT orderkey AS order_id, orderdate AS order_date, orderstatus AS order_status,
        orderpriority AS order_priority, c.name AS customer_name, mktsegment AS market_segment,
        n_name AS customer_nation, r_name AS customer_region, totalprice::DOUBLE AS total_price,
        count(linenumber) AS line_item_count, sum(quantity)::DOUBLE AS total_quantity,
        sum(extendedprice)::DOUBLE AS gross_revenue, sum({NET_REVENUE_EXPR})::DOUBLE AS net_revenue,
        sum(({NET_REVENUE_EXPR})::DECIMAL(24,4) * (1 + tax))::DOUBLE AS total_with_tax
    FROM {SALES_LINES_JOIN}
    GROUP BY ALL
"""

CUSTOMER_LIFETIME_VALUE = f"""
    SELECT custkey AS customer_id, c.name AS customer_name, mktsegment AS market_segment,
        n_name AS customer_nation, r_name AS customer_region, acctbal::DOUBLE AS account_balance,
        count(DISTINCT orderkey) AS total_orders,
        min(orderdate) AS first_order_date, max(orderdate) AS last_order_date,
        sum({NET_REVENUE_EXPR})::DOUBLE AS lifetime_net_revenue, sum(quantity)::DOUBLE AS lifetime_quantity,
        avg(totalprice) AS avg_order_value,
        sum({NET_REVENUE_EXPR})::DOUBLE / count(DISTINCT orderkey) AS revenue_per_order,
        count(linenumber) AS total_line_items, count(DISTINCT partkey) AS distinct_parts_ordered,
        count(DISTINCT suppkey) AS distinct_suppliers_used
    FROM src_customer c {CUSTOMER_GEOGRAPHY_JOIN}
    LEFT JOIN src_orders o USING (custkey) LEFT JOIN src_lineitem l USING (orderkey)
    GROUP BY ALL
"""

SHIPPING_ANALYSIS = f"""
    SELECT shipmode AS ship_mode, r_name AS customer_region, n_name AS customer_nation,
        count(*) AS shipment_count, sum(quantity)::DOUBLE AS total_quantity_shipped,
        sum({NET_REVENUE_EXPR})::DOUBLE AS net_revenue,
        avg(receiptdate - shipdate) AS avg_delivery_days,
        avg(receiptdate - commitdate) AS avg_receipt_vs_commit_days,
        avg(shipdate - orderdate) AS avg_days_to_ship,
        count(*) FILTER (receiptdate > commitdate) AS late_deliveries,
        late_deliveries / shipment_count AS late_delivery_rate,
        count(*) FILTER (returnflag = 'R') AS returned_items,
        returned_items / shipment_count AS return_rate
    FROM {SALES_LINES_JOIN}
    GROUP BY 1, 2, 3
"""

SUPPLIER_PERFORMANCE = f"""
    SELECT suppkey AS supplier_id, s.name AS supplier_name, n_name AS supplier_nation,
        r_name AS supplier_region, count(DISTINCT orderkey) AS orders_fulfilled,
        sum(quantity)::DOUBLE AS total_quantity_supplied,
        sum(extendedprice)::DOUBLE AS total_revenue, sum({NET_REVENUE_EXPR})::DOUBLE AS net_revenue,
        avg(extendedprice) AS avg_item_price, min(supplycost)::DOUBLE AS min_supply_cost,
        avg(supplycost) AS avg_supply_cost, sum(availqty)::BIGINT AS total_available_quantity
    FROM src_lineitem l JOIN src_partsupp USING (partkey, suppkey)
    JOIN src_supplier s USING (suppkey)
    JOIN nation ON n_nationkey = s.nationkey JOIN region ON r_regionkey = n_regionkey
    GROUP BY ALL
"""

PART_PRICING_ANALYSIS = f"""
    SELECT p.type AS part_type, brand, mfgr AS manufacturer, container,
        count(DISTINCT partkey) AS part_count, avg(retailprice) AS avg_retail_price,
        min(retailprice)::DOUBLE AS min_retail_price, max(retailprice)::DOUBLE AS max_retail_price,
        count(DISTINCT suppkey) AS supplier_count, avg(supplycost) AS avg_supply_cost,
        avg(retailprice - supplycost) AS avg_margin,
        sum(availqty)::BIGINT AS total_available_inventory,
        ifnull(sum(quantity), 0)::DOUBLE AS total_quantity_sold,
        ifnull(sum({NET_REVENUE_EXPR}), 0)::DOUBLE AS total_net_revenue,
        ifnull(avg(discount), 0) AS avg_discount_applied
    FROM src_partsupp JOIN src_part p USING (partkey)
    LEFT JOIN src_lineitem l USING (partkey, suppkey)
    GROUP BY ALL
"""

_MODELS = [
    ("stg_regions", STG_REGIONS, None),
    ("stg_nations", STG_NATIONS, None),
    ("stg_customers", STG_CUSTOMERS, None),
    ("stg_suppliers", STG_SUPPLIERS, None),
    ("stg_parts", STG_PARTS, None),
    ("stg_part_suppliers", STG_PART_SUPPLIERS, None),
    ("stg_orders", STG_ORDERS, None),
    ("stg_line_items", STG_LINE_ITEMS, None),
    ("revenue_by_region", REVENUE_BY_REGION, "net_revenue"),
    ("order_summary", ORDER_SUMMARY, "net_revenue"),
    ("customer_lifetime_value", CUSTOMER_LIFETIME_VALUE, "lifetime_net_revenue"),
    ("shipping_analysis", SHIPPING_ANALYSIS, "net_revenue"),
    ("supplier_performance", SUPPLIER_PERFORMANCE, "net_revenue"),
    ("part_pricing_analysis", PART_PRICING_ANALYSIS, "total_net_revenue"),
]

WAREHOUSE_BUILD = " UNION ALL ".join(f"""
    SELECT '{name}' AS model, '{"table" if revenue_col else "view"}' AS materialization,
        count(*) AS row_count, (SELECT count(*) FROM (DESCRIBE {query}))::INT AS column_count,
        sum({revenue_col or "NULL"})::DOUBLE AS net_revenue
    FROM ({query})
    """ for name, query, revenue_col in _MODELS)


def _with_early_lineitems(query: str) -> str:
    early_lineitems = "FROM main.src_lineitem WHERE shipdate < DATE '2023-12-01'"
    return f"WITH src_lineitem AS ({early_lineitems}) FROM ({query})"


MART_PUBLISH_VERSIONED = " UNION ALL ".join(
    f"""
    SELECT model AS mart, {version} AS version, {version} = 2 AS is_current, row_count, net_revenue
    FROM ({query})
    WHERE materialization = 'table'
    """
    for version, query in (
        (1, _with_early_lineitems(WAREHOUSE_BUILD)),
        (2, WAREHOUSE_BUILD),
    )
)

_MART_KEYS = {
    "revenue_by_region": "region_name, nation_name",
    "order_summary": "order_id",
    "customer_lifetime_value": "customer_id",
    "shipping_analysis": "ship_mode, customer_region, customer_nation",
    "supplier_performance": "supplier_id",
    "part_pricing_analysis": "part_type, brand, manufacturer, container",
}


def _unpivot_mart(name: str, query: str) -> str:
    """Return SQL that unpivots a mart to one row per row key and column."""
    return f"""
        SELECT array_to_string([ifnull(k::VARCHAR, '<null>') FOR k IN [{_MART_KEYS[name]}]], '|')
            AS row_key, cell.key AS name, cell.value, cell.type
        FROM ({query}) AS mart, json_each(to_json(mart)) AS cell
    """


MART_CHANGE_AUDIT = " UNION ALL ".join(f"""
    SELECT '{name}' AS mart, row_key,
        CASE WHEN count(a.type) = 0 THEN 'added' WHEN count(b.type) = 0 THEN 'removed'
            ELSE 'changed' END AS change_kind,
        string_agg(name, ',' ORDER BY name) FILTER (a.type || b.type IS NOT NULL) AS changed_columns
    FROM ({_unpivot_mart(name, _with_early_lineitems(query))}) a
    FULL JOIN ({_unpivot_mart(name, query)}) b USING (row_key, name)
    WHERE CASE WHEN a.type = 'DOUBLE' AND b.type = 'DOUBLE'
        THEN abs(a.value::DOUBLE - b.value::DOUBLE)
            > 1e-9 * greatest(1, abs(a.value::DOUBLE), abs(b.value::DOUBLE))
        ELSE (a.type, a.value) IS DISTINCT FROM (b.type, b.value) END
    GROUP BY row_key
    """ for name, query, revenue_col in _MODELS if revenue_col)

ORDER_SUMMARY_UPSERT = f"""
    WITH loads AS (
        SELECT orderkey AS order_id, count(*) AS lines,
            count(*) FILTER (shipdate < DATE '2023-12-01') AS early_lines
        FROM src_lineitem GROUP BY ALL
    )
    SELECT mart.*,
        CASE early_lines WHEN 0 THEN 'inserted' WHEN lines THEN 'unchanged' ELSE 'updated' END
            AS action
    FROM ({ORDER_SUMMARY}) mart JOIN loads USING (order_id)
"""

CUSTOMER_VALUE_UPSERT = f"""
    SELECT *, CASE WHEN EXISTS (
        FROM src_orders WHERE custkey = customer_id AND (orderdate < DATE '2023-12-01') IS NOT TRUE
    ) THEN 'updated' ELSE 'unchanged' END AS action
    FROM ({CUSTOMER_LIFETIME_VALUE})
"""
