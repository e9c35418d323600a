"""DuckDB SQL equivalents of the drill-down queries."""

from martworks.plans.warehouse_sql import CUSTOMER_GEOGRAPHY_JOIN, NET_REVENUE_EXPR

_LINE_KEY_COLUMNS = "orderkey AS order_id, linenumber AS line_number"
_PART_SUPPLIER_COLUMNS = "partkey AS part_id, suppkey AS supplier_id"
_CHARGE_EXPR = f"({NET_REVENUE_EXPR})::DECIMAL(24,4) * (1 + tax)"

LINES_WITH_ORDERS = f"""
    SELECT {_LINE_KEY_COLUMNS}, custkey AS customer_id, orderdate AS order_date
    FROM src_lineitem JOIN src_orders USING (orderkey)
"""

CUSTOMER_GEOGRAPHY = f"""
    SELECT custkey AS customer_id, n_name AS nation_name, r_name AS region_name
    FROM src_customer c {CUSTOMER_GEOGRAPHY_JOIN}
"""

LINES_WITH_OFFERS = f"""
    SELECT {_LINE_KEY_COLUMNS}, {_PART_SUPPLIER_COLUMNS}, offer_count
    FROM src_lineitem
    JOIN (SELECT partkey, suppkey, count(*) AS offer_count FROM src_partsupp GROUP BY ALL)
        USING (partkey, suppkey)
"""

CUSTOMER_ACTIVITY = """
    SELECT custkey AS customer_id, nullif(count(DISTINCT o.orderkey), 0) AS orders,
        if(orders > 0, count(DISTINCT l.orderkey), NULL) AS with_lines,
        nullif(count(l.orderkey), 0) AS lines
    FROM src_customer LEFT JOIN src_orders o USING (custkey)
    LEFT JOIN src_lineitem l ON l.orderkey = o.orderkey
    GROUP BY custkey
"""

OFFER_SALES = f"""
    SELECT {_PART_SUPPLIER_COLUMNS}, (
        SELECT nullif(count(*), 0) FROM src_lineitem l
        WHERE l.partkey = o.partkey AND l.suppkey = o.suppkey
    ) AS line_count
    FROM src_partsupp o
"""

ORDERS_BY_STATUS = """
    SELECT orderstatus AS order_status, orderpriority AS order_priority, count(*) AS order_count
    FROM src_orders GROUP BY ALL
"""

LINE_COUNTS_BY_ORDER = """
    SELECT orderkey AS order_id, count(*) AS line_count, count(linenumber) AS line_item_count
    FROM src_lineitem GROUP BY ALL
"""

VARIETY_BY_SHIP_MODE = """
    SELECT shipmode AS ship_mode, count(DISTINCT orderkey) AS orders,
        count(DISTINCT partkey) AS parts, count(DISTINCT suppkey) AS suppliers
    FROM src_lineitem GROUP BY ALL
"""

TOTALS_BY_SHIP_MODE = f"""
    SELECT shipmode AS ship_mode, count(*) AS line_count, count(linenumber) AS line_item_count,
        sum(quantity)::DOUBLE AS total_quantity, sum(extendedprice)::DOUBLE AS gross_revenue,
        sum({NET_REVENUE_EXPR})::DOUBLE AS net_revenue, sum({_CHARGE_EXPR})::DOUBLE AS total_with_tax
    FROM src_lineitem l GROUP BY ALL
"""

MEANS_BY_SHIP_MODE = """
    SELECT shipmode AS ship_mode, avg(quantity) AS avg_quantity,
        avg(extendedprice) AS avg_extended_price, avg(discount) AS avg_discount
    FROM src_lineitem GROUP BY ALL
"""

ORDER_RANGES_BY_CUSTOMER = """
    SELECT custkey AS customer_id, min(orderdate) AS first_order_date,
        max(orderdate) AS last_order_date, min(totalprice)::DOUBLE AS least_total,
        max(totalprice)::DOUBLE AS greatest_total
    FROM src_orders GROUP BY ALL
"""

INCIDENTS_BY_SUPPLIER = """
    SELECT suppkey AS supplier_id, count(*) FILTER (receiptdate > commitdate) AS late,
        count(*) FILTER (returnflag = 'R') AS returned
    FROM src_lineitem GROUP BY ALL
"""

INCIDENT_RATES_BY_SHIP_MODE = """
    SELECT shipmode AS ship_mode,
        count(*) FILTER (receiptdate > commitdate) / count(*) AS late_rate,
        count(*) FILTER (returnflag = 'R') / count(*) AS return_rate
    FROM src_lineitem GROUP BY ALL
"""

LINE_NET_REVENUE = f"SELECT {_LINE_KEY_COLUMNS}, ({NET_REVENUE_EXPR})::DOUBLE AS net_revenue FROM src_lineitem l"

LINE_CHARGES = f"SELECT {_LINE_KEY_COLUMNS}, ({_CHARGE_EXPR})::DOUBLE AS total_with_tax FROM src_lineitem l"

OFFER_MARGINS = f"""
    SELECT {_PART_SUPPLIER_COLUMNS}, (retailprice - supplycost)::DOUBLE AS margin
    FROM src_partsupp JOIN src_part USING (partkey)
"""

LINE_DELIVERY_DAYS = f"""
    SELECT {_LINE_KEY_COLUMNS}, (receiptdate - shipdate)::INT AS transit_days,
        (receiptdate - commitdate)::INT AS days_late
    FROM src_lineitem
"""

LINE_VERDICTS = f"""
    SELECT {_LINE_KEY_COLUMNS}, if(receiptdate > commitdate, 'late', 'on time') AS delivery,
        if(returnflag = 'R', 'returned', 'kept') AS disposition
    FROM src_lineitem
"""

LINE_AMOUNTS = f"""
    SELECT {_LINE_KEY_COLUMNS}, quantity::DOUBLE AS quantity, extendedprice::DOUBLE AS extended_price,
        discount::DOUBLE AS discount, tax::DOUBLE AS tax
    FROM src_lineitem
"""

LINE_UNIT_PRICES = f"""
    SELECT {_LINE_KEY_COLUMNS}, extendedprice::DOUBLE / nullif(quantity, 0)::DOUBLE AS unit_price
    FROM src_lineitem
"""

PART_SALES = f"""
    SELECT partkey AS part_id, ifnull(sum(quantity), 0)::DOUBLE AS total_quantity,
        ifnull(sum({NET_REVENUE_EXPR}), 0)::DOUBLE AS net_revenue
    FROM src_part LEFT JOIN src_lineitem l USING (partkey)
    GROUP BY ALL
"""
