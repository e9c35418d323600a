"""Dashboard reports in DuckDB SQL."""

from martworks.plans.warehouse_sql import (
    CUSTOMER_GEOGRAPHY_JOIN,
    NET_REVENUE_EXPR,
    SALES_LINES_JOIN,
)

_LINES_NATION_JOIN = """
    src_lineitem l JOIN src_orders o USING (orderkey) JOIN src_customer c USING (custkey)
    JOIN nation ON n_nationkey = c.nationkey
"""

REVENUE_ROLLUP = f"""
    SELECT CASE grouping(r_name, n_name, year(orderdate))
            WHEN 0 THEN 'year' WHEN 1 THEN 'nation' WHEN 3 THEN 'region' ELSE 'total' END AS grain,
        r_name AS region_name, n_name AS nation_name, year(orderdate)::INT AS order_year,
        count(DISTINCT custkey) AS customer_count, count(DISTINCT orderkey) AS order_count,
        count(*) AS line_count, sum({NET_REVENUE_EXPR})::DOUBLE AS net_revenue
    FROM {SALES_LINES_JOIN}
    GROUP BY ROLLUP (r_name, n_name, year(orderdate))
    HAVING count(*) > 0
"""

REVENUE_MONTHLY_TREND = f"""
    WITH sales AS (
        SELECT n_name AS nation_name, date_trunc('month', orderdate)::DATE AS month_start,
            count(DISTINCT orderkey) AS orders, sum({NET_REVENUE_EXPR}) AS net
        FROM {_LINES_NATION_JOIN} WHERE orderdate IS NOT NULL GROUP BY ALL
    ), calendar AS (
        SELECT nation_name,
            unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
                AS month_start
        FROM sales GROUP BY nation_name
    ), months AS (
        SELECT nation_name, month_start, ifnull(orders, 0) AS orders, ifnull(net, 0) AS net
        FROM calendar LEFT JOIN sales USING (nation_name, month_start)
    )
    SELECT nation_name, month_start, orders AS order_count, net::DOUBLE AS net_revenue,
        (SELECT sum(e.net) FROM months e WHERE e.nation_name = m.nation_name
            AND e.month_start BETWEEN date_trunc('year', m.month_start) AND m.month_start
        )::DOUBLE AS year_to_date,
        (SELECT e.net FROM months e WHERE e.nation_name = m.nation_name
            AND e.month_start = m.month_start - INTERVAL 1 YEAR)::DOUBLE AS year_before
    FROM months m
"""

TOP_CUSTOMERS_BY_NATION = f"""
    WITH valued AS (
        SELECT n_name, custkey, c.name, sum({NET_REVENUE_EXPR}) AS net
        FROM {_LINES_NATION_JOIN} GROUP BY ALL HAVING net IS NOT NULL
    )
    SELECT n_name AS nation_name,
        row_number() OVER (PARTITION BY n_name ORDER BY net DESC, custkey)::INT AS revenue_rank,
        custkey AS customer_id, name AS customer_name, net::DOUBLE AS lifetime_net_revenue,
        net::DOUBLE / nullif(sum(net) OVER (PARTITION BY n_name), 0)::DOUBLE AS nation_share
    FROM valued
    QUALIFY revenue_rank <= 10
"""

DASHBOARD_TOP_ORDERS = f"""
    SELECT row_number() OVER (ORDER BY sum({NET_REVENUE_EXPR}) DESC NULLS LAST, orderkey)::INT AS revenue_rank,
        orderkey AS order_id, orderdate AS order_date, c.name AS customer_name,
        n_name AS customer_nation, sum({NET_REVENUE_EXPR})::DOUBLE AS net_revenue
    FROM {SALES_LINES_JOIN}
    GROUP BY orderkey, orderdate, c.name, n_name
    QUALIFY revenue_rank <= 10000
"""

CUSTOMER_COHORTS = f"""
    WITH placed AS (
        SELECT orderkey, custkey, orderdate,
            date_trunc('month', min(orderdate) OVER (PARTITION BY custkey))::DATE AS cohort_month
        FROM src_orders JOIN src_customer USING (custkey) WHERE orderdate IS NOT NULL
    ), sizes AS (
        SELECT cohort_month, count(DISTINCT custkey) AS cohort_size FROM placed GROUP BY ALL
    ), activity AS (
        SELECT cohort_month, date_diff('month', cohort_month, orderdate)::INT AS month_offset,
            count(DISTINCT custkey) AS active_customers, ifnull(sum({NET_REVENUE_EXPR}), 0) AS net
        FROM placed LEFT JOIN src_lineitem l USING (orderkey) GROUP BY ALL
    )
    SELECT cohort_month, month_offset, cohort_size, active_customers,
        active_customers / cohort_size AS retention, net::DOUBLE AS net_revenue,
        sum(net) OVER (PARTITION BY cohort_month ORDER BY month_offset)::DOUBLE / cohort_size
            AS value_per_customer
    FROM activity JOIN sizes USING (cohort_month)
"""

ORDER_VALUE_PER_ORDER = f"""
    WITH per_order AS (
        SELECT r_name, n_name, count(*) AS order_count, avg(totalprice) AS avg_per_order,
            median(totalprice::DOUBLE) AS median_per_order
        FROM src_orders JOIN src_customer c USING (custkey) {CUSTOMER_GEOGRAPHY_JOIN}
        WHERE orderkey IN (SELECT orderkey FROM src_lineitem) GROUP BY ALL
    ), per_line AS (
        SELECT r_name, n_name, avg(totalprice) AS avg_per_line FROM {SALES_LINES_JOIN} GROUP BY ALL
    )
    SELECT r_name AS region_name, n_name AS nation_name, order_count, avg_per_order, avg_per_line,
        median_per_order
    FROM per_order JOIN per_line USING (r_name, n_name)
"""

SUPPLIER_STOCK_PER_OFFER = """
    WITH offers AS (
        SELECT *, availqty::DECIMAL(20,0) * supplycost AS worth, NOT EXISTS (
            FROM src_lineitem l WHERE l.partkey = o.partkey AND l.suppkey = o.suppkey
        ) AS unsold
        FROM src_partsupp o
    )
    SELECT suppkey AS supplier_id, count(partkey) AS offer_count,
        min(supplycost)::DOUBLE AS min_supply_cost, avg(supplycost) AS avg_supply_cost,
        ifnull(sum(availqty), 0)::BIGINT AS total_available_quantity,
        ifnull(sum(worth), 0)::DOUBLE AS stock_value, count(*) FILTER (unsold) AS unsold_offers,
        ifnull(sum(worth) FILTER (unsold), 0)::DOUBLE AS unsold_stock_value
    FROM src_supplier LEFT JOIN offers USING (suppkey)
    GROUP BY ALL
"""

PART_PRICING_PER_PART = f"""
    WITH facts AS (
        SELECT partkey, 1 AS is_part, retailprice AS price FROM src_part
        UNION ALL BY NAME SELECT partkey, supplycost, availqty FROM src_partsupp
        UNION ALL BY NAME SELECT partkey, quantity, {NET_REVENUE_EXPR} AS net FROM src_lineitem l
    )
    SELECT p.type AS part_type, brand, mfgr AS manufacturer, container,
        count(is_part) AS part_count, avg(price) AS avg_retail_price,
        avg(supplycost) AS avg_supply_cost, avg(retailprice - supplycost) AS avg_margin,
        ifnull(sum(availqty), 0)::BIGINT AS total_available_inventory,
        ifnull(sum(quantity), 0)::DOUBLE AS total_quantity_sold,
        ifnull(sum(net), 0)::DOUBLE AS total_net_revenue
    FROM src_part p JOIN facts USING (partkey)
    GROUP BY ALL
"""

SUPPLIER_DELIVERY_SCORECARD = """
    WITH judged AS (
        SELECT *, receiptdate > commitdate AS late,
            avg((receiptdate > commitdate)::INT) OVER (PARTITION BY shipmode) AS mode_rate
        FROM src_lineitem WHERE receiptdate IS NOT NULL AND commitdate IS NOT NULL
    )
    SELECT suppkey AS supplier_id, name AS supplier_name, count(*) AS judged_lines,
        count(*) FILTER (late) AS late_lines, avg(late::INT) AS late_rate,
        avg(mode_rate) AS expected_late_rate,
        avg(receiptdate - commitdate) FILTER (late) AS avg_days_late,
        count(*) FILTER (returnflag = 'R') AS returned_lines
    FROM judged JOIN src_supplier USING (suppkey)
    GROUP BY ALL
"""

CHEAPEST_SUPPLIER_SAVINGS = """
    WITH costs AS (
        SELECT partkey, suppkey, min(supplycost) AS cost
        FROM src_partsupp WHERE supplycost IS NOT NULL GROUP BY ALL
    ), best AS (
        SELECT partkey, suppkey AS best_supplier_id, supplycost AS least_cost
        FROM src_partsupp WHERE supplycost IS NOT NULL AND availqty > 0
        QUALIFY row_number() OVER (PARTITION BY partkey ORDER BY supplycost, suppkey) = 1
    )
    SELECT partkey AS part_id, best_supplier_id, least_cost::DOUBLE AS best_cost,
        sum(quantity)::DOUBLE AS units_sold,
        sum(quantity::DECIMAL(20,2) * cost)::DOUBLE AS actual_cost,
        sum(quantity::DECIMAL(20,2) * greatest(cost - least_cost, 0))::DOUBLE AS possible_savings
    FROM src_lineitem JOIN costs USING (partkey, suppkey) JOIN best USING (partkey)
    WHERE quantity > 0
    GROUP BY ALL
"""

DELIVERY_DAYS_QUANTILES = f"""
    WITH transit AS (
        SELECT shipmode AS ship_mode, r_name AS customer_region, count(*) AS line_count,
            list_sort(list((receiptdate - shipdate)::INT)) AS days
        FROM {SALES_LINES_JOIN} WHERE receiptdate - shipdate IS NOT NULL GROUP BY ALL
    )
    SELECT * EXCLUDE days, days[(line_count * 50 + 99) // 100] AS p50_days,
        days[(line_count * 90 + 99) // 100] AS p90_days,
        days[(line_count * 99 + 99) // 100] AS p99_days
    FROM transit
"""

# Exact distinct counts for the metrics that `revenue_reach_approx` estimates.
EXACT_REVENUE_REACH = f"""
    SELECT CASE grouping(r_name, year(orderdate))
            WHEN 0 THEN 'year' WHEN 1 THEN 'region' ELSE 'total' END AS grain,
        r_name AS region_name, year(orderdate)::INT AS order_year, count(*) AS line_count,
        count(DISTINCT custkey) AS customers, count(DISTINCT orderkey) AS orders,
        count(DISTINCT partkey) AS parts
    FROM {SALES_LINES_JOIN}
    WHERE orderdate IS NOT NULL
    GROUP BY ROLLUP (r_name, year(orderdate))
    HAVING count(*) > 0
"""
