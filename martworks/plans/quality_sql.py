"""Data quality checks in DuckDB SQL."""

from martworks.plans.warehouse_sql import CUSTOMER_GEOGRAPHY_JOIN, NET_REVENUE_EXPR


def _build_key_check_sql(
    table: str, key: str, ref_table: str | None = None, prefix: str = ""
) -> str:
    columns = key.split(",")
    join_condition = " AND ".join(
        f"other.{prefix}{column} = checked.{column}" for column in columns
    )
    match_count = (
        f"(SELECT count(*) FROM {ref_table or table} other WHERE {join_condition})"
    )
    has_null = " OR ".join(f"{column} IS NULL" for column in columns)
    return f"""
        SELECT '{table}' AS table_name, '{key}' AS key_columns,
            '{"reference" if ref_table else "unique"}' AS rule, count(*) AS rows_checked,
            count(*) FILTER (has_null) AS null_rows,
            count(*) FILTER (NOT has_null AND matches {"= 0" if ref_table else "> 1"}) AS failed_rows
        FROM (SELECT {has_null} AS has_null, {match_count} AS matches FROM {table} checked)
    """


SOURCE_KEY_CHECKS = " UNION ALL ".join(
    [
        _build_key_check_sql("src_supplier", "suppkey"),
        _build_key_check_sql("src_customer", "custkey"),
        _build_key_check_sql("src_part", "partkey"),
        _build_key_check_sql("src_orders", "orderkey"),
        _build_key_check_sql("src_partsupp", "partkey,suppkey"),
        _build_key_check_sql("src_lineitem", "orderkey,linenumber"),
        _build_key_check_sql("src_supplier", "nationkey", "nation", "n_"),
        _build_key_check_sql("src_customer", "nationkey", "nation", "n_"),
        _build_key_check_sql("src_orders", "custkey", "src_customer"),
        _build_key_check_sql("src_partsupp", "partkey", "src_part"),
        _build_key_check_sql("src_partsupp", "suppkey", "src_supplier"),
        _build_key_check_sql("src_lineitem", "orderkey", "src_orders"),
        _build_key_check_sql("src_lineitem", "partkey", "src_part"),
        _build_key_check_sql("src_lineitem", "suppkey", "src_supplier"),
        _build_key_check_sql("src_lineitem", "partkey,suppkey", "src_partsupp"),
    ]
)

LINE_ITEMS_QUARANTINE = """
    SELECT orderkey AS order_id, linenumber AS line_number, partkey AS part_id,
        suppkey AS supplier_id, concat_ws(',',
            if(orderkey IN (SELECT orderkey FROM src_orders), NULL, 'orderkey'),
            if(linenumber >= 1, NULL, 'linenumber'),
            if(quantity BETWEEN 1 AND 50, NULL, 'quantity'),
            if(discount BETWEEN 0 AND 0.10, NULL, 'discount'),
            if(tax BETWEEN 0 AND 0.08, NULL, 'tax'),
            if(returnflag IN ('R', 'A', 'N'), NULL, 'returnflag'),
            if(linestatus IN ('F', 'O'), NULL, 'linestatus'),
            if(shipinstruct IN ('DELIVER IN PERSON', 'COLLECT COD', 'TAKE BACK RETURN', 'NONE'),
                NULL, 'shipinstruct'),
            if(shipmode IN ('AIR', 'FOB', 'MAIL', 'RAIL', 'REG AIR', 'SHIP', 'TRUCK'),
                NULL, 'shipmode')
        ) AS reasons
    FROM src_lineitem
    WHERE reasons <> ''
"""

ORDER_TOTAL_MISMATCHES = f"""
    WITH charged AS (
        SELECT orderkey, ({NET_REVENUE_EXPR})::DECIMAL(24,4) * (1 + tax) AS charge FROM src_lineitem l
    )
    SELECT coalesce(o.orderkey, l.orderkey) AS order_id, count(l.orderkey) AS line_count,
        totalprice::DOUBLE AS recorded_total, sum(charge)::DOUBLE AS line_total,
        CASE WHEN o.orderkey IS NULL THEN 'no_order'
            WHEN line_count = 0 THEN 'no_lines'
            WHEN totalprice IS NULL OR count(charge) < line_count THEN 'incomplete'
            WHEN abs(totalprice - sum(charge)) > 0.01 * line_count THEN 'mismatch' END AS problem
    FROM src_orders o FULL JOIN charged l ON l.orderkey = o.orderkey
    GROUP BY o.orderkey, l.orderkey, totalprice
    HAVING problem IS NOT NULL
"""

MART_RECONCILIATION = f"""
    WITH weighted AS (
        SELECT unnest(['revenue_by_region', 'order_summary', 'customer_lifetime_value',
            'shipping_analysis']) AS mart, {NET_REVENUE_EXPR} AS net, (
            SELECT count(*) FROM src_orders o JOIN src_customer c USING (custkey) {CUSTOMER_GEOGRAPHY_JOIN}
            WHERE o.orderkey = l.orderkey
        ) AS weight
        FROM src_lineitem l
        UNION ALL
        SELECT 'supplier_performance', {NET_REVENUE_EXPR}, (
            SELECT count(*) FROM src_partsupp o JOIN src_supplier c USING (suppkey) {CUSTOMER_GEOGRAPHY_JOIN}
            WHERE o.partkey = l.partkey AND o.suppkey = l.suppkey
        )
        FROM src_lineitem l
        UNION ALL
        SELECT 'part_pricing_analysis', {NET_REVENUE_EXPR}, (
            SELECT count(*) FROM src_partsupp o JOIN src_part USING (partkey)
            WHERE o.partkey = l.partkey AND o.suppkey = l.suppkey
        )
        FROM src_lineitem l
    ), marts AS (
        SELECT unnest(['revenue_by_region', 'order_summary', 'customer_lifetime_value',
            'shipping_analysis', 'supplier_performance', 'part_pricing_analysis']) AS mart
    )
    SELECT mart, count(weight) AS source_lines, count(*) FILTER (weight = 0) AS dropped_lines,
        count(*) FILTER (weight > 1) AS multiplied_lines, ifnull(sum(net), 0)::DOUBLE AS source_net,
        ifnull(sum(net * weight), 0)::DOUBLE AS mart_net
    FROM marts LEFT JOIN weighted USING (mart)
    GROUP BY ALL
"""
