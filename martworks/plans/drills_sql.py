"""DuckDB SQL for the expected recovery drill results, assuming exactly-once processing."""

from martworks.plans.logs_sql import EVENTS_CTES
from martworks.plans.warehouse_sql import WAREHOUSE_BUILD

WAREHOUSE_BUILD_RESUME = f"""
    SELECT model,
        CASE WHEN model = 'stg_orders' THEN 'error'
            WHEN model IN ('revenue_by_region', 'order_summary', 'customer_lifetime_value',
                'shipping_analysis') THEN 'not run'
            ELSE 'success' END AS first_status,
        CASE first_status WHEN 'error' THEN 2 WHEN 'success' THEN 1 ELSE 0 END AS first_attempts,
        (first_status <> 'success')::INT AS resumed_attempts, 'success' AS final_status, row_count
    FROM ({WAREHOUSE_BUILD})
"""

LOG_AGGREGATION_RESTART = f"""
    WITH {EVENTS_CTES}
    SELECT log_index, count(*) FILTER (received_at < TIMESTAMP '2024-03-01') AS rows_at_stop,
        count(*) AS index_rows, count(*) AS json_lines
    FROM delivered
    GROUP BY ALL
"""
