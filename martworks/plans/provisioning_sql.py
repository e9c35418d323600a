"""DuckDB SQL for the expected results of the provisioning jobs."""

SOURCE_SCAN = "SELECT * FROM src_lineitem"

STORAGE_INIT = "SELECT event_id AS id, logger AS name, ts AS created_at FROM log_events"

SQL_SCRIPT_JOB = """
    SELECT returnflag AS return_flag, linestatus AS line_status, count(*) AS line_count,
        sum(quantity)::DOUBLE AS total_quantity,
        sum(extendedprice * (1 - discount))::DOUBLE AS net_revenue
    FROM src_lineitem
    GROUP BY ALL
"""
