"""Expected results of the streaming jobs, as batch queries in DuckDB SQL."""

from martworks.plans.catalog_sql import INGESTION_WAIT_CTES
from martworks.plans.logs_sql import EVENTS_CTES, EVENT_COLUMNS
from martworks.plans.runs_sql import RESULTS_CTES, RUNS
from martworks.plans.warehouse_sql import REVENUE_BY_REGION, SHIPPING_ANALYSIS

STREAM_REVENUE_BY_REGION = REVENUE_BY_REGION

STREAM_SHIPPING_ANALYSIS = SHIPPING_ANALYSIS

STREAM_RUN_PROGRESS = f"""
    WITH {RESULTS_CTES}, {RUNS}
    SELECT project, run_id, shard_count AS task_count, failed_tasks, result_count, elapsed_time,
        last_upload_at
    FROM runs
"""

STREAM_CATALOG_SYNC = """
    SELECT service, fqn, kind, description, ifnull(len(column_list), 0)::INT AS column_count,
        min(crawled_at) OVER (PARTITION BY service, fqn) AS first_seen, crawled_at AS last_seen,
        crawled_at < max(crawled_at) OVER (PARTITION BY service) AS deleted
    FROM catalog_crawls
    QUALIFY 1 = row_number() OVER (
        PARTITION BY service, fqn ORDER BY crawled_at DESC, listing_id DESC
    )
"""

STREAM_INGESTION_OUTCOMES = f"""
    WITH {INGESTION_WAIT_CTES}
    SELECT trigger_id, ingestion, ifnull(ending, 'timeout') AS outcome, record_id AS status_id,
        ts_ms - trigger_ms AS duration_ms
    FROM triggers LEFT JOIN (FROM served WHERE ending IS NOT NULL) USING (trigger_id)
    QUALIFY row_number() OVER (PARTITION BY trigger_id ORDER BY ts_ms, record_id DESC) = 1
"""

STREAM_LOG_DEDUP = f"WITH {EVENTS_CTES} SELECT {EVENT_COLUMNS} FROM firsts"

STREAM_LOG_ERROR_RATES = f"""
    WITH {EVENTS_CTES}, windowed AS (
        SELECT container_name, is_error,
            time_bucket(INTERVAL 15 MINUTE, event_time) - to_minutes(unnest([0, 15, 30, 45]))
                AS window_start
        FROM delivered
    )
    SELECT window_start, container_name, count(*) AS row_count,
        count(*) FILTER (is_error) AS error_count, error_count / row_count AS error_rate
    FROM windowed
    GROUP BY window_start, container_name
"""

STREAM_LOG_ERROR_BURSTS = f"""
    WITH {EVENTS_CTES}, errors AS (
        SELECT DISTINCT pod_name, ts, event_id
        FROM delivered WHERE is_error AND ts IS NOT NULL AND pod_name IS NOT NULL
    ), marked AS (
        SELECT *, ts > lag(ts) OVER (PARTITION BY pod_name ORDER BY ts) + INTERVAL 5 MINUTE AS opens
        FROM errors
    ), numbered AS (
        SELECT *, count(*) FILTER (opens) OVER (PARTITION BY pod_name ORDER BY ts) AS burst
        FROM marked
    )
    SELECT pod_name, min(ts) AS burst_start, max(ts) AS burst_end, count(*) AS error_count
    FROM numbered
    GROUP BY pod_name, burst
    HAVING error_count >= 3
"""
