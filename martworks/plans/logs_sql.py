"""DuckDB SQL equivalents of the log queries."""

from martworks.plans.runs_sql import RESULTS_CTES

# CTEs for all delivered rows and for events deduplicated to their earliest delivery.
EVENTS_CTES = """
    delivered AS (
        SELECT * EXCLUDE kubernetes, kubernetes.*, coalesce(ts, received_at) AS event_time,
            strftime(event_time, 'logs-%Y.%m.%d') AS log_index,
            upper(trim(severity, ' ')) IN ('ERROR', 'FATAL') AS is_error
        FROM log_events
    ), firsts AS (
        FROM delivered QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1
    )
"""
EVENT_COLUMNS = """
    log_index, event_id, ts, received_at, severity, logger, message, pod_name, container_name
"""

LOG_AGGREGATION = f"WITH {EVENTS_CTES} SELECT {EVENT_COLUMNS} FROM delivered"

LOG_RETENTION = f"""
    WITH {EVENTS_CTES}
    SELECT log_index, if(log_index < 'logs-2024.02.29', 'dropped', 'kept') AS action,
        count(*) AS rows_before, count(*) FILTER (event_time >= DATE '2024-02-29') AS rows_after
    FROM delivered
    GROUP BY log_index
"""

LOG_STORE_INSPECT = f"""
    WITH {EVENTS_CTES}, requests(pattern) AS (VALUES ('logs-*'), ('logs-2024.03.06'), ('logs-2023.*'))
    SELECT pattern, log_index, count(*) OVER own AS doc_count,
        count(pod_name || container_name) OVER own AS attributed_docs,
        event_id, ts, received_at, message, pod_name, container_name
    FROM delivered JOIN requests ON log_index GLOB pattern
    WINDOW own AS (PARTITION BY pattern, log_index)
    QUALIFY row_number() OVER (own ORDER BY event_time, event_id, received_at) = 1
"""

# Expected output of `log_index_compaction`, excluding file statistics.
LOG_INDEX_CONTENTS = f"""
    WITH {EVENTS_CTES}
    SELECT log_index, count(DISTINCT date_trunc('hour', received_at)) AS append_count,
        count(*) AS row_count, count(DISTINCT event_id) AS event_count,
        count(DISTINCT pod_name) AS pod_count,
        ifnull(sum(strlen(message)), 0)::BIGINT AS message_bytes
    FROM delivered
    GROUP BY ALL
"""

LOG_INDEX_COUNTS = f"""
    WITH {EVENTS_CTES}
    SELECT log_index, count(*) AS doc_count, count(DISTINCT event_id) AS event_count,
        count(*) FILTER (received_at::DATE > event_time::DATE) AS late_docs,
        count(*) FILTER (ts IS NULL) AS undated_docs
    FROM delivered
    GROUP BY ALL
"""

LOG_SAMPLE = f"""
    WITH {EVENTS_CTES}, requests(pattern, wanted) AS (VALUES ('logs-*', 1), ('logs-2024.03.*', 100))
    SELECT pattern,
        row_number() OVER (PARTITION BY pattern ORDER BY event_time, event_id, received_at)::INT
            AS hit,
        log_index, event_id, ts, received_at, message, pod_name, container_name
    FROM delivered JOIN requests ON log_index GLOB pattern
    QUALIFY hit <= wanted
"""

LOG_SEARCH = f"""
    WITH {EVENTS_CTES}, worded AS (
        SELECT *, [lower(w) FOR w IN regexp_extract_all(message, '[A-Za-z0-9]+')] AS words
        FROM firsts
    )
    SELECT event_id, log_index, event_time, pod_name, severity, message,
        len([w FOR w IN words IF w IN ('connection', 'timeout')])::INT AS hits
    FROM worded
    WHERE list_has_all(words, ['connection', 'timeout'])
"""

LOG_MESSAGE_PATTERNS = rf"""
    WITH {EVENTS_CTES}, split AS (
        SELECT *,
            regexp_extract_all(regexp_split_to_array(message, '[\r\n]')[1], '[^ \t]+') AS tokens
        FROM firsts WHERE message IS NOT NULL
    )
    SELECT container_name,
        ifnull(array_to_string([if(regexp_matches(t, '[0-9]'), '<*>', t) FOR t IN tokens], ' '), '')
            AS pattern,
        count(*) AS event_count, count(*) FILTER (is_error) AS error_count,
        count(DISTINCT pod_name) AS pod_count, min(ts) AS first_seen, max(ts) AS last_seen
    FROM split
    GROUP BY ALL
"""

LOG_SILENCE_GAPS = f"""
    WITH {EVENTS_CTES}
    SELECT pod_name, lag(ts) OVER (PARTITION BY pod_name ORDER BY ts) AS gap_start, ts AS gap_end,
        (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds
    FROM delivered
    WHERE ts IS NOT NULL AND pod_name IS NOT NULL
    QUALIFY gap_end > gap_start + INTERVAL 6 HOUR
"""

LOG_ERROR_SPIKES = f"""
    WITH {EVENTS_CTES}, hours AS (
        SELECT pod_name, date_trunc('hour', ts) AS hour_start, count(*) AS error_count
        FROM firsts WHERE is_error AND ts IS NOT NULL AND pod_name IS NOT NULL GROUP BY ALL
    )
    SELECT h.*, ifnull(sum(e.error_count), 0)::BIGINT AS errors_day_before
    FROM hours h LEFT JOIN hours e ON e.pod_name = h.pod_name
        AND e.hour_start >= h.hour_start - INTERVAL 24 HOUR AND e.hour_start < h.hour_start
    GROUP BY h.pod_name, h.hour_start, h.error_count
    HAVING h.error_count >= 5 AND h.error_count > 3 * errors_day_before / 24
"""

LOG_NOISY_PODS = f"""
    WITH {EVENTS_CTES}
    SELECT pod_name, count(*) AS row_estimate, sum(count(*)) OVER ()::BIGINT AS total_rows
    FROM delivered
    WHERE pod_name IS NOT NULL
    GROUP BY pod_name
    QUALIFY 100 * row_estimate >= total_rows
"""

FAILED_TASK_LOGS = f"""
    WITH {EVENTS_CTES}, {RESULTS_CTES}, failed AS (
        SELECT project, run_id, task_id, count(*) AS failed_results
        FROM results WHERE status IN ('error', 'fail') GROUP BY ALL
    )
    SELECT project, run_id, task_id, failed_results, count(event_id) AS event_count,
        count(*) FILTER (is_error) AS error_count, min(ts) FILTER (is_error) AS first_error_at,
        first(message ORDER BY ts NULLS LAST, event_id) FILTER (is_error) AS first_error_message
    FROM failed LEFT JOIN firsts USING (project, run_id, task_id)
    GROUP BY ALL
"""

# Sorted ingestion lags whose quantiles `log_lag_quantiles` approximates.
SORTED_LOG_LAGS = f"""
    WITH {EVENTS_CTES}
    SELECT container_name, ts::DATE AS event_day,
        list_sort(list(epoch_us(received_at) - epoch_us(ts))) AS lags
    FROM delivered
    WHERE ts IS NOT NULL
    GROUP BY ALL
"""

# Expected records after parsing the JSON lines written by `log_json_sink`.
FLAT_LOG_EVENTS = "SELECT * EXCLUDE kubernetes, kubernetes.* FROM log_events"
