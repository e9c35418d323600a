"""Run record queries in DuckDB SQL."""


def _extract_json_typed(
    json_expr: str, path: str, json_types: str, sql_type: str
) -> str:
    text_expr = f"json_extract_string({json_expr}, '{path}')"
    return f"CASE WHEN json_type({json_expr}, '{path}') IN ({json_types}) THEN {text_expr} END::{sql_type}"


def _extract_json_string(json_expr: str, path: str) -> str:
    return _extract_json_typed(json_expr, path, "'VARCHAR'", "VARCHAR")


# DuckDB accepts NaN, infinities and trailing commas, so reject them outside string literals.
_IS_STRICT_JSON = r"""
    json_valid(body) AND NOT regexp_matches(
        regexp_replace(body, '"(\\.|[^"\\])*"', '0', 'g'), '(?i)nan|inf|,\s*[\]}]'
    )
"""

# CTEs for all uploads and their results, plus both filtered to the latest upload per shard.
RESULTS_CTES = f"""
    uploads AS (
        SELECT *, CASE WHEN {_IS_STRICT_JSON} THEN body END::JSON AS doc,
            json_type(doc) IS NOT DISTINCT FROM 'OBJECT' AS readable,
            ifnull(json_extract(doc, '$.results[*]'), []) AS items,
            upload_id = max(upload_id) OVER (PARTITION BY project, run_id, task_id) AS is_current
        FROM run_shards
    ), upload_results AS (
        SELECT * EXCLUDE item, {_extract_json_string("item", "$.unique_id")} AS unique_id,
            {_extract_json_string("item", "$.status")} AS status, {_extract_json_string("item", "$.message")} AS message,
            {_extract_json_typed("item", "$.execution_time", "'BIGINT', 'UBIGINT', 'DOUBLE'", "DOUBLE")}
                AS execution_time,
            {_extract_json_typed("item", "$.failures", "'BIGINT', 'UBIGINT'", "BIGINT")} AS failures
        FROM (
            SELECT upload_id, project, run_id, task_id, uploaded_at, is_current,
                unnest(items) AS item, generate_subscripts(items, 1) AS place
            FROM uploads
        )
    ), shards AS (FROM uploads WHERE is_current), results AS (FROM upload_results WHERE is_current)
"""

# CTE with one row per run. Depends on RESULTS_CTES.
RUNS = f"""
    runs AS (
        SELECT * REPLACE (ifnull(result_count, 0) AS result_count,
            ifnull(elapsed_time, 0) AS elapsed_time, ifnull(failed_tasks, 0) AS failed_tasks),
            CASE WHEN failed_tasks > 0 THEN 'blocked'
                WHEN unreadable_count > 0 OR NOT json_exists(first_doc, '$.metadata')
                    OR NOT json_exists(first_doc, '$.args') THEN 'unreadable'
                ELSE 'published' END AS outcome,
            {_extract_json_string("first_doc", "$.metadata.invocation_id")} AS invocation_id,
            {_extract_json_string("first_doc", "$.args.which")} AS command
        FROM (
            SELECT project, run_id, count(*) AS shard_count,
                count(*) FILTER (NOT readable) AS unreadable_count,
                min(task_id) FILTER (readable) AS first_task_id,
                arg_min(doc, task_id) FILTER (readable) AS first_doc,
                max(upload_id) AS last_upload_id, max(uploaded_at) AS last_upload_at
            FROM shards GROUP BY ALL
        ) LEFT JOIN (
            SELECT project, run_id, count(*) AS result_count, sum(execution_time) AS elapsed_time,
                count(DISTINCT task_id) FILTER (status IN ('error', 'fail')) AS failed_tasks
            FROM results GROUP BY ALL
        ) USING (project, run_id)
    )
"""

RUN_SHARDS_STORE = """
    SELECT project, run_id, task_id,
        project || '/_runs/' || url_encode(run_id) || '/run_results/' || task_id || '.json'
            AS object_key,
        upload_id, body
    FROM run_shards
    QUALIFY upload_id = max(upload_id) OVER (PARTITION BY project, run_id, task_id)
"""

RUN_SHARDS_SCAN = f"""
    SELECT * FROM ({RUN_SHARDS_STORE})
    QUALIFY run_id = arg_max(run_id, upload_id) OVER (PARTITION BY project)
"""

RUN_RESULTS_FINALIZE = f"""
    WITH {RESULTS_CTES}, {RUNS}
    SELECT project, run_id, outcome, result_count, elapsed_time, invocation_id,
        0::BIGINT AS shards_left
    FROM runs WHERE outcome = 'published'
    UNION ALL
    SELECT project, run_id, outcome, NULL, NULL, NULL, shard_count
    FROM runs WHERE outcome <> 'published'
"""

RUN_ARTIFACTS_PUBLISH = f"""
    WITH {RESULTS_CTES}, {RUNS}, newest AS (
        FROM runs WHERE outcome = 'published'
        QUALIFY last_upload_id = max(last_upload_id) OVER (PARTITION BY project)
    ), latest_crawls AS (
        FROM catalog_crawls QUALIFY crawled_at = max(crawled_at) OVER (PARTITION BY service)
    ), listed AS (
        FROM latest_crawls QUALIFY listing_id = max(listing_id) OVER (PARTITION BY lower(fqn))
    )
    SELECT project, run_id, result_count, count(unique_id) AS node_count,
        count(listing_id) AS cataloged_nodes,
        ifnull(sum(len(column_list)), 0)::BIGINT AS cataloged_columns
    FROM newest LEFT JOIN manifest_nodes n USING (project)
    LEFT JOIN listed ON lower(listed.fqn) = lower(n.fqn)
    GROUP BY ALL
"""

RUN_SHARDS_QUARANTINE = f"""
    WITH {RESULTS_CTES}, checked AS (
        SELECT upload_id, project, run_id, task_id,
            CASE WHEN ifnull(body, '') = '' THEN 'empty'
                WHEN doc IS NULL THEN 'not_json'
                WHEN NOT readable THEN 'not_object'
                WHEN json_type(doc, '$.metadata') IS DISTINCT FROM 'OBJECT'
                    OR json_type(doc, '$.args') IS DISTINCT FROM 'OBJECT' THEN 'no_envelope'
                WHEN len(items) = 0 THEN 'no_results'
                WHEN upload_id IN (
                    SELECT upload_id FROM upload_results WHERE unique_id IS NULL OR status IS NULL
                ) THEN 'bad_result' END AS reason
        FROM uploads
    )
    SELECT * FROM checked WHERE reason IS NOT NULL
"""

RUN_RESULTS_MERGE = f"""
    WITH {RESULTS_CTES}
    SELECT project, run_id,
        row_number() OVER (PARTITION BY project, run_id ORDER BY task_id, place) - 1
            AS result_index,
        task_id, unique_id, status, execution_time, message
    FROM results
"""

RUN_RESULTS_SUMMARY = f"""
    WITH {RESULTS_CTES}, {RUNS}
    SELECT project, run_id, shard_count, unreadable_count, result_count, elapsed_time,
        first_task_id, invocation_id, command
    FROM runs
"""

MODEL_RUN_STATUS = f"""
    WITH {RESULTS_CTES}
    SELECT project, run_id, unique_id, kind,
        if(place IS NULL, 'not run', ifnull(results.status, 'unknown')) AS status, execution_time
    FROM (SELECT DISTINCT project, run_id FROM run_shards) JOIN manifest_nodes USING (project)
    LEFT JOIN results USING (project, run_id, unique_id)
    WHERE kind IN ('model', 'test')
    QUALIFY 1 = row_number() OVER (
        PARTITION BY project, run_id, unique_id ORDER BY task_id DESC, place DESC
    )
"""

TASK_RETRY_REPORT = f"""
    WITH {RESULTS_CTES}, judged AS (
        SELECT *, upload_id IN (
            SELECT upload_id FROM upload_results WHERE status IN ('error', 'fail')
        ) AS failed
        FROM uploads
    ), attempts AS (
        SELECT project, run_id, task_id, count(DISTINCT body) > 1 AS retried,
            bool_or(is_current AND failed) AS ended_failed,
            bool_or(failed) AND bool_or(is_current AND NOT failed AND len(items) > 0) AS recovered
        FROM judged GROUP BY ALL
    )
    SELECT project, task_id, count(*) AS runs, count(*) FILTER (retried) AS retried_runs,
        count(*) FILTER (ended_failed) AS failed_runs,
        count(*) FILTER (recovered) AS recovered_runs, avg(recovered::INT) AS flaky_rate
    FROM attempts
    GROUP BY ALL
"""

MODEL_RUNTIME_REGRESSIONS = f"""
    WITH {RESULTS_CTES}, timings AS (
        SELECT upload_id, unique_id, project, run_id, max(execution_time) AS execution_time
        FROM results
        WHERE status = 'success' AND unique_id IS NOT NULL AND execution_time IS NOT NULL
        GROUP BY ALL
    ), history AS (
        SELECT *, list_sort(list(execution_time) OVER (
            PARTITION BY project, unique_id ORDER BY upload_id
            ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING
        )) AS earlier
        FROM timings
    )
    SELECT * EXCLUDE earlier, earlier[(len(earlier) + 1) // 2] AS baseline_time
    FROM history
    WHERE len(earlier) >= 3 AND execution_time > 2 * baseline_time
"""

MODEL_STALENESS = f"""
    WITH {RESULTS_CTES}, built AS (
        SELECT n.*, (
            SELECT max(uploaded_at) FROM results r
            WHERE r.unique_id = n.unique_id AND status = 'success'
        ) AS last_success_at
        FROM manifest_nodes n
    ), inputs AS (
        SELECT reader AS unique_id, max(last_success_at) AS newest_input_at
        FROM (SELECT unique_id AS reader, unnest(depends_on) AS input FROM manifest_nodes)
        JOIN built ON unique_id = input GROUP BY reader
    )
    SELECT unique_id, project, materialization, last_success_at, newest_input_at,
        CASE WHEN last_success_at IS NULL THEN 'never built'
            WHEN newest_input_at > last_success_at THEN 'stale' ELSE 'fresh' END AS state
    FROM built LEFT JOIN inputs USING (unique_id)
    WHERE kind = 'model'
"""
