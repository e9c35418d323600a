"""The catalog and ingestion queries in DuckDB SQL."""

from martworks.plans.runs_sql import RESULTS_CTES, RUN_ARTIFACTS_PUBLISH

_MATCHES_CTES = """
    live AS (FROM catalog_entries WHERE NOT deleted), matches AS (
        SELECT e.fqn, n.* EXCLUDE fqn, trim(n.description, ' ') <> '' AS described
        FROM live e JOIN manifest_nodes n ON lower(n.fqn) = lower(e.fqn)
        WHERE n.kind IN ('model', 'source')
    )
"""

# CTEs that join each trigger to the status events in the following ten minutes.
INGESTION_WAIT_CTES = """
    triggers AS (
        SELECT DISTINCT record_id AS trigger_id, ingestion, ts_ms AS trigger_ms
        FROM ingestion_events WHERE kind = 'trigger'
    ), statuses AS (
        SELECT DISTINCT record_id, ingestion, ts_ms, ifnull(state, 'unknown') AS state,
            CASE WHEN state IN ('success', 'partialSuccess') THEN 'succeeded'
                WHEN state IN ('failed', 'error') THEN 'failed' END AS ending
        FROM ingestion_events WHERE kind = 'status'
    ), served AS (
        SELECT trigger_id, statuses.* EXCLUDE ingestion
        FROM triggers JOIN statuses USING (ingestion)
        WHERE ts_ms BETWEEN trigger_ms AND trigger_ms + 600000
    )
"""

CATALOG_SYNC = """
    WITH latest AS (
        FROM catalog_crawls QUALIFY crawled_at = max(crawled_at) OVER (PARTITION BY service)
    ), listed AS (
        FROM latest QUALIFY listing_id = max(listing_id) OVER (PARTITION BY service, fqn)
    )
    SELECT service, fqn, c.kind, coalesce(c.description, e.description) AS description,
        ifnull(len(c.column_list), 0)::INT AS column_count, ifnull(len(tags), 0)::INT AS tag_count,
        false AS deleted,
        CASE e.deleted WHEN true THEN 'restored' WHEN false THEN 'refreshed' ELSE 'added' END
            AS action
    FROM listed c LEFT JOIN catalog_entries e USING (service, fqn)
    UNION ALL
    SELECT service, fqn, kind, description, ifnull(len(column_list), 0)::INT,
        ifnull(len(tags), 0)::INT, deleted OR service IN (SELECT service FROM listed),
        if(NOT deleted AND service IN (SELECT service FROM listed), 'deleted', 'kept')
    FROM catalog_entries ANTI JOIN listed USING (service, fqn)
"""

CATALOG_MODEL_IMPORT = f"""
    WITH {_MATCHES_CTES}, docs AS (
        SELECT fqn, count(*) AS matched_nodes,
            first(description ORDER BY kind, unique_id) FILTER (described) AS imported
        FROM matches GROUP BY fqn
    ), tagged AS (
        SELECT fqn, string_agg(tag, ',' ORDER BY tag) AS all_tags
        FROM (
            SELECT fqn, unnest(tags) AS tag FROM catalog_entries
            UNION SELECT fqn, unnest(tags) FROM matches
        ) GROUP BY fqn
    )
    SELECT fqn, deleted, coalesce(imported, description) AS description,
        ifnull(all_tags, '') AS tags, ifnull(matched_nodes, 0) AS matched_nodes
    FROM catalog_entries LEFT JOIN docs USING (fqn) LEFT JOIN tagged USING (fqn)
"""

CATALOG_SEARCH_INDEX = r"""
    WITH live AS (FROM catalog_entries WHERE NOT deleted), texts AS (
        SELECT fqn, fqn AS text, true AS is_name FROM live
        UNION ALL SELECT fqn, description, false FROM live
        UNION ALL SELECT fqn, unnest(tags), false FROM live
        UNION ALL SELECT fqn, unnest(column_list).name, false FROM live
        UNION ALL SELECT fqn, unnest(column_list).description, false FROM live
    ), terms AS (
        SELECT fqn, is_name, lower(unnest(regexp_extract_all(text, '[\pL\p{Nd}]+'))) AS term
        FROM texts
    )
    SELECT term, fqn, count(*) AS occurrences, bool_or(is_name) AS in_name,
        count(*) OVER (PARTITION BY term) AS entry_count
    FROM terms
    GROUP BY term, fqn
"""

CATALOG_SEARCH = f"""
    SELECT fqn, sum((1 + ln(occurrences) + in_name::INT) / ln(1 + entry_count)) AS score
    FROM ({CATALOG_SEARCH_INDEX})
    WHERE term IN ('price', 'date')
    GROUP BY fqn
    HAVING count(*) = 2
"""

CATALOG_COLUMN_DOCS = f"""
    WITH {_MATCHES_CTES}, stored AS (
        SELECT fqn, generate_subscripts(column_list, 1)::INT AS ordinal, unnest(column_list) AS col
        FROM live
    ), docs AS (
        SELECT fqn, kind, unique_id, generate_subscripts(column_docs, 1) AS place,
            unnest(column_docs) AS doc
        FROM matches
    )
    SELECT s.fqn, ordinal, col.name AS column_name, col.data_type AS data_type,
        coalesce(doc.description, col.description) AS description,
        CASE WHEN place IS NOT NULL THEN 'manifest'
            WHEN trim(col.description, ' ') <> '' THEN 'catalog' ELSE 'none' END AS origin
    FROM stored s LEFT JOIN docs d
        ON d.fqn = s.fqn AND lower(doc.name) = lower(col.name) AND trim(doc.description, ' ') <> ''
    QUALIFY row_number() OVER (PARTITION BY s.fqn, ordinal ORDER BY kind, unique_id, place) = 1
"""

CATALOG_LINEAGE_EDGES = """
    WITH live AS (FROM catalog_entries WHERE NOT deleted), readers AS (
        SELECT unique_id, fqn, unnest(depends_on) AS input FROM manifest_nodes WHERE kind = 'model'
    )
    SELECT u.fqn AS upstream_fqn, d.fqn AS downstream_fqn,
        count(DISTINCT r.unique_id) AS model_count, u.service <> d.service AS crosses_service
    FROM readers r JOIN manifest_nodes n ON n.unique_id = input
    JOIN live u ON lower(u.fqn) = lower(n.fqn) JOIN live d ON lower(d.fqn) = lower(r.fqn)
    WHERE u.fqn <> d.fqn
    GROUP BY ALL
"""

CATALOG_DOC_COVERAGE = f"""
    WITH {_MATCHES_CTES}, rated AS (
        SELECT service, fqn IN (SELECT fqn FROM matches) AS modeled,
            ifnull(trim(description, ' '), '') <> '' AS has_own,
            fqn IN (SELECT fqn FROM matches WHERE described) AS has_imported,
            ifnull(len(column_list), 0) AS all_columns,
            ifnull(len([c FOR c IN column_list IF trim(c.description, ' ') <> '']), 0) AS with_text
        FROM live
    )
    SELECT service, count(*) AS entry_count, count(*) FILTER (modeled) AS modeled_entries,
        count(*) FILTER (has_own) AS described_entries,
        count(*) FILTER (has_imported AND NOT has_own) AS fillable_entries,
        sum(all_columns)::BIGINT AS column_count, sum(with_text)::BIGINT AS described_columns,
        described_columns / nullif(column_count, 0) AS column_coverage
    FROM rated
    GROUP BY service
"""

CATALOG_TEST_RESULTS = f"""
    WITH {RESULTS_CTES}, tested AS (
        SELECT DISTINCT lower(fqn) AS fqn, test_id
        FROM (
            SELECT unique_id AS test_id, unnest(depends_on) AS input
            FROM manifest_nodes WHERE kind = 'test'
        ) JOIN manifest_nodes ON unique_id = input
        WHERE fqn IS NOT NULL
    )
    SELECT fqn, test_id,
        if(count(place) = 0, 'not run',
            ifnull(last(status ORDER BY upload_id, place), 'unknown')) AS status,
        last(failures ORDER BY upload_id, place) AS failures,
        last(uploaded_at ORDER BY upload_id, place) AS tested_at,
        count(DISTINCT (project, run_id)) FILTER (place IS NOT NULL) AS runs,
        count(DISTINCT (project, run_id)) FILTER (status IN ('fail', 'error')) AS failed_runs
    FROM tested LEFT JOIN results ON unique_id = test_id
    GROUP BY fqn, test_id
"""

CATALOG_HISTORY = """
    WITH schedule AS (
        SELECT *, row_number() OVER in_time AS crawl, lead(crawled_at) OVER in_time AS next_crawl
        FROM (SELECT DISTINCT service, crawled_at FROM catalog_crawls)
        WINDOW in_time AS (PARTITION BY service ORDER BY crawled_at)
    ), listings AS (
        FROM catalog_crawls JOIN schedule USING (service, crawled_at)
        QUALIFY listing_id = max(listing_id) OVER (PARTITION BY service, crawled_at, fqn)
    ), stretches AS (
        SELECT *, crawl - row_number() OVER (
            PARTITION BY service, fqn, kind, description, to_json(column_list) ORDER BY crawl
        ) AS stretch
        FROM listings
    ), versions AS (
        SELECT service, fqn, kind, description, min(crawled_at) AS valid_from,
            last(next_crawl ORDER BY crawl) AS valid_to, max(len(column_list)) AS width
        FROM stretches GROUP BY service, fqn, kind, description, to_json(column_list), stretch
    )
    SELECT service, fqn,
        row_number() OVER (PARTITION BY service, fqn ORDER BY valid_from)::INT AS version_number,
        valid_from, valid_to,
        CASE WHEN EXISTS (
            FROM listings l WHERE l.service = v.service AND l.fqn = v.fqn AND crawled_at = valid_to
        ) THEN 'changed' WHEN valid_to IS NOT NULL THEN 'deleted' END AS ended_by,
        kind, description, ifnull(width, 0)::INT AS column_count
    FROM versions v
"""

CATALOG_SCHEMA_DRIFT = """
    WITH listings AS (
        FROM catalog_crawls
        QUALIFY listing_id = max(listing_id) OVER (PARTITION BY service, crawled_at, fqn)
    ), readable AS (
        SELECT *, lag(crawled_at) OVER in_time AS earlier, lead(crawled_at) OVER in_time AS later
        FROM listings WHERE len(column_list) > 0
        WINDOW in_time AS (PARTITION BY service, fqn ORDER BY crawled_at)
    ), cols AS (
        SELECT service, fqn, crawled_at, earlier, later, place, col.name AS column_name,
            col.data_type
        FROM (
            SELECT *, unnest(column_list) AS col, generate_subscripts(column_list, 1) AS place
            FROM readable
        )
        WHERE col.name IS NOT NULL
        QUALIFY place = min(place) OVER (PARTITION BY listing_id, col.name)
    )
    SELECT service, fqn, crawled_at, column_name,
        CASE WHEN o.place IS NULL THEN 'added' WHEN n.place IS NULL THEN 'dropped'
            ELSE 'retyped' END AS change_kind,
        o.data_type AS old_type, n.data_type AS new_type
    FROM (SELECT * REPLACE (later AS crawled_at) FROM cols WHERE later IS NOT NULL) o
    FULL JOIN (FROM cols WHERE earlier IS NOT NULL) n USING (service, fqn, crawled_at, column_name)
    WHERE o.place IS NULL OR n.place IS NULL OR o.data_type IS DISTINCT FROM n.data_type
"""

INGESTION_WAIT = f"""
    WITH {INGESTION_WAIT_CTES}, polls AS (
        SELECT *, unnest(range(10, 601, 10))::INT AS waited_seconds FROM triggers
    ), seen AS (
        SELECT p.*, state, ending
        FROM polls p LEFT JOIN served s
            ON s.trigger_id = p.trigger_id AND ts_ms <= trigger_ms + 1000 * waited_seconds
        QUALIFY 1 = row_number() OVER (
            PARTITION BY p.trigger_id, waited_seconds ORDER BY ts_ms DESC, record_id DESC
        )
    )
    SELECT trigger_id, ingestion, trigger_ms, ifnull(ending, 'timeout') AS outcome, waited_seconds,
        state
    FROM seen
    WHERE ending IS NOT NULL OR waited_seconds = 600
    QUALIFY waited_seconds = min(waited_seconds) OVER (PARTITION BY trigger_id)
"""

INGESTION_LATEST_STATUS = f"""
    WITH {INGESTION_WAIT_CTES}
    SELECT trigger_id, ingestion, epoch_ms(trigger_ms) AS triggered_at,
        count(record_id) OVER (PARTITION BY trigger_id) AS status_count,
        epoch_ms(ts_ms) AS status_at, state, ifnull(ending, 'timeout') AS outcome
    FROM triggers LEFT JOIN served USING (trigger_id)
    QUALIFY row_number() OVER (PARTITION BY trigger_id ORDER BY ts_ms DESC, record_id DESC) = 1
"""

INGESTION_SCHEDULE_GAPS = f"""
    WITH {INGESTION_WAIT_CTES}, started AS (
        SELECT ingestion, time_bucket(INTERVAL 6 HOUR, epoch_ms(trigger_ms)) AS slot_start,
            count(*) AS starts
        FROM triggers GROUP BY ALL
    ), slots AS (
        SELECT ingestion,
            unnest(generate_series(min(slot_start), max(slot_start), INTERVAL 6 HOUR)) AS slot_start
        FROM started GROUP BY ingestion
    ), judged AS (
        SELECT ingestion, slot_start, ifnull(starts, 0) AS trigger_count,
            if(starts IS NULL, 'missed', 'unsuccessful') AS problem, (
                SELECT max(epoch_ms(ts_ms)) FROM statuses s
                WHERE s.ingestion = slots.ingestion AND ending = 'succeeded'
                    AND epoch_ms(ts_ms) < slots.slot_start + INTERVAL 6 HOUR
            ) AS last_success_at
        FROM slots LEFT JOIN started USING (ingestion, slot_start)
    )
    SELECT * FROM judged WHERE last_success_at IS NULL OR last_success_at < slot_start
"""


def _build_refresh_sql(entries_table: str, crawl_filter: str) -> str:
    """Build SQL for the entries after syncing crawls matching `crawl_filter` and importing models."""
    return f"""
    WITH latest AS (
        FROM catalog_crawls WHERE {crawl_filter}
        QUALIFY crawled_at = max(crawled_at) OVER (PARTITION BY service)
    ), listed AS (
        FROM latest QUALIFY listing_id = max(listing_id) OVER (PARTITION BY service, fqn)
    ), synced AS (
        SELECT service, fqn, coalesce(c.description, e.description) AS description, tags,
            false AS deleted,
            [{{'name': n.name, 'description':
                [o FOR o IN e.column_list IF o.name = n.name][1].description}}
                FOR n IN c.column_list] AS column_list
        FROM listed c LEFT JOIN {entries_table} e USING (service, fqn)
        UNION ALL
        SELECT service, fqn, description, tags, deleted OR service IN (SELECT service FROM listed),
            [{{'name': o.name, 'description': o.description}} FOR o IN column_list]
        FROM {entries_table} ANTI JOIN listed USING (service, fqn)
    ), docs AS (
        SELECT lower(fqn) AS relation, flatten(list(tags)) AS node_tags,
            first(description ORDER BY kind, unique_id) FILTER (trim(description, ' ') <> '')
                AS imported,
            flatten(list(column_docs ORDER BY kind, unique_id)) AS column_docs
        FROM manifest_nodes WHERE kind IN ('model', 'source') GROUP BY ALL
    )
    SELECT service, fqn, deleted, coalesce(imported, description) AS description,
        list_sort(list_distinct(list_concat(tags, node_tags))) AS tags,
        [{{'name': c.name, 'description': coalesce([d.description FOR d IN column_docs
            IF lower(d.name) = lower(c.name) AND trim(d.description, ' ') <> ''][1],
            c.description)}} FOR c IN column_list] AS column_list
    FROM synced LEFT JOIN docs ON relation = lower(fqn) AND NOT deleted
    """


CATALOG_REFRESH = rf"""
    WITH once AS ({_build_refresh_sql("catalog_entries", "crawled_at < DATE '2024-03-06'")}),
    twice AS ({_build_refresh_sql("once", "crawled_at >= DATE '2024-03-06'")}),
    live AS (FROM twice WHERE NOT deleted), inputs AS (
        SELECT d.service, d.fqn, count(DISTINCT (u.service, u.fqn)) AS upstream_count
        FROM (SELECT fqn, unnest(depends_on) AS input FROM manifest_nodes WHERE kind = 'model') r
        JOIN manifest_nodes n ON n.unique_id = input
        JOIN live u ON lower(u.fqn) = lower(n.fqn) JOIN live d ON lower(d.fqn) = lower(r.fqn)
        WHERE (u.service, u.fqn) <> (d.service, d.fqn)
        GROUP BY ALL
    ), tests AS (
        SELECT service, e.fqn, count(*) AS test_count,
            count(*) FILTER (status IN ('fail', 'error')) AS failing_tests
        FROM live e JOIN ({CATALOG_TEST_RESULTS}) t ON t.fqn = lower(e.fqn)
        GROUP BY ALL
    ), terms AS (
        SELECT service, fqn, count(DISTINCT lower(term)) AS term_count
        FROM live, unnest(list_concat([fqn, description], tags,
                flatten([[c.name, c.description] FOR c IN column_list]))) AS texts(text),
            unnest(regexp_extract_all(text, '[\pL\p{{Nd}}]+')) AS found(term)
        GROUP BY ALL
    )
    SELECT service, fqn, deleted, description, ifnull(array_to_string(tags, ','), '') AS tags,
        ifnull(len([c FOR c IN column_list IF trim(c.description, ' ') <> '']), 0)
            AS described_columns,
        ifnull(upstream_count, 0) AS upstream_count, ifnull(test_count, 0) AS test_count,
        ifnull(failing_tests, 0) AS failing_tests, ifnull(term_count, 0) AS term_count
    FROM twice LEFT JOIN inputs USING (service, fqn) LEFT JOIN tests USING (service, fqn)
    LEFT JOIN terms USING (service, fqn)
"""

CATALOG_ARTIFACT_IMPORT = f"""
    WITH {RESULTS_CTES}, published AS (
        SELECT n.*, run_id FROM manifest_nodes n JOIN ({RUN_ARTIFACTS_PUBLISH}) USING (project)
    ), relations AS (FROM published WHERE kind IN ('model', 'source')), targets AS (
        SELECT unique_id, lower(fqn) AS relation FROM relations
        UNION
        SELECT test_id, lower(fqn)
        FROM (
            SELECT unique_id AS test_id, unnest(depends_on) AS input
            FROM published WHERE kind = 'test'
        ) JOIN relations ON unique_id = input
    ), last_results AS (
        FROM results QUALIFY 1 = row_number() OVER (
            PARTITION BY project, run_id, unique_id ORDER BY task_id DESC, place DESC)
    ), latest AS (
        FROM catalog_crawls QUALIFY crawled_at = max(crawled_at) OVER (PARTITION BY service)
    ), listed AS (
        FROM latest QUALIFY listing_id = max(listing_id) OVER (PARTITION BY lower(fqn))
    )
    SELECT e.fqn, unique_id, n.kind, project, run_id,
        CASE WHEN n.kind = 'source' THEN NULL WHEN place IS NULL THEN 'not run'
            ELSE ifnull(status, 'unknown') END AS status,
        if(n.kind = 'source', NULL, failures) AS failures,
        ifnull(len(l.column_list), 0) AS cataloged_columns
    FROM published n JOIN targets USING (unique_id)
    LEFT JOIN last_results USING (project, run_id, unique_id)
    JOIN catalog_entries e ON lower(e.fqn) = relation AND NOT deleted
    LEFT JOIN listed l ON lower(l.fqn) = lower(n.fqn)
"""
