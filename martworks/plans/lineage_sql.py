"""DuckDB SQL equivalents of the lineage queries, traversing one edge per recursive step."""

from martworks.plans.runs_sql import RESULTS_CTES


def _build_graph_ctes(node_filter: str = "true") -> str:
    """Build the CTEs for nodes, edges and shortest paths of one or more edges."""
    return f"""
        nodes AS (FROM manifest_nodes WHERE {node_filter}), edges AS (
            SELECT DISTINCT up, down
            FROM (SELECT unnest(depends_on) AS up, unique_id AS down FROM nodes)
            WHERE up IN (SELECT unique_id FROM nodes)
        ), paths(up, down, distance) USING KEY (up, down) AS (
            SELECT up, down, 1 FROM edges
            UNION ALL
            SELECT DISTINCT p.up, e.down, p.distance + 1
            FROM paths p JOIN edges e ON e.up = p.down
            ANTI JOIN recurring.paths known ON known.up = p.up AND known.down = e.down
        )
    """


MODEL_LINEAGE = f"""
    WITH RECURSIVE {_build_graph_ctes()}
    SELECT up AS upstream_id, down AS downstream_id, distance,
        u.project <> d.project AS crosses_project
    FROM paths JOIN nodes u ON u.unique_id = up JOIN nodes d ON d.unique_id = down
    WHERE up <> down
"""

MODEL_BUILD_ORDER = f"""
    WITH RECURSIVE {_build_graph_ctes()}, cyclic AS (SELECT up FROM paths WHERE up = down), states AS (
        SELECT unique_id, project,
            CASE WHEN unique_id IN (FROM cyclic) THEN 'cycle'
                WHEN unique_id IN (SELECT down FROM paths JOIN cyclic USING (up)) THEN 'blocked'
                ELSE 'ready' END AS state
        FROM nodes
    ), walks(unique_id, steps) AS (
        SELECT unique_id, 0 FROM states WHERE state = 'ready'
        UNION
        SELECT down, steps + 1
        FROM walks JOIN edges ON up = walks.unique_id JOIN states s ON s.unique_id = down
        WHERE state = 'ready'
    )
    SELECT unique_id, project, state, max(steps) AS wave
    FROM states LEFT JOIN walks USING (unique_id)
    GROUP BY ALL
"""

LINEAGE_COMPONENTS = f"""
    WITH RECURSIVE {_build_graph_ctes()}, links AS (FROM edges UNION SELECT down, up FROM edges),
    labels(unique_id, component_id) USING KEY (unique_id) AS (
        SELECT unique_id, unique_id FROM nodes
        UNION ALL
        SELECT down, min(offered.component_id)
        FROM labels offered JOIN links ON up = offered.unique_id
        JOIN recurring.labels held ON held.unique_id = down
        WHERE offered.component_id < held.component_id
        GROUP BY down
    )
    SELECT unique_id, component_id, count(*) OVER members AS component_size,
        count(DISTINCT project) OVER members AS project_count
    FROM labels JOIN nodes USING (unique_id)
    WINDOW members AS (PARTITION BY component_id)
"""

LINEAGE_TAG_PROPAGATION = f"""
    WITH RECURSIVE {_build_graph_ctes("kind <> 'test'")},
    tagged AS (SELECT unique_id AS up, unnest(tags) AS tag FROM nodes)
    SELECT down AS unique_id, tag, up AS origin_id, distance
    FROM (FROM paths UNION ALL SELECT unique_id, unique_id, 0 FROM nodes) JOIN tagged USING (up)
    WHERE tag IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY down, tag ORDER BY distance, up) = 1
"""

RUN_FAILURE_IMPACT = f"""
    WITH RECURSIVE {_build_graph_ctes()}, {RESULTS_CTES}, latest AS (
        SELECT project, arg_max(run_id, upload_id) AS run_id FROM run_shards GROUP BY project
    ), failed AS (
        SELECT unique_id
        FROM results JOIN latest USING (project, run_id) JOIN nodes USING (project, unique_id)
        WHERE status = 'error' AND kind = 'model'
    )
    SELECT unique_id, project, kind, count(*) AS failed_upstreams,
        first(up ORDER BY distance, up) AS nearest_failure, min(distance) AS distance
    FROM paths JOIN nodes ON unique_id = down
    WHERE up <> down AND up IN (FROM failed)
    GROUP BY ALL
"""

RUN_CRITICAL_PATH = f"""
    WITH RECURSIVE {RESULTS_CTES}, steps AS (
        SELECT project, run_id, unique_id, sum(if(execution_time > 0, execution_time, 0)) AS seconds
        FROM results WHERE unique_id IS NOT NULL GROUP BY ALL
    ), totals AS (
        SELECT project, run_id, count(*) AS node_count, sum(seconds) AS total_time
        FROM steps GROUP BY ALL
    ), followers AS (
        SELECT s.*, node_count, unnest(depends_on) AS follows
        FROM steps s JOIN totals USING (project, run_id) JOIN manifest_nodes USING (unique_id)
    ), chains(project, run_id, unique_id, nodes, seconds) AS (
        SELECT project, run_id, unique_id, 1, seconds FROM steps
        UNION ALL
        SELECT project, run_id, f.unique_id, nodes + 1, max(c.seconds + f.seconds)
        FROM chains c JOIN followers f USING (project, run_id)
        WHERE follows = c.unique_id AND nodes <= node_count
        GROUP BY ALL
    )
    SELECT project, run_id, node_count, total_time,
        if(max(nodes) > node_count, NULL, max(seconds)) AS critical_time,
        max(nodes) > node_count AS has_cycle
    FROM totals JOIN chains USING (project, run_id)
    GROUP BY project, run_id, node_count, total_time
"""
