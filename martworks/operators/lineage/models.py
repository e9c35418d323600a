"""Lineage, build order and impact analysis over manifest nodes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martworks.functions.columns import alias_columns
from martworks.operators.lineage import graph
from martworks.operators.runs.shards import (
    RUN_KEY,
    get_current_results,
    get_latest_runs,
)
from martworks.operators.skew import skew_aware_join
from martworks.storage.scratch import materialize, releases_scratch


def _explode_dependencies() -> Column:
    """Explode `depends_on` into one row per distinct dependency, aliased as `unique_id`."""
    return F.explode(F.array_distinct("depends_on")).alias("unique_id")


def build_indexed_graph(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the nodes with a numeric `node` id, and the distinct dependency edges between them.

    Numeric ids are much cheaper than strings to shuffle and compare in each iteration. They are
    materialized before use because generated ids are not stable across recomputation.
    """
    projected = nodes.select("unique_id", "project", "kind", "tags", "depends_on")
    indexed_nodes = materialize(
        projected.withColumn("node", F.monotonically_increasing_id())
    )
    edges = (
        indexed_nodes.select(F.col("node").alias("downstream"), _explode_dependencies())
        .join(indexed_nodes, "unique_id")
        .selectExpr("node AS upstream", "downstream")
    )
    return indexed_nodes, materialize(edges)


def build_model_lineage(nodes: DataFrame) -> DataFrame:
    """Return every direct or transitive upstream/downstream pair with its shortest distance."""
    indexed_nodes, edges = build_indexed_graph(nodes)
    node_lookup = indexed_nodes.select("node", "unique_id", "project")
    return (
        graph.shortest_paths(edges)
        .join(
            node_lookup.toDF("upstream", "upstream_id", "upstream_project"), "upstream"
        )
        .join(
            node_lookup.toDF("downstream", "downstream_id", "downstream_project"),
            "downstream",
        )
        .withColumn("crosses_project", F.expr("upstream_project <> downstream_project"))
        .select("upstream_id", "downstream_id", "distance", "crosses_project")
    )


@releases_scratch
def build_order(nodes: DataFrame) -> DataFrame:
    """Compute each node's build `state` and earliest build `wave` (topological level).

    `state` is 'cycle' for a node that depends on itself, directly or transitively, 'blocked' for
    one downstream of a cycle, and 'ready' otherwise. Only ready nodes have a wave.
    """
    indexed_nodes, edges = build_indexed_graph(nodes)
    depths = materialize(graph.compute_node_depths(indexed_nodes, edges))
    cycle_nodes = unresolved_nodes = depths.filter("depth IS NULL").select("node")
    if not unresolved_nodes.isEmpty():
        unresolved_edges = edges.join(
            unresolved_nodes.toDF("upstream"), "upstream", "left_semi"
        )
        cycle_nodes = graph.nodes_on_cycles(materialize(unresolved_edges))

    state = (
        F.when(F.col("cyclic"), "cycle")
        .when(F.isnull("depth"), "blocked")
        .otherwise("ready")
    )
    return (
        indexed_nodes.join(depths, "node")
        .join(cycle_nodes.withColumn("cyclic", F.lit(True)), "node", "left")
        .select(
            "unique_id", "project", *alias_columns(state=state, wave=F.col("depth"))
        )
    )


@releases_scratch
def components(nodes: DataFrame) -> DataFrame:
    """Return each node's connected component, identified by its smallest id, with its size."""
    indexed_nodes, edges = build_indexed_graph(nodes)
    members = indexed_nodes.join(
        graph.find_component_roots(edges), "node", "left"
    ).select("unique_id", "project", F.coalesce("root", "node").alias("root"))
    component_stats = members.groupBy("root").agg(
        *alias_columns(
            component_id=F.min("unique_id"),
            component_size=F.count("*"),
            project_count=F.count_distinct("project"),
        )
    )
    return skew_aware_join(members, component_stats, "root").drop("root", "project")


@releases_scratch
def inherited_tags(nodes: DataFrame) -> DataFrame:
    """Return each source's or model's own and inherited tags, with the nearest declaring node."""
    indexed_nodes, edges = build_indexed_graph(nodes.filter("kind <> 'test'"))
    seeds = indexed_nodes.selectExpr(
        "node", "explode(array_compact(tags)) label", "unique_id origin"
    )
    return (
        graph.nearest_origins(seeds, edges)
        .join(indexed_nodes, "node")
        .selectExpr(
            "unique_id",
            "label AS tag",
            "origin AS origin_id",
            "int(distance) AS distance",
        )
    )


def find_failed_models(uploads: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the `unique_id` of each model with an error status in its project's latest run."""
    latest_uploads = skew_aware_join(
        uploads, get_latest_runs(uploads), RUN_KEY, "left_semi"
    )
    errors = get_current_results(latest_uploads, "unique_id", "status").filter(
        "status = 'error'"
    )
    models = nodes.filter("kind = 'model'")
    return (
        errors.join(models, ["project", "unique_id"], "left_semi")
        .select("unique_id")
        .distinct()
    )


@releases_scratch
def failure_impact(failed: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return nodes downstream of `failed` with their upstream failure count and nearest failure."""
    indexed_nodes, edges = build_indexed_graph(nodes)
    seeds = indexed_nodes.join(failed, "unique_id").selectExpr(
        "node", "node label", "unique_id origin"
    )
    affected = (
        graph.nearest_origins(materialize(seeds), edges)
        .filter("node <> label")
        .groupBy("node")
        .agg(
            *alias_columns(
                failed_upstreams=F.count("*"),
                nearest_failure=F.min_by("origin", F.struct("distance", "origin")),
                distance=F.min("distance").cast("int"),
            )
        )
    )
    node_metadata = indexed_nodes.select("node", "unique_id", "project", "kind")
    return node_metadata.join(affected, "node").drop("node")


def compute_critical_paths(uploads: DataFrame, nodes: DataFrame) -> DataFrame:
    """Compute each run's total execution time and critical path (runtime with unlimited workers).

    All runs are disjoint subgraphs of one graph, so a large run distributes like many small ones.
    """
    run_nodes = materialize(
        get_current_results(uploads, "unique_id", "execution_time")
        .filter("unique_id IS NOT NULL")
        .groupBy(*RUN_KEY, "unique_id")
        .agg(F.expr("sum(greatest(execution_time, 0)) AS weight"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    edges = (
        run_nodes.join(nodes.select("unique_id", "depends_on"), "unique_id")
        .select(*RUN_KEY, F.col("node").alias("downstream"), _explode_dependencies())
        .join(run_nodes, [*RUN_KEY, "unique_id"])
        .selectExpr("node AS upstream", "downstream")
    )
    has_cycle = F.count("total") < F.count("*")
    return (
        run_nodes.join(graph.heaviest_paths(run_nodes, edges), "node")
        .groupBy(*RUN_KEY)
        .agg(
            *alias_columns(
                node_count=F.count("*"),
                total_time=F.sum("weight"),
                critical_time=F.when(~has_cycle, F.max("total")),
                has_cycle=has_cycle,
            )
        )
    )
