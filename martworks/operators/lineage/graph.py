"""Graph algorithms over an edge list with the columns `upstream` and `downstream`.

Each algorithm runs to convergence, so there is no depth limit, and uses path doubling, so deep
graphs need few iterations. Every iteration is checkpointed to shared storage, which truncates query
plans and lets a job survive executor loss. Node ids may be of any orderable type.
"""

from functools import partial
from operator import call

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martworks.functions.columns import union_all
from martworks.operators.skew import skew_aware_join, salted_join
from martworks.session import run_concurrently
from martworks.storage.scratch import (
    Checkpoint,
    AppendOnlyFrame,
    materialize,
    releases_scratch,
)

SHORTCUTS_PER_NODE = 4
# Shortcuts spanning more edges than this are assumed to be looping through cycles.
LONGEST_SHORTCUT = 2**30


def reverse_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("downstream AS upstream", "upstream AS downstream")


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute the shortest `distance`, in edges, for every reachable pair of distinct nodes.

    Once all pairs up to distance d are known, any longer shortest path of at most 2d edges consists
    of a prefix of exactly d edges and a known suffix. Each iteration writes only its new pairs.
    """
    direct_edges = edges.filter("upstream <> downstream").select(
        "upstream", "downstream"
    )
    new_paths = direct_edges.withColumn("distance", F.lit(1))
    paths = AppendOnlyFrame(new_paths)
    max_distance = 1
    while True:
        prefixes = new_paths.filter(f"distance = {max_distance}").selectExpr(
            "upstream", "downstream AS via"
        )
        # Limit the shuffle to known paths that extend a prefix or share its start node.
        suffixes = paths.rows.withColumnRenamed("upstream", "via").join(
            prefixes, "via", "left_semi"
        )
        existing_paths = paths.rows.join(prefixes, "upstream", "left_semi")
        candidates = salted_join(prefixes, suffixes, "via").selectExpr(
            "upstream", "downstream", f"distance + {max_distance} AS distance"
        )
        new_paths = paths.add(
            existing_paths.union(candidates.filter("upstream <> downstream"))
            .groupBy("upstream", "downstream")
            .agg(F.expr("min(distance) AS distance"))
            .filter(f"distance > {max_distance}")
        )
        max_distance *= 2
        if new_paths.filter(f"distance = {max_distance}").isEmpty():
            return paths.rows


@releases_scratch
def nearest_origins(
    seeds: DataFrame, edges: DataFrame, edge_length: int = 1
) -> DataFrame:
    """Propagate labels downstream from `seeds`, which has the columns `node`, `label` and `origin`.

    Returns, for each node and each label that reaches it, the `distance` and `origin` of the
    nearest seed, breaking ties by smallest origin. With `edge_length=0` all seeds tie, so the
    smallest upstream origin is selected.

    Labels propagate along both edges and shortcuts, and each iteration adds shortcuts with twice
    the span. Only a few per node and span are used, which avoids a cross product of a high-degree
    node's incoming and outgoing edges. Each iteration propagates only the previous one's updates
    and writes only the labels it improves. Shortcuts only reduce the iteration count: the result is
    exact because the loop runs to convergence.
    """
    frontier = seeds.selectExpr("node", "label", "0L AS distance", "origin")
    labels = AppendOnlyFrame(frontier)
    shortcuts = edges.select("upstream", "downstream")
    span = 1
    augmented_edges = shortcuts.selectExpr(
        "upstream AS node", "downstream", "1L AS span"
    )
    while True:
        candidates = salted_join(frontier, augmented_edges, "node").selectExpr(
            "downstream AS node",
            "label",
            f"distance + span * {edge_length} AS distance",
            "origin",
        )
        actions = [
            partial(
                labels.add,
                _filter_improved_labels(
                    labels.rows, _select_nearest_labels(candidates)
                ),
            ),
            partial(materialize, double_shortcuts(shortcuts)),
        ]
        frontier, shortcuts = run_concurrently(edges.sparkSession, call, actions)
        if frontier.isEmpty():
            return _select_nearest_labels(labels.rows)
        span *= 2
        if span > LONGEST_SHORTCUT or shortcuts.isEmpty():
            shortcuts = shortcuts.limit(0)
        else:
            augmented_edges = augmented_edges.union(
                shortcuts.selectExpr("*", f"{span}L AS span")
            )


def _select_nearest_labels(labels: DataFrame) -> DataFrame:
    nearest = labels.groupBy("node", "label").agg(
        F.expr("min(struct(distance, origin)) AS best")
    )
    return nearest.select("node", "label", "best.*")


def _filter_improved_labels(labels: DataFrame, candidates: DataFrame) -> DataFrame:
    existing = labels.selectExpr(
        "node AS holder", "label AS held", "struct(distance, origin) AS claim"
    )
    is_dominated = F.expr(
        "node = holder AND label = held AND struct(distance, origin) >= claim"
    )
    return candidates.join(existing, is_dominated, "left_anti")


def double_shortcuts(shortcuts: DataFrame) -> DataFrame:
    """Self-join shortcuts to double their span, capping the incoming shortcuts used per node."""
    row_number = F.row_number().over(
        Window.partitionBy("downstream").orderBy("upstream")
    )
    capped = shortcuts.withColumn("choice", row_number).filter(
        f"choice <= {SHORTCUTS_PER_NODE}"
    )
    first_hop, second_hop = (
        capped.withColumnRenamed(column, "via") for column in ("downstream", "upstream")
    )
    return (
        skew_aware_join(second_hop, first_hop, "via")
        .select("upstream", "downstream")
        .distinct()
    )


def heaviest_paths(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute `total`, the maximum sum of `weight` along any path ending at each `node`.

    Weights must be non-negative. The total is null for nodes on or downstream of a cycle.

    A node's total is the maximum over its candidate paths. Each has a known lower bound, `floor`,
    and a pending path also contributes the total of `upstream` plus `gain`. Each iteration applies
    pointer jumping to upstream nodes that are resolved or have one pending dependency, so chains
    halve in length and the number of pending paths never grows.
    """
    pending_paths = edges.join(nodes, F.expr("downstream = node")).selectExpr(
        "node", "weight AS floor", "upstream", "weight AS gain"
    )
    paths = union_all([pending_paths, nodes.selectExpr("node", "weight AS floor")])
    is_pending = F.isnotnull("upstream")
    iterations = [materialize(paths)]
    pending_count = iterations[-1].filter(is_pending).count()
    previous_count = None
    # In a DAG, every iteration resolves at least one pending path, so no progress implies a cycle.
    while pending_count not in (0, previous_count):
        iterations.append(materialize(_propagate_pending_paths(iterations[-1])))
        pending_count, previous_count = (
            iterations[-1].filter(is_pending).count(),
            pending_count,
        )
    resolved_paths = [df.filter(~is_pending) for df in iterations[:-1]]
    total = F.expr("if(count(upstream) = 0, max(floor), NULL) AS total")
    return union_all([*resolved_paths, iterations[-1]]).groupBy("node").agg(total)


def _propagate_pending_paths(paths: DataFrame) -> DataFrame:
    """Advance pending paths one step, returning only them and their upstream nodes' lower bounds."""
    upstream_state = paths.groupBy(F.col("node").alias("upstream")).agg(
        F.expr("max(floor) AS its_floor"),
        F.expr("max(upstream) AS its_upstream"),
        F.expr("max(gain) AS its_gain"),
        F.expr("min(upstream) <=> max(upstream) AS replaceable"),
    )
    updated_path_sql = """struct(
        node,
        greatest(floor, its_floor + gain) AS floor,
        if(replaceable, its_upstream, upstream) AS upstream,
        if(replaceable, its_gain + gain, gain) AS gain
    )"""
    upstream_bound_sql = (
        "struct(upstream AS node, its_floor AS floor, NULL AS upstream, NULL AS gain)"
    )
    return skew_aware_join(
        paths.filter("upstream IS NOT NULL"), upstream_state, "upstream"
    ).selectExpr(f"inline(array({updated_path_sql}, {upstream_bound_sql}))")


def compute_node_depths(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Count the edges on the longest path to each `node`; null on or downstream of a cycle."""
    totals = heaviest_paths(nodes.select("node", F.lit(1.0).alias("weight")), edges)
    return totals.selectExpr("node", "CAST(total - 1 AS INT) AS depth")


@releases_scratch
def nodes_on_cycles(edges: DataFrame) -> DataFrame:
    """Return every `node` that is part of a cycle.

    Edges that cannot reach a cycle are pruned first. Nodes with both incoming and outgoing edges
    then get pseudorandom colours, and each node computes the minimum colour upstream and downstream,
    including its own. All nodes on a cycle share both minimums, so edges whose endpoints differ are
    dropped. If a node's two minimums are equal, it is in the same strongly connected component as
    that colour's origin. Unresolved edges are recoloured; none touch the origin of the minimum
    colour, which guarantees termination. No iteration enumerates the node pairs within a cycle.
    """
    downstream_nodes = edges.selectExpr("downstream AS node")
    all_nodes = downstream_nodes.union(edges.select("upstream")).distinct()
    cycle_ancestors = compute_node_depths(all_nodes, reverse_edges(edges)).filter(
        "depth IS NULL"
    )
    edges = materialize(
        skew_aware_join(
            edges, cycle_ancestors.selectExpr("node downstream"), "downstream"
        )
    )
    cycle_node_dfs = []
    while True:
        colours = _bidirectional_reachable_nodes(edges)
        coloured_edges = skew_aware_join(
            edges, colours.toDF("upstream", "colours"), "upstream"
        )
        coloured_edges = skew_aware_join(
            coloured_edges, colours.toDF("downstream", "next_colours"), "downstream"
        )
        same_colour_edges = coloured_edges.filter("colours = next_colours").selectExpr(
            "upstream", "downstream", "colours.above = colours.below AS on_cycle"
        )
        same_colour_edges = materialize(same_colour_edges)
        cycle_node_dfs.append(
            same_colour_edges.filter("on_cycle").selectExpr("downstream AS node")
        )
        edges = same_colour_edges.filter("NOT on_cycle").drop("on_cycle")
        if edges.isEmpty():
            return union_all(cycle_node_dfs).distinct()


def _bidirectional_reachable_nodes(edges: DataFrame) -> DataFrame:
    """Return the minimum upstream and downstream colours of nodes reached in both directions.

    The forward and backward searches run together on two copies of the graph.
    """
    bidirectional_edges = union_all(
        directed_edges.selectExpr(
            f"struct(upstream AS id, {is_forward} AS forward) AS upstream",
            f"struct(downstream AS id, {is_forward} AS forward) AS downstream",
        )
        for directed_edges, is_forward in ((edges, True), (reverse_edges(edges), False))
    )
    seeds = (
        edges.select("upstream")
        .distinct()
        .intersect(edges.select("downstream").distinct())
        .selectExpr("upstream AS id", "explode(array(true, false)) AS forward")
        .selectExpr(
            "(id, forward) AS node", "0 AS label", "(xxhash64(id), id) AS origin"
        )
    )
    return (
        nearest_origins(seeds, bidirectional_edges, edge_length=0)
        .groupBy("node.id")
        .agg(
            F.expr("min(origin) FILTER (WHERE node.forward) AS above"),
            F.expr("min(origin) FILTER (WHERE NOT node.forward) AS below"),
        )
        .dropna()
        .selectExpr("id", "struct(above, below) AS colours")
    )


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its connected component.

    Edges are treated as undirected. This alternates the large-star and small-star steps of Kiveris
    et al., "Connected Components in MapReduce and Beyond" (2014), so the edge count never grows.
    """
    root_edges = edges.filter("upstream <> downstream").selectExpr(
        "greatest(upstream, downstream) AS node", "least(upstream, downstream) AS root"
    )
    checkpoint = None
    while True:
        previous = checkpoint
        checkpoint = Checkpoint(_small_star(_large_star(root_edges)))
        if previous:
            previous.release()
        root_edges = checkpoint.rows.drop("moved")
        if checkpoint.rows.filter("moved").isEmpty():
            return root_edges


def _get_min_roots(root_edges: DataFrame) -> DataFrame:
    return root_edges.groupBy("node").agg(F.expr("min(root) AS least_root"))


def _large_star(root_edges: DataFrame) -> DataFrame:
    """Redirect each edge to the smallest root of its current root."""
    parent_roots = _get_min_roots(root_edges).withColumnRenamed("node", "root")
    return skew_aware_join(root_edges, parent_roots, "root", "left").selectExpr(
        "node", "coalesce(least_root, root) AS root", "least_root IS NOT NULL AS moved"
    )


def _small_star(root_edges: DataFrame) -> DataFrame:
    """Keep each node's smallest root and attach its other roots to that root."""
    return (
        skew_aware_join(root_edges, _get_min_roots(root_edges), "node")
        .selectExpr(
            "if(root = least_root, node, root) AS node",
            "least_root AS root",
            "moved OR root <> least_root AS moved",
        )
        .groupBy("node", "root")
        .agg(F.expr("bool_or(moved) AS moved"))
    )
