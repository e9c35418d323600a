"""Test graph algorithms against brute-force results on chains, hubs and interconnected cycles."""

import random
from collections import defaultdict
from functools import cache

import pytest

from martworks.operators.lineage import graph
from martworks.sources.tables import from_records
from tests.compare import assert_rows


def _make_test_edges() -> set[tuple[int, int]]:
    """Build a test graph with shuffled node IDs.

    Includes random edges, a chain with skip edges, a hub, two bridged cycles and a self-loop.
    """
    rng = random.Random(5)
    edges = {(rng.randrange(60), rng.randrange(60)) for _ in range(70)}
    edges |= {(n, n + step) for n in range(60, 70) for step in (1, 2)}
    edges |= {(n, 80) for n in range(72, 80)} | {(80, n) for n in range(81, 90)}
    edges |= {
        (90, 91),
        (91, 92),
        (92, 90),
        (92, 93),
        (93, 94),
        (94, 95),
        (95, 94),
        (96, 96),
    }
    ids = rng.sample(range(100), 100)
    return {(ids[a], ids[b]) for a, b in edges}


NODES = range(100)
EDGES = _make_test_edges()


def _shortest_distances(start: int, edges=EDGES) -> dict[int, int]:
    """Return the BFS distance to each node reachable from `start` in one or more hops."""
    distances, frontier, distance = {}, {start}, 0
    while frontier:
        distance += 1
        frontier = {b for a, b in edges if a in frontier} - distances.keys()
        distances |= dict.fromkeys(frontier, distance)
    return distances


def _make_df(spark, rows, schema):
    column_names = [column.split()[0] for column in schema.split(",")]
    return from_records(spark, (dict(zip(column_names, row)) for row in rows), schema)


def _make_edge_df(spark, edges=EDGES):
    return _make_df(spark, edges, "upstream BIGINT, downstream BIGINT")


def test_shortest_paths(spark):
    expected = [
        (a, b, d) for a in NODES for b, d in _shortest_distances(a).items() if a != b
    ]
    assert_rows(graph.shortest_paths(_make_edge_df(spark)), expected)


def test_nearest_origins(spark):
    seeds = [(node, node % 2, node) for node in NODES if node % 3 == 0]
    candidates_by_key = defaultdict(list)
    for node, label, origin in seeds:
        for target, distance in (_shortest_distances(node) | {node: 0}).items():
            candidates_by_key[target, label].append((distance, origin))
    actual_df = graph.nearest_origins(
        _make_df(spark, seeds, "node BIGINT, label INT, origin BIGINT"),
        _make_edge_df(spark),
    )
    assert_rows(
        actual_df,
        [(*key, *min(candidates)) for key, candidates in candidates_by_key.items()],
    )


def test_nodes_on_cycles(spark):
    expected = [(node,) for node in NODES if node in _shortest_distances(node)]
    assert len(expected) > 6
    assert_rows(graph.nodes_on_cycles(_make_edge_df(spark)), expected)


def test_heaviest_paths(spark):
    weights = {node: float(node * 7 % 5) for node in NODES}
    reachable_from_cycle = {
        target
        for node in NODES
        if node in _shortest_distances(node)
        for target in _shortest_distances(node)
    }

    @cache
    def max_path_weight(node):
        return weights[node] + max(
            (max_path_weight(a) for a, b in EDGES if b == node), default=0
        )

    nodes = _make_df(spark, weights.items(), "node BIGINT, weight DOUBLE")
    expected = [
        (node, None if node in reachable_from_cycle else max_path_weight(node))
        for node in NODES
    ]
    assert_rows(graph.heaviest_paths(nodes, _make_edge_df(spark)), expected)


def test_component_roots(spark):
    undirected_edges = EDGES | {(b, a) for a, b in EDGES}
    roots = {
        node: min([node, *_shortest_distances(node, undirected_edges)])
        for node in NODES
    }
    expected = [(node, root) for node, root in roots.items() if node != root]
    assert_rows(graph.find_component_roots(_make_edge_df(spark)), expected)


def test_shortcuts_avoid_cartesian_product_at_hub(spark):
    hub = [(n, 0) for n in range(1, 301)] + [(0, -n) for n in range(1, 301)]
    assert (
        graph.double_shortcuts(_make_edge_df(spark, hub)).count()
        == 300 * graph.SHORTCUTS_PER_NODE
    )


@pytest.fixture
def checkpoints(monkeypatch) -> list:
    calls, original_checkpoint = [], graph.Checkpoint

    def record_checkpoint(*args, **kwargs):
        calls.append(args)
        assert len(calls) <= 30, "a chain should take a logarithmic number of passes"
        return original_checkpoint(*args, **kwargs)

    monkeypatch.setattr(graph, "Checkpoint", record_checkpoint)
    return calls


CHAIN = random.Random(1).sample(range(500), 500)
CHAIN_EDGES = list(zip(CHAIN, CHAIN[1:]))


def test_long_chain_depths_converge_in_few_iterations(spark, checkpoints):
    actual_df = graph.compute_node_depths(
        spark.range(500).toDF("node"), _make_edge_df(spark, CHAIN_EDGES)
    )
    assert_rows(actual_df, [(node, depth) for depth, node in enumerate(CHAIN)])


def test_long_cycle_detection_converges_in_few_iterations(spark, checkpoints):
    cyclic_edges = _make_edge_df(spark, [*CHAIN_EDGES, (CHAIN[399], CHAIN[0])])
    assert_rows(graph.nodes_on_cycles(cyclic_edges), [(node,) for node in CHAIN[:400]])
