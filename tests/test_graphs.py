"""Compare the in-task and join-based versions of each graph algorithm with brute-force results."""

import random
from unittest.mock import Mock

import pandas as pd
import pytest

from pqrmill.graph import MAX_LINKS_PER_TASK, refinement
from pqrmill.graph.adjacency import Adjacency
from pqrmill.graph.components import connected_components
from pqrmill.graph.paths import find_nearest_sources, sum_weights_from_roots
from pqrmill.graph.refinement import refine_colours
from pqrmill.graph.rings import compute_ring_sizes
from tests.brute_force import (
    bfs_distances,
    neighbours,
    ring_size,
    colour_refinement_classes,
)
from tests.build import collect_sorted


def make_cycle(*nodes):
    return list(zip(nodes, [*nodes[1:], nodes[0]]))


def make_random_graph(seed: int, n_nodes: int, n_links: int):
    rng = random.Random(seed)
    return [rng.sample(range(-5, n_nodes - 5), 2) for _ in range(n_links)]


SMALL_GRAPHS = {
    1: [(1, 2)],
    2: make_cycle(1, 2, 3) + [(3, 9)] + make_cycle(9, 8, 7, 6) + [(7, 20), (30, 2**62)],
    3: make_cycle(5, 1, 4, 2, 3, 0, 6),
    4: make_random_graph(0, 14, 22),
}
LARGE_GRAPHS = SMALL_GRAPHS | {
    seed: make_random_graph(seed, 60, seed) for seed in range(30, 110)
}
LARGE_GRAPHS |= {
    5: make_cycle(*range(300)),
    6: make_cycle(*random.Random(0).sample(range(300), 300))[1:],
}


@pytest.fixture(
    params=[(LARGE_GRAPHS, MAX_LINKS_PER_TASK), (SMALL_GRAPHS, 2)],
    ids=["in_tasks", "by_joins"],
)
def case(request, spark):
    graphs = {graph: neighbours(pairs) for graph, pairs in request.param[0].items()}
    rows = [
        (g, a, b)
        for g, adjacency in graphs.items()
        for a in adjacency
        for b in adjacency[a]
    ]
    links = spark.createDataFrame(rows, "graph bigint, node bigint, neighbour bigint")
    return graphs, links, request.param[1]


def test_connected_components(case):
    graphs, links, limit = case
    expected = [
        (g, n, min(bfs_distances(adjacency, n)))
        for g, adjacency in graphs.items()
        for n in adjacency
    ]
    assert collect_sorted(connected_components(links, limit)) == sorted(expected)


def test_long_chain_contracts_to_single_component(spark):
    forward_links = spark.range(5_000).selectExpr(
        "1L AS graph", "id AS node", "id + 1 AS neighbour"
    )
    links = forward_links.union(forward_links.select("graph", "neighbour", "node"))
    assert collect_sorted(
        connected_components(links, 1_000).groupBy("component").count()
    ) == [(0, 5_001)]


def test_find_nearest_sources(case):
    graphs, links, limit = case
    expected = []
    for graph, adjacency in graphs.items():
        for node in adjacency:
            candidates = [
                (depth, n)
                for n, depth in bfs_distances(adjacency, node).items()
                if n % 6 == 0
            ]
            expected += [(graph, node, *min(candidates))] if candidates else []
    sources = links.where("node % 6 = 0").select("graph", "node").distinct()
    assert collect_sorted(find_nearest_sources(links, sources, limit)) == sorted(
        expected
    )


def test_sum_weights_from_roots(case):
    graphs, links, limit = case
    expected = []
    for graph, adjacency in graphs.items():
        for root in {min(bfs_distances(adjacency, node)) for node in adjacency}:
            depth, sums = bfs_distances(adjacency, root), {root: 0.0}
            for node in list(depth)[1:]:
                parent = min(
                    neighbour
                    for neighbour in adjacency[node]
                    if depth[neighbour] < depth[node]
                )
                sums[node] = sums[parent] + (parent & 7) * 10 + (node & 3)
            expected += [(graph, node, root, value) for node, value in sums.items()]
    weighted = links.selectExpr("*", "(node & 7) * 10d + (neighbour & 3) AS weight")
    assert collect_sorted(
        sum_weights_from_roots(weighted, ["weight"], task_links=limit)
    ) == sorted(expected)


def test_compute_ring_sizes(case):
    graphs, links, limit = case
    expected = [
        (g, a, b, ring_size(graphs[g], a, b))
        for g, a, b in collect_sorted(links)
        if a < b
    ]
    assert collect_sorted(compute_ring_sizes(links, limit)) == expected


def test_refine_colours(case):
    graphs, links, limit = case
    expected = [
        (graph, *node_colour)
        for graph, adjacency in graphs.items()
        for node_colour in colour_refinement_classes(
            adjacency, {node: str(node == 3) for node in adjacency}
        ).items()
    ]
    colours = links.selectExpr(
        "graph", "node", "CAST(node = 3 AS bigint) AS colour"
    ).distinct()
    assert collect_sorted(refine_colours(links, colours, limit)) == sorted(expected)


# Node IDs along a long path: 0 first, then the rest in random order.
SHUFFLED_NODES = [0, *random.Random(1).sample(range(1, 5_000), 4_999)]


def make_links_df(spark, graphs: dict):
    rows = [
        (g, *link) for g in graphs for a, b in graphs[g] for link in ((a, b), (b, a))
    ]
    return spark.createDataFrame(
        pd.DataFrame(rows, columns=["graph", "node", "neighbour"])
    )


def test_long_chain_traversal_uses_bounded_passes(spark, written_plans):
    links = make_links_df(spark, {1: make_cycle(*SHUFFLED_NODES)[:-1]}).selectExpr(
        "*", "1d AS weight"
    )
    sums = sum_weights_from_roots(links, ["weight"], task_links=4_000)
    assert collect_sorted(sums, "weight", "node") == list(enumerate(SHUFFLED_NODES))
    assert len(written_plans) < 80


def test_long_ring_and_bridge_detection_uses_bounded_passes(spark, written_plans):
    """Cover a 5,000-node ring, and a 4,000-node ring with a chord and a path to a 100-node ring."""
    chord = (SHUFFLED_NODES[0], SHUFFLED_NODES[1_000])
    bridges = make_cycle(*SHUFFLED_NODES[3_999:4_901])[:-1]
    large_ring = make_cycle(*SHUFFLED_NODES[:4_000])
    small_ring = make_cycle(*SHUFFLED_NODES[4_900:])
    expected = {
        1: dict.fromkeys(make_cycle(*SHUFFLED_NODES), 5_000),
        2: dict.fromkeys([chord, *large_ring[:1_000]], 1_001)
        | dict.fromkeys(large_ring[1_000:], 3_001)
        | dict.fromkeys(bridges)
        | dict.fromkeys(small_ring, 100),
    }
    sizes = [
        (g, *sorted(link), size) for g in expected for link, size in expected[g].items()
    ]
    assert collect_sorted(
        compute_ring_sizes(make_links_df(spark, expected), 8_000)
    ) == sorted(sizes)
    assert len(written_plans) < 130


def test_long_chain_refinement_uses_bounded_passes(spark, written_plans):
    links = make_links_df(spark, {1: make_cycle(*SHUFFLED_NODES)[:-1]})
    colours = links.selectExpr("graph", "node", "0L AS colour").distinct()
    refined = collect_sorted(refine_colours(links, colours, 8_000), "node", "colour")
    assert refined == sorted(
        (node, min(node, mirror))
        for node, mirror in zip(SHUFFLED_NODES, SHUFFLED_NODES[::-1])
    )
    assert len(written_plans) < 80


def test_in_task_chain_refinement_uses_bounded_node_visits(monkeypatch):
    spy = Mock(wraps=refinement._first_alike)
    monkeypatch.setattr(refinement, "_first_alike", spy)
    rows = [(1, *link, 0) for n in range(1_999) for link in ((n, n + 1), (n + 1, n))]
    chain = Adjacency(
        pd.DataFrame(rows, columns=["graph", "node", "neighbour", "colour"])
    )
    assert refinement._refine_in_task(chain).colour.nunique() == 1_000
    assert sum(len(call.args[0]) for call in spy.call_args_list) < 6 * 2_000


def test_large_graph_is_partitioned_without_broadcasting_nodes(spark, written_plans):
    pairs = [(node, node - node % 3 + (node + 1) % 3) for node in range(12)]
    bidirectional_links = [(1, *link) for pair in pairs for link in (pair, pair[::-1])]
    links = spark.createDataFrame(
        bidirectional_links, "graph bigint, node bigint, neighbour bigint"
    )

    rings = compute_ring_sizes(links, task_links=6)

    assert sorted(map(tuple, rings.collect())) == sorted(
        (1, *sorted(pair), 3) for pair in pairs
    )
    broadcast_joins = [
        line
        for line in "\n".join(written_plans).splitlines()
        if "BroadcastHashJoin" in line
    ]
    assert not any("node#" in join or "neighbour#" in join for join in broadcast_joins)
