"""Compute the size of the smallest ring (cycle) through each link."""

import functools
import itertools
from collections import defaultdict
from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pqrmill.graph import NODE_KEY, MAX_LINKS_PER_TASK
from pqrmill.graph.adjacency import Adjacency
from pqrmill.graph.components import connected_components, solve_components
from pqrmill.graph.paths import build_shortest_path_tree
from pqrmill.scaling.groups import lookup_join, union_all
from pqrmill.storage import IterationCheckpointer, materialize

LINK_KEY = ["graph", "low", "high"]
# Enough for rings of up to 14 nodes, which covers typical covalent networks.
LOCAL_SEARCH_STEPS = 7


def compute_ring_sizes(
    links: DataFrame, task_links: int = MAX_LINKS_PER_TASK
) -> DataFrame:
    """Return (`graph`, `low`, `high`, `ring_size`) for each undirected link.

    `ring_size` is null for links that are not on a ring. A bidirectional search starts from the
    link's endpoints, excluding the link itself, and stops when the frontiers meet or one is
    exhausted. This keeps the search local both in a network and at the tip of a side chain.
    """
    schema = "graph bigint, low bigint, high bigint, ring_size bigint"
    join_solver = functools.partial(_ring_sizes_by_joins, task_links=task_links)
    return solve_components(links, _ring_sizes_in_task, join_solver, schema, task_links)


def _find_ring_links(graphs: Adjacency) -> np.ndarray:
    """Return a mask of links on any ring, by cycle space sampling (Pritchard and Thurimella, 2011).

    Each link outside a spanning tree gets a random 64-bit tag, which is XORed onto the tree links
    of its fundamental cycle. Bridges end up with a zero tag.
    """
    source = graphs.source
    target = graphs.target
    reverse = graphs.reverse
    tags = pd.util.hash_array(np.minimum(np.arange(len(reverse)), reverse) + 1)
    tree_levels = list(graphs.tree(np.unique(graphs.roots())))
    for links in tree_levels:
        tags[links] = tags[reverse[links]] = 0
    subtree_xor = np.bitwise_xor.reduceat(tags, graphs.start)
    for links in reversed(tree_levels):
        tags[links] = tags[reverse[links]] = subtree_xor[target[links]]
        np.bitwise_xor.at(subtree_xor, source[links], tags[links])
    return tags != 0


def _ring_sizes_in_task(graphs: Adjacency) -> pd.DataFrame:
    is_canonical = graphs.source < graphs.target
    ring_links = np.flatnonzero(is_canonical & _find_ring_links(graphs))
    pairs = list(
        zip(graphs.source[ring_links].tolist(), graphs.target[ring_links].tolist())
    )
    neighbours: dict[int, set[int]] = defaultdict(set)
    for a, b in pairs:
        neighbours[a].add(b)
        neighbours[b].add(a)
    size_cache: dict[int, int] = {}

    def get_ring_size(a: int, b: int) -> int:
        if a in size_cache or b in size_cache:
            return size_cache.get(a, size_cache.get(b))
        size = _find_smallest_ring_size(neighbours, a, b)
        # All links of an unbranched chain lie on the same rings, so cache the size along it.
        for previous, node in ((a, b), (b, a)):
            while len(neighbours[node]) == 2 and node not in size_cache:
                size_cache[node] = size
                previous, node = node, sum(neighbours[node]) - previous
        return size

    sizes = pd.Series([get_ring_size(a, b) for a, b in pairs], ring_links, "Int64")
    endpoints = graphs.links.loc[is_canonical, [*NODE_KEY, "neighbour"]]
    return endpoints.rename(columns={"node": "low", "neighbour": "high"}).assign(
        ring_size=sizes
    )


def _find_smallest_ring_size(neighbours: dict[int, set[int]], a: int, b: int) -> int:
    """Return the size of the smallest ring through link (a, b), which must lie on a ring."""
    frontier, other_frontier = neighbours[a] - {b}, neighbours[b] - {a}
    visited, size = {a, b} | other_frontier, 3
    while frontier.isdisjoint(other_frontier):
        frontier -= visited
        visited |= frontier
        frontier, other_frontier = sorted((frontier, other_frontier), key=len)
        frontier = set().union(*(neighbours[node] for node in frontier))
        size += 1
    return size


def _ring_sizes_by_joins(links: DataFrame, task_links: int) -> DataFrame:
    """Resolve small rings and short side chains by local search, and the rest on a reduced graph.

    The reduced graph has no bridges, and each unbranched chain is contracted to one weighted link.
    """
    node = F.col("node")
    neighbour = F.col("neighbour")
    endpoints = {"low": F.least(node, neighbour), "high": F.greatest(node, neighbour)}
    links = links.withColumns(endpoints).withColumn("length", F.lit(1).cast("long"))
    local_sizes = materialize(
        _search_rings_by_joins(links, links, range(LOCAL_SEARCH_STEPS))
    )
    unresolved = (
        links.where(node < neighbour)
        .join(local_sizes, LINK_KEY, "left_anti")
        .select(*LINK_KEY)
    )
    if (unresolved := materialize(unresolved)).isEmpty():
        return local_sizes
    members, contracted_links = _contract_chains(
        _remove_bridges(links, task_links), task_links
    )
    unresolved_members = members.join(unresolved, LINK_KEY, "left_semi")
    query_links = contracted_links.join(
        unresolved_members.select("graph", "stretch.*").distinct(),
        LINK_KEY,
        "left_semi",
    )
    sizes = _search_rings_by_joins(contracted_links, query_links, itertools.count())
    sizes = sizes.select("graph", F.struct("low", "high").alias("stretch"), "ring_size")
    remaining_sizes = lookup_join(
        unresolved_members, sizes, ["graph", "stretch"], "left"
    ).select(*LINK_KEY, F.coalesce("ring_size", "length").alias("ring_size"))
    return local_sizes.unionByName(unresolved.join(remaining_sizes, LINK_KEY, "left"))


def _remove_bridges(links: DataFrame, task_links: int) -> DataFrame:
    """Remove bridges using the same cycle space sampling as `_find_ring_links`.

    Tags propagate up the tree by pointer jumping, which doubles the distance in each iteration.
    """
    tree = build_shortest_path_tree(links, task_links)
    endpoints = F.least("node", "parent").alias("low"), F.greatest(
        "node", "parent"
    ).alias("high")
    tree_links = tree.where(F.isnotnull("parent")).select(*NODE_KEY, *endpoints)
    non_tree_links = links.join(tree_links, LINK_KEY, "left_anti")
    tags = non_tree_links.select(*NODE_KEY, F.xxhash64(*LINK_KEY).alias("tag"))
    jumps = tree.select(*NODE_KEY, "parent").dropna()
    checkpoint_tags = IterationCheckpointer()
    checkpoint_jumps = IterationCheckpointer()
    while not jumps.isEmpty():
        propagated = lookup_join(tags, jumps, NODE_KEY).select("graph", "parent", "tag")
        tags = checkpoint_tags(
            tags.union(propagated).groupBy(*NODE_KEY).agg(F.bit_xor("tag").alias("tag"))
        )
        next_jumps = lookup_join(
            jumps, jumps.toDF("graph", "parent", "above"), ["graph", "parent"]
        )
        jumps = checkpoint_jumps(
            next_jumps.select(*NODE_KEY, F.col("above").alias("parent"))
        )
    bridges = tree_links.join(tags.where(F.col("tag") != 0), NODE_KEY, "left_anti")
    return materialize(links.join(bridges, LINK_KEY, "left_anti"))


def _contract_chains(links: DataFrame, task_links: int) -> tuple[DataFrame, DataFrame]:
    """Contract each unbranched chain (`stretch`) to a single weighted link.

    Returns each link with its `stretch` and that stretch's `length`, and the contracted links.
    A stretch is identified by its smallest link key. One that closes on itself is already a ring
    and produces no contracted link.
    """
    inner_nodes = (
        links.groupBy(*NODE_KEY).count().where(F.col("count") == 2).select(*NODE_KEY)
    )
    inner_links = links.select(*NODE_KEY, "neighbour")
    for endpoint in ("node", "neighbour"):
        inner_links = lookup_join(
            inner_links,
            inner_nodes.toDF("graph", endpoint),
            ["graph", endpoint],
            "left_semi",
        )
    chains = inner_nodes.join(
        connected_components(inner_links, task_links), NODE_KEY, "left"
    )
    chains = chains.select(*NODE_KEY, F.coalesce("component", "node").alias("chain"))
    directed_links = lookup_join(links, chains, NODE_KEY, "left").withColumn(
        "fork", F.when(F.isnull("chain"), F.col("node"))
    )
    undirected_links = materialize(
        directed_links.groupBy(*LINK_KEY).agg(
            F.min("chain").alias("chain"),
            F.min("fork").alias("start"),
            F.max("fork").alias("end"),
        )
    ).withColumn(
        "unit", F.struct(F.coalesce("chain", "low"), F.coalesce("chain", "high"))
    )
    stretches = materialize(
        undirected_links.groupBy("graph", "unit").agg(
            F.min(F.struct("low", "high")).alias("stretch"),
            F.count("*").alias("length"),
            F.min("start").alias("start"),
            F.max("end").alias("end"),
        )
    )
    members = lookup_join(
        undirected_links.select(*LINK_KEY, "unit"), stretches, ["graph", "unit"]
    )
    contracted_links = union_all(
        stretches.where(F.col("start") < F.col("end"))
        .select("graph", "stretch.*", "length", *endpoints)
        .toDF(*LINK_KEY, "length", "node", "neighbour")
        for endpoints in (("start", "end"), ("end", "start"))
    )
    return members.select(*LINK_KEY, "stretch", "length"), contracted_links


def _search_rings_by_joins(
    links: DataFrame, query_links: DataFrame, steps: Iterable[int]
) -> DataFrame:
    """Return the `ring_size` of the `query_links` whose search finishes within `steps`.

    All searches run in parallel. Each row holds a node's distance from one `side` of a link, and
    `fresh` marks the frontier: distances updated in the last step. Any undiscovered ring is longer
    than the sum of the two sides' minimum frontier distances, which gives the stopping condition.
    """
    outgoing = links.select(
        *NODE_KEY, "neighbour", F.struct("low", "high", "length").alias("step")
    )
    side = (F.col("node") < F.col("neighbour")).alias("side")
    reached = query_links.select(*LINK_KEY, "length", "node", side).withColumns(
        {"distance": F.lit(0).cast("long"), "fresh": F.lit(True)}
    )
    search_key = [*LINK_KEY, "length"]
    finished = []
    checkpoint = IterationCheckpointer()

    def min_distance(condition: Column) -> Column:
        return F.min(F.when(condition, F.col("distance")))

    for _ in steps:
        expanded = (
            lookup_join(reached.where("fresh"), outgoing, NODE_KEY)
            .where(
                (F.col("step.low") != F.col("low"))
                | (F.col("step.high") != F.col("high"))
            )
            .withColumn("node", F.col("neighbour"))
            .withColumn("distance", F.col("distance") + F.col("step.length"))
        )
        reached = checkpoint(
            reached.withColumn("fresh", F.lit(False))
            .unionByName(expanded.select(*reached.columns))
            .groupBy(*search_key, "node", "side")
            .agg(F.min(F.struct("distance", "fresh")).alias("best"))
            .select(*search_key, "node", "side", "best.*")
        )
        side = F.col("side")
        fresh = F.col("fresh")
        shortest = F.min("through")
        lower_bound = F.min("news_here") + F.min("news_there") + 1
        states = materialize(
            reached.groupBy(*search_key, "node")
            .agg(
                (min_distance(side) + min_distance(~side)).alias("through"),
                min_distance(fresh & side).alias("news_here"),
                min_distance(fresh & ~side).alias("news_there"),
            )
            .groupBy(*search_key)
            .agg(
                (shortest + F.col("length")).alias("ring_size"),
                (
                    lower_bound.isNotNull()
                    & (shortest.isNull() | (lower_bound < shortest))
                ).alias("running"),
            )
        )
        finished.append(states.where(~F.col("running")).select(*LINK_KEY, "ring_size"))
        if (running := states.where("running")).isEmpty():
            break
        reached = lookup_join(reached, running.select(*LINK_KEY), LINK_KEY, "left_semi")
        if len(finished) > LOCAL_SEARCH_STEPS:
            finished = [materialize(union_all(finished))]
    return union_all(finished)
