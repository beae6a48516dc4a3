"""Breadth-first searches: distances to the nearest source, and sums along shortest paths."""

import heapq
from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pqrmill.graph import NODE_KEY, MAX_LINKS_PER_TASK
from pqrmill.graph.adjacency import Adjacency
from pqrmill.graph.blocks import partition_into_blocks
from pqrmill.graph.components import solve_components
from pqrmill.scaling.groups import lookup_join, map_groups
from pqrmill.storage import IterationCheckpointer, materialize

_DEPTH_SCHEMA = "graph bigint, node bigint, depth bigint, source bigint"
_LABELLED_LINK_COLUMNS = [*NODE_KEY, "neighbour", "depth", "source", "fresh"]
_UNREACHED_DEPTH = 2**62


def find_nearest_sources(
    links: DataFrame, sources: DataFrame, task_links: int = MAX_LINKS_PER_TASK
) -> DataFrame:
    """Return (`graph`, `node`, `depth`, `source`) for every node reachable from `sources`.

    `depth` is the hop count to the nearest source. Ties are broken by the smallest `source` id.
    """
    source_flags = sources.select("graph", "node", F.lit(True).alias("is_source"))
    links = lookup_join(links, source_flags, NODE_KEY, "left").fillna(False)

    def solve_local(graphs: Adjacency) -> pd.DataFrame:
        is_source = graphs.nodes.is_source.to_numpy()
        depth = np.where(is_source, 0, -1)
        nearest = np.where(is_source, np.arange(len(depth)), len(depth) - 1)
        for level, level_links in enumerate(graphs.waves(np.flatnonzero(is_source)), 1):
            depth[graphs.target[level_links]] = level
            np.minimum.at(
                nearest, graphs.target[level_links], nearest[graphs.source[level_links]]
            )
        return graphs.per_node(depth=depth, source=graphs.ids(nearest))[depth >= 0]

    def solve_distributed(large_links: DataFrame) -> DataFrame:
        return find_nearest_sources_by_blocks(
            large_links, large_links.where("is_source"), task_links
        )

    return solve_components(
        links, solve_local, solve_distributed, _DEPTH_SCHEMA, task_links
    )


def sum_weights_from_roots(
    links: DataFrame,
    weights: Sequence[str],
    keep: Sequence[str] = (),
    task_links: int = MAX_LINKS_PER_TASK,
) -> DataFrame:
    """Return (`graph`, `node`, `root`, *weights), summing link weights from the root to each node.

    A component's root is its smallest node. Paths follow the BFS tree in which a node's parent is
    its smallest neighbour one hop closer to the root. Weights are doubles and may differ by
    direction. The `keep` columns are double attributes of a link's `node` and pass through unchanged.
    """
    weights = list(weights)

    def solve_local(graphs: Adjacency) -> pd.DataFrame:
        roots = graphs.roots()
        link_weights = graphs.links[weights].to_numpy()
        sums = np.zeros((len(roots), len(weights)))
        for level_links in graphs.tree(np.unique(roots)):
            sums[graphs.target[level_links]] = (
                sums[graphs.source[level_links]] + link_weights[level_links]
            )
        path_sums = graphs.per_node(
            root=graphs.ids(roots), **dict(zip(weights, sums.T))
        )
        return path_sums.join(graphs.nodes[list(keep)])

    def solve_distributed(large_links: DataFrame) -> DataFrame:
        tree = build_shortest_path_tree(large_links, task_links)
        link_weights = large_links.select(*NODE_KEY, "neighbour", *weights).toDF(
            "graph", "parent", "node", *weights
        )
        weighted_tree = tree.join(link_weights, [*NODE_KEY, "parent"], "left").fillna(
            0.0, weights
        )
        path_sums = _sum_ancestor_weights(weighted_tree, weights)
        return path_sums.join(
            large_links.select(*NODE_KEY, *keep).dropDuplicates(NODE_KEY), NODE_KEY
        )

    double_fields = "".join(f", {name} double" for name in (*weights, *keep))
    schema = f"graph bigint, node bigint, root bigint{double_fields}"
    return solve_components(links, solve_local, solve_distributed, schema, task_links)


def _propagate_labels_in_blocks(links: pd.DataFrame) -> pd.DataFrame:
    """Propagate `fresh` labels along the links with Dijkstra's algorithm and return improved labels."""
    neighbours = defaultdict(list)
    best_labels = {}
    queue = set()
    for graph, node, neighbour, depth, source, is_fresh in links[
        _LABELLED_LINK_COLUMNS
    ].itertuples(index=False):
        neighbours[graph, node].append(neighbour)
        best_labels[graph, node] = depth, source
        if is_fresh:
            queue.add((depth, source, graph, node))
    queue, updates = sorted(queue), {}
    while queue:
        depth, source, graph, node = heapq.heappop(queue)
        if best_labels[graph, node] == (depth, source):
            for neighbour in neighbours[graph, node]:
                if (depth + 1, source) < best_labels.get(
                    (graph, neighbour), (_UNREACHED_DEPTH, 0)
                ):
                    updates[graph, neighbour] = best_labels[graph, neighbour] = (
                        depth + 1,
                        source,
                    )
                    heapq.heappush(queue, (depth + 1, source, graph, neighbour))
    rows = [(*node, *label) for node, label in updates.items()]
    return pd.DataFrame(rows, columns=[*NODE_KEY, "depth", "source"], dtype=np.int64)


def find_nearest_sources_by_blocks(
    links: DataFrame, sources: DataFrame, block_links: int
) -> DataFrame:
    """Distributed implementation of `find_nearest_sources` for graphs of any size.

    The links are partitioned into connected blocks once. In each iteration, every block with updated
    labels is searched to completion within a task, so a shortest path needs one iteration per block
    it crosses rather than one per link.
    """
    blocks = partition_into_blocks(links, block_links)
    checkpoint = IterationCheckpointer()
    initial_label = {
        "depth": F.lit(0).cast("long"),
        "source": F.col("node"),
        "fresh": F.lit(True),
    }
    labels = checkpoint(sources.select(*NODE_KEY).distinct().withColumns(initial_label))
    while not (frontier := labels.where("fresh")).isEmpty():
        active_blocks = (
            lookup_join(blocks, frontier, NODE_KEY, "left_semi")
            .select("block")
            .distinct()
        )
        labelled = (
            lookup_join(blocks, active_blocks, ["block"], "left_semi")
            .transform(lookup_join, labels, NODE_KEY, "left")
            .fillna({"depth": _UNREACHED_DEPTH, "source": 0, "fresh": False})
        )
        updates = map_groups(
            labelled, ["block"], _propagate_labels_in_blocks, _DEPTH_SCHEMA
        )
        labels = checkpoint(
            labels.withColumn("fresh", F.lit(False))
            .unionByName(updates.withColumn("fresh", F.lit(True)))
            .groupBy(*NODE_KEY)
            .agg(F.min(F.struct("depth", "source", "fresh")).alias("best"))
            .select(*NODE_KEY, "best.*")
        )
    return labels.drop("fresh")


def build_shortest_path_tree(links: DataFrame, block_links: int) -> DataFrame:
    """Return (`graph`, `node`, `root`, `depth`, `parent`) for links with a `component` column.

    `parent` is the smallest neighbour closer to the root, or null for the root itself.
    """
    roots = links.select("graph", F.col("component").alias("node"))
    depths = find_nearest_sources_by_blocks(
        links, roots, block_links
    ).withColumnRenamed("source", "root")
    parents = (
        lookup_join(links, depths, NODE_KEY)
        .groupBy("graph", "neighbour")
        .agg(F.min(F.struct("depth", "node"))["node"])
        .toDF(*NODE_KEY, "parent")
    )
    parent = F.when(F.col("depth") > 0, F.col("parent"))
    return materialize(depths.join(parents, NODE_KEY).withColumn("parent", parent))


def _sum_ancestor_weights(tree: DataFrame, weights: list[str]) -> DataFrame:
    """Sum the weights of each node and its ancestors by pointer jumping (path doubling)."""
    checkpoint = IterationCheckpointer()
    sums = checkpoint(tree.select(*NODE_KEY, "root", "parent", *weights))
    while not sums.where(F.isnotnull("parent")).isEmpty():
        parent_sums = sums.select(*NODE_KEY, F.struct("parent", *weights)).toDF(
            "graph", "parent", "up"
        )
        updated_weights = {name: F.col(name) + F.col(f"up.{name}") for name in weights}
        sums = checkpoint(
            lookup_join(sums, parent_sums, ["graph", "parent"])
            .withColumns({"parent": F.col("up.parent"), **updated_weights})
            .drop("up")
            .unionByName(sums.where(F.isnull("parent")))
        )
    return sums.drop("parent")
