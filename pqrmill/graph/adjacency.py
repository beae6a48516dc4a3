"""Array-based adjacency representation for batches of small graphs."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from pqrmill.scaling.groups import map_groups, route_by_size


class Adjacency:
    """CSR-style adjacency for a batch of whole graphs, with nodes indexed in (graph, node) order.

    Link `i` is row `i` of `links` and runs from node `source[i]` to node `target[i]`; `reverse[i]`
    is the index of the opposite link. Row `n` of `nodes` is the first outgoing link of node `n`.
    """

    def __init__(self, links: pd.DataFrame):
        self.links = links.sort_values(
            ["graph", "node", "neighbour"], ignore_index=True
        )
        is_first = ~self.links.duplicated(["graph", "node"]).to_numpy()
        self.nodes = self.links[is_first].reset_index(drop=True)
        self.start = np.flatnonzero(is_first)
        self.degree = np.diff(self.start, append=len(links))
        self.source = np.cumsum(is_first) - 1
        # Links are symmetric, so sorting by (graph, neighbour, node) gives each link's reverse index.
        self.reverse = np.lexsort(
            (self.links.node, self.links.neighbour, self.links.graph)
        )
        self.target = self.source[self.reverse]

    def per_node(self, **columns: np.ndarray) -> pd.DataFrame:
        """Build a DataFrame with one row per node from arrays in node index order."""
        return self.nodes[["graph", "node"]].assign(**columns)

    def ids(self, indexes: np.ndarray) -> np.ndarray:
        """Map node indexes to node ids."""
        return self.nodes.node.to_numpy()[indexes]

    def roots(self) -> np.ndarray:
        """Return, for each node, the smallest node index in its connected component."""
        root = np.arange(len(self.nodes))
        while (root[self.source] != root[self.target]).any():
            np.minimum.at(root, root[self.source], root[self.target])
            while (root != root[root]).any():
                root = root[root]
        return root

    def leaving(self, nodes: np.ndarray) -> np.ndarray:
        """Return the indexes of the given nodes' outgoing links, grouped by node."""
        degrees = self.degree[nodes]
        offsets = self.start[nodes] - (np.cumsum(degrees) - degrees)
        return np.repeat(offsets, degrees) + np.arange(degrees.sum())

    def waves(self, frontier: np.ndarray) -> Iterator[np.ndarray]:
        """Run a breadth-first search, yielding each level's links to unvisited nodes in source order."""
        visited = np.zeros(len(self.nodes), bool)
        while len(frontier):
            visited[frontier] = True
            outgoing = self.leaving(frontier)
            level_links = outgoing[~visited[self.target[outgoing]]]
            yield level_links
            frontier = np.unique(self.target[level_links])

    def tree(self, roots: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the BFS tree links by level; a node's parent is its smallest neighbour one level up."""
        for level_links in self.waves(roots):
            yield level_links[np.unique(self.target[level_links], return_index=True)[1]]


def solve_graphs(
    links: DataFrame,
    local_solver: Callable[[Adjacency], pd.DataFrame],
    distributed_solver: Callable[[DataFrame], DataFrame],
    schema: str,
    task_links: int,
    group_keys: Sequence[str] = ("graph",),
) -> DataFrame:
    """Route groups of at most `task_links` links to `local_solver`, the rest to `distributed_solver`."""

    def solve_in_batches(small_links: DataFrame) -> DataFrame:
        return map_groups(
            small_links,
            group_keys,
            lambda batch: local_solver(Adjacency(batch)),
            schema,
        )

    return route_by_size(
        links, group_keys, task_links, solve_in_batches, distributed_solver
    )
