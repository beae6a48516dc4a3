"""Connected components."""

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pqrmill.graph import NODE_KEY, MAX_LINKS_PER_TASK
from pqrmill.graph.adjacency import Adjacency, solve_graphs
from pqrmill.scaling.groups import lookup_join
from pqrmill.storage import materialize


def connected_components(
    links: DataFrame, task_links: int = MAX_LINKS_PER_TASK, seed: int = 0
) -> DataFrame:
    """Return (`graph`, `node`, `component`), labelling each component by its smallest node id.

    `seed` controls how large graphs are contracted and does not affect the result.
    """
    return solve_graphs(
        links,
        _components_in_task,
        lambda large_links: _components_by_contraction(large_links, task_links, seed),
        "graph bigint, node bigint, component bigint",
        task_links,
    )


def solve_components(
    links: DataFrame,
    local_solver: Callable[[Adjacency], pd.DataFrame],
    distributed_solver: Callable[[DataFrame], DataFrame],
    schema: str,
    task_links: int,
) -> DataFrame:
    """Run `solve_graphs` for problems whose connected components can be solved independently.

    A large graph often consists of many small molecules, so it is split into components first.
    `distributed_solver` receives only the links of large components, with a `component` column.
    """

    def solve_per_component(large_links: DataFrame) -> DataFrame:
        components = _components_by_contraction(
            large_links.select(*NODE_KEY, "neighbour"), task_links, seed=0
        )
        labelled = lookup_join(large_links, components.hint("merge"), NODE_KEY)
        return solve_graphs(
            labelled,
            local_solver,
            distributed_solver,
            schema,
            task_links,
            ["graph", "component"],
        )

    return solve_graphs(links, local_solver, solve_per_component, schema, task_links)


def _components_in_task(graphs: Adjacency) -> pd.DataFrame:
    return graphs.per_node(component=graphs.ids(graphs.roots()))


def select_leaders(links: DataFrame, seed: int) -> DataFrame:
    """Return (`graph`, `node`, `leader`), picking the lowest-hash id of each node and its neighbours."""
    candidates = links.select(
        *NODE_KEY, F.explode(F.array("node", "neighbour")).alias("option")
    )
    leader = F.min_by("option", F.xxhash64("option", F.lit(seed)))
    return candidates.groupBy(*NODE_KEY).agg(leader.alias("leader"))


def contract_graph(links: DataFrame, leaders: DataFrame) -> DataFrame:
    """Merge each node into its leader, dropping self-loops and duplicate links."""
    return (
        links.transform(lookup_join, leaders, NODE_KEY)
        .transform(
            lookup_join,
            leaders.toDF("graph", "neighbour", "other"),
            ["graph", "neighbour"],
        )
        .where(F.col("leader") != F.col("other"))
        .select(
            "graph", F.col("leader").alias("node"), F.col("other").alias("neighbour")
        )
        .distinct()
    )


def _components_by_contraction(
    links: DataFrame, task_links: int, seed: int
) -> DataFrame:
    """Merge each node into its lowest-hash leader, then recurse on the contracted graphs.

    Each contraction removes a constant fraction of the nodes in expectation, even on a long chain
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    # Force a sort-merge join: even a million leaders are so small in Parquet that Spark would broadcast them.
    leaders = materialize(select_leaders(links, seed)).hint("merge")
    contracted = contract_graph(links, leaders)
    leader_labels = connected_components(contracted, task_links, seed + 1).toDF(
        "graph", "leader", "label"
    )
    labelled = materialize(
        lookup_join(leaders, leader_labels, ["graph", "leader"], "left").select(
            *NODE_KEY, F.coalesce("label", "leader").alias("label")
        )
    )
    component_ids = labelled.groupBy("graph", "label").agg(
        F.min("node").alias("component")
    )
    return lookup_join(labelled, component_ids, ["graph", "label"]).select(
        *NODE_KEY, "component"
    )
