"""Colour refinement (1-dimensional Weisfeiler-Leman): group nodes with equivalent neighbourhoods."""

import functools
import itertools

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pqrmill.graph import NODE_KEY, MAX_LINKS_PER_TASK
from pqrmill.graph.adjacency import Adjacency, solve_graphs
from pqrmill.graph.paths import find_nearest_sources_by_blocks
from pqrmill.scaling.groups import lookup_join
from pqrmill.storage import IterationCheckpointer, materialize

PASSES_PER_DISTANCE_SPLIT = 4


def refine_colours(
    links: DataFrame, colours: DataFrame, task_links: int = MAX_LINKS_PER_TASK
) -> DataFrame:
    """Split colour classes until all nodes in a class have the same multiset of neighbour colours.

    `colours` and the result are (`graph`, `node`, `colour`) with integer colours. Each output class
    is labelled by its smallest node id. Neighbourhoods are compared by hash sums, 128 bits in total.
    """
    coloured = lookup_join(links, colours, NODE_KEY)
    schema = "graph bigint, node bigint, colour bigint"
    distributed_solver = functools.partial(_refine_by_joins, task_links=task_links)
    return solve_graphs(
        coloured, _refine_in_task, distributed_solver, schema, task_links
    )


def _first_alike(*features: np.ndarray) -> np.ndarray:
    """Return, for each index, the smallest index with identical values in all features."""
    order = np.lexsort(features)
    differs = np.any([np.diff(feature[order]) != 0 for feature in features], axis=0)
    is_class_start = np.append(True, differs)
    first_index = np.empty_like(order)
    first_index[order] = order[is_class_start][np.cumsum(is_class_start) - 1]
    return first_index


def _hash_colours(colours: np.ndarray) -> np.ndarray:
    return pd.util.hash_array((2 * colours[:, None] + [1, 2]).ravel()).reshape(-1, 2)


def _refine_in_task(graphs: Adjacency) -> pd.DataFrame:
    """Refine colours locally, revisiting only the neighbours of nodes that just changed colour.

    When a class splits, its inactive nodes keep the colour. If there are none, its largest
    subclass does.
    """
    first_index = _first_alike(
        graphs.nodes.graph.to_numpy(), graphs.nodes.colour.to_numpy()
    )
    initial_classes, colour = np.unique(first_index, return_inverse=True)
    class_sizes = np.bincount(colour, minlength=len(colour))
    n_colours = len(initial_classes)
    neighbour_hashes = np.add.reduceat(
        _hash_colours(colour)[graphs.target], graphs.start
    )
    active = np.arange(len(colour))
    while len(active):
        first_match = _first_alike(colour[active], *neighbour_hashes[active].T)
        representatives, subclass, counts = np.unique(
            first_match, return_inverse=True, return_counts=True
        )
        old_colour = colour[active[representatives]]
        np.subtract.at(class_sizes, old_colour, counts)
        size_order = np.lexsort((-counts, old_colour))
        is_largest = np.empty(len(old_colour), bool)
        is_largest[size_order] = np.diff(old_colour[size_order], prepend=-1) != 0
        is_recoloured = ~is_largest | (class_sizes[old_colour] > 0)
        new_colour = np.where(
            is_recoloured, n_colours + np.cumsum(is_recoloured) - 1, old_colour
        )
        class_sizes[new_colour], n_colours = counts, n_colours + is_recoloured.sum()
        colour[active] = new_colour[subclass]
        changed = np.flatnonzero(is_recoloured[subclass])
        hash_deltas = (_hash_colours(new_colour) - _hash_colours(old_colour))[
            subclass[changed]
        ]
        affected = graphs.target[graphs.leaving(active[changed])]
        np.add.at(
            neighbour_hashes,
            affected,
            hash_deltas.repeat(graphs.degree[active[changed]], axis=0),
        )
        active = np.unique(affected)
    return graphs.per_node(colour=graphs.ids(_first_alike(colour)))


def _split_classes(
    links: DataFrame, colours: DataFrame, checkpoint: IterationCheckpointer
) -> DataFrame:
    """Run one refinement iteration. `broke_away` flags nodes outside their class's largest subclass."""
    hash_sums = (
        F.sum(F.xxhash64("colour", F.lit(salt)).cast("decimal(20, 0)"))
        for salt in (1, 2)
    )
    neighbour_colours = colours.withColumnRenamed("node", "neighbour")
    nodes = checkpoint(
        lookup_join(links, neighbour_colours, ["graph", "neighbour"])
        .groupBy(*NODE_KEY)
        .agg(F.struct(*hash_sums).alias("surroundings"))
        .join(colours, NODE_KEY)
    )
    signature = ["graph", "colour", "surroundings"]
    subclasses = nodes.groupBy(*signature).agg(
        F.min("node").alias("refined"), F.count("*").alias("n")
    )
    largest = F.max(F.struct("n", "refined"))["refined"].alias("largest")
    subclasses = lookup_join(
        subclasses,
        subclasses.groupBy("graph", "colour").agg(largest),
        ["graph", "colour"],
    )
    is_split = (F.col("refined") != F.col("largest")).alias("broke_away")
    refined = lookup_join(nodes, subclasses, signature)
    return checkpoint(
        refined.select(*NODE_KEY, F.col("refined").alias("colour"), is_split)
    )


def _refine_by_joins(coloured: DataFrame, task_links: int) -> DataFrame:
    """Refine colours with iterative joins, excluding converged graphs from later iterations.

    On its own, a split propagates along a chain by only one link per iteration. Equivalent nodes are
    equidistant from any union of classes, so the distance to the latest splits is periodically added
    to the colour, which propagates them across the whole graph at once.
    """
    links = coloured.select(*NODE_KEY, "neighbour")
    colours = coloured.select(*NODE_KEY, "colour").distinct()
    converged = colours.limit(0)
    checkpoint = IterationCheckpointer()
    checkpoint_converged = IterationCheckpointer()
    for iteration in itertools.count(1):
        colours = _split_classes(links, colours, checkpoint)
        split_nodes = colours.where("broke_away")
        active_graphs = split_nodes.select("graph").distinct()
        newly_converged = lookup_join(
            colours, active_graphs, ["graph"], "left_anti"
        ).drop("broke_away")
        if not newly_converged.isEmpty():
            converged = checkpoint_converged(converged.unionByName(newly_converged))
            if split_nodes.isEmpty():
                return converged
            links = materialize(
                lookup_join(links, active_graphs, ["graph"], "left_semi")
            )
        if iteration % PASSES_PER_DISTANCE_SPLIT == 0:
            depths = find_nearest_sources_by_blocks(links, split_nodes, task_links)
            colours = colours.join(depths, NODE_KEY, "left").withColumn(
                "colour", F.struct("colour", F.coalesce("depth", F.lit(-1)))
            )
        colours = colours.select(*NODE_KEY, "colour")
