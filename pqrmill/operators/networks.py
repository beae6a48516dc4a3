"""Analyse each topology's bond graph, whose nodes are the topology's distinct atom numbers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pqrmill.functions.numbers import finite_or_null
from pqrmill.graph.components import connected_components
from pqrmill.graph.paths import find_nearest_sources
from pqrmill.graph.refinement import refine_colours
from pqrmill.graph.rings import compute_ring_sizes
from pqrmill.particle import AMINE_SILICA, Particle
from pqrmill.scaling.groups import lookup_join, union_all
from pqrmill.storage import materialize

NODE_KEY = ["topology_id", "atomnr"]


def _to_bidirectional_edges(bonds: DataFrame) -> DataFrame:
    directions = (
        F.struct(F.col(src).alias("node"), F.col(dst).alias("neighbour"))
        for src, dst in (("ai", "aj"), ("aj", "ai"))
    )
    graph_id = F.col("topology_id").alias("graph")
    return bonds.select(graph_id, F.inline(F.array(*directions))).distinct()


def _filter_bonds(terms: DataFrame) -> DataFrame:
    return terms.filter((F.col("kind") == "bond") & (F.col("ai") != F.col("aj")))


def _prevent_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that a table with one row per atom is not broadcast.

    Atom numbers compress very well in Parquet, so Spark underestimates the size of tables with
    millions of rows.
    """
    return df.hint("merge")


def bond_links(topology_atoms: DataFrame, terms: DataFrame) -> DataFrame:
    """Return bonds between existing atoms as bidirectional edges (`graph`, `node`, `neighbour`)."""
    bonds = _filter_bonds(terms)
    nodes = topology_atoms.select(*NODE_KEY).distinct()
    for endpoint in ("ai", "aj"):
        join_key = ["topology_id", endpoint]
        bonds = lookup_join(
            bonds, _prevent_broadcast(nodes.toDF(*join_key)), join_key, "left_semi"
        )
    return _to_bidirectional_edges(bonds)


def bond_fragments(topology_atoms: DataFrame, terms: DataFrame) -> DataFrame:
    """Label each node with its covalent fragment (connected component) and the fragment's size.

    `is_main` marks the largest fragment of each topology.
    """
    components = connected_components(bond_links(topology_atoms, terms)).toDF(
        *NODE_KEY, "fragment"
    )
    nodes = materialize(
        topology_atoms.select(*NODE_KEY)
        .distinct()
        .join(components, NODE_KEY, "left")
        .withColumn("fragment", F.coalesce("fragment", "atomnr"))
    )
    sizes = nodes.groupBy("topology_id", "fragment").agg(
        F.count("*").alias("fragment_size")
    )
    largest = sizes.groupBy("topology_id").agg(
        F.min_by("fragment", F.struct(-F.col("fragment_size"), "fragment")).alias(
            "main"
        )
    )
    fragments = lookup_join(sizes, largest, ["topology_id"])
    is_main = (F.col("fragment") == F.col("main")).alias("is_main")
    return lookup_join(nodes, fragments, ["topology_id", "fragment"]).select(
        *NODE_KEY, "fragment", "fragment_size", is_main
    )


def core_shell_depth(
    topology_atoms: DataFrame, terms: DataFrame, particle: Particle = AMINE_SILICA
) -> DataFrame:
    """Return the nearest ligand node for each core node, and the distance to it in bonds."""
    nodes = topology_atoms.groupBy(*NODE_KEY).agg(
        F.bool_or(particle.is_core("resname")).alias("in_core"),
        F.bool_or(particle.is_ligand("resname")).alias("in_ligand"),
    )
    sources = nodes.filter("in_ligand").select(*NODE_KEY).toDF("graph", "node")
    nearest_sources = find_nearest_sources(
        bond_links(topology_atoms, terms), _prevent_broadcast(sources)
    )
    in_ligand = F.col("in_ligand")
    return (
        nodes.filter("in_core")
        .join(nearest_sources.toDF(*NODE_KEY, "depth", "source"), NODE_KEY, "left")
        .select(
            *NODE_KEY,
            F.when(in_ligand, 0).otherwise(F.col("depth")).alias("depth"),
            F.when(in_ligand, F.col("atomnr"))
            .otherwise(F.col("source"))
            .alias("nearest_atomnr"),
        )
    )


def exclusion_pairs(
    topology_atoms: DataFrame, terms: DataFrame, max_bonds: int = 3
) -> DataFrame:
    """Return the node pairs at most `max_bonds` bonds apart, with their shortest path length."""
    edges = materialize(bond_links(topology_atoms, terms))
    start_node = F.col("node").alias("start")
    previous_node = F.col("node").alias("behind")
    next_node = F.col("neighbour").alias("node")
    walks = [
        edges.select(
            "graph", start_node, previous_node, next_node, F.lit(1).alias("n_bonds")
        )
    ]
    for n_bonds in range(2, max_bonds + 1):
        extended_walks = lookup_join(walks[-1], edges, ["graph", "node"])
        extended_walks = extended_walks.filter(F.col("neighbour") != F.col("behind"))
        length = F.lit(n_bonds).alias("n_bonds")
        walks.append(
            extended_walks.select("graph", "start", previous_node, next_node, length)
        )
    return (
        union_all(walks)
        .filter(F.col("start") < F.col("node"))
        .groupBy("graph", "start", "node")
        .agg(F.min("n_bonds").cast("long"))
        .toDF("topology_id", "ai", "aj", "n_bonds")
    )


def find_smallest_rings(topology_atoms: DataFrame, terms: DataFrame) -> DataFrame:
    """Return each bond with the number of atoms in the smallest ring that contains it."""
    rings = compute_ring_sizes(bond_links(topology_atoms, terms))
    return rings.toDF("topology_id", "ai", "aj", "ring_size")


def find_equivalent_atoms(topology_atoms: DataFrame, terms: DataFrame) -> DataFrame:
    """Group nodes into equivalence classes by atom type and connectivity.

    Returns each node with the id, size and charge spread of its class.
    """
    first_row = F.min_by(F.struct("atomtype", "charge"), "atom_pos").alias("first")
    nodes = (
        topology_atoms.groupBy(*NODE_KEY).agg(first_row).select(*NODE_KEY, "first.*")
    )
    initial_colours = nodes.select(*NODE_KEY, F.xxhash64("atomtype")).toDF(
        "graph", "node", "colour"
    )
    edges = bond_links(topology_atoms, terms)
    colours = refine_colours(edges, _prevent_broadcast(initial_colours)).toDF(
        *NODE_KEY, "colour"
    )
    # Colour refinement omits isolated nodes, so they are classified by atom type alone.
    coloured_nodes = materialize(
        nodes.join(colours, NODE_KEY, "left")
        .withColumn("loose", F.isnull("colour"))
        .fillna({"colour": 0})
    )
    class_key = ["topology_id", "atomtype", "loose", "colour"]
    classes = coloured_nodes.groupBy(*class_key).agg(
        F.min("atomnr").alias("class_id"),
        F.count("*").alias("class_size"),
        F.round(
            F.max(finite_or_null("charge")) - F.min(finite_or_null("charge")), 6
        ).alias("charge_spread"),
    )
    return lookup_join(coloured_nodes, classes, class_key).select(
        *NODE_KEY, "class_id", "class_size", "charge_spread"
    )


def angle_coverage(terms: DataFrame) -> DataFrame:
    """Return the angles implied by the bonds but not listed in the topology, and vice versa."""
    edges = _to_bidirectional_edges(_filter_bonds(terms))
    implied = lookup_join(
        edges.toDF("topology_id", "aj", "ai"),
        edges.toDF("topology_id", "aj", "ak"),
        ["topology_id", "aj"],
    ).filter(F.col("ai") < F.col("ak"))
    listed = terms.filter((F.col("kind") == "angle") & F.isnotnull("ak")).select(
        "topology_id",
        F.least("ai", "ak").alias("ai"),
        "aj",
        F.greatest("ai", "ak").alias("ak"),
    )
    return (
        implied.withColumn("listed", F.lit(False))
        .unionByName(listed.withColumn("listed", F.lit(True)))
        .groupBy("topology_id", "ai", "aj", "ak")
        .agg(
            F.when(F.bool_and("listed"), "unbonded")
            .when(~F.bool_or("listed"), "unlisted")
            .alias("problem")
        )
        .filter(F.isnotnull("problem"))
    )
