"""Match the atoms of a misordered core to their topology atoms.

Initial candidates are matched by name and validated against elements and bond lengths. The
confirmed matches are then extended iteratively: each unmatched topology atom is paired with the
unmatched atom that best fits its matched neighbours. Ties are left unmatched.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pqrmill.functions.numbers import unique_value_or_null
from pqrmill.functions.vectors import AXES, has_finite_position
from pqrmill.operators.bond_geometry import (
    MAX_BOND_LENGTH,
    MIN_BOND_LENGTH,
    periodic_boxes,
)
from pqrmill.operators.networks import bond_links
from pqrmill.particle import AMINE_SILICA, Particle
from pqrmill.scaling.copies import deduplicate_atoms, deduplicate_topology_atoms
from pqrmill.scaling.groups import fan_out_join, lookup_join
from pqrmill.scaling.spatial import close_pairs, with_periodic_images
from pqrmill.storage import IterationCheckpointer, materialize, materialize_all

ATOM = ["structure_id", "atom_pos"]
SLOT_KEY = ["structure_id", "topology_pos"]
MATCH_KEY = [*ATOM, "topology_pos"]
RELIABLE_EVIDENCE = ("name", "geometry", "elimination")
DOUBTFUL = "doubtful"


def _element(symbol_col: str) -> Column:
    return F.nullif(F.upper(symbol_col), F.lit(""))


def _exclude_matched(pairs: DataFrame, matched: DataFrame) -> DataFrame:
    return pairs.join(matched, ATOM, "left_anti").join(matched, SLOT_KEY, "left_anti")


def _elements_compatible() -> Column:
    """Return a condition that is false only if both elements are known and differ."""
    return F.coalesce(F.col("element") == F.col("topology_element"), F.lit(True))


def _unique_pairs(
    core_atoms: DataFrame, slots: DataFrame, atom_col: str, slot_col: str
) -> DataFrame:
    """Pair atoms with topology slots on values that are unique on both sides within a structure."""
    atoms_by_value = core_atoms.groupBy(
        "structure_id", F.col(atom_col).alias("value")
    ).agg(
        unique_value_or_null("atom_pos").alias("atom_pos"),
        F.min("element").alias("element"),
    )
    slots_by_value = slots.groupBy("structure_id", F.col(slot_col).alias("value")).agg(
        unique_value_or_null("topology_pos").alias("topology_pos"),
        F.min("topology_element").alias("topology_element"),
    )
    pairs = atoms_by_value.join(slots_by_value, ["structure_id", "value"]).filter(
        _elements_compatible()
    )
    return pairs.select(*MATCH_KEY).dropna()


def _get_matched_neighbours(matches: DataFrame, bonds: DataFrame) -> DataFrame:
    """Return one row per topology atom and matched neighbour; `anchor` is the neighbour's atom."""
    return lookup_join(matches, bonds, SLOT_KEY).select(
        "structure_id",
        F.col("other_pos").alias("topology_pos"),
        F.col("atom_pos").alias("anchor"),
    )


def _find_contacts(core_atoms: DataFrame) -> DataFrame:
    """Pair each atom with every `anchor` atom at bonding distance, including periodic images."""
    valid_atoms = core_atoms.filter(has_finite_position())
    wrapped, images = (
        with_periodic_images(valid_atoms, margin) for margin in (0, MAX_BOND_LENGTH)
    )
    pairs = close_pairs(wrapped, images, MAX_BOND_LENGTH).filter(
        F.col("distance") >= MIN_BOND_LENGTH
    )
    anchor = F.col("site_atom_pos").alias("anchor")
    return pairs.select(*ATOM, "atom_name", "element", anchor, "distance")


def _check_bonds(
    matches: DataFrame, bonds: DataFrame, contacts: DataFrame
) -> DataFrame:
    """Count each match's valid (`n_sound`) and invalid (`n_broken`) bonds to other matches."""
    return (
        matches.join(_get_matched_neighbours(matches, bonds), SLOT_KEY, "left")
        .join(contacts, [*ATOM, "anchor"], "left")
        .groupBy(*matches.columns)
        .agg(
            F.count("distance").alias("n_sound"),
            (F.count("anchor") - F.count("distance")).alias("n_broken"),
        )
    )


def _select_unique_best(
    candidates: DataFrame, group_col: str, candidate_col: str
) -> DataFrame:
    """Return the `candidate_col` value with the best `fit` per `group_col`, or null on a tie."""
    highest, lowest = (
        F.max_by(candidate_col, F.struct("fit", sign * F.col(candidate_col)))
        for sign in (1, -1)
    )
    unique_best = F.when(highest == lowest, highest).alias(candidate_col)
    return candidates.groupBy("structure_id", group_col).agg(unique_best)


def _extend_matches(
    matched: DataFrame, slots: DataFrame, bonds: DataFrame, contacts: DataFrame
) -> DataFrame:
    """Pair unmatched topology atoms and unmatched atoms that are each other's unique best fit.

    An atom is a candidate only if it is at bonding distance from more than half of the topology
    atom's matched neighbours.
    """
    frontier = _get_matched_neighbours(matched, bonds).join(
        matched, SLOT_KEY, "left_anti"
    )
    unmatched_slots = (
        frontier.groupBy(*SLOT_KEY)
        .agg(F.count("*").alias("n_anchors"))
        .join(slots, SLOT_KEY)
    )
    fit = F.struct(
        _elements_compatible(), "count", F.col("atom_name") == F.col("topology_name")
    )
    candidates = (
        frontier.join(
            contacts.join(matched, ATOM, "left_anti"), ["structure_id", "anchor"]
        )
        .groupBy(*MATCH_KEY, "element", "atom_name")
        .count()
        .join(unmatched_slots, SLOT_KEY)
        .filter(2 * F.col("count") > F.col("n_anchors"))
        .withColumn("fit", fit)
    )
    return (
        _select_unique_best(candidates, "topology_pos", "atom_pos")
        .join(_select_unique_best(candidates, "atom_pos", "topology_pos"), MATCH_KEY)
        .select(*MATCH_KEY, F.lit("geometry").alias("evidence"))
    )


def _match_core_atoms(
    core_atoms: DataFrame, slots: DataFrame, bonds: DataFrame
) -> DataFrame:
    name_matches, contacts = materialize_all(
        _unique_pairs(core_atoms, slots, "atom_name", "topology_name"),
        _find_contacts(core_atoms),
    )
    confirmed = _check_bonds(name_matches, bonds, contacts).filter("n_sound > n_broken")
    matched = materialize(confirmed.select(*MATCH_KEY, F.lit("name").alias("evidence")))
    checkpoint_new = IterationCheckpointer()
    checkpoint_matched = IterationCheckpointer()
    while not (
        new_matches := checkpoint_new(_extend_matches(matched, slots, bonds, contacts))
    ).isEmpty():
        matched = checkpoint_matched(matched.unionByName(new_matches))
    unmatched = core_atoms.join(matched, ATOM, "left_anti"), slots.join(
        matched, SLOT_KEY, "left_anti"
    )
    element_matches = _unique_pairs(*unmatched, "element", "topology_element")
    matched = materialize(
        matched.unionByName(
            element_matches.withColumn("evidence", F.lit("elimination"))
        )
    )
    is_doubtful = (F.col("evidence") != "name") & (F.col("n_broken") > 0)
    evidence = (
        F.when(is_doubtful, DOUBTFUL).otherwise(F.col("evidence")).alias("evidence")
    )
    checked = _check_bonds(matched, bonds, contacts).select(*MATCH_KEY, evidence)
    unconfirmed = _exclude_matched(name_matches, matched).withColumn(
        "evidence", F.lit(DOUBTFUL)
    )
    return materialize(checked.unionByName(unconfirmed))


def _core_slots(topology_cores: DataFrame) -> DataFrame:
    slots = deduplicate_topology_atoms(
        topology_cores,
        "atomnr",
        F.col("atomname").alias("topology_name"),
        _element("element").alias("topology_element"),
    )
    return slots.withColumnRenamed("atom_pos", "topology_pos")


def _core_bonds(topology_cores: DataFrame, terms: DataFrame) -> DataFrame:
    """Return the bonds within each core as pairs of atom positions, in both directions."""
    positions = (
        topology_cores.groupBy("topology_id", "atomnr")
        .agg(unique_value_or_null("atom_pos"))
        .dropna()
    )
    edges = bond_links(topology_cores, terms)
    for endpoint_col, position_col in (
        ("node", "topology_pos"),
        ("neighbour", "other_pos"),
    ):
        edges = lookup_join(
            edges,
            positions.toDF("graph", endpoint_col, position_col),
            ["graph", endpoint_col],
        )
    return edges.select(
        F.col("graph").alias("topology_id"), "topology_pos", "other_pos"
    )


def repair_cores(
    atoms: DataFrame,
    misaligned: DataFrame,
    manifest: DataFrame,
    topology_atoms: DataFrame,
    terms: DataFrame,
    particle: Particle = AMINE_SILICA,
) -> DataFrame:
    """Match the core atoms of the `misaligned` structures to their topology atoms.

    A pair's `evidence` is `name` (same name, mostly valid bonds), `geometry` (matched through its
    neighbours) or `elimination` (the only unmatched atom of its element). A structure is `rescued`
    if it has only such pairs and no row that is `doubtful` (not confirmed by its bonds), `extra`
    (an unmatched atom) or `missing` (an unmatched topology atom).
    """
    with_boxes = misaligned.join(periodic_boxes(manifest), "structure_id", "left")
    misaligned_atoms = lookup_join(
        atoms.filter(particle.is_core()), with_boxes, ["structure_id"]
    )
    element = _element("atom_symbol").alias("element")
    topology_cores = topology_atoms.filter(particle.is_core("resname"))
    core_atoms, slots, bonds = materialize_all(
        deduplicate_atoms(misaligned_atoms, "atom_name", element, "box_edge", *AXES),
        fan_out_join(misaligned, _core_slots(topology_cores), "topology_id"),
        fan_out_join(misaligned, _core_bonds(topology_cores, terms), "topology_id"),
    )
    matched = _match_core_atoms(core_atoms, slots, bonds)
    paired = matched.join(core_atoms, ATOM).join(slots, SLOT_KEY)
    extra = core_atoms.join(matched, ATOM, "left_anti").withColumn(
        "evidence", F.lit("extra")
    )
    missing = slots.join(matched, SLOT_KEY, "left_anti").withColumn(
        "evidence", F.lit("missing")
    )
    pairs = materialize(
        paired.unionByName(extra, allowMissingColumns=True)
        .unionByName(missing, allowMissingColumns=True)
        .select(
            *ATOM, "atom_name", "topology_pos", "atomnr", "topology_name", "evidence"
        )
    )
    is_repaired = F.bool_and(F.col("evidence").isin(*RELIABLE_EVIDENCE)).alias(
        "rescued"
    )
    return lookup_join(
        pairs, pairs.groupBy("structure_id").agg(is_repaired), ["structure_id"]
    )


def reorder_atoms(atoms: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return the atoms of the `rescued` structures, reordered for conversion.

    Core atoms take the position, number and name of their matched topology atoms. All other atoms
    follow the core in their original order.
    """
    repaired_pairs = pairs.filter("rescued")
    core_ends = repaired_pairs.groupBy("structure_id").agg(
        F.max("topology_pos").alias("core_end")
    )
    structure_atoms = deduplicate_atoms(lookup_join(atoms, core_ends, ["structure_id"]))
    starts = structure_atoms.groupBy("structure_id").agg(
        F.min("atom_pos").alias("start")
    )
    pos_after_core = F.col("core_end") + 1 + (F.col("atom_pos") - F.col("start"))
    repaired_columns = {
        "atom_pos": F.coalesce("topology_pos", pos_after_core),
        "atom_id": F.coalesce("atomnr", "atom_id"),
        "atom_name": F.coalesce("topology_name", "atom_name"),
    }
    return (
        lookup_join(structure_atoms, starts, ["structure_id"])
        .join(repaired_pairs.drop("atom_name"), ATOM, "left")
        .withColumns(repaired_columns)
        .select(*atoms.columns)
    )
