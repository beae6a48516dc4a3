"""Classify ligands by protonation state and select the topology residues used as templates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pqrmill.functions.numbers import unique_value_or_null, finite_or_null
from pqrmill.functions.vectors import AXES, has_finite_position
from pqrmill.particle import AMINE_SILICA, DROPPED, PROTONATED, UNPROTONATED, Particle
from pqrmill.scaling.copies import (
    count_atoms,
    deduplicate_atoms,
    deduplicate_topology_atoms,
)
from pqrmill.scaling.groups import lookup_join

LIGAND_KEY = ["structure_id", "residue_number"]


def state_counts(*states: str) -> list[Column]:
    """Return an `n_<state>` count aggregate per state, by default protonated and unprotonated."""
    return [
        F.count_if(F.col("state") == state).alias(f"n_{state}")
        for state in states or (PROTONATED, UNPROTONATED)
    ]


def ligand_states(atoms: DataFrame, particle: Particle = AMINE_SILICA) -> DataFrame:
    """Return one row per ligand with its atom count, first atom position and state."""
    ligands = count_atoms(atoms.filter(particle.is_ligand()), LIGAND_KEY)
    return ligands.withColumn("state", particle.state(F.col("n_atoms")))


def intact_ligands(atoms: DataFrame, particle: Particle = AMINE_SILICA) -> DataFrame:
    """Return the protonated and unprotonated ligands with their `state`."""
    ligands = ligand_states(atoms, particle)
    return ligands.filter(F.col("state") != DROPPED).select(*LIGAND_KEY, "state")


def amine_groups(atoms: DataFrame, particle: Particle = AMINE_SILICA) -> DataFrame:
    """Return intact ligands' amine nitrogens with finite coordinates, and the ligand's `state`."""
    is_amine = particle.is_ligand() & (F.col("atom_name") == particle.amine_atom)
    amines = deduplicate_atoms(
        atoms.filter(is_amine & has_finite_position()), "residue_number", *AXES
    )
    return lookup_join(amines, intact_ligands(atoms, particle), LIGAND_KEY)


def pivot_ligand_coordinates(
    atoms: DataFrame, atom_names: Sequence[str], particle: Particle = AMINE_SILICA
) -> DataFrame:
    """Pivot the coordinates of the named atoms into one row per ligand.

    Only ligands that have each named atom exactly once, with finite coordinates, are returned.
    The coordinates of the i-th name are in the columns `p<i>_x`, `p<i>_y` and `p<i>_z`.
    """
    coordinates = []
    is_valid = F.bool_and(has_finite_position())
    for index, name in enumerate(atom_names):
        matches_name = F.col("atom_name") == name
        is_valid &= unique_value_or_null(
            F.when(matches_name, F.col("atom_pos"))
        ).isNotNull()
        coordinates += [
            F.max(F.when(matches_name, F.col(a))).alias(f"p{index}_{a}") for a in AXES
        ]
    return (
        atoms.filter(particle.is_ligand() & F.col("atom_name").isin(*atom_names))
        .groupBy(*LIGAND_KEY)
        .agg(is_valid.alias("usable"), *coordinates)
        .filter("usable")
        .drop("usable")
    )


def topology_ligands(
    topology_atoms: DataFrame, particle: Particle = AMINE_SILICA
) -> DataFrame:
    """Return the protonated and unprotonated ligand residues of each topology."""
    ligand_atoms = topology_atoms.filter(particle.is_ligand("resname"))
    return (
        count_atoms(ligand_atoms, ["topology_id", "resnr"])
        .select("topology_id", "resnr", particle.state(F.col("n_atoms")).alias("state"))
        .filter(F.col("state") != DROPPED)
    )


def template_residues(
    topology_atoms: DataFrame, particle: Particle = AMINE_SILICA
) -> DataFrame:
    """Select the residue with the smallest `resnr` per topology and state.

    Residue numbers are compared lexicographically, so '10' sorts before '9'.
    """
    ligands = topology_ligands(topology_atoms, particle)
    return ligands.groupBy("topology_id", "state").agg(F.min("resnr").alias("resnr"))


def _get_residue_atoms(
    topology_atoms: DataFrame, residues: DataFrame, particle: Particle
) -> DataFrame:
    ligand_atoms = topology_atoms.filter(particle.is_ligand("resname"))
    residue_atoms = lookup_join(ligand_atoms, residues, ["topology_id", "resnr"])
    return deduplicate_topology_atoms(
        residue_atoms, "state", "resnr", "atomname", "charge"
    )


def charge_templates(
    topology_atoms: DataFrame, particle: Particle = AMINE_SILICA
) -> DataFrame:
    """Return the atoms of every template residue with their charges."""
    return _get_residue_atoms(
        topology_atoms, template_residues(topology_atoms, particle), particle
    )


def template_deviation(
    topology_atoms: DataFrame, particle: Particle = AMINE_SILICA
) -> DataFrame:
    """Compute how much the charges of each intact topology residue deviate from its template."""
    join_key = ["topology_id", "state", "atomname"]
    expected_charges = (
        charge_templates(topology_atoms, particle)
        .groupBy(*join_key)
        .agg(unique_value_or_null(finite_or_null("charge")).alias("expected"))
    )
    residue_atoms = _get_residue_atoms(
        topology_atoms, topology_ligands(topology_atoms, particle), particle
    )
    difference = finite_or_null("charge") - F.col("expected")
    metrics = {
        "n_compared": F.count(difference),
        "max_difference": F.round(F.max(F.abs(difference)), 6),
        "net_difference": F.round(F.sum(difference), 6),
    }
    deviations = (
        lookup_join(residue_atoms, expected_charges, join_key, "left")
        .groupBy("topology_id", "resnr", "state")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )
    templates = template_residues(topology_atoms, particle)
    return lookup_join(
        deviations,
        templates.withColumnRenamed("resnr", "template_resnr"),
        ["topology_id", "state"],
    ).select("topology_id", "resnr", "state", "template_resnr", *metrics)


def ligand_completeness(
    atoms: DataFrame,
    manifest: DataFrame,
    topology_atoms: DataFrame,
    particle: Particle = AMINE_SILICA,
) -> DataFrame:
    """Return the atom names whose count in an intact ligand differs from that in its template."""
    # Only intact ligands and templates are collected, so array sizes are bounded by the atom count
    # of a protonated ligand.
    ligand_atoms = lookup_join(
        atoms.filter(particle.is_ligand()), intact_ligands(atoms, particle), LIGAND_KEY
    )
    found = ligand_atoms.groupBy(*LIGAND_KEY, "state").agg(
        F.sort_array(
            F.collect_set(F.struct("atom_pos", "atom_name"))["atom_name"]
        ).alias("found")
    )
    expected = (
        charge_templates(topology_atoms, particle)
        .groupBy("topology_id", "state")
        .agg(F.sort_array(F.collect_list("atomname")).alias("expected"))
    )
    found = lookup_join(
        found, manifest.select("structure_id", "topology_id"), ["structure_id"]
    )

    def count_occurrences(array_col: str) -> Column:
        return F.size(
            F.filter(array_col, lambda name: name == F.col("atom_name"))
        ).cast("long")

    return (
        lookup_join(found, expected, ["topology_id", "state"])
        .filter(F.col("found") != F.col("expected"))
        .withColumn("atom_name", F.explode(F.array_union("found", "expected")))
        .withColumns(
            {
                "n_found": count_occurrences("found"),
                "n_expected": count_occurrences("expected"),
            }
        )
        .filter(F.col("n_found") != F.col("n_expected"))
        .select(*LIGAND_KEY, "atom_name", "state", "n_found", "n_expected")
    )
