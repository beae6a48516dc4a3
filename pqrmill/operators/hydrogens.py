"""Rebuild missing hydrogen atoms on ligands.

Every backbone atom has tetrahedral geometry. Its existing bonds determine some vertices of the
tetrahedron, and the missing hydrogens are placed at the remaining ones.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pqrmill.functions.numbers import unique_value_or_null
from pqrmill.functions.vectors import AXES, Vector, has_finite_position
from pqrmill.operators.contacts import MAX_GRAFT_LENGTH
from pqrmill.operators.ligands import LIGAND_KEY
from pqrmill.particle import AMINE_SILICA, Particle
from pqrmill.scaling.copies import deduplicate_atoms
from pqrmill.scaling.groups import lookup_join
from pqrmill.scaling.spatial import POINT_KEY, close_pairs
from pqrmill.storage import materialize

# C-H and N-H bond lengths, in angstroms.
CH_BOND_LENGTH = 1.09
NH_BOND_LENGTH = 1.01


def _normalise(vectors: np.ndarray, fallback: np.ndarray) -> np.ndarray:
    with np.errstate(all="ignore"):
        norms = np.linalg.norm(vectors, axis=-1, keepdims=True)
        return np.where(np.isfinite(norms) & (norms > 1e-6), vectors / norms, fallback)


def _perpendicular(directions: np.ndarray) -> np.ndarray:
    """Return an arbitrary unit vector perpendicular to each input unit vector."""
    return _normalise(
        np.cross(directions, np.eye(3)[np.abs(directions).argmin(axis=1)]), directions
    )


def _dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left * right).sum(axis=1, keepdims=True)


def compute_free_directions(
    bonds: np.ndarray, n_bonds: np.ndarray, beyond: np.ndarray
) -> np.ndarray:
    """Return three unit vectors per atom with one to three `bonds`, unoccupied directions first.

    With only one bond, the torsion angle is undetermined. The first new bond then points away from
    `beyond`, the backbone atom two bonds away, giving a staggered conformation. For coincident or
    collinear atoms, the directions are arbitrary but deterministic.
    """
    first, second, third = _normalise(bonds, np.eye(3)).swapaxes(0, 1)
    bond_count = n_bonds[:, None]
    beyond = _normalise(beyond, first)
    anti = _normalise(_dot(beyond, first) * first - beyond, _perpendicular(first))
    second = np.where(bond_count > 1, second, (math.sqrt(8) * anti - first) / 3)

    normal = _normalise(np.cross(first, second), _perpendicular(first))
    bisector = _normalise(-first - second, np.cross(first, normal))
    above, below = (
        _normalise(bisector + sign * math.sqrt(2) * normal, normal) for sign in (1, -1)
    )

    fourth = _normalise(np.cross(second - first, third - first), bisector)
    fourth = np.where(_dot(fourth, first) > 0, -fourth, fourth)
    directions_by_bond_count = [
        [second, above, below],
        [above, below, below],
        [fourth, fourth, fourth],
    ]
    return np.array(directions_by_bond_count)[n_bonds - 1, :, np.arange(len(bonds))]


def _select_bond_direction(
    bonds: pa.Array, beyond: pa.Array, turn: pa.Array
) -> pa.Array:
    def to_matrix(points: pa.StructArray) -> np.ndarray:
        return np.column_stack(points.flatten())

    n_bonds = bonds.value_lengths().to_numpy()
    padded_bonds = np.zeros((len(bonds), 3, 3))
    padded_bonds[np.arange(3) < n_bonds[:, None]] = to_matrix(bonds.flatten())
    directions = compute_free_directions(padded_bonds, n_bonds, to_matrix(beyond))
    return pa.StructArray.from_arrays(
        directions[np.arange(len(bonds)), turn].T.copy(), AXES
    )


def _missing_hydrogens(
    atom_names: Column, parent_index: int, particle: Particle
) -> Column:
    """Return the names of the hydrogens missing from one backbone atom.

    The amine's proton counts as missing only if the amine has no hydrogens at all.
    """
    expected = list(particle.hydrogens[parent_index])
    missing = F.array_except(F.lit(expected), atom_names)
    if particle.proton not in expected:
        return missing
    return F.when(F.size(missing) == len(expected), missing).otherwise(
        F.array_remove(missing, particle.proton)
    )


def find_incomplete_ligands(
    atoms: DataFrame, particle: Particle = AMINE_SILICA
) -> DataFrame:
    """Return the deduplicated atoms of ligands that are missing hydrogens but are otherwise valid.

    A valid ligand has a complete backbone, no duplicate or unknown atom names, and finite
    coordinates for every atom.
    """
    known_names = [
        *particle.backbone,
        *(name for names in particle.hydrogens for name in names),
    ]
    name = F.when(F.col("atom_name").isin(known_names), F.col("atom_name"))
    names = F.col("names")
    ligand_atoms = atoms.filter(particle.is_ligand())
    is_valid = unique_value_or_null("atom_pos").isNotNull() & F.bool_and(
        has_finite_position().eqNullSafe(True)
    )
    missing = (
        _missing_hydrogens(names, index, particle)
        for index in range(len(particle.backbone))
    )
    incomplete_keys = (
        ligand_atoms.groupBy(*LIGAND_KEY, name.alias("name"))
        .agg(is_valid.alias("is_sound"))
        .groupBy(*LIGAND_KEY)
        .agg(
            F.bool_and(F.col("is_sound") & F.isnotnull("name")).alias("is_sound"),
            F.array(
                *(F.when(F.bool_or(F.col("name") == n), n) for n in known_names)
            ).alias("names"),
        )
        .filter("is_sound")
        .filter(F.size(F.array_except(F.lit(list(particle.backbone)), names)) == 0)
        .filter(F.size(F.concat(*missing)) > 0)
        .select(*LIGAND_KEY)
    )
    return deduplicate_atoms(
        lookup_join(ligand_atoms, materialize(incomplete_keys), LIGAND_KEY)
    )


def _find_anchor_atoms(
    ligand_atoms: DataFrame, atoms: DataFrame, particle: Particle
) -> DataFrame:
    """Return the coordinates of the core atom each grafted ligand is bonded to, as `anchor`."""
    roots = ligand_atoms.filter(F.col("atom_name") == particle.root_atom).select(
        *LIGAND_KEY, *AXES
    )
    core = atoms.filter(particle.is_core() & has_finite_position()).select(
        *POINT_KEY, *AXES
    )
    core = lookup_join(
        core, roots.select("structure_id").distinct(), ["structure_id"], "left_semi"
    )
    site_coords = F.struct(*Vector.named("site_").alias()).alias("place")
    nearest = F.min(F.struct("distance", "site_atom_pos", site_coords))["place"]
    return (
        close_pairs(roots, core, MAX_GRAFT_LENGTH)
        .groupBy(*LIGAND_KEY)
        .agg(nearest.alias("anchor"))
    )


def _local_geometry(parent_index: int, particle: Particle) -> Column:
    """Build a struct describing the local geometry of one backbone atom.

    Reads the map columns `places` (coordinates) and `positions` (`atom_pos`), keyed by atom name.
    """
    backbone = particle.backbone
    coords = F.col("places")
    adjacent = [
        name for index, name in enumerate(backbone) if abs(index - parent_index) == 1
    ]
    neighbours = [
        coords[name] for name in (*adjacent, *particle.hydrogens[parent_index])
    ]
    is_amine = backbone[parent_index] == particle.amine_atom
    return F.struct(
        F.col("positions")[backbone[parent_index]].alias("parent_pos"),
        coords[backbone[parent_index]].alias("parent"),
        F.array_compact(
            F.array(*neighbours, *([] if parent_index else ["anchor"]))
        ).alias("neighbours"),
        coords[
            backbone[parent_index - 2 if parent_index >= 2 else parent_index + 2]
        ].alias("beyond"),
        _missing_hydrogens(F.map_keys(coords), parent_index, particle).alias("lost"),
        F.lit(NH_BOND_LENGTH if is_amine else CH_BOND_LENGTH).alias("length"),
    )


def place_hydrogens(
    ligand_atoms: DataFrame, atoms: DataFrame, particle: Particle = AMINE_SILICA
) -> DataFrame:
    """Return one row per missing hydrogen with its `parent_pos` and computed coordinates.

    `ligand_atoms` is the output of `find_incomplete_ligands`. `atoms` supplies the core atoms,
    because the bond to the core occupies one tetrahedral vertex of a grafted ligand's root atom.
    """

    def collect_by_atom_name(value: Column | str) -> Column:
        return F.map_from_entries(F.collect_list(F.struct("atom_name", value)))

    def offset_from_parent(point: Column) -> Column:
        return F.struct(
            *((point[axis] - F.col("parent")[axis]).alias(axis) for axis in AXES)
        )

    direction_udf = F.arrow_udf(
        _select_bond_direction, ", ".join(f"{axis} double" for axis in AXES)
    )
    direction = direction_udf(
        F.transform("neighbours", offset_from_parent),
        offset_from_parent(F.col("beyond")),
        "turn",
    )
    geometries = (
        _local_geometry(index, particle) for index in range(len(particle.backbone))
    )
    coords = (
        F.col("parent")[axis] + F.col("length") * F.col("direction")[axis]
        for axis in AXES
    )
    return (
        ligand_atoms.groupBy(*LIGAND_KEY)
        .agg(
            collect_by_atom_name(F.struct(*AXES)).alias("places"),
            collect_by_atom_name("atom_pos").alias("positions"),
        )
        .join(_find_anchor_atoms(ligand_atoms, atoms, particle), LIGAND_KEY, "left")
        .select(*LIGAND_KEY, F.inline(F.array(*geometries)))
        .select("*", F.posexplode("lost").alias("turn", "atom_name"))
        .withColumn("direction", direction)
        .select(*LIGAND_KEY, "atom_name", "parent_pos", *Vector(*coords).alias())
    )


def flag_kept_hydrogens(
    hydrogens: DataFrame, predictions: DataFrame, particle: Particle = AMINE_SILICA
) -> DataFrame:
    """Add a `kept` flag, false only for protons whose predicted `probability` is below 0.5."""
    is_unlikely_proton = (F.col("atom_name") == particle.proton) & (
        F.col("probability") < 0.5
    )
    scored = hydrogens.join(
        predictions.select(*LIGAND_KEY, "probability"), LIGAND_KEY, "left"
    )
    return scored.select(
        *hydrogens.columns, (~is_unlikely_proton.eqNullSafe(True)).alias("kept")
    )


def completed_ligands(
    ligand_atoms: DataFrame, hydrogens: DataFrame, particle: Particle = AMINE_SILICA
) -> DataFrame:
    """Union the existing atoms with the kept hydrogens.

    The new hydrogens are flagged as `added` and have no position in a source file.
    """
    constants = {"residue_name": particle.ligand, "atom_symbol": "H", "added": True}
    added = hydrogens.filter("kept").drop("kept")
    added = added.withColumns({name: F.lit(value) for name, value in constants.items()})
    existing = ligand_atoms.withColumn("added", F.lit(False))
    return existing.unionByName(added, allowMissingColumns=True)
