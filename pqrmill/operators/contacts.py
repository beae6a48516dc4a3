"""Distance-based contact analysis of the atoms within a structure."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pqrmill.functions.vectors import AXES, has_finite_position
from pqrmill.graph.components import connected_components
from pqrmill.operators.ligands import amine_groups
from pqrmill.particle import AMINE_SILICA, PROTONATED, Particle
from pqrmill.scaling.copies import deduplicate_atoms
from pqrmill.scaling.groups import lookup_join, with_group_size
from pqrmill.scaling.spatial import close_pairs, nearest_sites
from pqrmill.storage import materialize

# Maximum distance in angstroms from a ligand's root atom to a core atom for it to count as grafted.
MAX_GRAFT_LENGTH = 2.2


def steric_clashes(atoms: DataFrame, cutoff: float = 1.2) -> DataFrame:
    """Return pairs of atoms from different residues that are less than `cutoff` angstroms apart."""
    valid_atoms = deduplicate_atoms(
        atoms.filter(has_finite_position()), "residue_name", "residue_number", *AXES
    )
    different_residue = (F.col("residue_name") != F.col("site_residue_name")) | (
        F.col("residue_number") != F.col("site_residue_number")
    )
    return (
        close_pairs(valid_atoms, valid_atoms, cutoff, edge=6 * cutoff)
        .filter((F.col("atom_pos") < F.col("site_atom_pos")) & different_residue)
        .filter(F.col("distance") < cutoff)
        .select(
            "structure_id",
            F.col("atom_pos").alias("pos_a"),
            F.col("site_atom_pos").alias("pos_b"),
            F.col("residue_name").alias("residue_a"),
            F.col("site_residue_name").alias("residue_b"),
            "distance",
        )
    )


def ligand_anchors(
    atoms: DataFrame,
    particle: Particle = AMINE_SILICA,
    graft_length: float = MAX_GRAFT_LENGTH,
) -> DataFrame:
    """Find the core atom nearest to each ligand's root atom and flag whether they are bonded."""
    valid_atoms = atoms.filter(has_finite_position())
    is_root = particle.is_ligand() & (F.col("atom_name") == particle.root_atom)
    roots = deduplicate_atoms(valid_atoms.filter(is_root), "residue_number", *AXES)
    core_atoms = valid_atoms.filter(particle.is_core())
    nearest = nearest_sites(roots, core_atoms, graft_length).withColumnRenamed(
        "site_atom_pos", "anchor_pos"
    )
    anchor_names = deduplicate_atoms(core_atoms, "atom_name").toDF(
        "structure_id", "anchor_pos", "anchor_name"
    )
    anchors = lookup_join(nearest, anchor_names, ["structure_id", "anchor_pos"])
    return roots.join(anchors, ["structure_id", "atom_pos"], "left").select(
        "structure_id",
        "atom_pos",
        "residue_number",
        "anchor_pos",
        "anchor_name",
        "distance",
        (F.isnotnull("distance") & (F.col("distance") <= graft_length)).alias(
            "grafted"
        ),
    )


def solvent_distance_histogram(
    atoms: DataFrame,
    particle: Particle = AMINE_SILICA,
    cutoff: float = 8.0,
    bin_width: float = 0.25,
) -> DataFrame:
    """Count amine-solvent pairs by amine state, solvent residue and atom name, and distance bin."""
    is_solvent = ~particle.is_core() & ~particle.is_ligand()
    solvent = deduplicate_atoms(
        atoms.filter(is_solvent & has_finite_position()),
        "residue_name",
        "atom_name",
        *AXES
    )
    # Search once for groups with identical coordinates and weight the result by their count.
    centres = (
        amine_groups(atoms, particle).groupBy("structure_id", "state", *AXES).count()
    )
    return (
        close_pairs(centres, solvent, cutoff)
        .filter(F.col("distance") < cutoff)
        .groupBy(
            "state",
            F.col("site_residue_name").alias("residue_name"),
            F.col("site_atom_name").alias("atom_name"),
            F.floor(F.col("distance") / bin_width).alias("bin"),
        )
        .agg(F.sum("count").alias("n_pairs"))
    )


def charged_patches(
    atoms: DataFrame, particle: Particle = AMINE_SILICA, cutoff: float = 8.0
) -> DataFrame:
    """Assign each protonated amine group to a patch: its connected component within `cutoff`."""
    amines = materialize(
        amine_groups(atoms, particle).filter(F.col("state") == PROTONATED)
    )
    # Merge groups with identical coordinates into one node to avoid a quadratic number of edges.
    location_key = ["structure_id", *AXES]
    nodes = amines.groupBy(*location_key).agg(F.min("atom_pos").alias("spot"))
    edges = (
        close_pairs(nodes, nodes, cutoff)
        .filter(F.col("spot") != F.col("site_spot"))
        .select("structure_id", "spot", "site_spot")
        .toDF("graph", "node", "neighbour")
    )
    components = connected_components(edges).toDF("structure_id", "spot", "patch")
    patches = nodes.join(components, ["structure_id", "spot"], "left")
    members = lookup_join(amines, patches, location_key).select(
        "structure_id",
        "atom_pos",
        "residue_number",
        F.coalesce("patch", "spot").alias("patch"),
    )
    return with_group_size(members, ["structure_id", "patch"], "patch_size")
