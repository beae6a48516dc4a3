"""Jobs that measure bonded-term geometry and atom contacts in archived structures."""

from pyspark.sql import DataFrame, SparkSession

from pqrmill.operators import bond_geometry, contacts
from pqrmill.operators.terms import attach_term_coordinates
from pqrmill.sources.corpus import Corpus


def _load_terms_with_coordinates(
    kind: str, corpus: Corpus, terms: DataFrame | None = None
) -> DataFrame:
    return attach_term_coordinates(
        kind,
        corpus["bonded_terms"] if terms is None else terms,
        corpus["topology_atoms"],
        corpus["structure_atoms"],
        corpus["job_manifest"],
    )


def broken_bonds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find abnormally long or short bonds, as caused by misplaced atoms or periodic wrapping."""
    return bond_geometry.broken_bonds(
        _load_terms_with_coordinates("bond", Corpus(spark, data_dir))
    )


def bond_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate bond length quantiles for each pair of atom types over the whole archive."""
    return bond_geometry.bond_length_quantiles(
        _load_terms_with_coordinates("bond", Corpus(spark, data_dir))
    )


def bond_angle_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure every listed angle in every structure and summarise by topology and atom types."""
    return bond_geometry.bond_angle_stats(
        _load_terms_with_coordinates("angle", Corpus(spark, data_dir))
    )


def torsion_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each named dihedral is trans or gauche across a topology's structures."""
    return bond_geometry.torsion_states(
        _load_terms_with_coordinates("dihedral", Corpus(spark, data_dir))
    )


def unwrap_molecules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unwrap molecules that are split across periodic boundaries."""
    corpus = Corpus(spark, data_dir)
    bonds = _load_terms_with_coordinates(
        "bond", corpus, bond_geometry.deduplicate_bonds(corpus["bonded_terms"])
    )
    return bond_geometry.unwrap_molecules(bonds, corpus["job_manifest"])


def steric_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of atoms from different residues that are close enough to clash."""
    return contacts.steric_clashes(Corpus(spark, data_dir)["structure_atoms"])


def ligand_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the core atom nearest to each ligand's root and classify the ligand as grafted or free."""
    corpus = Corpus(spark, data_dir)
    return contacts.ligand_anchors(corpus["structure_atoms"], corpus.particle)


def solvent_distance_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin water, ions and additives by distance to protonated and unprotonated amine groups."""
    corpus = Corpus(spark, data_dir)
    return contacts.solvent_distance_histogram(
        corpus["structure_atoms"], corpus.particle
    )


def charged_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clusters of nearby protonated amine groups in each structure."""
    corpus = Corpus(spark, data_dir)
    return contacts.charged_patches(corpus["structure_atoms"], corpus.particle)
