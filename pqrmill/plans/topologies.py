"""Jobs that analyse the bonded terms and bond graphs of archived topologies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pqrmill.operators import networks, terms
from pqrmill.scaling.copies import deduplicate_terms
from pqrmill.sinks.tables import VersionedParquetSink
from pqrmill.sources.corpus import Corpus
from pqrmill.storage import materialize


def term_names(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Label every bond, angle and dihedral with the names of its atoms.

    Terms with unknown or ambiguous atoms are written to the quarantine table `unresolved_terms`.
    """
    corpus = Corpus(spark, data_dir)
    named_terms = terms.add_term_names(corpus["bonded_terms"], corpus["topology_atoms"])
    named_terms = materialize(deduplicate_terms(named_terms))
    unresolved_terms = named_terms.filter(F.isnotnull("unresolved")).withColumnRenamed(
        "unresolved", "reason"
    )
    VersionedParquetSink(spark, output_dir).write(
        "unresolved_terms", unresolved_terms.drop("name")
    )
    return named_terms.filter(F.isnull("unresolved")).select(
        *terms.TERM_KEY, "typ", "name"
    )


def term_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find terms that reference unknown atoms, use an atom twice or duplicate another term."""
    corpus = Corpus(spark, data_dir)
    return terms.term_defects(corpus["bonded_terms"], corpus["topology_atoms"])


def angle_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the angles listed in each topology with those implied by its bonds."""
    return networks.angle_coverage(Corpus(spark, data_dir)["bonded_terms"])


def bond_fragments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each bond graph's connected components to detect detached ligands and isolated atoms."""
    corpus = Corpus(spark, data_dir)
    return networks.bond_fragments(corpus["topology_atoms"], corpus["bonded_terms"])


def core_shell_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinguish each core's shell from its interior by bond distance to the nearest ligand."""
    corpus = Corpus(spark, data_dir)
    return networks.core_shell_depth(
        corpus["topology_atoms"], corpus["bonded_terms"], corpus.particle
    )


def exclusion_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the atom pairs at most three bonds apart, whose non-bonded interaction is excluded."""
    corpus = Corpus(spark, data_dir)
    return networks.exclusion_pairs(corpus["topology_atoms"], corpus["bonded_terms"])


def smallest_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the smallest ring containing each bond, to check each core's bond graph for defects."""
    corpus = Corpus(spark, data_dir)
    return networks.find_smallest_rings(
        corpus["topology_atoms"], corpus["bonded_terms"]
    )


def equivalent_atoms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group atoms that are equivalent by type and connectivity, and report their charge spread."""
    corpus = Corpus(spark, data_dir)
    return networks.find_equivalent_atoms(
        corpus["topology_atoms"], corpus["bonded_terms"]
    )
