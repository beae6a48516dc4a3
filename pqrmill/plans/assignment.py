"""Jobs that assign charges and radii to archived atoms and report assignment problems."""

from pyspark.sql import DataFrame, SparkSession

from pqrmill.operators import charges, core_repair, ligands, radii, screening
from pqrmill.operators.conversion import Conversion
from pqrmill.scaling.copies import deduplicate_atoms
from pqrmill.sinks.tables import VersionedParquetSink
from pqrmill.sources.corpus import Corpus
from pqrmill.storage import materialize


def archive_conversion(corpus: Corpus) -> Conversion:
    """Build a `Conversion` from the typed archive tables."""
    return Conversion(
        corpus["structure_atoms"],
        corpus["job_manifest"],
        corpus["topology_atoms"],
        corpus.particle,
    )


def protonation_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every ligand as protonated, unprotonated or dropped by its atom count."""
    corpus = Corpus(spark, data_dir)
    return ligands.ligand_states(corpus["structure_atoms"], corpus.particle)


def charge_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select two ligands per topology as charge templates, one for each protonation state."""
    corpus = Corpus(spark, data_dir)
    return ligands.charge_templates(corpus["topology_atoms"], corpus.particle)


def template_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the error of using a template in place of each ligand's own topology charges."""
    corpus = Corpus(spark, data_dir)
    return ligands.template_deviation(corpus["topology_atoms"], corpus.particle)


def ligand_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ligands that have a valid atom count but whose atom names differ from their template."""
    corpus = Corpus(spark, data_dir)
    return ligands.ligand_completeness(
        corpus["structure_atoms"],
        corpus["job_manifest"],
        corpus["topology_atoms"],
        corpus.particle,
    )


def _find_misaligned(corpus: Corpus) -> DataFrame:
    atoms = corpus["structure_atoms"]
    topology_atoms = corpus["topology_atoms"]
    return materialize(
        screening.find_misaligned_structures(
            atoms, corpus["job_manifest"], topology_atoms, corpus.particle
        )
    )


def match_core_atoms(corpus: Corpus) -> DataFrame:
    """Match the core atoms of misaligned structures to the atoms of their topologies."""
    return core_repair.repair_cores(
        corpus["structure_atoms"],
        _find_misaligned(corpus),
        corpus["job_manifest"],
        corpus["topology_atoms"],
        corpus["bonded_terms"],
        corpus.particle,
    )


def alignment_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the positions where a structure's core atoms do not match those of its topology."""
    corpus = Corpus(spark, data_dir)
    return screening.find_core_mismatches(
        corpus["structure_atoms"],
        _find_misaligned(corpus),
        corpus["topology_atoms"],
        corpus.particle,
    )


def core_order_repair(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Repair misaligned structures by matching their core atoms on names, bonds and geometry.

    Returns the matched structure and topology atoms with the evidence for each match. Repaired
    structures are written to `structure_atoms`, with their atoms reordered for conversion.
    """
    corpus = Corpus(spark, data_dir)
    atoms = corpus["structure_atoms"]
    matches = match_core_atoms(corpus)
    VersionedParquetSink(spark, output_dir).write(
        "structure_atoms", core_repair.reorder_atoms(atoms, matches)
    )
    return matches


def assign_charges(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign charges to core atoms by atom ID and to ligand atoms from a template.

    Writes the quarantine tables `refused_structures` and `charge_conflicts`.
    """
    corpus = Corpus(spark, data_dir)
    conversion = archive_conversion(corpus)
    VersionedParquetSink(spark, output_dir).write_all(
        refused_structures=conversion.refused(),
        charge_conflicts=charges.find_charge_conflicts(conversion.charges),
    )
    atom_cols = ("atom_id", "atom_name", "residue_name", "residue_number")
    return deduplicate_atoms(conversion.charged_atoms(), *atom_cols, "state", "charge")


def assign_radii(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the PQR table: every charged atom with its force-field radius and its chain.

    Writes `pqr_atoms` and the quarantine table `radius_conflicts`.
    """
    corpus = Corpus(spark, data_dir)
    tables = VersionedParquetSink(spark, output_dir).write_all(
        pqr_atoms=archive_conversion(corpus).pqr_table(corpus.forcefield_entries),
        radius_conflicts=radii.find_radius_conflicts(corpus.forcefield_entries),
    )
    return tables["pqr_atoms"]


def atom_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count archived atoms by outcome: written to the output, or excluded with a reason."""
    conversion = archive_conversion(Corpus(spark, data_dir))
    return screening.count_atom_outcomes(
        conversion.residues, conversion.verdicts, conversion.particle
    )


def radius_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the force-field entries that must be added or fixed for every atom to have a radius."""
    corpus = Corpus(spark, data_dir)
    return radii.find_missing_radii(
        archive_conversion(corpus).charged_atoms(), corpus.forcefield_entries
    )


def forcefield_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every force field on every structure, reporting coverage and radius differences."""
    corpus = Corpus(spark, data_dir)
    charged_atoms = archive_conversion(corpus).charged_atoms()
    return radii.forcefield_sweep(charged_atoms, corpus.forcefield_entries)
