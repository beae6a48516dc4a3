"""Jobs that repair archived structures that would otherwise be rejected or converted incorrectly.

Repaired data is written to the output directory; the archive is not modified.
"""

from pyspark.sql import DataFrame, SparkSession

from pqrmill.operators import aliases, hydrogens, salvage
from pqrmill.operators.conversion import Conversion, count_missing_parameters
from pqrmill.operators.pqr_text import pqr_pieces
from pqrmill.plans import learning
from pqrmill.plans.assignment import match_core_atoms
from pqrmill.plans.conversion import export_files
from pqrmill.sinks.tables import VersionedParquetSink
from pqrmill.sources.corpus import Corpus
from pqrmill.sources.naming import read_rules
from pqrmill.storage import materialize, run_concurrently


def _find_repairs(corpus: Corpus) -> DataFrame:
    atoms = corpus["structure_atoms"]
    manifest = corpus["job_manifest"]
    particle = corpus.particle

    def find_name_repairs() -> DataFrame:
        ligand_atoms = atoms.filter(particle.is_ligand())
        rules = read_rules(corpus["naming_files"])
        forcefield_entries = corpus.forcefield_entries
        renamed_atoms = aliases.rename_atoms(
            ligand_atoms, manifest, rules, forcefield_entries, particle
        )
        return materialize(salvage.build_name_repairs(renamed_atoms, particle))

    name_repairs, core_matches = run_concurrently(
        corpus.spark, find_name_repairs, lambda: match_core_atoms(corpus)
    )
    return name_repairs.unionByName(
        salvage.build_core_repairs(atoms.filter(particle.is_core()), core_matches)
    )


def repaired_conversion(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the archive after repairing out-of-order core atoms and outdated ligand atom names.

    Ligand atoms are renamed as in `canonical_renaming`. In cores that `core_order_repair` can
    recover, each atom takes the name, id and ordinal position of its matching topology atom.
    Coordinates are unchanged, and a structure that needs no repair produces the same file as in
    `archive_pqr_export`.

    Returns every structure with its repairs and, if it was exported, the file's line count and
    checksum and the number of atoms missing a charge or radius. Writes the same outputs as
    `archive_pqr_export`, plus `repaired_atoms` with the old and new values of each repaired atom.
    """
    corpus = Corpus(spark, data_dir)
    sink = VersionedParquetSink(spark, output_dir)
    repairs = sink.write("repaired_atoms", _find_repairs(corpus))
    conversion = Conversion(
        salvage.apply_repairs(corpus["structure_atoms"], repairs),
        corpus["job_manifest"],
        corpus["topology_atoms"],
        corpus.particle,
    )
    pqr_atoms = salvage.build_repaired_pqr_table(conversion, corpus.forcefield_entries)
    quarantine_tables = {"refused_structures": conversion.refused()}
    _, files = export_files(
        corpus, sink, lambda: pqr_pieces(pqr_atoms, corpus.particle), quarantine_tables
    )
    return (
        conversion.residues.select("structure_id")
        .distinct()
        .join(salvage.count_repairs(repairs), "structure_id", "left")
        .fillna({"n_renamed": 0, "core_repaired": False})
        .join(files.select("structure_id", "n_lines", "sha256"), "structure_id", "left")
        .join(count_missing_parameters(pqr_atoms), "structure_id", "left")
    )


def hydrogen_rebuild(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Rebuild missing hydrogens on ligands that would otherwise be dropped or wrongly charged.

    Returns each hydrogen missing from an otherwise valid ligand, placed at an unoccupied
    tetrahedral position around its parent atom. An amine with no hydrogens gets three, and the
    third is flagged as `kept` if `protonation_model` predicts the ligand is more likely protonated
    than not.

    Writes `completed_ligands`, where kept hydrogens are flagged as `added`, and the output tables
    of `protonation_model`. If `model_dir` is set, the saved model is used instead of training one.
    """
    corpus = Corpus(spark, data_dir)
    sink = VersionedParquetSink(spark, output_dir)
    atoms = corpus["structure_atoms"]
    particle = corpus.particle
    ligand_atoms, predictions = run_concurrently(
        spark,
        lambda: materialize(hydrogens.find_incomplete_ligands(atoms, particle)),
        lambda: learning.protonation_model(spark, data_dir, sink.folder, model_dir),
    )
    placed_hydrogens = hydrogens.place_hydrogens(ligand_atoms, atoms, particle)
    rebuilt_hydrogens = materialize(
        hydrogens.flag_kept_hydrogens(placed_hydrogens, predictions, particle)
    )
    sink.write(
        "completed_ligands",
        hydrogens.completed_ligands(ligand_atoms, rebuilt_hydrogens, particle),
    )
    return rebuilt_hydrogens
