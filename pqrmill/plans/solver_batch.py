"""Batch job that prepares entire simulation runs for an electrostatics solver."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pqrmill.functions.numbers import is_finite
from pqrmill.functions.vectors import AXES, has_finite_position
from pqrmill.operators import electrostatics, superposition
from pqrmill.operators.bond_geometry import broken_bonds
from pqrmill.operators.frames import FRAME_KEY, run_frames
from pqrmill.operators.pqr_text import pqr_pieces
from pqrmill.operators.terms import attach_term_coordinates
from pqrmill.plans.assignment import archive_conversion
from pqrmill.plans.conversion import export_files
from pqrmill.scaling.chunks import deduplicate_in_chunks
from pqrmill.scaling.groups import lookup_join
from pqrmill.sinks.tables import VersionedParquetSink
from pqrmill.sources.corpus import Corpus
from pqrmill.sources.schemas import get_column_names
from pqrmill.storage import materialize, run_concurrently

READY = "ready"


def _count_broken_bonds(corpus: Corpus) -> DataFrame:
    table_names = ("bonded_terms", "topology_atoms", "structure_atoms", "job_manifest")
    bonds = broken_bonds(
        attach_term_coordinates("bond", *(corpus[name] for name in table_names))
    )
    return materialize(
        bonds.groupBy("structure_id").agg(F.count("*").alias("n_broken"))
    )


def _validate_frames(
    corpus: Corpus, frames: DataFrame, atoms: DataFrame, broken_bond_counts: DataFrame
) -> DataFrame:
    """Validate frames before alignment, adding the rejection reason as `flaw` (null if valid)."""
    is_complete = has_finite_position() & is_finite("charge") & is_finite("radius")
    completeness = atoms.groupBy("structure_id").agg(
        F.bool_and(is_complete).alias("complete")
    )
    rejection_reason = (
        F.when(F.isnull("complete"), "refused")
        .when(~F.col("complete"), "incomplete")
        .when(~F.col("plausible"), "fractional_charge")
        .when(F.col("n_broken") > 0, "broken")
    )
    for check_results in (
        completeness,
        electrostatics.net_charge(atoms, corpus.particle),
        broken_bond_counts,
    ):
        frames = frames.join(check_results, "structure_id", "left")
    return materialize(
        frames.select("structure_id", *FRAME_KEY, rejection_reason.alias("flaw"))
    )


def solver_batch(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the valid frames of each run as aligned PQR files that share one solver grid.

    A frame is rejected if it is `refused`, `incomplete` (an atom is missing coordinates, charge or
    radius), has a `fractional_charge` or a `broken` bond, or is `unaligned` (its core has no unique
    best fit). All other frames are `ready`: they are aligned to the run's first frame that passes
    the first four checks, whose core is centred at the origin.

    Returns every frame with its status and, if ready, its bounds and its run's grid size. Writes
    the files under `pqr/`, `pqr_files`, `superseded_files`, `solver_jobs` (each file's grid centre
    and size) and `refused_structures` (the rejected frames).
    """
    corpus = Corpus(spark, data_dir)
    sink = VersionedParquetSink(spark, output_dir)
    conversion = archive_conversion(corpus)
    frames = materialize(run_frames(corpus["job_manifest"], conversion.residues))
    atoms_with_radii = conversion.sized_atoms(corpus.forcefield_entries, among=frames)
    pqr_atoms = deduplicate_in_chunks(
        atoms_with_radii.select(*get_column_names("pqr_atoms"), "state")
    ).drop("chunk")
    atoms, broken_bond_counts = run_concurrently(
        spark, lambda: materialize(pqr_atoms), lambda: _count_broken_bonds(corpus)
    )
    checked_frames = _validate_frames(corpus, frames, atoms, broken_bond_counts)
    valid_frames = checked_frames.filter(F.isnull("flaw")).drop("flaw")
    aligned_atoms = materialize(
        superposition.align_to_first_frame(atoms, valid_frames, corpus.particle)
    )
    frame_bounds = materialize(
        electrostatics.solver_box(aligned_atoms).drop("nx", "ny", "nz")
    )
    run_grids = electrostatics.solver_box(aligned_atoms, per="run_id").select(
        "run_id",
        *(f"n{axis}" for axis in AXES),
        *(
            ((F.col(f"{axis}_min") + F.col(f"{axis}_max")) / 2).alias(f"centre_{axis}")
            for axis in AXES
        ),
    )
    ready_frames = materialize(
        lookup_join(
            frame_bounds.join(valid_frames, "structure_id"), run_grids, ["run_id"]
        )
    )
    status = F.coalesce("flaw", F.when(F.isnull("nx"), "unaligned").otherwise(READY))
    batch = checked_frames.join(
        ready_frames.drop(*FRAME_KEY), "structure_id", "left"
    ).withColumn("flaw", status)
    rejected_frames = batch.filter(F.col("flaw") != READY).select(
        *checked_frames.columns
    )
    quarantine_tables = {
        "refused_structures": rejected_frames.withColumnRenamed("flaw", "reason")
    }
    _, files = export_files(
        corpus,
        sink,
        lambda: pqr_pieces(aligned_atoms, corpus.particle),
        quarantine_tables,
    )
    sink.write(
        "solver_jobs",
        ready_frames.join(files.select("structure_id", "path"), "structure_id"),
    )
    return batch.withColumnRenamed("flaw", "status").drop(
        *(f"centre_{axis}" for axis in AXES)
    )
