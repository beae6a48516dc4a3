"""Jobs that analyse simulation trajectories across frames."""

from pyspark.sql import DataFrame, SparkSession

from pqrmill.functions.vectors import AXES
from pqrmill.operators import frames, modes, superposition
from pqrmill.sinks.tables import VersionedParquetSink
from pqrmill.sources.corpus import Corpus


def _load_atoms_and_frames(corpus: Corpus) -> tuple[DataFrame, DataFrame]:
    atoms = corpus["structure_atoms"]
    return atoms, frames.run_frames(corpus["job_manifest"], atoms)


def protonation_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the protonation state transitions of each ligand over its run."""
    corpus = Corpus(spark, data_dir)
    return frames.protonation_transitions(
        *_load_atoms_and_frames(corpus), corpus.particle
    )


def ion_residence(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the residence intervals during which a chloride ion stays at one amine group."""
    corpus = Corpus(spark, data_dir)
    return frames.ion_residence(*_load_atoms_and_frames(corpus), corpus.particle)


def frame_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a weighted 10% sample of each run's frames, stratified to cover every charge state."""
    corpus = Corpus(spark, data_dir)
    return frames.sample_frames_stratified(
        *_load_atoms_and_frames(corpus), corpus.particle
    )


def restart_frame_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether frames written twice after a simulation restart contain the same atoms."""
    corpus = Corpus(spark, data_dir)
    return frames.compare_resaved_frames(
        corpus["structure_atoms"], corpus["job_manifest"]
    )


def frame_rmsd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RMSD of each frame's core relative to the first frame of its run."""
    corpus = Corpus(spark, data_dir)
    return superposition.frame_rmsd(*_load_atoms_and_frames(corpus), corpus.particle)


def mean_structure(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each run's mean core structure and the fluctuation of each core atom around it.

    Runs need at least two comparable frames. The mean coordinates are written to `mean_cores`.
    """
    corpus = Corpus(spark, data_dir)
    cores = superposition.select_comparable_cores(
        *_load_atoms_and_frames(corpus), fewest_frames=2, particle=corpus.particle
    )
    mean_cores = VersionedParquetSink(spark, output_dir).write(
        "mean_cores", superposition.mean_cores(cores)
    )
    return mean_cores.drop(*AXES)


def core_motion_modes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the top three principal motion modes of each run's core and their explained variance.

    Runs need at least five comparable frames. Per-atom directions are written to `mode_directions`.
    """
    corpus = Corpus(spark, data_dir)
    cores = superposition.select_comparable_cores(
        *_load_atoms_and_frames(corpus), fewest_frames=5, particle=corpus.particle
    )
    variances, directions = modes.compute_motion_modes(cores)
    VersionedParquetSink(spark, output_dir).write("mode_directions", directions)
    return variances
