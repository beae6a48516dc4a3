"""Least-squares superposition of cores: RMSD from the first frame, alignment and mean cores."""

import itertools

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pqrmill.functions.numbers import zero_below
from pqrmill.functions.vectors import AXES, Vector, has_finite_position
from pqrmill.particle import AMINE_SILICA, Particle
from pqrmill.scaling.copies import deduplicate_atoms
from pqrmill.scaling.groups import lookup_join, map_groups, union_all, with_group_size
from pqrmill.storage import IterationCheckpointer, materialize

ATOM_KEY = ["run_id", "atom_pos"]
# Minimum number of atoms needed to determine a rotation.
MIN_ATOMS = 3
# Distances below this many angstroms are reported as 0.
EPSILON = 0.001
# Absolute and relative convergence tolerances for the largest atom displacement in a mean core.
# The relative tolerance accounts for limited double precision at large coordinates.
TOLERANCE = 1e-7
RESOLUTION = 1e-13
# Singular values that differ by less than this fraction of the largest are treated as equal.
DEGENERACY_THRESHOLD = 1e-9
MAX_ITERATIONS = 100_000
MAX_ATOMS_PER_TASK = 250_000
MEAN_KEY = [*ATOM_KEY, "atom_name", "n_frames"]
MEAN_SCHEMA = (
    "run_id bigint, atom_pos bigint, atom_name string, n_frames bigint, "
    "x double, y double, z double, rmsf double"
)


def _kabsch(covariances: np.ndarray) -> np.ndarray:
    """Return the optimal proper rotation for each 3 x 3 target-source covariance matrix."""
    left, _, right = np.linalg.svd(np.nan_to_num(covariances, posinf=0, neginf=0))
    left[:, :, 2] *= np.sign(np.linalg.det(left @ right))[:, None]
    return left @ right


def _best_rotations(covariances: pd.Series) -> pd.Series:
    return pd.Series(
        list(_kabsch(np.stack(covariances).reshape(-1, 3, 3)).reshape(-1, 9))
    )


def _unique_rotations(covariances: pd.Series) -> pd.Series:
    """Return each optimal rotation, or null where it is not unique (e.g. for collinear atoms)."""
    matrices = np.nan_to_num(np.stack(covariances), posinf=0, neginf=0).reshape(
        -1, 3, 3
    )
    sigma1, sigma2, sigma3 = np.linalg.svdvals(matrices).T
    margin = sigma2 + np.sign(np.linalg.det(matrices)) * sigma3
    return _best_rotations(covariances).where(
        margin > DEGENERACY_THRESHOLD * sigma1, None
    )


def _covariance() -> Column:
    """Aggregate target and source coordinates into a row-major 3 x 3 covariance matrix."""
    pairs = itertools.product(Vector.named("target_"), Vector.named())
    return F.array(*(F.covar_pop(target, source) for target, source in pairs))


def _rotation(covariance: Column | str) -> Column:
    return F.pandas_udf(_best_rotations, "array<double>")(covariance)


def _frame_cores(atoms: DataFrame, frames: DataFrame, particle: Particle) -> DataFrame:
    core_atoms = deduplicate_atoms(atoms.where(particle.is_core()), "atom_name", *AXES)
    return lookup_join(core_atoms, frames, ["structure_id"])


def _get_reference_cores(cores: DataFrame, frames: DataFrame) -> DataFrame:
    """Return the core atoms of each run's first frame in `frames` as the alignment target."""
    first_id = F.min_by("structure_id", "frame_no").alias("structure_id")
    first_frames = frames.groupBy("run_id").agg(first_id)
    reference_atoms = lookup_join(
        cores, first_frames.select("structure_id"), ["structure_id"]
    )
    return reference_atoms.select(
        *ATOM_KEY, "atom_name", *Vector.named().alias("target_")
    )


def frame_rmsd(
    atoms: DataFrame, frames: DataFrame, particle: Particle = AMINE_SILICA
) -> DataFrame:
    """Compute the minimum RMSD between each frame's core and that of its run's first frame."""
    frames = materialize(frames)
    cores = _frame_cores(atoms.where(has_finite_position()), frames, particle)
    variance = sum(
        F.var_pop(coord) for coord in (*Vector.named(), *Vector.named("target_"))
    )
    moments = (
        lookup_join(
            cores, _get_reference_cores(cores, frames), [*ATOM_KEY, "atom_name"]
        )
        .groupBy("structure_id")
        .agg(
            F.count("*").alias("n_paired"),
            variance.alias("spread"),
            _covariance().alias("matrix"),
        )
        .withColumn("rotation", _rotation("matrix"))
    )
    trace = sum(F.col("rotation")[i] * F.col("matrix")[i] for i in range(9))
    rmsd = zero_below(
        F.sqrt(F.greatest(F.col("spread") - 2 * trace, F.lit(0.0))), EPSILON
    )
    return frames.join(moments, "structure_id", "left").select(
        "structure_id",
        "run_id",
        "frame_no",
        F.zeroifnull("n_paired").alias("n_paired"),
        F.when(F.col("n_paired") >= MIN_ATOMS, rmsd).alias("rmsd"),
    )


def align_to_first_frame(
    atoms: DataFrame, frames: DataFrame, particle: Particle = AMINE_SILICA
) -> DataFrame:
    """Rigidly transform each frame so that its core best fits that of its run's first frame.

    The reference core is centred at the origin first. Frames without a unique optimal rotation are
    dropped. Input atoms must have coordinates, and the output adds their `run_id`.
    """
    cores = _frame_cores(atoms, frames, particle)
    targets = materialize(_get_reference_cores(cores, frames))
    target_coords = Vector.named("target_")
    origins = targets.groupBy("run_id").agg(
        *Vector(*map(F.avg, target_coords)).alias("origin_")
    )
    transforms = materialize(
        lookup_join(cores, targets, [*ATOM_KEY, "atom_name"])
        .groupBy("structure_id", "run_id")
        .agg(
            *Vector(*map(F.avg, AXES)).alias("from_"),
            *Vector(*map(F.avg, target_coords)).alias("to_"),
            F.pandas_udf(_unique_rotations, "array<double>")(_covariance()).alias(
                "rotation"
            ),
        )
        .transform(lookup_join, origins, ["run_id"])
    )
    offset = Vector.named("origin_") - Vector.named("to_")
    aligned = _rotate(Vector.named() - Vector.named("from_")) - offset
    return (
        lookup_join(atoms, transforms.where(F.isnotnull("rotation")), ["structure_id"])
        .withColumns(dict(zip(AXES, aligned)))
        .select(*atoms.columns, "run_id")
    )


def _rotate(point: Vector) -> Vector:
    rows = (Vector(*(F.col("rotation")[3 * i + j] for j in range(3))) for i in range(3))
    return Vector(*(row.dot(point) for row in rows))


def select_comparable_cores(
    atoms: DataFrame,
    frames: DataFrame,
    fewest_frames: int,
    particle: Particle = AMINE_SILICA,
) -> DataFrame:
    """Select cores with all-finite coordinates and the same atoms as their run's first such core.

    Each core is centred at the origin. Rows include `is_first` and the run's `n_frames` and
    `n_atoms`.
    """
    cores = materialize(_frame_cores(atoms, frames, particle))
    valid_frames = materialize(
        cores.groupBy("structure_id", "run_id", "frame_no")
        .agg(
            F.count("*").alias("n_atoms"),
            F.bool_and(has_finite_position()).alias("placed"),
            *Vector(*map(F.avg, AXES)).alias("centre_"),
        )
        .where(F.col("placed") & (F.col("n_atoms") >= MIN_ATOMS))
    )
    match_counts = (
        lookup_join(
            cores, _get_reference_cores(cores, valid_frames), [*ATOM_KEY, "atom_name"]
        )
        .groupBy("structure_id")
        .agg(F.count("*").alias("n_atoms"))
    )
    first_frames = valid_frames.groupBy("run_id").agg(
        F.min_by("n_atoms", "frame_no").alias("n_atoms"),
        F.min("frame_no").alias("first_no"),
    )
    comparable = lookup_join(
        valid_frames.join(match_counts, ["structure_id", "n_atoms"]),
        first_frames,
        ["run_id", "n_atoms"],
    )
    selected = with_group_size(comparable, ["run_id"], "n_frames").where(
        F.col("n_frames") >= fewest_frames
    )
    return materialize(
        lookup_join(
            cores.drop("run_id", "frame_no"), selected, ["structure_id"]
        ).select(
            "structure_id",
            *ATOM_KEY,
            "atom_name",
            "n_frames",
            "n_atoms",
            (F.col("frame_no") == F.col("first_no")).alias("is_first"),
            *(Vector.named() - Vector.named("centre_")).alias(),
        )
    )


def superpose(cores: DataFrame, targets: DataFrame) -> DataFrame:
    """Rotate centred cores onto their run's centred target and add its `target_*` coordinates."""
    targets = targets.select(*ATOM_KEY, *Vector.named().alias("target_"))
    paired = lookup_join(cores, targets, ATOM_KEY)
    rotations = paired.groupBy("structure_id").agg(
        _rotation(_covariance()).alias("rotation")
    )
    rotated = dict(zip(AXES, _rotate(Vector.named())))
    return (
        lookup_join(paired, rotations, ["structure_id"])
        .withColumns(rotated)
        .drop("rotation")
    )


def _compute_means_locally(runs: pd.DataFrame) -> pd.DataFrame:
    means = []
    for _, run in runs.sort_values(["structure_id", "atom_pos"]).groupby("run_id"):
        reference = run[run.is_first]
        cores = run[list(AXES)].to_numpy().reshape(-1, len(reference), 3)
        mean = reference[list(AXES)].to_numpy()
        for _ in range(MAX_ITERATIONS):
            rotated = cores @ _kabsch(mean.T @ cores).transpose(0, 2, 1)
            previous, mean = mean, rotated.mean(axis=0)
            max_shift, radius = (
                np.linalg.norm(v, axis=1).max() for v in (mean - previous, mean)
            )
            if not max_shift > max(TOLERANCE, RESOLUTION * radius):
                break
        else:
            raise RuntimeError(
                f"a mean core has not settled after {MAX_ITERATIONS} passes"
            )
        rmsf = np.sqrt(rotated.var(axis=0).sum(axis=1))
        means.append(reference[MEAN_KEY].assign(**dict(zip(AXES, mean.T)), rmsf=rmsf))
    return pd.concat(means)


def _compute_means_distributed(cores: DataFrame) -> DataFrame:
    """Iterate the mean cores in Spark, carrying converged runs forward without recomputing them."""
    targets = cores.where("is_first")
    converged = []
    checkpoint = IterationCheckpointer()
    mean = Vector(*map(F.avg, AXES))
    previous = Vector(*map(F.first, Vector.named("target_")))
    threshold = F.greatest(
        F.lit(TOLERANCE), RESOLUTION * F.max(Vector.named().length())
    )
    for _ in range(MAX_ITERATIONS):
        updated_means = (
            superpose(cores, targets)
            .groupBy(*MEAN_KEY)
            .agg(
                *mean.alias(),
                F.sqrt(sum(map(F.var_pop, AXES))).alias("rmsf"),
                (mean - previous).length().alias("moved"),
            )
        )
        means = checkpoint(union_all([updated_means, *converged]))
        run_status = means.groupBy("run_id").agg(
            (F.max("moved") > threshold).alias("moving")
        )
        unconverged_runs = run_status.where("moving")
        if unconverged_runs.isEmpty():
            return means.drop("moved")
        converged = [lookup_join(means, unconverged_runs, ["run_id"], "left_anti")]
        targets = lookup_join(means, unconverged_runs, ["run_id"], "left_semi")
    raise RuntimeError(f"a mean core has not settled after {MAX_ITERATIONS} passes")


def mean_cores(
    cores: DataFrame, max_atoms_per_task: int = MAX_ATOMS_PER_TASK
) -> DataFrame:
    """Compute the mean position and RMS fluctuation (`rmsf`) per run and atom of comparable cores.

    Superposition and averaging alternate until the mean converges. Runs with at most
    `max_atoms_per_task` atoms across all frames iterate within a single task; for larger runs,
    each iteration is a Spark job.
    """
    fits_in_task = F.col("n_frames") * F.col("n_atoms") <= max_atoms_per_task
    means = map_groups(
        cores.where(fits_in_task), ["run_id"], _compute_means_locally, MEAN_SCHEMA
    )
    if not cores.where(~fits_in_task).isEmpty():
        means = means.unionByName(
            _compute_means_distributed(cores.where(~fits_in_task))
        )
    return means.select(
        *MEAN_KEY,
        *AXES,
        zero_below(Vector.named().length(), EPSILON).alias("centre_distance"),
        zero_below(F.col("rmsf"), EPSILON).alias("rmsf"),
    )
