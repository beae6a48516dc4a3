"""Compute a core's main collective motions by principal component analysis of superposed frames.

Each run is a matrix with one row per frame and one column per coordinate, stored as one DataFrame
row per entry. Usually one dimension is small, because the run has few frames or its core has few
atoms. The long dimension is then partitioned into slabs whose Gram matrices sum to one small
matrix, which gives the exact solution. Runs that are large in both dimensions are solved by
subspace iteration.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pqrmill.functions.numbers import zero_below
from pqrmill.functions.vectors import AXES
from pqrmill.operators.superposition import superpose
from pqrmill.scaling.groups import lookup_join, map_groups
from pqrmill.storage import IterationCheckpointer, materialize

N_MODES = 3
# Maximum dimension of a Gram matrix processed by a single task.
MAX_GRAM_DIM = 1_500
# Approximate size of a slab along the long dimension.
SLAB_LENGTH = 512
# Subspace iteration tracks more vectors than it returns to speed up convergence.
BLOCK_SIZE = 16
MAX_ITERATIONS = 10_000
# Variances below this threshold, in square angstroms, are reported as 0.
EPSILON = 1e-6
FRAME_KEY = ["run_id", "structure_id"]
COLUMN_KEY = ["run_id", "coordinate"]
MODE_KEY = ["run_id", "mode_no"]


def _displacements(cores: DataFrame) -> DataFrame:
    """Return the centred matrix entries: each frame's coordinates minus their mean over the run."""
    entries = (
        materialize(superpose(cores, cores.where("is_first")).select(*cores.columns))
        .select("*", F.posexplode(F.array(*AXES)).alias("axis", "value"))
        .withColumn("coordinate", F.col("atom_pos") * 3 + F.col("axis"))
        .withColumn("n_columns", F.col("n_atoms") * 3)
        .select(*COLUMN_KEY, "structure_id", "n_frames", "n_columns", "value")
    )
    means = entries.groupBy(*COLUMN_KEY).agg(F.avg("value").alias("mean"))
    with_means = lookup_join(entries, means, COLUMN_KEY)
    return with_means.withColumn("value", F.col("value") - F.col("mean")).drop("mean")


def _multiply(entries: DataFrame, vectors: DataFrame, n_vectors: int) -> DataFrame:
    """Multiply the matrix by column-indexed vectors, or its transpose by frame-indexed vectors.

    The array column `weights` holds one element for each of the `n_vectors` vectors.
    """
    join_key, group_key = (COLUMN_KEY, FRAME_KEY)
    if "structure_id" in vectors.columns:
        join_key, group_key = group_key, join_key
    sums = F.array(
        *(F.sum(F.col("value") * F.col("weights")[k]) for k in range(n_vectors))
    )
    return (
        lookup_join(entries, vectors, join_key)
        .groupBy(*group_key)
        .agg(sums.alias("weights"))
    )


def _compute_slab_grams(slabs: pd.DataFrame) -> pd.DataFrame:
    grams = []
    for (run_id, by_frame, _), slab in slabs.groupby(["run_id", "by_frame", "slab"]):
        (rows, _), (columns, ids) = pd.factorize(slab.long), pd.factorize(
            slab.short, sort=True
        )
        matrix = np.zeros((rows.max() + 1, len(ids)))
        matrix[rows, columns] = slab.value
        i, j = np.tril_indices(len(ids))
        gram = {"i": ids[i], "j": ids[j], "value": (matrix.T @ matrix)[i, j]}
        grams.append(pd.DataFrame({"run_id": run_id, "by_frame": by_frame, **gram}))
    return pd.concat(grams)


def _leading_eigenvectors(grams: pd.DataFrame) -> pd.DataFrame:
    results = []
    for (run_id, by_frame), gram in grams.groupby(["run_id", "by_frame"]):
        ids = np.unique(gram.i)
        matrix = np.zeros((len(ids), len(ids)))
        matrix[np.searchsorted(ids, gram.i), np.searchsorted(ids, gram.j)] = gram.value
        vectors = np.linalg.eigh(np.nan_to_num(matrix, posinf=0, neginf=0)).eigenvectors
        columns = {"short": ids, "weights": list(vectors[:, ::-1][:, :N_MODES])}
        results.append(
            pd.DataFrame({"run_id": run_id, "by_frame": by_frame, **columns})
        )
    return pd.concat(results)


def _singular_vectors_by_gram(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Compute the leading singular vectors along each run's shorter dimension.

    Returns the left (frame-indexed) and right (column-indexed) singular vectors separately.
    """
    by_frame = F.col("n_frames") < F.col("n_columns")
    short_index = F.when(by_frame, F.col("structure_id")).otherwise(F.col("coordinate"))
    long_index = F.when(by_frame, F.col("coordinate")).otherwise(F.col("structure_id"))
    slab_id = F.pmod(
        F.xxhash64(long_index),
        F.ceil(F.greatest("n_frames", "n_columns") / SLAB_LENGTH),
    )
    index_columns = {
        "by_frame": by_frame,
        "short": short_index,
        "long": long_index,
        "slab": slab_id,
    }
    slabs = entries.withColumns(index_columns).select("run_id", "value", *index_columns)
    gram_schema = "run_id bigint, by_frame boolean, i bigint, j bigint, value double"
    grams = (
        map_groups(slabs, ["run_id", "slab"], _compute_slab_grams, gram_schema)
        .groupBy("run_id", "by_frame", "i", "j")
        .agg(F.sum("value").alias("value"))
    )
    vector_schema = (
        "run_id bigint, by_frame boolean, short bigint, weights array<double>"
    )
    vectors = materialize(
        map_groups(grams, ["run_id"], _leading_eigenvectors, vector_schema)
    )
    return (
        vectors.where("by_frame").drop("by_frame").toDF(*FRAME_KEY, "weights"),
        vectors.where("NOT by_frame").drop("by_frame").toDF(*COLUMN_KEY, "weights"),
    )


def _whiten(grams: pd.Series) -> pd.DataFrame:
    """Compute each block's leading singular values and whitening transform from its Gram matrix.

    Applying the transform (`mix`) orthonormalises the block.
    """
    matrices = np.nan_to_num(
        np.stack(grams).reshape(-1, BLOCK_SIZE, BLOCK_SIZE), posinf=0, neginf=0
    )
    eigenvalues, eigenvectors = (part[..., ::-1] for part in np.linalg.eigh(matrices))
    sigma = np.sqrt(np.where(eigenvalues > 1e-15 * eigenvalues[:, :1], eigenvalues, 0))
    transforms = (
        eigenvectors
        * np.divide(1, sigma, out=np.zeros_like(sigma), where=sigma > 0)[:, None, :]
    )
    return pd.DataFrame(
        {"sizes": list(sigma[:, :N_MODES]), "mix": [list(t.T) for t in transforms]}
    )


def _dot(left: Column | str, right: Column | str) -> Column:
    return F.aggregate(
        F.zip_with(left, right, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x
    )


def _singular_vectors_by_iteration(entries: DataFrame) -> DataFrame:
    """Compute the leading right (column-indexed) singular vectors by subspace iteration."""
    initial_weights = F.array(
        *(F.xxhash64("coordinate", F.lit(k)) / 2.0**63 for k in range(BLOCK_SIZE))
    )
    block = (
        entries.select(*COLUMN_KEY).distinct().withColumn("weights", initial_weights)
    )
    whiten_udf = F.pandas_udf(_whiten, "sizes array<double>, mix array<array<double>>")
    gram_row = F.array(
        *(F.sum(F.col("col") * F.col("weights")[k]) for k in range(BLOCK_SIZE))
    )
    gram = F.flatten(F.sort_array(F.collect_list(F.struct("pos", "row")))["row"])
    whitened_weights = F.transform(
        "mix", lambda coefficients: _dot("weights", coefficients)
    ).alias("weights")
    deltas = F.zip_with("sizes", "before", lambda curr, prev: F.abs(curr - prev))
    not_converged = F.array_max(deltas) > 1e-11 * F.col("sizes")[0]
    previous = None
    checkpoint_product = IterationCheckpointer()
    checkpoint_whitening = IterationCheckpointer()
    for _ in range(MAX_ITERATIONS):
        product = checkpoint_product(
            _multiply(entries, _multiply(entries, block, BLOCK_SIZE), BLOCK_SIZE)
        )
        whitening = checkpoint_whitening(
            product.select("*", F.posexplode("weights"))
            .groupBy("run_id", "pos")
            .agg(gram_row.alias("row"))
            .groupBy("run_id")
            .agg(whiten_udf(gram).alias("shape"))
            .select("run_id", "shape.*")
        )
        block = lookup_join(product, whitening, ["run_id"]).select(
            *COLUMN_KEY, whitened_weights
        )
        if (
            previous is not None
            and whitening.join(previous, "run_id").where(not_converged).isEmpty()
        ):
            return block.withColumn("weights", F.slice("weights", 1, N_MODES))
        previous = whitening.select("run_id", F.col("sizes").alias("before"))
    raise RuntimeError(f"the modes have not settled after {MAX_ITERATIONS} passes")


def _explode_modes(vectors: DataFrame) -> DataFrame:
    exploded = vectors.select("*", F.posexplode("weights").alias("index", "weight"))
    return exploded.withColumn("mode_no", (F.col("index") + 1).cast("long"))


def _variances(entries: DataFrame, projections: DataFrame) -> DataFrame:
    """Compute each mode's variance from the norm of the data's projection onto its unit vector."""
    totals = entries.groupBy("run_id", "n_frames").agg(
        F.sum(F.col("value") ** 2).alias("total")
    )
    variance = zero_below(F.col("squares") / F.col("n_frames"), EPSILON)
    explained_ratio = F.when(variance > 0, F.col("squares") / F.col("total")).otherwise(
        0.0
    )
    return (
        _explode_modes(projections)
        .groupBy(*MODE_KEY)
        .agg(F.sum(F.col("weight") ** 2).alias("squares"))
        .join(totals, "run_id")
        .select(
            *MODE_KEY,
            "n_frames",
            variance.alias("variance"),
            explained_ratio.alias("share"),
        )
    )


def _atom_directions(vectors: DataFrame, variances: DataFrame) -> DataFrame:
    """Normalise column-indexed vectors to unit length and pivot them into one row per mode and atom.

    Modes with zero variance get zero vectors.
    """
    components = _explode_modes(vectors)
    weight = F.col("weight")
    axis = F.pmod("coordinate", F.lit(3))
    # A singular vector's sign is arbitrary, so make its largest-magnitude component positive.
    scale = F.sqrt(F.sum(weight**2)) * F.signum(F.max_by(weight, F.abs(weight)))
    scales = (
        components.groupBy(*MODE_KEY)
        .agg(scale.alias("scale"))
        .join(variances, MODE_KEY)
    )
    normalised = F.when(F.col("variance") > 0, weight / F.col("scale")).otherwise(0.0)
    return (
        lookup_join(components, scales, MODE_KEY)
        .groupBy(
            *MODE_KEY, ((F.col("coordinate") - axis) / 3).cast("long").alias("atom_pos")
        )
        .agg(
            *(
                F.max(F.when(axis == i, normalised)).alias(f"d{name}")
                for i, name in enumerate(AXES)
            )
        )
    )


def compute_motion_modes(
    cores: DataFrame, max_gram_dim: int = MAX_GRAM_DIM
) -> tuple[DataFrame, DataFrame]:
    """Return the variances and per-atom directions of the top three modes of comparable cores."""
    entries = materialize(_displacements(cores))
    fits_gram_limit = (F.col("n_frames") <= max_gram_dim) | (
        F.col("n_columns") <= max_gram_dim
    )
    left_vectors, right_vectors = _singular_vectors_by_gram(
        entries.where(fits_gram_limit)
    )
    if not (large_runs := entries.where(~fits_gram_limit)).isEmpty():
        right_vectors = right_vectors.unionByName(
            _singular_vectors_by_iteration(large_runs)
        )
    column_projections = materialize(_multiply(entries, left_vectors, N_MODES))
    frame_projections = _multiply(entries, right_vectors, N_MODES)
    projections = column_projections.unionByName(
        frame_projections, allowMissingColumns=True
    )
    variances = materialize(_variances(entries, projections))
    return variances, _atom_directions(
        column_projections.unionByName(right_vectors), variances
    )
