"""K-means clustering of ligands into conformers by their two outer torsion angles."""

import itertools

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pqrmill.functions.numbers import is_finite, deterministic_sum
from pqrmill.functions.vectors import Vector, round_for_comparison, torsion_angle
from pqrmill.operators.ligands import LIGAND_KEY, pivot_ligand_coordinates
from pqrmill.particle import AMINE_SILICA, Particle

TORSIONS = ("inner", "outer")
FEATURES = ("cos_inner", "sin_inner", "cos_outer", "sin_outer")
# Each torsion favours three staggered angles, giving nine expected conformers.
STAGGERED_ANGLES = np.radians([-60, 60, 180])
N_CLUSTERS = len(STAGGERED_ANGLES) ** len(TORSIONS)
# Number of bins per torsion in the histogram used to initialise the cluster centres.
HISTOGRAM_BINS = 60


def extract_ligand_features(
    atoms: DataFrame, particle: Particle = AMINE_SILICA
) -> DataFrame:
    """Return the two outer torsions and their features for each ligand where both are defined."""
    atom_names = (*particle.backbone, particle.amine_hydrogen)
    points = [Vector.named(f"p{index}_") for index in range(len(atom_names))]
    bonds = [end - start for start, end in itertools.pairwise(points)]
    ligands = pivot_ligand_coordinates(atoms, atom_names, particle)
    for bond, next_bond in itertools.pairwise(bonds):
        ligands = ligands.filter(
            round_for_comparison(bond.cross(next_bond).length()) > 0
        )
    angles = (
        torsion_angle(*bonds[i : i + 3]).alias(name) for i, name in enumerate(TORSIONS)
    )
    features = (trig_fn(name) for name in TORSIONS for trig_fn in (F.cos, F.sin))
    return (
        ligands.select(*LIGAND_KEY, *angles)
        .filter(is_finite("inner") & is_finite("outer"))
        .withColumns(dict(zip(FEATURES, features)))
    )


def nearest_centre(centres: np.ndarray) -> Column:
    """Return the index of the cluster centre closest to a ligand's feature vector."""
    # Feature vectors have a constant norm, so only these terms of the squared distance vary.
    scores = F.array(
        *(
            sum(
                F.col(name) * float(component)
                for name, component in zip(FEATURES, centre)
            )
            - float(centre @ centre / 2)
            for centre in centres
        )
    )
    return F.array_position(scores, F.array_max(scores)) - 1


def summarise_groups(ligands: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Compute the `size` and mean features of each group of ligands."""
    means = (
        (deterministic_sum(F.col(name)) / F.count("*")).alias(name) for name in FEATURES
    )
    return ligands.groupBy(*group_cols).agg(F.count("*").alias("size"), *means)


def _run_weighted_kmeans(
    centres: np.ndarray, points: np.ndarray, counts: np.ndarray
) -> tuple[float, np.ndarray]:
    """Run weighted k-means on the histogram bins until the cost stops decreasing.

    An empty cluster is reinitialised at the bin with the highest cost.
    """
    cost = np.inf
    while True:
        sq_distances = ((points[:, None] - centres) ** 2).sum(axis=2)
        costs = sq_distances.min(axis=1) * counts
        membership = (
            sq_distances.argmin(axis=1) == np.arange(N_CLUSTERS)[:, None]
        ) * counts
        weights = membership.sum(axis=1, keepdims=True)
        new_centres = np.where(
            weights > 0, membership @ points / np.maximum(weights, 1), centres
        )
        if not weights.all() and costs.max() > 1e-18:
            new_centres[weights.argmin()] = points[costs.argmax()]
        if not costs.sum() < cost:
            return costs.sum(), centres
        cost, centres = costs.sum(), new_centres


def _initialise_centres(ligands: DataFrame, n_restarts: int = 8) -> np.ndarray:
    bins = [F.floor(F.col(name) * (HISTOGRAM_BINS / (2 * np.pi))) for name in TORSIONS]
    histogram = np.array(
        sorted(summarise_groups(ligands, *bins).select(*FEATURES, "size").collect())
    )
    angle_pairs = itertools.product(STAGGERED_ANGLES, repeat=len(TORSIONS))
    staggered = np.array(
        [[np.cos(a), np.sin(a), np.cos(b), np.sin(b)] for a, b in angle_pairs]
    )
    if not len(histogram):
        return staggered
    means = histogram[:, :-1]
    counts = histogram[:, -1]
    sampled = np.random.default_rng(0).choice(
        means, (n_restarts, N_CLUSTERS), p=counts / counts.sum()
    )
    runs = (
        _run_weighted_kmeans(initial, means, counts)
        for initial in (staggered, *sampled)
    )
    return min(runs, key=lambda result: round(result[0], 6))[1]


def fit_centres(
    ligands: DataFrame, tolerance: float = 1e-3, max_passes: int = 100
) -> np.ndarray:
    """Fit nine centres: initialise on a fixed-size histogram, then refine on all stored ligands."""
    centres = _initialise_centres(ligands)
    for _ in range(max_passes):
        previous = centres.copy()
        for cluster, _, *mean in summarise_groups(
            ligands, nearest_centre(previous)
        ).collect():
            centres[cluster] = mean
        if np.abs(centres - previous).max() <= tolerance:
            return centres
    raise RuntimeError(
        f"the cluster centres have not settled after {max_passes} passes"
    )
