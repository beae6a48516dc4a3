"""Compute the screened electrostatic potential at amine groups.

Space is partitioned into large *blocks*. Each target (an amine nitrogen) is assigned to the few
blocks within its structure's cutoff, and only these assignments and the source charges are
shuffled. Within a block, the charges of each small cube form a *cluster*. Subject to its error
budget, a target skips the weakest clusters and approximates others by a multipole expansion (far
field). Only the remaining charges are summed pairwise (near field).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pqrmill.functions import multipoles
from pqrmill.functions.multipoles import N_MOMENTS
from pqrmill.functions.vectors import AXES, Vector, has_finite_position
from pqrmill.particle import AMINE_SILICA, Particle
from pqrmill.scaling.chunks import deduplicate_in_chunks
from pqrmill.scaling.groups import lookup_join, spread
from pqrmill.scaling.spatial import CELL, CELL_KEY, POINT_KEY, cell_index
from pqrmill.storage import materialize, materialize_all

# The Bjerrum and Debye lengths of water with about 0.15 molar salt, in angstroms.
BJERRUM_LENGTH = 7.0
DEBYE_LENGTH = 8.0
# Shorter interatomic distances are clamped to this value.
MIN_DISTANCE = 1.0
MIN_CUTOFF = 32.0
BLOCK_EDGE = 128.0
CLUSTER_EDGE = 16.0
# A multipole expansion does not pay off for clusters with fewer charges.
MIN_CLUSTER_SIZE = 32
# Tiles with at most this many charges are not worth clustering and are summed pairwise.
SMALL_SOURCE_COUNT = 256
# A block of silica fits in one part. Denser blocks are split by hash and their potentials summed.
SOURCES_PER_PART = 150_000
TARGETS_PER_BATCH = 32_768

# Terms are quantized to multiples of this value, so that sums do not depend on row order.
_RESOLUTION = 2.0**-24


class Interactions(NamedTuple):
    """Near-field target-charge `pairs` and `far`-field target-cluster interactions.

    Each far-field row holds the `term` from its multipole expansion. Both DataFrames are much
    larger than the input atoms and should be aggregated in the tasks that produce them.
    """

    pairs: DataFrame
    far: DataFrame


def _block_index(coordinate: Column) -> Column:
    """Return the block index, with the origin mid-block so small structures mostly fit in one."""
    return cell_index(coordinate + BLOCK_EDGE / 2, BLOCK_EDGE)


def _blocks(sources: DataFrame) -> DataFrame:
    """Compute the count, maximum magnitude and bounding box of the charges in each block."""
    return sources.groupBy(*CELL_KEY).agg(
        F.count("*").alias("n_charges"),
        F.ceil(F.count("*") / SOURCES_PER_PART).alias("n_parts"),
        F.max(F.abs("charge")).alias("strongest"),
        *Vector(*map(F.min, AXES)).alias("low_"),
        *Vector(*map(F.max, AXES)).alias("high_"),
    )


def _assign_targets_to_blocks(
    amines: DataFrame, blocks: DataFrame, tolerance: float
) -> DataFrame:
    """Return a `visitor` struct with error budgets for each target and block within its cutoff.

    Charges beyond the cutoff contribute less than a quarter of `tolerance` in total, even if they
    all have the same sign. Another quarter is budgeted for skipped clusters (`for_neglect`). The
    remaining half covers multipole truncation (`for_series`) and goes mostly to the nearest blocks.
    """
    amplitude = F.sum("n_charges") * F.max("strongest") * BJERRUM_LENGTH / MIN_CUTOFF
    cutoff = F.greatest(
        DEBYE_LENGTH * F.log1p(4 * amplitude / tolerance), F.lit(MIN_CUTOFF)
    )
    extents = blocks.groupBy("structure_id").agg(
        cutoff.alias("reach"),
        *(F.min(name).alias(f"first_{name}") for name in CELL),
        *(F.max(name).alias(f"last_{name}") for name in CELL),
    )
    targets = lookup_join(amines, extents, ["structure_id"])
    position = Vector.named()
    for name, coord in zip(CELL, position):
        first = F.greatest(_block_index(coord - F.col("reach")), f"first_{name}")
        last = F.least(_block_index(coord + F.col("reach")), f"last_{name}")
        targets = targets.withColumn(
            name, F.explode(F.when(first <= last, F.sequence(first, last)))
        )
    axis_gaps = zip(Vector.named("low_") - position, position - Vector.named("high_"))
    gap = Vector(*(F.greatest(*pair, F.lit(0.0)) for pair in axis_gaps)).length()
    weight = F.ceil(2**20 * F.pow(1 + gap / MIN_CUTOFF, -4))
    window = Window.partitionBy(*POINT_KEY)
    target = F.struct(
        "atom_pos",
        "ligand",
        *AXES,
        (tolerance / 4 / F.sum("n_parts").over(window)).alias("for_neglect"),
        (tolerance / 2 * weight / F.sum(weight * F.col("n_parts")).over(window)).alias(
            "for_series"
        ),
    )
    return (
        lookup_join(targets, blocks, CELL_KEY)
        .filter(gap <= F.col("reach"))
        .select(*CELL_KEY, "n_parts", target.alias("visitor"))
    )


def _build_interaction_tiles(atoms: DataFrame, tolerance: float) -> DataFrame:
    """Pair each part of a block's `sources` with each batch of its targets (`visitors`)."""
    block_columns = dict(zip(CELL, map(_block_index, Vector.named())))
    sources = atoms.filter(F.col("charge") != 0).withColumns(block_columns)
    blocks = materialize(_blocks(sources))
    key = [*CELL_KEY, "part"]
    targets, dense_blocks = materialize_all(
        _assign_targets_to_blocks(atoms.filter("is_amine"), blocks, tolerance),
        blocks.filter("n_parts > 1").select(*CELL_KEY, "n_parts"),
    )
    source_parts = (
        lookup_join(sources, dense_blocks, CELL_KEY, "left")
        .withColumn("part", F.zeroifnull(F.pmod(F.xxhash64("atom_pos"), "n_parts")))
        .repartition(*key)
        .groupBy(*key)
        .agg(
            F.sort_array(F.collect_list(F.struct(*AXES, "charge", "ligand"))).alias(
                "sources"
            )
        )
    )
    batch_counts = targets.groupBy(*CELL_KEY).agg(
        F.ceil(F.count("*") / TARGETS_PER_BATCH).alias("shares")
    )
    target_batches = (
        lookup_join(targets, batch_counts, CELL_KEY)
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("n_parts") - 1)))
        .groupBy(*key, F.pmod(F.xxhash64("visitor.atom_pos"), "shares").alias("share"))
        .agg(F.sort_array(F.collect_list("visitor")).alias("visitors"))
    )
    return target_batches.join(source_parts.hint("merge"), key)


def _to_coordinate_array(atoms: pa.StructArray) -> np.ndarray:
    return np.array([atoms.field(axis).to_numpy() for axis in AXES])


def _iter_slices(count: int, size: int) -> Iterator[slice]:
    return (slice(start, start + size) for start in range(0, count, size))


def _select_within_budget(costs: np.ndarray, budgets: pa.Array) -> np.ndarray:
    """Return a mask of the smallest costs in each row whose sum stays within the row's budget."""
    sorted_costs = np.sort(costs, axis=1)
    within_budget = sorted_costs.cumsum(axis=1) <= budgets.to_numpy()[:, None]
    return costs < np.where(within_budget, np.inf, sorted_costs).min(
        axis=1, keepdims=True
    )


class _InteractionTile:
    """Sources sorted by cluster, with `near`- and `far`-field cluster masks for each target.

    Cluster `centres`, source `offsets` from them and target positions (`places`) are in Debye
    lengths.
    """

    def __init__(self, sources: pa.StructArray, visitors: pa.StructArray):
        cells = np.floor(_to_coordinate_array(sources) / CLUSTER_EDGE)
        order = np.lexsort(cells)
        is_start = np.append(True, np.diff(cells[:, order]).any(axis=0))
        self.sources = sources.take(order)
        self.visitors = visitors
        self.starts = np.flatnonzero(is_start)
        self.cluster = is_start.cumsum() - 1
        self.charges = self.sources.field("charge").to_numpy()
        self.centres = (cells[:, order[self.starts]] + 0.5) * (
            CLUSTER_EDGE / DEBYE_LENGTH
        )
        self.offsets = (
            _to_coordinate_array(self.sources) / DEBYE_LENGTH
            - self.centres[:, self.cluster]
        )
        self.places = _to_coordinate_array(visitors) / DEBYE_LENGTH
        self.near, self.far = map(np.concatenate, zip(*self._choices()))

    def _own_clusters(self) -> np.ndarray:
        ligands = self.visitors.field("ligand")
        has_ligand = np.zeros((len(ligands) + 1, len(self.starts)), bool)
        ligand_idx = pc.index_in(self.sources.field("ligand"), ligands).fill_null(
            len(ligands)
        )
        has_ligand[ligand_idx.to_numpy(), self.cluster] = True
        return has_ligand[pc.index_in(ligands, ligands).to_numpy()]

    def _choices(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        lengths = np.linalg.norm(self.offsets, axis=0)
        radius = np.maximum.reduceat(lengths, self.starts)
        weight = np.bincount(
            self.cluster, multipoles.truncation_weight(self.charges, lengths)
        )
        abs_charge = np.bincount(self.cluster, np.abs(self.charges))
        is_large = np.bincount(self.cluster) >= MIN_CLUSTER_SIZE
        can_expand = (
            is_large & (radius <= multipoles.MAX_RADIUS) & ~self._own_clusters()
        )
        scale = BJERRUM_LENGTH / DEBYE_LENGTH
        min_gap = MIN_DISTANCE / DEBYE_LENGTH
        for rows in _iter_slices(len(self.visitors), 64):
            budgets = self.visitors[rows]
            distance = np.linalg.norm(
                self.places[:, rows, None] - self.centres[:, None], axis=0
            )
            gap = np.maximum(distance - radius, min_gap)
            included = ~_select_within_budget(
                scale * abs_charge * np.exp(-gap) / gap, budgets.field("for_neglect")
            )
            candidates = _, cluster = np.nonzero(
                included & can_expand[rows] & (gap > min_gap)
            )
            error = np.full(distance.shape, np.inf)
            error[candidates] = multipoles.truncation_error_bound(
                weight[cluster], radius[cluster], distance[candidates]
            )
            is_far = _select_within_budget(scale * error, budgets.field("for_series"))
            yield included & ~is_far, is_far


def _iter_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Scalar, _InteractionTile]]:
    for batch in batches:
        for structure_id, sources, targets in zip(*batch.columns):
            yield structure_id, _InteractionTile(sources.values, targets.values)


def _near_field_clusters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each cluster's `sources` with the targets (`visitors`) that need a pairwise sum."""

    def to_list_array(values: pa.Array, starts: np.ndarray) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            np.append(starts, len(values)).astype(np.int32), values
        )

    for structure_id, tile in _iter_tiles(batches):
        clusters = to_list_array(tile.sources, tile.starts)
        near_ids = np.flatnonzero(tile.near.any(axis=0))
        for chunk in _iter_slices(len(near_ids), 16):
            cluster_idx, target_idx = np.nonzero(tile.near[:, near_ids[chunk]].T)
            starts = np.flatnonzero(np.diff(cluster_idx, prepend=-1))
            yield pa.record_batch(
                {
                    "structure_id": pa.repeat(structure_id, len(starts)),
                    "sources": clusters.take(near_ids[chunk]),
                    "visitors": to_list_array(tile.visitors.take(target_idx), starts),
                }
            )


def _far_field_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one multipole `term` for each far-field target-cluster pair."""
    for structure_id, tile in _iter_tiles(batches):
        moments = np.zeros((len(tile.starts), N_MOMENTS))
        far_sources = np.flatnonzero(tile.far.any(axis=0)[tile.cluster])
        for chunk in map(far_sources.__getitem__, _iter_slices(len(far_sources), 4096)):
            clusters, starts = np.unique(tile.cluster[chunk], return_index=True)
            terms = (
                multipoles.compute_source_moments(tile.offsets[:, chunk])
                * tile.charges[chunk]
            )
            moments[clusters] += np.add.reduceat(terms, starts, axis=1).T
        far_pairs = np.flatnonzero(tile.far)
        for chunk in _iter_slices(len(far_pairs), 4096):
            targets, clusters = np.divmod(far_pairs[chunk], len(tile.starts))
            terms = multipoles.compute_potential_terms(
                tile.places[:, targets] - tile.centres[:, clusters]
            )
            yield pa.record_batch(
                {
                    "structure_id": pa.repeat(structure_id, len(targets)),
                    "atom_pos": tile.visitors.field("atom_pos").take(targets),
                    "term": np.einsum("vm,mv->v", moments[clusters], terms),
                }
            )


def build_interactions(atoms: DataFrame, tolerance: float) -> Interactions:
    """Build the near- and far-field interactions of each `is_amine` atom within its structure.

    Half of the tolerance is budgeted for omitted charges and half for multipole truncation. A
    cluster containing atoms of the target's own `ligand` is never treated as far field, because
    those atoms must be excluded from the sum.
    """
    tiles = _build_interaction_tiles(atoms, tolerance)
    is_small = F.size("sources") <= SMALL_SOURCE_COUNT
    small_tiles = tiles.filter(is_small).select("structure_id", "sources", "visitors")
    large_tiles = spread(tiles.filter(~is_small), *CELL_KEY, "part", "share").select(
        *small_tiles.columns
    )
    pairs = (
        small_tiles.unionByName(
            large_tiles.mapInArrow(_near_field_clusters, small_tiles.schema)
        )
        .select("structure_id", "sources", F.inline("visitors"))
        .select(*POINT_KEY, "ligand", *AXES, F.explode("sources").alias("source"))
    )
    return Interactions(
        pairs.filter(~F.col("ligand").eqNullSafe(F.col("source.ligand"))),
        large_tiles.mapInArrow(
            _far_field_terms, atoms.select(*POINT_KEY, F.lit(0.0).alias("term")).schema
        ),
    )


def _pair_term() -> Column:
    distance = F.greatest(
        (Vector.named() - Vector.named("source.")).length(), F.lit(MIN_DISTANCE)
    )
    return (
        F.col("source.charge")
        * F.exp(-distance / DEBYE_LENGTH)
        * DEBYE_LENGTH
        / distance
    )


def amine_potential(
    charged_atoms: DataFrame, particle: Particle = AMINE_SILICA, tolerance: float = 0.01
) -> DataFrame:
    """Compute the Debye-Huckel potential at each amine nitrogen from charges outside its ligand.

    The unit is kT per elementary charge, and the error is at most `tolerance`. In dense matter only
    charges within about 40 angstroms are summed pairwise, regardless of structure size. Blocks with
    many targets are split across as many tasks as needed to limit skew.
    """
    ligand = F.when(particle.is_ligand(), F.col("residue_number")).alias("ligand")
    is_amine = particle.is_ligand() & (F.col("atom_name") == particle.amine_atom)
    valid_atoms = charged_atoms.filter(has_finite_position()).withColumn(
        "is_amine", is_amine
    )
    projected = valid_atoms.select(
        *POINT_KEY, ligand, "is_amine", "state", "charge", *AXES
    )
    atoms = materialize(deduplicate_in_chunks(projected).drop("chunk"))
    interactions = build_interactions(atoms, tolerance)
    terms = interactions.pairs.select(
        *POINT_KEY, _pair_term().alias("term")
    ).unionByName(interactions.far)
    quantized = F.rint(F.col("term") * (BJERRUM_LENGTH / DEBYE_LENGTH / _RESOLUTION))
    potentials = terms.groupBy(*POINT_KEY).agg(
        (F.sum(quantized) * _RESOLUTION).alias("potential")
    )
    ligand_counts = atoms.groupBy("structure_id", "ligand").agg(
        F.count("charge").alias("n_own")
    )
    totals = ligand_counts.groupBy("structure_id").agg(
        F.sum("n_own").alias("n_charged")
    )
    return (
        lookup_join(atoms.filter("is_amine"), ligand_counts, ["structure_id", "ligand"])
        .transform(lookup_join, totals, ["structure_id"])
        .join(potentials, POINT_KEY, "left")
        .select(
            *POINT_KEY,
            F.col("ligand").alias("residue_number"),
            "state",
            (F.col("n_charged") - F.col("n_own")).alias("n_sources"),
            F.zeroifnull("potential").alias("potential"),
        )
    )
