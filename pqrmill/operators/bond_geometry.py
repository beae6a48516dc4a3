"""Bond lengths, angles and torsions of topologies, measured in the structures that use them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pqrmill.functions.numbers import is_finite
from pqrmill.functions.vectors import AXES, Vector, round_for_comparison
from pqrmill.graph.paths import sum_weights_from_roots
from pqrmill.scaling.columns import with_columns_once
from pqrmill.scaling.groups import lookup_join

# Valid range of bond lengths, in angstroms.
MIN_BOND_LENGTH = 0.7
MAX_BOND_LENGTH = 2.2
# Approximate percentiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def _step(start: str, end: str) -> Vector:
    return Vector.named(f"{end}_") - Vector.named(f"{start}_")


def _bond_length() -> Column:
    return round_for_comparison(_step("ai", "aj").length())


def broken_bonds(bonds: DataFrame) -> DataFrame:
    """Return the bonds that are too short or too long, given bonds with atom coordinates."""
    length = F.col("length")
    problem = F.when(length < MIN_BOND_LENGTH, "short").when(
        length > MAX_BOND_LENGTH, "long"
    )
    lengths_df = bonds.select(
        "structure_id", "term_no", "ai", "aj", _bond_length().alias("length")
    )
    return lengths_df.withColumn("problem", problem).filter(F.isnotnull("problem"))


def bond_length_quantiles(bonds: DataFrame) -> DataFrame:
    """Compute the count and three quantiles of the measured bond lengths per atom type pair."""
    type_cols = ("ai_atom.atomtype", "aj_atom.atomtype")
    probabilities = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    quantiles = F.percentile_approx(
        _bond_length(), list(probabilities.values()), QUANTILE_ACCURACY
    )
    return bonds.groupBy(
        F.least(*type_cols).alias("type_a"), F.greatest(*type_cols).alias("type_b")
    ).agg(
        F.count("*").alias("n"),
        *(quantiles[i].alias(name) for i, name in enumerate(probabilities)),
    )


def bond_angle_stats(angles: DataFrame) -> DataFrame:
    """Compute the mean and range of the measured angles per topology and atom type triple."""
    end_types = ("ai_atom.atomtype", "ak_atom.atomtype")
    bond_vectors = (_step("aj", "ai"), _step("aj", "ak"))
    for vector in bond_vectors:
        angles = angles.filter((vector.x != 0) | (vector.y != 0) | (vector.z != 0))
    return (
        angles.withColumn("angle", bond_vectors[0].angle(bond_vectors[1]))
        .groupBy(
            "topology_id",
            F.least(*end_types).alias("end_a"),
            F.col("aj_atom.atomtype").alias("centre_type"),
            F.greatest(*end_types).alias("end_b"),
        )
        .agg(
            F.count("*").alias("n"),
            F.avg("angle").alias("mean_angle"),
            F.min("angle").alias("min_angle"),
            F.max("angle").alias("max_angle"),
        )
    )


def torsion_states(dihedrals: DataFrame, trans_threshold: float = 120.0) -> DataFrame:
    """Count the trans, gauche plus and gauche minus states per topology and dihedral name."""
    b1 = _step("ai", "aj")
    b2 = _step("aj", "ak")
    b3 = _step("ak", "ah")
    normal1, normal2 = b1.cross(b2), b2.cross(b3)
    geometry_cols = {
        "least_normal": round_for_comparison(
            F.least(normal1.length(), normal2.length())
        ),
        "angle": round_for_comparison(normal1.angle(normal2)),
        "side": round_for_comparison(b1.dot(normal2)),
    }
    is_trans = F.col("angle") > trans_threshold
    is_plus = F.col("side") >= 0
    return (
        with_columns_once(dihedrals, geometry_cols)
        .filter(F.col("least_normal") > 0)
        .groupBy("topology_id", "name")
        .agg(
            F.count_if(is_trans).alias("n_trans"),
            F.count_if(~is_trans & is_plus).alias("n_plus"),
            F.count_if(~is_trans & ~is_plus).alias("n_minus"),
        )
    )


def deduplicate_bonds(terms: DataFrame) -> DataFrame:
    """Deduplicate bonds by topology and unordered atom pair, keeping the lowest `term_no`."""
    atom_pair = (F.least("ai", "aj").alias("ai"), F.greatest("ai", "aj").alias("aj"))
    bonds = terms.filter(F.col("kind") == "bond").groupBy(
        "topology_id", "kind", *atom_pair
    )
    return bonds.agg(F.min("term_no").alias("term_no"))


def periodic_boxes(manifest: DataFrame) -> DataFrame:
    """Return the `box_edge` of each structure that has a periodic box."""
    periodic_df = manifest.filter(is_finite("box_edge") & (F.col("box_edge") > 0))
    return periodic_df.select("structure_id", "box_edge")


def unwrap_molecules(bonds: DataFrame, manifest: DataFrame) -> DataFrame:
    """Shift atoms by whole box lengths so that no molecule is split across a periodic boundary.

    Expects deduplicated bonds with atom coordinates. The first atom of each molecule is the fixed
    root, and every other atom is unwrapped relative to its predecessor on a shortest path from it.
    """
    box_edge = F.col("box_edge")
    shift_cols = [f"shift_{axis}" for axis in AXES]

    def build_edge(start: str, end: str) -> Column:
        crossings = (
            F.floor(delta / box_edge + 0.5).cast("double")
            for delta in _step(end, start)
        )
        return F.struct(
            F.col(f"{start}_atom.atom_pos").alias("node"),
            F.col(f"{end}_atom.atom_pos").alias("neighbour"),
            *Vector(*crossings).alias("shift_"),
            *Vector.named(f"{start}_").alias(),
        )

    edges = lookup_join(bonds, periodic_boxes(manifest), ["structure_id"]).select(
        F.col("structure_id").alias("graph"),
        "box_edge",
        F.inline(F.array(build_edge("ai", "aj"), build_edge("aj", "ai"))),
    )
    atoms = sum_weights_from_roots(edges, shift_cols, keep=["box_edge", *AXES])
    shift = Vector.named("shift_")
    unwrapped = Vector(
        *(F.round(coord + n * box_edge, 6) for coord, n in zip(Vector.named(), shift))
    )
    return atoms.select(
        F.col("graph").alias("structure_id"),
        F.col("node").alias("atom_pos"),
        F.col("root").alias("root_pos"),
        *unwrapped.alias(),
        (shift.dot(shift) > 0).alias("moved"),
    )
