"""Centroids, consecutive renumbering and summary statistics for residues of any type."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pqrmill.functions.numbers import finite_or_null
from pqrmill.functions.text import as_integer
from pqrmill.functions.vectors import AXES
from pqrmill.scaling.copies import deduplicate_atoms
from pqrmill.scaling.groups import lookup_join
from pqrmill.scaling.ordered import accumulate_by_order

MEASURES = (*AXES, "occupancy", "temperature")
# A theta sketch keeps 2 ** 14 hashes: exact below that count, with a 0.8 % standard error above.
SKETCH_BITS = 14


def _residue_no() -> Column:
    """Parse the residue number as an integer, or return null if it has an insertion code."""
    return as_integer(F.col("residue_number")).alias("residue_no")


def residue_means(atoms: DataFrame) -> DataFrame:
    """Average the finite values of each measure per structure and integer residue number."""
    return (
        deduplicate_atoms(atoms, _residue_no(), *MEASURES)
        .filter(F.isnotnull("residue_no"))
        .groupBy("structure_id", "residue_no")
        .agg(
            F.count("*").alias("n_atoms"),
            *(F.round(F.avg(finite_or_null(name)), 9).alias(name) for name in MEASURES),
        )
    )


def renumber_residues(atoms: DataFrame) -> DataFrame:
    """Return each atom with `mol`, the dense rank of its residue number within its structure."""
    join_key = ["structure_id", "residue_no"]
    residue_numbers = atoms.select("structure_id", _residue_no()).dropna().distinct()
    ranks = accumulate_by_order(
        residue_numbers, ["structure_id"], ["residue_no"], {"mol": F.lit(1)}
    )
    unique_atoms = deduplicate_atoms(atoms, "residue_number").select("*", _residue_no())
    return lookup_join(unique_atoms, ranks, join_key, "left").select(
        "structure_id", "atom_pos", "residue_number", "mol"
    )


def compute_residue_stats(atoms: DataFrame) -> DataFrame:
    """Count rows and estimate distinct atoms, residues and structures per residue name.

    Only sketches are shuffled, and they are unaffected by row order or duplicate rows.
    """

    def estimate_distinct(*columns: str) -> Column:
        return F.theta_sketch_estimate(
            F.theta_sketch_agg(F.xxhash64(*columns), SKETCH_BITS)
        )

    return atoms.groupBy("residue_name").agg(
        F.count("*").alias("n_rows"),
        estimate_distinct("structure_id", "atom_pos").alias("est_atoms"),
        estimate_distinct("structure_id", "residue_number").alias("est_residues"),
        estimate_distinct("structure_id").alias("est_structures"),
    )
