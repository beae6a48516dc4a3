"""Electrostatic summaries for validating converted structures before running a solver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pqrmill.functions.numbers import total
from pqrmill.functions.vectors import AXES, Vector, has_finite_position
from pqrmill.particle import AMINE_SILICA, CORE, PROTONATED, UNPROTONATED, Particle
from pqrmill.scaling.copies import deduplicate_atoms
from pqrmill.scaling.groups import lookup_join
from pqrmill.scaling.ordered import accumulate_by_order
from pqrmill.storage import materialize


def net_charge(
    charged_atoms: DataFrame,
    particle: Particle = AMINE_SILICA,
    tolerance: float = 0.001,
) -> DataFrame:
    """Sum each structure's charges; `plausible` means none is null and the total is an integer."""
    state = F.col("state")
    charge = F.col("charge")
    net = F.col("net_charge")
    ligand_sizes = {
        PROTONATED: particle.protonated_size,
        UNPROTONATED: particle.unprotonated_size,
    }
    totals = (
        deduplicate_atoms(charged_atoms, "state", "charge")
        .groupBy("structure_id")
        .agg(
            total(F.when(state == CORE, charge)).alias("core_charge"),
            total(F.when(state != CORE, charge)).alias("ligand_charge"),
            total(charge).alias("net_charge"),
            *(
                (F.count_if(state == name) / size).cast("long").alias(f"n_{name}")
                for name, size in ligand_sizes.items()
            ),
            F.count_if(charge.isNull()).alias("n_uncharged"),
        )
    )
    is_integer = F.round(F.abs(net - F.rint(net)), 6) <= tolerance
    return totals.withColumn("plausible", (F.col("n_uncharged") == 0) & is_integer)


def dipole_moment(charged_atoms: DataFrame) -> DataFrame:
    """Compute each structure's dipole moment about its centroid.

    Positions are first taken relative to one of the structure's own atoms, which avoids
    catastrophic cancellation when the structure is far from the origin.
    """
    charge = F.col("charge")
    valid_atoms = charged_atoms.filter(charge.isNotNull() & has_finite_position())
    atoms = materialize(deduplicate_atoms(valid_atoms, "charge", *AXES))
    origins = atoms.groupBy("structure_id").agg(
        *Vector(*(F.min_by(axis, "atom_pos") for axis in AXES)).alias("origin_")
    )
    atoms = lookup_join(atoms, origins, ["structure_id"])
    offsets = Vector.named() - Vector.named("origin_")
    dipole = Vector(
        *(F.sum(charge * offset) - F.sum(charge) * F.avg(offset) for offset in offsets)
    )
    return atoms.groupBy("structure_id").agg(
        F.count("*").alias("n_atoms"),
        *Vector(*(F.round(component, 9) for component in dipole)).alias("d"),
        F.round(dipole.length(), 9).alias("magnitude"),
    )


def solver_box(
    sized_atoms: DataFrame,
    spacing: float = 0.5,
    margin: float = 10.0,
    per: str = "structure_id",
) -> DataFrame:
    """Compute each group's bounding box and the grid dimensions that cover it with a margin."""
    radius = F.coalesce("radius", F.lit(0.0))
    bounds, grid_dims = [], {}
    for axis in AXES:
        min_col, max_col = f"{axis}_min", f"{axis}_max"
        bounds.append(F.round(F.min(F.col(axis) - radius), 6).alias(min_col))
        bounds.append(F.round(F.max(F.col(axis) + radius), 6).alias(max_col))
        grid_dims[f"n{axis}"] = F.ceil(
            F.round(F.col(max_col) - F.col(min_col) + 2 * margin, 6) / spacing + 1
        )
    return (
        sized_atoms.filter(has_finite_position())
        .groupBy(per)
        .agg(*bounds)
        .withColumns(grid_dims)
    )


def radial_charge_profile(charged_atoms: DataFrame) -> DataFrame:
    """Compute shell and cumulative charge per one-angstrom shell around each core's centroid."""
    atoms = materialize(
        deduplicate_atoms(
            charged_atoms.filter(has_finite_position()), "state", "charge", *AXES
        )
    )
    centroids = (
        atoms.filter(F.col("state") == CORE)
        .groupBy("structure_id")
        .agg(*Vector(*map(F.avg, AXES)).alias("centre_"))
    )
    shell = F.floor(Vector.named().distance(Vector.named("centre_"))).alias("shell")
    shells = (
        lookup_join(atoms, centroids, ["structure_id"])
        .groupBy("structure_id", shell)
        .agg(
            F.count("*").alias("n_atoms"), F.zeroifnull(F.sum("charge")).alias("charge")
        )
    )
    profile = accumulate_by_order(
        shells, ["structure_id"], ["shell"], {"inside": F.col("charge")}
    )
    return profile.select(
        "structure_id",
        "shell",
        "n_atoms",
        F.round("charge", 6).alias("shell_charge"),
        F.round("inside", 6).alias("enclosed_charge"),
    )
