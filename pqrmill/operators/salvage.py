"""Convert structures after reordering their cores and renaming their ligand atoms."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pqrmill.operators.charges import CHARGE_KEY
from pqrmill.operators.conversion import Conversion
from pqrmill.operators.core_repair import ATOM
from pqrmill.particle import AMINE_SILICA, Particle
from pqrmill.scaling.copies import deduplicate_atoms
from pqrmill.scaling.groups import lookup_join
from pqrmill.sources.schemas import get_column_names
from pqrmill.storage import materialize

LIGAND_NAME = "ligand_name"
CORE_ORDER = "core_order"


def build_name_repairs(
    renamed_atoms: DataFrame, particle: Particle = AMINE_SILICA
) -> DataFrame:
    """Build `repaired_atoms` rows for renamed atoms that are in a ligand both before and after."""
    remains_ligand = particle.is_ligand() & particle.is_ligand("original_residue_name")
    repairs = renamed_atoms.filter(remains_ligand & (F.col("outcome") == "renamed"))
    old_cols = ("original_atom_name", "atom_id")
    new_cols = ("atom_name", "atom_id", "atom_pos")
    return repairs.select(*ATOM, F.lit(LIGAND_NAME), *old_cols, *new_cols).toDF(
        *get_column_names("repaired_atoms")
    )


def build_core_repairs(atoms: DataFrame, pairs: DataFrame) -> DataFrame:
    """Build `repaired_atoms` rows for all core atoms of structures fixed by `repair_cores`."""
    matched = lookup_join(atoms.select(*ATOM, "atom_id"), pairs.filter("rescued"), ATOM)
    old_cols = ("atom_name", "atom_id")
    new_cols = ("topology_name", "atomnr", "topology_pos")
    repairs = matched.select(*ATOM, F.lit(CORE_ORDER), *old_cols, *new_cols)
    return repairs.toDF(*get_column_names("repaired_atoms")).distinct()


def apply_repairs(atoms: DataFrame, repairs: DataFrame) -> DataFrame:
    """Apply repairs to each input row and add `former_name` for renamed ligand atoms.

    A core atom's new `atom_pos` may collide with that of a non-core atom. This is safe because
    conversion sorts the core separately from the other atoms.
    """
    updated_cols = ("atom_name", "atom_id", "atom_pos")
    updates = {name: F.coalesce(f"new_{name}", name) for name in updated_cols}
    updates["former_name"] = F.when(
        F.col("repair") == LIGAND_NAME, F.col("old_atom_name")
    )
    repaired = lookup_join(atoms, repairs, ATOM, "left").withColumns(updates)
    return repaired.select(*atoms.columns, "former_name")


def build_repaired_pqr_table(conversion: Conversion, entries: DataFrame) -> DataFrame:
    """Build the PQR table for a conversion of repaired atoms, materialized in scratch storage.

    Atoms are renamed to match the force field, but the topology may still use the former names.
    A topology charge for the former name therefore takes precedence.
    """
    columns = get_column_names("pqr_atoms")
    former_key = [*CHARGE_KEY[:-1], "former_name"]
    with_radii = conversion.sized_atoms(entries).select(*columns, *former_key)
    pqr_atoms = materialize(deduplicate_atoms(with_radii))
    former_charges = conversion.charges.toDF(*former_key, "former_charge")
    renamed = lookup_join(
        pqr_atoms.dropna(subset="former_name"), former_charges, former_key, "left"
    )
    updated = renamed.withColumn("charge", F.coalesce("former_charge", "charge"))
    not_renamed = pqr_atoms.filter(F.isnull("former_name")).select(*columns)
    return not_renamed.unionByName(materialize(updated.select(*columns)))


def count_repairs(repairs: DataFrame) -> DataFrame:
    """Count renamed ligand atoms per repaired structure and flag whether its core was repaired."""
    return repairs.groupBy("structure_id").agg(
        F.count_if(F.col("repair") == LIGAND_NAME).alias("n_renamed"),
        F.bool_or(F.col("repair") == CORE_ORDER).alias("core_repaired"),
    )
