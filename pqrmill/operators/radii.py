"""Assign atomic radii from force-field entries and report their coverage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pqrmill.functions.numbers import unique_value_or_null
from pqrmill.particle import AMINE_SILICA, Particle
from pqrmill.scaling.copies import count_atoms
from pqrmill.scaling.groups import lookup_join
from pqrmill.storage import materialize

NAME_KEY = ["residue_name", "lookup_name"]
ENTRY_KEY = ["forcefield_id", *NAME_KEY]


def _build_radius_lookup(entries: DataFrame) -> DataFrame:
    """Return one row per `ENTRY_KEY`, with a null `radius` where its entries conflict."""
    renamed = entries.withColumnsRenamed(
        {"resname": "residue_name", "atom_name": "lookup_name"}
    )
    return renamed.groupBy(*ENTRY_KEY).agg(
        unique_value_or_null("radius").alias("radius")
    )


def assign_radii(
    charged_atoms: DataFrame, entries: DataFrame, particle: Particle = AMINE_SILICA
) -> DataFrame:
    """Add `radius` and `chain_id` to charged atoms, returning one row per input row."""
    with_radii = lookup_join(
        charged_atoms, _build_radius_lookup(entries), ENTRY_KEY, "left"
    )
    return with_radii.withColumn("chain_id", particle.chain())


def radii_digests(entries: DataFrame, particle: Particle = AMINE_SILICA) -> DataFrame:
    """Compute a `radii_digest` per force field over only the radii that can appear in a PQR file.

    The digest is unaffected by comments, line order, duplicate entries, charges and other residues.
    """
    used_radii = (
        _build_radius_lookup(entries)
        .filter(particle.is_core() | particle.is_ligand())
        .dropna()
    )
    digest = F.bit_xor(F.xxhash64(*NAME_KEY, F.col("radius").cast("string")))
    return used_radii.groupBy("forcefield_id").agg(digest.alias("radii_digest"))


def find_duplicate_entries(entries: DataFrame) -> DataFrame:
    """Return the names that a force field lists more than once, flagging conflicting radii."""
    entry_stats = entries.groupBy("forcefield_id", "resname", "atom_name").agg(
        F.count("*").alias("n_entries"),
        F.min("line_no").alias("first_line"),
        F.min("radius").alias("min_radius"),
        F.max("radius").alias("max_radius"),
        unique_value_or_null("radius").isNull().alias("conflicting"),
    )
    return entry_stats.filter(F.col("n_entries") > 1)


def find_radius_conflicts(entries: DataFrame) -> DataFrame:
    """Return the names for which a force field has more than one distinct radius."""
    conflicts = (
        find_duplicate_entries(entries).filter("conflicting").drop("conflicting")
    )
    return conflicts.withColumn("reason", F.lit("conflicting_radius"))


def find_missing_radii(charged_atoms: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the names without a radius, with the cause and affected atom and structure counts."""
    lookup = _build_radius_lookup(entries).withColumn("cause", F.lit("conflicting"))
    missing = (
        lookup_join(
            charged_atoms.filter(F.isnotnull("forcefield_id")),
            lookup,
            ENTRY_KEY,
            "left",
        )
        .filter(F.isnull("radius"))
        .fillna({"cause": "absent"})
    )
    return (
        count_atoms(missing, [*ENTRY_KEY, "cause", "structure_id"])
        .groupBy(*ENTRY_KEY, "cause")
        .agg(F.sum("n_atoms").alias("n_atoms"), F.count("*").alias("n_structures"))
    )


def forcefield_sweep(charged_atoms: DataFrame, entries: DataFrame) -> DataFrame:
    """Report how each structure's radii would change under each force field.

    Atoms are pre-aggregated to counts per name and inner-joined to each force field's entries.
    The number of missing radii is then derived from the structure's totals.
    """
    lookup = _build_radius_lookup(entries).dropna()
    counts = count_atoms(charged_atoms, ["structure_id", *ENTRY_KEY])
    name_counts = materialize(
        lookup_join(counts, lookup, ENTRY_KEY, "left").drop("forcefield_id")
    )
    n_atoms = F.col("n_atoms")
    current_radius = F.col("radius")
    trial_radius = F.col("trial")

    def count_atoms_if(condition: Column) -> Column:
        return F.sum(F.when(condition, n_atoms).otherwise(0))

    coverage = (
        lookup_join(name_counts, lookup.withColumnRenamed("radius", "trial"), NAME_KEY)
        .groupBy("structure_id", "forcefield_id")
        .agg(
            F.sum(n_atoms).alias("n_covered"),
            (F.sum(n_atoms * trial_radius) / F.sum(n_atoms)).alias("mean_radius"),
            count_atoms_if(current_radius == trial_radius).alias("n_same"),
            count_atoms_if(current_radius.isNull()).alias("n_gained"),
            F.round(F.max(F.abs(trial_radius - current_radius)), 6).alias("max_change"),
        )
    )
    # The set of force fields is fixed, and the report needs a row for each of them.
    forcefield_ids = entries.agg(F.collect_set("forcefield_id")).scalar()
    combinations = (
        name_counts.groupBy("structure_id")
        .agg(
            F.sum(n_atoms).alias("n_atoms"),
            count_atoms_if(current_radius.isNotNull()).alias("n_sized"),
        )
        .withColumn("catalogue", forcefield_ids)
        .withColumn("forcefield_id", F.explode("catalogue"))
    )
    return combinations.join(
        coverage, ["structure_id", "forcefield_id"], "left"
    ).select(
        "structure_id",
        "forcefield_id",
        (n_atoms - F.zeroifnull("n_covered")).alias("n_missing"),
        "mean_radius",
        (F.col("n_sized") - F.zeroifnull("n_same") + F.zeroifnull("n_gained")).alias(
            "n_changed"
        ),
        "max_change",
    )
