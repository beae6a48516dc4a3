"""Validate structures against their topologies before conversion."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pqrmill.particle import AMINE_SILICA, DROPPED, PROTONATED, UNPROTONATED, Particle
from pqrmill.scaling.chunks import atom_chunk
from pqrmill.scaling.copies import (
    bit_mask,
    deduplicate_atoms,
    deduplicate_topology_atoms,
    bitmap_word_index,
)
from pqrmill.scaling.groups import fan_out_join, lookup_join

RESIDUE_KEY = ["structure_id", "residue_name", "residue_number"]


def _aggregate_position_bitmaps(
    atoms: DataFrame, particle: Particle, *extra_aggs: Column
) -> DataFrame:
    fingerprint = F.when(particle.is_core(), F.xxhash64("atom_pos", "atom_name")).alias(
        "fingerprint"
    )
    return atoms.groupBy(*RESIDUE_KEY, bitmap_word_index("atom_pos"), fingerprint).agg(
        F.bit_count(F.bit_or(bit_mask("atom_pos"))).alias("n_atoms"),
        F.min("atom_pos").alias("first_pos"),
        *extra_aggs,
    )


def _summary_aggregates() -> list[Column]:
    agg_funcs = {"n_atoms": F.sum, "first_pos": F.min, "fingerprint": F.bit_xor}
    return [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]


def summarise_parts(atoms: DataFrame, particle: Particle = AMINE_SILICA) -> DataFrame:
    """Compute partial `summarise_residues` aggregates per residue, `chunk` and `id_word`.

    `id_bits` is the word at index `id_word` in the bitmap of the core's atom ids.
    """
    core_id = F.max(F.when(particle.is_core(), F.col("atom_id"))).alias("core_id")
    return (
        _aggregate_position_bitmaps(atoms, particle, core_id)
        .groupBy(
            *RESIDUE_KEY,
            atom_chunk("first_pos"),
            bitmap_word_index("core_id").alias("id_word"),
        )
        .agg(*_summary_aggregates(), F.bit_or(bit_mask("core_id")).alias("id_bits"))
    )


def merge_partial_summaries(partial_summaries: DataFrame) -> DataFrame:
    """Merge partial summaries into one summary per residue."""
    return partial_summaries.groupBy(*RESIDUE_KEY).agg(*_summary_aggregates())


def summarise_residues(
    atoms: DataFrame, particle: Particle = AMINE_SILICA
) -> DataFrame:
    """Compute `n_atoms` and `first_pos` per residue in a single pass, ignoring duplicate rows.

    Core residues also get a `fingerprint`, the XOR of the 64-bit hashes of atom positions and
    names, so that cores can be compared without an atom-level join to the topology.
    """
    return merge_partial_summaries(_aggregate_position_bitmaps(atoms, particle))


def _summarise_particles(residues: DataFrame, particle: Particle) -> DataFrame:
    """Build each structure's `summary`: core size, core fingerprint and ligand counts by state."""
    state = F.when(particle.is_ligand(), particle.state(F.col("n_atoms")))
    summary = F.struct(
        F.sum(F.when(particle.is_core(), F.col("n_atoms"))).alias("n_core"),
        F.bit_xor("fingerprint").alias("fingerprint"),
        *(F.count_if(state == name).alias(name) for name in (PROTONATED, UNPROTONATED)),
    )
    return residues.groupBy("structure_id").agg(summary.alias("summary"))


def summarise_topologies(
    topology_atoms: DataFrame, particle: Particle = AMINE_SILICA
) -> DataFrame:
    """Build each topology's `expected` summary, which structures are validated against."""
    atoms = topology_atoms.select(
        "topology_id", "resname", "resnr", "atom_pos", "atomname"
    )
    residues = summarise_residues(
        atoms.toDF(*RESIDUE_KEY, "atom_pos", "atom_name"), particle
    )
    return _summarise_particles(residues, particle).toDF("topology_id", "expected")


def screen_structures(
    residues: DataFrame,
    manifest: DataFrame,
    topologies: DataFrame,
    particle: Particle = AMINE_SILICA,
) -> DataFrame:
    """Return one screening result per manifest row by comparing residue and topology summaries.

    `has_atoms`, `has_topology`, `core_mismatch` and `missing_template` are the validation flags.
    `n_convertible` counts the atoms in the core and in intact ligands.
    """

    def differs(field: str) -> Column:
        return ~F.col(f"summary.{field}").eqNullSafe(F.col(f"expected.{field}"))

    def lacks_template(state: str) -> Column:
        return (F.zeroifnull(f"summary.{state}") > 0) & (
            F.zeroifnull(f"expected.{state}") == 0
        )

    sizes = {
        "n_core": 1,
        PROTONATED: particle.protonated_size,
        UNPROTONATED: particle.unprotonated_size,
    }
    result_columns = {
        "has_atoms": F.isnotnull("summary"),
        "has_topology": F.isnotnull("expected"),
        "core_mismatch": differs("n_core") | differs("fingerprint"),
        "missing_template": lacks_template(PROTONATED) | lacks_template(UNPROTONATED),
        "n_convertible": sum(
            F.zeroifnull(f"summary.{field}") * n for field, n in sizes.items()
        ),
    }
    return (
        manifest.select("structure_id", "topology_id", "forcefield_id")
        .join(_summarise_particles(residues, particle), "structure_id", "left")
        .transform(lookup_join, topologies, ["topology_id"], "left")
        .withColumns(result_columns)
        .drop("summary", "expected")
    )


def rejection_reason() -> Column:
    """Return why a structure is rejected, or null if it is accepted.

    A structure without a screening result is rejected as `no_topology`.
    """
    return (
        F.when(~F.col("has_topology").eqNullSafe(True), "no_topology")
        .when(F.col("core_mismatch"), "core_mismatch")
        .when(F.col("missing_template"), "missing_template")
    )


def refused_structures(residues: DataFrame, screening_results: DataFrame) -> DataFrame:
    """Return the structures in `residues` that are rejected for conversion, with the `reason`."""
    screened = (
        residues.select("structure_id")
        .distinct()
        .join(screening_results, "structure_id", "left")
    )
    reasons = screened.select(
        "structure_id", "topology_id", rejection_reason().alias("reason")
    )
    return reasons.filter(F.isnotnull("reason"))


def find_misaligned_structures(
    atoms: DataFrame,
    manifest: DataFrame,
    topology_atoms: DataFrame,
    particle: Particle = AMINE_SILICA,
) -> DataFrame:
    """Return the structures whose core differs from their topology's, with the `topology_id`."""
    residues = summarise_residues(
        atoms.withColumn("residue_number", F.lit("")), particle
    )
    topologies = summarise_topologies(topology_atoms, particle)
    return (
        screen_structures(residues, manifest, topologies, particle)
        .filter("has_atoms AND has_topology AND core_mismatch")
        .select("structure_id", "topology_id")
    )


def find_core_mismatches(
    atoms: DataFrame,
    misaligned: DataFrame,
    topology_atoms: DataFrame,
    particle: Particle = AMINE_SILICA,
) -> DataFrame:
    """Return the core positions where `misaligned` structures differ from their topologies."""
    actual = deduplicate_atoms(
        lookup_join(atoms.filter(particle.is_core()), misaligned, ["structure_id"]),
        "topology_id",
        F.col("atom_name").alias("structure_name"),
    )
    topology_cores = topology_atoms.filter(particle.is_core("resname"))
    topology_names = deduplicate_topology_atoms(
        topology_cores, F.col("atomname").alias("topology_name")
    )
    expected = fan_out_join(misaligned, topology_names, "topology_id")
    return actual.join(
        expected, ["structure_id", "atom_pos", "topology_id"], "full"
    ).filter(~F.col("structure_name").eqNullSafe(F.col("topology_name")))


def residue_drop_reason(particle: Particle = AMINE_SILICA) -> Column:
    """Return why a residue with `n_atoms` atoms is dropped from all output, or null if kept."""
    wrong_size = particle.is_ligand() & (particle.state(F.col("n_atoms")) == DROPPED)
    other_residue = ~particle.is_core() & ~particle.is_ligand()
    return F.when(other_residue, "other_residue").when(wrong_size, "wrong_size")


def count_atom_outcomes(
    residues: DataFrame, screening_results: DataFrame, particle: Particle = AMINE_SILICA
) -> DataFrame:
    """Count each structure's atoms and residues by outcome: written, or the reason for dropping."""
    counts = residues.groupBy(
        "structure_id", residue_drop_reason(particle).alias("fault")
    ).agg(F.sum("n_atoms").alias("n_atoms"), F.count("*").alias("n_residues"))
    outcome = F.coalesce("fault", rejection_reason(), F.lit("written")).alias("fate")
    screened = counts.join(screening_results, "structure_id", "left")
    return screened.select("structure_id", outcome, "n_atoms", "n_residues")
