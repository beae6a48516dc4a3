"""Assign atomic charges by atom id for the core and by residue template for ligands."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pqrmill.functions.numbers import unique_value_or_null, is_finite
from pqrmill.operators.ligands import template_residues
from pqrmill.operators.screening import (
    RESIDUE_KEY,
    residue_drop_reason,
    summarise_parts,
)
from pqrmill.particle import AMINE_SILICA, CORE, PROTONATED, UNPROTONATED, Particle
from pqrmill.scaling.chunks import CHUNK_KEY, atom_chunk, find_array_index
from pqrmill.scaling.copies import WORD_BITS, bitmap_word_index
from pqrmill.scaling.groups import lookup_join

CHARGE_KEY = ["topology_id", "state", "charge_key"]

_LIGAND_STATES = (PROTONATED, UNPROTONATED)
_TYPES_PAGE_KIND = "types"
_PAGE_KEY = ["topology_id", "kind", "page"]


def build_charge_lookup(
    topology_atoms: DataFrame, particle: Particle = AMINE_SILICA
) -> DataFrame:
    """Return one row per `CHARGE_KEY` with a finite charge; `charge` is null if values conflict.

    For the `core` state, the key is the atom number of any topology atom. For a ligand state, it
    is an atom name from that state's template.
    """
    charged = topology_atoms.filter(is_finite("charge"))
    by_id = charged.select(
        "topology_id", F.lit(CORE), F.col("atomnr").cast("string"), "charge"
    )
    by_name = lookup_join(
        charged.filter(particle.is_ligand("resname")),
        template_residues(topology_atoms, particle),
        ["topology_id", "resnr"],
    ).select("topology_id", "state", "atomname", "charge")
    charges = by_id.union(by_name).toDF(*CHARGE_KEY, "charge")
    return charges.groupBy(*CHARGE_KEY).agg(
        unique_value_or_null("charge").alias("charge")
    )


def atomtype_by_position(
    topology_atoms: DataFrame, particle: Particle = AMINE_SILICA
) -> DataFrame:
    """Return the `atomtype` at each core position of every topology."""
    core_atoms = topology_atoms.filter(particle.is_core("resname"))
    return core_atoms.select("topology_id", "atom_pos", "atomtype")


def _build_lookup_pages(charges: DataFrame, atom_types: DataFrame) -> DataFrame:
    """Group lookup data into pages: bounded `entries` arrays of `number`, `name` and `charge`.

    Depending on its `kind`, a page holds the charges for one bitmap word of atom ids, one ligand
    template, or the atom types of one chunk.
    """
    is_core = F.col("state") == CORE
    key = F.col("charge_key")
    charges = charges.select(
        "topology_id",
        F.col("state").alias("kind"),
        F.when(is_core, key).cast("long").alias("number"),
        F.when(~is_core, key).alias("name"),
        "charge",
    ).withColumn("page", F.zeroifnull(bitmap_word_index("number")))
    atom_types = atom_types.select(
        "topology_id", F.lit(_TYPES_PAGE_KIND), atom_chunk(), "atom_pos", "atomtype"
    )
    return (
        charges.unionByName(
            atom_types.toDF(*_PAGE_KEY, "number", "name"), allowMissingColumns=True
        )
        .groupBy(*_PAGE_KEY)
        .agg(
            F.sort_array(F.collect_set(F.struct("number", "name", "charge"))).alias(
                "entries"
            )
        )
    )


def _get_required_pages(
    partial_summaries: DataFrame, residues: DataFrame, particle: Particle
) -> DataFrame:
    """Return the pages each chunk requires, with the `id_bits` or `ligands` to look up in them."""
    is_core = particle.is_core()
    kinds = F.when(is_core, F.array(F.lit(CORE), F.lit(_TYPES_PAGE_KIND)))
    kinds = kinds.otherwise(F.array(particle.state(F.col("n_atoms"))))
    page = F.when(F.col("kind") == _TYPES_PAGE_KIND, F.col("chunk")).otherwise(
        F.zeroifnull("id_word")
    )
    valid_residues = residues.filter(residue_drop_reason(particle).isNull()).select(
        *RESIDUE_KEY, "n_atoms"
    )
    return (
        partial_summaries.filter(is_core | particle.is_ligand())
        .drop("n_atoms")
        .transform(lookup_join, valid_residues, RESIDUE_KEY)
        .withColumn("kind", F.explode(kinds))
        .groupBy(*CHUNK_KEY, "kind", page.alias("page"))
        .agg(
            F.bit_or("id_bits").alias("id_bits"),
            F.collect_set(F.when(~is_core, F.col("residue_number"))).alias("ligands"),
        )
    )


def _build_chunk_lookups(required_pages: DataFrame, pages: DataFrame) -> DataFrame:
    """Collect the `ligands` and the entries (as parallel arrays) per chunk and page kind."""

    def is_required(entry: Column) -> Column:
        bit = F.getbit("id_bits", F.pmod(entry["number"], 2**WORD_BITS).cast("int"))
        return (F.col("kind") != CORE) | (bit == 1)

    def collect_sorted(kind: str, name: str) -> Column:
        arrays = F.collect_list(F.when(F.col("kind") == kind, F.col(name)))
        return F.sort_array(F.flatten(arrays)).alias(f"{kind}_{name}")

    def build_lookup_struct(kind: str) -> Column:
        entries = F.col(f"{kind}_entries")
        fields = (entries[name].alias(name) for name in ("number", "name", "charge"))
        return F.struct(F.col(f"{kind}_ligands").alias("ligands"), *fields).alias(kind)

    kinds = (CORE, _TYPES_PAGE_KIND, *_LIGAND_STATES)
    group_key = [*CHUNK_KEY, "topology_id", "forcefield_id"]
    return (
        lookup_join(required_pages, pages, _PAGE_KEY, "left")
        .select(
            *group_key,
            "kind",
            "ligands",
            F.filter("entries", is_required).alias("entries"),
        )
        .repartition(*CHUNK_KEY)
        .groupBy(*group_key)
        .agg(
            *(
                collect_sorted(kind, name)
                for kind in kinds
                for name in ("ligands", "entries")
            )
        )
        .select(
            *group_key, F.struct(*map(build_lookup_struct, kinds)).alias("_lookups")
        )
    )


def assign_charges(
    atoms: DataFrame,
    residues: DataFrame,
    accepted: DataFrame,
    charges: DataFrame,
    topology_atoms: DataFrame,
    particle: Particle = AMINE_SILICA,
    partial_summaries: DataFrame | None = None,
) -> DataFrame:
    """Return the core and intact-ligand atoms of accepted structures with their charges.

    `residues` summarises the atoms, `accepted` maps each structure to convert to its topology and
    force field, and `charges` comes from `build_charge_lookup`. Each atom gets those two ids plus
    `state`, `charge` and `lookup_name`, its force-field key: the atom type for core atoms and the
    atom name for ligand atoms. Duplicate rows are preserved.

    The atoms are shuffled once, by chunk, and each chunk is joined to all the lookup data it needs.
    That is derived from `summarise_parts`, which rescans the atoms unless its result is passed as
    `partial_summaries`.
    """
    partial_summaries = (
        summarise_parts(atoms, particle)
        if partial_summaries is None
        else partial_summaries
    )
    input_ids = accepted.select("structure_id", "topology_id", "forcefield_id")
    lookups = _build_chunk_lookups(
        lookup_join(
            _get_required_pages(partial_summaries, residues, particle),
            input_ids,
            ["structure_id"],
        ),
        _build_lookup_pages(charges, atomtype_by_position(topology_atoms, particle)),
    ).withColumnsRenamed({"structure_id": "_structure", "chunk": "_chunk"})
    same_chunk = (F.col("structure_id") == F.col("_structure")) & (
        atom_chunk() == F.col("_chunk")
    )

    is_core = particle.is_core()
    name = F.col("atom_name")
    lookup = F.col("_lookups")
    core_charge = F.get(
        lookup[CORE]["charge"],
        find_array_index(lookup[CORE]["number"], F.col("atom_id")),
    )
    atomtype = F.get(
        lookup[_TYPES_PAGE_KIND]["name"],
        find_array_index(lookup[_TYPES_PAGE_KIND]["number"], F.col("atom_pos")),
    )
    state = F.when(is_core, CORE)
    charge = F.when(is_core, core_charge)
    for kind in _LIGAND_STATES:
        has_state = F.array_contains(lookup[kind]["ligands"], F.col("residue_number"))
        index = (F.array_position(lookup[kind]["name"], name) - 1).cast("int")
        state = state.when(has_state, kind)
        charge = charge.when(has_state, F.get(lookup[kind]["charge"], index))
    lookup_name = F.when(is_core, atomtype).otherwise(name)
    return (
        atoms.filter((is_core | particle.is_ligand()) & F.isnotnull("residue_number"))
        .join(lookups.hint("merge"), same_chunk)
        .withColumns({"state": state, "charge": charge, "lookup_name": lookup_name})
        .filter(F.isnotnull("state"))
        .drop("_structure", "_chunk", "_lookups")
    )


def find_charge_conflicts(charges: DataFrame) -> DataFrame:
    """Return the atom numbers and template atom names with conflicting charges in a topology."""
    is_core = F.col("state") == CORE
    key = F.col("charge_key")
    return charges.filter(F.isnull("charge")).select(
        "topology_id",
        F.when(is_core, key).cast("long").alias("atom_id"),
        F.when(~is_core, F.col("state")).alias("state"),
        F.when(~is_core, key).alias("atom_name"),
        F.lit("conflicting_charge").alias("reason"),
    )
