"""Resolve the atom numbers of bonded terms, derive term names and attach atom coordinates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pqrmill.functions.numbers import unique_value_or_null
from pqrmill.functions.vectors import AXES, has_finite_position
from pqrmill.scaling.chunks import CHUNK_KEY, atom_chunk, find_array_index
from pqrmill.scaling.columns import with_columns_once
from pqrmill.scaling.copies import deduplicate_rows, deduplicate_terms
from pqrmill.scaling.groups import lookup_join, union_all
from pqrmill.scaling.ordered import chunk_of
from pqrmill.sources.records import any_null
from pqrmill.storage import materialize

SLOTS = ("ai", "aj", "ak", "ah")
ARITY = {"bond": 2, "angle": 3, "dihedral": 4}
TERM_KEY = ["topology_id", "kind", "term_no"]
TOPOLOGY_CHUNK_KEY = ["topology_id", "chunk"]


def arity() -> Column:
    """Return the number of atom slots used by the term's kind, or null for unknown kinds."""
    return F.coalesce(*(F.when(F.col("kind") == kind, n) for kind, n in ARITY.items()))


def build_atom_lookup(topology_atoms: DataFrame, *extra_keys: str) -> DataFrame:
    """Build a lookup table with one `atom` struct per topology and atom number.

    `atom.atom_pos` is null if several atoms share the number. `extra_keys` are additional grouping
    columns to retain; they must be determined by the atom number.
    """
    string_fields = (F.min(name).alias(name) for name in ("atomname", "atomtype"))
    atom = F.struct(
        unique_value_or_null("atom_pos").alias("atom_pos"), *string_fields
    ).alias("atom")
    return topology_atoms.groupBy("topology_id", *extra_keys, "atomnr").agg(atom)


def resolve_terms(kind: str, terms: DataFrame, atom_lookup: DataFrame) -> DataFrame:
    """Resolve the atom numbers of terms of the given kind, using one join per slot.

    Adds a `<slot>_atom` struct per slot, the term's `name` (e.g. `C1-C2-C3`) and `unresolved`,
    the reason for a null name: an atom number matches either no atom or several.
    """
    slots = SLOTS[: ARITY[kind]]
    terms = terms.filter(F.col("kind") == kind)
    for slot in slots:
        atoms = atom_lookup.toDF("topology_id", slot, f"{slot}_atom")
        terms = lookup_join(terms, atoms, ["topology_id", slot], "left")
    return _with_names(terms, slots)


def _with_names(terms: DataFrame, slots: Sequence[str]) -> DataFrame:
    is_unknown, is_ambiguous = (
        any_null(f"{slot}_{suffix}" for slot in slots)
        for suffix in ("atom", "atom.atom_pos")
    )
    name = F.concat_ws("-", *(f"{slot}_atom.atomname" for slot in slots))
    unresolved = F.when(is_unknown, "unknown_atom").when(is_ambiguous, "ambiguous_atom")
    return terms.withColumns(
        {"name": F.when(~is_ambiguous, name), "unresolved": unresolved}
    )


def add_term_names(terms: DataFrame, topology_atoms: DataFrame) -> DataFrame:
    """Add `name` and `unresolved` to stored bonds, angles and dihedrals, without deduplicating."""
    atom_lookup = materialize(build_atom_lookup(topology_atoms))
    return union_all(
        resolve_terms(kind, terms, atom_lookup).select(
            *terms.columns, "name", "unresolved"
        )
        for kind in ARITY
    )


def term_defects(terms: DataFrame, topology_atoms: DataFrame) -> DataFrame:
    """Find terms that have unknown, ambiguous or repeated atoms, or duplicate an earlier term."""
    atom_numbers = F.slice(F.array(*SLOTS), 1, arity())
    canonical_numbers = F.least(atom_numbers, F.reverse(atom_numbers)).alias("numbers")
    checked_terms = deduplicate_terms(
        add_term_names(terms.drop("typ"), topology_atoms).drop("name")
    ).select(
        *TERM_KEY,
        canonical_numbers,
        F.coalesce(
            "unresolved",
            F.when(F.size(F.array_distinct(atom_numbers)) < arity(), "repeated_atom"),
        ).alias("defect"),
    )
    join_keys = ["topology_id", "numbers"]
    duplicate_groups = (
        terms.filter(F.col("kind").isin(*ARITY))
        .groupBy("topology_id", canonical_numbers)
        .agg(F.min("term_no").alias("first"), F.max("term_no").alias("last"))
        .filter(F.col("first") < F.col("last"))
    )
    is_duplicate = F.isnull("defect") & (F.col("first") < F.col("term_no"))
    return (
        lookup_join(checked_terms, duplicate_groups, join_keys, "left")
        .select(
            *TERM_KEY,
            F.coalesce("defect", F.when(is_duplicate, "duplicate")).alias("defect"),
            F.when(is_duplicate, F.col("first")).alias("first_term_no"),
        )
        .filter(F.isnotnull("defect"))
    )


def _partition_by_chunk(df: DataFrame, atom_number_col: str) -> DataFrame:
    """Repartition by topology and the `chunk` of an atom number, dropping rows with null keys."""
    non_null_rows = df.filter(F.isnotnull("topology_id") & F.isnotnull(atom_number_col))
    return non_null_rows.select("*", atom_chunk(atom_number_col)).repartition(
        *TOPOLOGY_CHUNK_KEY
    )


def _resolve_in_chunks(
    slots: Sequence[str], terms: DataFrame, atom_lookup: DataFrame
) -> DataFrame:
    """Single-join variant of `resolve_terms` for terms whose atom numbers are all in their `chunk`."""
    atom_arrays = (
        atom_lookup.groupBy(*TOPOLOGY_CHUNK_KEY)
        .agg(F.sort_array(F.collect_list(F.struct("atomnr", "atom"))).alias("atoms"))
        .select(*TOPOLOGY_CHUNK_KEY, "atoms.atomnr", "atoms.atom")
    )
    slot_atoms = {
        f"{slot}_atom": F.get("atom", find_array_index(F.col("atomnr"), F.col(slot)))
        for slot in slots
    }
    joined = with_columns_once(
        atom_arrays.hint("merge").join(terms, TOPOLOGY_CHUNK_KEY), slot_atoms
    )
    return _with_names(joined.select(*terms.drop("chunk").columns, *slot_atoms), slots)


def _resolve_valid_terms(
    kind: str, terms: DataFrame, topology_atoms: DataFrame
) -> DataFrame:
    """Return terms of one kind with distinct, resolvable atom numbers, adding atoms and `name`.

    A single shuffle by atom number chunk both deduplicates the terms and co-locates them with
    their atoms. Only terms that span several chunks need one join per slot.
    """
    slots = SLOTS[: ARITY[kind]]
    has_distinct_atoms = F.size(F.array_distinct(F.array(*slots))) == len(slots)
    candidates = terms.filter((F.col("kind") == kind) & has_distinct_atoms).drop("typ")
    spans_chunks = F.least(*map(chunk_of, slots)) < F.greatest(*map(chunk_of, slots))
    atoms = _partition_by_chunk(topology_atoms, "atomnr")
    single_chunk_terms = _partition_by_chunk(candidates.filter(~spans_chunks), slots[0])
    single_chunk_terms = deduplicate_rows(
        single_chunk_terms, [*TOPOLOGY_CHUNK_KEY, "kind"], "term_no"
    )
    resolved = _resolve_in_chunks(
        slots, single_chunk_terms, build_atom_lookup(atoms, "chunk")
    )
    if not (multi_chunk_terms := candidates.filter(spans_chunks)).isEmpty():
        exploded_chunk = F.explode(F.array(*map(atom_chunk, slots))).alias("chunk")
        required_chunks = (
            multi_chunk_terms.select("topology_id", exploded_chunk)
            .distinct()
            .hint("shuffle_hash")
        )
        atom_lookup = build_atom_lookup(
            atoms.join(required_chunks, TOPOLOGY_CHUNK_KEY), "chunk"
        ).drop("chunk")
        resolved = resolved.unionByName(
            resolve_terms(
                kind, deduplicate_terms(multi_chunk_terms), atom_lookup.hint("merge")
            )
        )
    return resolved.filter(F.isnull("unresolved"))


def _pack_atom_chunks(
    atoms: DataFrame, manifest: DataFrame, terms: DataFrame
) -> DataFrame:
    """Collect atoms with finite coordinates into arrays per structure, chunk and `topology_id`.

    Only chunks in which the topology has at least one of the `terms` are included.
    """
    fields = ["atom_pos", "atom_name", *AXES]
    structure_chunks = lookup_join(
        atoms.select("structure_id", atom_chunk()).distinct(),
        manifest.select("structure_id", "topology_id").distinct(),
        ["structure_id"],
    )
    required_chunks = lookup_join(
        structure_chunks,
        terms.select(*TOPOLOGY_CHUNK_KEY).distinct(),
        TOPOLOGY_CHUNK_KEY,
    )
    return (
        atoms.filter(
            has_finite_position() & F.isnotnull("atom_pos") & F.isnotnull("atom_name")
        )
        .select("structure_id", atom_chunk(), *fields)
        .repartition(*CHUNK_KEY)
        # A hash join filters out unneeded atoms before the sort, so they cannot spill to disk.
        .join(required_chunks.hint("shuffle_hash"), CHUNK_KEY)
        .groupBy(*CHUNK_KEY, "topology_id")
        .agg(F.sort_array(F.collect_set(F.struct(*fields))).alias("atoms"))
        .select(*CHUNK_KEY, "topology_id", *(f"atoms.{name}" for name in fields))
    )


def _look_up_atoms(
    resolved: DataFrame, slots: Sequence[str], atoms: DataFrame, manifest: DataFrame
) -> DataFrame:
    """Join each term to every structure that has its `chunk`, adding that chunk's coordinates."""
    chunks = _pack_atom_chunks(atoms, manifest, resolved)
    indexes, coordinates = {}, {}
    for slot in slots:
        position_col, index = f"{slot}_atom.atom_pos", F.col(f"{slot}_index")
        in_chunk = chunk_of(position_col) == F.col("chunk")
        indexes[f"{slot}_index"] = F.when(
            in_chunk, find_array_index(F.col("atom_pos"), F.col(position_col))
        )
        name_matches = F.get("atom_name", index) == F.col(f"{slot}_atom.atomname")
        coordinates |= {
            f"{slot}_{axis}": F.when(name_matches, F.get(axis, index)) for axis in AXES
        }
    joined = lookup_join(
        chunks, resolved.hint("merge"), TOPOLOGY_CHUNK_KEY
    ).withColumns(indexes)
    columns = ["structure_id", *resolved.drop("chunk").columns, *coordinates]
    return with_columns_once(joined, coordinates).select(*columns)


def attach_term_coordinates(
    kind: str,
    terms: DataFrame,
    topology_atoms: DataFrame,
    atoms: DataFrame,
    manifest: DataFrame,
) -> DataFrame:
    """Attach atom coordinates to terms of one kind, returning one row per structure and term.

    A term is included if its atom numbers are distinct and resolvable, and the structure has an
    atom with the same name and finite coordinates at each `atom_pos`. Besides the term's `name` and
    atom numbers, the result has `<slot>_atom`, `<slot>_x`, `<slot>_y` and `<slot>_z` for every slot.

    Atoms are joined to their topology as per-chunk arrays, which each term indexes into. This
    avoids replicating the topology per structure, and only matched terms that span several chunks
    are shuffled. Those terms need a second copy of just the chunks they reference.
    """
    slots = SLOTS[: ARITY[kind]]
    resolved = materialize(
        _resolve_valid_terms(kind, terms, topology_atoms).dropna(subset="term_no")
    )
    coordinate_cols = [f"{slot}_{axis}" for slot in slots for axis in AXES]
    slot_chunks = [chunk_of(f"{slot}_atom.atom_pos") for slot in slots]
    spans_chunks = F.least(*slot_chunks) < F.greatest(*slot_chunks)
    single_chunk_terms = resolved.filter(~spans_chunks).withColumn(
        "chunk", slot_chunks[0]
    )
    matched_terms = _look_up_atoms(single_chunk_terms, slots, atoms, manifest).dropna(
        subset=coordinate_cols
    )
    if resolved.filter(spans_chunks).isEmpty():
        return matched_terms
    exploded_terms = resolved.filter(spans_chunks).withColumn(
        "chunk", F.explode(F.array_distinct(F.array(slot_chunks)))
    )
    merged_coordinates = (
        _look_up_atoms(exploded_terms, slots, atoms, manifest)
        .groupBy("structure_id", "topology_id", "term_no")
        .agg(*(F.max(name).alias(name) for name in coordinate_cols))
        .dropna()
    )
    return matched_terms.unionByName(
        lookup_join(
            merged_coordinates,
            resolved.filter(spans_chunks),
            ["topology_id", "term_no"],
        )
    )
