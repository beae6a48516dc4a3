"""Row deduplication and bitmap-based distinct counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_BITS = 6
PACK_BITS = 8
CHUNK, PACKED = "_chunk", "_packed"


def pack_rows(
    rows: DataFrame, keys: Sequence[str], position: str, chunk_bits: int
) -> DataFrame:
    """Collect distinct rows into one sorted array per key and chunk of `2 ** chunk_bits` positions.

    Rows with the same key and position must be exact duplicates, which bounds the array size.
    Duplicates are removed map-side before the shuffle, and adjacent rows stay colocated, so later
    steps benefit from partial aggregation. Unlike `distinct`, this preserves the sign of -0.0.
    """
    value_columns = (name for name in rows.columns if name not in (*keys, position))
    return (
        # Filter null keys once here so that all downstream consumers can reuse the same shuffle.
        rows.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))
        .groupBy(*keys, F.shiftright(position, chunk_bits).alias(CHUNK))
        .agg(
            F.sort_array(F.collect_set(F.struct(position, *value_columns))).alias(
                PACKED
            )
        )
    )


def deduplicate_rows(rows: DataFrame, keys: Sequence[str], position: str) -> DataFrame:
    """Deduplicate rows, assuming rows with equal `keys` and integer `position` are identical."""
    return pack_rows(rows, keys, position, PACK_BITS).select(*keys, F.inline(PACKED))


def deduplicate_atoms(atoms: DataFrame, *columns: str | Column) -> DataFrame:
    """Deduplicate structure atoms, returning the key and the given columns (all by default)."""
    projected = atoms.select("structure_id", "atom_pos", *columns) if columns else atoms
    return deduplicate_rows(projected, ["structure_id"], "atom_pos")


def deduplicate_topology_atoms(atoms: DataFrame, *columns: str | Column) -> DataFrame:
    """Deduplicate topology atoms, returning the key and the given columns (all by default)."""
    projected = atoms.select("topology_id", "atom_pos", *columns) if columns else atoms
    return deduplicate_rows(projected, ["topology_id"], "atom_pos")


def deduplicate_terms(terms: DataFrame) -> DataFrame:
    """Deduplicate bonded terms by topology, kind and term number."""
    return deduplicate_rows(terms, ["topology_id", "kind"], "term_no")


def bitmap_word_index(position: str) -> Column:
    """Return the index of the 64-bit bitmap word that contains a position."""
    return F.shiftright(position, WORD_BITS)


def _shift_left(value: int, position: str) -> Column:
    offset = F.col(position).bitwiseAND(2**WORD_BITS - 1).cast("int")
    return F.call_function("shiftleft", F.lit(value).cast("long"), offset)


def bit_mask(position: str) -> Column:
    """Return a mask with only the position's bit set within its bitmap word."""
    return _shift_left(1, position)


def prefix_mask(position: str) -> Column:
    """Return a mask with the position's bit and all lower bits set."""
    return F.bitwise_not(_shift_left(~1, position))


def count_atoms(
    atoms: DataFrame, keys: Sequence[str], **conditions: Column
) -> DataFrame:
    """Return the exact distinct count (`n_atoms`) and minimum of the atom positions per group.

    Each keyword argument adds a count of the positions matching its condition. Positions are
    aggregated into bitmap words before the shuffle, which removes duplicates and packs up to 64
    atoms into one row.
    """
    conditions = {"n_atoms": F.lit(True), **conditions}
    mask = bit_mask("atom_pos")
    bitmap_words = atoms.groupBy(
        *keys, bitmap_word_index("atom_pos").alias("word")
    ).agg(
        *(
            F.bit_or(F.when(condition, mask).otherwise(0)).alias(name)
            for name, condition in conditions.items()
        ),
        F.min("atom_pos").alias("first_pos"),
    )
    return bitmap_words.groupBy(*keys).agg(
        *(F.sum(F.bit_count(name)).alias(name) for name in conditions),
        F.min("first_pos").alias("first_pos"),
    )
