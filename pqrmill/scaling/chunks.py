"""Chunking of atoms into 4,096 consecutive positions, so several steps can share one shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pqrmill.scaling.copies import bit_mask, deduplicate_rows, bitmap_word_index
from pqrmill.scaling.ordered import chunk_of
from pqrmill.storage import materialize

CHUNK_KEY = ["structure_id", "chunk"]
# Maximum number of chunk keys to broadcast to the executors.
MAX_BROADCAST_CHUNKS = 500_000


def atom_chunk(position: str = "atom_pos") -> Column:
    """Return an atom's `chunk` index. It is never null, so joining on it does not drop rows."""
    return F.zeroifnull(chunk_of(position)).alias("chunk")


def deduplicate_in_chunks(atoms: DataFrame) -> DataFrame:
    """Deduplicate atoms and add `chunk`. Input already partitioned by chunk is not reshuffled."""
    return deduplicate_rows(atoms.select("*", atom_chunk()), CHUNK_KEY, "atom_pos")


def find_array_index(array: Column, value: Column) -> Column:
    """Return the zero-based index of an integer in an array, or -1 if it is absent.

    Tries the offset from the first element, falling back to a linear search if there are gaps.
    """
    expected_index = F.try_subtract(value, F.get(array, 0)).try_cast("int")
    fallback_index = (F.array_position(array, value) - 1).cast("int")
    return F.when(F.get(array, expected_index) == value, expected_index).otherwise(
        fallback_index
    )


def without_copies(stored: DataFrame) -> DataFrame:
    """Deduplicate a stored atom table. If few chunks have duplicates, only those are shuffled."""
    chunks_with_duplicates = materialize(
        stored.groupBy("structure_id", atom_chunk(), bitmap_word_index("atom_pos"))
        .agg(
            (
                F.count("*") - F.zeroifnull(F.bit_count(F.bit_or(bit_mask("atom_pos"))))
            ).alias("n")
        )
        .filter("n > 0")
        .select(*CHUNK_KEY)
        .distinct()
    )
    if chunks_with_duplicates.count() > MAX_BROADCAST_CHUNKS:
        return deduplicate_in_chunks(stored).drop("chunk")
    atoms = stored.filter(F.isnotnull("structure_id")).select("*", atom_chunk())
    unique_atoms, atoms_to_deduplicate = (
        atoms.join(F.broadcast(chunks_with_duplicates), CHUNK_KEY, how).drop("chunk")
        for how in ("left_anti", "left_semi")
    )
    return unique_atoms.unionByName(
        deduplicate_in_chunks(atoms_to_deduplicate).drop("chunk")
    )
