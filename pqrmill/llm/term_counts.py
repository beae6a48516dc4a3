"""Exact term statistics by chunk factorization.

A *chunk* is a whitespace-delimited string, and no term spans whitespace. The document-term matrix
is therefore the product of a document-chunk matrix and a chunk-term matrix. The first factor needs
no tokenizer. The second has one row per distinct chunk in the corpus, a small fraction of all
occurrences, and only these chunks are tokenized, once each.

1. Texts are partitioned into size-bounded *blocks*, mostly from a single group, and chunks are
   counted per document. Each block stores its distinct chunks and compressed counts.
2. The distinct chunks across all blocks are tokenized, and their terms joined back to the blocks.
3. Each block multiplies the two factors. A document belongs to exactly one block, so distinct
   document counts are additive across blocks, and document ids are never shuffled.

A frequent chunk or term has one row per block, and a large group spans many blocks, which avoids
hot keys.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pqrmill.llm.arrays import changes, concat_ranges, to_list_array
from pqrmill.llm.documents import (
    range_partition_and_sort,
    lower_ascii,
    packed,
    text_or_empty,
)
from pqrmill.llm.patched_blocks import pack, unpack
from pqrmill.llm.scratch import checkpoint_phase
from pqrmill.llm.text_blocks import rebatch_by_size

BLOCK_BYTES = 1 << 24

Tokenize = Callable[[Column], Column]

_NON_LETTER_PATTERN = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
_CHUNK_COUNTS_SCHEMA = "chunks array<string>, cell_gaps binary, counts binary"
_TERM_COUNTS_SCHEMA = "term string, n_documents bigint, n_occurrences bigint"


def letter_runs(chunk: Column) -> Column:
    """Extract runs of ASCII letters and non-ASCII characters, lowercasing A-Z."""
    return F.regexp_extract_all(lower_ascii(chunk), F.lit(_NON_LETTER_PATTERN), 0)


def _count_chunks(block: pa.RecordBatch) -> pa.RecordBatch:
    """Return a block's sparse chunk counts as one row, indexed by `chunk * n_documents + document`."""
    doc_chunks = pc.ascii_split_whitespace(block["text"])
    chunks = doc_chunks.flatten().dictionary_encode()
    cells = chunks.indices.to_numpy().astype(np.int64) * len(block)
    cells += doc_chunks.value_parent_indices().to_numpy()
    cells.sort()
    run_starts = np.flatnonzero(changes(cells))
    return pa.record_batch(
        {
            "groups": to_list_array([0, len(block)], block["group"]),
            "chunks": to_list_array([0, len(chunks.dictionary)], chunks.dictionary),
            "cell_gaps": [pack(np.diff(cells[run_starts], prepend=0))],
            "counts": [pack(np.diff(run_starts, append=len(cells)))],
        }
    )


def _get_group_start_indices(groups: pa.StructArray) -> np.ndarray:
    """Return the start index of each document's group. Documents must be sorted by group."""
    is_group_start = np.any(
        [changes(np.asarray(field)) for field in groups.flatten()], axis=0
    )
    return np.flatnonzero(is_group_start)[np.cumsum(is_group_start) - 1]


def _aggregate_term_counts(block: pa.Table, chunk_terms: pa.Table) -> pa.Table:
    """Count distinct documents and occurrences per group and term within a block."""
    groups = block["groups"][0].values
    cells = np.cumsum(unpack(block["cell_gaps"][0].as_py()), dtype=np.int64)
    cell_chunk_idx, cell_doc_idx = np.divmod(cells, len(groups))
    chunk_starts = np.flatnonzero(changes(cell_chunk_idx))
    chunk_no = chunk_terms["chunk_no"].to_numpy()
    docs_per_chunk = np.diff(chunk_starts, append=len(cells))[chunk_no]
    terms = chunk_terms["term"].combine_chunks().dictionary_encode()

    cell_indices = concat_ranges(chunk_starts[chunk_no], docs_per_chunk)
    term_doc_keys = np.repeat(
        terms.indices.to_numpy().astype(np.int64) * len(groups), docs_per_chunk
    )
    term_doc_keys += cell_doc_idx[cell_indices]
    order = np.argsort(term_doc_keys, kind="stable")
    term_doc_keys = term_doc_keys[order]
    counts = unpack(block["counts"][0].as_py())[cell_indices[order]]

    term_idx, doc_idx = np.divmod(term_doc_keys, len(groups))
    starts = np.flatnonzero(
        changes(term_idx) | changes(_get_group_start_indices(groups)[doc_idx])
    )
    return pa.table(
        {
            "group": groups.take(doc_idx[starts]),
            "term": terms.dictionary.take(term_idx[starts]),
            "n_documents": np.add.reduceat(
                changes(term_doc_keys), starts, dtype=np.int64
            ),
            "n_occurrences": np.add.reduceat(counts, starts, dtype=np.int64),
        }
    )


class TermCounts:
    """Term counts for the `text` column, grouped by the columns in `by`.

    `tokenize` maps a chunk to an array of terms. `block_bytes` bounds how much data a task holds
    in memory and does not affect the results.

    Grouping values are cast to strings; null grouping values and null text are treated as empty
    strings. Every row, including duplicates, is counted in full as one document; ids and other
    columns are ignored. Empty input produces no groups and no terms.
    """

    def __init__(
        self,
        docs: DataFrame,
        by: Sequence[str],
        tokenize: Tokenize = letter_runs,
        block_bytes: int = BLOCK_BYTES,
    ):
        def count_block_chunks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return map(_count_chunks, rebatch_by_size(batches, block_bytes))

        self._fields = {name: f"key{i}" for i, name in enumerate(by)}
        keys = list(self._fields.values())
        group_cols = (
            F.coalesce(F.col("row")[name].cast("string"), F.lit("")) for name in by
        )
        texts = packed(docs).select(*group_cols, text_or_empty()).toDF(*keys, "text")
        group_type = f"struct<{', '.join(f'{key}: string' for key in keys)}>"
        self._blocks = checkpoint_phase(
            range_partition_and_sort(
                texts.withColumn("text_hash", F.xxhash64("text")), *keys, "text_hash"
            )
            .select(F.struct(*keys).cast(group_type).alias("group"), "text")
            .mapInArrow(
                count_block_chunks,
                f"groups array<{group_type}>, {_CHUNK_COUNTS_SCHEMA}",
            )
            .withColumn("block", F.monotonically_increasing_id())
        )

        chunks = self._blocks.select(
            "block", F.posexplode("chunks").alias("chunk_no", "chunk")
        )
        tokenized = (
            chunks.select("chunk")
            .distinct()
            .withColumn("terms", tokenize(F.col("chunk")))
        )
        chunk_terms = checkpoint_phase(
            chunks.join(
                checkpoint_phase(tokenized).hint("shuffle_hash"), "chunk"
            ).select("block", "chunk_no", F.explode("terms").alias("term"))
        )
        self._by_block = checkpoint_phase(
            self._blocks.drop("chunks")
            .groupBy("block")
            .cogroup(chunk_terms.groupBy("block"))
            .applyInArrow(
                _aggregate_term_counts, f"group {group_type}, {_TERM_COUNTS_SCHEMA}"
            )
        )

    def _named(self, names: Sequence[str]) -> list[Column]:
        return [F.col("group")[self._fields[name]].alias(name) for name in names]

    def groups(self) -> DataFrame:
        """Return every group with at least one document, including groups with no terms."""
        groups = self._blocks.select(F.explode("groups").alias("group"))
        return groups.select(*self._named(list(self._fields))).distinct()

    def partial(self) -> DataFrame:
        """Return per-block partial sums of `n_documents` and `n_occurrences` by group and `term`."""
        return self._by_block.select(*self._named(list(self._fields)), "*").drop(
            "group"
        )

    def totals(self, *by: str) -> DataFrame:
        """Sum `n_documents` and `n_occurrences` by `term` and the given grouping columns."""
        sums = (F.sum(name).alias(name) for name in ("n_documents", "n_occurrences"))
        return self._by_block.groupBy(*self._named(by), "term").agg(*sums)
