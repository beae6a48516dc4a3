"""Detect benchmark contamination in training text with a single Aho-Corasick automaton.

Texts are tokenized into words: runs of ASCII letters, digits and non-ASCII characters, with A-Z
lowercased. The patterns are the word n-grams of all benchmark items.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pqrmill.llm.arrays import (
    merge_spans,
    sizes_to_offsets,
    concat_ranges,
    to_list_array,
)
from pqrmill.llm.documents import (
    packed,
    make_text_udf,
    unpack_with_results,
    text_or_empty,
)
from pqrmill.llm.text_blocks import TextBlock, WordSpans, build_word_byte_table
from pqrmill.llm.word_automaton import UNKNOWN_SYMBOL, WordAutomaton
from pqrmill.llm.workers import broadcast_to_workers

# Memory limit for the automaton in each Python worker; enough for about two million words.
MAX_AUTOMATON_BYTES = 500_000_000

_BYTES_PER_STATE = 16
_SCAN_BLOCK_BYTES = 1 << 20
_WORD_CHAR_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"
_WORD_BYTE_TABLE = build_word_byte_table(_WORD_CHAR_PATTERN.encode())
_SPAN_FIELDS = ["start", "end", "first_word", "n_words"]
_SPANS_TYPE = f"array<struct<{', '.join(f'{name}: bigint' for name in _SPAN_FIELDS)}>>"
_HITS_TYPE = f"struct<n_words: bigint, spans: {_SPANS_TYPE}, items: array<string>>"


def _normalise_and_tokenize(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[TextBlock, WordSpans, pa.Array]:
    """Return the lowercased texts, their word spans and the tokens."""
    block = TextBlock.of(texts).lowered()
    words = block.words(_WORD_BYTE_TABLE)
    separators = bytes(byte for byte in range(256) if not _WORD_BYTE_TABLE[byte])
    offsets_and_data = sizes_to_offsets(
        words.ends - words.starts
    ), block.content.translate(None, separators)
    buffers = [None, *map(pa.py_buffer, offsets_and_data)]
    return (
        block,
        words,
        pa.Array.from_buffers(pa.large_binary(), len(words.starts), buffers),
    )


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(first.astype(np.int64) << 32 | second), 1 << 32)


class _ContaminationScanner:
    """Index the n-grams of (`item`, `text`) benchmark rows and find them in blocks of texts."""

    def __init__(self, benchmark: pa.Table, window: int):
        _, words, tokens = _normalise_and_tokenize(benchmark["text"])
        encoded = tokens.dictionary_encode()
        word_counts = np.diff(words.offsets)
        ngram_counts = np.where(
            word_counts > 0, np.maximum(word_counts - window + 1, 1), 0
        )
        starts = concat_ranges(words.offsets[:-1], ngram_counts)
        lengths = word_counts.clip(max=window).repeat(ngram_counts)
        self.vocabulary = encoded.dictionary
        self.automaton = WordAutomaton(encoded.indices.to_numpy(), starts, lengths)
        self.names = benchmark["item"].unique().drop_null().sort()
        item_indices = (
            pc.index_in(benchmark["item"], self.names)
            .fill_null(-1)
            .to_numpy()
            .repeat(ngram_counts)
        )
        has_id = item_indices >= 0
        self.finals, self.items = _distinct_pairs(
            self.automaton.finals[has_id], item_indices[has_id]
        )

    def _items_of(
        self, text_indices: np.ndarray, final_states: np.ndarray, n_texts: int
    ) -> pa.ListArray:
        text_indices, final_states = _distinct_pairs(text_indices, final_states)
        low, high = (
            np.searchsorted(self.finals, final_states, side)
            for side in ("left", "right")
        )
        counts = high - low
        text_indices, item_indices = _distinct_pairs(
            text_indices.repeat(counts), self.items[concat_ranges(low, counts)]
        )
        return to_list_array(
            np.searchsorted(text_indices, np.arange(n_texts + 1)),
            self.names.take(item_indices),
        )

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        block, words, tokens = _normalise_and_tokenize(texts)
        symbols = (
            pc.index_in(tokens, self.vocabulary).fill_null(UNKNOWN_SYMBOL).to_numpy()
        )
        # Insert a separator after each text so that no n-gram or span crosses a text boundary.
        text_offsets = words.offsets + np.arange(len(words.offsets))
        last_words, final_states = self.automaton.matches(
            np.insert(symbols, words.offsets[1:], UNKNOWN_SYMBOL)
        )
        items = self._items_of(
            np.searchsorted(text_offsets, last_words, "right") - 1,
            final_states,
            len(block),
        )

        starts, ends = merge_spans(
            last_words + 1 - self.automaton.depth(final_states), last_words + 1
        )
        text_indices = np.searchsorted(text_offsets, starts, "right") - 1
        byte_bounds = np.stack(
            [words.starts[starts - text_indices], words.ends[ends - text_indices - 1]]
        )
        spans = [
            *block.code_points_before(byte_bounds),
            starts - text_offsets[text_indices],
            ends - starts,
        ]
        spans = pa.StructArray.from_arrays(spans, _SPAN_FIELDS)
        return pa.StructArray.from_arrays(
            [
                np.diff(words.offsets),
                to_list_array(np.searchsorted(starts, text_offsets), spans),
                items,
            ],
            ["n_words", "spans", "items"],
        )


def _collect_benchmark_texts(
    benchmark: DataFrame, fields: Sequence[str], window: int, max_bytes: int
) -> pa.Table:
    """Collect distinct (`item`, `text`) rows after checking their automaton fits in `max_bytes`."""
    texts = benchmark.select(
        F.col("item_id").cast("string").alias("item"),
        F.explode(F.array(*fields).cast("array<string>")).alias("text"),
    ).distinct()
    n_words = F.regexp_count("text", F.lit(f"[A-Z{_WORD_CHAR_PATTERN}]+")).cast(
        "bigint"
    )
    size_estimate = F.sum(
        n_words * window * _BYTES_PER_STATE
        + F.octet_length(F.concat_ws("", "item", "text"))
    )
    if (required_bytes := texts.agg(size_estimate).first()[0] or 0) > max_bytes:
        raise ValueError(
            f"the benchmark needs {required_bytes} bytes in every worker, but may take {max_bytes}"
        )
    return texts.dropna(subset="text").toArrow()


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = 13,
    min_hit_percent: int = 5,
    automaton_bytes: int = MAX_AUTOMATON_BYTES,
) -> DataFrame:
    """Annotate each document with its matches of `window` consecutive words of a benchmark item.

    `benchmark` has an `item_id` and the text columns `fields`, such as a question and its answer.
    A field shorter than `window` words is matched as a single n-gram. The added columns are:

    - `n_words`: the number of words in the document.
    - `n_hit`: the number of words covered by a match.
    - `hit_spans`: the maximal runs of matched words, with `start` and exclusive `end` in code
      points of the original text.
    - `item_ids`: the ids of the matched items, sorted as strings.
    - `contaminated`: true if there is a match and at least `min_hit_percent` of the words match.

    One automaton holds all n-grams. It is broadcast once to each executor and scans each text once,
    with no shuffle. Raises `ValueError` if it could need more than `automaton_bytes`.

    Every row is scanned in full and independently, regardless of its id or any duplicates. Null
    texts have no words. Duplicate items count once, and an item with a null id produces matches but
    is not listed in `item_ids`. An empty benchmark matches nothing, empty input gives an empty
    result, and input columns with the same name as an added column are replaced.
    """
    benchmark_texts = _collect_benchmark_texts(
        benchmark, fields, window, automaton_bytes
    )
    scanner = broadcast_to_workers(
        docs.sparkSession, _ContaminationScanner(benchmark_texts, window)
    )
    scan_udf = make_text_udf(
        lambda texts: scanner.value(texts), _HITS_TYPE, _SCAN_BLOCK_BYTES
    )
    n_words = F.col("hits.n_words")
    n_hit = F.aggregate(
        "hits.spans.n_words", F.lit(0).cast("bigint"), lambda total, n: total + n
    )
    return unpack_with_results(
        packed(docs).withColumn("hits", scan_udf(text_or_empty())),
        n_words=n_words,
        n_hit=n_hit,
        hit_spans=F.col("hits.spans"),
        item_ids=F.col("hits.items"),
        contaminated=(n_hit > 0) & (100 * n_hit >= min_hit_percent * n_words),
    )
