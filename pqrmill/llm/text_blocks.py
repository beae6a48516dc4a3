"""Batches of texts stored in one contiguous byte buffer for vectorized processing."""

import dataclasses
import itertools
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pqrmill.llm.arrays import (
    GOLDEN_RATIO_64,
    changes,
    mix,
    sliding_uint64,
    sizes_to_offsets,
    concat_ranges,
    runs,
)

# Small enough for the arrays derived from a block to fit in the CPU cache.
BLOCK_BYTES = 1 << 18
# Never occurs in valid UTF-8. Appended to every text so that matches cannot cross text boundaries.
TERMINATOR = 0xFF


def iter_block_slices(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Split a column into slices of about `block_bytes` each, without splitting any text."""
    starts = sizes_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    boundaries = [*np.flatnonzero(changes(starts // block_bytes)).tolist(), len(texts)]
    return itertools.starmap(slice, itertools.pairwise(boundaries))


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Merge or split record batches at row boundaries into batches of about `block_bytes` each."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        for row_slice in iter_block_slices(
            batch["text"], min(block_bytes, BLOCK_BYTES)
        ):
            buffer.append(batch[row_slice])
            buffered_bytes += buffer[-1].nbytes
            if buffered_bytes >= block_bytes:
                block = pa.concat_batches(buffer)
                buffer = []
                buffered_bytes = 0
                yield block
    if buffer:
        yield pa.concat_batches(buffer)


def build_word_byte_table(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes in a character class to 1 and all others to 0."""
    is_member = re.compile(pattern).fullmatch
    return bytes(
        byte != TERMINATOR and bool(is_member(bytes([byte]))) for byte in range(256)
    )


@dataclasses.dataclass(frozen=True)
class WordSpans:
    """Word `i` spans bytes `starts[i]:ends[i]` of a block; text `t` starts at word `offsets[t]`."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


@dataclasses.dataclass(frozen=True)
class TextBlock:
    """Concatenated UTF-8 texts. Text `t` starts at `offsets[t]` and is followed by a terminator."""

    content: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> "TextBlock":
        """Build a block from a string or binary column, treating nulls as empty."""
        values = texts.cast(pa.large_binary()).fill_null(b"")
        sizes = pc.binary_length(values).to_numpy()
        return cls(
            bytes([TERMINATOR]).join([*values.to_pylist(), b""]),
            sizes_to_offsets(sizes + 1),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def data(self) -> np.ndarray:
        """The content as a `uint8` array."""
        return np.frombuffer(self.content, np.uint8)

    @property
    def sizes(self) -> np.ndarray:
        """The length of each text in bytes."""
        return np.diff(self.offsets) - 1

    def lowered(self) -> "TextBlock":
        """Return a copy with ASCII letters lowercased."""
        return TextBlock(self.content.lower(), self.offsets)

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each byte position, terminator included."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def code_points_before(self, positions: np.ndarray) -> np.ndarray:
        """Convert byte positions in the block to code point offsets within their texts."""
        if not positions.size:
            return positions
        continuations = np.flatnonzero(self.data & 0xC0 == 0x80)
        text_starts = self.offsets[self.text_at(positions)]
        n_continuations = np.searchsorted(continuations, positions) - np.searchsorted(
            continuations, text_starts
        )
        return positions - text_starts - n_continuations

    def words(self, table: bytes) -> WordSpans:
        """Return the maximal runs of word bytes, as defined by a `build_word_byte_table` table."""
        starts, ends = runs(np.frombuffer(self.content.translate(table), bool))
        return WordSpans(starts, ends, np.searchsorted(starts, self.offsets))

    def hash_spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of the bytes in each span. Spans must be non-empty."""
        windows = sliding_uint64(self.data)

        def load_uint64(positions: np.ndarray, limits: np.ndarray) -> np.ndarray:
            excess_bits = 8 * np.maximum(positions + 8 - limits, 0)
            return windows[positions] << excess_bits.astype(np.uint64)

        sizes = ends - starts
        hashes = (
            mix(load_uint64(starts, ends)) + sizes.astype(np.uint64) * GOLDEN_RATIO_64
        )
        long_spans = np.flatnonzero(sizes > 8)
        if len(long_spans):
            counts = (sizes[long_spans] - 1) // 8
            chunk_idx = concat_ranges(1, counts)
            chunks = load_uint64(
                starts[long_spans].repeat(counts) + 8 * chunk_idx,
                ends[long_spans].repeat(counts),
            )
            chunk_hashes = mix(
                mix(chunks) + chunk_idx.astype(np.uint64) * GOLDEN_RATIO_64
            )
            hashes[long_spans] += np.add.reduceat(
                chunk_hashes, sizes_to_offsets(counts)[:-1]
            )
        return mix(hashes)
