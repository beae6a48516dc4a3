"""SentencePiece encoding with seeded merge dropout (Provilkov et al., "BPE-Dropout", 2020).

Each text is first split into characters. A priority queue holds the candidate merges of adjacent
pieces, ordered by best score and then leftmost position. Each popped candidate is either dropped or
applied, and applying it enqueues the merges with its new neighbours. The decision is a hash of the
seed, document, position and merged piece, so a retried task produces the same tokens.
"""

import functools
import heapq

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pqrmill.llm.arrays import (
    GOLDEN_RATIO_64,
    mix,
    sizes_to_offsets,
    concat_ranges,
    to_list_array,
)
from pqrmill.llm.documents import (
    DOC_KEY,
    add_doc_key,
    packed,
    make_text_udf,
    unpack_with_results,
    text_or_empty,
)
from pqrmill.llm.piece_model import PieceModel

# Maximum span length per bucket. Spans in a bucket share a queue matrix; longer spans use a heap each.
_WIDTHS = (1, 3, 5, 8, 12, 20, 64)
_SLOT_BITS = 6
_ABSORBED = -1


class _Segmentation:
    """Linked list of the pieces in a block of texts, indexed by first character position."""

    def __init__(
        self, model: PieceModel, texts: list[str], keys: np.ndarray, dropout: float
    ):
        self.model = model
        texts = [model.prefix + text if text else "" for text in texts]
        sizes = np.array([len(text) for text in texts], np.int64)
        self.offsets = sizes_to_offsets(sizes)
        self.characters = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        self.pieces = model.character_ids.take(self.characters)
        self.following = np.arange(1, len(self.pieces) + 1)
        self.preceding = np.arange(-1, len(self.pieces))
        self.candidates = np.append(
            model.find_merges(self.pieces[:-1], self.pieces[1:]), -1
        )
        self.place_keys = (
            keys.repeat(sizes)
            + concat_ranges(0, sizes).view(np.uint64) * GOLDEN_RATIO_64
        )
        self.skip_below = np.uint64(dropout * 2**32)

    def merge_all(self) -> None:
        """Split the texts into spans at boundaries that no piece can cross, and merge within each."""
        is_boundary = np.ones(len(self.pieces) + 1, bool)
        is_boundary[1:-1] = ~self.model.may_join(self.pieces[:-1], self.pieces[1:])
        is_boundary[self.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        starts, ends = boundaries[:-1], boundaries[1:]
        buckets = np.searchsorted(_WIDTHS, ends - starts)
        for bucket in range(1, len(_WIDTHS)):
            if len(spans := np.flatnonzero(buckets == bucket)):
                self._merge_side_by_side(starts[spans], ends[spans])
        for span in np.flatnonzero(buckets == len(_WIDTHS)):
            self._merge_by_heap(starts.item(span), ends.item(span))

    def _is_taken(self, positions: np.ndarray, merged_ids: np.ndarray) -> np.ndarray:
        hashes = mix(self.place_keys[positions] ^ merged_ids.astype(np.uint64))
        return hashes >> np.uint64(32) >= self.skip_below

    def _merge(self, left, merged_ids):
        """Merge the pieces at `left` with their right neighbours and return the next positions."""
        right = self.following[left]
        self.pieces[left], self.pieces[right] = merged_ids, _ABSORBED
        self.following[left] = next_pos = self.following[right]
        self.preceding[next_pos] = left
        return next_pos

    def _merge_side_by_side(self, starts: np.ndarray, ends: np.ndarray) -> None:
        """Run vectorised merges over short spans, popping from all queues (matrix columns) per step."""
        model, n_spans = self.model, len(starts)
        slots = np.arange((ends - starts).max(), dtype=np.int32)[:, None]
        sentinel = model.size << _SLOT_BITS
        ranks = model.ranks[self.candidates.take(starts + slots, mode="clip")]
        queues = np.where(
            starts + slots < ends - 1, ranks << _SLOT_BITS | slots, sentinel
        )
        entries = queues.ravel()

        def push_candidates(
            spans: np.ndarray, left: np.ndarray, right: np.ndarray
        ) -> None:
            self.candidates[left] = merge_idx = model.find_merges(
                self.pieces[left], self.pieces[right]
            )
            slot = left - starts[spans]
            entries[slot * n_spans + spans] = (
                model.ranks[merge_idx] << _SLOT_BITS | slot
            )

        while len(
            spans := np.flatnonzero((min_entries := queues.min(axis=0)) < sentinel)
        ):
            slot = (min_entries[spans] & (1 << _SLOT_BITS) - 1).astype(np.int64)
            entries[slot * n_spans + spans] = sentinel
            left = starts[spans] + slot
            merged_ids = model.merged[self.candidates[left]]
            accepted = np.flatnonzero(self._is_taken(left, merged_ids))
            spans, left = spans[accepted], left[accepted]
            entries[(self.following[left] - starts[spans]) * n_spans + spans] = sentinel
            next_pos = self._merge(left, merged_ids[accepted])
            in_bounds = np.flatnonzero(next_pos < ends[spans])
            push_candidates(spans[in_bounds], left[in_bounds], next_pos[in_bounds])
            in_bounds = np.flatnonzero(slot[accepted])
            push_candidates(
                spans[in_bounds], self.preceding[left[in_bounds]], left[in_bounds]
            )

    def _merge_by_heap(self, start: int, end: int) -> None:
        """Merge one long span using a heap. A candidate is stale once either piece has changed."""
        model, pieces = self.model, self.pieces
        heap: list[tuple] = []

        @functools.cache
        def lookup_merge(left_id: int, right_id: int) -> tuple[int, int] | None:
            (merge_idx,) = model.find_merges(np.array([left_id]), np.array([right_id]))
            return (
                None
                if merge_idx < 0
                else (model.ranks.item(merge_idx), model.merged.item(merge_idx))
            )

        def push_candidate(left: int) -> None:
            pair = pieces.item(left), pieces.item(self.following.item(left))
            if candidate := lookup_merge(*pair):
                heapq.heappush(heap, (candidate[0], left, *pair, candidate[1]))

        for left in range(start, end - 1):
            push_candidate(left)
        while heap:
            _, left, left_id, right_id, merged_id = heapq.heappop(heap)
            if (
                pieces.item(left) != left_id
                or pieces.item(self.following.item(left)) != right_id
            ):
                continue
            with np.errstate(over="ignore"):
                is_accepted = self._is_taken(left, np.uint64(merged_id))
            if is_accepted:
                if self._merge(left, merged_id) < end:
                    push_candidate(left)
                if left > start:
                    push_candidate(self.preceding.item(left))

    def token_ids(self) -> pa.ListArray:
        """Return each text's token ids, with UTF-8 byte fallback for out-of-vocabulary characters."""
        positions = np.flatnonzero(self.pieces != _ABSORBED)
        ids = self.pieces[positions]
        if len(unknown := np.flatnonzero(ids == self.model.size)):
            code_points = self.characters[positions[unknown]]
            counts = np.ones(len(ids), np.int64)
            counts[unknown] += np.searchsorted(
                [0x80, 0x800, 0x10000], code_points, side="right"
            )
            positions = positions.repeat(counts)
            ids = ids.repeat(counts)
            utf8_bytes = code_points.tobytes().decode("utf-32-le").encode()
            ids[ids == self.model.size] = self.model.byte_ids[
                np.frombuffer(utf8_bytes, np.uint8)
            ]
        return to_list_array(np.searchsorted(positions, self.offsets), ids)


def segment(
    model: PieceModel, texts: list[str], keys: np.ndarray, dropout: float
) -> pa.ListArray:
    """Return the token ids of each text, using its unsigned 64-bit key to seed the dropout."""
    segmentation = _Segmentation(model, texts, keys, dropout)
    segmentation.merge_all()
    return segmentation.token_ids()


def encode(
    docs: DataFrame, model: PieceModel, dropout: float = 0.1, seed: int = 0
) -> DataFrame:
    """Add `token_ids`, `n_tokens` and `lossless` (whether the ids decode back to the text).

    `dropout` is the probability of skipping a candidate merge. At 0 the ids match SentencePiece,
    except that a literal U+2581 is encoded as bytes so that it does not decode to a space. Use a
    different `seed` for each epoch. No shuffle is required.

    Texts are never truncated, and null or empty text has no tokens. Dropout is seeded by id and
    text, so duplicate rows get identical tokens, while the same text under different ids is sampled
    independently. Null is a valid id. Empty input returns an empty result, and existing columns
    with the same names as the output columns are overwritten.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout must lie between 0 and 1")

    def encode_block(texts: pa.Array, keys: pa.Array) -> pa.StructArray:
        ids = segment(
            model, texts.to_pylist(), keys.to_numpy().view(np.uint64), dropout
        )
        lossless = pc.equal(model.decode(ids), texts)
        return pa.StructArray.from_arrays([ids, lossless], ["ids", "lossless"])

    tokenize = make_text_udf(encode_block, "ids array<int>, lossless boolean")
    dropout_key = F.xxhash64(F.lit(seed).cast("bigint"), *DOC_KEY)
    return unpack_with_results(
        add_doc_key(docs).withColumn("tokens", tokenize(text_or_empty(), dropout_key)),
        token_ids=F.col("tokens.ids"),
        n_tokens=F.size("tokens.ids").cast("bigint"),
        lossless=F.col("tokens.lossless"),
    )


def decode(tokens: DataFrame, model: PieceModel) -> DataFrame:
    """Decode `token_ids` into a `text` column, overwriting any existing column of that name.

    A null or empty list decodes to an empty string. Null, control and unknown ids are skipped, and
    byte pieces that are not valid UTF-8 become U+FFFD.
    """

    @F.arrow_udf("string")
    def detokenize(token_ids: pa.Array) -> pa.Array:
        return model.decode(token_ids)

    return unpack_with_results(packed(tokens), text=detokenize("row.token_ids"))
