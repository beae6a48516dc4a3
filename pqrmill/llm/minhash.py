"""Shingling, MinHash sketches, and Jaccard similarity checks for candidate pairs.

Candidates are verified as in BayesLSH-Lite (Satuluri and Parthasarathy, 2012).
"""

import dataclasses
import itertools
import math

import numpy as np
import pyarrow as pa

from pqrmill.llm.arrays import (
    GOLDEN_RATIO_64,
    changes,
    mix,
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    to_list_array,
)
from pqrmill.llm.text_blocks import TextBlock, build_word_byte_table

SKETCH_TYPE = "n_shingles bigint, bands array<bigint>, signature binary"

_WORD_BYTE_TABLE = build_word_byte_table(rb"[^\x20\x09-\x0D]")
_MAX_CELLS_PER_BATCH = 1 << 18


def build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and 64-bit hashes of each text's distinct shingles, lowercasing A-Z.

    A text with at least one word but fewer than `shingle_words` produces a single shingle.
    """
    block = TextBlock.of(texts).lowered()
    words = block.words(_WORD_BYTE_TABLE)
    n_words = np.diff(words.offsets)
    starts = words.offsets + shingle_words * np.arange(len(words.offsets))
    padded = np.zeros(starts[-1] + shingle_words, np.uint64)
    padded[concat_ranges(starts[:-1], n_words)] = block.hash_spans(
        words.starts, words.ends
    )
    shingles = padded[:-shingle_words]
    for shift in range(1, shingle_words):
        shingles = mix(shingles) + padded[shift : shift - shingle_words]
    counts = np.where(n_words > 0, np.maximum(n_words - shingle_words + 1, 1), 0)
    shingles = mix(shingles[concat_ranges(starts[:-1], counts)])
    offsets = sizes_to_offsets(counts)
    for start, end in itertools.pairwise(offsets.tolist()):
        shingles[start:end].sort()
    distinct = np.flatnonzero(
        changes(shingles) | changes(offsets_to_segment_ids(offsets))
    )
    return np.searchsorted(distinct, offsets), shingles[distinct]


def intersection_sizes(
    offsets: np.ndarray, shingles: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the shingles shared by each pair of sets, using bitmaps of the repeated shingles."""
    _, shingle_ids, counts = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    is_repeated = counts[shingle_ids] > 1
    bits = (np.cumsum(counts > 1) - 1)[shingle_ids[is_repeated]]
    bitmaps = np.zeros((len(offsets) - 1, bits.max(initial=0) // 64 + 1), np.uint64)
    np.add.at(
        bitmaps,
        (offsets_to_segment_ids(offsets)[is_repeated], bits // 64),
        1 << (bits % 64).astype(np.uint64),
    )
    batches = np.array_split(
        np.arange(len(left)), len(left) * bitmaps.shape[1] // _MAX_CELLS_PER_BATCH + 1
    )
    popcounts = (
        np.bitwise_count(bitmaps[left[batch]] & bitmaps[right[batch]])
        for batch in batches
    )
    return np.concatenate([batch.sum(axis=1, dtype=np.int64) for batch in popcounts])


@dataclasses.dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching texts whose shingle Jaccard similarity is at least `min_percent`.

    The false negative rate at the threshold is at most `miss_probability`, split evenly between
    LSH banding and pruning, and is far lower for more similar pairs. Pairs below the threshold are
    never accepted.
    """

    shingle_words: int = 5
    min_percent: int = 80
    miss_probability: float = 1e-6
    batches: int = 8
    batch_hashes: int = 32

    def __post_init__(self):
        if not (0 < self.min_percent < 100 and self.shingle_words > 0):
            raise ValueError(
                "min_percent must lie between 0 and 100, and a shingle needs a word"
            )

    @property
    def n_hashes(self) -> int:
        """The number of hashes in a signature."""
        return self.batches * self.batch_hashes

    @property
    def band_hashes(self) -> int:
        """The largest band size within the false negative budget, which minimizes candidates."""
        threshold = self.min_percent / 100
        miss_budget = self.miss_probability / 2
        sizes = range(1, self.n_hashes + 1)
        valid_sizes = [
            n
            for n in sizes
            if (1 - threshold**n) ** (self.n_hashes // n) <= miss_budget
        ]
        if not valid_sizes:
            raise ValueError("this threshold and miss probability need more hashes")
        return max(valid_sizes)

    def posterior(self, matches: int, compared: int) -> float:
        """Return P(similarity >= threshold) given `matches` out of `compared` hashes.

        With a uniform prior this is the upper tail of a beta distribution, computed as the
        equivalent binomial sum.
        """
        threshold = self.min_percent / 100
        trials = compared + 1
        return sum(
            math.comb(trials, count)
            * threshold**count
            * (1 - threshold) ** (trials - count)
            for count in range(matches + 1)
        )

    def min_matches(self) -> list[int]:
        """Return the minimum cumulative hash matches needed to pass pruning after each batch.

        For a pair at the threshold, the probability of at most a given number of matches is
        bounded by posterior / (1 - threshold).
        """
        min_posterior = (
            self.miss_probability / 2 / self.batches * (1 - self.min_percent / 100)
        )
        return [
            next(
                count
                for count in itertools.count()
                if self.posterior(count, compared) >= min_posterior
            )
            for compared in range(
                self.batch_hashes, self.n_hashes + 1, self.batch_hashes
            )
        ]

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Compute each text's shingle count, LSH band keys, and MinHash signature.

        The signature stores one byte per MinHash value. Byte collisions can retain an extra
        candidate but never cause a false negative.
        """
        offsets, shingles = build_shingle_sets(texts, self.shingle_words)
        non_empty = np.flatnonzero(np.diff(offsets))
        seeds = mix(np.arange(1, self.n_hashes + 1, dtype=np.uint64) * GOLDEN_RATIO_64)
        values = shingles.astype(np.uint32) | 1
        starts = offsets[non_empty]
        minhashes = np.zeros((len(texts), self.n_hashes), np.uint64)
        minhashes[non_empty] = np.column_stack(
            [
                np.minimum.reduceat(values * factor, starts)
                for factor in seeds.astype(np.uint32) | 1
            ]
        )
        minhashes = mix(minhashes + seeds)
        band_size = self.band_hashes
        n_bands = self.n_hashes // band_size
        bands = (
            minhashes[:, : n_bands * band_size]
            .reshape(-1, band_size)
            .sum(axis=1)
            .view(np.int64)
        )
        return pa.StructArray.from_arrays(
            [
                np.diff(offsets),
                to_list_array(np.arange(len(texts) + 1) * n_bands, bands),
                pa.array(map(bytes, minhashes.astype(np.uint8)), pa.binary()),
            ],
            ["n_shingles", "bands", "signature"],
        )


def prune_candidate_pairs(
    signatures: np.ndarray, left: np.ndarray, right: np.ndarray, min_matches: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Compare signatures batch by batch and return the pairs that always reach `min_matches`."""
    matches = np.zeros(len(left), np.int64)
    for batch, required in zip(np.hsplit(signatures, len(min_matches)), min_matches):
        matches += np.count_nonzero(batch[left] == batch[right], axis=1)
        keep_mask = matches >= required
        left = left[keep_mask]
        right = right[keep_mask]
        matches = matches[keep_mask]
    return left, right
