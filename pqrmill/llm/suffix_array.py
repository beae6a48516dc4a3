"""Depth-limited suffix array construction by two-stage sorting (Itoh and Tanaka, 1999)."""

import numpy as np

from pqrmill.llm.arrays import changes, sliding_uint64, sizes_to_offsets, concat_ranges


def _is_smaller_than_successor(data: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes, which sort before the next suffix based on the first differing byte."""
    run_starts = np.flatnonzero(changes(data))
    is_ascending = np.append(data[run_starts[:-1]] < data[run_starts[1:]], False)
    return is_ascending.repeat(np.diff(run_starts, append=len(data)))


def _radix_sort_suffixes(
    data: np.ndarray, suffixes: np.ndarray, depth: int
) -> np.ndarray:
    """Sort suffixes by their first eight bytes, then re-sort only ties by group and following bytes."""
    windows = sliding_uint64(data, ">", padding=depth)
    tied = np.arange(len(suffixes))
    keys = windows[suffixes].astype(np.uint64)
    bytes_compared = 8
    while len(tied):
        order = np.argsort(keys)
        suffixes[tied] = suffixes[tied[order]]
        if bytes_compared >= depth:
            break
        is_group_start = changes(keys[order])
        still_tied = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        tied = tied[still_tied]
        group_ids = is_group_start[still_tied].cumsum(dtype=np.uint64)
        bits = (63 - len(tied).bit_length()) // 8 * 8
        keys = group_ids << bits | windows[suffixes[tied] + bytes_compared] >> (
            64 - bits
        )
        bytes_compared += bits // 8
    return suffixes


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix positions of a byte array, sorted by their first `depth` bytes (zero-padded).

    Stage one sorts the S-type suffixes (smaller than their successors) and places them at the
    tails of their first-byte buckets. Stage two is an induced sort: it scans the buckets left to
    right and puts each suffix's predecessor, if L-type, in the next free slot at its bucket's head.
    """
    if not len(data):
        return np.zeros(0, np.int64)
    is_s_type = _is_smaller_than_successor(data)
    s_suffixes = _radix_sort_suffixes(data, np.flatnonzero(is_s_type), depth)
    bucket_offsets = sizes_to_offsets(np.bincount(data, minlength=256))
    s_counts = np.bincount(data[is_s_type], minlength=256)
    s_starts = bucket_offsets[1:] - s_counts
    order = np.empty(len(data), np.int64)
    order[concat_ranges(s_starts, s_counts)] = s_suffixes
    bucket_heads = bucket_offsets[:-1].copy()
    follows_l_type = np.insert(~is_s_type, 0, False)

    def induce(suffixes: np.ndarray) -> None:
        induced = suffixes[follows_l_type[suffixes]] - 1
        first_bytes = data[induced]
        counts = np.bincount(first_bytes, minlength=256)
        order[concat_ranges(bucket_heads, counts)] = induced[
            np.argsort(first_bytes, kind="stable")
        ]
        bucket_heads[:] += counts

    induce(np.array([len(data)]))
    for byte in np.flatnonzero(np.diff(bucket_offsets)):
        cursor = bucket_offsets[byte]
        while cursor < bucket_heads[byte]:
            suffixes, cursor = order[cursor : bucket_heads[byte]], bucket_heads[byte]
            induce(suffixes)
        induce(order[s_starts[byte] : bucket_offsets[byte + 1]])
    return order


def compute_lcp_array(data: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Return each suffix's longest common prefix length with the previous entry, capped at `depth`."""
    windows = sliding_uint64(data, "<", padding=depth)
    lcp = np.zeros(len(suffixes), np.int64)
    active = np.arange(1, len(suffixes))
    for offset in range(0, depth, 8):
        diff_bits = (
            windows[suffixes[active] + offset] ^ windows[suffixes[active - 1] + offset]
        )
        lcp[active] += np.bitwise_count(~diff_bits & (diff_bits - 1)) // 8
        active = active[diff_bits == 0]
    max_lcp = len(data) - np.maximum(suffixes, np.roll(suffixes, 1))
    return np.minimum(lcp, max_lcp.clip(max=depth))
