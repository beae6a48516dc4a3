"""Near-duplicate line removal by edit distance, using deletion neighbourhoods.

Two lines within edit distance `k` can be made equal by deleting at most `k` characters from each.
The hashes of these deletion variants are the join keys. A blocking step limits variant generation
to lines that could have a match: if a line is split into `k + 1` segments, `k` edits leave at least
one intact, so a line that shares no segment with another has no near-duplicate (Karch, Luxen and
Sanders, "Improved fast similarity search in dictionaries").
"""

import itertools
import operator
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pqrmill.llm.arrays import (
    GOLDEN_RATIO_64,
    changes,
    mix,
    sizes_to_offsets,
    concat_ranges,
)
from pqrmill.llm.documents import (
    DOC_KEY,
    digest,
    add_doc_key,
    unpack_with_results,
    text_or_empty,
    with_facts,
)
from pqrmill.llm.scratch import checkpoint_phase
from pqrmill.llm.text_blocks import iter_block_slices
from pqrmill.scaling.columns import with_columns_once
from pqrmill.scaling.groups import lookup_join, spread

_LINE_KEY = [*DOC_KEY, "line_no"]
_VARIANT_BATCH_SIZE = 1 << 18
# Lengths are rounded down to a multiple of this, so lines of similar length share a segment size.
_LENGTH_STEP = 8


def _is_blank(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\r")) == ""


def _blocking_keys(line: Column, length: Column, max_edits: int) -> Column:
    """Return blocking keys such that any two lines within `max_edits` share at least one.

    Segments are sized for the shorter line of a pair. The first and last are anchored to the ends
    of the other line and need no deletions: `head` and `tail` give the number of characters that
    variant generation can skip. Inner segments may shift. Very short lines have empty segments, so
    they all pass the filter.
    """

    def build_keys(segment_size: Column) -> Column:
        def build_key(index: int, start: Column) -> Column:
            return F.struct(
                F.xxhash64(
                    F.lit(index), F.substring(line, start + 1, segment_size)
                ).alias("piece"),
                (segment_size * int(index == 0)).alias("head"),
                (segment_size * int(index == max_edits)).alias("tail"),
            )

        shifts = range(-max_edits, max_edits + 1)
        inner_keys = (
            build_key(n, n * segment_size + shift)
            for n in range(1, max_edits)
            for shift in shifts
        )
        return F.array(
            build_key(0, F.lit(0)),
            *inner_keys,
            build_key(max_edits, length - segment_size)
        )

    shorter_lengths = (
        F.greatest(length - edits, F.lit(0)) for edits in range(max_edits + 1)
    )
    segment_sizes = (
        ((n - n % _LENGTH_STEP) / (max_edits + 1)).cast("int") for n in shorter_lengths
    )
    return F.flatten(F.transform(F.array_distinct(F.array(*segment_sizes)), build_keys))


def _get_distinct_lines(keyed_df: DataFrame, max_edits: int) -> DataFrame:
    """Return the first occurrence of each non-blank line, with a `line_id` and its `pieces`."""
    line, length = F.col("line"), F.col("length")
    blocking_keys = _blocking_keys(line, length, max_edits)
    return (
        keyed_df.select(
            *DOC_KEY,
            F.posexplode(F.split(text_or_empty(), "\n")).alias("line_no", "line")
        )
        .filter(~_is_blank(line))
        .withColumn("length", F.length(line))
        .select(
            digest(line).alias("digest"),
            F.struct(*_LINE_KEY, blocking_keys.alias("pieces")).alias("at"),
        )
        .groupBy("digest")
        .agg(F.min("at").alias("at"))
        .select(F.monotonically_increasing_id().alias("line_id"), "at.*")
    )


def _find_candidate_lines(keyed_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Return lines that share a blocking key, with their text and the `head` and `tail` to skip."""
    blocking_keys_df = lines_df.select("line_id", *_LINE_KEY, F.inline("pieces"))
    shared_keys_df = (
        blocking_keys_df.groupBy("piece")
        .count()
        .filter(F.col("count") > 1)
        .select("piece")
    )
    doc_candidates_df = (
        lookup_join(blocking_keys_df, shared_keys_df, ["piece"], "left_semi")
        .groupBy("line_id", *_LINE_KEY)
        .agg(F.min("head").alias("head"), F.min("tail").alias("tail"))
        .groupBy(*DOC_KEY)
        .agg(
            F.collect_list(F.struct("line_id", "line_no", "head", "tail")).alias(
                "wanted"
            )
        )
    )
    doc_lines_df = (
        with_facts(keyed_df, checkpoint_phase(doc_candidates_df))
        .select(*DOC_KEY, "wanted", text_or_empty().alias("text"))
        .dropDuplicates(DOC_KEY)
        .transform(with_columns_once, {"lines": F.split("text", "\n")})
    )
    candidates = F.transform(
        "wanted", lambda x: x.withField("line", F.get("lines", x["line_no"]))
    )
    return doc_lines_df.select(*DOC_KEY, F.inline(candidates))


def hash_deletion_variants(
    lines: list[str], heads: np.ndarray, tails: np.ndarray, max_edits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (line indices, hashes) for all variants with up to `max_edits` characters deleted.

    Only characters between a line's head and tail are deleted. The hash is polynomial, so each
    variant's hash can be computed from the line's prefix sums.
    """
    sizes = np.array([len(line) for line in lines])
    offsets = sizes_to_offsets(sizes)
    code_points = np.frombuffer("".join(lines).encode("utf-32-le"), np.uint32)
    powers = np.cumprod(np.full(sizes.max(), GOLDEN_RATIO_64))
    prefix_sums = np.insert(
        np.cumsum(mix(code_points + GOLDEN_RATIO_64) * powers[concat_ranges(0, sizes)]),
        0,
        0,
    )
    tail_starts = offsets[1:] - tails
    is_run_start = changes(code_points)

    def expand(
        line_idx: np.ndarray,
        suffix_start: np.ndarray,
        prefix_hash: np.ndarray,
        n_deleted: int,
    ) -> Iterator:
        """Yield variants recursively; `prefix_hash` covers the text kept before `suffix_start`."""
        shift = np.uint64(pow(int(GOLDEN_RATIO_64), -n_deleted, 2**64))
        yield line_idx, prefix_hash + (
            prefix_sums[offsets[line_idx + 1]] - prefix_sums[suffix_start]
        ) * shift
        if n_deleted == max_edits:
            return
        n_deletable = np.maximum(tail_starts[line_idx] - suffix_start, 0)
        batch_starts = np.flatnonzero(
            changes(sizes_to_offsets(n_deletable)[:-1] // _VARIANT_BATCH_SIZE)
        )
        for batch in np.split(np.arange(len(line_idx)), batch_starts[1:]):
            parent = batch.repeat(n_deletable[batch])
            delete_pos = concat_ranges(suffix_start[batch], n_deletable[batch])
            is_new = is_run_start[delete_pos] | (delete_pos == suffix_start[parent])
            parent = parent[is_new]
            delete_pos = delete_pos[is_new]
            next_hash = (
                prefix_hash[parent]
                + (prefix_sums[delete_pos] - prefix_sums[suffix_start[parent]]) * shift
            )
            yield from expand(
                line_idx[parent], delete_pos + 1, next_hash, n_deleted + 1
            )

    suffix_start = offsets[:-1] + heads
    return expand(
        np.arange(len(lines)),
        suffix_start,
        prefix_sums[suffix_start] - prefix_sums[offsets[:-1]],
        0,
    )


def is_within_edit_distance(first: str, second: str, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between two strings is at most `max_edits`."""
    if first == second:
        return True
    if max_edits < max(abs(len(first) - len(second)), 1):
        return False
    prefix_len = len(os.path.commonprefix([first, second]))
    return any(
        is_within_edit_distance(
            first[prefix_len + skip_first :],
            second[prefix_len + skip_second :],
            max_edits - 1,
        )
        for skip_first, skip_second in ((1, 1), (1, 0), (0, 1))
    )


def _find_near_duplicate_lines(candidates_df: DataFrame, max_edits: int) -> DataFrame:
    """Return the `line_id` of every candidate that is within `max_edits` of an earlier one.

    Exact duplicates are already removed, so the number of lines sharing a variant is bounded by
    alphabet size and line length, regardless of corpus size. Each line is compared with earlier
    lines only until its first match.
    """

    def emit_variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_slice in iter_block_slices(batch["line"]):
                ids, lines, heads, tails = batch[block_slice].columns
                skip_lengths = heads.to_numpy(), tails.to_numpy()
                for line_idx, hashes in hash_deletion_variants(
                    lines.to_pylist(), *skip_lengths, max_edits
                ):
                    columns = {
                        "line_id": ids.take(line_idx),
                        "variant": hashes.view(np.int64),
                    }
                    yield pa.record_batch(columns)

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = itertools.chain.from_iterable(batch.to_pylist() for batch in batches)
        duplicate_ids = set()
        for _, group in itertools.groupby(rows, operator.itemgetter("variant")):
            seen_lines: list[str] = []
            for line_id, line in {row["line_id"]: row["line"] for row in group}.items():
                if any(
                    is_within_edit_distance(line, other, max_edits)
                    for other in seen_lines
                ):
                    duplicate_ids.add(line_id)
                seen_lines.append(line)
        yield pa.record_batch({"line_id": pa.array(duplicate_ids, pa.int64())})

    return (
        spread(candidates_df.select("line_id", "line", "head", "tail"), "line_id")
        .mapInArrow(emit_variants, "line_id bigint, variant bigint")
        .withColumn("lines", F.count("*").over(Window.partitionBy("variant")))
        .filter(F.col("lines") > 1)
        .join(candidates_df, "line_id")
        .repartition("variant")
        .sortWithinPartitions("variant", *_LINE_KEY)
        .select("variant", "line_id", "line")
        .mapInArrow(verify_candidates, "line_id bigint")
    )


def remove_repeated_lines(docs: DataFrame, max_edits: int = 1) -> DataFrame:
    """Remove from `text` each line that is within `max_edits` of an earlier line of the input.

    Lines are split on line feeds and ordered by document id, then line number. An edit inserts,
    deletes or replaces one code point. The threshold applies to lines of any length, but blank
    lines are always kept. Adds `n_lines`, the number of non-blank input lines, and `removed_lines`,
    the zero-based indices of the removed lines. A line of `n` characters has about
    `n ** max_edits` variants, so thresholds above 1 are only practical for short lines.

    Null text stays null and has no lines. Rows with the same id and text are treated as one
    document and get the same result. Null ids sort last, and different texts with the same id are
    ordered by hash. Empty input returns an empty result, and existing columns with the same names
    as the output columns are overwritten.
    """
    keyed_df = add_doc_key(docs)
    lines_df = checkpoint_phase(_get_distinct_lines(keyed_df, max_edits))
    candidates_df = checkpoint_phase(_find_candidate_lines(keyed_df, lines_df))
    retained_df = checkpoint_phase(
        lines_df.join(
            _find_near_duplicate_lines(candidates_df, max_edits), "line_id", "left_anti"
        )
        .groupBy(*DOC_KEY)
        .agg(F.collect_list("line_no").alias("survivors"))
    )
    non_blank_indices = F.array_compact(
        F.transform("lines", lambda line, i: F.when(~_is_blank(line), i))
    )
    annotated_df = (
        with_facts(keyed_df, retained_df, "left")
        .transform(with_columns_once, {"lines": F.split(text_or_empty(), "\n")})
        .withColumn("filled", non_blank_indices)
        .withColumn(
            "removed", F.array_except("filled", F.coalesce("survivors", F.array()))
        )
    )
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "removed"
    )
    deduplicated_text = F.array_join(
        F.transform(retained_indices, lambda i: F.get("lines", i)), "\n"
    )
    return unpack_with_results(
        annotated_df,
        text=F.when(F.col("row.text").isNotNull(), deduplicated_text),
        n_lines=F.size("filled").cast("bigint"),
        removed_lines=F.col("removed"),
    )
