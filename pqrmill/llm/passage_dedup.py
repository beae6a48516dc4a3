"""Exact substring deduplication with sharded suffix arrays, keeping the first occurrence.

A *window* is `min_bytes` consecutive bytes of a text, and its *anchor* is its minimizer: the lowest
hash among its short substrings. Identical windows have the same anchor, and adjacent windows
usually do too; a run of windows with one anchor is a *segment*. Segments are sharded by anchor, so
a shard's suffix array covers every occurrence of each of its windows and the result is exact.
Segments whose anchor is unique in the corpus cannot repeat, so their bytes are not sent to a shard.

The fraction of repeated anchors grows with the corpus, and because segments overlap, their total
size can be several times that of the texts. Shards are therefore shuffled and sorted in *waves* of
bounded size, each of which frees its disk space before the next begins.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pqrmill.llm.arrays import (
    GOLDEN_RATIO_64,
    changes,
    merge_spans,
    sliding_uint64,
    sizes_to_offsets,
    concat_ranges,
    runs,
    to_list_array,
    rebatch_by_key,
)
from pqrmill.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    add_doc_key,
    map_text_blocks,
    make_text_udf,
    unpack_with_results,
    text_or_empty,
    with_facts,
)
from pqrmill.llm.scratch import checkpoint_phase
from pqrmill.llm.suffix_array import compute_lcp_array, build_suffix_array
from pqrmill.llm.text_blocks import BLOCK_BYTES, TextBlock
from pqrmill.scaling.groups import lookup_join, spread, union_all
from pqrmill.storage import LARGE_TEXT_WRITE_OPTIONS, interim_paths

MAX_SEGMENTS_PER_ANCHOR = 1_000
_SEGMENT_WINDOWS = 256
_MIN_WAVE_BYTES = 1 << 26
# Per-segment overhead of the shard and position columns.
_SEGMENT_OVERHEAD_BYTES = 24
_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def _compute_anchor_hashes(
    data: np.ndarray, min_bytes: int, thirds: int
) -> tuple[np.ndarray, int]:
    """Return the substring hash at each position and the length hashed, ~`thirds`/3 of a window."""
    hashes = sliding_uint64(data)[: len(data) - 7] * GOLDEN_RATIO_64
    length = 8
    while 6 * length <= thirds * min_bytes:
        hashes ^= hashes >> 29
        hashes = (
            hashes[:-length] * GOLDEN_RATIO_64 + hashes[length:]
        ) * GOLDEN_RATIO_64
        length *= 2
    return hashes, length


def _find_anchor_runs(
    data: np.ndarray, min_bytes: int, thirds: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and anchor of each run of windows with the same leftmost minimizer."""
    hashes, length = _compute_anchor_hashes(data, min_bytes, thirds)
    minimizers = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    n_covered = 1
    n_substrings = min_bytes - length + 1
    while step := min(n_covered, n_substrings - n_covered):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        n_covered += step
    starts = np.flatnonzero(changes(minimizers))
    return starts, hashes[minimizers[starts].astype(np.uint32)].view(np.int64)


def _find_segments(
    docs: pa.RecordBatch, min_bytes: int, thirds: int = 1
) -> pa.RecordBatch:
    """Split texts into segments: window ranges `start:end` with their anchor's `occurrences`."""
    block = TextBlock.of(docs["text"])
    data = np.pad(block.data, (0, min_bytes - 1))
    chunk_runs = []
    for first in range(0, len(block.content), 2 * BLOCK_BYTES):
        chunk = data[first : first + 2 * BLOCK_BYTES + min_bytes - 1]
        run_starts, anchors = _find_anchor_runs(chunk, min_bytes, thirds)
        chunk_runs.append((first + run_starts, anchors))
    run_starts, anchors = map(np.concatenate, zip(*chunk_runs))

    starts = np.union1d(run_starts, block.offsets[:-1])
    anchors = anchors[np.searchsorted(run_starts, starts, side="right") - 1]
    doc_indices = block.text_at(starts)
    ends = np.minimum(
        np.append(starts[1:], len(data)), block.offsets[doc_indices + 1] - min_bytes
    )
    starts = starts - block.offsets[doc_indices]
    ends = ends - block.offsets[doc_indices]
    starts, ends, anchors, doc_indices = np.stack([starts, ends, anchors, doc_indices])[
        :, starts < ends
    ]

    # Periodic text repeats the same anchor every few bytes, so merge those runs into one segment.
    is_segment_start = (
        changes(anchors) | changes(doc_indices) | changes(starts // _SEGMENT_WINDOWS)
    )
    first = np.flatnonzero(is_segment_start)
    occurrences = np.diff(first, append=len(is_segment_start))
    return pa.record_batch(
        {
            **{
                name: docs[name].take(doc_indices[first])
                for name in docs.schema.names
                if name != "text"
            },
            "anchor": anchors[first],
            "start": starts[first].astype(np.int32),
            "end": ends[first + occurrences - 1].astype(np.int32),
            "occurrences": occurrences,
        }
    )


def _find_shared_segments(
    texts: DataFrame, min_bytes: int, anchor_segments: int
) -> DataFrame:
    """Collect each document's `segments` whose anchor repeats in the corpus.

    Each segment has a `shard` and a `crowded` flag, which marks hot anchors.
    """
    segments = map_text_blocks(
        texts,
        lambda docs: _find_segments(docs, min_bytes),
        f"{DOC_KEY_SCHEMA}, anchor bigint, start int, end int, occurrences bigint",
    )
    repeated_anchors = (
        segments.groupBy("anchor")
        .agg(F.sum("occurrences").alias("total"))
        .filter(F.col("total") > 1)
        .select("anchor", (F.col("total") > anchor_segments).alias("crowded"))
    )
    segment = F.struct(F.hash("anchor").alias("shard"), "crowded", "start", "end")
    with interim_paths(texts.sparkSession) as new_temp_path:
        return checkpoint_phase(
            lookup_join(
                segments,
                checkpoint_phase(repeated_anchors, new_temp_path()),
                ["anchor"],
            )
            .select(*DOC_KEY, segment.alias("segment"))
            .repartition(*DOC_KEY)
            .groupBy(*DOC_KEY)
            .agg(F.collect_set("segment").alias("segments"))
        )


def _slice_bytes(block: TextBlock, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    buffers = [
        sizes_to_offsets(sizes).astype(np.int32),
        block.data[concat_ranges(starts, sizes)],
    ]
    return pa.Array.from_buffers(
        pa.binary(), len(sizes), [None, *map(pa.py_buffer, buffers)]
    )


def _extract_segments(docs: pa.RecordBatch, min_bytes: int) -> pa.RecordBatch:
    block = TextBlock.of(docs["text"])
    segments = docs["segments"].flatten()
    doc_indices = docs["segments"].value_parent_indices()
    starts = segments.field("start").to_numpy()
    sizes = segments.field("end").to_numpy() - starts + min_bytes - 1
    return pa.record_batch(
        {
            **{name: docs[name].take(doc_indices) for name in DOC_KEY},
            **{name: segments.field(name) for name in ("shard", "start")},
            "bytes": _slice_bytes(block, block.offsets[doc_indices] + starts, sizes),
        }
    )


def _split_by_longer_anchors(
    segments: pa.RecordBatch, min_bytes: int
) -> pa.RecordBatch:
    """Split the segments in `text` by anchors twice as long, which are far more selective."""
    block = TextBlock.of(segments["text"])
    indexed = pa.record_batch(
        {"owner": np.arange(len(block)), "text": segments["text"]}
    )
    subsegments = _find_segments(indexed, min_bytes, thirds=2)
    parent_indices, starts, ends = (
        subsegments[name].to_numpy() for name in ("owner", "start", "end")
    )
    return pa.record_batch(
        {
            **{name: segments[name].take(parent_indices) for name in DOC_KEY},
            "shard": subsegments["anchor"],
            "start": segments["start"].to_numpy()[parent_indices] + starts,
            "bytes": _slice_bytes(
                block,
                block.offsets[parent_indices] + starts,
                ends - starts + min_bytes - 1,
            ),
        }
    )


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    """Keep the earliest of identical segments; only it can hold a window's first occurrence."""
    first_position = F.min(F.struct(*DOC_KEY, "start")).alias("place")
    return (
        segments.groupBy("shard", "bytes")
        .agg(first_position)
        .select("shard", "bytes", "place.*")
    )


def _sum_sizes(df: DataFrame, size: Column | str) -> int:
    return df.agg(F.sum(size)).first()[0] or 0


def _build_wave_filters(
    n_bytes: int, wave_bytes: int
) -> list[Callable[[Column], Column]]:
    """Return one shard predicate for each wave needed to process `n_bytes`."""
    n_waves = -(-n_bytes // wave_bytes)
    return [
        lambda shard, wave=wave: F.pmod(shard, n_waves) == wave
        for wave in range(n_waves)
    ]


def _iter_segment_waves(
    segmented_docs: DataFrame, is_hot: bool, min_bytes: int, wave_bytes: int
) -> Iterator[DataFrame]:
    """Yield waves of segments with their `bytes`: hot-anchor ones if `is_hot`, else the rest."""
    segments = segmented_docs.select(F.inline("segments")).filter(
        F.col("crowded") == is_hot
    )
    size = F.col("end") - F.col("start") + min_bytes + _SEGMENT_OVERHEAD_BYTES
    for in_wave in _build_wave_filters(_sum_sizes(segments, size), wave_bytes):
        wave_segments = F.filter(
            "segments",
            lambda segment: (segment.crowded == is_hot) & in_wave(segment.shard),
        )
        yield map_text_blocks(
            segmented_docs.select(
                *DOC_KEY, "text", wave_segments.alias("segments")
            ).filter(F.size("segments") > 0),
            lambda block: _extract_segments(block, min_bytes),
            f"{DOC_KEY_SCHEMA}, shard int, start int, bytes binary",
        )


def _iter_hot_anchor_waves(
    segments: DataFrame, min_bytes: int, anchor_segments: int, wave_bytes: int
) -> Iterator[DataFrame]:
    """Yield waves of hot-anchor segments, resharded by longer anchors to reduce skew.

    Duplicates are collapsed before the shuffle. Segments are exploded into individual windows only
    when the longer anchor is also hot.
    """
    subsegments = map_text_blocks(
        _deduplicate_segments(segments).withColumnRenamed("bytes", "text"),
        lambda block: _split_by_longer_anchors(block, min_bytes),
        f"{DOC_KEY_SCHEMA}, shard bigint, start int, bytes binary",
    )
    last_offset = F.length("bytes") - min_bytes
    window = F.substring("bytes", F.col("offset") + 1, min_bytes)
    with interim_paths(segments.sparkSession) as new_temp_path:
        subsegments = checkpoint_phase(
            _deduplicate_segments(subsegments),
            new_temp_path(),
            **LARGE_TEXT_WRITE_OPTIONS,
        )
        hot_shards = subsegments.groupBy("shard").agg(
            F.count("*").alias("n"), F.sum(last_offset + 1).alias("size")
        )
        hot_shards = checkpoint_phase(
            hot_shards.filter(F.col("n") > anchor_segments), new_temp_path()
        )
        yield lookup_join(subsegments, hot_shards, ["shard"], "left_anti").repartition(
            "shard"
        )
        windows = (
            spread(
                lookup_join(subsegments, hot_shards, ["shard"], "left_semi"), "bytes"
            )
            .withColumn("offset", F.explode(F.sequence(F.lit(0), last_offset)))
            .withColumns({"start": F.col("start") + F.col("offset"), "bytes": window})
            .withColumn("shard", F.xxhash64("bytes"))
        )
        for in_wave in _build_wave_filters(
            _sum_sizes(hot_shards, "size") * (min_bytes + _SEGMENT_OVERHEAD_BYTES),
            wave_bytes,
        ):
            yield _deduplicate_segments(windows.filter(in_wave(F.col("shard"))))


def _iter_shard_waves(
    segmented_docs: DataFrame, min_bytes: int, anchor_segments: int, wave_bytes: int
) -> Iterator[DataFrame]:
    """Yield waves of distinct segments, with each shard in a single partition.

    Each wave must be consumed before the next is requested.
    """
    for segments in _iter_segment_waves(segmented_docs, False, min_bytes, wave_bytes):
        yield _deduplicate_segments(segments.repartition("shard"))
    # Splitting segments again roughly triples the data, so use a third of the wave size.
    for segments in _iter_segment_waves(
        segmented_docs, True, min_bytes, -(-wave_bytes // 3)
    ):
        yield from _iter_hot_anchor_waves(
            segments, min_bytes, anchor_segments, wave_bytes
        )


def _find_first_occurrences_in_shard(shard: pa.Table, min_bytes: int) -> pa.Table:
    """Return the `start:end` ranges of windows that have no earlier duplicate in the shard."""
    shard = shard.sort_by([(name, "ascending") for name in (*DOC_KEY, "start")])
    block = TextBlock.of(shard["bytes"])
    is_window = np.zeros(len(block.content), bool)
    is_window[concat_ranges(block.offsets[:-1], block.sizes - min_bytes + 1)] = True
    suffixes = build_suffix_array(block.data, min_bytes)
    windows = suffixes[is_window[suffixes]]
    group_starts = np.flatnonzero(
        compute_lcp_array(block.data, windows, min_bytes) < min_bytes
    )
    is_first = np.zeros_like(is_window)
    is_first[np.minimum.reduceat(windows, group_starts)] = True
    starts, ends = runs(is_first)
    segment_indices = block.text_at(starts)
    shift = shard["start"].to_numpy()[segment_indices] - block.offsets[segment_indices]
    doc_keys = {name: shard[name].take(segment_indices) for name in DOC_KEY}
    return pa.table({**doc_keys, "start": starts + shift, "end": ends + shift})


def _find_first_occurrences(
    texts: DataFrame,
    shared_segments: DataFrame,
    min_bytes: int,
    anchor_segments: int,
    wave_bytes: int | None,
) -> DataFrame:
    """Collect each document's first-occurrence window ranges in `shared_segments` as `firsts`."""
    spark = texts.sparkSession
    schema = f"{DOC_KEY_SCHEMA}, start bigint, end bigint"

    def process_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in rebatch_by_key(batches, "shard"):
            yield from _find_first_occurrences_in_shard(shard, min_bytes).to_batches()

    with interim_paths(spark) as new_result_path:
        with interim_paths(spark) as new_text_path:
            segmented_docs = with_facts(texts, shared_segments).withColumn(
                "n_bytes", F.octet_length("text")
            )
            segmented_docs = checkpoint_phase(
                segmented_docs, new_text_path(), **LARGE_TEXT_WRITE_OPTIONS
            )
            wave_bytes = wave_bytes or max(
                _sum_sizes(segmented_docs, "n_bytes") // 2, _MIN_WAVE_BYTES
            )
            wave_results = [spark.createDataFrame([], schema).limit(0)]
            for shards in _iter_shard_waves(
                segmented_docs, min_bytes, anchor_segments, wave_bytes
            ):
                wave = shards.sortWithinPartitions("shard").mapInArrow(
                    process_shards, schema
                )
                wave_results.append(checkpoint_phase(wave, new_result_path()))
        first_occurrences = F.collect_list(F.struct("start", "end")).alias("firsts")
        return checkpoint_phase(
            union_all(wave_results)
            .repartition(*DOC_KEY)
            .groupBy(*DOC_KEY)
            .agg(first_occurrences)
        )


def _remove_repeats(
    texts: pa.Array,
    shared_segments: pa.ListArray,
    first_occurrences: pa.ListArray,
    min_bytes: int,
) -> pa.StructArray:
    """Remove duplicate windows from each text and return the kept bytes and removed spans.

    A window is a duplicate if it is in `shared_segments` but not in `first_occurrences`.
    """
    block = TextBlock.of(texts)
    is_duplicate = np.zeros(len(block.content), bool)
    for ranges, value in ((shared_segments, True), (first_occurrences, False)):
        starts, ends = (
            ranges.flatten().field(name).to_numpy() for name in ("start", "end")
        )
        is_duplicate[
            concat_ranges(
                block.offsets[ranges.value_parent_indices()] + starts, ends - starts
            )
        ] = value
    starts, ends = runs(is_duplicate)
    starts, ends = merge_spans(starts, ends + min_bytes - 1)
    doc_indices = block.text_at(starts)

    is_kept = np.ones_like(is_duplicate)
    is_kept[concat_ranges(starts, ends - starts)] = is_kept[block.offsets[1:] - 1] = (
        False
    )
    sizes = block.sizes - np.bincount(doc_indices, ends - starts, len(block)).astype(
        np.int64
    )
    buffers = [sizes_to_offsets(sizes).astype(np.int32), block.data[is_kept]]
    kept_bytes = pa.Array.from_buffers(
        pa.binary(), len(block), [None, *map(pa.py_buffer, buffers)]
    )
    spans = [starts - block.offsets[doc_indices], ends - block.offsets[doc_indices]]
    spans = pa.StructArray.from_arrays(spans, ["start", "end"])
    spans = to_list_array(np.searchsorted(starts, block.offsets), spans)
    return pa.StructArray.from_arrays([kept_bytes, spans], ["kept", "spans"])


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 100,
    anchor_segments: int = MAX_SEGMENTS_PER_ANCHOR,
    wave_bytes: int | None = None,
) -> DataFrame:
    """Remove every byte covered by a `min_bytes`-byte substring that also occurs earlier.

    An occurrence is earlier if it is in a document with a smaller id, or starts at a lower offset
    in the same document. Substrings are matched against the original input, may overlap, and never
    span documents. Adds `removed_spans`, the maximal removed ranges (`start`, exclusive `end`) as
    UTF-8 byte offsets; `kept_bytes`; and `kept_text`, in which partially removed characters become
    U+FFFD. Anchors with more than `anchor_segments` segments are spread across many shards, and
    about `wave_bytes` of segments (by default half the total text size) are shuffled at a time.
    Neither setting affects the result.

    Null text is treated as empty, and texts shorter than `min_bytes` are unchanged. Rows with the
    same id and text are treated as one document and get the same result. Null ids sort last, and
    different texts with the same id are ordered by hash. Empty input returns an empty result, and
    existing columns with the same names as the output columns are overwritten.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    if wave_bytes is not None and wave_bytes < 1:
        raise ValueError("wave_bytes must be positive")
    rows = add_doc_key(docs)
    texts = rows.select(*DOC_KEY, text_or_empty().alias("text"))
    shared_segments = _find_shared_segments(texts, min_bytes, anchor_segments)
    first_occurrences = _find_first_occurrences(
        texts, shared_segments, min_bytes, anchor_segments, wave_bytes
    )
    remove_repeats_udf = make_text_udf(
        lambda *columns: _remove_repeats(*columns, min_bytes),
        f"kept binary, spans {_SPANS_TYPE}",
    )
    return unpack_with_results(
        with_facts(rows, shared_segments, "left")
        .transform(with_facts, first_occurrences, "left")
        .select(
            "row",
            remove_repeats_udf(text_or_empty(), "segments", "firsts").alias("result"),
        ),
        removed_spans=F.col("result.spans"),
        kept_bytes=F.col("result.kept"),
        kept_text=F.make_valid_utf8(F.col("result.kept").cast("string")),
    )
