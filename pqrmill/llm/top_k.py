"""Exact top-k inner product search using term-at-a-time score accumulation.

A sparse vector is a row (`id`, `terms`, `weights`) with two integer arrays of equal length.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pqrmill.llm.arrays import changes, from_list_array, offsets_to_segment_ids
from pqrmill.llm.scratch import checkpoint_phase
from pqrmill.scaling.groups import spread
from pqrmill.storage import join_path, materialize_all, new_scratch_path

BLOCK_POSTINGS = 500_000
TILES_PER_WAVE = 4_096
# Once a term occurs in this fraction of rows, a dense update is faster than indexing those rows.
_DENSITY_THRESHOLD = 0.25
_ACCUMULATOR_CELLS = 1 << 18
_MAX_SCORE = 2**63 - 1
_NO_CANDIDATE = -(2**63)


def quantise(
    df: DataFrame, id_column: str, vector_column: str, scale: int
) -> DataFrame:
    """Quantise dense vectors to sparse vectors with the non-zero weights `floor(scale * x)`.

    Terms are component indices. Vectors that are null or have a null, NaN or infinite component
    are dropped.
    """
    vector = F.col(vector_column).cast("array<double>")
    is_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    dense = F.transform(vector, lambda x: F.floor(x * scale))
    return (
        df.filter(is_finite)
        .select(F.col(id_column).alias("id"), dense.alias("dense"))
        .select(
            "id",
            F.array_compact(F.transform("dense", lambda x, i: F.when(x != 0, i))).alias(
                "terms"
            ),
            F.filter("dense", lambda x: x != 0).alias("weights"),
        )
    )


def may_be_saturated(score: Column) -> Column:
    """Check whether a score is so large that it, or one of its weights, may be clipped to 64 bits."""
    return F.abs(score) > _MAX_SCORE // 2


class _InvertedIndex:
    """Inverted index mapping each term to its posting list of row indices and weights."""

    def __init__(self, vectors: pa.Table):
        self.ids = vectors["id"].to_numpy()
        offsets, terms = from_list_array(vectors["terms"])
        order = np.argsort(terms, kind="stable")
        terms = terms[order]
        rows = offsets_to_segment_ids(offsets)[order]
        group_starts = np.flatnonzero(changes(terms) | changes(rows))
        self.rows = rows[group_starts]
        self.weights = np.add.reduceat(
            from_list_array(vectors["weights"])[1][order], group_starts
        )
        self.terms, term_starts = np.unique(terms[group_starts], return_index=True)
        self.offsets = np.append(term_starts, len(group_starts))
        squared_norms = np.bincount(self.rows, self.weights.astype(float) ** 2)
        self.max_norm = math.sqrt(squared_norms.max(initial=0))

    def of(self, term_index: int, dtype: type) -> tuple[np.ndarray | slice, np.ndarray]:
        """Return a term's postings as (rows, weights), zero-filled to all rows if it is frequent."""
        span = slice(self.offsets[term_index], self.offsets[term_index + 1])
        rows = self.rows[span]
        weights = self.weights[span].astype(dtype, copy=False)
        if len(rows) < _DENSITY_THRESHOLD * len(self.ids):
            return rows, weights
        dense_weights = np.zeros(len(self.ids), dtype)
        dense_weights[rows] = weights
        return slice(None), dense_weights


def _accumulate_scores(
    queries: _InvertedIndex, candidates: _InvertedIndex
) -> np.ndarray:
    """Compute the dense query-by-candidate score matrix, summing in a dtype that cannot overflow."""
    score_bound = queries.max_norm * candidates.max_norm
    dtype = (
        np.int32 if score_bound < 2**30 else np.int64 if score_bound < 2**62 else object
    )
    scores = np.zeros((len(queries.ids), len(candidates.ids)), dtype)
    _, *shared_term_indices = np.intersect1d(
        queries.terms, candidates.terms, True, return_indices=True
    )
    for query_term_index, candidate_term_index in zip(*shared_term_indices):
        query_rows, query_weights = queries.of(query_term_index, dtype)
        candidate_rows, candidate_weights = candidates.of(candidate_term_index, dtype)
        is_dense = isinstance(query_rows, slice) or isinstance(candidate_rows, slice)
        cells = (
            (query_rows, candidate_rows)
            if is_dense
            else np.ix_(query_rows, candidate_rows)
        )
        scores[cells] += query_weights[:, None] * candidate_weights
    return (scores.clip(-_MAX_SCORE, _MAX_SCORE) if dtype is object else scores).astype(
        np.int64
    )


def _select_top_k(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each row's top `k` scores without sorting; ties favour lower columns."""
    k = min(k, scores.shape[1])
    kth_score = np.partition(scores, -k, axis=1)[:, [-k]]
    is_above = scores > kth_score
    is_tied = scores == kth_score
    n_remaining = k - is_above.sum(axis=1, keepdims=True)
    return np.nonzero(
        is_above
        | is_tied
        & (is_tied.cumsum(axis=1) <= n_remaining)
        & (kth_score != _NO_CANDIDATE)
    )


def _search_tile(
    queries: pa.Table, candidates: pa.Table, k: int, skip_own: bool
) -> pa.Table:
    results = [np.zeros((3, 0), np.int64)]
    if len(candidates):
        candidate_index = _InvertedIndex(candidates.sort_by("id"))
        batch_size = max(1, _ACCUMULATOR_CELLS // len(candidates))
        for start in range(0, len(queries), batch_size):
            query_index = _InvertedIndex(queries.slice(start, batch_size))
            scores = _accumulate_scores(query_index, candidate_index)
            if skip_own:
                scores[query_index.ids[:, None] == candidate_index.ids] = _NO_CANDIDATE
            rows, columns = _select_top_k(scores, k)
            results.append(
                np.stack(
                    [
                        query_index.ids[rows],
                        candidate_index.ids[columns],
                        scores[rows, columns],
                    ]
                )
            )
    return pa.table(list(np.concatenate(results, axis=1)), ["query_id", "id", "score"])


def _deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    array_columns = [
        F.col(name).cast("array<bigint>").alias(name) for name in ("terms", "weights")
    ]
    has_no_nulls = F.forall(F.concat("terms", "weights"), Column.isNotNull)
    return (
        vectors.filter(
            F.col("id").isNotNull()
            & has_no_nulls
            & (F.size("terms") == F.size("weights"))
        )
        .groupBy(F.col("id").cast("bigint").alias("id"))
        .agg(F.min(F.struct(*array_columns)).alias("vector"))
        .select("id", "vector.*")
    )


def _count_blocks(vectors: DataFrame, block_postings: int) -> int:
    n_postings = vectors.agg(F.sum(F.size("terms") + 1)).first()[0]
    return math.ceil((n_postings or 1) / block_postings)


def _assign_tiles(
    vectors: DataFrame,
    block_col: str,
    n_blocks: int,
    other_col: str,
    other_blocks: range,
) -> DataFrame:
    """Hash each vector into one of `n_blocks` blocks and replicate it for each of `other_blocks`."""
    block = F.pmod(F.xxhash64("id"), n_blocks).cast("int")
    other_block = F.explode(F.sequence(F.lit(other_blocks[0]), F.lit(other_blocks[-1])))
    return vectors.select("*", block.alias(block_col), other_block.alias(other_col))


def _search_wave(
    queries: DataFrame, candidates: DataFrame, k: int, skip_own: bool
) -> DataFrame:
    def search(tile_queries: pa.Table, tile_candidates: pa.Table) -> pa.Table:
        return _search_tile(tile_queries, tile_candidates, k, skip_own)

    tile_keys = "query_block", "candidate_block"
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        spread(queries, *tile_keys)
        .groupBy(*tile_keys)
        .cogroup(spread(candidates, *tile_keys).groupBy(*tile_keys))
        .applyInArrow(search, "query_id bigint, id bigint, score bigint")
        .select(
            "query_id", F.row_number().over(rank_window).alias("rank"), "id", "score"
        )
        .filter(F.col("rank") <= k)
    )


def find_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    skip_own: bool = True,
    block_postings: int = BLOCK_POSTINGS,
    wave_tiles: int = TILES_PER_WAVE,
) -> DataFrame:
    """Return up to `k` top-scoring candidates per query as (`query_id`, `rank`, `id`, `score`).

    Both sides are hash-partitioned by id into blocks of about `block_postings` weights. A task
    scores one tile (a query block against a candidate block), and the per-tile top `k` results are
    then merged. Neither side is broadcast, and identical vectors do not cause skew. Queries run in
    checkpointed waves of at most `wave_tiles` tiles (but at least one query block), so shuffle disk
    usage does not grow with the number of queries.

    Ties are broken by the smaller id. `skip_own` excludes the candidate with the query's own id.
    Empty vectors score 0, weights of duplicate terms are summed, and scores saturate at 64 bits.
    Rows with any null or with mismatched array lengths are dropped. Rows are deduplicated by id,
    keeping the one whose arrays sort first. Other columns are ignored, and the result is empty if
    either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, candidates = materialize_all(
        _deduplicate_vectors(queries), _deduplicate_vectors(candidates)
    )
    n_query_blocks = _count_blocks(queries, block_postings)
    n_candidate_blocks = _count_blocks(candidates, block_postings)
    wave_size = max(1, wave_tiles // n_candidate_blocks)
    output_dir = new_scratch_path(queries.sparkSession)
    for start in range(0, n_query_blocks, wave_size):
        wave = range(start, min(start + wave_size, n_query_blocks))
        query_tiles = _assign_tiles(
            queries,
            "query_block",
            n_query_blocks,
            "candidate_block",
            range(n_candidate_blocks),
        ).filter(F.col("query_block").between(wave[0], wave[-1]))
        candidate_tiles = _assign_tiles(
            candidates, "candidate_block", n_candidate_blocks, "query_block", wave
        )
        wave_df = checkpoint_phase(
            _search_wave(query_tiles, candidate_tiles, k, skip_own),
            join_path(output_dir, start),
        )
    return queries.sparkSession.read.schema(wave_df.schema).parquet(
        output_dir, recursiveFileLookup=True
    )
