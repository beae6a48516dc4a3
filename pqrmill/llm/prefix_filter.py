"""Exact similarity-join filters that prune most dissimilar pairs without joining the full texts.

Prefix and positional filters: with shingles ordered by ascending frequency, two similar sets share
a shingle in their prefixes, and its position bounds their overlap (Xiao, Wang, Lin and Yu, 2008).
Template boilerplate sorts last and produces no join matches. Parity bitmaps then give another upper
bound on the overlap (Sandes, Teodoro and Melo, 2020). Shingles are not sampled, and neither filter
produces false negatives.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pqrmill.llm.arrays import to_list_array
from pqrmill.llm.documents import make_text_udf
from pqrmill.llm.minhash import SimilarityConfig, build_shingle_sets
from pqrmill.llm.scratch import checkpoint_phase
from pqrmill.scaling.copies import bit_mask, bitmap_word_index
from pqrmill.scaling.groups import fan_out_join, lookup_join

_PARITY_COLUMNS = [f"parity_{word}" for word in range(8)]
_PROBES_PER_SPLIT = 4096


def _rank_shingles(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Return each node's shingles that also occur in another component, with its parity bitmap.

    `n_left` is the shingle's 1-based rank within the node, by descending frequency.
    """

    def compute_shingles(block: pa.Array) -> pa.Array:
        offsets, shingles = build_shingle_sets(block, shingle_words)
        return to_list_array(offsets, shingles.view(np.int64))

    shingles = make_text_udf(compute_shingles, "array<bigint>")(F.col("text"))
    node_shingles = checkpoint_phase(
        texts.select("node", "component", F.explode(shingles).alias("shingle"))
    )
    is_shared = F.min("component") < F.max("component")
    counts = node_shingles.groupBy("shingle").agg(
        F.when(is_shared, F.count("*")).alias("holders")
    )
    node_window = Window.partitionBy("node")
    frequency_window = node_window.orderBy(F.desc_nulls_last("holders"), "shingle")
    word_idx = F.pmod(bitmap_word_index("shingle"), F.lit(len(_PARITY_COLUMNS)))
    parity = {
        name: F.bit_xor(F.when(word_idx == i, bit_mask("shingle")).otherwise(0)).over(
            node_window
        )
        for i, name in enumerate(_PARITY_COLUMNS)
    }
    return (
        lookup_join(node_shingles.drop("component"), counts, ["shingle"])
        .withColumns(
            {"n_left": F.row_number().over(frequency_window).cast("bigint"), **parity}
        )
        .filter(F.isnotnull("holders"))
        .drop("holders")
    )


def find_candidate_pairs(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return potentially similar pairs of nodes from different components, as structs `a` and `b`.

    `texts` has a unique `node`, its `component`, `text` and `n_shingles`; all columns except `text`
    are passed through. The result may contain duplicate pairs, so reduce it before shuffling.
    """

    def meets_threshold(overlap: Column, total_size: Column) -> Column:
        return 100 * overlap >= similarity.min_percent * (total_size - overlap)

    n_left = F.col("n_left")
    size = F.col("n_shingles")
    ranked = _rank_shingles(texts, similarity.shingle_words).join(
        texts.drop("text"), "node"
    )
    # Prefixes assume the best case: the larger set matches a subset, the smaller an equal-sized set.
    larger_prefixes = checkpoint_phase(
        ranked.filter(meets_threshold(n_left, size + n_left))
    )
    smaller_prefixes = larger_prefixes.filter(meets_threshold(n_left, 2 * size))
    total_size = F.col("a.n_shingles") + F.col("b.n_shingles")
    hamming_distance = sum(
        F.bit_count(F.col(f"a.{w}").bitwiseXOR(F.col(f"b.{w}")))
        for w in _PARITY_COLUMNS
    )
    max_overlap = F.least(
        "a.n_left", "b.n_left", F.shiftright(total_size - hamming_distance, 1)
    )
    return (
        fan_out_join(
            larger_prefixes.select("shingle", F.struct("*").alias("a")),
            smaller_prefixes.select("shingle", F.struct("*").alias("b")),
            "shingle",
            _PROBES_PER_SPLIT,
        )
        .filter("a.component != b.component AND a.n_shingles >= b.n_shingles")
        .filter(meets_threshold(max_overlap, total_size))
        .select("a", "b")
    )
