"""Measure how far each source's term distribution diverges from the others in its language.

An outlier source is often spam, boilerplate or labelled with the wrong language, and its
overrepresented terms indicate which. All arithmetic uses integers, so results do not depend on
summation order.
"""

import dataclasses

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pqrmill.llm.scratch import checkpoint_phase
from pqrmill.llm.term_counts import BLOCK_BYTES, TermCounts, Tokenize, letter_runs
from pqrmill.scaling.groups import lookup_join, spread

GROUP_KEY = ["lang", "source"]

_TILE_KEY = ["lang", "bucket", "left", "right"]


@dataclasses.dataclass(frozen=True)
class AuditConfig:
    """Configuration for a source audit.

    A language's vocabulary is the terms that occur in at least `min_documents` of its documents.
    `smoothing` is added to each count, and a term's share is its relative frequency times `scale`,
    rounded down, plus 1. Up to `top_terms` terms are reported per source.

    The size settings bound task memory and do not affect results: text is processed in blocks of
    `block_bytes`, and each tile holds about `tile_terms` terms and twice `tile_sources` sources.
    """

    min_documents: int = 30
    smoothing: int = 5
    scale: int = 1_000_000_000
    top_terms: int = 50
    tokenize: Tokenize = letter_runs
    block_bytes: int = BLOCK_BYTES
    tile_terms: int = 4096
    tile_sources: int = 64

    def share(self, count: Column, total: Column) -> Column:
        """Return a term's smoothed share in a vocabulary of `n_terms` terms.

        Falls back to decimal arithmetic where 64-bit integers would overflow.
        """
        count = (count + self.smoothing).cast("bigint")
        denominator = F.greatest(total + self.smoothing * F.col("n_terms"), F.lit(1))
        bigint_share, decimal_share = (
            F.call_function("div", count.cast(dtype) * self.scale, denominator)
            for dtype in ("bigint", "decimal(19, 0)")
        )
        return 1 + F.when(count <= (2**63 - 1) // self.scale, bigint_share).otherwise(
            decimal_share
        )


def _compute_tile_distances(tile: pa.Table) -> pa.Table:
    """Compute a tile's contribution to the L1 distances between its left and right sources.

    A row with a null term holds a source's default `share`, used for terms it does not contain.
    Tiles in bucket 0 add the difference in default shares for all `n_terms`, and each tile corrects
    that baseline for the terms it contains. A term therefore needs no work in a tile where no
    source uses it.
    """
    sources, cells = (
        tile.filter(predicate(tile["term"])) for predicate in (pc.is_null, pc.is_valid)
    )
    names = sources["source"].combine_chunks()
    default_shares = sources["share"].to_numpy()
    terms = cells["term"].combine_chunks().dictionary_encode()
    shares = np.repeat(default_shares[:, None], len(terms.dictionary), axis=1)
    source_indices = pc.index_in(cells["source"], names).to_numpy()
    shares[source_indices, terms.indices.to_numpy()] = cells["share"].to_numpy()

    tile_info = sources.slice(0, 1).to_pylist()[0]
    sides = sources["side"].to_numpy()
    left, right = (
        np.flatnonzero(sides == tile_info[side]) for side in ("left", "right")
    )
    baseline_weight = tile_info["n_terms"] * (tile_info["bucket"] == 0) - len(
        terms.dictionary
    )
    distances = baseline_weight * np.abs(
        default_shares[left, None] - default_shares[right]
    )
    right_shares = shares[right]
    for row, source in enumerate(left):
        distances[row] += np.abs(right_shares - shares[source]).sum(axis=1)
    rows, columns = np.nonzero(
        (left[:, None] < right) | (tile_info["left"] != tile_info["right"])
    )
    return pa.table(
        {
            "lang": pa.repeat(tile_info["lang"], len(rows)),
            "one": names.take(left[rows]),
            "other": names.take(right[columns]),
            "value": distances[rows, columns],
        }
    )


def _compute_l1_distances(
    groups: DataFrame, cells: DataFrame, config: AuditConfig
) -> DataFrame:
    """Compute the L1 distance between the term shares of each pair of sources in a language."""
    n_buckets = F.greatest(F.ceil(F.col("n_terms") / config.tile_terms), F.lit(1))
    n_sides = F.ceil(F.col("n_sources") / config.tile_sources)
    default_shares = groups.withColumn(
        "bucket", F.explode(F.sequence(F.lit(0), n_buckets - 1))
    )
    default_shares = default_shares.withColumn(
        "share", config.share(F.lit(0), F.col("total"))
    )
    pairs = (
        cells.withColumn("bucket", F.pmod(F.xxhash64("term"), n_buckets))
        .unionByName(default_shares, allowMissingColumns=True)
        .withColumn("side", F.pmod(F.xxhash64("source"), n_sides))
        .withColumn("facing", F.explode(F.sequence(F.lit(0), n_sides - 1)))
        .withColumns(
            {"left": F.least("side", "facing"), "right": F.greatest("side", "facing")}
        )
        .select(*_TILE_KEY, "side", "n_terms", "source", "term", "share")
        .transform(spread, *_TILE_KEY)
        .groupBy(*_TILE_KEY)
        .applyInArrow(
            _compute_tile_distances,
            "lang string, one string, other string, value bigint",
        )
        .groupBy("lang", "one", "other")
        .agg(F.sum("value").alias("value"))
    )
    symmetric_pairs = F.stack(F.lit(2), "one", "other", "other", "one").alias(
        "source", "item"
    )
    return pairs.select("lang", symmetric_pairs, "value")


def _rank_report_rows(rows: DataFrame, part: str) -> DataFrame:
    window = Window.partitionBy(*GROUP_KEY).orderBy(F.desc("value"), "item")
    rank = F.row_number().over(window).alias("rank")
    return rows.select(*GROUP_KEY, F.lit(part).alias("part"), "item", "value", rank)


def audit_sources(docs: DataFrame, config: AuditConfig = AuditConfig()) -> DataFrame:
    """Compare the smoothed term shares of every `source` within its `lang`.

    Returns `lang`, `source`, `part`, `item`, `value` and `rank`. Where `part` is `pair`, the items
    are all other sources in the language, and the value is the L1 distance between the two sources'
    shares over the language's vocabulary. Where `part` is `term`, the items are the source's most
    overrepresented terms, and the value is the source's share minus the language-wide share. Ranks
    start at 1 per source and part, by descending value, with ties broken by item in UTF-8 order.

    A null text, language or source is treated as an empty string. Every row counts as a document,
    including duplicates, and long texts are not truncated. A source with no terms has uniform
    shares, and all distances are 0 in a language with an empty vocabulary. Other columns are
    ignored, and empty input gives an empty result.
    """
    counts = TermCounts(docs, GROUP_KEY, config.tokenize, config.block_bytes)
    vocabulary = counts.totals("lang").filter(
        F.col("n_documents") >= config.min_documents
    )
    vocabulary = checkpoint_phase(
        vocabulary.select("lang", "term", F.col("n_occurrences").alias("in_lang"))
    )
    cells = checkpoint_phase(
        lookup_join(counts.partial(), vocabulary, ["lang", "term"])
        .groupBy(*GROUP_KEY, "term", "in_lang")
        .agg(F.sum("n_occurrences").alias("in_group"))
    )

    groups = counts.groups()
    vocabulary_stats = vocabulary.groupBy("lang").agg(
        F.count("*").alias("n_terms"), F.sum("in_lang").alias("lang_total")
    )
    source_counts = groups.groupBy("lang").agg(F.count("*").alias("n_sources"))
    groups = checkpoint_phase(
        groups.join(
            cells.groupBy(*GROUP_KEY).agg(F.sum("in_group").alias("total")),
            GROUP_KEY,
            "left",
        )
        .transform(
            lookup_join, source_counts.join(vocabulary_stats, "lang", "left"), ["lang"]
        )
        .fillna(0)
    )
    cells = lookup_join(cells, groups, GROUP_KEY).withColumn(
        "share", config.share(F.col("in_group"), F.col("total"))
    )

    excess = F.col("share") - config.share(F.col("in_lang"), F.col("lang_total"))
    overrepresented = cells.withColumns(
        {"item": F.col("term"), "value": excess}
    ).filter("value > 0")
    return _rank_report_rows(
        _compute_l1_distances(groups, cells, config), "pair"
    ).unionByName(
        _rank_report_rows(overrepresented, "term").filter(
            F.col("rank") <= config.top_terms
        )
    )
