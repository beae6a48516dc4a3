"""A toxicity classifier with counterfactual logit pairing (Garg et al., 2019).

The model is a logistic regression on log2(1 + count) of unigrams, word prefixes and bigrams. In
labelled data some identity terms appear mostly in toxic text, so a naive model learns that the term
itself is toxic. To reduce this bias, each labelled sentence containing an identity term is paired
with counterfactuals that substitute other terms, and any gap between their logits is penalised.
"""

import dataclasses
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pqrmill.llm.arrays import (
    changes,
    from_list_array,
    mix,
    sliding_uint64,
    sizes_to_offsets,
    offsets_to_segment_ids,
    to_list_array,
)
from pqrmill.llm.documents import (
    DOC_KEY,
    add_doc_key,
    map_text_blocks,
    packed,
    make_text_udf,
    unpack_with_results,
    text_or_empty,
)
from pqrmill.llm.identity_terms import IDENTITY_TERMS, generate_counterfactual_pairs
from pqrmill.llm.scratch import checkpoint_phase
from pqrmill.llm.text_blocks import TextBlock, build_word_byte_table

_WORD_BYTE_TABLE = build_word_byte_table(rb"[a-z0-9\x80-\xff]")
_UNICODE_PUNCTUATION = r"[\x{80}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"
# Prefix features let the inflected forms of a word share a weight.
_PREFIX_LENGTHS = range(4, 9)
_COUNT_BITS = 32


@dataclasses.dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and training hyperparameters.

    Training uses a pseudo-random sample of at most `max_documents` untruncated labelled texts,
    totalling at most `max_bytes`, and up to `max_pairs` counterfactual pairs drawn from it. Feature
    selection keeps every feature whose G statistic against the label is at least `min_evidence`
    (the default corresponds to p = 0.0001). `pairing` weights the mean squared counterfactual logit
    gap relative to the mean loss, and `sparsity` weights the L1 norm relative to the summed loss.
    """

    max_documents: int = 20_000
    max_bytes: int = 64_000_000
    max_pairs: int = 50_000
    min_evidence: float = 15.14
    pairing: float = 1.0
    sparsity: float = 0.3
    steps: int = 200
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return (row index, feature hash) arrays for every unigram, proper word prefix and bigram."""
    block = TextBlock.of(
        pc.replace_substring_regex(pc.utf8_lower(texts), _UNICODE_PUNCTUATION, " ")
    )
    words = block.words(_WORD_BYTE_TABLE)
    rows = offsets_to_segment_ids(words.offsets)
    hashes = block.hash_spans(words.starts, words.ends)
    bigram_ends = np.flatnonzero(~changes(rows))
    feature_groups = [
        (rows, hashes),
        (rows[bigram_ends], mix(hashes[bigram_ends - 1]) + hashes[bigram_ends]),
    ]
    prefixes = sliding_uint64(block.data)[words.starts]
    word_lengths = words.ends - words.starts
    for length in _PREFIX_LENGTHS:
        longer_words = np.flatnonzero(word_lengths > length)
        feature_groups.append(
            (
                rows[longer_words],
                mix(prefixes[longer_words] << np.uint64(64 - 8 * length)),
            )
        )
    rows, features = map(np.concatenate, zip(*feature_groups))
    return rows, features.view(np.int64)


def _count_distinct_pairs(
    rows: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (row index, value) pairs and their counts."""
    order = np.argsort(values)
    order = order[np.argsort(rows[order], kind="stable")]
    group_starts = np.flatnonzero(changes(rows[order]) | changes(values[order]))
    return (
        rows[order[group_starts]],
        values[order[group_starts]],
        np.diff(group_starts, append=len(order)),
    )


def _count_document_frequencies(block: pa.RecordBatch) -> pa.RecordBatch:
    """Count the documents (`holders`) and toxic documents (`marked`) containing each feature."""
    rows, hashes, _ = _count_distinct_pairs(*_extract_features(block["text"]))
    codes, features = pd.factorize(hashes)
    toxic_counts = np.bincount(codes, block["toxic"].to_numpy()[rows]).astype(np.int64)
    return pa.record_batch(
        {"feature": features, "holders": np.bincount(codes), "marked": toxic_counts}
    )


def _encode_features(texts: pa.Array, vocabulary: pd.Index) -> pa.ListArray:
    """Encode each text as a list of vocabulary indices, with counts packed into the low bits."""
    rows, features = _extract_features(texts)
    indices = vocabulary.get_indexer(features)
    rows, indices, counts = _count_distinct_pairs(
        rows[indices >= 0], indices[indices >= 0]
    )
    sizes = np.bincount(rows, minlength=len(texts))
    return to_list_array(sizes_to_offsets(sizes), indices << _COUNT_BITS | counts)


class _SparseCountMatrix:
    """Sparse matrix of `_encode_features` output, log-scaled so text length does not dominate."""

    def __init__(self, encoded: pa.Array | pa.ChunkedArray, n_features: int):
        offsets, entries = from_list_array(encoded)
        self.columns, counts = np.divmod(entries, 1 << _COUNT_BITS)
        self.values = np.log2(1 + counts)
        self.rows = offsets_to_segment_ids(offsets)
        self.height = len(encoded)
        self.width = n_features

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.height)

    def transposed_times(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * values[self.rows], self.width)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


@dataclasses.dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression model with one weight per feature hash in `vocabulary`, plus a `bias`."""

    vocabulary: pd.Index
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        features = _SparseCountMatrix(
            _encode_features(texts, self.vocabulary), len(self.weights)
        )
        return pa.array(_sigmoid(self.bias + features.times(self.weights)))


def is_held_out(doc_id: Column) -> Column:
    """Check whether a document is in the 20% held-out test split. Null ids are never held out."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Sample (`text`, `toxic`) rows by key and size, so only the selected texts are shuffled."""
    keyed_df = add_doc_key(docs).where(F.col("row.doc_id").isNotNull())
    doc_labels_df = (
        labels.where(F.col("toxic").isin(0, 1))
        .groupBy(F.col("doc_id").cast("bigint").alias("doc_order"))
        .agg(F.max("toxic").cast("int").alias("toxic"))
    )
    candidates = (
        keyed_df.select(
            *DOC_KEY, F.octet_length(text_or_empty()).cast("bigint").alias("size")
        )
        .where(F.col("size") <= config.max_bytes)
        .join(doc_labels_df, "doc_order")
        .distinct()
        .orderBy(F.xxhash64(*DOC_KEY), *DOC_KEY)
        .limit(config.max_documents)
        .toArrow()
    )
    selected = candidates.slice(
        0, np.count_nonzero(np.cumsum(candidates["size"]) <= config.max_bytes)
    )
    sample_df = keyed_df.join(
        F.broadcast(docs.sparkSession.createDataFrame(selected)), DOC_KEY
    )
    return checkpoint_phase(
        sample_df.dropDuplicates(DOC_KEY).select(text_or_empty().alias("text"), "toxic")
    )


def _select_vocabulary(sample_df: DataFrame, config: TrainingConfig) -> pd.Index:
    """Select the features whose G statistic against the label is at least `min_evidence`."""
    n_docs, n_toxic = sample_df.agg(
        F.count("*"), F.count_if(F.col("toxic") == 1)
    ).first()
    if n_toxic in (0, n_docs):
        return pd.Index([], np.int64)

    def cell_term(observed: Column, row_total: Column, class_rate: float) -> Column:
        return F.when(
            observed > 0, observed * F.log(observed / (row_total * class_rate))
        ).otherwise(0)

    def row_term(row_total: Column, row_toxic: Column) -> Column:
        toxic_rate = n_toxic / n_docs
        return cell_term(row_toxic, row_total, toxic_rate) + cell_term(
            row_total - row_toxic, row_total, 1 - toxic_rate
        )

    doc_freq = F.col("holders")
    toxic_freq = F.col("marked")
    g_statistic = 2 * (
        row_term(doc_freq, toxic_freq)
        + row_term(n_docs - doc_freq, n_toxic - toxic_freq)
    )
    selected_df = (
        map_text_blocks(
            sample_df,
            _count_document_frequencies,
            "feature bigint, holders bigint, marked bigint",
        )
        .groupBy("feature")
        .agg(F.sum("holders").alias("holders"), F.sum("marked").alias("marked"))
        .where(g_statistic >= config.min_evidence)
        .select("feature")
    )
    return pd.Index(np.sort(selected_df.toArrow()["feature"]))


def _collect_features(
    df: DataFrame, text_columns: list[str], vocabulary: pd.Index, limit: int
) -> pa.Table:
    """Collect up to `limit` rows in deterministic order, with text columns encoded as features."""

    def encode(*columns: pa.Array) -> pa.StructArray:
        return pa.StructArray.from_arrays(
            [_encode_features(c, vocabulary) for c in columns], text_columns
        )

    encode_udf = make_text_udf(
        encode, ", ".join(f"{name} array<bigint>" for name in text_columns)
    )
    encoded_df = df.withColumns(
        {"draw": F.xxhash64(*df.columns), "known": encode_udf(*text_columns)}
    )
    sample_df = encoded_df.drop(*text_columns).orderBy("draw").limit(limit)
    return sample_df.select("*", "known.*").drop("known").toArrow()


class PairedLoss:
    """Summed log loss over labelled texts, plus the counterfactual logit pairing penalty."""

    def __init__(
        self, labelled: pa.Table, pairs: pa.Table, n_features: int, pairing: float
    ):
        self.documents = _SparseCountMatrix(labelled["text"], n_features)
        self.toxic = labelled["toxic"].to_numpy()
        self.original, self.swapped = (
            _SparseCountMatrix(pairs[name], n_features) for name in ("text", "swapped")
        )
        self.pairing = pairing * len(labelled) / max(len(pairs), 1)

    def gradient(self, weights: np.ndarray, bias: float) -> np.ndarray:
        """Return the gradient with respect to the weights, with the bias derivative appended."""
        residuals = _sigmoid(bias + self.documents.times(weights)) - self.toxic
        scaled_gaps = (
            2
            * self.pairing
            * (self.original.times(weights) - self.swapped.times(weights))
        )
        pairing_grad = self.original.transposed_times(
            scaled_gaps
        ) - self.swapped.transposed_times(scaled_gaps)
        return np.append(
            self.documents.transposed_times(residuals) + pairing_grad, residuals.sum()
        )


def _optimise(
    labelled: pa.Table, pairs: pa.Table, n_features: int, config: TrainingConfig
) -> tuple[np.ndarray, float]:
    """Minimise the log loss, pairing penalty and L1 norm using Adam with soft thresholding."""
    loss = PairedLoss(labelled, pairs, n_features, config.pairing)
    labels = labelled["toxic"].to_numpy()
    l1_penalties = np.append(np.full(n_features, config.sparsity), 0)
    params = np.append(
        np.zeros(n_features), np.log((labels.sum() + 0.5) / ((1 - labels).sum() + 1))
    )
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, config.steps + 1):
        gradient = loss.gradient(params[:-1], params[-1])
        first_moment += (gradient - first_moment) / min(step, 5)
        second_moment += (gradient**2 - second_moment) / min(step, 20)
        learning_rates = (
            0.3 * (1 - step / config.steps) / (np.sqrt(second_moment) + 0.1)
        )
        params -= learning_rates * first_moment
        params = np.sign(params) * np.maximum(
            np.abs(params) - learning_rates * l1_penalties, 0
        )
    return params[:-1], float(params[-1])


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model using only the documents labelled 0 or 1 in `labels` (`doc_id`, `toxic`).

    Sampling, feature counting and counterfactual generation run in Spark; texts are collected to
    the driver only as encoded features. Documents with conflicting labels are treated as toxic, and
    duplicate rows count once. Null labels and labels with no matching document are ignored. With no
    usable labels, the model predicts non-toxic for every text.
    """
    sample_df = _sample_training_data(docs, labels, config)
    vocabulary = _select_vocabulary(sample_df, config)
    pairs_df = generate_counterfactual_pairs(sample_df, config.identity_terms)
    weights, bias = _optimise(
        _collect_features(sample_df, ["text"], vocabulary, config.max_documents),
        _collect_features(pairs_df, ["text", "swapped"], vocabulary, config.max_pairs),
        len(vocabulary),
        config,
    )
    return ToxicityModel(vocabulary[weights != 0], weights[weights != 0], bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity `score` in [0, 1] and a `predicted` label, which is 1 when `score` >= 0.5.

    The score depends only on the full text, so duplicate rows and null ids need no special handling
    and there is no shuffle. Null or empty texts score the same as texts with no in-vocabulary
    features. Empty input returns an empty result, and existing `score` and `predicted` columns are
    overwritten.
    """
    scored_df = packed(docs).withColumn(
        "score", make_text_udf(model.scores, "double")(text_or_empty())
    )
    return unpack_with_results(
        scored_df, score=F.col("score"), predicted=(F.col("score") >= 0.5).cast("int")
    )
