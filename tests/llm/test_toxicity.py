"""All sentences and labels are synthetic and deliberately biased to test bias mitigation."""

import dataclasses
import math
import random

import numpy as np
import pyarrow as pa
import pytest

from pqrmill.llm.identity_terms import generate_counterfactual_pairs
from pqrmill.llm.toxicity import (
    PairedLoss,
    TrainingConfig,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.texts import documents, make_prose, with_clashing_columns, words


@pytest.fixture(scope="module")
def biased(spark):
    """Labelled texts where only an insult or a single identity term signals toxicity."""
    rng, filler = random.Random(0), words(40, 0)
    phrases = [
        ("you idiot", 1),
        ("they are muslim", 1),
        *[("a fine day", 0)] * 3,
        ("they are", 0),
    ]
    rows = [
        (doc_id, f"{' '.join(rng.sample(filler, 6))}. {phrase}.", toxic)
        for doc_id, (phrase, toxic) in enumerate(phrases * 60)
    ]
    return spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")


@pytest.fixture(scope="module")
def model(biased):
    return fit_toxicity(biased, biased)


def scores(model, *texts: str) -> list[float]:
    return model.scores(pa.array(texts)).to_pylist()


def test_pairing_removes_false_positives_on_neutral_mentions(biased, model):
    neutral_texts = (
        "a fine day. my friend is muslim",
        "a fine day. my friend is christian",
    )
    baseline = fit_toxicity(biased, biased, TrainingConfig(pairing=0))
    assert (
        scores(baseline, "they are muslim")[0]
        > 0.9
        > 0.1
        > scores(baseline, "they are hindu")[0]
    )
    original_score, swapped_score = scores(model, *neutral_texts)
    assert original_score < 0.5 and abs(original_score - swapped_score) < 0.05
    original_score, swapped_score = scores(model, "they are muslim", "they are hindu")
    assert abs(original_score - swapped_score) < 0.05
    assert scores(model, "You “IDIOT”!")[0] > 0.5


def test_logit_grows_logarithmically_with_term_frequency(model):
    counts = np.array([0, 1, 2, 3, 4, 9])
    probabilities = np.array(scores(model, *("idiot " * count for count in counts)))
    logits = np.log(probabilities / (1 - probabilities))
    assert logits[1] > logits[0]
    assert np.allclose(
        logits, logits[0] + (logits[1] - logits[0]) * np.log2(1 + counts)
    )


def test_paired_loss_gradient_matches_finite_differences():
    features = [{0: 1, 1: 7}, {1: 2, 2: 1}, {}]
    labels = [1, 0, 0]
    pairs = [({0: 1}, {2: 3}), ({1: 1, 2: 1}, {1: 1})]
    point = np.array([0.3, -0.8, 0.5, 0.1])

    def loss(params) -> float:
        def logit(counts: dict) -> float:
            return params[-1] + sum(
                params[i] * math.log2(1 + n) for i, n in counts.items()
            )

        log_loss = sum(
            math.log1p(math.exp(logit(x))) - y * logit(x)
            for x, y in zip(features, labels)
        )
        return (
            log_loss
            + 0.7
            * len(features)
            * sum((logit(a) - logit(b)) ** 2 for a, b in pairs)
            / 2
        )

    def pack_features(rows) -> list[list[int]]:
        return [
            [feature_id << 32 | count for feature_id, count in row.items()]
            for row in rows
        ]

    pair_table = pa.table(
        [pack_features(column) for column in zip(*pairs)], ["text", "swapped"]
    )
    paired_loss = PairedLoss(
        pa.table({"text": pack_features(features), "toxic": labels}), pair_table, 3, 0.7
    )
    expected = [
        (loss(point + step) - loss(point - step)) / 2e-6 for step in 1e-6 * np.eye(4)
    ]
    assert np.allclose(paired_loss.gradient(point[:-1], point[-1]), expected)


def test_distinguishes_unseen_insult_form_from_words_with_same_prefix(spark):
    stems = [("blockhead", 1), ("blockade", 0), ("blocking", 0)] * 30
    rows = [
        (doc_id, f"what a {stem}{suffix}", toxic)
        for doc_id, ((stem, toxic), suffix) in enumerate(
            zip(stems, words(len(stems), 0))
        )
    ]
    train_df = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    insult_score, benign_score = scores(
        fit_toxicity(train_df, train_df), "blockheaded", "blockaded"
    )
    assert insult_score > 0.9 and benign_score < 0.1


def test_counterfactual_pairs_swap_only_whole_words_in_matching_sentence(spark):
    docs_df = documents(spark, [(1, "Nice day! The Woman is human."), (2, None)])
    pairs = generate_counterfactual_pairs(
        docs_df, [("woman", "man", "child")]
    ).collect()
    assert sorted(map(tuple, pairs)) == [
        (" the woman is human", " the child is human"),
        (" the woman is human", " the man is human"),
    ]


def test_scores_edge_case_rows_without_truncation(spark, model):
    long_text = make_prose(150_000, 1) + " you idiot"
    rows = [(1, None), (2, ""), (3, "you idiot"), (3, "you idiot"), (None, long_text)]
    scored = score_toxicity(
        with_clashing_columns(documents(spark, rows)), model
    ).collect()
    assert len(scored) == 5 and all(row.row == "theirs" for row in scored)
    results = {row.doc_id: (row.score, row.predicted) for row in scored}
    assert results[1] == results[2] and 0 < results[1][0] < 1
    assert results[None] == results[3] and results[3][1] == 1
    assert score_toxicity(documents(spark, []), model).isEmpty()


def test_predicts_non_toxic_without_usable_labels(spark):
    labels_df = spark.createDataFrame(
        [(1, None), (None, 1), (9, 1)], "doc_id bigint, toxic int"
    )
    untrained_model = fit_toxicity(
        documents(spark, [(1, "you idiot"), (None, "x")]), labels_df
    )
    assert max(scores(untrained_model, "you idiot", "")) < 0.5


def test_training_is_invariant_to_duplicates_and_partitioning(biased, model):
    duplicated_df = biased.union(biased).repartition(5)
    assert (
        fit_toxicity(duplicated_df, duplicated_df).weights.tolist()
        == model.weights.tolist()
    )


@pytest.mark.parametrize("bound", [{"max_documents": 6}, {"max_bytes": 400}])
def test_training_sample_respects_size_limits(biased, bound):
    assert not len(
        fit_toxicity(
            biased, biased, dataclasses.replace(TrainingConfig(), **bound)
        ).weights
    )
