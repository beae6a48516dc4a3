import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from pqrmill.llm import near_dedup
from pqrmill.llm.components import find_smallest_reachable
from pqrmill.llm.minhash import SimilarityConfig, prune_candidate_pairs
from pqrmill.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from pqrmill.llm.prefix_filter import find_candidate_pairs
from tests.llm import brute_force
from tests.llm.texts import (
    collect_by_doc_id,
    documents,
    make_prose,
    with_clashing_columns,
    words,
)


def test_posterior_matches_beta_tail_probability():
    grid = np.linspace(0, 1, 200_001)
    density = grid**24 * (1 - grid) ** 8
    tail = density[grid >= 0.8].sum() / density.sum()
    assert SimilarityConfig().posterior(24, 32) == pytest.approx(tail, rel=1e-3)


def unpruned_pair_fraction(
    similarity: SimilarityConfig, n_shared: int, n_unique: int
) -> float:
    """Return the unpruned fraction of pairs with `n_shared` common and `n_unique` extra words each."""
    vocabs = [words(n_shared + 2 * n_unique, seed) for seed in range(1000)]
    texts = [
        " ".join(part)
        for vocab in vocabs
        for part in (vocab[n_unique:], vocab[:-n_unique])
    ]
    signatures = b"".join(
        similarity.sketch(pa.array(texts)).field("signature").to_pylist()
    )
    signatures = np.frombuffer(signatures, np.uint8).reshape(len(texts), -1)
    left = np.arange(0, len(texts), 2)
    return len(
        prune_candidate_pairs(signatures, left, left + 1, similarity.min_matches())[0]
    ) / len(vocabs)


def test_pruning_respects_miss_probability_and_drops_dissimilar_pairs():
    assert (
        0.9
        <= unpruned_pair_fraction(SimilarityConfig(1, 80, miss_probability=0.2), 80, 10)
        < 1
    )
    assert unpruned_pair_fraction(SimilarityConfig(1, 80), 80, 10) == 1
    assert unpruned_pair_fraction(SimilarityConfig(1, 80), 50, 25) == 0


def test_long_chain_forms_one_component(spark):
    nodes = random.Random(0).sample(range(300), 300)
    edges = [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])] + [(901, 900)]
    actual = find_smallest_reachable(
        spark.createDataFrame(edges, "node bigint, target bigint")
    ).collect()
    assert sorted(map(tuple, actual)) == [(node, 0) for node in range(1, 300)] + [
        (901, 900)
    ]


def variant(base_words: list[str], n_changes: int, rng: random.Random) -> str:
    positions = rng.sample(range(len(base_words)), n_changes)
    replacements = dict(zip(positions, words(n_changes, rng.getrandbits(32))))
    return " ".join(replacements.get(pos, word) for pos, word in enumerate(base_words))


@pytest.mark.parametrize(
    ("similarity", "block_nodes"),
    [
        (SimilarityConfig(3, 85), 256),
        (SimilarityConfig(3, 85), 4),
        (SimilarityConfig(), 9),
    ],
)
def test_large_clusters_and_chains_match_brute_force(spark, similarity, block_nodes):
    rng, chain_words = random.Random(1), words(400, 9)
    texts = [
        variant(words(120, seed), rng.randint(0, 5), rng)
        for seed in [1] * 150 + [2, 3] * 9
    ]
    texts += [variant(text.split(), 1, rng) for text in texts[:60]]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 7)]
    rng.shuffle(texts)
    actual = collect_by_doc_id(
        find_near_duplicates(
            documents(spark, enumerate(texts)), similarity, block_nodes
        )
    )
    shingle_size = similarity.shingle_words
    expected = brute_force.connected_components(
        texts, shingle_size, similarity.min_percent
    )
    assert [tuple(actual[doc_id])[2:] for doc_id in range(len(texts))] == [
        (
            len(brute_force.shingles(text, shingle_size)),
            component_id,
            component_id == doc_id,
        )
        for doc_id, (text, component_id) in enumerate(zip(texts, expected))
    ]


@pytest.fixture
def tile_counts(monkeypatch):
    """Record the number of distinct tiles in each `_solve_tiles` call during the test."""
    counts = []
    original_solve = near_dedup._solve_tiles

    def count_and_solve(members, tiles, solver):
        counts.append(tiles.distinct().count())
        return original_solve(members, tiles, solver)

    monkeypatch.setattr(near_dedup, "_solve_tiles", count_and_solve)
    return counts


@pytest.mark.parametrize(("own_words", "groups"), [(15, 1), (16, 301)])
def test_templated_pages_avoid_all_pairs_comparison(
    spark, tile_counts, own_words, groups
):
    """With 15 unique words, a page just meets the threshold against the bare template only."""
    template = make_prose(87, 0)
    texts = [f"{template} {make_prose(own_words, seed)}" for seed in range(1, 301)] + [
        template
    ]
    result = find_near_duplicates(
        documents(spark, enumerate(texts)), SimilarityConfig(3, 85), 4
    )
    assert result.filter("kept").count() == groups
    assert sum(tile_counts[1:]) < len(texts) / 2


def test_templated_pages_with_near_duplicates_avoid_all_pairs_comparison(
    spark, tile_counts
):
    pages = [f"{make_prose(87, 0)} {make_prose(20, seed)}" for seed in range(1, 151)]
    texts = [f"{page} {day}" for page in pages for day in ("monday", "tuesday")]
    actual = collect_by_doc_id(
        find_near_duplicates(
            documents(spark, enumerate(texts)), SimilarityConfig(3, 85), 4
        )
    )
    assert [actual[i].component_id for i in range(300)] == [
        i - i % 2 for i in range(300)
    ]
    assert not any(tile_counts[1:])


@pytest.mark.parametrize("n_pages", [300, 600])
def test_tile_count_scales_linearly_with_small_vocabulary_suffixes(
    spark, tile_counts, n_pages
):
    """Almost no shingle is unique to one page. Every twentieth page has a near-duplicate."""
    rng, vocab = random.Random(2), words(12, 5)
    texts = [
        f"{make_prose(87, 0)} {' '.join(rng.choices(vocab, k=18))}"
        for _ in range(n_pages)
    ]
    texts += [
        " ".join(text.split()[:-7] + rng.choices(vocab, k=7)) for text in texts[::20]
    ]
    actual = collect_by_doc_id(
        find_near_duplicates(
            documents(spark, enumerate(texts)), SimilarityConfig(3, 85), 16
        )
    )
    expected = brute_force.connected_components(texts, 3, 85)
    assert [actual[doc_id].component_id for doc_id in range(len(texts))] == expected
    assert tile_counts[0] <= n_pages / 2 and sum(tile_counts[1:]) <= n_pages / 10


@pytest.mark.parametrize("min_percent", [50, 85])
def test_prefix_filter_has_no_false_negatives(spark, min_percent):
    rng, vocab = random.Random(4), words(24, 4)
    sets = [set(rng.sample(vocab, rng.randint(1, 22))) for _ in range(200)]
    sets += [set(vocab[:20]), set(vocab[:17]), set(vocab[:10])]
    rows = [
        (node, node % 150, len(shingles), " ".join(shingles))
        for node, shingles in enumerate(sets)
    ]
    docs = spark.createDataFrame(
        rows, "node long, component long, n_shingles long, text string"
    )
    pairs = (
        find_candidate_pairs(docs, SimilarityConfig(1, min_percent))
        .select("a.node", "b.node")
        .collect()
    )
    candidate_pairs = {tuple(sorted(pair)) for pair in pairs}
    similar_pairs = {
        (a, b)
        for a, b in itertools.combinations(range(len(sets)), 2)
        if b - a != 150
        and 100 * len(sets[a] & sets[b]) >= min_percent * len(sets[a] | sets[b])
    }
    assert similar_pairs <= candidate_pairs and len(candidate_pairs) < 2 * len(
        similar_pairs
    )


def test_common_shingle_estimate_is_exact_for_small_components_and_never_undercounts(
    spark,
):
    """Component 0 is marked as bulk, so its shingles are counted across multiple tasks."""
    rng, vocab = random.Random(3), words(300, 3)
    sets = [set(rng.sample(vocab, 12)) for _ in range(40)]
    labels = [max(node // 2 - 5, 0) for node in range(40)]
    rows = [
        (node, c, -1 if c else 0, " ".join(sets[node])) for node, c in enumerate(labels)
    ]
    members = spark.createDataFrame(
        rows, "node long, component long, bulk long, text string"
    )
    estimates = dict(near_dedup._estimate_common_shingles(members, 1).collect())
    shingles = {
        c: set().union(*(s for s, label in zip(sets, labels) if label == c))
        for c in labels
    }
    exact_counts = {
        c: len(shingles[c] & set().union(*(shingles[o] for o in shingles if o != c)))
        for c in shingles
    }
    assert estimates.pop(0) >= exact_counts.pop(0)
    assert estimates == exact_counts


def test_threshold_boundary_and_edge_case_rows(spark):
    base_words = words(102, 1)
    long_text = make_prose(100_000, 2)
    rows = [
        (1, " ".join(base_words)),
        (1, " ".join(base_words)),
        (2, "\t".join(base_words[:87])),
        (3, " ".join(base_words[-86:])),
        (4, None),
        (5, " "),
        (6, " "),
        (7, "Two Words"),
        (8, "two\nwords"),
        (9, "É"),
        (10, "é"),
        (11, long_text),
        (None, f"{long_text} more"),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    result = find_near_duplicates(docs, SimilarityConfig(3, 85)).collect()
    assert len(result) == len(rows) and all(row.digest == "theirs" for row in result)
    assert {
        (row.doc_id, row.n_shingles, row.component_id, row.kept) for row in result
    } == {
        (1, 100, 1, True),
        (2, 85, 1, False),
        (3, 84, 3, True),
        (4, 0, 4, True),
        (5, 0, 5, True),
        (6, 0, 6, True),
        (7, 1, 7, True),
        (8, 1, 7, False),
        (9, 1, 9, True),
        (10, 1, 10, True),
        (11, 99_998, 11, True),
        (None, 99_999, 11, False),
    }


def test_keeps_one_row_per_component(spark):
    text = make_prose(50, 1)
    docs = documents(
        spark, [(1, text), (1, text), (1, f"{text} more"), (2, text), (3, "other")]
    )
    assert sorted(row.doc_id for row in drop_near_duplicates(docs).collect()) == [1, 3]


def test_handles_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()
