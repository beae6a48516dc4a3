import math
import random

import pytest

from pqrmill.llm.top_k import may_be_saturated, quantise, find_top_k
from tests.llm import brute_force
from tests.llm.texts import with_clashing_columns

VECTOR_SCHEMA = "id bigint, terms array<bigint>, weights array<bigint>"


def make_vectors_df(spark, vectors: dict):
    rows = [
        (vector_id, list(vector), list(vector.values()))
        for vector_id, vector in vectors.items()
    ]
    return spark.createDataFrame(rows, VECTOR_SCHEMA)


def collect_sorted(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


@pytest.mark.parametrize(
    "sizes", [{}, {"block_postings": 60}, {"block_postings": 60, "wave_tiles": 40}]
)
def test_sparse_vectors_with_many_ties_match_brute_force(spark, sizes):
    rng = random.Random(0)
    vectors = {
        vector_id: {
            term: rng.randint(-2, 2)
            for term in rng.sample(range(12), rng.randint(0, 5))
        }
        for vector_id in range(200)
    }
    vectors |= {vector_id: {0: 2, 1: 2} for vector_id in range(200, 300)}
    queries = {vector_id: vectors[vector_id] for vector_id in range(0, 300, 7)}
    result_df = find_top_k(
        make_vectors_df(spark, queries), make_vectors_df(spark, vectors), **sizes
    )
    assert collect_sorted(result_df) == brute_force.top_k(queries, vectors, 10)


@pytest.mark.parametrize("largest", [2**10, 2**16, 2**30])
def test_skewed_terms_match_brute_force_across_weight_ranges(spark, largest):
    rng = random.Random(largest)
    vectors = {
        vector_id: {
            term: rng.randint(-largest, largest)
            for term in (0, *rng.sample(range(60), 6))
        }
        for vector_id in range(150)
    }
    result_df = find_top_k(
        make_vectors_df(spark, vectors), make_vectors_df(spark, vectors)
    )
    assert collect_sorted(result_df) == brute_force.top_k(vectors, vectors, 10)


def test_edge_case_embeddings(spark):
    rows = [
        (0, [0.5, -0.25]),
        (0, [0.5, -0.25]),
        (1, [-0.0001, 0.0]),
        (2, [1.0]),
        (3, []),
        (4, None),
        (5, [None, 1.0]),
        (6, [math.nan, 1.0]),
        (7, [-math.inf, 1.0]),
        (8, [3e38, 0.0]),
        (None, [1.0, 1.0]),
    ]
    dense_df = with_clashing_columns(
        spark.createDataFrame(rows, "no bigint, vector array<float>")
    )
    vectors_df = quantise(dense_df, "no", "vector", 1024)
    result_df = find_top_k(vectors_df.filter("id = 0"), vectors_df)
    assert collect_sorted(
        result_df.filter(may_be_saturated(result_df.score)).select("id")
    ) == [(8,)]
    assert collect_sorted(result_df) == [
        (0, 1, 8, 2**63 - 1),
        (0, 2, 2, 512 * 1024),
        (0, 3, 3, 0),
        (0, 4, 1, -512),
    ]


def test_sums_duplicate_terms_and_optionally_includes_self_matches(spark):
    rows = [(1, [5, 5], [1, 2]), (2, [5], [1, 1]), (3, [None], [1])]
    vectors_df = spark.createDataFrame(rows, VECTOR_SCHEMA)
    assert collect_sorted(find_top_k(vectors_df, vectors_df, skip_own=False)) == [
        (1, 1, 1, 9)
    ]
    assert collect_sorted(find_top_k(vectors_df, vectors_df)) == []


def test_empty_inputs_and_zero_vectors(spark):
    vectors_df = make_vectors_df(spark, {1: {}, 2: {}})
    empty_df = make_vectors_df(spark, {})
    assert (
        find_top_k(vectors_df, empty_df).isEmpty()
        and find_top_k(empty_df, vectors_df).isEmpty()
    )
    assert collect_sorted(find_top_k(vectors_df, vectors_df)) == [
        (1, 1, 2, 0),
        (2, 1, 1, 0),
    ]
