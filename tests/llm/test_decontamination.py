import random

import pytest

from pqrmill.llm.decontamination import find_contamination
from tests.llm import brute_force
from tests.llm.texts import (
    collect_by_doc_id,
    documents,
    make_prose,
    with_clashing_columns,
)

BENCHMARK_WORDS = [f"w{i}" for i in range(20)]


@pytest.fixture(scope="module")
def benchmark_items(spark):
    rows = [
        (9, " ".join(BENCHMARK_WORDS), "Forty-two é"),
        (9, " ".join(BENCHMARK_WORDS), "Forty-two é"),
        (10, " ".join(BENCHMARK_WORDS[7:]), None),
        (None, "without id", "..."),
    ]
    return spark.createDataFrame(rows, "item_id bigint, text string, answer string")


def test_threshold_boundaries_and_edge_case_rows(spark, benchmark_items):
    ngram = " ".join(BENCHMARK_WORDS[:13])
    quoted = ",\n  ".join(BENCHMARK_WORDS).upper()
    rows = [
        (1, f"Ñ😀 says: “ {quoted}! And forty two é."),
        (2, " ".join(BENCHMARK_WORDS[:12])),
        (3, f"{ngram} {make_prose(247, 1)}"),
        (4, f"{ngram} {make_prose(248, 1)}"),
        (5, f"x{ngram} forty two É"),
        (6, None),
        (7, "without id"),
        (7, "without id"),
        (None, f"{make_prose(150_000, 2)} {ngram}"),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    result = find_contamination(docs, benchmark_items, ["text", "answer"])
    actual = collect_by_doc_id(result)
    assert result.count() == len(rows) and actual[1].hits == "theirs"
    assert {
        doc_id: (r.n_words, r.n_hit, r.item_ids, r.contaminated)
        for doc_id, r in actual.items()
    } == {
        1: (27, 23, ["10", "9"], True),
        2: (12, 0, [], False),
        3: (260, 13, ["9"], True),
        4: (261, 13, ["9"], False),
        5: (16, 0, [], False),
        6: (0, 0, [], False),
        7: (2, 2, [], True),
        None: (150_013, 13, ["9"], False),
    }
    passages = [actual[1].text[span.start : span.end] for span in actual[1].hit_spans]
    assert passages == [quoted, "forty two é"]


def test_matches_do_not_cross_document_boundaries(spark, benchmark_items):
    texts = map(
        " ".join,
        [BENCHMARK_WORDS[:10], BENCHMARK_WORDS[10:], BENCHMARK_WORDS, BENCHMARK_WORDS],
    )
    docs = documents(spark, enumerate(texts), partitions=1).sortWithinPartitions(
        "doc_id"
    )
    result = find_contamination(docs, benchmark_items)
    assert [row.n_hit for row in result.collect()] == [0, 0, 20, 20]


def test_handles_empty_inputs(spark, benchmark_items):
    assert find_contamination(documents(spark, []), benchmark_items).isEmpty()
    row = find_contamination(
        documents(spark, [(1, "a b")]), benchmark_items.limit(0)
    ).first()
    assert (row.n_words, row.contaminated) == (2, False)


@pytest.mark.parametrize("window", [1, 5])
def test_overlapping_windows_and_short_items_match_brute_force(spark, window):
    rng = random.Random(window)

    def make_text(size: int) -> str:
        return "".join(
            rng.choice("aAbcé") + rng.choice([" ", ", ", "\n"]) for _ in range(size)
        )

    items = {
        item_id: make_text(size)
        for item_id, size in enumerate([0, 2, 3, 4, 5, 6, 9, 12] * 2, 5)
    }
    texts = [make_text(size) for size in range(0, 300, 3)]
    benchmark = documents(spark, items.items()).toDF("item_id", "text")
    actual = collect_by_doc_id(
        find_contamination(documents(spark, enumerate(texts)), benchmark, window=window)
    )
    for doc_id, text in enumerate(texts):
        row = actual[doc_id]
        assert (row.n_words, row.n_hit, row.item_ids) == brute_force.hits(
            text, items, window
        )


def test_million_word_benchmark_uses_one_scan_without_materializing(
    spark, written_plans
):
    words_sql = "transform(sequence(1, 50), n -> hex(pmod(xxhash64(id, n), 50000)))"
    benchmark = spark.range(20_000).selectExpr(
        "id AS item_id", f"array_join({words_sql}, ' ') AS text"
    )
    docs = documents(
        spark, [(1, benchmark.filter("item_id = 777").first().text)], partitions=1
    )

    result = find_contamination(docs, benchmark)

    assert [(row.n_hit, row.item_ids) for row in result.collect()] == [(50, ["777"])]
    assert (
        result._jdf.queryExecution().sparkPlan().toString().count("ArrowEvalPython")
        == 1
    )
    assert not written_plans
    with pytest.raises(ValueError, match="in every worker"):
        find_contamination(docs, benchmark, automaton_bytes=200_000_000)
