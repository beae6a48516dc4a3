"""Test term counts and the source audit on synthetic text against a pure-Python reference."""

import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pqrmill.llm.divergence import AuditConfig, audit_sources
from pqrmill.llm.term_counts import TermCounts, letter_runs
from tests.build import collect_sorted
from tests.llm import brute_force
from tests.llm.texts import with_clashing_columns

CHUNKS = "the The THE, the-the (cat) cat. dog É é été x1y 42 - ～ \U0001f600 a b".split(
    " "
)
SEPARATORS = [" ", "  ", "\n", "\t", "\x0b", "\x1f"]


def make_random_text(seed: int, size: int) -> str:
    rng = random.Random(seed)
    return "".join(rng.choice(CHUNKS) + rng.choice(SEPARATORS) for _ in range(size))


ROWS = [("en", f"s{n % 5}", make_random_text(n, n % 9)) for n in range(60)]
ROWS += [
    (None, None, "the cat"),
    ("", "", "The dog"),
    ("", "x", "the the"),
    ("en", "mute", None),
]
ROWS += [("en", "mute too", "1 2 3"), ("de", "one", "rare"), ("de", "two", "")]
ROWS += [("en", "long", make_random_text(99, 20_000) + "ab," * 50_000)]
ROWS += [("fr", "lone", "le"), *[("fr", "lone", "le la")] * 3]


def make_docs_df(spark, rows):
    columns = [
        pa.array([row[index] for row in rows], pa.string()) for index in range(3)
    ]
    docs = spark.createDataFrame(
        pa.table(columns, ["lang", "source", "text"])
    ).repartition(3)
    clashing_columns = dict.fromkeys(
        ["term", "group", "block", "key0", "value"], F.lit(1)
    )
    return with_clashing_columns(docs).withColumns(clashing_columns)


def test_counts_are_exact_and_each_distinct_chunk_is_tokenized_once(spark):
    chunk_count = spark.sparkContext.accumulator(0)

    @F.arrow_udf("string")
    def count_chunks(chunks: pa.Array) -> pa.Array:
        chunk_count.add(sum(map(bool, chunks.to_pylist())))
        return chunks

    counts = TermCounts(
        make_docs_df(spark, ROWS), ["lang"], lambda c: letter_runs(count_chunks(c)), 300
    )

    keys_per_doc = [
        [(lang or "", term) for term in brute_force.terms(text)]
        for lang, _, text in ROWS
    ]
    doc_freq = Counter(key for keys in keys_per_doc for key in set(keys))
    term_freq = Counter(key for keys in keys_per_doc for key in keys)
    expected = sorted((*key, doc_freq[key], term_freq[key]) for key in doc_freq)
    assert collect_sorted(counts.totals("lang")) == expected
    assert collect_sorted(counts.groups()) == [("",), ("de",), ("en",), ("fr",)]
    assert chunk_count.value == len(
        {chunk for row in ROWS for chunk in (row[2] or "").encode().split()}
    )


@pytest.mark.parametrize(
    "audit",
    [
        AuditConfig(min_documents=3, top_terms=3),
        AuditConfig(
            min_documents=3, scale=10**17, block_bytes=500, tile_terms=4, tile_sources=2
        ),
    ],
    ids=["one tile", "small tiles and wide numbers"],
)
def test_audit_matches_brute_force(spark, audit):
    actual = collect_sorted(audit_sources(make_docs_df(spark, ROWS), audit))
    assert actual == brute_force.divergence(ROWS, 3, audit.top_terms, audit.scale)
    assert ("de", "one", "pair", "two", 0, 1) in actual
    assert ("en", "mute", "pair", "mute too", 0, 7) in actual


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], []),
        (
            # Scaled frequencies of (a, b): (7, 4) in x, (5, 6) in y and (6, 5) across the language.
            [("l", "x", "a a, A a a"), ("l", "y", "b b")],
            [
                ("l", "x", "pair", "y", 4, 1),
                ("l", "x", "term", "a", 1, 1),
                ("l", "y", "pair", "x", 4, 1),
                ("l", "y", "term", "b", 1, 1),
            ],
        ),
    ],
    ids=["empty", "worked by hand"],
)
def test_audit_on_small_inputs(spark, rows, expected):
    assert (
        collect_sorted(
            audit_sources(
                make_docs_df(spark, rows), AuditConfig(min_documents=1, scale=10)
            )
        )
        == expected
    )
