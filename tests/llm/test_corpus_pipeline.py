"""Test the corpus pipeline on synthetic documents, with an injected case for each stage."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pqrmill.llm.merge_dropout import decode
from pqrmill.llm.piece_model import PieceModel
from pqrmill.storage import materialize
from tests.llm.texts import documents, make_prose, with_clashing_columns

BOILERPLATE_FOOTER = "Subscribe to our newsletter"
CLEAN_DOCS = {doc_id: make_prose(40, doc_id) for doc_id in range(60)}
LINES = [make_prose(40, seed) for seed in range(600, 620)]
INJECTED_DOCS = {
    **{doc_id: f"{make_prose(40, doc_id)} you idiot" for doc_id in range(100, 120)},
    200: f"{make_prose(40, 200)}\n{BOILERPLATE_FOOTER}",
    201: f"{make_prose(40, 201)}\n{BOILERPLATE_FOOTER}!",
    202: CLEAN_DOCS[0],
    300: f"{CLEAN_DOCS[1]} and more",
    310: "\n".join(LINES),
    311: "\n".join([*LINES[:16], *(f"{line} as edited" for line in LINES[16:])]),
    400: f"{make_prose(20, 400)} {make_prose(15, 999)}",
    500: None,
    501: "",
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("texts")
    docs = documents(
        spark, [*CLEAN_DOCS.items(), *INJECTED_DOCS.items(), (2, CLEAN_DOCS[2])]
    )
    labels = docs.filter("doc_id < 115").select(
        "doc_id", F.expr("int(doc_id >= 100) AS toxic")
    )
    tables = {
        "documents": with_clashing_columns(
            docs.withColumn("n_chars", F.expr("bigint(len(text))"))
        ),
        "labels": labels,
        "benchmark": documents(spark, [(1, make_prose(15, 999))]).toDF(
            "item_id", "text"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(path / f"{name}.parquet"))
    return str(path)


def test_each_stage_drops_expected_docs_and_preserves_schema(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    dropped_ids, input_dtypes = {}, docs.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_ids = {row.doc_id for row in docs.collect()}
        docs = materialize(stage(spark, docs, folder))
        dropped_ids[name] = input_ids - {row.doc_id for row in docs.collect()}
        assert docs.dtypes == input_dtypes
    assert dropped_ids == {
        "toxicity": set(range(100, 120)),
        "line_dedup": {202},
        "near_dedup": {300, 311},
        "decontamination": {400},
    }
    rows = docs.collect()
    assert all(row.n_chars == len(row.text) for row in rows if row.text is not None)
    assert {(row.score, row.n_lines, row.contaminated) for row in rows} == {
        ("theirs",) * 3
    }


def test_output_tokens_decode_to_retained_text(spark, folder):
    rows = decode(corpus_pipeline.run(spark, folder), PieceModel.load()).collect()
    expected = CLEAN_DOCS | {
        200: INJECTED_DOCS[200],
        201: make_prose(40, 201),
        310: INJECTED_DOCS[310],
        500: "",
        501: "",
    }
    assert sorted((row.doc_id, row.text) for row in rows) == sorted(expected.items())


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_empty_input(spark, folder, name):
    assert dict(corpus_pipeline.STAGES)[name](
        spark, documents(spark, []), folder
    ).isEmpty()


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_preserves_clean_edge_case_rows(spark, folder, name):
    rows = [
        (None, make_prose(30, 700)),
        (310, make_prose(30, 701)),
        (311, make_prose(30, 702)),
        (5, None),
    ]
    rows += [
        (311, make_prose(30, 703)),
        (6, f"{make_prose(30_000, 704)}\n{'-' * 50_000}"),
    ]
    docs = with_clashing_columns(documents(spark, rows))

    result = dict(corpus_pipeline.STAGES)[name](spark, docs, folder)

    actual = (
        decode(result, PieceModel.load()) if name == "sentencepiece" else result
    ).collect()
    assert {(row.doc_id, row.text or None) for row in actual} == set(rows)
    assert [(row.row, row.tokens, row.lines) for row in actual] == [
        ("theirs",) * 3
    ] * len(rows)
