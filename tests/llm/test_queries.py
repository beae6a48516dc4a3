"""Check query results on the sample tables against SQL, brute force or held-out labels."""

import base64
import hashlib
import struct
import zlib
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from pqrmill import statements
from pqrmill.llm import queries
from pqrmill.llm.text_encoder import DEFAULT_TOKENIZER
from pqrmill.llm.tokenizer_files import resolve_tokenizer_path
from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.texts import collect_by_doc_id


@pytest.fixture(scope="module")
def texts(sample_dir) -> dict[int, str]:
    table = pq.read_table(Path(sample_dir, "documents.parquet")).sort_by("doc_id")
    return dict(
        zip(table["doc_id"].to_pylist(), table["text"].fill_null("").to_pylist())
    )


@pytest.mark.parametrize(
    "name",
    [
        "near_duplicate_groups",
        "archived_pages",
        "benchmark_overlap",
        "nearest_embeddings",
        "source_divergence",
    ],
)
def test_query_matches_reference_sql(spark, sample_dir, name):
    connection = duckdb.connect()
    for table in ("documents", "pages", "benchmark", "embeddings"):
        connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
    expected = connection.sql(statements.load(name)).to_arrow_table()
    assert_same_rows(getattr(queries, name)(spark, sample_dir).toArrow(), expected)


def test_held_out_accuracy_beats_all_negative_baseline(spark, sample_dir):
    results = collect_by_doc_id(queries.toxicity_scores(spark, sample_dir))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % n) % 5 == 0) for n, row in results.items()
    )
    labels = pq.read_table(Path(sample_dir, "labels.parquet")).to_pylist()
    held_out = [label for label in labels if results[label["doc_id"]].held_out]
    errors = sum(
        results[label["doc_id"]].predicted != label["toxic"] for label in held_out
    )
    assert errors < sum(label["toxic"] for label in held_out) and errors <= 0.08 * len(
        held_out
    )


def test_secret_spans_match_brute_force(spark, sample_dir, texts):
    results = collect_by_doc_id(queries.secret_spans(spark, sample_dir))
    assert any(row.spans for row in results.values())
    for doc_id, text in texts.items():
        spans = brute_force.find_base_secrets(text)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        assert list(results[doc_id])[1:5] == [
            *counts,
            hashlib.sha256(serialized.encode()).hexdigest(),
        ]


def test_repeated_passages_match_brute_force(spark, sample_dir, texts):
    results = collect_by_doc_id(queries.repeated_passages(spark, sample_dir))
    expected = brute_force.deduplicate_passages(list(texts.values()), 100)
    for (doc_id, text), (kept_bytes, n_spans) in zip(texts.items(), expected):
        size = len(text.encode())
        digest = hashlib.sha256(kept_bytes).hexdigest()
        assert tuple(results[doc_id]) == (
            doc_id,
            size,
            size - len(kept_bytes),
            n_spans,
            digest,
        )


def test_detects_mit_licence_only_in_documents_with_notice(spark, sample_dir, texts):
    results = collect_by_doc_id(queries.document_licences(spark, sample_dir))
    notice = "Released under the MIT License."
    expected = {doc_id for doc_id, text in texts.items() if notice in text.split("\n")}
    assert (
        expected
        and {n for n, row in results.items() if "MIT" in row.licences} == expected
    )


def test_removes_duplicate_lines(spark, sample_dir, texts):
    rows = queries.repeated_lines(spark, sample_dir).collect()
    lines = [line for row in rows for line in row.text.split("\n") if line.strip()]
    assert len(rows) == len(texts)
    assert (
        len(lines)
        == len(set(lines))
        == sum(row.n_lines - row.n_removed for row in rows)
    )


def test_archived_pages_match_brute_force(spark, sample_dir):
    rows = queries.archived_pages(spark, sample_dir).collect()
    first_id_by_payload = {}
    results = {row.page_id: tuple(row) for row in rows}
    for page in (
        pq.read_table(Path(sample_dir, "pages.parquet")).sort_by("page_id").to_pylist()
    ):
        page_id = page["page_id"]
        payload = (page["html"] or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        first_id = first_id_by_payload.setdefault(payload, page_id)
        type_and_ref = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        assert results.pop(page_id) == (page_id, len(payload), digest, *type_and_ref)
    assert not results


def test_dropout_tokens_decode_losslessly(spark, sample_dir, texts):
    assert queries.dropout_tokens(spark, sample_dir).filter("lossless").count() == len(
        texts
    )


def test_stored_tokens_match_reference_tokenizer(spark, sample_dir, texts):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(DEFAULT_TOKENIZER)))
    start = 0
    results = collect_by_doc_id(queries.stored_tokens(spark, sample_dir))
    for doc_id, text in texts.items():
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        checksum = zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
        assert tuple(results[doc_id]) == (doc_id, start, len(ids), checksum)
        start += len(ids)
