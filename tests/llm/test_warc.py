"""WARC tests using synthetic pages and records, some of them deliberately corrupted."""

import base64
import gzip
import hashlib
import io
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from pqrmill.llm.warc_archive import WarcArchive
from pqrmill.llm.warc_format import (
    read_file_batches,
    build_response_records,
    read_records,
    read_warc_files,
    serialize_record,
)
from pqrmill.task_files import TaskFolder
from tests.llm.texts import make_prose, with_clashing_columns

PAGE_SCHEMA = "page_id bigint, url string, html string"
HTML_WITH_WARC_HEADER = "<p>é</p>\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"


def collect_records(records_df) -> set[tuple]:
    return set(
        map(tuple, records_df.select("record_no", "header", "payload").collect())
    )


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    rows = [
        (3, "http://example.org/a b\r\nWARC-Type: x", HTML_WITH_WARC_HEADER),
        (2, "http://example.org/ñ", HTML_WITH_WARC_HEADER),
        (2, "http://example.org/ñ", HTML_WITH_WARC_HEADER),
        (None, None, HTML_WITH_WARC_HEADER),
        (4, "http://example.org/null", None),
        (5, "http://example.org/empty", ""),
        (6, "http://example.org/long", make_prose(150_000, 1)),
    ]
    records_df = build_response_records(
        with_clashing_columns(spark.createDataFrame(rows, PAGE_SCHEMA))
    )
    archive_dir = tmp_path_factory.mktemp("an archive")
    WarcArchive(spark, str(archive_dir)).store(records_df)
    return records_df, archive_dir


def test_records_round_trip_byte_for_byte(spark, stored):
    records_df, archive_dir = stored
    restored_df = WarcArchive(spark, str(archive_dir)).restore()
    assert collect_records(restored_df) == collect_records(records_df)
    record_types_df = restored_df.orderBy("record_no").select(
        "record_no", "stored_as", "refers_to"
    )
    assert list(map(tuple, record_types_df.collect())) == [
        (None, "revisit", 2),
        (2, "response", None),
        (3, "revisit", 2),
        (4, "response", None),
        (5, "revisit", 4),
        (6, "response", None),
    ]


def test_writes_standard_warc_with_deduplicated_payloads(stored):
    files = (stored[1] / "warc").iterdir()
    content = b"".join(gzip.decompress(file.read_bytes()) for file in files)
    assert content.count(HTML_WITH_WARC_HEADER.encode()) == 1
    digest = b"sha1:" + base64.b32encode(
        hashlib.sha1(HTML_WITH_WARC_HEADER.encode()).digest()
    )
    headers = [record.fields for record in read_records(io.BytesIO(content))]
    matching_headers = [
        header for header in headers if header[b"warc-payload-digest"] == digest
    ]
    response, *revisits = sorted(
        matching_headers, key=lambda header: header[b"warc-type"]
    )
    assert [header[b"warc-refers-to"] for header in revisits] == [
        response[b"warc-record-id"]
    ] * 2
    assert len({header[b"warc-record-id"] for header in headers}) == len(headers) == 6


def make_external_record(record_no: int, warc_type: str, block: bytes) -> bytes:
    header = (
        f"WARC/1.0\r\nwarc-type:  {warc_type}\r\nWARC-Record-ID: <urn:test:{record_no}>\r\n"
        f"Content-Type: application/http\r\nX-Odd: kept\r\nCONTENT-LENGTH: {len(block)}\r\n\r\n"
    )
    return header.encode() + block + b"\r\n\r\n"


def test_external_files_round_trip(spark, tmp_path):
    original = b"".join(
        [
            make_external_record(0, "request", b"GET / HTTP/1.1\r\n\r\n"),
            make_external_record(
                1, "response", b"HTTP/1.1 200 OK\r\n\r\n\xff\x00binary"
            ),
            make_external_record(
                2, "response", b"HTTP/1.0 404 Gone\r\n\r\n\xff\x00binary"
            ),
        ]
    )
    (tmp_path / "crawl").mkdir()
    (tmp_path / "crawl" / "a.warc.gz").write_bytes(gzip.compress(original))
    archive = WarcArchive(spark, str(tmp_path / "archive"))
    archive.store(read_warc_files(spark, str(tmp_path / "crawl")))
    rows = (
        archive.restore()
        .orderBy("record_no")
        .select(serialize_record(), "stored_as")
        .collect()
    )
    assert b"".join(content for content, _ in rows) == original
    assert [warc_type for _, warc_type in rows] == ["request", "response", "revisit"]


def test_detects_compression_from_content_not_extension(spark, tmp_path):
    records = [make_external_record(i, "resource", b"page %d" % i) for i in range(3)]
    files = {
        "plain.warc.gz": b"".join(records),
        "members.warc": b"".join(map(gzip.compress, records)),
        "deeper/_hidden.WARC.zst": pa.compress(b"".join(records), "zstd", asbytes=True),
    }
    (tmp_path / "deeper").mkdir()
    for name, content in (
        files | {"empty.warc": b"", "notes.txt": b"no records"}
    ).items():
        (tmp_path / name).write_bytes(content)
    result_df = read_warc_files(spark, str(tmp_path)).select(
        "file", "record_no", serialize_record()
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (name, i, record) for name in sorted(files) for i, record in enumerate(records)
    ]
    with pytest.raises(FileNotFoundError):
        read_warc_files(spark, str(tmp_path / "absent"))


def test_streams_large_file_with_bounded_memory(tmp_path):
    with open(tmp_path / "large.warc", "wb") as file:
        file.writelines(
            make_external_record(i, "resource", b"x" * 100_000) for i in range(800)
        )
    tracemalloc.start()
    try:
        batches = read_file_batches(TaskFolder(tmp_path.as_uri()), "large.warc")
        counts, sizes = zip(*((batch.num_rows, batch.nbytes) for batch in batches))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert sum(counts) == 800 and max(sizes) < 5_000_000 and peak_bytes < 20_000_000


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_truncated_file_error_includes_filename(tmp_path, pack):
    (tmp_path / "cut.warc").write_bytes(
        pack(make_external_record(0, "resource", b"abc"))[:-5]
    )
    with pytest.raises(ValueError, match="cut.warc"):
        list(read_file_batches(TaskFolder(tmp_path.as_uri()), "cut.warc"))


@pytest.mark.parametrize(
    "content",
    [b"<html>", b"WARC/1.1\r\n", make_external_record(0, "resource", b"abc")[:-5]],
)
def test_rejects_malformed_records(content):
    with pytest.raises(ValueError):
        list(read_records(io.BytesIO(content)))


def test_rejects_payload_with_digest_mismatch(spark, tmp_path):
    archive = WarcArchive(spark, str(tmp_path))
    headers_df = archive.store(
        build_response_records(spark.createDataFrame([(1, "a:b", "text")], PAGE_SCHEMA))
    )
    with archive.log.commit():
        archive.log.write(
            "headers", headers_df.replace(hashlib.sha256(b"text").hexdigest(), "0" * 64)
        )
    with pytest.raises(PythonException, match="another digest"):
        archive.restore().collect()


def test_empty_input(spark):
    archive = WarcArchive(spark)
    archive.store(build_response_records(spark.createDataFrame([], PAGE_SCHEMA)))
    assert archive.restore().isEmpty()


def test_incremental_writes_are_idempotent_and_deduplicate_payloads(spark, tmp_path):
    crawls = [[(5, "p", "old"), (6, "q", "kept")], [(1, "r", "old"), (3, "s", "new")]]
    crawls[1] += [(2, "t", "new"), (6, "q", "kept"), (None, "u", "kept")]
    for pages in (*crawls, crawls[1]):
        records_df = build_response_records(spark.createDataFrame(pages, PAGE_SCHEMA))
        added_df = WarcArchive(spark, str(tmp_path)).store(records_df)
    assert added_df.isEmpty()

    first_id_by_payload, expected = {}, {}
    for pages in crawls:
        for page_id, _, html in sorted(
            pages, key=lambda page: (page[0] is None, page[0])
        ):
            first_id = first_id_by_payload.setdefault(html, page_id)
            expected[page_id] = html.encode(), None if first_id == page_id else first_id
    rows = WarcArchive(spark, str(tmp_path)).restore().collect()
    assert len(rows) == len(expected)
    assert {row.record_no: (row.payload, row.refers_to) for row in rows} == expected
