"""Parse and serialize WARC records (ISO 28500) as DataFrame rows.

Each row has a `record_no`, the exact `header` bytes preceding the payload (including HTTP headers),
and the `payload`. Records without a payload, such as requests, are stored entirely in `header` and
have a null payload. A serialized record is the concatenation of header, payload and `RECORD_END`.
"""

import io
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pqrmill.scaling.groups import spread
from pqrmill.sources.decoding import PLAIN, detect_codec
from pqrmill.sources.files import RawFiles, has_extension
from pqrmill.storage import exists, to_uri
from pqrmill.task_files import TaskFolder

RECORD_END = b"\r\n\r\n"
_REVISIT_PROFILE = b"http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BATCH_BYTES = 1 << 22
_FILE_RECORDS_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "record_no": pa.int64(),
        "header": pa.binary(),
        "payload": pa.binary(),
    }
)
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_RESPONSE_HEADER_TEMPLATE = (
    "WARC/1.1\r\n"
    "WARC-Type: response\r\n"
    "WARC-Record-ID: <urn:uuid:%s>\r\n"
    "WARC-Date: %s\r\n"
    "WARC-Target-URI: %s\r\n"
    "WARC-Payload-Digest: sha1:%s\r\n"
    "Content-Type: application/http; msgtype=response\r\n"
    "Content-Length: %d\r\n\r\n%s"
)


class Record(NamedTuple):
    """A parsed WARC record. `fields` is keyed by lowercase WARC field name."""

    fields: dict[bytes, bytes]
    header: bytes
    payload: bytes | None


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield records from an uncompressed stream. Raise `ValueError` if malformed or truncated."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a WARC record cannot begin with {line[:20]!r}")
        lines = [line]
        while lines[-1].strip():
            lines.append(stream.readline())
        field_parts = (line.partition(b":") for line in lines[1:])
        fields = {name.lower(): value.strip() for name, _, value in field_parts}
        length = int(fields.get(b"content-length", b""))
        block = stream.read(length)
        if len(block) != length or stream.read(len(RECORD_END)) != RECORD_END:
            raise ValueError(
                "a WARC record is cut short or longer than its Content-Length"
            )
        header, payload = b"".join(lines), block
        if fields.get(b"warc-type") not in (b"response", b"resource"):
            header, payload = header + block, None
        elif fields.get(b"content-type", b"").startswith(b"application/http"):
            http_header, blank_line, payload = block.partition(RECORD_END)
            header += http_header + blank_line
        yield Record(fields, header, payload)


def build_revisit_header(header: bytes, refers_to: bytes) -> bytes:
    """Build the revisit header for a record whose payload is stored in record `refers_to`."""
    warc_header, _, http_header = header.partition(RECORD_END)
    version, *fields = warc_header.split(b"\r\n")
    stale_fields = (b"warc-type:", b"warc-block-digest:", b"content-length:")
    lines = [
        version,
        b"WARC-Type: revisit",
        *(field for field in fields if not field.lower().startswith(stale_fields)),
        b"WARC-Profile: " + _REVISIT_PROFILE,
        b"WARC-Refers-To: " + refers_to,
        b"Content-Length: %d" % len(http_header),
    ]
    return b"\r\n".join(lines) + RECORD_END + http_header


def sha1_base32(payload: Column) -> Column:
    """Return the SHA-1 digest in the base32 encoding used by WARC files."""
    hex_chunks = F.regexp_extract_all(F.sha1(payload), F.lit(".{10}"), 0)
    digits = F.transform(
        hex_chunks, lambda chunk: F.lpad(F.conv(chunk, 16, 32), 8, "0")
    )
    alphabets = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    return F.translate(F.array_join(digits, ""), *alphabets)


def serialize_record() -> Column:
    """Concatenate a row's header, payload and terminator into a complete WARC record."""
    return F.concat("header", F.coalesce("payload", F.lit(b"")), F.lit(RECORD_END))


def build_response_records(
    pages: DataFrame, fetched_at: str = "1970-01-01T00:00:00Z"
) -> DataFrame:
    """Build a response record for each page (`page_id`, `url`, `html`), numbered by `page_id`.

    Null HTML becomes an empty payload and a null URL becomes `about:blank`. Spaces and line breaks
    in URLs are percent-encoded. Record IDs are derived from the content, so reruns produce
    identical records.
    """
    url = F.coalesce("url", F.lit("about:blank"))
    for character in " \r\n":
        url = F.replace(url, F.lit(character), F.lit(f"%{ord(character):02X}"))
    records = pages.select(
        F.col("page_id").cast("bigint").alias("record_no"),
        url.alias("url"),
        F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"),
    ).withColumn("sha1", sha1_base32(F.col("payload")))
    id_hash = F.md5(F.concat_ws(" ", "record_no", "url", "sha1"))
    uuid = F.regexp_replace(
        id_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )
    http_header = F.format_string(_HTTP_HEADER_TEMPLATE, F.length("payload"))
    content_length = F.length(http_header) + F.length("payload")
    template_args = uuid, F.lit(fetched_at), "url", "sha1", content_length, http_header
    header = F.format_string(_RESPONSE_HEADER_TEMPLATE, *template_args).cast("binary")
    return records.select("record_no", header.alias("header"), "payload")


def read_file_batches(folder: TaskFolder, file_name: str) -> Iterator[pa.RecordBatch]:
    """Yield the records of one file in batches of a few megabytes.

    Raises a `ValueError` that includes the file name if the file is corrupt.
    """
    rows, buffered_bytes = [], 0
    with folder.open(file_name) as file:
        codec = detect_codec(file)
        file.seek(0)
        decompressed = file if codec == PLAIN else pa.CompressedInputStream(file, codec)
        records = read_records(io.BufferedReader(decompressed, _BATCH_BYTES))
        try:
            for record_no, (_, header, payload) in enumerate(records):
                rows.append(
                    dict(
                        zip(
                            _FILE_RECORDS_SCHEMA.names,
                            (file_name, record_no, header, payload),
                        )
                    )
                )
                buffered_bytes += len(header) + len(payload or b"")
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _FILE_RECORDS_SCHEMA)
                    rows, buffered_bytes = [], 0
        except (ValueError, OSError) as error:
            raise ValueError(f"{file_name} cannot be read: {error}") from error
    if rows:
        yield pa.RecordBatch.from_pylist(rows, _FILE_RECORDS_SCHEMA)


def read_warc_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records of all `.warc` files under a folder, numbered within each `file`.

    `file` is the path relative to the folder. Compression is detected from the file content, and
    empty files yield no records. Listing and streaming both run on executors, so a task only needs
    memory for its largest record and a few buffers, regardless of file size.
    """
    if not exists(spark, folder):
        raise FileNotFoundError(folder)
    files = RawFiles(spark, folder)
    uri = to_uri(spark, files.folder)

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_folder = TaskFolder(uri)
        for batch in batches:
            for path in batch["file_path"].to_pylist():
                yield from read_file_batches(task_folder, path)

    paths = files.listing().where(has_extension("warc")).select("file_path")
    return spread(paths, "file_path").mapInArrow(
        parse_files, from_arrow_schema(_FILE_RECORDS_SCHEMA)
    )
