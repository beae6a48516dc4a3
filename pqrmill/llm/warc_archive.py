"""A content-addressed archive of WARC records.

    warc/*.warc.gz   each distinct payload once, in its first record; duplicates as revisit records
    headers/         the exact header, payload SHA-256 and storage location of every record

Each record is a separate gzip member, so any WARC tool can read the files and a task can fetch a
single record by offset. Files are renamed once complete and become visible only when a commit to
`headers` references them, so a lost executor or a failed run does not affect existing data.
"""

import functools
import gzip
import hashlib
import io
import itertools
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pqrmill.llm.arrays import sizes_to_offsets
from pqrmill.llm.documents import to_sort_key
from pqrmill.llm.scratch import checkpoint_phase
from pqrmill.llm.text_blocks import iter_block_slices
from pqrmill.llm.warc_format import (
    RECORD_END,
    Record,
    read_records,
    build_revisit_header,
)
from pqrmill.scaling.groups import lookup_join, spread
from pqrmill.sinks.commits import CommitLog
from pqrmill.storage import join_path, new_scratch_path, to_uri
from pqrmill.task_files import TaskFolder

_COMPRESSION_LEVEL = 3
# Records that start in the same byte range of this size within a file are read by the same task.
_WRITE_BUFFER_BYTES = 1 << 16
_RECORD_BATCH_SIZE = 256
_PAYLOAD_CACHE_SIZE = 64
_LOCATION_COLUMNS = ["file", "offset", "length"]
_HEADERS_SCHEMA = (
    "record_no bigint, header binary, sha256 string, is_revisit boolean, "
    "file string, offset bigint, length bigint"
)
_RESTORED_SCHEMA = "record_no bigint, header binary, payload binary, stored_as string, refers_to bigint"


def _find_duplicate_payloads(records: DataFrame) -> DataFrame:
    """Return the first record for each duplicated digest. The job fails on a hash collision."""
    checksum = F.xxhash64("payload", F.length("payload"))
    first = F.struct(to_sort_key("record_no").alias("order"), "header")
    collision_error = F.raise_error(
        F.concat(F.lit("different payloads have the digest "), "sha256")
    )
    return (
        records.filter(F.col("payload").isNotNull())
        .select("sha256", first.alias("first"), checksum.alias("witness"))
        .groupBy("sha256")
        .agg(
            F.count("*").alias("records"),
            F.when(F.min("witness") == F.max("witness"), F.min("first"))
            .otherwise(collision_error)
            .alias("first"),
        )
        .filter(F.col("records") > 1)
        .drop("records")
    )


def _deduplicate_against_archive(
    records: DataFrame, headers: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the new records and the first record for each of their duplicated digests.

    If a payload is already archived, the archived record takes precedence as the first.
    """
    record_key = F.struct("record_no", "sha256", F.sha2("header", 256).alias("header"))
    existing_keys = headers.select(record_key.alias("identity"))
    new_df = lookup_join(
        records.withColumn("identity", record_key),
        existing_keys,
        ["identity"],
        "left_anti",
    )
    new_df = checkpoint_phase(new_df.drop("identity"))
    first = F.struct(to_sort_key("record_no").alias("order"), "header").alias("first")
    archived = headers.filter(~F.col("is_revisit")).select("sha256", first)
    archived = checkpoint_phase(
        archived.join(new_df.select("sha256").distinct(), "sha256")
    )
    new_duplicates = _find_duplicate_payloads(new_df).join(
        archived, "sha256", "left_anti"
    )
    return new_df, checkpoint_phase(new_duplicates.unionByName(archived))


def _write_file(
    batches: Iterator[pa.RecordBatch], folder_uri: str
) -> Iterator[pa.RecordBatch]:
    """Write a partition's records to one new file and yield their rows for the `headers` table."""
    blocks = (
        batch[rows] for batch in batches for rows in iter_block_slices(batch["payload"])
    )
    if (first_block := next(blocks, None)) is None:
        return
    folder = TaskFolder(folder_uri)
    file_name = f"{uuid.uuid4().hex}.warc.gz"
    temp_path = folder.path(f"{file_name}.open")
    folder.file_system.create_dir(folder.root)
    with folder.file_system.open_output_stream(temp_path) as file:
        for block in itertools.chain([first_block], blocks):
            members = [_gzip_member(record) for record in block.to_pylist()]
            offsets = file.tell() + sizes_to_offsets(
                [len(member) for member in members]
            )
            file.write(b"".join(members))
            yield pa.record_batch(
                {
                    **{
                        column: block[column]
                        for column in ("record_no", "header", "sha256")
                    },
                    "is_revisit": block["refers_to"].is_valid(),
                    "file": pa.repeat(file_name, len(block)),
                    "offset": offsets[:-1],
                    "length": np.diff(offsets),
                }
            )
    folder.file_system.move(temp_path, folder.path(file_name))


def _gzip_member(record: dict) -> bytes:
    if record["refers_to"] is None:
        content = record["header"] + (record["payload"] or b"")
    else:
        content = build_revisit_header(record["header"], record["refers_to"].encode())
    return gzip.compress(content + RECORD_END, _COMPRESSION_LEVEL, mtime=0)


class _RecordReader:
    """Fetches records by location, keeping the most recently used file open."""

    def __init__(self, folder_uri: str):
        self.folder = TaskFolder(folder_uri)
        self.open_files: dict[str, pa.NativeFile] = {}

    def fetch(self, file: str, offset: int, length: int) -> Record:
        if file not in self.open_files:
            handle = self.folder.file_system.open_input_file(self.folder.path(file))
            self.open_files = {file: handle}
        content = gzip.decompress(self.open_files[file].read_at(length, offset))
        return next(read_records(io.BytesIO(content)))


def _restore_records(
    batches: Iterator[pa.RecordBatch], folder_uri: str
) -> Iterator[pa.RecordBatch]:
    sequential_reader = _RecordReader(folder_uri)
    fetch_cached = functools.lru_cache(_PAYLOAD_CACHE_SIZE)(
        _RecordReader(folder_uri).fetch
    )
    for batch in batches:
        for start in range(0, len(batch), _RECORD_BATCH_SIZE):
            chunk = batch.slice(start, _RECORD_BATCH_SIZE)
            record_types, payloads = [], []
            for row in chunk.select(["sha256", "own", "source"]).to_pylist():
                record = sequential_reader.fetch(**row["own"])
                payload = (
                    fetch_cached(**row["source"]) if row["source"] else record
                ).payload
                if (
                    row["sha256"]
                    and hashlib.sha256(payload).hexdigest() != row["sha256"]
                ):
                    raise ValueError(
                        f"the payload stored for {row['sha256']} has another digest"
                    )
                record_types.append(record.fields.get(b"warc-type"))
                payloads.append(payload)
            yield pa.record_batch(
                {
                    "record_no": chunk["record_no"],
                    "header": chunk["header"],
                    "payload": pa.array(payloads, pa.binary()),
                    "stored_as": pa.array(record_types, pa.string()),
                    "refers_to": chunk["refers_to"],
                }
            )


class WarcArchive:
    """A WARC archive stored in `folder`, which defaults to a scratch path.

    The folder must be accessible through PyArrow from every executor.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.log = CommitLog(spark, folder or new_scratch_path(spark))
        self.files_uri = to_uri(spark, join_path(self.log.folder, "warc"))

    def headers(self) -> DataFrame:
        """Return one row per archived record, across all commits."""
        if not (commits := self.log.commits()):
            raise FileNotFoundError(f"there is no archive in {self.log.folder}")
        return self.log.read_parts(("headers", commit_no) for commit_no in commits)

    def store(self, records: DataFrame) -> DataFrame:
        """Add records to the archive and return their rows of the `headers` table.

        Records that are already archived are skipped. A new record whose payload is already
        archived is written as a revisit record.

        Among records with the same payload, including the empty payload, the one with the smallest
        `record_no` stores it. Null numbers sort last, and ties are broken by the smaller header.
        Rows are deduplicated on number, header and payload. Records with a null payload are stored
        as is, and rows with a null header are dropped. Other columns are ignored, and empty input
        produces an empty archive. Payloads are removed from revisits before the next shuffle.
        """
        records = (
            records.filter(F.col("header").isNotNull())
            .select(F.col("record_no").cast("bigint"), "header", "payload")
            .withColumn("sha256", F.sha2("payload", 256))
        )
        if self.log.commits():
            records, duplicate_digests = _deduplicate_against_archive(
                records, self.headers()
            )
        else:
            duplicate_digests = checkpoint_phase(_find_duplicate_payloads(records))
        is_first = (to_sort_key("record_no") == F.col("first.order")) & (
            F.col("header") == F.col("first.header")
        )
        first_id = F.regexp_extract(
            F.col("first.header").cast("string"), r"(?im)^WARC-Record-ID:[ \t]*(\S+)", 1
        )
        with_payload = records.filter(F.col("payload").isNotNull())
        unique_df = lookup_join(
            with_payload, duplicate_digests, ["sha256"], "left_anti"
        )
        remaining_df = (
            lookup_join(with_payload, duplicate_digests, ["sha256"])
            .withColumn("refers_to", F.when(~is_first, first_id))
            .withColumn("payload", F.when(is_first, F.col("payload")))
            .drop("first")
            .unionByName(
                records.filter(F.col("payload").isNull()), allowMissingColumns=True
            )
            .dropDuplicates(["record_no", "sha256", "header"])
        )
        files_uri = self.files_uri
        new_headers = unique_df.unionByName(
            remaining_df, allowMissingColumns=True
        ).mapInArrow(lambda batches: _write_file(batches, files_uri), _HEADERS_SCHEMA)
        with self.log.commit():
            return self.log.write("headers", new_headers)

    def restore(self) -> DataFrame:
        """Rebuild the original records by joining headers to payloads on their digest.

        Each payload is verified against its digest. `stored_as` is the record's WARC type in the
        archive files. For a revisit, `refers_to` is the `record_no` of the record with its payload.
        """
        headers = self.headers().withColumn("own", F.struct(*_LOCATION_COLUMNS))
        full_records = headers.filter(~F.col("is_revisit"))
        payload_locations = full_records.select(
            "sha256",
            F.col("own").alias("source"),
            F.col("record_no").alias("refers_to"),
        )
        files_uri = self.files_uri
        return (
            lookup_join(headers.filter("is_revisit"), payload_locations, ["sha256"])
            .unionByName(full_records, allowMissingColumns=True)
            .transform(spread, "file", F.floor(F.col("offset") / _WRITE_BUFFER_BYTES))
            .sortWithinPartitions("file", "offset")
            .mapInArrow(
                lambda batches: _restore_records(batches, files_uri), _RESTORED_SCHEMA
            )
        )
