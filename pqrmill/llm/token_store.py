"""Store a tokenized corpus as compressed binary files for training jobs.

    tokens/<run>/*.pfor   token ids (see `token_format`); file names sort in corpus order
    files/v<n>            manifest with one row per file, including its global offset and SHA-256

Files get their final name only when complete and are committed only once the manifest lists them,
so a lost executor or a failed run leaves the last committed version intact.
"""

import itertools
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pqrmill.llm.arrays import to_list_array
from pqrmill.llm.documents import (
    DOC_KEY,
    range_partition_and_sort,
    add_doc_key,
    text_or_empty,
)
from pqrmill.llm.patched_blocks import PERCENTILE
from pqrmill.llm.scratch import checkpoint_phase
from pqrmill.llm.text_blocks import rebatch_by_size
from pqrmill.llm.text_encoder import TextEncoder
from pqrmill.llm.token_format import (
    TOKEN_ID_DTYPE,
    TokenizedDocuments,
    TokenFileReader,
    TokenFileWriter,
)
from pqrmill.llm.workers import broadcast_to_workers
from pqrmill.scaling.groups import spread
from pqrmill.scaling.ordered import accumulate_by_order
from pqrmill.sinks.tables import VersionedParquetSink
from pqrmill.storage import get_latest_version_path, to_uri
from pqrmill.task_files import TaskFolder

MAX_TOKENS_PER_FILE = 1 << 26

_TEXT_BATCH_BYTES = 1 << 22
_FILE_SCHEMA = (
    "file string, n_documents bigint, n_tokens bigint, n_bytes bigint, sha256 string"
)


def _encode_documents(
    batch: pa.RecordBatch, encoder: TextEncoder, end_id: int | None
) -> TokenizedDocuments:
    offsets, ids = encoder(batch["text"])
    if end_id is not None:
        offsets, ids = offsets + np.arange(len(offsets)), np.insert(
            ids, offsets[1:], end_id
        )
    return TokenizedDocuments(batch["doc_id"], offsets, ids)


def _write_files(
    batches: Iterator[TokenizedDocuments],
    folder: TaskFolder,
    prefix: str,
    percentile: float,
    file_tokens: int,
) -> Iterator[pa.RecordBatch]:
    """Write token files, rolling over after `file_tokens` tokens, and yield a manifest row for each."""

    def serialize_file(
        writer: TokenFileWriter, first_batch: TokenizedDocuments
    ) -> Iterator[bytes]:
        for documents in itertools.chain([first_batch], batches):
            yield from writer.add(documents)
            if writer.n_tokens >= file_tokens:
                break
        yield from writer.finish()

    for file_index, first_batch in enumerate(batches):
        file_name, writer = f"{prefix}-{file_index:06}.pfor", TokenFileWriter(
            percentile
        )
        sha256 = folder.publish(file_name, serialize_file(writer, first_batch))
        stats = {
            field: getattr(writer, field)
            for field in ("n_documents", "n_tokens", "n_bytes")
        }
        yield pa.RecordBatch.from_pylist(
            [{"file": file_name, **stats, "sha256": sha256}]
        )


def _ids_to_list_array(documents: TokenizedDocuments) -> pa.Array:
    return to_list_array(documents.offsets, documents.ids.astype(np.int64))


def _ids_to_binary_array(documents: TokenizedDocuments) -> pa.Array:
    offsets = (documents.offsets * TOKEN_ID_DTYPE.itemsize).astype(np.int32)
    buffers = map(
        pa.py_buffer, (offsets, documents.ids.astype(TOKEN_ID_DTYPE, copy=False))
    )
    return pa.Array.from_buffers(pa.binary(), len(documents.doc_ids), [None, *buffers])


class TokenStore:
    """Versioned store of token files.

    `folder` defaults to a scratch location and must be accessible to PyArrow on every executor.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.output = VersionedParquetSink(spark, folder)
        self._uri = to_uri(spark, self.output.folder)

    def write(
        self,
        docs: DataFrame,
        encoder: TextEncoder,
        end_id: int | None = None,
        percentile: float = PERCENTILE,
        file_tokens: int = MAX_TOKENS_PER_FILE,
    ) -> DataFrame:
        """Tokenize and write all documents in ascending `doc_id` order, appending `end_id` to each.

        Commits a new version and returns its `files` manifest. `percentile` is the percentage of
        values in a block that must fit its bit width. A task rolls over to a new file after writing
        `file_tokens` tokens; documents are never split. Texts are shuffled once, by range
        partitioning.

        Null or empty texts produce only the end id, and long texts are not truncated. Every row is
        written, including duplicates. Null ids sort last, and different texts with the same id are
        ordered by hash. Other columns are ignored, and empty input produces no files.
        """
        if not 0 < percentile <= 100 or not 0 <= (end_id or 0) < 2**32:
            raise ValueError(
                "the percentile must lie in (0, 100], and the end id fit 32 bits"
            )
        uri = self._uri
        run_id = uuid.uuid4().hex
        broadcast_encoder = broadcast_to_workers(self.spark, encoder)

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            text_batches = rebatch_by_size(batches, min(_TEXT_BATCH_BYTES, file_tokens))
            encoded = (
                _encode_documents(batch, broadcast_encoder.value, end_id)
                for batch in text_batches
            )
            prefix = f"tokens/{run_id}/{TaskContext.get().partitionId():08}"
            return _write_files(
                encoded, TaskFolder(uri), prefix, percentile, file_tokens
            )

        texts_df = add_doc_key(docs).select(
            *DOC_KEY,
            F.col("row.doc_id").cast("bigint").alias("doc_id"),
            text_or_empty().alias("text"),
        )
        sorted_df = range_partition_and_sort(texts_df, *DOC_KEY).drop(*DOC_KEY)
        files_df = checkpoint_phase(sorted_df.mapInArrow(write_partition, _FILE_SCHEMA))
        n_tokens = F.col("n_tokens")
        cumulative_df = accumulate_by_order(
            files_df.withColumn("run", F.lit(run_id)),
            ["run"],
            ["file"],
            {"start": n_tokens},
        )
        return self.output.write(
            "files", cumulative_df.withColumn("start", F.col("start") - n_tokens)
        )

    def files(self) -> DataFrame:
        """Return the latest manifest, where `start` is each file's global token offset."""
        path = get_latest_version_path(self.spark, self.output.path("files"))
        if path is None:
            raise FileNotFoundError(f"there are no token files in {self.output.folder}")
        return self.spark.read.parquet(path)

    def read(self) -> DataFrame:
        """Read all documents as (`doc_id`, `start`, `n_tokens`, `token_ids`).

        `start` is the document's global token offset. A corrupt file fails the job.
        """
        return self._read(_ids_to_list_array, "array<bigint>")

    def read_bytes(self) -> DataFrame:
        """Like `read`, but return `token_ids` as binary (little-endian unsigned 32-bit integers)."""
        return self._read(_ids_to_binary_array, "binary")

    def _read(
        self, convert_ids: Callable[[TokenizedDocuments], pa.Array], ids_type: str
    ) -> DataFrame:
        uri = self._uri

        def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            folder = TaskFolder(uri)
            for row in itertools.chain.from_iterable(
                batch.to_pylist() for batch in batches
            ):
                with folder.open(row["file"]) as file:
                    for batch_offset, documents in TokenFileReader(file).documents():
                        yield pa.record_batch(
                            {
                                "doc_id": documents.doc_ids,
                                "start": row["start"]
                                + batch_offset
                                + documents.offsets[:-1],
                                "n_tokens": np.diff(documents.offsets),
                                "token_ids": convert_ids(documents),
                            }
                        )

        schema = f"doc_id bigint, start bigint, n_tokens bigint, token_ids {ids_type}"
        return spread(self.files().select("file", "start")).mapInArrow(
            read_files, schema
        )
