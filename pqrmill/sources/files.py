"""Distributed listing and reading of raw files into DataFrames.

Spark's file readers skip empty files and names that start with `_` or `.`, infer compression from
the file name, return partial data from corrupt files, and need all paths on the driver. This module
lists, locates and reads files on the executors instead, so every file is either read in full or
reported as an error, and a manifest can reference any number of files.
"""

import posixpath
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pqrmill.functions.text import as_integer
from pqrmill.scaling.groups import lookup_join, spread, union_all
from pqrmill.sources.decoding import (
    MISSING,
    UnreadableFile,
    detect_codec,
    lasting_errors,
    read_blocks,
)
from pqrmill.storage import is_file, materialize, materialize_all, to_uri
from pqrmill.task_files import TaskFolder

FILE, FOLDER = "file", "folder"
SPLIT_BYTES = 1 << 25

_BATCH_BYTES = 1 << 22
_ROW_BYTES = 512
_ENTRY_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "location": pa.string(),
        "kind": pa.string(),
        "size_bytes": pa.int64(),
        "modified_at": pa.timestamp("us", "UTC"),
    }
)
# Each row is a block of lines (`before` is its line offset within the split) or a split's read error.
_BLOCK_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "file_path": pa.string(),
        "start": pa.int64(),
        "codec": pa.string(),
        "before": pa.int64(),
        "n_lines": pa.int64(),
        "n_replaced": pa.int64(),
        "reason": pa.string(),
        "detail": pa.string(),
        "lines": pa.list_(pa.string()),
    }
)

FileTask = Callable[[TaskFolder, dict], Iterable[dict]]


def id_from_path(path: Column) -> Column:
    """Derive the ID of a file not listed in a manifest: 17 for `17.pdb`, otherwise a path hash.

    The extension is ignored, so `a.names` gets the same ID as the force field `a.DAT.gz`.
    """
    stem = F.regexp_replace(strip_compression_suffix(path), r"\.[^./]*\z", "")
    numeric_id = as_integer(stem)
    return F.when(numeric_id.cast("string") == stem, numeric_id).otherwise(
        F.xxhash64(stem)
    )


def strip_compression_suffix(path: Column) -> Column:
    """Remove a trailing compression suffix, such as `.gz`, from a path."""
    return F.regexp_replace(path, r"(?i)\.(gz|bz2|zst|lz4)\z", "")


def has_extension(*extensions: str) -> Column:
    """Check whether `file_path` has one of the extensions, ignoring case and compression suffixes."""
    return strip_compression_suffix(F.col("file_path")).rlike(
        rf"(?i)\.({'|'.join(extensions)})\z"
    )


def _build_entry(folder: TaskFolder, name: str, file_info: fs.FileInfo) -> dict:
    kind = {fs.FileType.File: FILE, fs.FileType.Directory: FOLDER}.get(
        file_info.type, MISSING
    )
    entry = {"file_path": name, "location": folder.location(name), "kind": kind}
    if file_info.is_file:
        entry |= {
            "size_bytes": file_info.size,
            "modified_at": (file_info.mtime_ns or 0) // 1000,
        }
    return entry


def _list_entries(folder: TaskFolder, parent: dict) -> Iterator[dict]:
    parent_location = f"{folder.location(parent['file_path'])}/"
    with lasting_errors():
        for file_info in folder.children(parent["file_path"]):
            entry = _build_entry(
                folder, posixpath.relpath(file_info.path, folder.root), file_info
            )
            # Skip symlinks to ancestor directories, which would cause an infinite loop.
            if not parent_location.startswith(f"{entry['location']}/"):
                yield entry


def _find_entry(folder: TaskFolder, wanted: dict) -> Iterator[dict]:
    name = wanted["file_path"]
    if "\0" in name:
        raise UnreadableFile("bad_path", "the path holds a null character")
    with lasting_errors():
        yield _build_entry(
            folder, name, folder.file_system.get_file_info(folder.path(name))
        )


def _find_target(folder: TaskFolder, wanted: dict) -> Iterator[dict]:
    for entry in _find_entry(folder, wanted):
        with lasting_errors():
            yield entry | {
                "kind": folder.obstacle_above(entry["file_path"]) or entry["kind"]
            }


def _read_split(folder: TaskFolder, split: dict) -> Iterator[dict]:
    line_offset = 0
    try:
        with lasting_errors(), folder.open(split["file_path"]) as file:
            if file.size() != split["size_bytes"]:
                raise UnreadableFile(
                    "changed", f"it had {split['size_bytes']} bytes when found"
                )
            split = split | {"codec": detect_codec(file)}
            for text, n_replaced in read_blocks(
                file, split["codec"], split["start"], split["end"]
            ):
                counts = {"n_lines": text.count("\n") + 1, "n_replaced": n_replaced}
                yield split | counts | {"before": line_offset, "text": text}
                line_offset += counts["n_lines"]
    except UnreadableFile as error:
        yield split | dict(zip(("reason", "detail"), error.args))


def _to_record_batch(rows: list[dict], schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch, splitting each row's `text` into `lines` in one vectorized call."""
    batch = pa.RecordBatch.from_pylist(rows, schema)
    if "lines" not in schema.names:
        return batch
    texts = pa.array((row.get("text") for row in rows), pa.string())
    return batch.drop_columns("lines").append_column(
        "lines", pc.split_pattern(texts, "\n")
    )


def _iter_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += _ROW_BYTES + len(row.get("text", ""))
        if buffered_bytes >= _BATCH_BYTES:
            yield _to_record_batch(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield _to_record_batch(buffer, schema)


class RawText(NamedTuple):
    """The result of reading a set of files, keyed by `file_id` and `file_path`.

    `outcomes` has one row per file with its `codec`, and either `n_lines` and `n_replaced` (the
    number of invalid UTF-8 sequences) or the `reason` and `detail` of its first error.
    `blocks` contains lines only from the files that were read without errors.
    """

    blocks: DataFrame
    outcomes: DataFrame

    def lines(self) -> DataFrame:
        """Return one row per line, numbered from 1. An empty file yields one blank line."""
        lines_df = self.blocks.select("*", F.posexplode("lines").alias("index", "line"))
        line_no = (F.col("before") + F.col("index") + 1).alias("line_no")
        return lines_df.select("file_id", "file_path", line_no, "line")

    def documents(self) -> DataFrame:
        """Return one row per file with its full `text`, for formats that are not line-oriented."""
        sorted_blocks = F.sort_array(F.collect_list(F.struct("before", "lines")))[
            "lines"
        ]
        text = F.array_join(F.flatten(sorted_blocks), "\n").alias("text")
        return self.blocks.groupBy("file_id", "file_path").agg(text)

    def faults(self) -> DataFrame:
        """Return the outcomes of the files that could not be read."""
        return self.outcomes.where(F.isnotnull("reason"))


def _merge_splits(blocks_df: DataFrame) -> RawText:
    """Aggregate split results per file and convert line offsets from split- to file-relative.

    Only the later splits of large files and the splits of failed files need adjusting, so the
    blocks are joined to a lookup table that is usually small enough to broadcast.
    """
    file_keys = ["file_id", "file_path"]
    split_keys = ["file_id", "file_path", "start"]
    first_error = F.min(
        F.when(F.isnotnull("reason"), F.struct("start", "reason", "detail"))
    )
    counts = (
        F.when(first_error.isNull(), F.sum(name)).alias(name)
        for name in ("n_lines", "n_replaced")
    )
    outcomes_df = blocks_df.groupBy(*file_keys).agg(
        F.max("codec").alias("codec"), *counts, first_error.alias("at")
    )
    file_window = Window.partitionBy(*file_keys)
    splits_df = (
        blocks_df.groupBy(*split_keys)
        .agg(F.sum("n_lines").alias("n_lines"), F.count("reason").alias("n_faults"))
        .select(
            *split_keys,
            (
                F.sum("n_lines").over(file_window.orderBy("start")) - F.col("n_lines")
            ).alias("offset"),
            (F.sum("n_faults").over(file_window) > 0).alias("rejected"),
        )
    )
    outcomes_df, adjustments_df = materialize_all(
        outcomes_df.select("*", "at.reason", "at.detail").drop("at"),
        splits_df.where("rejected OR offset > 0"),
    )
    valid_blocks_df = (
        lookup_join(blocks_df, adjustments_df, split_keys, "left")
        .where(~F.col("rejected").eqNullSafe(True))
        .select(
            *file_keys,
            (F.col("before") + F.zeroifnull("offset")).alias("before"),
            "lines",
        )
    )
    return RawText(valid_blocks_df, outcomes_df)


class RawFiles:
    """Lists and reads the files in a folder, or a single file.

    Entry DataFrames contain each entry's `file_path`, its canonical `location` (shared by all paths
    that resolve to it), and its `kind`: `file`, `folder`, `missing`, `forbidden` or `bad_path`.
    Files also have `size_bytes` and `modified_at`.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.folder, self._only_file = str(location), None
        if is_file(spark, location):
            parent, self._only_file = posixpath.split(self.folder)
            self.folder = parent or "."

    def _in_tasks(
        self, df: DataFrame, task_fn: FileTask, schema: pa.Schema
    ) -> DataFrame:
        """Repartition to balance load, run `task_fn` on each distinct row and materialize the output."""
        uri = to_uri(self.spark, self.folder)

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            folder = TaskFolder(uri)
            input_rows = (row for batch in batches for row in batch.to_pylist())
            return _iter_record_batches(
                (result for row in input_rows for result in task_fn(folder, row)),
                schema,
            )

        repartitioned_df = spread(df, *df.columns).distinct()
        return materialize(
            repartitioned_df.mapInArrow(process_partition, from_arrow_schema(schema))
        )

    def _entries(self, paths_df: DataFrame, task_fn: FileTask) -> DataFrame:
        def run_and_capture_errors(folder: TaskFolder, row: dict) -> Iterator[dict]:
            try:
                yield from task_fn(folder, row)
            except UnreadableFile as error:
                yield row | {"kind": error.args[0]}

        return self._in_tasks(
            paths_df.select("file_path").dropna(), run_and_capture_errors, _ENTRY_SCHEMA
        )

    def locate(self, paths_df: DataFrame) -> DataFrame:
        """Return an entry for each `file_path`, which may be relative or absolute and need not exist."""
        return self._entries(paths_df, _find_entry)

    def locate_targets(self, paths_df: DataFrame) -> DataFrame:
        """Like `locate`, but set `kind` to `not_a_folder` or `read_only` for unwritable paths."""
        return self._entries(paths_df, _find_target)

    def find(self, paths_df: DataFrame) -> DataFrame:
        """Return the entries whose `file_path` refers to an existing file."""
        return self.locate(paths_df).where(F.col("kind") == FILE)

    @cached_property
    def entries(self) -> DataFrame:
        """A recursive, breadth-first listing of the folder, with relative paths."""
        paths_df = self.spark.range(1).select(
            F.lit(self._only_file or ".").alias("file_path")
        )
        if self._only_file:
            return self.locate(paths_df)
        level_dfs = []
        while not paths_df.isEmpty():
            level_dfs.append(self._entries(paths_df, _list_entries))
            paths_df = level_dfs[-1].where(F.col("kind") == FOLDER)
        return union_all(level_dfs)

    def listing(self) -> DataFrame:
        """List all files, including hidden and empty ones."""
        return self.entries.where(F.col("kind") == FILE)

    def read(self, files_df: DataFrame, split_bytes: int | None = None) -> RawText:
        """Read each located file in full or reject it. `file_id` defaults to a hash of the path.

        Plain text, gzip, bzip2, Zstandard and LZ4 are detected from the content. Large uncompressed
        files are read in parallel splits. A file is rejected if any split reports `truncated`,
        `corrupt`, `not_text`, `forbidden` or `line_too_long`, or if it has `changed` size or gone
        `missing` since it was located. Other errors fail the task, which Spark then retries.
        """
        split_size = split_bytes or SPLIT_BYTES
        file_id = (
            F.col("file_id")
            if "file_id" in files_df.columns
            else F.xxhash64("file_path")
        )
        start_offsets = F.sequence(
            F.lit(0), F.greatest(F.col("size_bytes") - 1, F.lit(0)), F.lit(split_size)
        )
        splits_df = files_df.select(
            file_id.cast("long").alias("file_id"),
            "file_path",
            "size_bytes",
            F.explode(start_offsets).alias("start"),
        ).withColumn("end", F.col("start") + split_size)
        return _merge_splits(self._in_tasks(splits_df, _read_split, _BLOCK_SCHEMA))
