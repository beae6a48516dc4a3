"""Path helpers for shared storage, and scratch tables for truncating lineage."""

import contextlib
import functools
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Writer options for rows with large text values. Small row groups limit reader memory usage.
LARGE_TEXT_WRITE_OPTIONS = {"compression": "zstd", "parquet.block.size": str(1 << 23)}

Result = TypeVar("Result")

_open_scopes: list[str] = []


def join_path(folder: str, *names: object) -> str:
    """Append path segments to a local path or URI."""
    return "/".join([str(folder).rstrip("/"), *map(str, names)])


def _resolve_hadoop_path(context: SparkContext, path: str):
    """Return the Hadoop file system for a path, and the fully qualified path."""
    hadoop_path = context._jvm.org.apache.hadoop.fs.Path(str(path))
    file_system = hadoop_path.getFileSystem(context._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark.sparkContext, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing file rather than a folder."""
    file_system, hadoop_path = _resolve_hadoop_path(spark.sparkContext, path)
    return file_system.isFile(hadoop_path)


def to_uri(spark: SparkSession, path: str) -> str:
    """Convert a path to an absolute, percent-encoded URI that resolves the same on every node."""
    return _resolve_hadoop_path(spark.sparkContext, path)[1].toUri().toASCIIString()


def list_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """List the base names matching a glob pattern under a metadata folder, if it exists."""
    escaped_folder = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(folder))
    file_system, glob_path = _resolve_hadoop_path(
        spark.sparkContext, join_path(escaped_folder, pattern)
    )
    return [
        status.getPath().getName() for status in file_system.globStatus(glob_path) or ()
    ]


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark.sparkContext, path)
    file_system.create(hadoop_path, False).close()


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    It may be unset only in local mode, which falls back to a temporary directory.
    """
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    if folder:
        return folder
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise ValueError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="pqrmill-"))
    return context.getCheckpointDir()


@functools.cache
def _get_application_folder(context: SparkContext, parent: str) -> str:
    """Return this application's scratch folder, created on first use and deleted on exit."""
    folder = join_path(parent, f"pqrmill-{uuid.uuid4().hex}")
    file_system, hadoop_path = _resolve_hadoop_path(context, folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return folder


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path on shared storage, cleaned up when the scope or application ends."""
    parent = _get_application_folder(spark.sparkContext, shared_folder(spark))
    return join_path(_open_scopes[-1] if _open_scopes else parent, uuid.uuid4().hex)


@contextlib.contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created inside the block on exit.

    Intended for long-lived sessions that run jobs sequentially. Results are backed by scratch
    tables, so save or collect them inside the block.
    """
    _open_scopes.append(new_scratch_path(spark))
    try:
        yield
    finally:
        _delete_scratch_folder(spark, _open_scopes.pop())


def _delete_scratch_folder(spark: SparkSession, scratch_path: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark.sparkContext, scratch_path)
    file_system.delete(hadoop_path, True)


@contextlib.contextmanager
def interim_paths(spark: SparkSession) -> Iterator[Callable[[], str]]:
    """Yield a factory of unique scratch paths for intermediate tables, deleted on exit."""
    folder = new_scratch_path(spark)
    try:
        yield lambda: join_path(folder, uuid.uuid4().hex)
    finally:
        _delete_scratch_folder(spark, folder)


def write_table(
    spark: SparkSession, rows: DataFrame, path: str, **options: str
) -> DataFrame:
    """Write `rows` to a new Parquet table with the given writer `options` and read it back."""
    writer = rows.write.options(**options)
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
        path
    )
    return spark.read.schema(rows.schema).parquet(path)


def _list_versions(spark: SparkSession, folder: str) -> list[int]:
    matches = (re.fullmatch(r"v([0-9]+)", name) for name in list_names(spark, folder))
    return sorted((int(match[1]) for match in matches if match), reverse=True)


def get_next_version_path(spark: SparkSession, folder: str) -> str:
    """Return the path for the next version of the table in `folder`."""
    return join_path(folder, f"v{max(_list_versions(spark, folder), default=0) + 1}")


def get_latest_version_path(spark: SparkSession, folder: str) -> str | None:
    """Return the path of the latest table version with a `_SUCCESS` marker, or None."""
    paths = (
        join_path(folder, f"v{version}") for version in _list_versions(spark, folder)
    )
    return next(
        (path for path in paths if exists(spark, join_path(path, "_SUCCESS"))), None
    )


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently to improve cluster utilization."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a scratch table and read it back, truncating the lineage.

    The table survives executor loss, allows column pruning in later steps, and gives Spark
    accurate size statistics for broadcast join decisions.
    """
    spark = rows.sparkSession
    return write_table(spark, rows, new_scratch_path(spark))


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    write_tasks = (functools.partial(materialize, df) for df in dfs)
    return run_concurrently(dfs[0].sparkSession, *write_tasks)


class IterationCheckpointer:
    """Checkpoints a loop's state on each iteration and deletes its own stale checkpoints.

    An iteration may read the two previous checkpoints; older ones are deleted.
    """

    def __init__(self):
        self._made: list[str] = []

    def __call__(self, rows: DataFrame) -> DataFrame:
        spark = rows.sparkSession
        self._made.append(new_scratch_path(spark))
        checkpoint_df = write_table(spark, rows, self._made[-1])
        if len(self._made) > 2:
            _delete_scratch_folder(spark, self._made.pop(0))
        return checkpoint_df
