"""Checkpointing of intermediate results to scratch tables between the phases of a long job."""

import collections
import contextlib
import threading
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from pqrmill.storage import new_scratch_path, write_table

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_lock = threading.Lock()
# Per-session stack of the config values saved at the start of each running phase.
_saved_settings: dict[SparkSession, list[str]] = collections.defaultdict(list)


@contextlib.contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle cleanup. If threads overlap, the last to exit restores the original setting."""
    with _lock:
        _saved_settings[spark].append(spark.conf.get(_SHUFFLE_CLEANUP_KEY))
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, True)
    try:
        yield
    finally:
        with _lock:
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, _saved_settings[spark].pop())
            if not _saved_settings[spark]:
                del _saved_settings[spark]


def checkpoint_phase(
    df: DataFrame, path: str | None = None, **options: str
) -> DataFrame:
    """Materialize `df` on shared storage and let Spark delete its upstream shuffle files.

    Spark would otherwise keep those files until garbage collection runs, so a job would need disk
    space for all phases combined instead of just the largest. If given, `path` must be unused.
    """
    spark = df.sparkSession
    with _shuffle_cleanup_enabled(spark):
        return write_table(spark, df, path or new_scratch_path(spark), **options)
