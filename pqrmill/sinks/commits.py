"""Parquet tables updated through atomic, numbered commits."""

import contextlib
import uuid
from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pqrmill.sinks.tables import TableSink
from pqrmill.storage import create_marker, join_path, list_names, write_table

COMMIT_COLUMN = "commit_no"


class CommitLog(TableSink):
    """Parquet tables partitioned by commit: `<folder>/<table>/commit_no=<n>/attempt=<id>`.

    A commit contains only the changed rows and may span several tables. It becomes visible
    atomically when a marker file records its attempt ID, so output from aborted attempts is never
    read. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)
        self.open_commit: int | None = None
        self._open_attempt: str | None = None
        self._markers = join_path(folder, "_commits")
        self._schemas: dict[str, StructType] = {}
        self._finished: dict[int, str] = {}

    def commits(self) -> dict[int, str]:
        """Return a mapping of completed commit numbers to their successful attempt IDs."""
        markers = (
            name.partition("-") for name in list_names(self.spark, self._markers)
        )
        return {
            int(commit_no): attempt_id
            for commit_no, _, attempt_id in markers
            if commit_no.isdigit()
        }

    def attempt_of(self, commit_no: int) -> str | None:
        """Return a commit's successful attempt ID, if any. The ID never changes, so it is cached."""
        if commit_no not in self._finished:
            for name in list_names(self.spark, self._markers, f"{commit_no}-*"):
                self._finished[commit_no] = name.partition("-")[2]
        return self._finished.get(commit_no)

    @contextlib.contextmanager
    def commit(self, commit_no: int | None = None) -> Iterator[None]:
        """Commit all writes in the block atomically, using the next commit number by default."""
        commit_no = (
            max(self.commits(), default=-1) + 1 if commit_no is None else commit_no
        )
        self.open_commit, self._open_attempt = commit_no, f"a{uuid.uuid4().hex}"
        try:
            yield
            create_marker(
                self.spark,
                join_path(self._markers, f"{commit_no}-{self._open_attempt}"),
            )
        finally:
            self.open_commit = self._open_attempt = None

    def write(self, table: str, df: DataFrame) -> DataFrame:
        """Write a DataFrame to the open commit and return the stored data."""
        if self.open_commit is None:
            raise RuntimeError("rows can only be written inside a commit")
        self._schemas[table] = df.schema
        path = self._path(table, self.open_commit, self._open_attempt)
        return write_table(self.spark, df, path)

    def _path(self, table: str, commit_no: int, attempt_id: str) -> str:
        return join_path(
            self.folder, table, f"{COMMIT_COLUMN}={commit_no}", f"attempt={attempt_id}"
        )

    def read_parts(self, partitions: Iterable[tuple[str, int]]) -> DataFrame:
        """Read committed partitions, each given as a (table, commit number) pair."""
        paths = (
            self._path(table, commit_no, self.attempt_of(commit_no))
            for table, commit_no in partitions
        )
        return self.spark.read.parquet(*paths)

    def history(self, table: str) -> DataFrame:
        """Return the rows of all completed commits and the open commit, with their `commit_no`.

        The filter lists only aborted attempts, so it does not grow with the number of commits.
        """
        visible_attempts = {*self.commits().values(), self._open_attempt}
        path = join_path(self.folder, table)
        schema = self._schemas.get(table)
        df = self.spark.read.load(path, "parquet", schema)
        attempt_dirs = list_names(self.spark, path, f"{COMMIT_COLUMN}=*/attempt=*")
        aborted_attempts = {
            name.removeprefix("attempt=") for name in attempt_dirs
        } - visible_attempts
        return df.filter(~F.col("attempt").isin(*aborted_attempts)).drop("attempt")

    def last(self, table: str) -> DataFrame:
        """Return the latest snapshot of a table that every commit overwrites."""
        return self.read_parts([(table, max(self.commits()))])

    def appended(self, table: str) -> DataFrame:
        """Return the current contents of an append-only table."""
        return self.history(table).drop(COMMIT_COLUMN)

    def upserted(self, table: str, keys: Sequence[str]) -> DataFrame:
        """Return the latest row for each key of a table that commits upsert into."""
        history_df = self.history(table)
        value_columns = [
            name for name in history_df.columns if name not in (*keys, COMMIT_COLUMN)
        ]
        latest_df = history_df.groupBy(*keys).agg(
            F.max_by(F.struct(*value_columns), COMMIT_COLUMN).alias("newest")
        )
        return latest_df.select(*keys, "newest.*")
