"""Streaming state persisted across micro-batches, sorted by key to enable data skipping."""

import functools
import operator
from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pqrmill.scaling.groups import lookup_join
from pqrmill.sinks.commits import CommitLog

MERGE_FACTOR = 8
TARGET_KEY_RANGES = 64

_PREFIX_LENGTHS = (0, 2, 4, 6, 8, 12, 16, 24, 32, 48, 64, 128)

Transform = Callable[[DataFrame], DataFrame]


def _key_range_bucket(keys: DataFrame, key: str) -> Column:
    """Return an expression that buckets adjacent keys into up to about `TARGET_KEY_RANGES` ranges.

    Integer keys are bucketed by their high bits and string keys by prefix.
    """
    if dict(keys.dtypes)[key] == "string":
        prefixes = [F.substring(key, 1, length) for length in _PREFIX_LENGTHS]
        counts = keys.agg(
            *(F.approx_count_distinct(prefix, 0.2) for prefix in prefixes)
        ).first()
        return [
            prefix
            for prefix, count in zip(prefixes, counts)
            if count <= TARGET_KEY_RANGES
        ][-1]
    min_key, max_key = keys.agg(F.min(key), F.max(key)).fillna(0).first()
    return F.shiftright(key, ((max_key - min_key) // TARGET_KEY_RANGES).bit_length())


def build_key_filter(keys_df: DataFrame, key: str) -> Transform:
    """Build a filter that keeps rows whose integer or string `key` occurs in `keys_df`.

    The keys are covered by a few narrow range predicates, so Parquet statistics can skip the rest
    of a sorted table. An outlier key, such as a late-arriving low ID, gets its own range.
    """
    keys = keys_df.select(key).dropna()
    ranges = (
        keys.groupBy(_key_range_bucket(keys, key)).agg(F.min(key), F.max(key)).collect()
    )
    predicates = (F.col(key).between(lower, upper) for _, lower, upper in ranges)
    in_ranges = functools.reduce(operator.or_, predicates, F.lit(False))
    return lambda df: lookup_join(
        df.filter(in_ranges), keys.distinct(), [key], "left_semi"
    )


class StateTable:
    """A state table that each commit of a stream appends to, in files sorted by `key`.

    Compaction is tiered: every 8th commit compacts the previous 8, every 64th the previous 64, and
    so on, so the number of files to read grows logarithmically with the number of commits. `merge`
    may aggregate or drop rows during compaction.
    """

    def __init__(
        self, log: CommitLog, name: str, key: str, merge: Transform = DataFrame.distinct
    ):
        self._log = log
        self._name = name
        self._key = key
        self._merge = merge

    def add(self, df: DataFrame) -> DataFrame:
        """Write the open commit's rows and read them back. Call this once per commit."""
        commit_id = self._log.open_commit
        if _get_compaction_span(commit_id) > 1:
            compacted = self._merge(
                self._read(commit_id - _get_compaction_span(commit_id))
            ).repartitionByRange(self._key)
            self._log.write(
                f"{self._name}_merged", compacted.sortWithinPartitions(self._key)
            )
        return self._log.write(self._name, df.sortWithinPartitions(self._key))

    def with_earlier(
        self, df: DataFrame, keys_df: DataFrame | None = None
    ) -> DataFrame:
        """Union `df` with rows of earlier commits whose key is in `keys_df` (default: `df`)."""
        if self._log.open_commit == 0:
            return df
        key_filter = build_key_filter(df if keys_df is None else keys_df, self._key)
        return df.unionByName(key_filter(self._read(0)), allowMissingColumns=True)

    def unknown(self, df: DataFrame) -> DataFrame:
        """Return the rows of `df` whose key does not appear in any earlier commit."""
        if self._log.open_commit == 0:
            return df
        existing_keys = build_key_filter(df, self._key)(self._read(0)).select(self._key)
        return lookup_join(df, existing_keys, [self._key], "left_anti")

    def _read(self, start_commit: int) -> DataFrame:
        return self._log.read_parts(self._parts(start_commit))

    def _parts(self, start_commit: int) -> Iterator[tuple[str, int]]:
        """Yield the fewest (table, commit) pairs covering `start_commit` up to the open commit."""
        commit_id = self._log.open_commit
        while commit_id > start_commit:
            if (
                _get_compaction_span(commit_id) > 1
                and commit_id < self._log.open_commit
            ):
                yield f"{self._name}_merged", commit_id
                commit_id -= _get_compaction_span(commit_id)
            else:
                commit_id -= 1
                yield self._name, commit_id


def _get_compaction_span(commit_id: int) -> int:
    """Return the number of earlier commits that this commit compacts, or 1 for no compaction."""
    if commit_id == 0 or commit_id % MERGE_FACTOR:
        return 1
    return MERGE_FACTOR * _get_compaction_span(commit_id // MERGE_FACTOR)
