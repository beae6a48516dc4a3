"""Skew-tolerant joins and per-group operations."""

import functools
from collections.abc import Callable, Iterable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pqrmill.storage import materialize

_KEY_COPY = "_key_copy"


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to a lookup table on keys that may be heavily skewed in `rows`.

    Spark broadcasts `lookup` if it is small. Otherwise adaptive query execution (AQE) splits hot
    keys across tasks, but only when both sides come directly from a shuffle and no downstream step
    relies on the join's partitioning. A lookup aggregated by the join keys, or a later `groupBy` on
    them, would silently disable skew handling. Adding a copy of one key to the join keys prevents
    both, since no other step is ever partitioned by that copy.
    """
    key_copy = F.col(keys[-1])
    return (
        rows.withColumn(_KEY_COPY, key_copy)
        .join(lookup.withColumn(_KEY_COPY, key_copy), [*keys, _KEY_COPY], how)
        .drop(_KEY_COPY)
    )


def spread(rows: DataFrame, *keys: str | Column) -> DataFrame:
    """Repartition compute-heavy rows to a fixed partition count that AQE will not coalesce."""
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(num_partitions, *keys)


def fan_out_join(
    rows: DataFrame, lookup: DataFrame, key: str, rows_per_bucket: int = 64
) -> DataFrame:
    """Perform a salted join on a key where each row matches many rows of `lookup`.

    AQE detects skew from input size, so a hot key's output would otherwise explode in one task.
    Each key's rows are salted into buckets, and the lookup rows are replicated for each bucket.
    """
    bucket_counts = rows.groupBy(key).agg(
        F.ceil(F.count("*") / rows_per_bucket).alias("_shares")
    )
    salt = F.pmod(F.xxhash64(*rows.columns), "_shares").alias("_salt")
    all_salts = F.explode(F.sequence(F.lit(0), F.col("_shares") - 1)).alias("_salt")
    salted_rows = lookup_join(rows, bucket_counts, [key]).select(*rows.columns, salt)
    replicated_lookup = lookup_join(lookup, bucket_counts, [key]).select(
        *lookup.columns, all_salts
    )
    return (
        spread(salted_rows, key, "_salt")
        .join(replicated_lookup, [key, "_salt"])
        .drop("_salt")
    )


def with_group_size(rows: DataFrame, keys: Sequence[str], output_col: str) -> DataFrame:
    """Add each group's row count as a column, without shuffling a whole group into one task."""
    rows = materialize(rows)
    group_sizes = rows.groupBy(*keys).agg(F.count("*").alias(output_col))
    return lookup_join(rows, group_sizes, keys).select(*rows.columns, output_col)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return functools.reduce(DataFrame.unionByName, dfs)


def route_by_size(
    rows: DataFrame,
    keys: Sequence[str],
    max_task_rows: int,
    process_small: Callable[[DataFrame], DataFrame],
    process_large: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply `process_small` to groups of up to `max_task_rows` rows, `process_large` to the rest.

    Both must compute the same result. Only `process_small` may hold a whole group in one task.
    """
    rows = materialize(rows)
    oversized_keys = (
        rows.groupBy(*keys).count().where(F.col("count") > max_task_rows).select(*keys)
    )
    if oversized_keys.isEmpty():
        return process_small(rows)
    oversized_keys = materialize(oversized_keys)
    return process_small(
        lookup_join(rows, oversized_keys, keys, "left_anti")
    ).unionByName(
        process_large(materialize(lookup_join(rows, oversized_keys, keys, "left_semi")))
    )


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    func: Callable[[pd.DataFrame], pd.DataFrame],
    schema: str,
) -> DataFrame:
    """Apply `func` to batches of complete groups, sorted by key. Group size must be bounded.

    Unlike `applyInPandas`, each call receives many small groups and can vectorize across them.
    """
    keys = list(keys)

    def process_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pending_group = None
        for batch in batches:
            batch = pd.concat([pending_group, batch], ignore_index=True)
            in_last_group = (batch[keys] == batch[keys].iloc[-1]).all(axis=1)
            pending_group = batch[in_last_group]
            if not in_last_group.all():
                yield func(batch[~in_last_group])
        if pending_group is not None:
            yield func(pending_group.reset_index(drop=True))

    sorted_rows = rows.repartition(*keys).sortWithinPartitions(*keys)
    return sorted_rows.mapInPandas(process_batches, schema)
