"""A merge-on-read archive in which each upsert replaces entire structures or topologies."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pqrmill.scaling.groups import lookup_join, union_all
from pqrmill.sinks.commits import COMMIT_COLUMN, CommitLog

_DELIVERED = "delivered"

# Initial table contents: a DataFrame, or a factory that is called only if the archive is new.
Seed = DataFrame | Callable[[], DataFrame]


class Archive:
    """A set of tables that share the id column `key` and are initialized from `seeds`.

    A merge writes only the delivered rows, in a single commit across all tables. Reads resolve each
    id to the latest commit that upserted it, so old and new rows are never mixed.
    """

    def __init__(self, spark: SparkSession, folder: str, key: str, **seeds: Seed):
        self._log = CommitLog(spark, folder)
        self._key = key
        self._seeds = seeds

    def merge(self, accepted: DataFrame, **tables: DataFrame) -> None:
        """Upsert the `accepted` ids, replacing all of their rows with those in `tables`."""
        key, commit_log = self._key, self._log
        if not commit_log.commits():
            seed_tables = {
                name: seed() if callable(seed) else seed
                for name, seed in self._seeds.items()
            }
            with commit_log.commit():
                commit_log.write_all(**seed_tables)
        id_history = union_all(
            commit_log.history(name).select(key, COMMIT_COLUMN) for name in self._seeds
        )
        seed_ids = id_history.filter(F.col(COMMIT_COLUMN) == 0).select(key).distinct()
        ids_with_origin = (
            accepted.select(key)
            .join(seed_ids.withColumn("origin", F.lit("replaced")), key, "left")
            .fillna({"origin": "inserted"})
        )
        with commit_log.commit():
            upserted_ids = commit_log.write(_DELIVERED, ids_with_origin).select(key)
            commit_log.write_all(
                **{
                    name: lookup_join(df, upserted_ids, [key])
                    for name, df in tables.items()
                }
            )

    def delivered(self) -> DataFrame:
        """Return every id replaced or inserted by a merge, with its latest `commit_no`."""
        return (
            self._log.history(_DELIVERED)
            .groupBy(self._key)
            .agg(F.max(COMMIT_COLUMN).alias(COMMIT_COLUMN))
        )

    def read(self, table: str) -> DataFrame:
        """Return the current snapshot of `table`.

        The `origin` column is `kept`, `replaced` or `inserted`, relative to the seed data.
        """
        deliveries_by_id = self._log.history(_DELIVERED).groupBy(self._key)
        latest_commits = deliveries_by_id.agg(
            F.max(F.struct(COMMIT_COLUMN, "origin")).alias("latest")
        )
        return (
            lookup_join(self._log.history(table), latest_commits, [self._key], "left")
            .filter(F.col(COMMIT_COLUMN) == F.zeroifnull(f"latest.{COMMIT_COLUMN}"))
            .withColumn("origin", F.coalesce("latest.origin", F.lit("kept")))
            .drop(COMMIT_COLUMN, "latest")
        )
