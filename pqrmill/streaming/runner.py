"""Run streaming queries with exactly-once micro-batch writes."""

import contextlib
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession

from pqrmill.sinks.commits import CommitLog
from pqrmill.sinks.tables import VersionedParquetSink
from pqrmill.storage import join_path

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def open_commit_log(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> CommitLog:
    """Open the commit log for a streaming job's tables, stored in a dedicated folder."""
    return CommitLog(spark, VersionedParquetSink(spark, output_dir).path(job_name))


@contextlib.contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB unless a provider is configured; state without a watermark outgrows the heap."""
    if spark.conf.get(STATE_STORE_PROVIDER_KEY, None):
        yield
        return
    spark.conf.set(STATE_STORE_PROVIDER_KEY, ROCKSDB_STATE_STORE)
    try:
        yield
    finally:
        spark.conf.unset(STATE_STORE_PROVIDER_KEY)


def process_available_batches(
    stream: DataFrame,
    log: CommitLog,
    write_batch: Callable[[DataFrame], object],
    mode: str = "append",
) -> None:
    """Pass all available input to `write_batch`, with one commit in `log` per micro-batch.

    The batch ID is used as the commit number. After a restart, Spark replays the last batch with
    the same rows, and it is rewritten only if its commit did not complete.
    """

    def write_batch_idempotently(batch_df: DataFrame, batch_id: int) -> None:
        if log.attempt_of(batch_id):
            # Already committed, but the batch must still be evaluated to update the state store.
            batch_df.write.format("noop").mode("append").save()
            return
        with log.commit(batch_id):
            write_batch(batch_df)

    with _use_rocksdb_state_store(log.spark):
        query = (
            stream.writeStream.outputMode(mode)
            .option("checkpointLocation", join_path(log.folder, "_checkpoint"))
            .foreachBatch(write_batch_idempotently)
            .trigger(availableNow=True)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()
