"""Streaming jobs over manifest rows, manifest edits and file listing events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pqrmill.operators import manifests
from pqrmill.scaling.groups import lookup_join
from pqrmill.sinks.commits import CommitLog
from pqrmill.sources.corpus import Corpus
from pqrmill.storage import materialize
from pqrmill.streaming.runner import process_available_batches, open_commit_log
from pqrmill.streaming.state import StateTable

_PATH_KEY = ["file_path"]


def stream_manifest_state(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert each structure's latest requested topology and force field from manifest edits.

    Maintains `structures` and the quarantine table `unknown_edits` in `manifest_state/`.
    """
    corpus = Corpus(spark, data_dir)
    log = open_commit_log(spark, output_dir, "manifest_state")
    # Each edit of unknown kind gets its own group, so one aggregation feeds both tables.
    invalid_edit_id = F.when(~manifests.is_valid_edit(), F.col("change_id")).alias(
        "stray"
    )
    latest_edits = (
        corpus.stream("manifest_changes", files_per_batch)
        .dropDuplicates(["change_id"])
        .groupBy("structure_id", invalid_edit_id)
        .agg(manifests.latest_edit().alias("edit"), F.count("*").alias("n_changes"))
        .select("structure_id", "edit.*", "n_changes")
    )
    is_deleted = F.col("change_kind") == manifests.DELETE
    value_columns = [
        F.when(~is_deleted, F.col(name)).alias(name)
        for name in manifests.EDITED_COLUMNS
    ]

    def write_batch(batch_df: DataFrame) -> None:
        updates = materialize(batch_df)
        structures = updates.filter(manifests.is_valid_edit()).select(
            "structure_id",
            "change_id",
            "changed_at",
            is_deleted.alias("deleted"),
            *value_columns,
            "n_changes",
        )
        unknown_edits = manifests.unknown_edits(updates.drop("n_changes"))
        log.write_all(structures=structures, unknown_edits=unknown_edits)

    process_available_batches(latest_edits, log, write_batch, mode="update")
    return log.upserted("structures", ["structure_id"])


def _get_earliest_file_events(sightings: DataFrame) -> DataFrame:
    return sightings.groupBy(*_PATH_KEY).agg(F.min("modified_at").alias("modified_at"))


def _find_ready_structures(
    required_inputs: DataFrame, sightings: DataFrame
) -> DataFrame:
    """Return the structures whose required inputs have all arrived, with ready and wait times."""
    ready_at = F.greatest("submitted_at", F.max("modified_at"))
    wait_micros = F.unix_micros("ready_at") - F.unix_micros("submitted_at")
    return (
        lookup_join(required_inputs, _get_earliest_file_events(sightings), _PATH_KEY)
        .groupBy("structure_id", "submitted_at")
        .agg(ready_at.alias("ready_at"), F.count_distinct("role").alias("n_inputs"))
        .filter(F.col("n_inputs") == len(manifests.INPUT_EXTENSIONS))
        .select("structure_id", "ready_at", wait_micros.alias("wait_micros"))
    )


def _update_releases(
    log: CommitLog, required_inputs: DataFrame, sightings: DataFrame
) -> None:
    """Recompute readiness for new structures and those with a new or backdated input file."""
    inputs_by_structure = StateTable(log, "needs", "structure_id")
    inputs_by_path = StateTable(log, "needs_by_path", "file_path")
    file_state = StateTable(log, "sightings", "file_path", _get_earliest_file_events)
    required_inputs = inputs_by_path.add(inputs_by_structure.add(required_inputs))
    sightings = materialize(_get_earliest_file_events(sightings))
    events_by_path = file_state.with_earlier(
        sightings.withColumn("is_new", F.lit(True))
    ).groupBy(*_PATH_KEY)
    earliest_events = events_by_path.agg(
        F.min(F.struct("modified_at", "is_new")).alias("first")
    )
    file_updates = file_state.add(
        earliest_events.filter("first.is_new").select(*_PATH_KEY, "first.modified_at")
    )
    affected_ids = materialize(
        inputs_by_path.with_earlier(required_inputs, file_updates)
        .select("structure_id")
        .distinct()
    )
    affected_inputs = materialize(
        inputs_by_structure.with_earlier(required_inputs, affected_ids)
    )
    log.write(
        "released",
        _find_ready_structures(
            affected_inputs, file_state.with_earlier(file_updates, affected_inputs)
        ),
    )


def stream_input_readiness(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Release each submitted structure once all three of its input files have arrived.

    Maintains `released` in `input_readiness/`; a late file event with an earlier timestamp corrects
    the release. The streams are joined through state tables because a stream-stream join cannot
    update emitted rows, and its state would be heavily skewed towards the most common force-field
    file. The tables are sorted by path, so a batch reads state only for the affected folders.
    """
    corpus = Corpus(spark, data_dir)
    log = open_commit_log(spark, output_dir, "input_readiness")
    required_inputs = manifests.unpivot_inputs(
        corpus.stream("job_manifest", files_per_batch), "submitted_at"
    )
    file_events = corpus.stream("file_listing", files_per_batch).filter(
        F.col("size_bytes") > 0
    )

    def write_batch(batch_df: DataFrame) -> None:
        is_required_input = F.isnotnull("structure_id")
        df = batch_df.dropna(subset="file_path")
        _update_releases(
            log,
            df.filter(is_required_input).select(*required_inputs.columns),
            df.filter(~is_required_input),
        )

    process_available_batches(
        required_inputs.unionByName(file_events, allowMissingColumns=True),
        log,
        write_batch,
    )
    return log.upserted("released", ["structure_id"])
