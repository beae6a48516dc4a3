"""Incremental refresh job for an exported collection of PQR files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pqrmill.operators.conversion import Conversion
from pqrmill.operators.pqr_text import pqr_pieces
from pqrmill.operators.radii import radii_digests
from pqrmill.plans import upkeep
from pqrmill.plans.conversion import archive_pqr_export
from pqrmill.scaling.groups import lookup_join
from pqrmill.sinks.archive import Archive
from pqrmill.sinks.pqr_files import superseded_files, write_pqr_files
from pqrmill.sinks.tables import VersionedParquetSink
from pqrmill.sinks.targets import PQR_FOLDER
from pqrmill.sources.corpus import Corpus
from pqrmill.sources.schemas import get_column_names
from pqrmill.storage import get_latest_version_path, materialize, run_concurrently

_FILE_COLUMNS = ["structure_id", "path", "sha256"]
_INPUT_COLUMNS = get_column_names("applied_inputs")


def _read_exported_files(
    corpus: Corpus, export_sink: VersionedParquetSink
) -> DataFrame:
    if not get_latest_version_path(corpus.spark, export_sink.path("pqr_files")):
        archive_pqr_export(corpus.spark, corpus.folder, export_sink.folder)
    return export_sink.read("pqr_files").select(*_FILE_COLUMNS)


def _with_latest_commits(
    manifest: DataFrame, structures: Archive, topologies: Archive
) -> DataFrame:
    """Add the latest commit numbers of each job's structure and topology (0 if never upserted)."""
    for entity, archive in {"structure": structures, "topology": topologies}.items():
        key = f"{entity}_id"
        commit_col = f"{entity}_commit"
        manifest = lookup_join(
            manifest, archive.delivered().toDF(key, commit_col), [key], "left"
        )
        manifest = manifest.withColumn(
            commit_col, F.zeroifnull(commit_col).cast("long")
        )
    return materialize(manifest.select(*_INPUT_COLUMNS, "origin"))


def _find_changed_jobs(
    jobs: DataFrame, exported_files: DataFrame, sink: VersionedParquetSink
) -> DataFrame:
    """Return jobs whose inputs changed since the last refresh (or the export, on the first run)."""
    if get_latest_version_path(sink.spark, sink.path("applied_inputs")):
        applied_inputs = sink.read("applied_inputs")
    else:
        applied_inputs = jobs.filter(
            "origin = 'kept' AND structure_commit = 0 AND topology_commit = 0"
        )
        applied_inputs = applied_inputs.join(
            exported_files, "structure_id", "left_semi"
        )
    return materialize(
        jobs.select(*_INPUT_COLUMNS).subtract(applied_inputs.select(*_INPUT_COLUMNS))
    )


def archive_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    export_dir: str | None = None,
) -> DataFrame:
    """Incrementally refresh an export after manifest edits and new deliveries.

    The baseline is the `archive_pqr_export` output in `export_dir` (default `export/`). It is
    created if missing and never modified. Edits and deliveries are merged into persisted copies,
    with their quarantine tables, in `manifest/`, `structures/` and `topologies/`. A structure is
    reconverted only if one of these merges affected it, or a radius in its force field changed,
    since the last refresh. The first refresh must use the same force fields as the export. A file
    is written under `pqr/` only if its content differs from the current version.

    Writes `current_files`, `superseded_files`, `refused_structures` and `applied_inputs`, which the
    next run uses for change detection. Returns each file's outcome relative to the export: `added`,
    `withdrawn`, `changed` or `unchanged`.
    """
    corpus = Corpus(spark, data_dir)
    sink = VersionedParquetSink(spark, output_dir)
    exported_files, manifest, structures, topologies = run_concurrently(
        spark,
        lambda: _read_exported_files(
            corpus, VersionedParquetSink(spark, export_dir or sink.path("export"))
        ),
        lambda: upkeep.merge_manifest(
            corpus, VersionedParquetSink(spark, sink.path("manifest"))
        ),
        lambda: upkeep.merge_structures(
            corpus, VersionedParquetSink(spark, sink.path("structures"))
        ),
        lambda: upkeep.merge_topologies(
            corpus, VersionedParquetSink(spark, sink.path("topologies"))
        ),
    )
    radii_checksums = radii_digests(corpus.forcefield_entries, corpus.particle)
    manifest = lookup_join(manifest, radii_checksums, ["forcefield_id"], "left")
    jobs = _with_latest_commits(manifest, structures, topologies)
    changed_jobs = _find_changed_jobs(jobs, exported_files, sink)
    previous_files_path = get_latest_version_path(spark, sink.path("current_files"))
    previous_files = (
        sink.read("current_files") if previous_files_path else exported_files
    )
    topology_ids = changed_jobs.select("topology_id").distinct()
    conversion = Conversion(
        materialize(
            lookup_join(
                structures.read("atoms"), changed_jobs, ["structure_id"], "left_semi"
            )
        ),
        changed_jobs,
        materialize(
            lookup_join(
                topologies.read("atoms"), topology_ids, ["topology_id"], "left_semi"
            )
        ),
        corpus.particle,
    )
    previous_checksums = previous_files.select(
        "structure_id", F.col("sha256").alias("unless_sha256")
    )
    pqr_atoms = conversion.pqr_table(corpus.forcefield_entries, with_chunk=True)
    write_results = write_pqr_files(
        pqr_pieces(pqr_atoms, corpus.particle),
        sink.path(PQR_FOLDER),
        changed_jobs.select("structure_id").join(
            previous_checksums, "structure_id", "left"
        ),
        corpus.raw.locations_in_use(),
    )
    content_key = ["structure_id", "sha256"]
    unchanged_jobs = jobs.join(changed_jobs, "structure_id", "left_anti")
    current_files = materialize(
        previous_files.join(unchanged_jobs, "structure_id", "left_semi")
        .unionByName(previous_files.join(write_results, content_key, "left_semi"))
        .unionByName(
            write_results.select(*_FILE_COLUMNS).join(
                previous_files, content_key, "left_anti"
            )
        )
    )
    sink.write(
        "superseded_files", superseded_files(sink, previous_files, current_files)
    )
    rejected = conversion.refused()
    if previous_rejected_path := get_latest_version_path(
        spark, sink.path("refused_structures")
    ):
        still_rejected = spark.read.parquet(previous_rejected_path).join(
            unchanged_jobs, "structure_id", "left_semi"
        )
        rejected = rejected.unionByName(still_rejected)
    sink.write_all(current_files=current_files, refused_structures=rejected)
    # Write this last so that an interrupted run's changes are reprocessed by the next run.
    sink.write("applied_inputs", jobs)
    old_checksum = F.col("old_sha256")
    new_checksum = F.col("new_sha256")
    outcome = (
        F.when(old_checksum.isNull(), "added")
        .when(new_checksum.isNull(), "withdrawn")
        .when(old_checksum != new_checksum, "changed")
        .otherwise("unchanged")
    )
    return (
        exported_files.withColumnRenamed("sha256", "old_sha256")
        .join(
            current_files.withColumnRenamed("sha256", "new_sha256"),
            "structure_id",
            "full",
        )
        .select("structure_id", outcome.alias("outcome"), old_checksum, new_checksum)
    )
