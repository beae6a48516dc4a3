"""Jobs that upsert deliveries and edits into persisted copies of the archive and the manifest.

The first run copies the input tables into `output_dir`; later runs merge into that copy. The input
tables are never modified. A raw delivery that cannot be read completely replaces no existing data
and is listed in `unread_files`.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pqrmill.functions.numbers import finite_or_null, total
from pqrmill.operators import manifests
from pqrmill.scaling.chunks import without_copies
from pqrmill.scaling.copies import deduplicate_terms, deduplicate_topology_atoms
from pqrmill.sinks.archive import Archive
from pqrmill.sinks.commits import CommitLog
from pqrmill.sinks.tables import VersionedParquetSink
from pqrmill.sources import itp, pdb
from pqrmill.sources.corpus import Corpus
from pqrmill.sources.records import summarize_files, materialize_records
from pqrmill.sources.schemas import get_column_names


def _validate_deliveries(file_summaries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split files into accepted (has atoms, no malformed atom lines) and rejected with `reason`."""
    reason = F.when(F.col("n_bad") > 0, "bad_lines").when(
        F.col("n_records") == 0, "no_atoms"
    )
    checked_files = file_summaries.withColumn("reason", reason)
    return checked_files.filter(reason.isNull()), checked_files.filter(
        reason.isNotNull()
    )


def merge_structures(corpus: Corpus, sink: VersionedParquetSink) -> Archive:
    """Upsert the corpus's structure files into the `atoms` archive and return the archive."""
    lines, key = corpus["pdb_lines"], "structure_id"
    records = materialize_records(pdb.read_records(lines))
    accepted, rejected = _validate_deliveries(summarize_files(lines, records, key))
    quarantine_tables = corpus.raw.quarantine("pdb_lines")
    sink.write_all(
        refused_deliveries=rejected, rejects=pdb.rejects(records), **quarantine_tables
    )
    load_seed = partial(without_copies, corpus["structure_atoms"])
    archive = Archive(
        corpus.spark, sink.path("structure_archive"), key, atoms=load_seed
    )
    archive.merge(accepted, atoms=pdb.atoms(records))
    return archive


def merge_topologies(corpus: Corpus, sink: VersionedParquetSink) -> Archive:
    """Upsert the topology files into the archive of `atoms` and `terms` and return the archive."""
    lines, key = corpus["itp_lines"], "topology_id"
    parsed = itp.TopologyTables(lines)
    accepted, rejected = _validate_deliveries(
        summarize_files(lines, parsed.atom_records, key)
    )
    sink.write_all(
        refused_deliveries=rejected,
        rejects=itp.rejects(parsed.atom_records, parsed.term_records),
        **corpus.raw.quarantine("itp_lines"),
    )
    archive = Archive(
        corpus.spark,
        sink.path("topology_archive"),
        key,
        atoms=deduplicate_topology_atoms(corpus["topology_atoms"]),
        terms=deduplicate_terms(corpus["bonded_terms"]),
    )
    archive.merge(
        accepted,
        atoms=itp.atoms(parsed.atom_records),
        terms=itp.terms(parsed.term_records).select(*get_column_names("bonded_terms")),
    )
    return archive


def merge_manifest(corpus: Corpus, sink: VersionedParquetSink) -> DataFrame:
    """Merge the corpus's submissions and edits into the persisted manifest and return it."""
    commit_log = CommitLog(corpus.spark, sink.path("manifest_versions"))
    submissions = corpus["job_manifest"]
    edits = change_feed = corpus["manifest_changes"]
    if commit_log.commits():
        submissions = manifests.upsert_submissions(
            commit_log.last("submissions"), submissions
        )
        edits = change_feed.unionByName(commit_log.last("winning_edits"))
    with commit_log.commit():
        written_tables = commit_log.write_all(
            submissions=submissions,
            winning_edits=manifests.winning_edits(edits),
            unknown_edits=manifests.unknown_edits(change_feed),
        )
        merged_manifest = manifests.apply_edits(
            written_tables["submissions"], written_tables["winning_edits"]
        )
        return commit_log.write("job_manifest", merged_manifest)


def structure_archive_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert delivered structure files into the atom archive, replacing each structure in full.

    Returns the merged archive. Writes `structure_archive/` and the quarantine tables
    `refused_deliveries` and `rejects`.
    """
    return merge_structures(
        Corpus(spark, data_dir), VersionedParquetSink(spark, output_dir)
    ).read("atoms")


def topology_archive_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert delivered topology files into the archived atoms and bonded terms in a single commit.

    Returns each topology's atom count, term count and total charge after the merge, and the number
    of structures that need reconversion. Writes `topology_archive/` and the quarantine tables
    `refused_deliveries` and `rejects`.
    """
    corpus = Corpus(spark, data_dir)
    key = "topology_id"
    archive = merge_topologies(corpus, VersionedParquetSink(spark, output_dir))
    atoms_and_terms = archive.read("atoms").unionByName(
        archive.read("terms"), allowMissingColumns=True
    )
    topology_stats = atoms_and_terms.groupBy(key, "origin").agg(
        F.count("atom_pos").alias("n_atoms"),
        F.count("term_no").alias("n_terms"),
        total(finite_or_null("charge")).alias("total_charge"),
    )
    n_affected = F.when(F.col("origin") == "replaced", F.zeroifnull("count")).otherwise(
        0
    )
    return topology_stats.join(
        corpus["job_manifest"].groupBy(key).count(), key, "left"
    ).select(*topology_stats.columns, n_affected.alias("n_affected"))


def manifest_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply a change feed with late-arriving and duplicate edits to the manifest.

    Each run commits to `manifest_versions/` the cumulative `submissions` and `winning_edits`, the
    merged `job_manifest` with all its columns, and the quarantined `unknown_edits`. Deliveries can
    therefore be incremental. Deletes are retained in `winning_edits` as tombstones, so an older
    edit that arrives in a later feed cannot restore a deleted structure.
    """
    merged_manifest = merge_manifest(
        Corpus(spark, data_dir), VersionedParquetSink(spark, output_dir)
    )
    return merged_manifest.select(
        "structure_id", *manifests.EDITED_COLUMNS, "updated_at", "origin"
    )
