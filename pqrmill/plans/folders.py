"""Jobs that validate a directory of raw files before conversion, without modifying it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pqrmill.operators import manifests
from pqrmill.scaling.groups import lookup_join
from pqrmill.sinks.tables import VersionedParquetSink
from pqrmill.sinks.targets import check_targets
from pqrmill.sources.corpus import Corpus
from pqrmill.sources.raw_inputs import LINE_TABLES, RAW_FORMATS
from pqrmill.storage import materialize


def _count_file_references(corpus: Corpus) -> DataFrame:
    """Count the manifest rows that reference each `file_path` in each `role`."""
    formats = (RAW_FORMATS[table] for table in LINE_TABLES)
    path_cols = [
        F.col(raw_format.path_column).alias(raw_format.role) for raw_format in formats
    ]
    references = corpus["job_manifest"].unpivot([], path_cols, "role", "file_path")
    return references.groupBy("role", "file_path").agg(
        F.count("*").alias("n_structures")
    )


def raw_file_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    manifest: str | None = None,
) -> DataFrame:
    """Read every raw input in full, reporting corrupt files and how many structures depend on them.

    Returns one row per `role` and `file_path` with the `codec` detected from the content. Readable
    files have `n_lines` and `n_replaced`, the count of invalid UTF-8 bytes; unreadable files have a
    `reason`. `n_structures` counts the manifest rows that reference the file, which helps decide
    what to restore first. The stored table `raw_files` also includes the `detail` of each error.
    """
    corpus = Corpus.with_manifest(spark, data_dir, manifest)
    has_manifest = corpus.has("job_manifest")
    corpus = corpus.by_paths() if has_manifest else corpus
    files = corpus.raw.outcomes(*LINE_TABLES)
    if has_manifest:
        files = files.join(
            _count_file_references(corpus), ["role", "file_path"], "left"
        )
    n_structures = (
        F.zeroifnull("n_structures") if has_manifest else F.lit(0).cast("long")
    )
    audit = files.withColumn("n_structures", n_structures)
    return (
        VersionedParquetSink(spark, output_dir).write("raw_files", audit).drop("detail")
    )


def output_plan(
    spark: SparkSession, data_dir: str, manifest: str | None = None
) -> DataFrame:
    """Preview the output paths of `folder_conversion` and any blockers, without reading raw files.

    Returns each manifest row that references a structure file, with its `pqr_file`, whether that
    file already `exists`, `n_sharing` (the number of structures with the same output file), and any
    `obstacle` that would block the write: `replaces_structure`, `replaces_topology`,
    `replaces_forcefield`, `folder`, `forbidden`, `bad_path`, `not_a_folder` or `read_only`.
    """
    corpus = Corpus.with_manifest(spark, data_dir, manifest)
    output_names = corpus["job_manifest"].select(
        "structure_id", manifests.pqr_file().alias("file_name")
    )
    targets = materialize(
        check_targets(output_names, corpus.folder, output_names, corpus.raw.locations())
    )
    return lookup_join(
        targets, targets.groupBy("output").count(), ["output"], "left"
    ).select(
        "structure_id",
        F.col("file_name").alias("pqr_file"),
        "exists",
        F.zeroifnull("count").alias("n_sharing"),
        "obstacle",
    )
