"""Apply edits to the manifest, check the files it references and parse its free-text notes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pqrmill.functions.text import (
    clean_label,
    remove_substring,
    quoted_parts,
    replace_extension,
)
from pqrmill.scaling.groups import lookup_join

# Required file extension for each of a structure's three inputs, keyed by role.
INPUT_EXTENSIONS = {"pdb": "pdb", "itp": "itp", "ff": "DAT"}
UPSERT, DELETE = "upsert", "delete"
EDITED_COLUMNS = ("topology_id", "forcefield_id")


def pqr_file() -> Column:
    """Return the output file name for a manifest row."""
    return replace_extension(F.col("pdb_file"), "pqr").alias("pqr_file")


def unpivot_inputs(manifest: DataFrame, *columns: str) -> DataFrame:
    """Unpivot the input paths into three rows per structure, each with a `role` and `file_path`."""
    paths = [F.col(f"{role}_file").alias(role) for role in INPUT_EXTENSIONS]
    return manifest.unpivot(["structure_id", *columns], paths, "role", "file_path")


def current_files(listing: DataFrame) -> DataFrame:
    """Return the latest listing record for each path, breaking ties by largest size."""
    latest = F.max(F.struct("modified_at", "size_bytes")).alias("latest")
    return listing.groupBy("file_path").agg(latest).select("file_path", "latest.*")


def find_input_problems(manifest: DataFrame, listing: DataFrame) -> DataFrame:
    """Return one row per input and problem: `no_path`, `missing`, `empty` or `wrong_extension`."""
    path = F.col("file_path")
    expected_extension = F.coalesce(
        *(
            F.when(F.col("role") == role, f".{ext}")
            for role, ext in INPUT_EXTENSIONS.items()
        )
    )
    problems = F.array(
        F.when(path.isNull(), "no_path")
        .when(F.isnull("modified_at"), "missing")
        .when(F.col("size_bytes") == 0, "empty"),
        F.when(~path.endswith(expected_extension), "wrong_extension"),
    )
    return lookup_join(
        unpivot_inputs(manifest), current_files(listing), ["file_path"], "left"
    ).select(
        "structure_id",
        "role",
        F.explode(F.array_compact(problems)).alias("problem"),
        path,
    )


def output_names(manifest: DataFrame) -> DataFrame:
    """Return each structure's output file name and the number of structures that share it."""
    names = manifest.select("structure_id", pqr_file())
    name_counts = names.dropna().groupBy("pqr_file").count()
    return lookup_join(names, name_counts, ["pqr_file"], "left").select(
        "structure_id", "pqr_file", F.zeroifnull("count").alias("n_sharing")
    )


def get_resume_status(manifest: DataFrame, listing: DataFrame) -> DataFrame:
    """Classify each structure's output as `new`, `empty`, `stale` or `done`.

    `inputs_at` is the latest modification time among the structure's listed input files.
    """
    files = current_files(listing)
    inputs = (
        lookup_join(unpivot_inputs(manifest), files, ["file_path"])
        .groupBy("structure_id")
        .agg(F.max("modified_at").alias("inputs_at"))
    )
    outputs = manifest.select("structure_id", pqr_file().alias("file_path"))
    decision = (
        F.when(F.isnull("modified_at"), "new")
        .when(F.zeroifnull("size_bytes") <= 0, "empty")
        .when(F.col("inputs_at") > F.col("modified_at"), "stale")
        .otherwise("done")
    )
    return (
        lookup_join(outputs, files, ["file_path"], "left")
        .join(inputs, "structure_id", "left")
        .select("structure_id", decision.alias("decision"), "inputs_at")
    )


def is_valid_edit() -> Column:
    """Return a non-null predicate that is true for upserts and deletes."""
    return F.isnotnull("change_kind") & F.col("change_kind").isin(UPSERT, DELETE)


def unknown_edits(changes: DataFrame) -> DataFrame:
    """Return the deduplicated edits that are neither upserts nor deletes. Supports streaming."""
    invalid_edits = changes.filter(~is_valid_edit()).dropDuplicates(["change_id"])
    return invalid_edits.withColumn("reason", F.lit("unknown_kind"))


def latest_edit() -> Column:
    """Return an aggregate for the latest edit as a struct; ties go to the highest `change_id`."""
    return F.max(F.struct("changed_at", "change_id", "change_kind", *EDITED_COLUMNS))


def winning_edits(changes: DataFrame) -> DataFrame:
    """Return the latest valid edit for each structure.

    The result can be unioned with further edits and aggregated again for incremental updates.
    """
    grouped_edits = changes.filter(is_valid_edit()).groupBy("structure_id")
    return grouped_edits.agg(latest_edit().alias("edit")).select(
        "structure_id", "edit.*"
    )


def upsert_submissions(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the latest submission for each structure, preferring the incoming row on ties."""
    combined = existing.withColumn("is_new", F.lit(False))
    combined = combined.unionByName(incoming.withColumn("is_new", F.lit(True)))
    latest = F.max_by(F.struct(*incoming.columns), F.struct("submitted_at", "is_new"))
    return (
        combined.groupBy("structure_id").agg(latest.alias("latest")).select("latest.*")
    )


def apply_edits(manifest: DataFrame, latest_edits: DataFrame) -> DataFrame:
    """Merge the latest edits into the manifest, adding `updated_at` and `origin`.

    An edit older than its structure's submission is stale and is ignored.
    """
    edits = latest_edits.select("structure_id", F.struct("*").alias("edit"))
    changed_at = F.col("edit.changed_at")
    submitted_at = F.col("submitted_at")
    origin = (
        F.when(submitted_at.isNull(), "inserted")
        .when(changed_at >= submitted_at, "updated")
        .otherwise("kept")
    )
    is_unchanged = origin == "kept"
    merged_columns = {
        name: F.when(is_unchanged, F.col(name)).otherwise(F.col(f"edit.{name}"))
        for name in EDITED_COLUMNS
    }
    return (
        manifest.join(edits, "structure_id", "full")
        .filter(is_unchanged | (F.col("edit.change_kind") == UPSERT))
        .withColumns(
            {**merged_columns, "updated_at": F.greatest(changed_at, submitted_at)}
        )
        .withColumn("origin", origin)
        .drop("edit")
    )


def extract_quoted_labels(manifest: DataFrame) -> DataFrame:
    """Extract the double-quoted substrings of each note, numbered from 1 within the note."""
    matches = manifest.select("structure_id", F.posexplode(quoted_parts(F.col("note"))))
    match_no = (F.col("pos") + 1).cast("long").alias("match_no")
    return matches.select("structure_id", match_no, F.col("col").alias("quoted"))


def sanitise_labels(manifest: DataFrame) -> DataFrame:
    """Convert each note to labels that are safe to use in file names.

    `label` treats dots as separators, while `dotless_label` removes them.
    """
    note = F.col("note")
    return manifest.select(
        "structure_id",
        clean_label(note).alias("label"),
        clean_label(remove_substring(note, ".")).alias("dotless_label"),
    )
