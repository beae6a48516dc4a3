"""Select and read the raw files for each corpus table, and track each file's read status."""

from collections.abc import Callable
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pqrmill.functions.text import replace_extension
from pqrmill.scaling.groups import lookup_join, union_all
from pqrmill.sources.decoding import MISSING
from pqrmill.sources.files import (
    FILE,
    FOLDER,
    RawFiles,
    RawText,
    has_extension,
    id_from_path,
)
from pqrmill.storage import exists, materialize, run_concurrently


class RawFormat(NamedTuple):
    """The input role, ID column, manifest path column and default extensions of a table's files."""

    role: str
    file_id: str
    path_column: str
    extensions: tuple[str, ...]


RAW_FORMATS = {
    "pdb_lines": RawFormat("structure", "structure_id", "pdb_file", ("pdb", "ent")),
    "itp_lines": RawFormat("topology", "topology_id", "itp_file", ("itp",)),
    "forcefield_lines": RawFormat("forcefield", "forcefield_id", "ff_file", ("dat",)),
    "naming_files": RawFormat("naming", "forcefield_id", "names_file", ("names",)),
}
LINE_TABLES = ("pdb_lines", "itp_lines", "forcefield_lines")


class _FileSelection(NamedTuple):
    """The `files` selected from `source`, and the skipped files (`passed_over`) with a `reason`."""

    source: RawFiles
    files: DataFrame
    passed_over: list[DataFrame]


class RawInputReader:
    """Selects and reads the raw files in a folder, reading each table at most once.

    Manifest paths may be absolute or relative to the folder. Without a manifest, files are matched
    by extension and their IDs are derived from their names. Structure files missing from the
    manifest are discovered the same way, so they still appear in the results.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        load_manifest: Callable[[], DataFrame | None],
    ):
        self._spark = spark
        self._folder = folder
        self._find_manifest = load_manifest
        self._choices: dict[str, _FileSelection] = {}
        self._texts: dict[str, RawText] = {}

    @property
    def in_use(self) -> bool:
        """Whether any table has been read from raw files yet."""
        return bool(self._texts)

    def choose(self, table: str, source: RawFiles, files: DataFrame) -> None:
        """Set a table's input files explicitly. They may be in any folder and need a `file_id`."""
        self._choices[table] = _FileSelection(
            source, files, [_get_forbidden_folders(source)]
        )

    def files(self, table: str) -> DataFrame:
        """Return the files selected for a table, with their IDs."""
        return self._choice(table).files.withColumnRenamed(
            "file_id", RAW_FORMATS[table].file_id
        )

    def read(self, *tables: str) -> None:
        """Read the files of the given tables concurrently, skipping tables already read."""
        selections = {
            table: self._choice(table) for table in tables if table not in self._texts
        }
        read_tasks = [
            lambda sel=selection: sel.source.read(sel.files)
            for selection in selections.values()
        ]
        if read_tasks:
            self._texts.update(
                zip(selections, run_concurrently(self._spark, *read_tasks))
            )

    def rows(self, table: str) -> DataFrame:
        """Return a table's rows, including only files that were read completely."""
        self.read(table)
        raw_text = self._texts[table]
        df = raw_text.lines() if table in LINE_TABLES else raw_text.documents()
        return df.withColumnsRenamed(
            {"file_id": RAW_FORMATS[table].file_id, "text": "names_xml"}
        )

    def faults(self, table: str) -> DataFrame | None:
        """Return the ID and `reason` of each found but unreadable file; None for a stored table."""
        if table not in self._texts:
            return None
        file_id = F.col("file_id").alias(RAW_FORMATS[table].file_id)
        return self._texts[table].faults().select(file_id, "reason")

    def faults_by_role(self) -> dict[str, DataFrame]:
        """Return the `faults` of the tables read so far, keyed by input role."""
        return {RAW_FORMATS[table].role: self.faults(table) for table in self._texts}

    def outcomes(self, *tables: str) -> DataFrame:
        """Return the read status per `role` and `file_path`, with the columns of `RawText`.

        Files that were never opened have the `reason` `missing`, `forbidden`, `bad_path` or
        `id_has_another_file`.
        """
        self.read(*tables)
        outcome_dfs = []
        for table in tables:
            opened = (
                self._texts[table]
                .outcomes.drop("file_id")
                .dropDuplicates(["file_path"])
            )
            skipped = union_all(self._choices[table].passed_over).dropDuplicates(
                ["file_path"]
            )
            files = opened.unionByName(skipped, allowMissingColumns=True)
            outcome_dfs.append(
                files.select(F.lit(RAW_FORMATS[table].role).alias("role"), "*")
            )
        return union_all(outcome_dfs)

    def quarantine(self, *tables: str) -> dict[str, DataFrame]:
        """Return `unread_files` for the given tables (default: all), if any came from raw files."""
        loaded_tables = [
            table for table in tables or RAW_FORMATS if table in self._texts
        ]
        if not loaded_tables:
            return {}
        unread = self.outcomes(*loaded_tables).filter(F.isnotnull("reason"))
        return {"unread_files": unread.select("role", "file_path", "reason", "detail")}

    def locations(self) -> DataFrame:
        """Return each input's `location` and `role`, including manifest entries not yet read."""
        table_files = [
            (table, selection.files) for table, selection in self._choices.items()
        ]
        if self._manifest is not None:
            table_files += [
                (table, self._named_entries(table)) for table in LINE_TABLES
            ]
        return union_all(
            files.select("location", F.lit(RAW_FORMATS[table].role).alias("role"))
            for table, files in table_files
        )

    def locations_in_use(self) -> DataFrame | None:
        """Return `locations`, or None if no raw file that an output could overwrite was read."""
        return self.locations() if self.in_use else None

    def listing(self) -> DataFrame:
        """List the files in the folder, plus the manifest's files under their manifest paths."""
        if self._manifest is None:
            return self._source.listing()
        return self._source.listing().unionByName(
            self._named.filter(F.col("kind") == FILE)
        )

    @cached_property
    def _manifest(self) -> DataFrame | None:
        return self._find_manifest()

    @cached_property
    def _source(self) -> RawFiles:
        if not exists(self._spark, self._folder):
            raise FileNotFoundError(f"{self._folder} does not exist")
        return RawFiles(self._spark, self._folder)

    def _paths(self, table: str) -> DataFrame:
        raw_format = RAW_FORMATS[table]
        jobs = self._manifest.withColumn(
            "names_file", replace_extension(F.col("ff_file"), "names")
        )
        return jobs.select(raw_format.file_id, raw_format.path_column).toDF(
            "file_id", "file_path"
        )

    @cached_property
    def _named(self) -> DataFrame:
        paths = (self._paths(table).select("file_path") for table in RAW_FORMATS)
        return self._source.locate(union_all(paths).distinct())

    def _named_entries(self, table: str) -> DataFrame:
        return lookup_join(self._paths(table).distinct(), self._named, ["file_path"])

    def _choice(self, table: str) -> _FileSelection:
        if table not in self._choices:
            find_candidates = (
                self._by_extension if self._manifest is None else self._by_manifest
            )
            files, skipped = find_candidates(table)
            first_file = F.min(F.struct("file_path", "location")).alias("first")
            files = lookup_join(
                files, files.groupBy("file_id").agg(first_file), ["file_id"]
            )
            files = materialize(files)
            # Keep one file per ID so that lines from different files are never mixed.
            conflicts = _with_reason(
                files.filter("location != first.location"), "id_has_another_file"
            )
            selected = files.filter("file_path = first.file_path").drop("first")
            self._choices[table] = _FileSelection(
                self._source, selected, [*skipped, conflicts]
            )
        return self._choices[table]

    def _by_extension(self, table: str) -> tuple[DataFrame, list[DataFrame]]:
        files = self._source.listing().filter(
            has_extension(*RAW_FORMATS[table].extensions)
        )
        files_with_ids = files.withColumn("file_id", id_from_path(F.col("file_path")))
        return files_with_ids, [_get_forbidden_folders(self._source)]

    def _by_manifest(self, table: str) -> tuple[DataFrame, list[DataFrame]]:
        entries = self._named_entries(table).filter(F.isnotnull("file_id"))
        kind = F.col("kind")
        reason = F.when(kind == FOLDER, MISSING).otherwise(kind).alias("reason")
        files = entries.filter(kind == FILE)
        unavailable = entries.filter(kind != FILE).select("file_path", reason)
        if table == "naming_files":
            return files, [unavailable.filter(F.col("reason") != MISSING)]
        if table != "pdb_lines":
            return files, [unavailable]
        discovered, forbidden_folders = self._by_extension(table)
        unreferenced = discovered.join(self._named, "location", "left_anti")
        # An ID parsed from the file name could collide with a manifest ID, so hash the path.
        unreferenced = unreferenced.withColumn("file_id", F.xxhash64("file_path"))
        return files.unionByName(unreferenced), [unavailable, *forbidden_folders]


def _with_reason(files: DataFrame, reason: str) -> DataFrame:
    return files.select("file_path", F.lit(reason).alias("reason"))


def _get_forbidden_folders(source: RawFiles) -> DataFrame:
    return _with_reason(
        source.entries.filter(F.col("kind") == "forbidden"), "forbidden"
    )
