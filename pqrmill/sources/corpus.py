"""Job input: a folder of Parquet tables, raw files, or both."""

import json
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pqrmill.particle import Particle
from pqrmill.scaling.groups import union_all
from pqrmill.sources import forcefield
from pqrmill.sources.itp import TERM_KINDS
from pqrmill.sources.raw_inputs import RAW_FORMATS, RawInputReader
from pqrmill.sources.schemas import SCHEMAS, get_column_types
from pqrmill.storage import exists, join_path, get_latest_version_path


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Cast a DataFrame to a table's declared schema, filling missing columns with nulls."""
    existing_columns = set(df.columns)
    return df.select(
        *(
            (F.col(name) if name in existing_columns else F.lit(None))
            .cast(dtype)
            .alias(name)
            for name, dtype in get_column_types(SCHEMAS[table]).items()
        )
    )


def read_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a table from Parquet. Input tables can also be read from a `.csv` file with a header."""
    if str(path).endswith(".csv"):
        return conform_to_schema(
            spark.read.csv(str(path), header=True, escape='"'), table
        )
    return spark.read.load(str(path), "parquet", SCHEMAS.get(table))


class Corpus:
    """Catalog of the tables in a folder, accessed by name: `corpus["structure_atoms"]`.

    A table is read from `<name>.parquet` or `<name>.csv`, or from the latest version that a job has
    written to the folder. The line tables, naming files and file listing fall back to raw files,
    which are tracked by `raw`. Keyword arguments override individual tables with the given
    DataFrames.
    """

    def __init__(self, spark: SparkSession, folder: str, **tables: DataFrame):
        self.spark = spark
        self.folder = str(folder)
        self._tables = {
            name: conform_to_schema(df, name) for name, df in tables.items()
        }
        self.raw = RawInputReader(spark, self.folder, self._manifest)

    @classmethod
    def with_manifest(
        cls, spark: SparkSession, folder: str, manifest_path: str | None
    ) -> "Corpus":
        """Create a corpus for a folder, overriding its manifest if `manifest_path` is given."""
        overrides = (
            {"job_manifest": read_table(spark, manifest_path, "job_manifest")}
            if manifest_path
            else {}
        )
        return cls(spark, folder, **overrides)

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._tables:
            self._tables[table] = self._load(table)
        return self._tables[table]

    def has(self, table: str) -> bool:
        """Return whether the table is available without reading raw files."""
        return table in self._tables or bool(self._stored_at(table))

    def tables(self, *names: str) -> list[DataFrame]:
        """Return the named tables, reading those backed by raw files concurrently."""
        self.raw.read(
            *(name for name in names if name in RAW_FORMATS and not self.has(name))
        )
        return [self[name] for name in names]

    def delivered(self, table: str) -> DataFrame:
        """Return a line table's file IDs, not deduplicated, plus the IDs of unreadable raw files."""
        id_column = RAW_FORMATS[table].file_id
        ids_df = self[table].select(id_column)
        errors_df = self.raw.faults(table)
        return (
            ids_df if errors_df is None else ids_df.union(errors_df.select(id_column))
        )

    def by_paths(self) -> "Corpus":
        """Return a corpus for the same folder with topologies and force fields keyed by path hash."""
        id_columns = {
            "topology_id": F.xxhash64("itp_file"),
            "forcefield_id": F.xxhash64("ff_file"),
        }
        return Corpus(
            self.spark,
            self.folder,
            job_manifest=self["job_manifest"].withColumns(id_columns),
        )

    @cached_property
    def particle(self) -> Particle:
        """The particle configuration. An optional `particle.json` overrides the defaults."""
        path = join_path(self.folder, "particle.json")
        if not exists(self.spark, path):
            return Particle()
        return Particle(
            **json.loads(self.spark.read.text(path, wholetext=True).first().value)
        )

    @cached_property
    def forcefield_entries(self) -> DataFrame:
        """The parsed entries of all force fields."""
        return forcefield.parse_valid_entries(self["forcefield_lines"])

    def stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        """Return a streaming DataFrame over the table's existing and future Parquet files."""
        reader = self.spark.readStream.schema(SCHEMAS[table])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # Use a glob because a plain path is only accepted if the table is a directory. The large
        # maxFileAge keeps old files from being skipped.
        return reader.option("maxFileAge", "36500d").parquet(self._path(f"{{{table}}}"))

    def _manifest(self) -> DataFrame | None:
        return self["job_manifest"] if self.has("job_manifest") else None

    def _path(self, table: str, extension: str = "parquet") -> str:
        return join_path(self.folder, f"{table}.{extension}")

    def _stored_at(self, table: str) -> str | None:
        candidate_paths = (
            self._path(table, extension) for extension in ("parquet", "csv")
        )
        unversioned_path = next(
            (path for path in candidate_paths if exists(self.spark, path)), None
        )
        return unversioned_path or get_latest_version_path(
            self.spark, join_path(self.folder, table)
        )

    def _load(self, table: str) -> DataFrame:
        if path := self._stored_at(table):
            return read_table(self.spark, path, table)
        if table in RAW_FORMATS:
            df = self.raw.rows(table)
        elif table == "file_listing":
            df = self.raw.listing()
        elif table == "bonded_terms" and self._stored_at("bonds"):
            df = union_all(
                conform_to_schema(self[name].withColumn("kind", F.lit(kind)), table)
                for name, kind in TERM_KINDS.items()
            )
        else:
            raise FileNotFoundError(f"{self._path(table)} does not exist")
        return conform_to_schema(df, table)
