"""Sinks that write a job's tables to its output folder."""

import abc
import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pqrmill.sources.schemas import RESULT_SCHEMAS, get_column_types
from pqrmill.storage import (
    join_path,
    get_latest_version_path,
    get_next_version_path,
    new_scratch_path,
    run_concurrently,
    write_table,
)


class TableSink(abc.ABC):
    """Base class for sinks that store tables by name."""

    spark: SparkSession

    @abc.abstractmethod
    def write(self, table: str, df: DataFrame) -> DataFrame:
        """Write a DataFrame to the named table and return the stored data."""

    def write_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Write several independent tables concurrently."""
        write_tasks = (
            functools.partial(self.write, name, df) for name, df in tables.items()
        )
        return dict(zip(tables, run_concurrently(self.spark, *write_tasks)))


class VersionedParquetSink(TableSink):
    """Sink for versioned Parquet tables: `<folder>/<table>/v<n>`.

    A rerun writes a complete new version of each table, so rows are never duplicated and a failed
    run leaves the last successful result intact. `Corpus` reads the latest complete versions.
    Without a `folder`, tables are written to scratch space and last until the application exits.
    """

    def __init__(self, spark: SparkSession, folder: str | None):
        self.spark = spark
        self.folder = str(folder or new_scratch_path(spark))

    def path(self, name: str) -> str:
        """Return the path of a table or subfolder."""
        return join_path(self.folder, name)

    def write(self, table: str, df: DataFrame) -> DataFrame:
        """Write the next version of a table, applying its declared schema if it has one."""
        if table in RESULT_SCHEMAS:
            df = df.to(StructType.fromDDL(RESULT_SCHEMAS[table]))
        return write_table(
            self.spark, df, get_next_version_path(self.spark, self.path(table))
        )

    def read(self, table: str) -> DataFrame:
        """Read the latest version of a table with a declared schema, or an empty DataFrame if none."""
        schema = RESULT_SCHEMAS[table]
        if path := get_latest_version_path(self.spark, self.path(table)):
            return self.spark.read.schema(schema).parquet(path)
        null_columns = (
            F.lit(None).cast(dtype).alias(name)
            for name, dtype in get_column_types(schema).items()
        )
        return self.spark.range(0).select(*null_columns).limit(0)
