"""Shared helpers for line parsers: validate typed fields and tag invalid lines with a `reason`."""

import functools
import operator
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pqrmill.storage import materialize

TOO_SHORT = "too_short"
BAD_NUMBER = "bad_number"


def any_null(columns: Iterable[str]) -> Column:
    """Return a condition that is true if any of the columns is null."""
    return functools.reduce(operator.or_, map(F.isnull, columns))


def with_reject_reason(
    records: DataFrame, too_short: Column, bad_number: Column
) -> DataFrame:
    """Add a `reason` column with the rejection reason, or null for valid records."""
    return records.withColumn(
        "reason", F.when(too_short, TOO_SHORT).when(bad_number, BAD_NUMBER)
    )


def materialize_records(records: DataFrame) -> DataFrame:
    """Materialize parsed records for reuse, keeping the raw line only for quarantined records."""
    return materialize(
        records.withColumn("line", F.when(F.isnotnull("reason"), F.col("line")))
    )


def select_valid_records(records: DataFrame, *columns: str | Column) -> DataFrame:
    """Select the given columns from the records that parsed successfully."""
    return records.filter(F.isnull("reason")).select(*columns)


def bad_lines(records: DataFrame, source: str, id_column: str) -> DataFrame:
    """Return the rejected records in the quarantine table's schema."""
    return records.filter(F.isnotnull("reason")).select(
        F.lit(source).alias("source"),
        F.col(id_column).alias("file_id"),
        "line_no",
        "reason",
        "line",
    )


def summarize_files(files: DataFrame, records: DataFrame, id_column: str) -> DataFrame:
    """Count total (`n_records`) and rejected (`n_bad`) records per file, including empty files."""
    counts = records.groupBy(id_column).agg(
        F.count("*").alias("n_records"), F.count("reason").alias("n_bad")
    )
    return files.select(id_column).distinct().join(counts, id_column, "left").fillna(0)
