"""Parser for force-field files, which have one tab-separated entry per residue and atom name."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pqrmill.functions.text import as_decimal, strip
from pqrmill.scaling.columns import with_columns_once
from pqrmill.scaling.groups import lookup_join
from pqrmill.sources.records import (
    any_null,
    bad_lines,
    select_valid_records,
    with_reject_reason,
)

FIELDS = ("resname", "atom_name", "charge", "radius", "atom_type")
NUMERIC_FIELDS = ("charge", "radius")


def truncate_at_blank_line(lines_df: DataFrame) -> DataFrame:
    """Keep only the lines before each file's first blank line, where legacy readers stop."""
    first_blank_df = (
        lines_df.filter(strip(F.col("line")) == "")
        .groupBy("forcefield_id")
        .agg(F.min("line_no").alias("end"))
    )
    return (
        lookup_join(lines_df, first_blank_df, ["forcefield_id"], "left")
        .filter(F.isnull("end") | (F.col("line_no") < F.col("end")))
        .drop("end")
    )


def parse_records(lines_df: DataFrame, stop_at_blank: bool = False) -> DataFrame:
    """Parse each data line into a record, setting `reason` on invalid records."""
    if stop_at_blank:
        lines_df = truncate_at_blank_line(lines_df)
    text = strip(F.col("line"))
    tokens = F.split(text, "\t")
    fields = {name: F.get(tokens, index) for index, name in enumerate(FIELDS)}
    fields |= {name: as_decimal(strip(fields[name])) for name in NUMERIC_FIELDS}
    data_lines_df = lines_df.filter(
        (F.length(text) > 1) & ~text.startswith("#")
    ).distinct()
    too_short = F.size(tokens) < len(FIELDS)
    return with_reject_reason(
        with_columns_once(data_lines_df, fields), too_short, any_null(NUMERIC_FIELDS)
    )


def entries(records_df: DataFrame) -> DataFrame:
    """Return the valid records as typed entries. Duplicate names are kept."""
    return select_valid_records(records_df, "forcefield_id", "line_no", *FIELDS)


def parse_valid_entries(lines_df: DataFrame, stop_at_blank: bool = False) -> DataFrame:
    """Parse lines into typed entries, dropping invalid records."""
    return entries(parse_records(lines_df, stop_at_blank))


def rejects(records_df: DataFrame) -> DataFrame:
    """Return the invalid records as quarantine rows."""
    return bad_lines(records_df, "ff", "forcefield_id")
