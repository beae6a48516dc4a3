"""Parser for the fixed-width ATOM and HETATM records of structure (PDB) files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pqrmill.functions.text import as_decimal, as_integer, strip
from pqrmill.functions.vectors import AXES
from pqrmill.scaling.columns import with_columns_once
from pqrmill.scaling.ordered import add_row_numbers
from pqrmill.sources.records import (
    any_null,
    bad_lines,
    select_valid_records,
    with_reject_reason,
)
from pqrmill.sources.schemas import get_column_names

# Start and end character position of each field (1-based, inclusive).
STANDARD_LAYOUT = {
    "records": (1, 6),
    "atom_id": (7, 11),
    "atom_name": (13, 16),
    "residue_name": (18, 20),
    "residue_number": (23, 27),
    "x": (31, 38),
    "y": (39, 46),
    "z": (47, 54),
    "occupancy": (55, 60),
    "temperature": (61, 66),
    "atom_symbol": (77, 78),
}
# Layout used by legacy readers, in which every decimal field ends one character later.
SHIFTED_LAYOUT = STANDARD_LAYOUT | {
    "x": (31, 39),
    "y": (40, 47),
    "z": (48, 55),
    "occupancy": (56, 61),
    "temperature": (62, 67),
}
LAYOUTS = {"standard": STANDARD_LAYOUT, "shifted": SHIFTED_LAYOUT}
ATOM_FIELDS = tuple(STANDARD_LAYOUT)
ATOM_ONLY_FIELDS = ("occupancy", "temperature")
# Atom lines must include the full z field; strict readers require an exact length for ATOM lines.
MIN_LINE_LENGTH = 54
STRICT_LINE_LENGTH = 78


def is_atom_line() -> Column:
    """Check whether the line is an ATOM or HETATM record, ignoring indentation."""
    return F.col("line").rlike(r"\A[ \t]*(?:ATOM|HETATM)")


def is_end_line() -> Column:
    """Check whether the line is the END record that terminates a file. ENDMDL does not match."""
    return F.col("line").rlike(r"\A[ \t]*END[ \t]*\z")


def has_nonstandard_length() -> Column:
    """Check whether the line is an ATOM record whose length a strict reader would reject."""
    return (F.length("line") != STRICT_LINE_LENGTH) & F.col("line").rlike(
        r"\A[ \t]*ATOM"
    )


def extract_field(name: str, layout: str = "standard") -> Column:
    """Extract and trim a fixed-width field. The result is empty if the line ends before the field."""
    start, end = LAYOUTS[layout][name]
    return strip(F.substring("line", start, end - start + 1))


def parse_fields(lines_df: DataFrame, layout: str = "standard") -> DataFrame:
    """Add the atom fields and `reason` to each atom line. Also supports streaming DataFrames."""
    raw_fields_df = lines_df.withColumns(
        {name: extract_field(name, layout) for name in ATOM_FIELDS}
    )
    required_fields = {"atom_id": as_integer(F.col("atom_id"))}
    required_fields |= {axis: as_decimal(F.col(axis)) for axis in AXES}
    is_hetatm = F.col("line").rlike(r"\A[ \t]*HETATM")
    optional_fields = {
        name: F.when(~is_hetatm, as_decimal(F.col(name))) for name in ATOM_ONLY_FIELDS
    }
    records_df = with_columns_once(raw_fields_df, required_fields).withColumns(
        optional_fields
    )
    return with_reject_reason(
        records_df, F.length("line") < MIN_LINE_LENGTH, any_null(required_fields)
    )


def read_records(lines_df: DataFrame, layout: str = "standard") -> DataFrame:
    """Parse atom lines into records with a per-file `atom_pos`, including invalid records."""
    atom_lines_df = lines_df.filter(is_atom_line()).select(
        "structure_id", "line_no", "line"
    )
    numbered_df = add_row_numbers(
        atom_lines_df, ["structure_id"], "line_no", "atom_pos", start=0
    )
    return parse_fields(numbered_df, layout)


def atoms(records_df: DataFrame) -> DataFrame:
    """Return the valid records as typed atom rows."""
    return select_valid_records(records_df, *get_column_names("structure_atoms"))


def rejects(records_df: DataFrame) -> DataFrame:
    """Return the invalid records as quarantine rows."""
    return bad_lines(records_df, "pdb", "structure_id")


def parse_rejected_records(lines_df: DataFrame) -> DataFrame:
    """Return the invalid atom lines. Row numbering is skipped, so only invalid rows are shuffled."""
    return rejects(parse_fields(lines_df.filter(is_atom_line()))).distinct()
