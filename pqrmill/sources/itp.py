"""Parser for topology (ITP) files, which have bracketed sections of whitespace-separated fields."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pqrmill.functions.text import (
    as_decimal,
    as_integer,
    as_text,
    remove_substring,
    split_tokens,
    strip,
)
from pqrmill.operators.terms import SLOTS, TERM_KEY, arity, add_term_names
from pqrmill.scaling.columns import with_columns_once
from pqrmill.scaling.groups import lookup_join, union_all
from pqrmill.scaling.ordered import add_row_numbers, accumulate_by_position
from pqrmill.sources.records import (
    any_null,
    bad_lines,
    select_valid_records,
    materialize_records,
    with_reject_reason,
)
from pqrmill.sources.schemas import get_column_names
from pqrmill.storage import materialize, run_concurrently

FieldParsers = Mapping[str, Callable[[Column], Column]]

# Field names and parsers for the leading tokens of each section's data lines, in token order.
ATOM_FIELDS: FieldParsers = {
    "atomnr": as_integer,
    "atomtype": as_text,
    "resnr": as_text,
    "resname": as_text,
    "atomname": as_text,
    "chargegrp": as_integer,
    "charge": as_decimal,
    "mass": as_decimal,
    "element": lambda token: remove_substring(token, "."),
}
ATOM_TYPE_FIELDS: FieldParsers = {
    "name": as_text,
    "atom_nr": as_integer,
    "mass": as_decimal,
    "charge": as_decimal,
    "ptype": as_text,
    "sigma": as_decimal,
    "epsilon": as_decimal,
}
MOLECULE_FIELDS: FieldParsers = {"name": as_text, "nrexcl": as_integer}
TERM_KINDS = {"bonds": "bond", "angles": "angle", "dihedrals": "dihedral"}
KNOWN_SECTIONS = ("atomtypes", "moleculetype", "atoms", *TERM_KINDS)
IMPROPER_MARKER = "impropers"


def tag_lines(lines: DataFrame) -> DataFrame:
    """Drop blank lines and tag the rest with their `line_kind`, `section` and `block_no`.

    `improper` is true from the marker line of a dihedrals block to the end of that block.
    """
    line = F.col("line")
    text = F.ltrim(line, F.lit(" \t"))
    line_kind = (
        F.when(text.startswith("["), "header")
        .when(text.startswith(";"), "comment")
        .when(text.startswith("#"), "directive")
        .otherwise("data")
    )
    is_header = text.startswith("[")
    header_name = strip(F.regexp_extract(line, r"\[([^\]]*)", 1))
    is_marker = line.contains(IMPROPER_MARKER) & F.array_contains(
        split_tokens(line), IMPROPER_MARKER
    )
    tagged_df = accumulate_by_position(
        lines.filter(text != ""),
        ["topology_id"],
        "line_no",
        sums={"block_no": is_header.cast("long")},
        latest={
            "section": F.when(is_header, header_name),
            "improper": F.when(is_header, False).when(is_marker, True),
        },
    )
    is_improper = F.col("section").eqNullSafe("dihedrals") & F.col("improper")
    return tagged_df.withColumns({"line_kind": line_kind, "improper": is_improper})


def tag_comment_lines(lines: DataFrame) -> DataFrame:
    """Return tagged comment lines, shuffling only the lines needed to compute their tags."""
    line = F.col("line")
    relevant_df = lines.filter(
        line.rlike(r"\A[ \t]*[\[;]") | line.contains(IMPROPER_MARKER)
    )
    return tag_lines(relevant_df).filter(F.col("line_kind") == "comment")


def filter_section_lines(
    tagged_df: DataFrame, line_kind: str, *sections: str
) -> DataFrame:
    """Filter tagged lines by line kind and section."""
    return tagged_df.filter(
        (F.col("line_kind") == line_kind) & F.col("section").isin(*sections)
    )


def with_tokens(lines: DataFrame) -> DataFrame:
    """Tokenize each line into a `tokens` array column."""
    return with_columns_once(lines, {"tokens": split_tokens(F.col("line"))})


def _parse_fields(data_lines_df: DataFrame, field_parsers: FieldParsers) -> DataFrame:
    parsed_columns = {
        name: parse(F.get("tokens", index))
        for index, (name, parse) in enumerate(field_parsers.items())
    }
    records_df = with_columns_once(with_tokens(data_lines_df), parsed_columns)
    return with_reject_reason(
        records_df, F.size("tokens") < len(field_parsers), any_null(field_parsers)
    ).drop("tokens")


def atom_records(tagged_df: DataFrame) -> DataFrame:
    """Parse the `atoms` sections into records with an `atom_pos`, including invalid records."""
    data_lines_df = filter_section_lines(tagged_df, "data", "atoms").select(
        "topology_id", "line_no", "line"
    )
    numbered_df = add_row_numbers(
        data_lines_df, ["topology_id"], "line_no", "atom_pos", start=0
    )
    return _parse_fields(numbered_df, ATOM_FIELDS)


def atom_type_records(tagged_df: DataFrame) -> DataFrame:
    """Parse the `atomtypes` sections into records, including invalid records."""
    return _parse_fields(
        filter_section_lines(tagged_df, "data", "atomtypes"), ATOM_TYPE_FIELDS
    )


def molecule_records(tagged_df: DataFrame) -> DataFrame:
    """Parse the `moleculetype` sections into records, including invalid records."""
    return _parse_fields(
        filter_section_lines(tagged_df, "data", "moleculetype"), MOLECULE_FIELDS
    )


def term_records(tagged_df: DataFrame) -> DataFrame:
    """Parse bonds, angles and proper dihedrals into records, including invalid records."""
    kind = F.coalesce(
        *(F.when(F.col("section") == s, k) for s, k in TERM_KINDS.items())
    )
    data_lines_df = (
        filter_section_lines(tagged_df, "data", *TERM_KINDS)
        .filter(~F.col("improper"))
        .select("topology_id", kind.alias("kind"), "line_no", "line")
    )
    numbered_df = add_row_numbers(
        data_lines_df, ["topology_id", "kind"], "line_no", "term_no", start=1
    )
    n_atoms = F.col("n_atoms")
    parsed_columns = {
        slot: F.when(n_atoms > index, as_integer(F.get("tokens", index)))
        for index, slot in enumerate(SLOTS)
    }
    parsed_columns["typ"] = as_integer(F.get("tokens", n_atoms))
    n_parsed = sum(F.isnotnull(name).cast("int") for name in parsed_columns)
    records_df = with_reject_reason(
        with_columns_once(
            with_tokens(numbered_df).withColumn("n_atoms", arity()), parsed_columns
        ),
        too_short=F.size("tokens") <= n_atoms,
        bad_number=n_parsed <= n_atoms,
    )
    return records_df.drop("tokens", "n_atoms")


def resolve_atom_names(
    records_df: DataFrame, topology_atoms_df: DataFrame
) -> DataFrame:
    """Name materialized term records after their atoms, marking unresolved terms as invalid."""
    named_df = add_term_names(records_df, topology_atoms_df)
    return named_df.withColumn("reason", F.coalesce("reason", "unresolved")).drop(
        "unresolved"
    )


def atoms(records_df: DataFrame) -> DataFrame:
    """Return the valid atom records as typed rows."""
    return select_valid_records(records_df, *get_column_names("topology_atoms"))


def extract_atom_types(records_df: DataFrame) -> DataFrame:
    """Return the valid atom type records as typed rows."""
    return select_valid_records(records_df, "topology_id", "line_no", *ATOM_TYPE_FIELDS)


def molecules(records_df: DataFrame) -> DataFrame:
    """Return the valid molecule records as typed rows."""
    return select_valid_records(records_df, "topology_id", "line_no", *MOLECULE_FIELDS)


def terms(records_df: DataFrame) -> DataFrame:
    """Return the valid term records as typed rows, including their names."""
    return select_valid_records(
        records_df, *get_column_names("bonded_terms"), F.lit(";").alias("cmt"), "name"
    )


def rejects(*record_dfs: DataFrame) -> DataFrame:
    """Return the invalid records as quarantine rows."""
    return union_all(bad_lines(df, "itp", "topology_id") for df in record_dfs)


class TopologyTables:
    """Parses topology lines into several tables, computing shared intermediate results once."""

    def __init__(self, lines: DataFrame):
        self.lines = materialize(tag_lines(lines).filter(F.col("line_kind") == "data"))
        (
            self.atom_records,
            raw_terms_df,
            self.atom_type_records,
            self.molecule_records,
        ) = run_concurrently(
            lines.sparkSession,
            lambda: materialize_records(atom_records(self.lines)),
            lambda: materialize(term_records(self.lines)),
            lambda: atom_type_records(self.lines),
            lambda: molecule_records(self.lines),
        )
        # Resolve names once without the raw line, then join it back for the few invalid terms only.
        named_df = materialize(
            resolve_atom_names(raw_terms_df.drop("line"), atoms(self.atom_records))
        )
        is_invalid = F.isnotnull("reason")
        invalid_df = materialize(named_df.filter(is_invalid))
        self.term_records = named_df.filter(~is_invalid).unionByName(
            lookup_join(raw_terms_df.select(*TERM_KEY, "line"), invalid_df, TERM_KEY),
            allowMissingColumns=True,
        )

    def rejects(self) -> DataFrame:
        """Return the invalid records as quarantine rows."""
        definition_dfs = (self.atom_type_records, self.molecule_records)
        return rejects(self.atom_records, self.term_records, *definition_dfs)

    def impropers(self) -> DataFrame:
        """Return the data lines of improper dihedrals, which are not parsed."""
        return self.lines.filter("improper")

    def skipped(self) -> DataFrame:
        """Return the data lines outside any section or in an unsupported section."""
        return self.lines.filter(
            F.isnull("section") | ~F.col("section").isin(*KNOWN_SECTIONS)
        )
