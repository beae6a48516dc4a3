"""Audit input text for internal inconsistencies and for lines that stricter parsers reject."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pqrmill.functions.numbers import total
from pqrmill.functions.text import as_decimal
from pqrmill.functions.vectors import AXES
from pqrmill.scaling.columns import with_columns_once
from pqrmill.scaling.groups import lookup_join
from pqrmill.sources import itp, pdb
from pqrmill.sources.records import any_null

# Column headers that strict parsers allow as comments in each topology section.
SHORT_BOND_HEADER = "ai aj typ cmt name"
LONG_BOND_HEADER = "ai aj funct r k name"
ALLOWED_HEADERS = {
    "moleculetype": ("Name nrexcl",),
    "atoms": ("atomnr atomtype resnr resname atomname chargegrp charge mass element",),
    "bonds": (SHORT_BOND_HEADER, LONG_BOND_HEADER),
    "angles": ("ai aj ak typ cmt name", "ai aj ak funct theta cth name"),
    "dihedrals": (
        "ai aj ak ah typ cmt name",
        "ai aj ak ah funct C0 C1 C2 C3 C4 C5 name",
    ),
}
# Token that identifies a comment declaring the total charge.
TOTAL_TOKEN = "Total"
TOLERANCE = 0.001


def find_nonstandard_length_lines(pdb_lines: DataFrame) -> DataFrame:
    """Find ATOM lines that do not have the exact length required by strict parsers."""
    length = F.length("line").cast("long").alias("line_length")
    nonstandard_lines = pdb_lines.filter(pdb.has_nonstandard_length())
    return nonstandard_lines.select("structure_id", "line_no", length).distinct()


def find_shifted_layout_mismatches(pdb_lines: DataFrame) -> DataFrame:
    """Find valid atom lines whose coordinates change or fail to parse under the shifted layout."""
    shifted_cols = {
        f"shifted_{axis}": as_decimal(pdb.extract_field(axis, "shifted"))
        for axis in AXES
    }
    # The layouts can only disagree where a non-blank character directly follows a coordinate field.
    boundary_chars = (
        F.substring("line", pdb.STANDARD_LAYOUT[axis][1] + 1, 1) for axis in AXES
    )
    candidates = pdb_lines.filter(
        (F.trim(F.concat(*boundary_chars)) != "") & pdb.is_atom_line()
    )
    records = pdb.parse_fields(candidates.drop("sent_at").distinct()).filter(
        F.isnull("reason")
    )
    effect = F.when(any_null(shifted_cols), "unreadable").when(
        F.array(*AXES) != F.array(*shifted_cols), "changed"
    )
    return (
        with_columns_once(records, shifted_cols)
        .select("structure_id", "line_no", effect.alias("effect"), *AXES, *shifted_cols)
        .filter(F.isnotnull("effect"))
    )


def find_unknown_headers(tagged_lines: DataFrame) -> DataFrame:
    """Find comment lines that are not an allowed column header for their section."""
    comments = itp.with_tokens(
        itp.filter_section_lines(tagged_lines, "comment", *ALLOWED_HEADERS).filter(
            ~F.col("improper")
        )
    )
    section = F.col("section")
    text = F.array_join("tokens", " ")
    first_long_headers = (
        comments.filter((section == "bonds") & (text == LONG_BOND_HEADER))
        .groupBy("topology_id")
        .agg(F.min("line_no").alias("long_since"))
    )
    is_allowed = F.coalesce(
        *(
            F.when(section == name, text.isin(*headers))
            for name, headers in ALLOWED_HEADERS.items()
        )
    )
    is_superseded = (text == SHORT_BOND_HEADER) & (
        F.col("long_since") < F.col("line_no")
    )
    is_exempt = (section != "moleculetype") & F.array_contains("tokens", TOTAL_TOKEN)
    return (
        lookup_join(comments, first_long_headers, ["topology_id"], "left")
        .filter((~is_allowed | is_superseded) & ~is_exempt)
        .select("topology_id", "line_no", "section", text.alias("tokens"))
    )


def compare_declared_charges(
    tagged_lines: DataFrame, topology_atoms: DataFrame
) -> DataFrame:
    """Compare each topology's declared total charge with the sum of its parsed atom charges."""
    declarations = (
        itp.with_tokens(itp.filter_section_lines(tagged_lines, "comment", "atoms"))
        .filter(F.array_contains("tokens", TOTAL_TOKEN))
        .groupBy("topology_id")
        .agg(F.max_by(F.try_element_at("tokens", F.lit(-1)), "line_no").alias("stated"))
    )
    abs_diff = F.round(F.abs(F.col("declared") - F.col("summed")), 6)
    status = (
        F.when(F.isnull("stated"), "undeclared")
        .when(F.isnull("declared"), "unreadable")
        .when(abs_diff <= TOLERANCE, "agrees")
        .otherwise("differs")
    )
    return (
        topology_atoms.groupBy("topology_id")
        .agg(total("charge").alias("summed"))
        .join(declarations, "topology_id", "left")
        .withColumn("declared", as_decimal(F.col("stated")))
        .select("topology_id", "summed", "declared", status.alias("status"))
    )


def atom_type_usage(topology_atoms: DataFrame, atom_types: DataFrame) -> DataFrame:
    """Reconcile parsed atoms with their type definitions, per topology and atom type."""
    join_keys = ["topology_id", "atomtype"]
    definitions = atom_types.groupBy(
        "topology_id", F.col("name").alias("atomtype")
    ).agg(
        F.count("*").alias("n_definitions"),
        F.max_by("mass", "line_no").alias("defined_mass"),
    )
    mass_differs = F.round(F.abs(F.col("mass") - F.col("defined_mass")), 6) > TOLERANCE
    usage_counts = (
        lookup_join(topology_atoms, definitions, join_keys, "left")
        .groupBy(*join_keys)
        .agg(
            F.count("*").alias("n_atoms"),
            F.count_if(mass_differs).alias("n_mass_differs"),
        )
    )
    status = (
        F.when(F.col("n_definitions") == 0, "undefined")
        .when(F.col("n_atoms") == 0, "unused")
        .when(F.col("n_definitions") > 1, "redefined")
        .when(F.col("n_mass_differs") > 0, "mass_differs")
        .otherwise("ok")
    )
    count_cols = ["n_atoms", "n_definitions", "n_mass_differs"]
    joined = usage_counts.join(definitions, join_keys, "full").fillna(0, count_cols)
    return joined.select(*join_keys, *count_cols, status.alias("status"))
