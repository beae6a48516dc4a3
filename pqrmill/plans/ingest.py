"""Jobs that parse structure, topology, force-field and naming files into typed tables.

Each raw file is ingested in full or not at all. Jobs that write tables record unreadable files in
`unread_files`, one row per file. With `strict`, any unreadable file fails the job before it writes.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pqrmill.functions.text import split_tokens
from pqrmill.scaling.groups import union_all
from pqrmill.sinks.tables import VersionedParquetSink
from pqrmill.sources import forcefield, itp, naming, pdb
from pqrmill.sources.corpus import Corpus
from pqrmill.sources.raw_inputs import LINE_TABLES
from pqrmill.sources.records import materialize_records
from pqrmill.strict import raise_on_findings


def _write_tables(
    corpus: Corpus, output_dir: str | None, strict: bool, **tables: DataFrame
) -> dict[str, DataFrame]:
    quarantine_tables = corpus.raw.quarantine()
    if strict:
        raise_on_findings(*quarantine_tables.values())
    return VersionedParquetSink(corpus.spark, output_dir).write_all(
        **tables, **quarantine_tables
    )


def structure_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    layout: str = "standard",
    strict: bool = False,
) -> DataFrame:
    """Parse structure files into a typed atom table, quarantining malformed lines.

    Writes `structure_atoms` and `rejects`. `layout="shifted"` uses legacy parsers' field offsets.
    """
    corpus = Corpus(spark, data_dir)
    records = materialize_records(pdb.read_records(corpus["pdb_lines"], layout))
    tables = {"structure_atoms": pdb.atoms(records), "rejects": pdb.rejects(records)}
    return _write_tables(corpus, output_dir, strict, **tables)["structure_atoms"]


def topology_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Parse topology files into six typed tables and count the data lines by outcome.

    Writes `topology_atoms`, `atomtypes`, `molecules`, `bonds`, `angles`, `dihedrals` and `rejects`,
    and returns per-topology counts of the lines written to each table and of those excluded. The
    output directory can be the input of any job that needs `topology_atoms` and `bonded_terms`.
    """
    corpus = Corpus(spark, data_dir)
    parsed = itp.TopologyTables(corpus["itp_lines"])
    terms = itp.terms(parsed.term_records)
    terms_by_kind = {
        name: terms.filter(F.col("kind") == kind)
        for name, kind in itp.TERM_KINDS.items()
    }
    written_tables = _write_tables(
        corpus,
        output_dir,
        strict,
        topology_atoms=itp.atoms(parsed.atom_records),
        atomtypes=itp.extract_atom_types(parsed.atom_type_records),
        molecules=itp.molecules(parsed.molecule_records),
        **terms_by_kind,
        rejects=parsed.rejects(),
    )
    rows_by_outcome = {
        "atoms": written_tables["topology_atoms"],
        **{
            name: written_tables[name]
            for name in ("atomtypes", "molecules", *terms_by_kind)
        },
        "rejected": written_tables["rejects"].withColumnRenamed(
            "file_id", "topology_id"
        ),
        "impropers": parsed.impropers(),
        "skipped": parsed.skipped(),
    }
    # Also include all lines under the uncounted outcome "any", so that every topology gets a row.
    outcomes = union_all(
        df.select("topology_id", F.lit(name).alias("fate"))
        for name, df in {**rows_by_outcome, "any": corpus["itp_lines"]}.items()
    )
    counts = (
        F.count_if(F.col("fate") == name).alias(f"n_{name}") for name in rows_by_outcome
    )
    return outcomes.groupBy("topology_id").agg(*counts)


def forcefield_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Parse force-field files into a typed table of charges and radii.

    Writes `forcefield_entries` and `rejects`.
    """
    corpus = Corpus(spark, data_dir)
    records = forcefield.parse_records(corpus["forcefield_lines"])
    entries = forcefield.entries(records)
    rejects = forcefield.rejects(records)
    tables = _write_tables(
        corpus, output_dir, strict, forcefield_entries=entries, rejects=rejects
    )
    return tables["forcefield_entries"]


def forcefield_until_blank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse force fields as legacy parsers do, treating the first blank line as end of file."""
    return forcefield.parse_valid_entries(
        Corpus(spark, data_dir)["forcefield_lines"], stop_at_blank=True
    )


def naming_rules_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Parse the XML naming rules of every force field into an alias table, preserving rule order.

    Writes `naming_rules` and `malformed_naming_files`.
    """
    corpus = Corpus(spark, data_dir)
    files = corpus["naming_files"]
    rules = naming.read_rules(files)
    malformed = naming.malformed_files(files)
    tables = _write_tables(
        corpus, output_dir, strict, naming_rules=rules, malformed_naming_files=malformed
    )
    return tables["naming_rules"]


def ingest_rejects(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write malformed lines from the three line-based formats to `rejects`, each with a reason."""
    corpus = Corpus(spark, data_dir)
    pdb_lines, itp_lines, forcefield_lines = corpus.tables(*LINE_TABLES)
    rejects = [
        pdb.parse_rejected_records(pdb_lines),
        itp.TopologyTables(itp_lines).rejects(),
        forcefield.rejects(forcefield.parse_records(forcefield_lines)),
    ]
    return _write_tables(corpus, output_dir, strict, rejects=union_all(rejects))[
        "rejects"
    ]


def _read_tagged_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return itp.tag_lines(Corpus(spark, data_dir)["itp_lines"])


def topology_line_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag every topology line with its section, block, kind and tokens."""
    tokens = F.array_join(split_tokens(F.col("line")), " ").alias("tokens")
    return _read_tagged_lines(spark, data_dir).select(
        "topology_id", "line_no", "section", "block_no", "line_kind", tokens
    )


def topology_atoms_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the atoms sections of all topology files, with their charges and types."""
    return itp.atoms(itp.atom_records(_read_tagged_lines(spark, data_dir)))


def atom_types_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the atom type definitions of all topology files."""
    return itp.extract_atom_types(
        itp.atom_type_records(_read_tagged_lines(spark, data_dir))
    )


def molecules_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the molecules that the topology files declare, with their exclusion counts."""
    return itp.molecules(itp.molecule_records(_read_tagged_lines(spark, data_dir)))


def bonded_terms_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read bonds, angles and proper dihedrals from all topology files, named after their atoms."""
    return itp.terms(
        itp.TopologyTables(Corpus(spark, data_dir)["itp_lines"]).term_records
    )
