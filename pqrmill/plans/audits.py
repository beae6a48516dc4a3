"""Jobs that validate the manifest and the input text before conversion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pqrmill.operators import manifests, radii, text_audits
from pqrmill.sources import itp
from pqrmill.sources.corpus import Corpus
from pqrmill.storage import materialize


def manifest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the manifest inputs that are unspecified, missing, empty or have the wrong extension."""
    corpus = Corpus(spark, data_dir)
    return manifests.find_input_problems(corpus["job_manifest"], corpus["file_listing"])


def manifest_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive every structure's output file name and detect name collisions."""
    return manifests.output_names(Corpus(spark, data_dir)["job_manifest"])


def extract_quoted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every double-quoted label from the manifest's notes, in order."""
    return manifests.extract_quoted_labels(Corpus(spark, data_dir)["job_manifest"])


def clean_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sanitise the manifest's notes into labels that are safe for file and column names."""
    return manifests.sanitise_labels(Corpus(spark, data_dir)["job_manifest"])


def record_length_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ATOM lines that a strict parser would reject because of their length."""
    return text_audits.find_nonstandard_length_lines(
        Corpus(spark, data_dir)["pdb_lines"]
    )


def shifted_layout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find atoms whose coordinates are misparsed when fields are shifted one column to the right."""
    return text_audits.find_shifted_layout_mismatches(
        Corpus(spark, data_dir)["pdb_lines"]
    )


def forcefield_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate names within a force field and report whether their radii conflict."""
    return radii.find_duplicate_entries(Corpus(spark, data_dir).forcefield_entries)


def _read_topology_sections(
    spark: SparkSession, data_dir: str, *sections: str
) -> DataFrame:
    tagged_lines = itp.tag_lines(Corpus(spark, data_dir)["itp_lines"])
    return materialize(tagged_lines.filter(F.col("section").isin(*sections)))


def topology_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find comment lines that are not an allowed column header of their topology section."""
    return text_audits.find_unknown_headers(
        itp.tag_comment_lines(Corpus(spark, data_dir)["itp_lines"])
    )


def declared_charge_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the total charge that a topology file declares with the sum of its atom charges."""
    lines = _read_topology_sections(spark, data_dir, "atoms")
    return text_audits.compare_declared_charges(
        lines, itp.atoms(itp.atom_records(lines))
    )


def atom_type_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the atom types and masses used in each topology file against its definitions."""
    lines = _read_topology_sections(spark, data_dir, "atoms", "atomtypes")
    return text_audits.atom_type_usage(
        itp.atoms(itp.atom_records(lines)),
        itp.extract_atom_types(itp.atom_type_records(lines)),
    )
