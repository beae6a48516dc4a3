"""Tests for ingesting raw files, including edge-case text, into tables."""

import gzip

import pytest
from pyspark.errors import SparkRuntimeException

from pqrmill import cli
from pqrmill.plans import audits, ingest, topologies
from pqrmill.sinks.tables import VersionedParquetSink
from pqrmill.sources.corpus import Corpus
from pqrmill.sources.files import RawFiles
from tests import mini
from tests.build import add_rows, atom, job, read_rows, collect_sorted


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    file_lines = {
        "long.txt": [f"line {n}" * (n % 4) for n in range(5_000)],
        "short.txt": ["only"],
    }
    for name, lines in file_lines.items():
        (tmp_path / name).write_text("\n".join(lines))
    file_lines["packed.txt.gz"] = file_lines["long.txt"]
    (tmp_path / "packed.txt.gz").write_bytes(
        gzip.compress((tmp_path / "long.txt").read_bytes())
    )

    source = RawFiles(spark, str(tmp_path))
    actual = collect_sorted(
        source.read(source.listing(), split_bytes=500).lines().drop("file_id")
    )

    assert actual == sorted(
        (name, *line) for name in file_lines for line in enumerate(file_lines[name], 1)
    )


def test_topology_ingest_writes_tables_idempotently(spark, tmp_path):
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    input_dir.mkdir()
    (input_dir / "12.itp").write_text(mini.ITP)

    for _ in range(2):
        counts = ingest.topology_ingest(spark, input_dir, output_dir)
        assert collect_sorted(counts) == [(12, 27, 2, 1, 2, 1, 2, 1, 1, 1)]

    def read_term_names(table):
        return [
            row["name"]
            for row in sorted(read_rows(output_dir, table), key=lambda r: r["term_no"])
        ]

    assert read_term_names("bonds") == ["SI1-O1", "SI1-C1"]
    assert read_term_names("angles") == ["O1-SI1-C1"]
    assert read_term_names("dihedrals") == ["O1-SI1-C1-C2", "C1-C2-C3-N"]
    assert {row["element"] for row in read_rows(output_dir, "topology_atoms")} == set(
        "SOCHN"
    )
    assert [
        (row["line"], row["reason"]) for row in read_rows(output_dir, "rejects")
    ] == [("1 99 1", "unknown_atom")]
    main_fragment = topologies.bond_fragments(spark, output_dir).filter("is_main")
    assert collect_sorted(main_fragment, "atomnr") == [(1,), (2,), (3,)]


@pytest.mark.parametrize(
    ("layout", "expected"),
    [("standard", [(0, -100.0), (1, 1000.0)]), ("shifted", [(1, 0.0)])],
)
def test_parses_full_width_coordinate_fields(spark, tmp_path, layout, expected):
    line = mini.make_atom_line(1, "O1", "COR", 1)
    lines = (line.replace("  -0.500", y) for y in ("-100.000", "1000.000"))
    (tmp_path / "1.pdb").write_text("\n".join(lines))
    atoms = ingest.structure_ingest(spark, tmp_path, layout=layout)
    assert collect_sorted(atoms, "atom_pos", "y") == expected


def test_manifest_audit_reports_missing_files_and_wrong_extensions(spark, tmp_path):
    for name in ("a.pdb", "b.top"):
        (tmp_path / name).write_text("x")
    add_rows(
        tmp_path,
        job_manifest=[job(1, pdb_file="a.pdb", itp_file="b.top", ff_file="c.DAT")],
    )
    assert collect_sorted(audits.manifest_audit(spark, tmp_path)) == [
        (1, "ff", "missing", "c.DAT"),
        (1, "itp", "wrong_extension", "b.top"),
    ]


def test_table_is_replaced_only_after_successful_write(spark, tmp_path):
    sink = VersionedParquetSink(spark, tmp_path)
    sink.write("numbers", spark.range(2))

    failing_df = spark.range(1).selectExpr(
        "bigint(raise_error('stopped by the test')) AS id"
    )
    with pytest.raises(SparkRuntimeException, match="stopped by the test"):
        sink.write("numbers", failing_df)
    assert Corpus(spark, tmp_path)["numbers"].count() == 2

    sink.write("numbers", spark.range(3))
    assert Corpus(spark, tmp_path)["numbers"].count() == 3


# Synthetic naming rule files; the last four are deliberately malformed.
NAMING_FILES = [
    "<a><residue><name>Q(.)$</name><useresname>Z$group$group</useresname></residue></a>",
    "<a><residue/><residue><name>Q<!-- c -->A|X</name><name>no</name><atom/></residue></a>",
    '<a x="1"><residue><name y="2"> QA\n</name><useresname>$group&amp;</useresname></residue></a>',
    "<a><residue><name>(Q</name></residue><residue><name>Q)(A</name></residue></a>",
    "<a><g><residue><name>QA</name></residue></g><residue><name/><name>QA</name></residue></a>",
    "<a><residue><name>(X)?QA</name><exclud>XQA</exclud><useresname>$group</useresname>"
    "<atom><name><![CDATA[O]]></name></atom><atom><name>O</name><useatomname>P</useatomname></atom>"
    "</residue></a>",
    '<?xml version="1.0"?><!DOCTYPE a [<!ENTITY q "QA">]>'
    "<a><residue><name>&q;</name></residue></a>",
    "<a/>",
    "<a><residue><name>QA</name></residue>",
    "<a><residue><name>QA</name></residue></a>junk",
    "<a><residue><name>QA</name></residue></a><a/>",
    "",
]


def test_cli_runs_job_with_options(spark, tmp_path):
    input_dir = add_rows(tmp_path / "in", **mini.parameters())
    options = [
        "--output-dir",
        f"{tmp_path}/out",
        "--save",
        f"{tmp_path}/result.parquet",
    ]

    cli.main(["forcefield_ingest", input_dir, *options])

    assert len(read_rows(tmp_path, "result")) == 15
    assert len(read_rows(tmp_path / "out", "forcefield_entries")) == 15
