"""A damaged raw file affects only the results that depend on it. All test files are synthetic."""

import tracemalloc

import pytest
from pyspark import TaskContext

from pqrmill.plans import folders, ingest, upkeep
from pqrmill.sources import files
from pqrmill.sources.files import RawFiles
from pqrmill.task_files import TaskFolder
from tests import mini
from tests.build import add_rows, atom, job, collect_sorted, read_tuples
from tests.raw import corrupt, pack, truncated, write_files

FILE_CONTENTS = {
    "plain.gz": mini.PDB,
    "packed.pdb": pack(mini.PDB, "zstd"),
    "cut.pdb": truncated(mini.PDB),
    **{f"{name}.pdb": mini.PDB for name in "abcd"},
    "stray.pdb.gz": corrupt(mini.PDB),
    "t.itp": pack(mini.ITP, "bz2"),
    "cut.itp": truncated(mini.ITP, "bz2"),
    "f.bz2": mini.FORCEFIELD,
    "wide.DAT": mini.FORCEFIELD.encode("utf-16"),
}
# Structure ID -> (PDB file, ITP file, force field file, expected status, expected detail).
JOBS = {
    1: ("plain.gz", "t.itp", "f.bz2", "converted", None),
    2: ("packed.pdb", "t.itp", "f.bz2", "converted", None),
    3: ("cut.pdb", "t.itp", "wide.DAT", "unreadable_structure", "truncated"),
    4: ("a.pdb", "cut.itp", "f.bz2", "unreadable_topology", "truncated"),
    5: ("b.pdb", "cut.itp", "wide.DAT", "unreadable_topology", "truncated"),
    6: ("c.pdb", "t.itp", "wide.DAT", "unreadable_forcefield", "not_text"),
    7: ("d.pdb", "cut.itp", "gone.DAT", "missing_input", None),
    8: ("x" * 300, "t.itp", "f.bz2", "missing_input", None),
}
EXPECTED_UNREAD_FILES = [
    ("forcefield", "gone.DAT", "missing"),
    ("forcefield", "wide.DAT", "not_text"),
    ("structure", "cut.pdb", "truncated"),
    ("structure", "stray.pdb.gz", "corrupt"),
    ("structure", "x" * 300, "bad_path"),
    ("topology", "cut.itp", "truncated"),
]


@pytest.fixture
def folder(tmp_path):
    jobs = [
        job(structure_id, pdb_file=pdb_file, itp_file=itp_file, ff_file=ff_file)
        for structure_id, (pdb_file, itp_file, ff_file, *_) in JOBS.items()
    ]
    add_rows(tmp_path / "in", job_manifest=jobs)
    return write_files(tmp_path / "in", FILE_CONTENTS)


def get_unread_files(output_dir) -> list[tuple]:
    return sorted(
        read_tuples(output_dir, "unread_files", "role", "file_path", "reason")
    )


def test_audit_reports_file_status_and_reference_counts(spark, folder):
    n_pdb, n_itp, n_ff = (
        text.count("\n") for text in (mini.PDB, mini.ITP, mini.FORCEFIELD)
    )
    assert collect_sorted(folders.raw_file_audit(spark, folder)) == [
        ("forcefield", "f.bz2", "plain", n_ff, 0, None, 4),
        ("forcefield", "gone.DAT", None, None, None, "missing", 1),
        ("forcefield", "wide.DAT", "plain", None, None, "not_text", 3),
        *(("structure", f"{name}.pdb", "plain", n_pdb, 0, None, 1) for name in "abc"),
        ("structure", "cut.pdb", "gzip", None, None, "truncated", 1),
        ("structure", "d.pdb", "plain", n_pdb, 0, None, 1),
        ("structure", "packed.pdb", "zstd", n_pdb, 0, None, 1),
        ("structure", "plain.gz", "plain", n_pdb, 0, None, 1),
        ("structure", "stray.pdb.gz", "gzip", None, None, "corrupt", 0),
        ("structure", "x" * 300, None, None, None, "bad_path", 1),
        ("topology", "cut.itp", "bz2", None, None, "truncated", 3),
        ("topology", "t.itp", "bz2", n_itp, 0, None, 5),
    ]


def test_reads_atom_and_hetatm_records_regardless_of_extension(spark, tmp_path):
    contents = {
        "1.pdb.gz": mini.PDB,
        "2.pdb": pack(mini.PDB.replace("\n", "\r\n"), "gzip"),
        "3.ent.zst": pack(mini.PDB.replace("\n", "\r"), "lz4"),
        "4.pdb": corrupt(mini.PDB),
    }
    input_dir = write_files(tmp_path / "in", contents)
    (input_dir / "loop").symlink_to(input_dir)

    atoms = ingest.structure_ingest(spark, input_dir, tmp_path / "out")

    counts = collect_sorted(atoms.groupBy("structure_id", "records").count())
    assert counts == [
        (n, *record_count)
        for n in (1, 2, 3)
        for record_count in (("ATOM", 27), ("HETATM", 1))
    ]
    water = (27, "HETATM", 28, "OW", "SOL", "11", 35.0, -14.0, 13.5, None, None, "O")
    assert collect_sorted(atoms.filter("records = 'HETATM'")) == [
        (n, *water) for n in (1, 2, 3)
    ]
    assert get_unread_files(tmp_path / "out") == [("structure", "4.pdb", "corrupt")]


def test_topology_with_failed_split_is_reported_once_without_partial_output(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(files, "SPLIT_BYTES", 200)
    null_padded = (mini.ITP.encode() + bytes(600) + b"\n") * 2
    contents = {
        "1.itp": mini.ITP,
        "2.itp": truncated(mini.ITP * 200),
        "3.itp": null_padded,
    }
    output_dir = tmp_path / "out"

    counts = ingest.topology_ingest(
        spark, write_files(tmp_path / "in", contents), output_dir
    )

    assert collect_sorted(counts) == [(1, 27, 2, 1, 2, 1, 2, 1, 1, 1)]
    for table in (
        "topology_atoms",
        "atomtypes",
        "molecules",
        "bonds",
        "angles",
        "dihedrals",
    ):
        assert set(read_tuples(output_dir, table, "topology_id")) == {(1,)}
    assert read_tuples(output_dir, "rejects", "file_id") == [(1,)]
    assert get_unread_files(output_dir) == [
        ("topology", "2.itp", "truncated"),
        ("topology", "3.itp", "not_text"),
    ]


def test_skips_and_reports_unreadable_forcefield_and_rule_files(spark, tmp_path):
    rules = "<r>\n<residue><name>A</name><useresname>B</useresname></residue>\n</r>"
    contents = {
        "1.DAT": mini.FORCEFIELD,
        "2.DAT": corrupt(mini.FORCEFIELD),
        "1.names": rules,
    }
    contents |= {"3.DAT.gz": pack(mini.FORCEFIELD, "gzip"), "3.names": truncated(rules)}
    input_dir = write_files(tmp_path / "in", contents)

    entries = ingest.forcefield_ingest(spark, input_dir, tmp_path / "entries")
    aliases = ingest.naming_rules_ingest(spark, input_dir, tmp_path / "rules")

    assert collect_sorted(entries.groupBy("forcefield_id").count()) == [
        (1, 15),
        (3, 15),
    ]
    assert get_unread_files(tmp_path / "entries") == [
        ("forcefield", "2.DAT", "corrupt")
    ]
    assert collect_sorted(aliases, "forcefield_id", "useresname") == [(1, "B")]
    assert get_unread_files(tmp_path / "rules") == [("naming", "3.names", "truncated")]


def test_upsert_keeps_archived_rows_when_file_is_truncated(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in", {"1.pdb": truncated(mini.PDB * 100), "2.pdb": mini.PDB}
    )
    add_rows(
        input_dir,
        structure_atoms=[
            atom(structure_id, 0, "OLD", (0, 0, 0)) for structure_id in (1, 2)
        ],
    )

    atoms = upkeep.structure_archive_upsert(spark, input_dir, tmp_path / "out")

    origin_counts = atoms.groupBy("structure_id", "origin").count()
    assert collect_sorted(origin_counts) == [(1, "kept", 1), (2, "replaced", 28)]
    assert get_unread_files(tmp_path / "out") == [("structure", "1.pdb", "truncated")]


def test_skips_files_changed_after_listing(spark, tmp_path):
    source = RawFiles(
        spark, write_files(tmp_path / "in", dict.fromkeys("abc", "one\ntwo\n"))
    )
    listing = source.listing()
    (tmp_path / "in" / "a").write_text("one\n")
    (tmp_path / "in" / "b").rename(tmp_path / "b")

    text = source.read(listing, split_bytes=4)

    assert collect_sorted(text.faults(), "file_path", "reason") == [
        ("a", "changed"),
        ("b", "missing"),
    ]
    assert collect_sorted(text.lines().drop("file_id")) == [
        ("c", 1, "one"),
        ("c", 2, "two"),
    ]


def test_transient_storage_error_is_retried_without_marking_files_unreadable(
    spark, tmp_path, monkeypatch
):
    original_open = TaskFolder.open

    def time_out_on_first_attempt(folder, name):
        if not TaskContext.get().attemptNumber():
            raise TimeoutError("stopped by the test")
        return original_open(folder, name)

    monkeypatch.setattr(TaskFolder, "open", time_out_on_first_attempt)
    source = RawFiles(
        spark, write_files(tmp_path, {"a": "one", "b": pack("two", "gzip")})
    )

    text = source.read(source.listing())

    assert text.faults().isEmpty()
    assert collect_sorted(text.lines(), "file_path", "line") == [
        ("a", "one"),
        ("b", "two"),
    ]


def test_flat_directory_listing_uses_bounded_memory(tmp_path):
    for i in range(5_000):
        (tmp_path / f"{i}.pdb").touch()
    (tmp_path / "dangling.pdb").symlink_to("nowhere")
    tracemalloc.start()
    try:
        entries = files._list_entries(TaskFolder(tmp_path.as_uri()), {"file_path": "."})
        n_entries = sum(1 for _ in entries)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert n_entries == 5_000 and peak_bytes < 100_000
