"""Tests for upserts into stored tables: incremental batches, reruns and interrupted commits."""

from unittest.mock import Mock

import pytest

from pqrmill.plans import refresh, upkeep
from pqrmill.sinks import commits
from pqrmill.sinks.archive import Archive
from pqrmill.sinks.commits import CommitLog
from tests import build, mini
from tests.build import add_rows, atom, job, read_rows, collect_sorted, read_tuples
from tests.worked import edit, radii


def stop(*_):
    raise InterruptedError


def test_upserts_accumulate_and_replace_whole_structures(spark, tmp_path):
    archived_atoms = [
        atom(n, pos, "OLD", (0, 0, 0)) for n in (1, 2) for pos in range(3)
    ]
    new_line = mini.make_atom_line(1, "NEW", "COR", 1)
    output_dir = tmp_path / "out"

    def run_upsert(name, pdb_texts):
        input_dir = add_rows(
            tmp_path / name,
            structure_atoms=archived_atoms,
            pdb_lines=mini.structures(pdb_texts),
        )
        merged_df = upkeep.structure_archive_upsert(spark, input_dir, output_dir)
        return collect_sorted(
            merged_df.groupBy("structure_id", "atom_name", "origin").count()
        )

    first_result = run_upsert("first", {1: new_line, 2: f"{new_line}\nATOM cut short"})
    assert first_result == [(1, "NEW", "replaced", 1), (2, "OLD", "kept", 3)]
    assert [row["reason"] for row in read_rows(output_dir, "refused_deliveries")] == [
        "bad_lines"
    ]
    assert run_upsert("again", {1: new_line, 3: new_line}) == [
        *first_result,
        (3, "NEW", "inserted", 1),
    ]


def test_interrupted_upsert_keeps_atoms_and_terms_at_same_version(
    spark, tmp_path, monkeypatch
):
    seed_tables = {
        "topology_atoms": [
            build.make_topology_atom(0, "A"),
            build.make_topology_atom(1, "B"),
        ],
        "bonded_terms": build.bonds([(1, 2)]),
        "job_manifest": [job(1), job(2)],
    }
    output_dir = tmp_path / "out"
    upkeep.topology_archive_upsert(
        spark, add_rows(tmp_path / "a", itp_lines=[], **seed_tables), output_dir
    )
    batch_dir = add_rows(tmp_path / "b", **mini.parameters(), **seed_tables)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(commits, "create_marker", stop)
        upkeep.topology_archive_upsert(spark, batch_dir, output_dir)

    archive = Archive(spark, output_dir / "topology_archive", "topology_id")
    assert (archive.read("atoms").count(), archive.read("terms").count()) == (2, 1)
    merged_df = upkeep.topology_archive_upsert(spark, batch_dir, output_dir)
    assert collect_sorted(merged_df) == [(1, "replaced", 27, 5, 1.0, 2)]


def test_out_of_order_upsert_does_not_restore_deleted_structure(spark, tmp_path):
    manifest = [job(1), job(2, note="kept")]
    output_dir = tmp_path / "out"
    change_feed = [
        edit(1, 1, "delete", 5),
        edit(2, 2, "upsert", 5),
        edit(3, 2, "purge", 6),
    ]
    for name, changes in {
        "a": change_feed,
        "b": change_feed,
        "c": [edit(4, 1, "upsert", 3)],
    }.items():
        input_dir = add_rows(
            tmp_path / name, job_manifest=manifest, manifest_changes=changes
        )
        assert collect_sorted(
            upkeep.manifest_merge(spark, input_dir, output_dir).drop("updated_at")
        ) == [(2, 9, None, "updated")]

    log = CommitLog(spark, output_dir / "manifest_versions")
    assert collect_sorted(log.last("job_manifest"), "note") == [("kept",)]
    assert set(collect_sorted(log.appended("unknown_edits"), "change_id")) == {(3,)}


def test_insert_only_batch_preserves_existing_manifest_rows(spark, tmp_path):
    def run_merge(name, jobs, changes):
        input_dir = add_rows(
            tmp_path / name, job_manifest=jobs, manifest_changes=changes
        )
        upkeep.manifest_merge(spark, input_dir, tmp_path / "out")
        merged_df = CommitLog(spark, tmp_path / "out" / "manifest_versions").last(
            "job_manifest"
        )
        return collect_sorted(
            merged_df, "structure_id", "topology_id", "note", "origin"
        )

    first_result = run_merge(
        "first", [job(1), job(2, note="kept")], [edit(1, 2, "upsert", 5)]
    )
    assert first_result == [(1, 1, None, "kept"), (2, 9, "kept", "updated")]
    for name in ("second", "again"):
        assert run_merge(name, [job(3)], []) == [*first_result, (3, 1, None, "kept")]


def test_refresh_writes_only_changed_files(spark, tmp_path, monkeypatch):
    original_line, moved_line = (
        mini.make_atom_line(1, "A", "COR", 1).replace("1.250", x)
        for x in ("1.250", "9.000")
    )
    input_dir = add_rows(
        tmp_path / "in",
        job_manifest=[job(n) for n in range(1, 6)] + [job(6, topology_id=2)],
        manifest_changes=[edit(1, 4, "delete", 5)],
        structure_atoms=[
            atom(n, 0, "A", (1.25, -0.5, 10.125)) for n in (1, 2, 3, 4, 6)
        ],
        pdb_lines=mini.structures({2: original_line, 3: moved_line, 5: original_line}),
        topology_atoms=[build.make_topology_atom(0, "A", n) for n in (1, 2)],
        bonded_terms=[],
        itp_lines=build.lines("topology_id", 2, "[ atoms ]\n1 A 1 COR A 1 0.5 1.0 ; A"),
        forcefield_lines=radii(1, "COR A 1"),
    )
    output_dir = tmp_path / "out"
    outcomes = ["unchanged", "unchanged", "changed", "withdrawn", "added", "changed"]

    tables = ("job_manifest", "manifest_changes", "structure_atoms", "topology_atoms")
    empty_tables = dict.fromkeys(
        [*tables, "bonded_terms", "pdb_lines", "itp_lines"], []
    )
    empty_batch_dir = add_rows(
        tmp_path / "empty", forcefield_lines=radii(1, "COR A 1"), **empty_tables
    )
    conversion_spy = Mock(wraps=refresh.Conversion)
    file_versions = set()
    monkeypatch.setattr(refresh, "Conversion", conversion_spy)

    for batch_dir, n_converted in [
        (input_dir, 4),
        (input_dir, 4),
        (empty_batch_dir, 0),
    ]:
        result_df = refresh.archive_refresh(spark, batch_dir, output_dir)

        assert collect_sorted(result_df, "structure_id", "outcome") == list(
            enumerate(outcomes, 1)
        )
        assert sorted(path.stem for path in (output_dir / "pqr").rglob("*.pqr")) == [
            "3",
            "5",
            "6",
        ]
        current, superseded = (
            dict(read_tuples(output_dir, table, "structure_id", "path"))
            for table in ("current_files", "superseded_files")
        )
        assert (sorted(current), sorted(superseded)) == ([1, 2, 3, 5, 6], [3, 4, 6])
        on_disk = {str(path) for path in output_dir.rglob("*.pqr")}
        assert on_disk == {*current.values(), *superseded.values()}
        file_versions |= {
            (path, path.stat().st_mtime_ns) for path in output_dir.rglob("*.pqr")
        }
        assert len(file_versions) == len(on_disk), "a file was written again"
        assert conversion_spy.call_args.args[0].count() == n_converted


def test_refresh_applies_radius_change_and_ignores_other_edits(
    spark, tmp_path, monkeypatch
):
    tables = {
        "job_manifest": [job(1), job(2, topology_id=2), job(3, forcefield_id=2)],
        "structure_atoms": [
            atom(n, 0, name, (0, 0, 0)) for n, name in enumerate("ABA", 1)
        ],
        "topology_atoms": [
            build.make_topology_atom(0, "A"),
            build.make_topology_atom(0, "B", 2),
        ],
    } | dict.fromkeys(
        ["manifest_changes", "bonded_terms", "pdb_lines", "itp_lines"], []
    )
    before = radii(1, "COR A 1", "COR B 1") + radii(2, "COR A 1")
    after = radii(1, "COR A 2", "COR B 1") + radii(2, "SOL O 3", "COR A 1.0", "COR A 1")
    output_dir = tmp_path / "out"
    conversion_spy = Mock(wraps=refresh.Conversion)
    monkeypatch.setattr(refresh, "Conversion", conversion_spy)

    for name, lines in {"before": before, "after": after}.items():
        batch_dir = add_rows(tmp_path / name, forcefield_lines=lines, **tables)
        result_df = refresh.archive_refresh(spark, batch_dir, output_dir)

    outcomes = ["changed", "unchanged", "unchanged"]
    assert collect_sorted(result_df, "structure_id", "outcome") == list(
        enumerate(outcomes, 1)
    )
    assert collect_sorted(conversion_spy.call_args.args[1], "structure_id") == [
        (1,),
        (2,),
    ]
    (output_file,) = (output_dir / "pqr").rglob("*.pqr")
    assert output_file.name == "1.pqr" and " 2.0000\n" in output_file.read_text()
