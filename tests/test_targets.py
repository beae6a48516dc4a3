"""Tests that PQR output never overwrites an input, even via path aliases. Uses synthetic files."""

import hashlib
import os

import pytest

from pqrmill.plans import folders
from pqrmill.task_files import TaskFolder
from tests import mini
from tests.build import add_rows, job, collect_sorted, make_topology_atom
from tests.raw import snapshot_folder, write_files

# Maps each structure file to the conflict that blocks its output, if any.
TARGET_CONFLICTS = {
    "a.pdb": "replaces_topology",
    "b.pdb": "replaces_forcefield",
    "c.pdb": "replaces_structure",
    "c.pqr": "replaces_structure",
    "d.pdb": "replaces_topology",
    "link/e.pdb": "replaces_topology",
    "f.pdb": "replaces_forcefield",
    "g.pdb": "folder",
    "h" * 254: "bad_path",
    "i.pdb": None,
    "./i.ent": None,
}


@pytest.fixture
def folder(tmp_path):
    """Create inputs with a missing `d.pqr` and symlinks `link` -> `real` and `radii` -> `f.pqr`."""
    input_dir = tmp_path / "in"
    contents = dict.fromkeys(("t.itp", "a.pqr", "real/e.pqr"), mini.ITP)
    contents |= dict.fromkeys(("b.pqr", "f.pqr"), mini.FORCEFIELD)
    write_files(
        input_dir, contents | {"g.pqr/note": "keep", "i.pqr": "left by an earlier run"}
    )
    (input_dir / "link").symlink_to("real")
    (input_dir / "radii").symlink_to("f.pqr")
    topologies = {1: "real/../a.pqr", 2: "real/e.pqr"}
    jobs = [
        job(sid, pdb_file=path, itp_file=topologies.get(sid, "t.itp"), ff_file="radii")
        for sid, path in enumerate(TARGET_CONFLICTS, 1)
    ]
    jobs.append(
        job(0, itp_file="./d.pqr", ff_file=str(input_dir / "b.pqr"), topology_id=None)
    )
    add_rows(input_dir, job_manifest=jobs)
    return write_files(input_dir, dict.fromkeys(TARGET_CONFLICTS, mini.PDB))


def test_output_plan_reports_conflicts_without_modifying_files(spark, folder):
    before = snapshot_folder(folder)

    plan = collect_sorted(folders.output_plan(spark, folder))

    assert [row[-1] for row in plan] == list(TARGET_CONFLICTS.values())
    assert plan[4] == (5, "d.pqr", False, 1, "replaces_topology")
    assert plan[-2:] == [(10, "i.pqr", True, 2, None), (11, "./i.pqr", True, 2, None)]
    assert snapshot_folder(folder) == before


def test_nearest_existing_parent_dir_must_be_writable(tmp_path, monkeypatch):
    write_files(tmp_path, {"locked/open/a.pqr": ""})
    # Mock the access check, since root bypasses real file permissions.
    monkeypatch.setattr(os, "access", lambda path, _: not path.endswith("locked"))
    paths = ("a.pqr", "locked/a.pqr", "locked/new/a.pqr", "locked/open/a.pqr")
    conflicts = map(TaskFolder(tmp_path.as_uri()).obstacle_above, paths)
    assert list(conflicts) == [None, "read_only", "read_only", None]
