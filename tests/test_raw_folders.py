"""Check that every file in a raw folder is converted or reported. All test files are synthetic."""

import hashlib

import pytest

from pqrmill.plans import audits
from tests import mini
from tests.build import add_rows, job, collect_sorted
from tests.raw import write_files


@pytest.fixture
def folder(tmp_path):
    """Structures 1 to 5 are valid, 6 is empty, 7 is missing, and one file has no manifest row."""
    input_dir = tmp_path / "in"
    absolute_path = str(tmp_path / "elsewhere.pdb")
    paths = ["./a.pdb", "_b.pdb", absolute_path, ".runs/e.ent", "f", "0.pdb", "x.pdb"]
    parameter_files = {"t.top": mini.ITP, "g.dat": mini.FORCEFIELD}
    write_files(
        input_dir,
        dict.fromkeys([*paths[:5], "1.pdb"], mini.PDB)
        | parameter_files
        | {"0.pdb": ""},
    )
    jobs = [
        job(structure_id, pdb_file=path, itp_file="t.top", ff_file="g.dat")
        for structure_id, path in enumerate(paths, 1)
    ]
    add_rows(input_dir, job_manifest=jobs)
    return input_dir


def test_manifest_audit_handles_hidden_files_empty_files_and_absolute_paths(
    spark, folder
):
    problems = audits.manifest_audit(spark, folder).filter(
        "problem != 'wrong_extension'"
    )
    assert collect_sorted(problems, "structure_id", "problem") == [
        (6, "empty"),
        (7, "missing"),
    ]
