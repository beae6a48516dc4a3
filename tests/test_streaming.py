"""Tests that streaming results are independent of batch boundaries, failures and restarts."""

import hashlib
import random
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from pqrmill.cli import find_jobs
from pqrmill.sinks import commits
from pqrmill.sinks.commits import CommitLog
from pqrmill.sources.schemas import SCHEMAS
from pqrmill.streaming.uploads import stream_pqr_conversion
from tests import mini
from tests.brute_force import fetch
from tests.build import add_rows, job, read_rows, collect_sorted

STREAMED_TABLES = {
    "stream_pqr_conversion": ["pdb_lines"],
    "stream_structure_ingest": ["pdb_lines"],
    "stream_file_progress": ["pdb_lines"],
    "stream_ingest_quality": ["pdb_lines"],
    "stream_titration_curve": ["structure_atoms"],
    "stream_manifest_state": ["manifest_changes"],
    "stream_input_readiness": ["job_manifest", "file_listing"],
}


class CommitFailureInjector:
    """Wrap `create_marker` to fail once just after commit 0 and once just before commit 1."""

    def __init__(self):
        self.create_marker = commits.create_marker
        self.seen = set()

    def __call__(self, spark, path):
        commit = path.rpartition("-")[0]
        is_first_attempt = commit not in self.seen
        self.seen.add(commit)
        if not (is_first_attempt and commit.endswith("/1")):
            self.create_marker(spark, path)
        if is_first_attempt and commit.endswith(("/0", "/1")):
            raise InterruptedError("stopped by the test")


def run_with_stops(spark, name, source_dir, folder):
    """Stream shuffled rows in three batches, adding the last after two injected failures."""
    input_dir, late_rows = folder / "in", {}
    for table in SCHEMAS:
        rows = read_rows(source_dir, table)
        if table in STREAMED_TABLES[name]:
            random.Random(0).shuffle(rows)
            n_late = len(rows) // 200 + 1
            late_rows[table], rows = rows[:n_late], rows[n_late:]
            add_rows(input_dir, **{table: rows[::2]})
            rows = rows[1::2]
        add_rows(input_dir, **{table: rows})

    def run_job():
        return find_jobs()[name](spark, input_dir, folder / "out", files_per_batch=1)

    for _ in range(2):
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            run_job()
    add_rows(input_dir, **late_rows)
    return folder, run_job().toArrow()


@pytest.fixture(scope="module")
def outcomes(spark, awkward_dir, tmp_path_factory):
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        patch.setattr(commits, "create_marker", CommitFailureInjector())
        return {
            name: pool.submit(
                run_with_stops, spark, name, awkward_dir, tmp_path_factory.mktemp(name)
            )
            for name in STREAMED_TABLES
        }


def test_each_invalid_line_is_quarantined_once(spark, outcomes):
    folder, _ = outcomes["stream_structure_ingest"].result()
    rejects_df = CommitLog(spark, folder / "out" / "structure_ingest").appended(
        "rejects"
    )
    query = "SELECT structure_id, line_no, reason FROM atom_line_fields WHERE reason IS NOT NULL"
    expected = fetch(folder / "in", query, "atom_line_fields")
    assert (
        collect_sorted(rejects_df, "file_id", "line_no", "reason")
        == sorted(expected)
        != []
    )


def test_each_unknown_change_is_quarantined_once(spark, outcomes):
    folder, _ = outcomes["stream_manifest_state"].result()
    unknown_df = CommitLog(spark, folder / "out" / "manifest_state").appended(
        "unknown_edits"
    )
    changes = read_rows(folder / "in", "manifest_changes")
    expected = {
        (c["change_id"],)
        for c in changes
        if c["change_kind"] not in ("upsert", "delete")
    }
    assert collect_sorted(unknown_df, "change_id") == sorted(expected) != []


def test_every_converted_structure_has_one_file(outcomes):
    folder, result = outcomes["stream_pqr_conversion"].result()
    files = {int(path.stem): path for path in (folder / "out").rglob("*.pqr")}
    line_counts = {
        row["structure_id"]: row["n_lines"]
        for row in result.to_pylist()
        if row["sha256"]
    }
    assert {
        sid: path.read_bytes().count(b"\n") for sid, path in files.items()
    } == line_counts


def test_conversion_waits_for_all_lines_and_stops_at_first_end_record(spark, tmp_path):
    extra_line = mini.make_atom_line(99, "XX", "COR", 1)
    late_row, *rows = mini.structures(
        {1: f"{mini.PDB}{extra_line}\nEND", 2: "ENDMDL", 3: " END"}
    )
    rows.append(late_row | {"line_no": 0, "line": extra_line})
    input_dir = add_rows(
        tmp_path / "in", pdb_lines=rows, job_manifest=[job(1)], **mini.parameters()
    )

    before = collect_sorted(stream_pqr_conversion(spark, input_dir, tmp_path / "out"))
    add_rows(input_dir, pdb_lines=[late_row, *rows])
    after = collect_sorted(stream_pqr_conversion(spark, input_dir, tmp_path / "out"))

    assert before == [(3, "no_manifest", 0, None)]
    assert after == [
        (1, "converted", 29, hashlib.sha256(mini.PQR.encode()).hexdigest()),
        *before,
    ]
