"""Tests that the state read per micro-batch does not grow with the stream's history."""

import time
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from pqrmill.sinks.commits import CommitLog
from pqrmill.streaming import state, uploads
from pqrmill.streaming.state import StateTable
from tests import mini
from tests.build import add_rows, job, collect_sorted


def count_scanned_rows(df) -> int:
    """Return the total rows output by the Parquet scans of an executed, non-adaptive plan."""
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(index) for index in range(leaves.size()))
    counts = (
        s.metrics().apply("numOutputRows") for s in scans if "parquet" in s.nodeName()
    )
    return sum(count.value() for count in counts)


@pytest.fixture
def early_merges(monkeypatch):
    monkeypatch.setattr(state, "MERGE_FACTOR", 3)


@pytest.mark.usefixtures("early_merges")
def test_path_lookup_scan_stays_bounded_as_state_grows(spark, settings, tmp_path):
    log = CommitLog(spark, tmp_path)
    batch_size = 25_000
    scanned_rows = {}
    table = StateTable(log, "files", "path")

    def make_paths_df(start: int, end: int):
        path_expr = f"format_string('runs/%03d/frame_%05d.pdb', id div {batch_size}, id % {batch_size}) AS path"
        return spark.range(start, end, numPartitions=1).selectExpr(path_expr)

    for batch_id in range(11):
        with log.commit():
            table.add(make_paths_df(batch_id * batch_size, (batch_id + 1) * batch_size))
            if batch_id in (4, 10):
                with settings({"spark.sql.adaptive.enabled": "false"}):
                    keys_df = make_paths_df(7, 8).union(
                        make_paths_df(
                            batch_id * batch_size - 999, batch_id * batch_size
                        )
                    )
                    result_df = table.with_earlier(keys_df.limit(0), keys_df)
                    assert collect_sorted(result_df) == collect_sorted(keys_df)
                    scanned_rows[batch_id] = count_scanned_rows(result_df)
    assert (
        0 < scanned_rows[10] <= 2 * batch_size
        and scanned_rows[10] <= 1.5 * scanned_rows[4]
    )


@pytest.mark.usefixtures("early_merges")
def test_late_arriving_low_id_does_not_trigger_full_state_scan(
    spark, settings, tmp_path
):
    log = CommitLog(spark, tmp_path)
    batch_size = 30_000
    scanned_rows = {}
    table = StateTable(log, "ids", "id")
    for batch_id in range(20):
        with log.commit():
            table.add(
                spark.range(
                    batch_id * batch_size, (batch_id + 1) * batch_size, numPartitions=1
                )
            )
            if batch_id in (4, 10, 19):
                with settings({"spark.sql.adaptive.enabled": "false"}):
                    keys_df = spark.range(
                        7, batch_id * batch_size, batch_id * batch_size - 8
                    )
                    result_df = table.with_earlier(keys_df.limit(0), keys_df)
                    assert collect_sorted(result_df) == [
                        (7,),
                        (batch_id * batch_size - 1,),
                    ]
                    scanned_rows[batch_id] = count_scanned_rows(result_df)
    assert (
        0 < scanned_rows[19] <= 2 * batch_size
        and scanned_rows[19] <= 1.5 * scanned_rows[4]
    )


@pytest.mark.usefixtures("early_merges")
def test_evicts_processed_lines_and_parses_parameters_once(
    spark, tmp_path, monkeypatch
):
    parse_spy = Mock(wraps=uploads.Parameters.parse)
    monkeypatch.setattr(uploads.Parameters, "parse", parse_spy)
    delayed_lines = mini.structures({1: mini.PDB})
    input_dir = add_rows(
        tmp_path / "in", job_manifest=[job(1), job(2)], **mini.parameters()
    )
    for batch in (
        delayed_lines[1:],
        mini.structures({2: mini.PDB}),
        delayed_lines[1:9],
        delayed_lines[5:],
        delayed_lines[:1],
    ):
        add_rows(input_dir, pdb_lines=batch)
        # The streaming file source orders files by modification time.
        time.sleep(0.02)

    result_df = uploads.stream_pqr_conversion(
        spark, input_dir, tmp_path / "out", files_per_batch=1
    )

    assert collect_sorted(result_df, "status", "n_lines") == [("converted", 29)] * 2
    merged = pq.read_table(tmp_path / "out" / "pqr_conversion" / "lines_merged")
    assert set(merged["structure_id"].to_pylist()) == {1}
    parse_spy.assert_called_once()
