"""Tests for dipoles, potentials and solver batches on synthetic structures."""

import math
from pathlib import Path

import numpy as np
import pytest

from pqrmill.operators.electrostatics import dipole_moment
from pqrmill.operators.potentials import amine_potential
from pqrmill.plans.solver_batch import solver_batch
from tests import build, worked
from tests.build import add_rows, atom, job, read_rows, collect_sorted, read_tuples

CHARGED_ATOM_SCHEMA = (
    "structure_id bigint, atom_pos bigint, residue_name string, residue_number string, "
    "atom_name string, state string, charge double, x double, y double, z double"
)


def test_dipole_moment_is_translation_invariant(spark):
    atoms_df = spark.range(20_000, numPartitions=1).selectExpr(
        "1L AS structure_id",
        "id AS atom_pos",
        "pmod(hash(id), 2000) / 1e4 AS charge",
        *(f"pmod(hash(id, '{axis}'), 8192) / 128d AS {axis}" for axis in "xyz"),
    )
    (original,), (translated,) = (
        collect_sorted(dipole_moment(atoms_df.withColumn("x", atoms_df.x + shift)))
        for shift in (0, 2**30)
    )
    assert translated == pytest.approx(original, abs=2e-9, rel=0)


def test_cutoff_radius_grows_with_distant_charge(spark):
    rows = [
        (1, 0, "APT", "1", "N", "protonated", None, 0.0, 0.0, 0.0),
        (1, 1, "COR", "1", "A", "core", 1e12, 200.0, 0.0, 0.0),
        (1, 2, "COR", "1", "B", "core", -1.0, 0.0, 0.5, 0.0),
        (1, 3, "COR", "1", "C", "core", 1.0, 0.0, 0.0, -1e9),
    ]
    result = amine_potential(spark.createDataFrame(rows, CHARGED_ATOM_SCHEMA)).first()
    expected = 7 * (1e12 * math.exp(-200 / 8) / 200 - math.exp(-1 / 8))
    assert (result.n_sources, result.potential) == (3, pytest.approx(expected))


def test_frames_are_validated_superposed_and_share_a_grid(spark, tmp_path):
    base_coords = np.array([[0, 1.5, 0], [0, 0, 0], [1.5, 0, 0]])
    frames = {
        "incomplete": base_coords * [1, 1, np.nan],
        "fractional_charge": base_coords,
        "broken": base_coords * 2,
        "ready": base_coords + 50,
        "ready, turned": base_coords[:, [2, 0, 1]] * 1.2 - 7,
        "unaligned": np.outer([-1, 0, 1], [1, 0, 0]),
        "refused": base_coords[:2],
    }
    input_dir = add_rows(
        tmp_path / "in",
        job_manifest=[
            job(n, run_id=1, frame_no=n, topology_id=int(n == 1)) for n in range(7)
        ],
        structure_atoms=[
            atom(n, pos, "A", point)
            for n, points in enumerate(frames.values())
            for pos, point in enumerate(points.tolist())
        ],
        topology_atoms=[
            build.make_topology_atom(pos, "A", n, charge=n / 2)
            for n in (0, 1)
            for pos in range(3)
        ],
        bonded_terms=build.bonds([(1, 2), (2, 3)], topology_id=0),
        forcefield_lines=worked.radii(1, "COR A 1"),
    )

    batch = collect_sorted(solver_batch(spark, input_dir, tmp_path / "out"))

    assert [row[3] for row in batch] == [status.split(",")[0] for status in frames]
    assert batch[3][4:] == pytest.approx((-1.5, 2, -1.5, 2, -1, 1, 49, 49, 45))
    assert batch[4][4:] == pytest.approx((-1.6, 2.2, -1.6, 2.2, -1, 1, 49, 49, 45))
    assert batch[5][4:] == (None,) * 9
    jobs = {
        row["structure_id"]: row for row in read_rows(tmp_path / "out", "solver_jobs")
    }
    assert {n: row["centre_x"] for n, row in jobs.items()} == pytest.approx(
        {3: 0.3, 4: 0.3}
    )
    assert "  -0.600   1.200" in Path(jobs[4]["path"]).read_text()
    assert len(read_tuples(tmp_path / "out", "refused_structures", "reason")) == 5
