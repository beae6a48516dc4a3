"""Tests for each superposition and motion mode code path on synthetic trajectories."""

import numpy as np
import pytest

from pqrmill.operators import frames, modes, superposition
from pqrmill.plans import trajectories
from pqrmill.sources.corpus import Corpus
from tests.build import add_rows, atom, job, collect_sorted, read_tuples


def make_tumbling_frames(rng, n_frames: int, n_atoms: int) -> list[np.ndarray]:
    """Return randomly rotated and translated core frames with three dominant modes plus noise."""
    base_coords = rng.normal(size=(n_atoms, 3)) * 5
    mode_vectors = rng.normal(size=(n_atoms, 3, 3)) * 0.1
    cores = []
    for _ in range(n_frames):
        rotation = np.linalg.qr(rng.normal(size=(3, 3))).Q
        core = (
            base_coords
            + mode_vectors @ rng.normal(size=3)
            + rng.normal(size=base_coords.shape) * 0.005
        )
        cores.append(
            core @ (rotation * np.linalg.det(rotation)) + rng.normal(size=3) * 100
        )
    return cores


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    rng = np.random.default_rng(0)
    coords = rng.normal(size=(6, 3)) * [9, 5, 0.2]
    collinear_coords = np.outer([0, 1, 3], [1, 2, 2])
    runs = [
        make_tumbling_frames(rng, 6, 400),
        make_tumbling_frames(rng, 1_100, 3),
        [coords, *[coords * [1, 1, -1]] * 4],
        [collinear_coords * scale for scale in (1, 1.1, 1.2, 1.3, 1.4)],
        [np.zeros((3, 3))] * 5,
        [coords[:2], coords * [1, np.nan, 1], coords, coords[:5], coords + 1],
    ]
    indexed_frames = [
        (run, n, core) for run, cores in enumerate(runs) for n, core in enumerate(cores)
    ]
    return add_rows(
        tmp_path_factory.mktemp("runs"),
        job_manifest=[
            job(i, run_id=run, frame_no=n)
            for i, (run, n, _) in enumerate(indexed_frames)
        ],
        structure_atoms=[
            atom(i, pos, f"A{pos}", point)
            for i, (*_, core) in enumerate(indexed_frames)
            for pos, point in enumerate(core.tolist())
        ],
    )


def get_comparable_cores(spark, data_dir, min_frames):
    corpus = Corpus(spark, data_dir)
    atoms_df = corpus["structure_atoms"]
    frames_df = frames.run_frames(corpus["job_manifest"], atoms_df)
    return superposition.select_comparable_cores(atoms_df, frames_df, min_frames)


def test_mean_cores_and_mode_directions_are_stored(spark, tmp_path):
    """Use a rectangle whose corners oscillate by +/-0.1 along its long axis only."""
    corners = np.array([[-1, -1, 0], [-1, 1, 0], [1, -1, 0], [1, 1, 0]])
    input_dir = add_rows(
        tmp_path / "in",
        job_manifest=[job(n, run_id=1, frame_no=n) for n in range(6)],
        structure_atoms=[
            atom(n, pos, f"A{pos}", point)
            for n in range(6)
            for pos, point in enumerate(
                (corners * [3 + 0.1 * (-1) ** n, 1, 1] + n).tolist()
            )
        ],
    )

    trajectories.mean_structure(spark, input_dir, tmp_path)
    trajectories.core_motion_modes(spark, input_dir, tmp_path)

    means = np.array(
        sorted(read_tuples(tmp_path, "mean_cores", "atom_pos", "x", "y", "z", "rmsf"))
    )
    assert means[:, 1:] == pytest.approx(
        np.c_[corners * [3, 1, 1], [0.1] * 4], abs=1e-9
    )
    dominant_mode = np.array(
        collect_sorted(Corpus(spark, tmp_path)["mode_directions"])[:4], float
    )[:, 3:]
    assert dominant_mode * np.sign(dominant_mode[-1, 0]) == pytest.approx(
        corners * [0.5, 0, 0], abs=1e-6
    )
