"""Compare approximate aggregations with exact results and evaluate models on held-out data."""

import itertools
import math

import numpy as np
import pytest

from pqrmill.models import conformers, titration
from pqrmill.operators.residues import compute_residue_stats
from pqrmill.plans import geometry, learning
from pqrmill.sources.corpus import Corpus
from tests import build
from tests.brute_force import fetch, fit_logistic
from tests.build import add_rows, atom, read_rows, collect_sorted


def test_approximate_residue_stats_ignore_duplicate_rows(spark):
    atoms = spark.range(300_000).selectExpr(
        "id div 7 AS structure_id",
        "id AS atom_pos",
        "'SOL' AS residue_name",
        "string(id div 3) AS residue_number",
    )
    baseline = compute_residue_stats(atoms.coalesce(1)).first()
    assert baseline.est_atoms == pytest.approx(300_000, rel=0.05)
    assert (
        compute_residue_stats(atoms.union(atoms).repartition(5)).first()[2:]
        == baseline[2:]
    )


def test_bond_length_quantiles_are_within_rank_tolerance(spark, awkward_dir):
    query = """
        SELECT list_min(types), list_max(types), list(list_distance(points[1], points[2]))
        FROM placed_terms WHERE kind = 'bond' GROUP BY ALL"""
    exact = sorted(fetch(awkward_dir, query, "placed_terms"))
    quantiles = collect_sorted(geometry.bond_length_quantiles(spark, awkward_dir))
    for row, (*types, lengths) in zip(quantiles, exact, strict=True):
        assert row[:3] == (*types, len(lengths))
        for quantile, value in zip((0.05, 0.5, 0.95), row[3:]):
            diffs = np.array(lengths) - value
            assert np.abs(diffs).min() < 1e-6
            assert (
                np.mean(diffs < -1e-6) <= quantile + 0.01
                and np.mean(diffs <= 1e-6) >= quantile - 0.01
            )


def test_charge_model_outperforms_atom_type_mean_baseline(spark, sample_dir, tmp_path):
    predictions = learning.charge_model(spark, sample_dir, tmp_path)

    corpus = Corpus(spark, sample_dir)
    atoms = corpus["topology_atoms"].select("topology_id", "atom_pos", "atomtype")
    rows = predictions.join(
        atoms.distinct(), ["topology_id", "atom_pos"], "full"
    ).toPandas()
    training = rows[~rows.held_out]
    held_out = rows[rows.held_out]
    type_means = held_out.atomtype.map(training.groupby("atomtype").charge.mean())
    baseline_error = (
        (type_means.fillna(training.charge.mean()) - held_out.charge).abs().mean()
    )
    error = (held_out.predicted - held_out.charge).abs().mean()
    assert np.isfinite(rows.predicted).all()
    assert error <= 0.8 * baseline_error
    (score,) = read_rows(tmp_path, "charge_model_score")
    assert (score["model_error"], score["baseline_error"]) == pytest.approx(
        (error, baseline_error)
    )


def test_saved_model_predicts_atom_types_for_unseen_topologies(
    spark, sample_dir, tmp_path
):
    predictions = learning.atom_type_model(spark, sample_dir, tmp_path).where(
        "held_out"
    )

    accuracy = np.mean(
        [a == b for a, b in collect_sorted(predictions, "atomtype", "predicted")]
    )
    assert accuracy >= 0.9
    assert read_rows(tmp_path, "atom_type_model_score")[0]["accuracy"] == pytest.approx(
        accuracy
    )
    held_out_atoms = [
        row
        for row in read_rows(sample_dir, "topology_atoms")
        if row["topology_id"] % 5 == 4
    ]
    unlabelled_dir = add_rows(
        tmp_path / "untyped",
        topology_atoms=[row | {"atomtype": "?"} for row in held_out_atoms],
        bonded_terms=read_rows(sample_dir, "bonded_terms"),
    )
    reloaded_predictions = learning.atom_type_model(
        spark, unlabelled_dir, model_dir=tmp_path
    )
    columns = ("topology_id", "atom_pos", "predicted")
    assert collect_sorted(reloaded_predictions, *columns) == collect_sorted(
        predictions, *columns
    )


def test_predicts_protonation_without_hydrogens(spark, sample_dir):
    ligands = learning.protonation_model(spark, sample_dir).toPandas()
    held_out = ligands[ligands.held_out & (ligands.state != "dropped")]
    assert ligands.probability.between(0, 1).all()
    assert (ligands.state == "dropped").any()
    assert (
        (held_out.probability >= 0.5) == (held_out.state == "protonated")
    ).mean() >= 0.8


def test_models_identify_terminal_atoms_of_held_out_chains_from_bonds(spark, tmp_path):
    atoms, terms = [], []
    for topology_id in range(5):
        last_pos = 3 + topology_id
        for pos in range(last_pos + 1):
            atom_type, charge = ("END", -0.5) if pos in (0, last_pos) else ("MID", 0.25)
            atoms.append(
                build.make_topology_atom(
                    pos, atom_type, topology_id, charge=charge, element="C"
                )
            )
        terms += build.bonds(
            [*((n, n + 1) for n in range(1, last_pos + 1)), (2, 2), (1, 99)],
            topology_id,
        )
    atoms[1]["charge"], atoms[-1]["charge"] = math.nan, 9.0
    training_mean = np.nanmean(
        [row["charge"] for row in atoms if row["topology_id"] < 4]
    )
    atoms.append(build.make_topology_atom(8, "LOOSE", 4, charge=None))
    input_dir = add_rows(tmp_path, topology_atoms=atoms * 2, bonded_terms=terms * 2)

    def predict_held_out(model):
        rows = collect_sorted(
            model(spark, input_dir).where("held_out"), "atom_pos", "predicted"
        )
        return [predicted for _, predicted in rows]

    assert predict_held_out(learning.atom_type_model) == [
        "END",
        *["MID"] * 6,
        "END",
        "MID",
    ]
    assert predict_held_out(learning.charge_model) == pytest.approx(
        [-0.5, *[0.25] * 6, -0.5, training_mean]
    )


def make_ligand(
    structure_id: int, n_atoms: int, amine_bond_length: float, torsions
) -> list[dict]:
    """Build atom rows for a single-ligand structure. Hydrogens except HN1 have null coordinates."""
    points = [np.array([-0.5, 1.4, 0.0]), np.zeros(3), np.array([1.5, 0.0, 0.0])]
    for length, angle in zip((amine_bond_length, 1.0), torsions):
        axis = (points[-1] - points[-2]) / np.linalg.norm(points[-1] - points[-2])
        normal = np.cross(points[-2] - points[-3], axis)
        normal /= np.linalg.norm(normal)
        radial = np.cos(angle) * np.cross(normal, axis) + np.sin(angle) * normal
        points.append(points[-1] + length * (0.6 * axis + 0.8 * radial))
    coordinates = dict(zip(("C1", "C2", "C3", "N", "HN1"), points))
    names = enumerate(build.LIGAND_NAMES[:n_atoms])
    return [
        atom(structure_id, pos, name, coordinates.get(name, [None] * 3), "APT")
        for pos, name in names
    ]


def test_protonation_model_classifies_synthetic_ligands(spark, tmp_path):
    sizes = {structure_id: 12 + structure_id % 2 for structure_id in range(60)} | {
        61: 11,
        62: 11,
    }
    ligands = (
        make_ligand(n, size, 1.455 + 0.05 * (n % 2), (1, 1))
        for n, size in sizes.items()
    )
    no_nitrogen = make_ligand(63, 9, 1.5, (1, 1))
    input_dir = add_rows(tmp_path, structure_atoms=sum(ligands, no_nitrogen) * 2)
    predictions = collect_sorted(
        learning.protonation_model(spark, input_dir), "structure_id", "probability"
    )
    assert [(n, probability > 0.5) for n, probability in predictions] == [
        (n, n % 2 == 1) for n in sizes
    ]


def test_clustering_recovers_nine_synthetic_conformers(spark, tmp_path):
    torsions = np.radians(list(itertools.product((0, 100, 230), (-20, 130, 215))))
    noise = np.random.default_rng(0).normal(0, 0.1, (270, 2))
    ligands = (
        make_ligand(n, 12, 1.5, torsions[n % 9] + noise[n]) for n in range(len(noise))
    )
    nan_ligand = make_ligand(-1, 12, 1.5, (math.nan, 0))
    input_dir = add_rows(tmp_path, structure_atoms=sum(ligands, nan_ligand))
    clusters = collect_sorted(
        learning.ligand_conformer_clusters(spark, input_dir), "structure_id", "cluster"
    )
    assert [structure_id for structure_id, _ in clusters] == list(range(len(noise)))
    label_pairs = {(structure_id % 9, cluster) for structure_id, cluster in clusters}
    assert sorted(cluster for _, cluster in label_pairs) == list(range(9))


def test_held_out_data_is_excluded_from_training(spark, tmp_path):
    input_dir = add_rows(
        tmp_path,
        topology_atoms=[
            build.make_topology_atom(pos, "A", 4, charge=0.5) for pos in range(3)
        ],
        bonded_terms=build.bonds([(1, 2)], 4),
        structure_atoms=[
            atom(9, pos, name, (pos, 0, 0), "APT")
            for pos, name in enumerate(build.LIGAND_NAMES)
        ],
    )
    assert (
        collect_sorted(learning.charge_model(spark, input_dir), "predicted")
        == [(0.0,)] * 3
    )
    assert (
        collect_sorted(learning.atom_type_model(spark, input_dir), "predicted")
        == [(None,)] * 3
    )
    assert collect_sorted(learning.protonation_model(spark, input_dir)) == [
        (9, "1", "protonated", True, 0.5)
    ]
    assert learning.ligand_conformer_clusters(spark, input_dir).isEmpty()


def torsion_features(points: np.ndarray) -> np.ndarray:
    """Return the cosine and sine of the dihedral angle for each set of four points."""
    axis = points[:, 2] - points[:, 1]
    axis /= np.linalg.norm(axis, axis=1, keepdims=True)
    normal_a = np.cross(axis, points[:, 0] - points[:, 1])
    normal_b = np.cross(axis, points[:, 3] - points[:, 2])
    cos_sin = np.stack(
        [
            (normal_a * normal_b).sum(axis=1),
            (np.cross(normal_a, normal_b) * axis).sum(axis=1),
        ],
        axis=1,
    )
    return cos_sin / np.linalg.norm(cos_sin, axis=1, keepdims=True)


def test_conformer_clusters_are_compact_and_deterministic(spark, sample_dir, tmp_path):
    query = """
        SELECT structure_id, residue_number, list(point ORDER BY place)
        FROM (SELECT *, list_position(['C1', 'C2', 'C3', 'N', 'HN1'], atom_name) AS place
            FROM archived_atoms WHERE residue_name = 'APT' AND place > 0)
        GROUP BY ALL HAVING count(*) = 5 AND count(DISTINCT place) = 5 AND count(point) = 5"""
    ligands = sorted(fetch(sample_dir, query, "archived_atoms"))

    clustered = collect_sorted(
        learning.ligand_conformer_clusters(spark, sample_dir, tmp_path)
    )

    assert [row[:2] for row in clustered] == [row[:2] for row in ligands]
    points = np.array([row[2] for row in ligands])
    labels = np.array([row[2] for row in clustered])
    features = np.hstack(
        [torsion_features(points[:, :4]), torsion_features(points[:, 1:])]
    )
    centroids = np.array(
        [features[labels == cluster].mean(axis=0) for cluster in range(9)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) == labels) >= 0.99
    assert ((features - centroids[labels]) ** 2).sum(
        axis=1
    ).mean() <= 0.15 * features.var(axis=0).sum()
    sizes = {
        row["cluster"]: row["size"] for row in read_rows(tmp_path, "conformer_centres")
    }
    assert sizes == dict(enumerate(np.bincount(labels)))
    assert (
        collect_sorted(learning.ligand_conformer_clusters(spark, sample_dir))
        == clustered
    )


def test_titration_fits_converge_on_imbalanced_data(spark):
    curves = {
        1: [(4.0, 900, 0), (10.0, 0, 900)],
        2: [(7.0, 5, 5)],
        3: [(-40.0, 1, 0), (8.0, 0, 500), (8.5, 300, 1), (60.0, 0, 2)],
    }
    schema = "topology_id bigint, ph double, n_protonated bigint, n_unprotonated bigint"
    points = spark.createDataFrame(
        [(n, *point) for n in curves for point in curves[n]], schema
    )
    for topology_id, a, b in collect_sorted(
        titration.fit_curves(points), "topology_id", "a", "b"
    ):
        ligands = [
            (ph - 7, i < n_prot)
            for ph, n_prot, n_unprot in curves[topology_id]
            for i in range(n_prot + n_unprot)
        ]
        assert (a, b) == pytest.approx(fit_logistic(*np.array(ligands).T), abs=1e-8)


def test_fit_centres_raises_when_not_converged(spark, sample_dir):
    ligands = conformers.extract_ligand_features(
        Corpus(spark, sample_dir)["structure_atoms"]
    )
    with pytest.raises(RuntimeError, match="not settled after 1 passes"):
        conformers.fit_centres(ligands, tolerance=-1.0, max_passes=1)
