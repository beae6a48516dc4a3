"""Tests for core repair, ligand atom renaming and hydrogen rebuilding on synthetic molecules."""

import hashlib
import itertools
import math
from pathlib import Path

import numpy as np
import pytest

from pqrmill.operators.hydrogens import compute_free_directions
from pqrmill.particle import AMINE_SILICA
from pqrmill.plans import repairs
from tests import build
from tests.build import (
    LIGAND_NAMES,
    add_rows,
    atom,
    job,
    read_rows,
    collect_sorted,
    read_tuples,
    make_topology_atom,
)
from tests.compare import connect, run_statement

CORE = {"SI1": (0, 0, 0), "O1": (1.6, 0, 0), "SI2": (3.2, 0, 0)}
TETRAHEDRON_VERTICES = np.array(
    [[1, 1, 1], [1, -1, -1], [-1, 1, -1], [-1, -1, 1]]
) / math.sqrt(3)
ALIASES = {"H11": "1H1", "H12": "2H1"}
CHAIN = AMINE_SILICA.backbone
HYDROGENS = dict(zip(AMINE_SILICA.backbone, AMINE_SILICA.hydrogens))


def degrees(first, second) -> float:
    return math.degrees(
        math.atan2(np.linalg.norm(np.cross(first, second)), np.dot(first, second))
    )


def is_tetrahedral(pairs, tolerance: float) -> bool:
    return all(abs(degrees(*pair) - 109.5) <= tolerance for pair in pairs)


def structure(structure_id: int, names: list[str]) -> list[dict]:
    return [
        (
            atom(structure_id, pos, name, CORE[name])
            if name in CORE
            else atom(structure_id, pos, name, (9, 9, 9), "APT", "2")
        )
        for pos, name in enumerate(names)
    ]


def test_records_repairs_and_converts_repaired_structures(spark, tmp_path):
    old_names = [ALIASES.get(name, name) for name in LIGAND_NAMES[:12]]
    # The topology uses the old name for one hydrogen and the new name for the other.
    template = ["1H1" if name == "H11" else name for name in LIGAND_NAMES[:12]]
    topology = [
        make_topology_atom(pos, name, charge=pos + 1.0) for pos, name in enumerate(CORE)
    ]
    topology += [
        make_topology_atom(pos, name, resname="APT", resnr="2", charge=pos / 100)
        for pos, name in enumerate(template, 3)
    ]
    aliases = (
        f"<atom><name>{old}</name><useatomname>{new}</useatomname></atom>"
        for new, old in ALIASES.items()
    )
    rules = f"<r><residue><name>APT</name>{''.join(aliases)}</residue></r>"
    radii = [f"COR\t{name}\t0\t{radius}\tX" for radius, name in enumerate(CORE, 2)]
    radii += [f"APT\t{name}\t0\t1\tX" for name in LIGAND_NAMES if name != "N"]
    atoms = structure(1, [*old_names, "SI2", "O1", "SI1"]) * 2 + structure(
        3, ["SI1", *old_names]
    )
    input_dir = add_rows(
        tmp_path / "in",
        job_manifest=[job(1), job(2), job(3)],
        structure_atoms=atoms
        + structure(2, [*CORE, *LIGAND_NAMES[:12]])
        + structure(4, [*CORE]),
        topology_atoms=topology,
        bonded_terms=build.bonds([(1, 2), (2, 3)]),
        naming_files=[{"forcefield_id": 1, "names_xml": rules}],
        forcefield_lines=build.lines("forcefield_id", 1, "\n".join(radii)),
    )
    output_dir = tmp_path / "out"

    result = collect_sorted(repairs.repaired_conversion(spark, input_dir, output_dir))

    paths = read_tuples(output_dir, "pqr_files", "structure_id", "path")
    files = {structure_id: Path(path).read_bytes() for structure_id, path in paths}
    assert result == [
        (1, 2, True, 17, hashlib.sha256(files[1]).hexdigest(), 0, 1),
        (2, 0, False, 17, hashlib.sha256(files[2]).hexdigest(), 1, 1),
        (3, 2, False, None, None, None, None),
        (4, 0, False, None, None, None, None),
    ]
    assert files[1].decode().splitlines()[:6] == [
        "ATOM      1 SI1  COR A     1    0.000   0.000   0.000  1.0000 2.0000",
        "ATOM      2 O1   COR A     1    1.600   0.000   0.000  2.0000 3.0000",
        "ATOM      3 SI2  COR A     1    3.200   0.000   0.000  3.0000 4.0000",
        "ATOM      1 C1   APT B     2    9.000   9.000   9.000  0.0300 1.0000",
        "ATOM      2 H11  APT B     2    9.000   9.000   9.000  0.0400 1.0000",
        "ATOM      3 H12  APT B     2    9.000   9.000   9.000  0.0500 1.0000",
    ]
    assert sorted(
        tuple(row.values()) for row in read_rows(output_dir, "repaired_atoms")
    )[:5] == [
        (1, 1, "ligand_name", "1H1", 2, "H11", 2, 1),
        (1, 2, "ligand_name", "2H1", 3, "H12", 3, 2),
        (1, 12, "core_order", "SI2", 13, "SI2", 3, 2),
        (1, 13, "core_order", "O1", 14, "O1", 2, 1),
        (1, 14, "core_order", "SI1", 15, "SI1", 1, 0),
    ]
    rejection_reasons = dict(
        read_tuples(output_dir, "refused_structures", "structure_id", "reason")
    )
    assert rejection_reasons == {3: "core_mismatch", 4: "no_topology"}


@pytest.mark.parametrize("n_bonds", [1, 2, 3])
def test_free_directions_complete_slightly_distorted_tetrahedron(n_bonds):
    rng = np.random.default_rng(n_bonds)
    rotations = np.linalg.qr(rng.normal(size=(300, 3, 3)))[0]
    bonds = (
        1.5 * (TETRAHEDRON_VERTICES[:3] + rng.normal(0, 0.03, (300, 3, 3))) @ rotations
    )
    reference = rng.normal(size=(300, 3))

    directions = compute_free_directions(bonds, np.full(300, n_bonds), reference)[
        :, : 4 - n_bonds
    ]

    assert np.allclose(np.linalg.norm(directions, axis=2), 1)
    for existing_bonds, new_bonds in zip(bonds[:, :n_bonds], directions):
        if is_tetrahedral(itertools.combinations(existing_bonds, 2), 5):
            assert is_tetrahedral(
                itertools.combinations([*existing_bonds, *new_bonds], 2), 10
            )
    if n_bonds == 1:
        dihedrals = map(
            degrees,
            np.cross(bonds[:, 0], reference),
            np.cross(bonds[:, 0], directions[:, 0]),
        )
        assert np.allclose(list(dihedrals), 180)


def test_free_directions_are_unit_vectors_for_degenerate_bonds():
    points = [
        (0, 0, 0),
        (1, 0, 0),
        (-2, 0, 0),
        (0, 1, 0),
        (1e308, 1e308, 0),
        (math.inf, 0, 0),
    ]
    cases = np.array(list(itertools.product(points, repeat=4)))
    for n_bonds in (1, 2, 3):
        directions = compute_free_directions(
            cases[:, :3], np.full(len(cases), n_bonds), cases[:, 3]
        )
        assert np.allclose(np.linalg.norm(directions, axis=2), 1)


def get_intact_ligands(data_dir) -> dict[tuple, dict[str, tuple]]:
    """Return atom positions and coordinates for each valid ligand with a complete backbone."""
    grouped_atoms = connect(data_dir).sql("""
        SELECT structure_id, residue_number, list(DISTINCT (atom_name, atom_pos, [x, y, z]))
        FROM structure_atoms WHERE residue_name = 'APT' GROUP BY ALL
        HAVING bool_and(coalesce(isfinite(x) AND isfinite(y) AND isfinite(z), false))
        """)
    ligands = {}
    for *key, atoms in grouped_atoms.fetchall():
        atoms_by_name = {name: (pos, np.array(coords)) for name, pos, coords in atoms}
        if len(atoms_by_name) == len(atoms) and set(CHAIN) <= set(atoms_by_name) <= set(
            LIGAND_NAMES
        ):
            ligands[tuple(key)] = atoms_by_name
    return ligands


def get_anchor_coordinates(data_dir) -> dict[tuple, np.ndarray]:
    connection = connect(data_dir)
    connection.register("anchors", run_statement("ligand_anchors", data_dir))
    anchor_coords = connection.sql("""
        SELECT structure_id, anchors.residue_number, [x, y, z]
        FROM anchors JOIN structure_atoms atoms USING (structure_id)
        WHERE grafted AND atoms.atom_pos = anchor_pos
        """)
    return {tuple(key): np.array(coords) for *key, coords in anchor_coords.fetchall()}


def test_rebuilds_exactly_the_missing_hydrogens_with_valid_geometry(
    spark, awkward_dir, tmp_path
):
    result_df = repairs.hydrogen_rebuild(spark, awkward_dir, tmp_path)

    rebuilt = {row[:3]: row for row in result_df.collect()}
    ligands = get_intact_ligands(awkward_dir)
    anchors = get_anchor_coordinates(awkward_dir)
    columns = "structure_id", "residue_number", "probability"
    probabilities = {
        row[:2]: row[2]
        for row in read_tuples(tmp_path, "protonation_predictions", *columns)
    }
    expected, n_tetrahedral = set(), 0
    for (key, atoms), (parent_index, parent) in itertools.product(
        ligands.items(), enumerate(CHAIN)
    ):
        present = [name for name in HYDROGENS[parent] if name in atoms]
        missing = set(HYDROGENS[parent]) - {*present, "HN3" if present else None}
        if not missing:
            continue
        expected |= {(*key, name) for name in missing}
        rows, (parent_pos, centre) = [rebuilt[*key, name] for name in missing], atoms[
            parent
        ]
        bonded = [
            *present,
            *(name for n, name in enumerate(CHAIN) if abs(n - parent_index) == 1),
        ]
        existing_bonds = [atoms[name][1] - centre for name in bonded]
        existing_bonds += (
            [anchors[key] - centre] if parent == "C1" and key in anchors else []
        )
        new_bonds = [np.array(row[4:7]) - centre for row in rows]
        assert np.allclose(
            np.linalg.norm(new_bonds, axis=1),
            1.01 if parent == "N" else 1.09,
            atol=0.01,
        )
        for row in rows:
            assert row.parent_pos == parent_pos
            assert row.kept == (row.atom_name != "HN3" or probabilities[key] >= 0.5)
        if is_tetrahedral(
            itertools.combinations(existing_bonds, 2), 5
        ) and np.linalg.norm(existing_bonds[0]):
            n_tetrahedral += 1
            assert is_tetrahedral(
                itertools.combinations(existing_bonds + new_bonds, 2), 10
            )
    assert set(rebuilt) == expected and n_tetrahedral > 20

    columns = "structure_id", "residue_number", "atom_name", "added"
    existing = {(*key[:2], name, False) for key in rebuilt for name in ligands[key[:2]]}
    added = {(*key, True) for key, row in rebuilt.items() if row.kept}
    assert sorted(read_tuples(tmp_path, "completed_ligands", *columns)) == sorted(
        existing | added
    )
