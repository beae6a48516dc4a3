"""Tests for structure repair jobs: name canonicalization and core atom reordering."""

import random
from collections import Counter

import pytest

from pqrmill.plans import assignment
from tests import build
from tests.brute_force import fetch, group_by_first
from tests.build import add_rows, atom, job, read_rows, collect_sorted, read_tuples
from tests.worked import radii

NAMING_RULES_XML = """<rules>
<residue><name>WAT</name><useresname>POOR</useresname></residue>
<residue><name>WAT|SOL</name><useresname>SOL</useresname>
  <atom><name>O</name><useatomname>NONE</useatomname></atom>
  <atom><name>O</name><useatomname>OW</useatomname></atom></residue>
<residue><name>...</name><atom><name>O</name><useatomname>OA</useatomname></atom></residue>
</rules>"""
FORCEFIELD_ENTRIES = [
    ("SOL", "OW", "1.5"),
    ("SOL", "OA", "1.6"),
    ("SOL", "H", "1.1"),
    ("POOR", "H", "1.10"),
]


@pytest.fixture(scope="module")
def misnamed_dir(tmp_path_factory):
    names = [
        ("WAT", "O"),
        ("WAT", "H"),
        ("WAT", "X"),
        ("SOL", "OA"),
        ("COR", "O"),
        ("ION", "K"),
    ]
    atoms = [
        atom(1, pos, name, (0, 0, 0), residue)
        for pos, (residue, name) in enumerate(names)
    ]
    entries = "\n".join(
        f"{residue}\t{name}\t0\t{radius}\tT"
        for residue, name, radius in FORCEFIELD_ENTRIES
    )
    return add_rows(
        tmp_path_factory.mktemp("names"),
        job_manifest=[job(1)],
        structure_atoms=[*atoms, *atoms, atom(2, 0, "O", (0, 0, 0), "WAT")],
        naming_files=[{"forcefield_id": 1, "names_xml": NAMING_RULES_XML}],
        forcefield_lines=build.lines("forcefield_id", 1, entries),
    )


# A synthetic ten-atom chain. Each case lists (topology position, atom name) pairs in file order.
CHAIN = "ABCDEFGHIJ"
CORRUPTED_CORES = {
    "rows_reversed": list(enumerate(CHAIN))[::-1],
    "names_swapped": list(enumerate("JBCDEFGHIA")),
    "names_lost": list(enumerate("ABCDEFG???")),
    "atom_lost": [pair for pair in enumerate(CHAIN) if pair[0] != 4],
    "atom_added": [(None, "Z"), *enumerate(CHAIN)],
}


@pytest.fixture(scope="module")
def repaired(spark, tmp_path_factory):
    cores = [*CORRUPTED_CORES.values(), list(enumerate(CHAIN))]
    input_dir = add_rows(
        tmp_path_factory.mktemp("cores"),
        job_manifest=[job(structure_id) for structure_id in range(len(cores))],
        topology_atoms=[
            build.make_topology_atom(pos, name) for pos, name in enumerate(CHAIN)
        ],
        bonded_terms=build.bonds((n, n + 1) for n in range(1, len(CHAIN))),
        structure_atoms=[
            atom(
                structure_id,
                pos,
                name,
                (50 if topology_pos is None else 1.6 * topology_pos, 0, 0),
            )
            for structure_id, core in enumerate(cores)
            for pos, (topology_pos, name) in enumerate(core)
        ],
    )
    return assignment.core_order_repair(spark, input_dir).collect()


@pytest.mark.parametrize(("number", "damage"), list(enumerate(CORRUPTED_CORES)))
def test_matches_core_atoms_to_topology_positions(repaired, number, damage):
    rows = [row for row in repaired if row.structure_id == number]
    positions = [pos for pos, _ in CORRUPTED_CORES[damage]]
    missing = {(None, pos) for pos in range(len(CHAIN)) if pos not in positions}
    assert {(row.atom_pos, row.topology_pos) for row in rows} == set(
        enumerate(positions)
    ) | missing
    assert {row.rescued for row in rows} == {not damage.startswith("atom_")}


def test_distant_outlier_matched_by_elimination_is_not_repaired(spark, tmp_path):
    x_coords = {"A": 0.0, "B": 1.6, "C": 3.2, "Z": 500.0}
    input_dir = add_rows(
        tmp_path,
        job_manifest=[job(1)],
        topology_atoms=[
            build.make_topology_atom(n, name, element="O")
            for n, name in enumerate("ABCD")
        ],
        bonded_terms=build.bonds([(1, 2), (2, 3), (3, 4)]),
        structure_atoms=[
            atom(1, pos, name, (x, 0, 0), atom_symbol="O")
            for pos, (name, x) in enumerate(x_coords.items())
        ],
    )
    matches_df = assignment.core_order_repair(
        spark, input_dir, tmp_path / "out"
    ).filter("atom_name = 'Z'")
    assert collect_sorted(matches_df, "topology_name", "evidence", "rescued") == [
        ("D", "doubtful", False)
    ]
    assert not read_rows(tmp_path / "out", "structure_atoms")


def test_repaired_structures_keep_all_atoms_and_convert(spark, sample_dir, tmp_path):
    assignment.core_order_repair(spark, sample_dir, tmp_path)
    repaired_counts = Counter(
        sid for (sid,) in read_tuples(tmp_path, "structure_atoms", "structure_id")
    )
    input_keys = set(
        read_tuples(sample_dir, "structure_atoms", "structure_id", "atom_pos")
    )
    assert repaired_counts and repaired_counts == Counter(
        sid for sid, _ in input_keys if sid in repaired_counts
    )

    for table in ("job_manifest", "topology_atoms"):
        add_rows(tmp_path, **{table: read_rows(sample_dir, table)})
    outcomes_df = (
        assignment.atom_accounting(spark, tmp_path).groupBy("fate").sum("n_atoms")
    )
    counts = dict(outcomes_df.collect())
    assert (
        "core_mismatch" not in counts
        and sum(counts.values()) == repaired_counts.total()
    )


def test_restores_order_of_shuffled_silica_cores(spark, sample_dir, tmp_path):
    query = """
        SELECT structure_id, atom_pos, atom_name, atom_symbol, [x, y, z] FROM archived_atom_fates
        WHERE fate = 'written' AND state = 'core' ORDER BY structure_id, atom_pos"""
    rng = random.Random(0)
    atoms = []
    original_positions = {}
    for sid, core in group_by_first(
        fetch(sample_dir, query, "archived_atom_fates")
    ).items():
        rng.shuffle(core)
        names = [name for _, name, *_ in core]
        names[:4] = reversed(names[:4])
        for pos, (name, (original_pos, _, symbol, point)) in enumerate(
            zip(names, core)
        ):
            atoms.append(atom(sid, pos, name, point, atom_symbol=symbol))
            original_positions[sid, pos] = original_pos
    unchanged = ("job_manifest", "topology_atoms", "bonded_terms")
    add_rows(
        tmp_path,
        structure_atoms=atoms,
        **{t: read_rows(sample_dir, t) for t in unchanged},
    )

    matches = assignment.core_order_repair(spark, tmp_path).filter("rescued").collect()

    # Symmetric atoms are interchangeable, so a repair is correct if it preserves the bond graph.
    position_map = {
        (row.structure_id, row.topology_pos): original_positions[row[:2]]
        for row in matches
    }
    query = """
        SELECT structure_id, positions FROM archived_terms JOIN job_manifest USING (topology_id)
        WHERE kind = 'bond'"""
    bonds = {
        (sid, frozenset(ends))
        for sid, ends in fetch(sample_dir, query, "archived_terms")
    }
    mapped_bonds = {
        (sid, frozenset(position_map.get((sid, end)) for end in ends))
        for sid, ends in bonds
    }
    mismatched_ids = {sid for sid, ends in mapped_bonds - bonds if None not in ends}
    repaired_ids, shuffled_ids = (
        {sid for sid, _ in keys} for keys in (position_map, original_positions)
    )
    assert not mismatched_ids
    assert len(repaired_ids) >= 0.8 * len(shuffled_ids)


def test_repair_skips_valid_core(repaired):
    assert {row.structure_id for row in repaired} == set(range(len(CORRUPTED_CORES)))
