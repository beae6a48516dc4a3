"""Shuffle volume and memory usage tests for the expensive jobs. All molecules are synthetic."""

import re

import pytest

from pqrmill.operators.conversion import Conversion
from pqrmill.plans import geometry, ingest, solver_batch, topologies
from pqrmill.sources.corpus import Corpus
from tests.build import add_rows, atom, bonds, job, collect_sorted, make_topology_atom


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_keys(*plans: str) -> list[set[str]]:
    """Return the partitioning columns of each hash shuffle in the given plans."""
    shuffles = re.findall(r"Exchange hashpartitioning.*", "\n".join(plans))
    return [set(re.findall(r"(\w+)#", shuffle)) for shuffle in shuffles]


def count_shuffled_rows(plan, *columns: str) -> int:
    """Count the rows written by an executed plan's shuffles that include all the given columns."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return count_shuffled_rows(plan.executedPlan(), *columns)
    if plan.nodeName().endswith("QueryStage"):
        return count_shuffled_rows(plan.plan(), *columns)
    children = (plan.children().apply(i) for i in range(plan.children().size()))
    child_row_count = sum(count_shuffled_rows(child, *columns) for child in children)
    if plan.nodeName() == "Exchange" and set(columns) <= set(
        plan.schema().fieldNames()
    ):
        return child_row_count + plan.metrics().apply("shuffleRecordsWritten").value()
    return child_row_count


@pytest.fixture
def no_broadcasts(settings):
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def zigzag_dir(tmp_path) -> str:
    """Write two frames of a planar, right-angled four-atom chain whose last atom is in a ligand."""
    coords = [(0, 0, 0), (1, 0, 0), (1, 1, 0), (2, 1, 0)]
    angle = {"topology_id": 1, "kind": "angle", "term_no": 1, "ai": 1, "aj": 2, "ak": 3}
    return add_rows(
        tmp_path,
        job_manifest=[job(1), job(2)],
        structure_atoms=[
            atom(s, pos, "C", xyz) for s in (1, 2) for pos, xyz in enumerate(coords)
        ],
        topology_atoms=[
            make_topology_atom(n, "C", resname="COR" if n < 3 else "APT")
            for n in range(4)
        ],
        bonded_terms=[
            *bonds(zip((1, 2, 3), (2, 3, 4))),
            angle,
            dict(angle, kind="dihedral", ah=4),
        ],
    )


def test_multi_chunk_core_looks_up_charges_by_nonsequential_atom_ids(spark, tmp_path):
    atom_ids = {pos: pos * 7_919 % 9_100 - 50 for pos in range(9_000) if pos % 11}
    corpus_dir = add_rows(
        tmp_path,
        job_manifest=[job(1)],
        structure_atoms=[
            atom(1, pos, "O", (0, 0, 0), atom_id=atom_ids[pos]) for pos in atom_ids
        ],
        topology_atoms=[
            make_topology_atom(n, "O", atomtype=f"T{n}", charge=n + 1.0)
            for n in atom_ids
        ],
    )
    tables = Corpus(spark, corpus_dir).tables(
        "structure_atoms", "job_manifest", "topology_atoms"
    )
    rows = collect_sorted(
        Conversion(*tables).charged_atoms(), "atom_pos", "charge", "lookup_name"
    )
    assert rows == [
        (n, atom_id if atom_id - 1 in atom_ids else None, f"T{n}")
        for n, atom_id in atom_ids.items()
    ]


def test_torsion_states_does_not_shuffle_by_term(spark, zigzag_dir, no_broadcasts):
    states_df = geometry.torsion_states(spark, zigzag_dir)
    assert not any(
        "term_no" in keys for keys in get_shuffle_keys(get_executed_plan(states_df))
    )
    assert collect_sorted(states_df) == [(1, "C-C-C-C", 2, 0, 0)]


def test_terms_join_coordinates_across_chunks_with_gaps_and_duplicates(spark, tmp_path):
    """The second structure has one missing atom and one atom with a mismatched name."""
    positions = [0, 5, 4_095, 4_096, 9_000]
    valid_structure = [atom(1, pos, "C", (pos * 3, 0, 0)) for pos in positions]
    invalid_structure = [
        atom(2, pos, "C" if pos else "X", (pos * 3, 0, 0)) for pos in positions[:-1]
    ]
    corpus_dir = add_rows(
        tmp_path,
        job_manifest=[job(1), job(2)],
        structure_atoms=[*valid_structure, *valid_structure, *invalid_structure],
        topology_atoms=[make_topology_atom(pos, "C") for pos in positions],
        bonded_terms=bonds([(1, 6), (4_096, 4_097), (9_001, 6)]),
    )
    rows = collect_sorted(
        geometry.broken_bonds(spark, corpus_dir), "structure_id", "term_no", "length"
    )
    assert rows == [(1, 1, 15), (1, 2, 3), (1, 3, 26_985), (2, 2, 3)]


def test_bond_angle_stats_does_not_shuffle_by_term(spark, zigzag_dir, no_broadcasts):
    stats_df = geometry.bond_angle_stats(spark, zigzag_dir)
    assert not any(
        "term_no" in keys for keys in get_shuffle_keys(get_executed_plan(stats_df))
    )
    assert collect_sorted(stats_df) == [(1, "C", "C", "C", 2, 90, 90, 90)]


def test_cross_chunk_angle_shuffles_only_referenced_chunks(
    spark, zigzag_dir, no_broadcasts
):
    coords = {4_095: (0, 0, 0), 4_096: (1, 0, 0), 4_097: (2, 0, 0), 9_000: (5, 5, 5)}
    angle_atoms = {"ai": 4_096, "aj": 4_097, "ak": 4_098}
    add_rows(
        zigzag_dir,
        job_manifest=[job(3, topology_id=2)],
        structure_atoms=[atom(3, pos, "C", xyz) for pos, xyz in coords.items()],
        topology_atoms=[make_topology_atom(pos, "C", 2) for pos in coords],
        bonded_terms=[{"topology_id": 2, "kind": "angle", "term_no": 1, **angle_atoms}],
    )
    stats_df = geometry.bond_angle_stats(spark, zigzag_dir)
    assert collect_sorted(stats_df) == [
        (1, *"CCC", 2, 90, 90, 90),
        (2, *"CCC", 1, 180, 180, 180),
    ]
    assert (
        count_shuffled_rows(
            stats_df._jdf.queryExecution().executedPlan(), "topology_id", "x"
        )
        == 4
    )


def test_bond_length_quantiles_does_not_shuffle_by_term(
    spark, zigzag_dir, no_broadcasts
):
    quantiles_df = geometry.bond_length_quantiles(spark, zigzag_dir)
    assert not any(
        "term_no" in keys for keys in get_shuffle_keys(get_executed_plan(quantiles_df))
    )
    assert collect_sorted(quantiles_df) == [("C", "C", 6, 1, 1, 1)]


def test_bonds_resolve_both_atoms_in_one_shuffle_join(spark, zigzag_dir, written_plans):
    quantiles_df = geometry.bond_length_quantiles(spark, zigzag_dir)
    assert "BroadcastExchange" not in written_plans[0]
    assert len(get_shuffle_keys(written_plans[0])) == 2
    assert collect_sorted(quantiles_df) == [("C", "C", 6, 1, 1, 1)]


def test_atom_numbers_resolve_consistently_within_and_across_chunks(spark, tmp_path):
    """Atom number 7 matches two atoms; numbers 8 and 20,000 match none."""
    atom_numbers = list(enumerate([1, 5, 9_000, -3, 7, 7]))
    terms = bonds(
        [
            (1, 5),
            (9_000, 1),
            (1, -3),
            (1, 7),
            (9_000, 7),
            (1, 8),
            (20_000, 1),
            (1, None),
        ]
    )
    corpus_dir = add_rows(
        tmp_path,
        job_manifest=[job(1)],
        structure_atoms=[atom(1, pos, "C", (pos * 3, 0, 0)) for pos, _ in atom_numbers],
        topology_atoms=[
            make_topology_atom(pos, "C", atomnr=atomnr)
            for pos, atomnr in atom_numbers * 2
        ],
        bonded_terms=terms * 2,
    )
    rows = collect_sorted(geometry.broken_bonds(spark, corpus_dir), "term_no", "length")
    assert rows == [(1, 3), (2, 6), (3, 9)]


def test_solver_batch_assigns_charges_and_deduplicates_in_one_shuffle(
    spark, sample_dir, written_plans
):
    solver_batch.solver_batch(spark, sample_dir)
    split_plans = (plan.partition("structure_atoms.parquet") for plan in written_plans)
    (post_scan_plan,) = (
        steps for steps, scan, _ in split_plans if scan and "radius#" in steps
    )
    assert get_shuffle_keys(post_scan_plan) == [{"structure_id", "atom_pos"}]


def test_bond_fragments_does_not_broadcast_atoms(spark, zigzag_dir, written_plans):
    fragments_df = topologies.bond_fragments(spark, zigzag_dir)
    assert "BroadcastExchange" not in written_plans[0]
    assert collect_sorted(fragments_df) == [
        (1, atomnr, 1, 4, True) for atomnr in (1, 2, 3, 4)
    ]


def test_core_shell_depth_does_not_broadcast_atoms(spark, zigzag_dir, written_plans):
    depths_df = topologies.core_shell_depth(spark, zigzag_dir)
    assert "BroadcastExchange" not in written_plans[0]
    assert collect_sorted(depths_df) == [(1, 1, 3, 4), (1, 2, 2, 4), (1, 3, 1, 4)]


def test_smallest_rings_does_not_broadcast_atoms(spark, zigzag_dir, written_plans):
    rings_df = topologies.smallest_rings(spark, zigzag_dir)
    assert "BroadcastExchange" not in written_plans[0]
    assert collect_sorted(rings_df) == [
        (1, atomnr, atomnr + 1, None) for atomnr in (1, 2, 3)
    ]


def test_equivalent_atoms_does_not_broadcast_atoms(spark, zigzag_dir, written_plans):
    classes_df = topologies.equivalent_atoms(spark, zigzag_dir)
    assert "BroadcastExchange" not in written_plans[0]
    assert collect_sorted(classes_df, "atomnr", "class_id") == [
        (1, 1),
        (2, 2),
        (3, 2),
        (4, 1),
    ]


def test_topology_ingest_resolves_term_names_once_without_line_column(
    spark, sample_dir, written_plans
):
    ingest.topology_ingest(spark, sample_dir)
    (name_lookup_plan,) = (plan for plan in written_plans if "ai_atom#" in plan)
    assert not re.search(r"\bline#", name_lookup_plan)
