"""Tests for bond network jobs, using one synthetic topology with edge-case rows."""

import math

import pytest

from pqrmill.plans import geometry, topologies
from tests import build
from tests.build import add_rows, atom, job, collect_sorted

BOX_EDGE = 10.0
# Ring 1-2-3-4 with side chain 1-5-6 and isolated atoms 7 and 8; the last row duplicates number 6.
ATOM_NUMBERS = [1, 2, 3, 4, 5, 6, 7, 8, 6]
BONDS = [(1, 2), (2, 3), (3, 4), (4, 1), (1, 5), (5, 6), (2, 1), (7, 7), (8, 99)]
UNWRAPPED_COORDINATES = [
    (9.0, 9.0, 0.0),
    (10.5, 9.0, 0.0),
    (10.5, 10.5, 0.0),
    (9.0, 10.5, 0.0),
    (9.0, 9.0, -1.0),
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    charges = [0.0, 0.1, math.nan, 0.4, None, 0.2, 0.0, math.inf, 0.9]
    rows = [
        build.make_topology_atom(pos, "A", atomnr=atom_number, charge=charge)
        for pos, (atom_number, charge) in enumerate(zip(ATOM_NUMBERS, charges))
    ]
    wrapped = [
        [coord % BOX_EDGE for coord in point] for point in UNWRAPPED_COORDINATES
    ] + [(0, 0, 0)] * 4
    return add_rows(
        tmp_path_factory.mktemp("network"),
        topology_atoms=rows * 2,
        bonded_terms=build.bonds(BONDS) * 2,
        job_manifest=[job(1, box_edge=BOX_EDGE), job(2, box_edge=math.nan)],
        structure_atoms=[
            atom(n, i, "A", point) for n in (1, 1, 2) for i, point in enumerate(wrapped)
        ],
    )


def test_only_ring_bonds_have_a_ring_size(spark, data_dir):
    rings = collect_sorted(
        topologies.smallest_rings(spark, data_dir), "ai", "aj", "ring_size"
    )
    assert rings == [
        (1, 2, 4),
        (1, 4, 4),
        (1, 5, None),
        (2, 3, 4),
        (3, 4, 4),
        (5, 6, None),
    ]


def test_unwrapping_restores_original_coordinates(spark, data_dir):
    atoms = collect_sorted(geometry.unwrap_molecules(spark, data_dir))
    assert atoms == [
        (1, pos, 0, *point, pos > 0) for pos, point in enumerate(UNWRAPPED_COORDINATES)
    ]


def test_bond_listed_twice_is_counted_twice_in_quantiles(spark, data_dir):
    quantiles = geometry.bond_length_quantiles(spark, data_dir)
    assert collect_sorted(quantiles) == [("A", "A", 12, 8.5, 8.5, 9.0)]
