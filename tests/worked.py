"""Small synthetic corpora with hand-computed expected results, covering boundary values and ties.

In these examples, protonated ligands have three atoms and unprotonated ligands have two.
"""

import math
from typing import NamedTuple

from tests import mini
from tests.build import atom, bonds, job, lines, timestamp_at_minute, make_topology_atom

PARTICLE = {"protonated_size": 3, "unprotonated_size": 2}
ON, OFF = "protonated", "unprotonated"
ORIGIN, NOWHERE = (0, 0, 0), (math.nan, None, 0)


class Example(NamedTuple):
    """Input tables and expected rows per job. A results key may list columns after a colon."""

    tables: dict[str, list[dict]]
    results: dict[str, list[tuple]]


def residue(
    structure_id: int, start_pos: int, resname: str, resnr: str, **coords
) -> list[dict]:
    atoms = enumerate(coords.items(), start_pos)
    return [
        atom(structure_id, pos, name, xyz, resname, resnr) for pos, (name, xyz) in atoms
    ]


def make_ligand_template(
    topology_id: int, start_pos: int, resnr: str, *charges: tuple[str, float]
) -> list[dict]:
    return [
        make_topology_atom(
            pos, name, topology_id, resname="APT", resnr=resnr, charge=charge
        )
        for pos, (name, charge) in enumerate(charges, start_pos)
    ]


def radii(forcefield_id: int, *entries: str) -> list[dict]:
    rows = ("{}\t{}\t9\t{}\tT".format(*entry.split()) for entry in entries)
    return lines("forcefield_id", forcefield_id, "\n".join(rows))


def term(kind: str, term_no: int, *atom_numbers: int) -> dict:
    atom_fields = dict(zip(("ai", "aj", "ak", "ah"), atom_numbers))
    return {"topology_id": 1, "kind": kind, "term_no": term_no, **atom_fields}


# The chain A-B-C-D-L, the isolated atom E, and two atoms that share atom number 7.
TERMS_EXAMPLE = Example(
    {
        "job_manifest": [job(1), job(2)],
        "topology_atoms": [
            *(make_topology_atom(pos, name) for pos, name in enumerate("ABCD")),
            make_topology_atom(4, "L", resname="APT"),
            make_topology_atom(5, "E"),
            *(make_topology_atom(pos, "W", atomnr=7, resname="SOL") for pos in (6, 7)),
        ],
        "bonded_terms": [
            *bonds([(1, 2), (2, 3), (3, 4), (4, 5), (2, 1), (6, 6), (6, 9)]),
            term("angle", 1, 3, 2, 1, 99),
            term("angle", 2, 1, 2, 7),
            term("dihedral", 1, 1, 2, 3, 4),
            term("pair", 1, 1, 4),
        ],
        "structure_atoms": [
            *residue(
                1, 0, "COR", "1", A=(0, 1, 0), B=ORIGIN, C=(2.2, 0, 0), D=(2.2, 0, 0.7)
            ),
            *residue(1, 4, "APT", "2", L=(2.2, 0, 1.3)),
            *residue(
                2, 0, "COR", "1", A=(-2, 2, 0), B=ORIGIN, C=(1, 0, 0), D=(1, -1, 0)
            ),
            *residue(2, 4, "APT", "2", L=NOWHERE),
        ],
    },
    {
        "term_names: kind term_no name": [
            ("angle", 1, "C-B-A"),
            *(
                ("bond", *entry)
                for entry in enumerate("A-B B-C C-D D-L B-A E-E".split(), 1)
            ),
            ("dihedral", 1, "A-B-C-D"),
        ],
        "term_defects": [
            (1, "angle", 2, "ambiguous_atom", None),
            (1, "bond", 5, "duplicate", 1),
            (1, "bond", 6, "repeated_atom", None),
            (1, "bond", 7, "unknown_atom", None),
        ],
        "angle_coverage: ai aj ak problem": [
            (1, 2, 7, "unbonded"),
            (2, 3, 4, "unlisted"),
            (3, 4, 5, "unlisted"),
        ],
        "bond_fragments: atomnr fragment fragment_size is_main": [
            *((atomnr, 1, 5, True) for atomnr in (1, 2, 3, 4, 5)),
            (6, 6, 1, False),
            (7, 7, 1, False),
        ],
        "core_shell_depth: atomnr depth nearest_atomnr": [
            *[(1, 4, 5), (2, 3, 5), (3, 2, 5), (4, 1, 5)],
            (6, None, None),
        ],
        "exclusion_pairs: n_bonds ai aj": [
            *[(1, 1, 2), (1, 2, 3), (1, 3, 4), (1, 4, 5)],
            *[(2, 1, 3), (2, 2, 4), (2, 3, 5)],
            *[(3, 1, 4), (3, 2, 5)],
        ],
        "broken_bonds": [
            (1, 4, 4, 5, 0.6, "short"),
            (2, 1, 1, 2, 8**0.5, "long"),
            (2, 5, 2, 1, 8**0.5, "long"),
        ],
        "bond_angle_stats": [(1, "A", "B", "C", 2, 112.5, 90.0, 135.0)],
        "torsion_states": [(1, "A-B-C-D", 1, 1, 0)],
    },
)

CONTACTS_EXAMPLE = Example(
    {
        "structure_atoms": [
            *residue(1, 0, "COR", "1", A=ORIGIN, B=(4.4, 0, 0)),
            *residue(1, 2, "APT", "1", C1=(2.2, 0, 0), N=(20, 0, 0), H=(20, 0, 0.5)),
            *residue(1, 5, "APT", "2", C1=(104.4, 0, 0), N=(28, 0, 0), H=NOWHERE),
            *residue(1, 8, "APT", "3", C1=NOWHERE, N=(36.5, 0, 0), H=NOWHERE),
            *residue(1, 11, "CL", "4", CL=(20, 4, 0)),
            *residue(1, 12, "SOL", "5", OW=(20, 5.2, 0)),
            *residue(1, 13, "SOL", "6", OW=(12, 0, 0)),
            *residue(1, 14, "SOL", "06", OW=(12, 1.1, 0)),
            *residue(2, 0, "APT", "1", C1=ORIGIN),
        ]
    },
    {
        "steric_clashes": [(1, 13, 14, "SOL", "SOL", 1.1)],
        "ligand_anchors": [
            (1, 2, "1", 0, "A", 2.2, True),
            (1, 5, "2", 1, "B", 100.0, False),
            (2, 0, "1", None, None, None, False),
        ],
        "solvent_distance_histogram": [
            (ON, "CL", "CL", 16, 1),
            (ON, "SOL", "OW", 20, 1),
        ],
        "charged_patches": [(1, 3, "1", 3, 2), (1, 6, "2", 3, 2), (1, 9, "3", 9, 1)],
    },
)

# Run 1: structure ID -> (frame number, size of its single ligand, ion-ligand distance).
_FRAMES = {
    0: (1, 3, 9.0),
    1: (1, 3, 4.0),
    2: (3, 3, 4.0),
    3: (5, 1, 4.1),
    4: (6, 2, 1.0),
}
RUNS_EXAMPLE = Example(
    {
        "job_manifest": [
            *(
                job(n, run_id=1, frame_no=frame_no)
                for n, (frame_no, _, _) in _FRAMES.items()
            ),
            *(job(100 + n, run_id=2, frame_no=n) for n in range(11)),
        ],
        "structure_atoms": [
            *(
                atom(n, pos, name, ORIGIN, "APT")
                for n, (_, ligand_size, _) in _FRAMES.items()
                for pos, name in enumerate(["N", "C1", "H"][:ligand_size])
            ),
            *(
                atom(n, 5, "CL", (x, 0, 0), "CL", "9")
                for n, (_, _, x) in _FRAMES.items()
            ),
            *(atom(100 + n, 0, "A", ORIGIN) for n in range(11)),
        ],
    },
    {
        "protonation_transitions": [(1, "1", 3, 2, 1, 2)],
        "ion_residence": [(1, "9", "1", 1, 3, 2), (1, "9", "1", 6, 6, 1)],
        "frame_sample: structure_id n_protonated weight": [
            *[(1, 1, 2.0), (3, 0, 2.0)],
            *[(100, 0, 5.5), (110, 0, 5.5)],
        ],
        "restart_frame_audit": [(0, 1, 1, 1, 1, False)],
    },
)

# These inputs are intentionally malformed.
_ITP = """\
stray
[ moleculetype ]
; Total
MOL 3
[atomtypes]
SI 14 28.0 0 A 0.5 1e-1
U 1 1.0 0 A 0.5 0.25
[ atoms ]
1 SI 1 COR A 1 0.5 28.001 ; Si.
2 SI 1 COR B 1 nan 28.0 ; Si
3 O 1 COR C 1 0.501 16.0 ; O
; Total charge : 1
[ bonds ]
; ai aj typ cmt name
; ai aj funct r k name
; ai aj typ cmt name
1 2 1
#include x
3 1 5 ; stale"""
_FORCEFIELD = "A\tB\t1\t2\tC\tx\nA\tB\n#\n \nD\tE\t3\t4\tF"
_ATOM = mini.make_atom_line(1, "O1", "COR", 1)
_PDB = [
    _ATOM[:53],
    _ATOM.replace("  -0.500", "1000.000"),
    mini.make_atom_line(2, "OW", "SOL", 2, "HETATM")[:54],
    "END",
]
_PDB_LINES = mini.structures({1: "\n".join(_PDB), 2: "TER\nEND", 3: "ENDMDL"})
TEXT_EXAMPLE = Example(
    {
        "itp_lines": lines("topology_id", 1, _ITP),
        "pdb_lines": [row for row in _PDB_LINES if row["line"] != "TER"],
        "forcefield_lines": lines("forcefield_id", 1, _FORCEFIELD),
    },
    {
        "molecules_scan": [(1, 4, "MOL", 3)],
        "atom_types_scan": [
            (1, 6, "SI", 14, 28.0, 0.0, "A", 0.5, 0.1),
            (1, 7, "U", 1, 1.0, 0.0, "A", 0.5, 0.25),
        ],
        "topology_atoms_scan": [
            (1, 0, 1, "SI", "1", "COR", "A", 1, 0.5, 28.001, "Si"),
            (1, 2, 3, "O", "1", "COR", "C", 1, 0.501, 16.0, "O"),
        ],
        "bonded_terms_scan": [(1, "bond", 2, 3, 1, None, None, 5, ";", "C-A")],
        "topology_header_check": [
            (1, 3, "moleculetype", "Total"),
            (1, 16, "bonds", "ai aj typ cmt name"),
        ],
        "declared_charge_audit": [(1, 1.001, 1.0, "agrees")],
        "atom_type_audit": [
            (1, "O", 1, 0, 0, "undefined"),
            (1, "SI", 1, 1, 0, "ok"),
            (1, "U", 0, 1, 0, "unused"),
        ],
        "ingest_rejects: source line_no reason": [
            ("ff", 2, "too_short"),
            ("itp", 10, "bad_number"),
            ("itp", 17, "unknown_atom"),
            ("pdb", 1, "too_short"),
        ],
        "structure_ingest": [
            (1, 1, "ATOM", 1, "O1", "COR", "1", 1.25, 1000.0, 10.125, 1.0, 0.0, "O"),
            (1, 2, "HETATM", 2, "OW", "SOL", "2", 2.5, -1.0, 10.25, None, None, ""),
        ],
        "record_length_check": [(1, 1, 53)],
        "shifted_layout_audit": [
            (1, 2, "changed", 1.25, 1000.0, 10.125, 1.2501, 0.0, 10.125)
        ],
        "forcefield_ingest": [
            (1, 1, "A", "B", 1.0, 2.0, "C"),
            (1, 5, "D", "E", 3.0, 4.0, "F"),
        ],
        "forcefield_until_blank": [(1, 1, "A", "B", 1.0, 2.0, "C")],
        "stream_structure_ingest: line_no atom_name sent_at": [
            (2, "O1", timestamp_at_minute(2)),
            (3, "OW", timestamp_at_minute(3)),
        ],
        "stream_ingest_quality": [(timestamp_at_minute(0), 6, 3, 3, 1, 1)],
        "stream_file_progress": [
            (1, 4, 0, 4, "complete", timestamp_at_minute(1), timestamp_at_minute(4)),
            (2, 1, 1, 2, "holes", timestamp_at_minute(2), timestamp_at_minute(2)),
            (3, 1, 0, None, "open", timestamp_at_minute(1), timestamp_at_minute(1)),
        ],
    },
)

TAGS_EXAMPLE = Example(
    {"itp_lines": lines("topology_id", 1, "x\n [ Atoms\n\n\t; a ... ;b\n[] ]\n#if 1")},
    {
        "topology_line_tags": [
            (1, 1, None, 0, "data", "x"),
            (1, 2, "Atoms", 1, "header", "[ Atoms"),
            (1, 4, "Atoms", 1, "comment", "a ;b"),
            (1, 5, "", 2, "header", "[] ]"),
            (1, 6, "", 2, "directive", "#if 1"),
        ]
    },
)


def make_file_event(path: str, size: int | None, minute: int) -> dict:
    return {
        "file_path": path,
        "size_bytes": size,
        "modified_at": timestamp_at_minute(minute),
    }


def edit(change_id: int, structure_id: int, kind: str, minute: int) -> dict:
    ids = {"change_id": change_id, "structure_id": structure_id, "topology_id": 9}
    return {**ids, "change_kind": kind, "changed_at": timestamp_at_minute(minute)}


_SHARED_FILES = {"itp_file": "t.itp", "ff_file": "f.DAT"}
MANIFEST_EXAMPLE = Example(
    {
        "job_manifest": [
            job(1, pdb_file="./r.1/a.pdb", note='"v1.2" and ""', **_SHARED_FILES),
            job(2, pdb_file="./r.1/a", note='é"\n"x"', **_SHARED_FILES),
            job(3, **_SHARED_FILES),
        ],
        "file_listing": [
            *(
                make_file_event("./r.1/a.pdb", size, minute)
                for size, minute in [(0, 1), (5, 2), (5, 3), (0, 4)]
            ),
            *(make_file_event("t.itp", size, -5) for size in (0, 7, None)),
            make_file_event("f.DAT", 1, 1),
        ],
        "manifest_changes": [
            edit(2, 1, "delete", 5),
            edit(1, 1, "upsert", 5),
            edit(3, 2, "upsert", -1),
            edit(4, 2, "purge", 9),
            edit(5, 3, "upsert", 0),
        ],
    },
    {
        "manifest_outputs": [
            (1, "./r.1/a.pqr", 2),
            (2, "./r.1/a.pqr", 2),
            (3, None, 0),
        ],
        "extract_quoted": [(1, 1, "v1.2"), (1, 2, ""), (2, 1, "x")],
        "clean_labels": [(1, "v1_2_and", "v12_and"), (2, "x", "x"), (3, None, None)],
        "manifest_audit: structure_id role problem": [
            (1, "pdb", "empty"),
            (2, "pdb", "missing"),
            (2, "pdb", "wrong_extension"),
            (3, "pdb", "no_path"),
        ],
        "manifest_merge": [
            (2, 1, 1, timestamp_at_minute(0), "kept"),
            (3, 9, None, timestamp_at_minute(0), "updated"),
        ],
        "stream_manifest_state": [
            (1, 2, timestamp_at_minute(5), True, None, None, 2),
            (2, 3, timestamp_at_minute(-1), False, 9, None, 1),
            (3, 5, timestamp_at_minute(0), False, 9, None, 1),
        ],
        "stream_input_readiness": [(1, timestamp_at_minute(2), 120_000_000)],
    },
)
