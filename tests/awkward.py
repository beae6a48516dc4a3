"""An edge-case corpus that satisfies the table contracts but is otherwise malformed.

All corruption is deliberate and synthetic. Line numbers and atom positions are spread far apart,
so that even a small file spans many of the chunks into which long files are split.
"""

import math
import random

from tests.build import add_rows, read_rows

ID_MULTIPLIER = 701
NUMBERS = "-0.000 0.0005 -0.0004 0.0625 1e2 +.5 7. 1.5d 0x1p3 1e999 ٣".split()
CHARGES = [
    "0.00005",
    "-0.00005",
    "0.00015",
    "0.99995",
    "1e23",
    "+1",
    "0.03125",
    "123456.78905",
]
TOPOLOGY_LINES = [
    "[",
    "[]",
    " [ bonds",
    "[ dihedrals ] ; impropers",
    "# impropers",
    "impropers",
    ";impropers",
    ";",
    "...",
    "; Total",
    "; ai aj funct r k name",
    "; ai aj typ cmt name",
    "\t; Total charge : 1e0",
    "1 2 1\u2028",
    "+1 02 3 4 5",
    "1 1 1 1 1",
    "\u00a0",
]
FORCEFIELD_LINES = [
    "",
    " \t ",
    "x",
    "é",
    "\tAPT\tN\t 0 \t 1.5 \tT",
    "APT\t\t0\t1.1\tT",
    "a\tb\t0\t1\t",
]
PATHS = [None, "", ".", "a.b/c", ".pdb", "a.pdb\n", "ü 1.PDB", "a..pdb", "dir.pdb/"]
NOTES = [None, "", '"', '""""', '"a\nb" "c"', '"a\u2028b"', "_", "é.é", "𝒳1𝒳2", "a\n"]
NAMES = ["", " ", "N", "C1", "é", "𝒳", "LONGNAME"]
RESIDUE_NUMBERS = ["", "07", "+7", "-3", "7\n", "٣", "9" * 18, "9" * 19, "～", "𝒳"]
COORDINATES = [None, math.nan, math.inf, -math.inf, -0.0, 0.0005, 12345.6785, -4e6]
KEYS = {
    "job_manifest": ["structure_id"],
    "manifest_changes": ["change_id"],
    "file_listing": ["file_path", "size_bytes", "modified_at"],
    "pdb_lines": ["structure_id", "line_no"],
    "itp_lines": ["topology_id", "line_no"],
    "forcefield_lines": ["forcefield_id", "line_no"],
    "naming_files": ["forcefield_id"],
    "structure_atoms": ["structure_id", "atom_pos"],
    "topology_atoms": ["topology_id", "atom_pos"],
    "bonded_terms": ["topology_id", "kind", "term_no"],
}
# Per table and column: (fraction of rows to modify, replacement values).
REPLACEMENTS = {
    "job_manifest": {
        "topology_id": (0.03, [None, 1, 2, -1]),
        "forcefield_id": (0.03, [None, 2, -1]),
        "run_id": (0.05, [None, 1, -1]),
        "frame_no": (0.1, [None, 0, -5, 2**62]),
        "ph": (0.05, [None, math.nan, math.inf, -0.0, 0.0]),
        "box_edge": (0.05, [None, math.nan, 0.0, -1.0, 2.0]),
        "pdb_file": (0.1, PATHS),
        "ff_file": (0.03, PATHS),
        "note": (0.2, NOTES),
    },
    "manifest_changes": {"change_kind": (0.1, [None, "", "Delete", "delete"])},
    "file_listing": {
        "size_bytes": (0.1, [None, 0, -1]),
        "file_path": (0.03, PATHS[1:]),
    },
    "itp_lines": {"line": (0.004, TOPOLOGY_LINES)},
    "forcefield_lines": {"line": (0.01, FORCEFIELD_LINES)},
    "structure_atoms": {
        "atom_id": (0.002, [None, 1, -1, 10**15]),
        "atom_name": (0.002, NAMES),
        "residue_name": (0.001, ["", "COR", "APT", "CL", "COR "]),
        "residue_number": (0.003, RESIDUE_NUMBERS),
        "x": (0.002, COORDINATES),
        "z": (0.002, COORDINATES),
        "occupancy": (0.01, COORDINATES),
    },
    "topology_atoms": {
        "atomnr": (0.005, [1, 2, -1]),
        "atomname": (0.001, NAMES),
        "atomtype": (0.01, NAMES),
        "charge": (0.03, [None, math.nan, math.inf, -0.0, 0.00005, 0.00015]),
        "element": (0.01, [None, ""]),
    },
    "bonded_terms": {
        "ai": (0.003, [1, 2, -1]),
        "ak": (0.005, [None, 1]),
        "ah": (0.005, [None, 2]),
    },
}


def _corrupt_structure_line(line: str, rng: random.Random) -> str:
    start = rng.choice([30, 38, 46])
    return rng.choice(
        [
            line[:start] + rng.choice(NUMBERS).rjust(8) + line[start + 8 :],
            line[:start] + rng.choice(NUMBERS[:7]).ljust(8, "\t") + line[start + 8 :],
            line[:12] + " 𝒳é " + line[16:],
            line[: rng.choice([53, 54, 55, 77])],
            "\tEND ",
        ]
    )


def _corrupt_row(table: str, row: dict, rng: random.Random) -> dict:
    for column, (fraction, values) in REPLACEMENTS.get(table, {}).items():
        if rng.random() < fraction:
            row[column] = rng.choice(values)
    if table == "pdb_lines" and rng.random() < 0.006:
        row["line"] = _corrupt_structure_line(row["line"], rng)
    if table == "itp_lines" and " COR " in row["line"] and rng.random() < 0.03:
        tokens = row["line"].split()
        row["line"] = " ".join([*tokens[:6], rng.choice(CHARGES), *tokens[7:]])
    if "atom_pos" in row:
        row["atom_pos"] = (row["atom_pos"] - 20) * ID_MULTIPLIER
    if "line_no" in row and (table != "pdb_lines" or row["structure_id"] % 2):
        row["line_no"] = (row["line_no"] - 20) * ID_MULTIPLIER
    return row


def write_corpus(source_dir: str, output_dir, seed: int = 1) -> str:
    rng = random.Random(seed)
    for table, key_columns in KEYS.items():
        rows_by_key = {
            tuple(row[name] for name in key_columns): row
            for row in read_rows(source_dir, table)
        }
        rows = [_corrupt_row(table, row, rng) for row in rows_by_key.values()]
        if table not in ("job_manifest", "naming_files"):
            rows += rng.choices(rows, k=len(rows) // 10) + [rng.choice(rows)] * (
                len(rows) // 2
            )
        rng.shuffle(rows)
        add_rows(output_dir, **{table: rows})
    return str(output_dir)
