"""Input file contents and expected PQR output for a minimal synthetic particle.

It has two core atoms, a protonated ligand (9), an unprotonated ligand (10) and a water atom.
"""

from tests import build

_NAMES = ["SI1", "O1", *build.LIGAND_NAMES, *build.LIGAND_NAMES[:12]]
_RESIDUES = [("COR", 1)] * 2 + [("APT", 9)] * 13 + [("APT", 10)] * 12
_TYPES = ["SI", "OB"] + [f"{name[0]}X" for name in _NAMES[2:]]
_CHARGES = (
    [0.9, -0.9]
    + [-0.18, 0.09, 0.09, -0.18, 0.09, 0.09, 0.21, 0.05, 0.05, -0.3, 0.33, 0.33, 0.33]
    + [-0.18, 0.09, 0.09, -0.18, 0.09, 0.09, 0.1, 0.09, 0.09, -0.96, 0.34, 0.34]
)


def make_atom_line(
    serial: int, name: str, residue: str, residue_number, record_type: str = "ATOM"
) -> str:
    coordinates = f"{1.25 * serial:8.3f}{-0.5 * serial:8.3f}{10 + serial / 8:8.3f}"
    prefix = f"{record_type:<6}{serial:>5} {name:<4} {residue:<3}  {residue_number:>4}"
    return f"{prefix}    {coordinates}  1.00  0.00          {name[0]:>2}"


PDB = "\n".join(
    ["REMARK made up"]
    + [
        make_atom_line(i, name, *residue)
        for i, (name, residue) in enumerate(zip(_NAMES, _RESIDUES), 1)
    ]
    + [make_atom_line(28, "OW", "SOL", 11, "HETATM"), "END", ""]
)
_ATOMS = "\n".join(
    f"{i} {atom_type} {residue_number} {residue} {name} {i} {charge} 1.0 ; {name[0]}."
    for i, (atom_type, (residue, residue_number), name, charge) in enumerate(
        zip(_TYPES, _RESIDUES, _NAMES, _CHARGES), 1
    )
)
ITP = f"""\
[ atomtypes ]
; any comment is allowed here
SI 14 28.086 0.0 A 0.38 1.25
OB  8 15.999 0.0 A 0.31 6.5e-01

[ moleculetype ]
; Name nrexcl
MINI 3

[ atoms ]
{_ATOMS}
; Total charge : 1.000

[ bonds ]
1 2 1 ; stale
1 3 1 ; stale
1 99 1

[ pairs ]
2 6 1

[angles]
2\t1\t3\t5 109.5 300.0 ; stale

[ dihedrals ]
2 1 3 6 9 ; stale
; impropers
12 9 13 14 4 ; dropped

[ dihedrals ] ; impropers
3 6 9 12 9 ; stale
"""
FORCEFIELD = "# made up\nCOR\tSI\t9.0\t2.1\tU1\nCOR\tOB\t9.0\t1.7\tU2\n\nALA\tHN3\t9.0\t0.5\tHX\n"
FORCEFIELD += "".join(
    f"APT\t{name}\t9.0\t{dict(C=2.175, H=1.32, N=1.85)[name[0]]}\tX\n"
    for name in build.LIGAND_NAMES[:12]
)
PQR = """\
ATOM      1 SI1  COR A     1    1.250  -0.500  10.125  0.9000 2.1000
ATOM      2 O1   COR A     1    2.500  -1.000  10.250 -0.9000 1.7000
ATOM     16 C1   APT B    10   20.000  -8.000  12.000 -0.1800 2.1750
ATOM     17 H11  APT B    10   21.250  -8.500  12.125  0.0900 1.3200
ATOM     18 H12  APT B    10   22.500  -9.000  12.250  0.0900 1.3200
ATOM     19 C2   APT B    10   23.750  -9.500  12.375 -0.1800 2.1750
ATOM     20 H21  APT B    10   25.000 -10.000  12.500  0.0900 1.3200
ATOM     21 H22  APT B    10   26.250 -10.500  12.625  0.0900 1.3200
ATOM     22 C3   APT B    10   27.500 -11.000  12.750  0.1000 2.1750
ATOM     23 H31  APT B    10   28.750 -11.500  12.875  0.0900 1.3200
ATOM     24 H32  APT B    10   30.000 -12.000  13.000  0.0900 1.3200
ATOM     25 N    APT B    10   31.250 -12.500  13.125 -0.9600 1.8500
ATOM     26 HN1  APT B    10   32.500 -13.000  13.250  0.3400 1.3200
ATOM     27 HN2  APT B    10   33.750 -13.500  13.375  0.3400 1.3200
ATOM      3 C1   APT B     9    3.750  -1.500  10.375 -0.1800 2.1750
ATOM      4 H11  APT B     9    5.000  -2.000  10.500  0.0900 1.3200
ATOM      5 H12  APT B     9    6.250  -2.500  10.625  0.0900 1.3200
ATOM      6 C2   APT B     9    7.500  -3.000  10.750 -0.1800 2.1750
ATOM      7 H21  APT B     9    8.750  -3.500  10.875  0.0900 1.3200
ATOM      8 H22  APT B     9   10.000  -4.000  11.000  0.0900 1.3200
ATOM      9 C3   APT B     9   11.250  -4.500  11.125  0.2100 2.1750
ATOM     10 H31  APT B     9   12.500  -5.000  11.250  0.0500 1.3200
ATOM     11 H32  APT B     9   13.750  -5.500  11.375  0.0500 1.3200
ATOM     12 N    APT B     9   15.000  -6.000  11.500 -0.3000 1.8500
ATOM     13 HN1  APT B     9   16.250  -6.500  11.625  0.3300 1.3200
ATOM     14 HN2  APT B     9   17.500  -7.000  11.750  0.3300 1.3200
ATOM     15 HN3  APT B     9   18.750  -7.500  11.875  0.3300    nan
TER
END
"""


def parameters() -> dict[str, list[dict]]:
    """Return the line tables for topology 1 and force field 1."""
    return {
        "itp_lines": build.lines("topology_id", 1, ITP),
        "forcefield_lines": build.lines("forcefield_id", 1, FORCEFIELD),
    }


def structures(texts: dict[int, str]) -> list[dict]:
    return [row for item in texts.items() for row in build.lines("structure_id", *item)]
