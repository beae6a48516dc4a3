"""Builders for small test inputs. All molecules here are synthetic."""

import uuid
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from pqrmill.sources.schemas import SCHEMAS, get_column_types

ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}
LIGAND_NAMES = "C1 H11 H12 C2 H21 H22 C3 H31 H32 N HN1 HN2 HN3".split()


def timestamp_at_minute(minutes: float) -> datetime:
    return datetime(2025, 1, 1, tzinfo=timezone.utc) + timedelta(minutes=minutes)


def add_rows(folder, **tables: list[dict]) -> str:
    """Append one Parquet file to each named corpus table; missing columns are null."""
    for table, rows in tables.items():
        fields = get_column_types(SCHEMAS[table]).items()
        schema = pa.schema([(name, ARROW_TYPES[dtype]) for name, dtype in fields])
        path = Path(folder, f"{table}.parquet")
        path.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            pa.Table.from_pylist(rows, schema), path / f"{uuid.uuid4().hex}.parquet"
        )
    return str(folder)


def read_rows(folder, table: str) -> list[dict]:
    """Read the rows of an input table, or of the latest version of a result table."""
    path = max(Path(folder, table).glob("v*"), default=Path(folder, f"{table}.parquet"))
    return pq.read_table(path).to_pylist()


def read_tuples(folder, table: str, *columns: str) -> list[tuple]:
    return [tuple(row[name] for name in columns) for row in read_rows(folder, table)]


def sort_nulls_first(rows) -> list[tuple]:
    """Sort tuples with nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_sorted(df, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as sorted tuples."""
    return sort_nulls_first(
        map(tuple, (df.select(*columns) if columns else df).collect())
    )


def job(structure_id: int, **overrides) -> dict:
    defaults = {
        "topology_id": 1,
        "forcefield_id": 1,
        "submitted_at": timestamp_at_minute(0),
    }
    return {"structure_id": structure_id, **defaults, **overrides}


def atom(
    structure_id, pos, name, point, residue="COR", number="1", **overrides
) -> dict:
    return {
        "structure_id": structure_id,
        "atom_pos": pos,
        "records": "ATOM",
        "atom_id": pos + 1,
        "atom_name": name,
        "residue_name": residue,
        "residue_number": number,
        **dict(zip("xyz", point)),
        **overrides,
    }


def make_topology_atom(pos: int, name: str, topology_id: int = 1, **overrides) -> dict:
    defaults = {
        "atomnr": pos + 1,
        "atomtype": name,
        "resnr": "1",
        "resname": "COR",
        "charge": 0.0,
    }
    return {
        "topology_id": topology_id,
        "atom_pos": pos,
        "atomname": name,
        **defaults,
        **overrides,
    }


def bonds(pairs, topology_id: int = 1) -> list[dict]:
    return [
        {
            "topology_id": topology_id,
            "kind": "bond",
            "term_no": term_no,
            "ai": ai,
            "aj": aj,
        }
        for term_no, (ai, aj) in enumerate(pairs, 1)
    ]


def lines(key_column: str, file_id: int, text: str) -> list[dict]:
    return [
        {
            key_column: file_id,
            "line_no": line_no,
            "line": line,
            "sent_at": timestamp_at_minute(line_no),
        }
        for line_no, line in enumerate(text.splitlines(), 1)
    ]
