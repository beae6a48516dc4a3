"""Helpers for comparing a job's result with that of its reference SQL statement."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pqrmill import statements
from pqrmill.sources.schemas import SCHEMAS


def connect(data_dir) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `data_dir`."""
    conn = duckdb.connect()
    conn.execute("SET TimeZone = 'UTC'")
    for table in SCHEMAS:
        path = Path(data_dir, f"{table}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(files)).create_view(table)
    return conn


def run_statement(name: str, data_dir) -> pa.Table:
    return connect(data_dir).sql(statements.load(name)).to_arrow_table()


def _sort_table(table: pa.Table) -> pa.Table:
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in fields])


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-8
) -> None:
    """Assert that the tables have the same columns, types and rows, ignoring row order."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in actual.schema.names:
        left, right = actual[name], expected[name]
        if pa.types.is_floating(left.type):
            is_equal = np.isclose(
                left, right, rtol=tolerance, atol=tolerance, equal_nan=True
            )
        else:
            is_equal = np.array(pc.equal(left, right).fill_null(True), bool)
        mismatches = np.flatnonzero(
            ~is_equal | (np.array(left.is_null()) != np.array(right.is_null()))
        )
        assert not len(mismatches), (
            f"{len(mismatches)} rows differ in {name}: got {actual.take(mismatches[:2]).to_pylist()}, "
            f"expected {expected.take(mismatches[:2]).to_pylist()}"
        )
