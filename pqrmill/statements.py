"""Load the reference SQL statements that define each job's expected output.

The statements are stored next to the jobs and run on DuckDB over views named after the input
tables. They favour clarity over scalability, and the tests compare job results against them. A
`-- uses: a, b` line declares dependencies on other statements, which become available as CTEs.
"""

import functools
import re
from collections.abc import Iterable
from pathlib import Path


@functools.cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def names() -> list[str]:
    """Return the sorted names of all job statements and their dependencies."""
    return sorted(_find_sql_files())


def _load_with_dependencies(name: str, files: dict[str, Path]) -> dict[str, str]:
    """Return the SQL of a statement and its transitive dependencies, in topological order."""
    sql = files[name].read_text(encoding="utf-8")
    sql_by_name: dict[str, str] = {}
    for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for dependency in line.split(", "):
            sql_by_name |= _load_with_dependencies(dependency, files)
    return sql_by_name | {name: sql}


def load(name: str, extra_files: Iterable[Path] = ()) -> str:
    """Build a self-contained query for a statement. `extra_files` supplies more statements."""
    sql_by_name = _load_with_dependencies(
        name, _find_sql_files() | {path.stem: path for path in extra_files}
    )
    ctes = (f"{table} AS MATERIALIZED (\n{sql})" for table, sql in sql_by_name.items())
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
