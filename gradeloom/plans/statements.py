"""DuckDB SQL reference implementations of the queries, over views named after the input tables.

The SQL favours readability over scalability, and the tests compare every exact query with its
reference statement. A file declares its dependencies in lines like ``-- uses: one, another``.
"""

from __future__ import annotations

from graphlib import TopologicalSorter
from importlib import resources

_USES_PREFIX = "-- uses:"


def duckdb_statement(name: str) -> str:
    """Return the statement in ``sql/<name>.sql`` with its transitive dependencies as CTEs."""
    sql_by_name = {}
    dependencies = {}
    pending = [name]
    while pending:
        current = pending.pop()
        if current not in sql_by_name:
            dependencies[current], sql_by_name[current] = _read_statement(current)
            pending += dependencies[current]
    cte_names = TopologicalSorter(dependencies).static_order()
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql_by_name[cte_name]})" for cte_name in cte_names
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _read_statement(name: str) -> tuple[list[str], str]:
    sql = (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
    dependency_lines = (
        line.removeprefix(_USES_PREFIX)
        for line in sql.splitlines()
        if line.startswith(_USES_PREFIX)
    )
    return [
        dependency.strip()
        for line in dependency_lines
        for dependency in line.split(",")
    ], sql
