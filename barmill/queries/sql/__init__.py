"""DuckDB SQL reference implementations of the queries, used by the tests to verify results.

``<query>.sql`` references the input tables by name. Shared CTEs are defined in
``shared/<cte>.sql`` and are included when a statement selects from them by name.
``partial`` holds statements for the deterministic columns of queries that also return model output.
"""

from __future__ import annotations

import re
from importlib.resources import files


def load_statements(*path_parts: str) -> dict[str, str]:
    """Load each query's SQL statement and prepend the shared CTEs it depends on."""
    shared_ctes = _read_sql_files("shared")
    return {
        name: _prepend_ctes(sql, shared_ctes)
        for name, sql in _read_sql_files(*path_parts).items()
    }


def _read_sql_files(*path_parts: str) -> dict[str, str]:
    sql_paths = (
        path
        for path in files(__name__).joinpath(*path_parts).iterdir()
        if path.name.endswith(".sql")
    )
    return dict(
        sorted(
            (path.name.removesuffix(".sql"), path.read_text("utf-8"))
            for path in sql_paths
        )
    )


def _prepend_ctes(statement: str, shared_ctes: dict[str, str]) -> str:
    ctes: dict[str, str] = {}

    def add_referenced_ctes(sql: str) -> None:
        for name in re.findall(r"(?:FROM|JOIN) (\w+)", sql):
            if name in shared_ctes and name not in ctes:
                add_referenced_ctes(shared_ctes[name])
                ctes[name] = f"{name} AS (\n{shared_ctes[name]})"

    add_referenced_ctes(statement)
    return (
        f"WITH {', '.join(ctes.values())}\nSELECT * FROM (\n{statement})"
        if ctes
        else statement
    )
