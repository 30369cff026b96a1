"""Independent DuckDB SQL reference implementations of the queries, run on the input tables.

Each ``<name>.sql`` file in the package contains one SELECT. A ``-- uses: a, b`` header declares the
other files it references as tables. A ``-- order_lines: c`` header overrides the order lines table
with the result of file ``c``, for both the query and its dependencies.
"""

import re
from functools import cache
from pathlib import Path


def build_statement(name: str) -> str:
    """Build the full SQL statement for a file, with its dependencies inlined as CTEs."""
    ctes = [
        f"{dep} AS (\n{_build_query_body(dep)})" for dep in _resolve_dependencies(name)
    ]
    ctes.append(f"{name} AS (\n{_read_sql_files()[name]})")
    overrides = _parse_header_list(name, "order_lines")
    if not overrides:
        return _select_with_ctes(name, ctes)
    subquery = _select_with_ctes(name, [f"order_lines AS (FROM {overrides[0]})", *ctes])
    return _select_with_ctes(
        f"({subquery})", [f"{overrides[0]} AS ({build_statement(overrides[0])})"]
    )


def has_statement(name: str) -> bool:
    """Return whether a SQL file with this name exists."""
    return name in _read_sql_files()


@cache
def _read_sql_files() -> dict[str, str]:
    package_dir = Path(__file__).parents[1]
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in package_dir.rglob("*.sql")
    }


def _parse_header_list(name: str, header: str) -> list[str]:
    match = re.search(rf"^-- {header}: (.*)$", _read_sql_files()[name], re.MULTILINE)
    return match.group(1).split(", ") if match else []


def _resolve_dependencies(name: str) -> list[str]:
    """Return a file's transitive dependencies in topological order."""
    deps = []
    for dep in _parse_header_list(name, "uses"):
        deps += (
            [dep]
            if _parse_header_list(dep, "order_lines")
            else [*_resolve_dependencies(dep), dep]
        )
    return list(dict.fromkeys(deps))


def _build_query_body(name: str) -> str:
    """Return a file's SQL, inlining its own dependencies if it overrides ``order_lines``."""
    return (
        build_statement(name)
        if _parse_header_list(name, "order_lines")
        else _read_sql_files()[name]
    )


def _select_with_ctes(source: str, ctes: list[str]) -> str:
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {source}"
