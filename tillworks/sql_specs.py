"""Reference SQL specs for the queries, run in DuckDB against views named after the input tables.

Specs are written for clarity, not speed, and live in the `sql` folder next to each query. The tests compare
every query with its spec. A file that starts with `-- uses: a, b` can reference those files as CTEs.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def _read_sql(name: str) -> str:
    return _SQL_FILES[name].read_text(encoding="utf-8")


def _resolve_dependencies(sql: str) -> list[str]:
    """Return a statement's transitive dependencies in topological order."""
    header = re.match(r"-- uses: (.+)", sql)
    direct_deps = header[1].split(", ") if header else []
    return list(
        dict.fromkeys(
            name
            for dep in direct_deps
            for name in [*_resolve_dependencies(_read_sql(dep)), dep]
        )
    )


def inline_dependencies(sql: str, name: str = "result") -> str:
    """Return the statement with its dependencies inlined as CTEs."""
    ctes = {dep: _read_sql(dep) for dep in _resolve_dependencies(sql)} | {name: sql}
    return (
        "WITH "
        + ",\n".join(f"{alias} AS (\n{body})" for alias, body in ctes.items())
        + f"\nSELECT * FROM {name}"
    )


def has_spec(name: str) -> bool:
    """Return whether the named query has a SQL spec."""
    return name in _SQL_FILES


def spec_sql(name: str) -> str:
    """Return the self-contained SQL spec for the named query."""
    return inline_dependencies(_read_sql(name), name)
