"""DuckDB SQL reference implementations of the reports, for validating the Spark jobs against an independent engine.

Each statement is stored in ``sql/NAME.sql`` next to the code it validates, and can reference input tables and
other statements by name. The placeholder ``({NAME})`` inlines another statement as a full subquery, whose table
names resolve in the enclosing scope.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _load_sql_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8").strip()
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of ``name`` in topological order, followed by ``name`` itself."""
    table_refs = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", _load_sql_statements()[name])
    dependencies = [
        dep
        for ref in table_refs
        if ref in _load_sql_statements()
        for dep in _resolve_dependencies(ref)
    ]
    return list(dict.fromkeys([*dependencies, name]))


def list_statement_names() -> list[str]:
    """Return the sorted names of all statements."""
    return sorted(_load_sql_statements())


def build_crosscheck_sql(name: str) -> str:
    """Build a self-contained query for the named statement, with its dependencies as CTEs."""
    ctes = (
        f"{dep} AS MATERIALIZED (\n{_load_sql_statements()[dep]}\n)"
        for dep in _resolve_dependencies(name)
    )
    query = "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
    return re.sub(
        r"\(\{(\w+)\}\)", lambda match: f"({build_crosscheck_sql(match[1])})", query
    )
