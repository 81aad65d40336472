"""Reference implementations of the queries in plain DuckDB SQL.

They favour clarity over scalability, and the tests compare the Spark jobs' output against them.
Each query's statement is stored in the `sql` folder of its package. This folder contains the
shared subqueries that several statements reference by name.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SHARED_SQL_DIR = Path(__file__).parent


def get_sql_statement(query: Callable[..., object]) -> str | None:
    """Return the complete SQL statement for a query function, or None if it has no SQL equivalent."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return with_subqueries(path.read_text(encoding="utf-8")) if path.exists() else None


def with_subqueries(body: str) -> str:
    """Prepend the shared subqueries that a statement references as CTEs.

    A comment `-- Reads <source> as <table>.` redirects them to another table with the same columns.
    """
    aliases = {
        table: f"SELECT * FROM {source}"
        for source, table in re.findall(r"-- Reads (\w+) as (\w+)\.", body)
    }
    ctes = ",\n".join(
        f"{name} AS (\n{sql})"
        for name, sql in (aliases | _resolve_subqueries(body)).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{body})" if ctes else body


def _resolve_subqueries(sql: str) -> dict[str, str]:
    """Recursively collect the shared subqueries that `sql` references, in dependency order."""
    resolved: dict[str, str] = {}
    for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
        path = _SHARED_SQL_DIR / f"{name}.sql"
        if path.exists():
            subquery = path.read_text(encoding="utf-8")
            resolved |= _resolve_subqueries(subquery) | {name: subquery}
    return resolved
