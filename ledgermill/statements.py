"""Reference SQL for validating job output on another engine.

A job's reference query is the DuckDB file ``<job>.sql`` next to its code. A ``-- uses: a, b`` line includes the
files ``a.sql`` and ``b.sql`` as CTEs.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_statement(name: str) -> bool:
    """Return whether the job ``name`` has a reference query."""
    return name in _files()


def statement(name: str) -> str:
    """Return the self-contained SQL for the job ``name``. It expects views named after the tables."""
    sql = _files()[name].read_text(encoding="utf-8")
    uses_match = re.search("^-- uses: (.+)$", sql, re.MULTILINE)
    if uses_match is None:
        return sql
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{statement(cte_name)})"
        for cte_name in uses_match[1].split(", ")
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})\n"
