"""Reference SQL queries that specify each job's expected output.

A job's spec is ``sql/<job>.sql`` in its package. Specs use the DuckDB dialect and are written for
clarity rather than scale; the tests compare each job's output against its spec. A comment such as
``-- uses: steps, done_visits`` includes other files as common table expressions (CTEs).
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_PLANS_DIR = Path(__file__).parent / "plans"


def has_sql_spec(job: Callable) -> bool:
    return _spec_path(job).exists()


def load_sql_spec(job: Callable) -> str:
    """Return the job's spec as a query over the source tables, with its dependencies as CTEs."""
    return _compose_sql(_spec_path(job))


def _spec_path(job: Callable) -> Path:
    return Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"


def _compose_sql(path: Path) -> str:
    sql = path.read_text(encoding="utf-8")
    dependencies = [
        name for line in _USES_PATTERN.findall(sql) for name in line.split(", ")
    ]
    if not dependencies:
        return sql
    ctes = [
        f"{name} AS MATERIALIZED (\n{_compose_sql(_resolve_dependency(name, path))})"
        for name in dependencies
    ]
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{sql})\n"


def _resolve_dependency(name: str, referencing_path: Path) -> Path:
    sibling_path = referencing_path.with_name(f"{name}.sql")
    return (
        sibling_path
        if sibling_path.exists()
        else next(_PLANS_DIR.rglob(f"sql/{name}.sql"))
    )
