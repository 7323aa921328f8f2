"""Reference SQL for job results, run in DuckDB against views named after the input tables.

Each definition expresses a job's output as directly as possible, regardless of performance; tests validate the job
against it. Logic shared by several definitions lives in `plans/sql/views`.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_VIEWS_DIR = Path(__file__).parent / "plans" / "sql" / "views"


def get_sql_definition(job: Callable) -> str | None:
    """Return a self-contained query for the job with default settings, or None if it has no SQL equivalent."""
    path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    if not path.exists():
        return None
    statement = path.read_text(encoding="utf-8")
    ctes = ",\n".join(
        f"{name} AS (\n{view_sql})"
        for name, view_sql in _resolve_view_dependencies(statement).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})" if ctes else statement


def _resolve_view_dependencies(statement: str) -> dict[str, str]:
    """Recursively collect the shared views that a statement references, in dependency order."""
    views: dict[str, str] = {}
    for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", statement):
        path = _VIEWS_DIR / f"{name}.sql"
        if path.exists():
            view_sql = path.read_text(encoding="utf-8")
            views |= _resolve_view_dependencies(view_sql) | {name: view_sql}
    return views
