"""Reference SQL for the queries, in DuckDB's dialect, used to validate the Spark results.

Each statement is stored in `sql/<name>.sql` next to its query's code. A statement that selects
from others declares those dependencies in a comment: `-- builds on: first, second`.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_DEPENDENCY_PREFIX = "-- builds on:"


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    """Return whether a reference SQL statement exists for `name`."""
    return name in _find_sql_files()


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement over the source tables for the default report month."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _resolve_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> dict[str, str]:
    """Return the SQL for `name` and its transitive dependencies, in dependency order."""
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    dependencies: dict[str, str] = {}
    for line in sql.splitlines():
        if line.startswith(_DEPENDENCY_PREFIX):
            for dependency in line.removeprefix(_DEPENDENCY_PREFIX).split(","):
                dependencies |= _resolve_dependencies(dependency.strip())
    return dependencies | {name: sql}
