"""Reference SQL definitions of the query results, run in DuckDB against the raw tables.

Each package stores one ``<name>.sql`` file per result in its ``sql`` directory. They favour
readability over performance, and the tests validate the Spark jobs against them. A statement
declares its dependencies in lines such as ``-- uses: first, second as other_name``.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def _resolve_dependencies(reference: str) -> dict[str, str]:
    name, _, alias = reference.partition(" as ")
    statement = _SQL_FILES[name].read_text(encoding="utf-8")
    dependencies: dict[str, str] = {}
    for line in _USES_PATTERN.findall(statement):
        for dependency in line.split(", "):
            dependencies |= _resolve_dependencies(dependency)
    return dependencies | {alias or name: statement}


def has_sql_definition(name: str) -> bool:
    """Check whether the result has a SQL definition. Model outputs and estimates cannot have one."""
    return name in _SQL_FILES


def build_sql(name: str) -> str:
    """Build a self-contained query for the named result. The raw tables must exist as views."""
    ctes = ",\n".join(
        f"{alias} AS (\n{sql})" for alias, sql in _resolve_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
