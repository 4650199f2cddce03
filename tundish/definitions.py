"""Reference SQL definitions that the tests compare job results against.

A definition is a DuckDB query in the ``sql`` directory of the job's package. It expresses the
expected result as directly as possible, ignoring scalability. A ``-- uses: a, b as c`` line
includes other definitions as CTEs, each of which is also visible to the ones after it.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _find_sql_files() -> dict[str, Path]:
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def list_definition_names() -> list[str]:
    """Return the names of all definitions."""
    return list(_find_sql_files())


def build_definition_sql(name: str) -> str:
    """Build one SQL statement for the definition ``name``, inlining its dependencies as CTEs."""
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    dependencies = [
        entry.split()
        for line in _USES_PATTERN.findall(sql)
        for entry in line.split(",")
    ]
    if not dependencies:
        return sql
    ctes = ",\n".join(
        f"{tokens[-1]} AS (\n{build_definition_sql(tokens[0])}\n)"
        for tokens in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql}\n)"
