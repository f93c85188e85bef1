"""Reference SQL specs for validating query results with DuckDB.

Each `NAME.sql` is stored next to the code it describes and favors clarity over speed. It references
extracts and other specs by name, and declares the specs it depends on in a `-- uses:` line.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def statements() -> dict[str, str]:
    """Return the SQL text of every spec in the package, keyed by name."""
    files = sorted(Path(__file__).parent.rglob("*.sql"))
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def build_spec_query(name: str) -> str:
    """Build a single query for the spec `name`, with its dependencies as CTEs."""
    ctes = [
        f"{spec} AS (\n{statements()[spec]})"
        for spec in dict.fromkeys(_resolve_dependencies(name))
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    deps = [
        dep.strip()
        for line in _USES_PATTERN.findall(statements()[name])
        for dep in line.split(",")
    ]
    return [spec for dep in deps for spec in _resolve_dependencies(dep)] + [name]
