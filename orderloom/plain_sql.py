"""DuckDB SQL reference implementations of the jobs, for cross-checking on small datasets.

Each statement is stored in the ``sql`` folder of its job's package. It references the input tables,
and any statements listed on its ``-- uses:`` line, by name.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _load_statements() -> dict[str, str]:
    paths = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {path.stem: path.read_text("utf-8") for path in paths}


def statement_names() -> list[str]:
    """Return all statement names. A statement computing a job's full result shares its name."""
    return list(_load_statements())


def _resolve_dependencies(name: str) -> list[str]:
    """Return a statement's transitive dependencies in topological order."""
    direct_deps = " ".join(
        re.findall(r"^-- uses:(.*)$", _load_statements()[name], re.MULTILINE)
    ).split()
    return list(
        dict.fromkeys(
            dep
            for direct_dep in direct_deps
            for dep in (*_resolve_dependencies(direct_dep), direct_dep)
        )
    )


def statement(name: str) -> str:
    """Return the named statement as a self-contained query with its dependencies as CTEs."""
    ctes = [
        f"{dep} AS MATERIALIZED (\n{_load_statements()[dep]})"
        for dep in _resolve_dependencies(name)
    ]
    query = _load_statements()[name]
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{query})" if ctes else query
