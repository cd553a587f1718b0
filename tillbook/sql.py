"""Reference SQL, in DuckDB's dialect, that the tests compare job results against.

Each statement is stored in a ``.sql`` file next to the code it describes. A line of the form
``-- uses: a, b`` makes the statements ``a`` and ``b`` available to it as CTEs.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def has_reference_sql(name: str) -> bool:
    """Return whether ``name`` has reference SQL.

    Estimates and models have none; their tests measure accuracy instead.
    """
    return name in _load_statements()


def build_reference_sql(name: str) -> str:
    """Build a self-contained query over the ``pos_*`` tables, with its dependencies as CTEs."""
    ctes = [
        f"{dep} AS (\n{_load_statements()[dep]})" for dep in _resolve_dependencies(name)
    ]
    if not ctes:
        return _load_statements()[name]
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{_load_statements()[name]})"


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text("utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    """Return the statement's transitive dependencies in topological order."""
    direct_deps = [
        dep
        for line in _USES_PATTERN.findall(_load_statements()[name])
        for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            resolved
            for dep in direct_deps
            for resolved in (*_resolve_dependencies(dep), dep)
        )
    )
