"""Reference SQL definitions of the jobs, in DuckDB's dialect.

Each ``<name>.sql`` file is stored next to the code it describes and favours clarity over
performance. Tests compare the Spark jobs against them. A ``-- uses: a, b`` directive exposes
the results of ``a.sql`` and ``b.sql`` as CTEs with those names.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def has_definition(name: str) -> bool:
    """Return whether the job has a reference SQL definition."""
    return name in _load_statements()


def build_definition_query(name: str) -> str:
    """Build a self-contained query over the input tables, with dependencies as CTEs."""
    statements = _load_statements()
    ctes = ",\n".join(
        f"{cte_name} AS (\n{statements[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.rglob("*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies in topological order, followed by ``name``."""
    direct_deps = [
        dep
        for line in _USES_PATTERN.findall(_load_statements()[name])
        for dep in line.split(", ")
    ]
    all_deps = [
        dep for direct_dep in direct_deps for dep in _resolve_dependencies(direct_dep)
    ]
    return list(dict.fromkeys([*all_deps, name]))
