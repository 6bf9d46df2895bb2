"""Reference implementations of the jobs as plain DuckDB SQL over the raw tables.

Each ``sql/<name>.sql`` file is the simplest query that defines the expected output of the corresponding job.
The tests compare the two; no job runs this SQL.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("sql/*.sql")
    }


def has_sql_form(name: str) -> bool:
    """Return whether a reference query exists for ``name``."""
    return name in _load_sql_files()


def _resolve_dependencies(name: str) -> list[str]:
    """Return a query's direct and transitive dependencies in topological order."""
    direct_deps = filter(
        has_sql_form, re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", _load_sql_files()[name])
    )
    return list(
        dict.fromkeys(
            dep
            for direct_dep in direct_deps
            for dep in (*_resolve_dependencies(direct_dep), direct_dep)
        )
    )


def build_sql_query(name: str) -> str:
    """Build a self-contained query for ``name``, with its dependencies included as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_sql_files()[cte_name]})"
        for cte_name in (*_resolve_dependencies(name), name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
