"""Reference SQL definitions of job outputs, in the DuckDB dialect.

Each definition is stored next to its job as ``<job>.sql``. It favors simplicity over scalability,
and the tests compare the job's output against it. Definitions reference source extracts by table
name and other definitions by file name.
"""

import re
from collections.abc import Callable
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


def get_sql_definition(job: Callable | str) -> str | None:
    """Return the SQL for a job or definition name, with dependencies as CTEs, or None if absent."""
    name = job if isinstance(job, str) else job.__name__
    if name not in _load_sql_files():
        return None
    *dependencies, _ = TopologicalSorter(_build_dependency_graph(name)).static_order()
    ctes = ",\n".join(
        f"{dependency} AS (\n{_load_sql_files()[dependency]})"
        for dependency in dependencies
    )
    return (
        f"WITH {ctes}\nSELECT * FROM (\n{_load_sql_files()[name]})"
        if dependencies
        else _load_sql_files()[name]
    )


@cache
def _load_sql_files() -> dict[str, str]:
    files = Path(__file__).parent.rglob("*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def _build_dependency_graph(name: str) -> dict[str, list[str]]:
    referenced_tables = set(
        re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", _load_sql_files()[name])
    )
    graph = {name: sorted(referenced_tables & _load_sql_files().keys())}
    for dependency in graph[name]:
        graph |= _build_dependency_graph(dependency)
    return graph
