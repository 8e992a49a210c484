"""DuckDB reference queries for the plans, written for readability rather than scale.

The tests compare plan output against these queries. Each file holds one SELECT over the source tables and other query
files, which it references as tables. Unlike the plans, the profiling queries return no rows for an empty source table.
"""

from __future__ import annotations

import re
from functools import cache
from graphlib import TopologicalSorter
from importlib.resources import files


def names() -> list[str]:
    """Return the sorted names of the available queries."""
    return sorted(_load_queries())


def build_statement(name: str) -> str:
    """Build a self-contained statement for a query, including its dependencies as common table expressions."""
    queries = _load_queries()
    dependencies = {}
    pending = [name]
    while pending:
        current = pending.pop()
        dependencies[current] = sorted(
            queries.keys() & set(re.findall(r"(?:FROM|JOIN) (\w+)", queries[current]))
        )
        pending.extend(
            dependency
            for dependency in dependencies[current]
            if dependency not in dependencies
        )
    cte_order = TopologicalSorter(dependencies).static_order()
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{queries[cte_name]})" for cte_name in cte_order
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


@cache
def _load_queries() -> dict[str, str]:
    sql_files = (
        file for file in files(__name__).iterdir() if file.name.endswith(".sql")
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in sql_files
    }
