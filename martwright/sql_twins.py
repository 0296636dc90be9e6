"""Reference SQL queries (DuckDB dialect) used to validate the Spark implementations.

Each statement is a `.sql` file, named after its result, in the same package as the equivalent Spark
code. A statement may select from the source tables and from other statements by name.
"""

from __future__ import annotations

import re
from graphlib import TopologicalSorter
from pathlib import Path


def load_sql_equivalents(*extra_folders: Path) -> dict[str, str]:
    """Load all statements by name, with their dependencies prepended as common table expressions."""
    files = (
        path
        for folder in (Path(__file__).parent, *extra_folders)
        for path in folder.rglob("*.sql")
    )
    queries = {path.stem: path.read_text(encoding="utf-8") for path in sorted(files)}
    dependencies = {
        name: sorted(queries.keys() & re.findall(r"(?:FROM|JOIN) (\w+)", sql))
        for name, sql in queries.items()
    }

    cte_order: dict[str, list[str]] = {}
    for name in TopologicalSorter(dependencies).static_order():
        cte_order[name] = list(
            dict.fromkeys(
                [*(cte for dep in dependencies[name] for cte in cte_order[dep]), name]
            )
        )

    def build_statement(name: str) -> str:
        ctes = ",\n".join(f"{cte} AS (\n{queries[cte]})" for cte in cte_order[name])
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {name: build_statement(name) for name in queries}
