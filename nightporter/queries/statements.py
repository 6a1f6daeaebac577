"""Load the DuckDB SQL statements that specify the queries.

A statement can reference another as a table, using its file name. A file that reads from ``$input``
is a shared rule template: ``rule__source`` applies that rule to ``source``.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


@cache
def _files() -> dict[str, str]:
    paths = Path(__file__).parent.glob("*/*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}


def has_statement(name: str) -> bool:
    return name.partition("__")[0] in _files()


def _render_sql(name: str) -> str:
    file_stem, _, source = name.partition("__")
    return _files()[file_stem].replace("$input", source)


def build_statement(name: str) -> str:
    """Build a standalone statement over the input tables, with its dependencies as CTEs."""
    dependencies, pending = {}, [name]
    while pending:
        current = pending.pop()
        tables = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", _render_sql(current))
        dependencies[current] = sorted(set(filter(has_statement, tables)))
        pending += [dep for dep in dependencies[current] if dep not in dependencies]
    cte_order = TopologicalSorter(dependencies).static_order()
    definitions = ",\n".join(
        f"{cte} AS MATERIALIZED (\n{_render_sql(cte)})" for cte in cte_order
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
