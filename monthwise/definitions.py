"""Reference SQL definitions of the queries, in DuckDB's dialect.

Each definition is in the `sql` folder next to the code it describes, and is written for readability on a single
machine rather than for scale. The library neither runs nor ships them; the tests compare Spark results against them.

A statement can select from another definition by name, or inline it with `${name}`. An inlined definition uses any
overrides of the input tables and `reporting_day` defined by the enclosing statement.
"""

from __future__ import annotations

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

_PARAMETER_DEFINITION = "reporting_day"


def get_sql_definition(name: str) -> str:
    """Return the named definition as a single statement over the input tables."""
    return expand_sql(f"SELECT * FROM {name}")


def expand_sql(statement: str) -> str:
    """Prepend the definitions used by `statement` as CTEs, so that it depends only on the input tables."""
    return f"WITH {_PARAMETER_DEFINITION} AS (\n{_load_sql_files()[_PARAMETER_DEFINITION]})\nSELECT * FROM ({_inline_definitions(statement)})"


def list_definition_names() -> set[str]:
    """Return the names of all SQL definitions."""
    return set(_load_sql_files())


def _inline_definitions(statement: str) -> str:
    sql_by_name = _load_sql_files()
    dependencies = {}
    pending = _find_dependencies(statement)
    while pending:
        name = pending.pop()
        dependencies[name] = _find_dependencies(sql_by_name[name])
        pending += [
            dependency
            for dependency in dependencies[name]
            if dependency not in dependencies
        ]
    ctes = [
        f"{name} AS (\n{sql_by_name[name]})"
        for name in TopologicalSorter(dependencies).static_order()
    ]
    combined = (
        "WITH "
        + ",\n".join([*ctes, f"answer AS (\n{statement})"])
        + "\nSELECT * FROM answer"
    )
    return re.sub(
        r"\$\{(\w+)}",
        lambda match: _inline_definitions(f"SELECT * FROM {match[1]}"),
        combined,
    )


def _find_dependencies(statement: str) -> list[str]:
    return sorted(
        (_load_sql_files().keys() - {_PARAMETER_DEFINITION})
        & set(re.findall(r"\b(?:FROM|JOIN) (\w+)", statement))
    )


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }
