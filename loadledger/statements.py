"""Reference DuckDB SQL for the jobs, written against views named after the input tables.

The statements favor clarity over scalability, and the tests compare each job with its statement.
They are stored in the ``sql`` directories next to the jobs. ``$name`` references the statement with that name,
and a ``-- let name = other`` directive replaces ``name`` with ``other`` in a statement and all its dependencies.
"""

from __future__ import annotations

import re
from importlib.resources import files
from importlib.resources.abc import Traversable
from string import Template

_SQL_DIRS = ("plans/sql", "plans/sql/shared", "plans/sql/steps", "streaming/sql")
_LET_DIRECTIVE_PATTERN = re.compile(r"^-- let (\w+) = (\w+)$", re.MULTILINE)


def _find_sql_file(name: str) -> Traversable | None:
    candidates = (
        files("loadledger").joinpath(f"{sql_dir}/{name}.sql") for sql_dir in _SQL_DIRS
    )
    return next((candidate for candidate in candidates if candidate.is_file()), None)


def _read_sql_file(name: str) -> str:
    if not (sql_file := _find_sql_file(name)):
        raise LookupError(f"there is no SQL statement called {name!r}")
    return sql_file.read_text(encoding="utf-8")


def has_statement(name: str) -> bool:
    return _find_sql_file(name) is not None


def build_statement(name: str) -> str:
    """Build a self-contained query that includes the statement's dependencies as common table expressions."""
    overrides: dict[str, str] = {}
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> str:
        if cte_name not in ctes:
            template = Template(_read_sql_file(overrides.get(cte_name, cte_name)))
            overrides.update(_LET_DIRECTIVE_PATTERN.findall(template.template))
            ctes[cte_name] = template.substitute(
                {
                    dependency: add_cte(dependency)
                    for dependency in template.get_identifiers()
                }
            )
        return cte_name

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
