"""What the queries return, stated a second time in DuckDB SQL, for tests to compare them with.

Each file in a ``sql`` folder is one SELECT named for its result. It reads the input tables, and the
results of other files, by name.
"""

from __future__ import annotations

import re
from functools import cache
from importlib.resources import files

_SQL_PACKAGES = ("formulint.plans", "formulint.streaming")


@cache
def _load_sql_queries() -> dict[str, str]:
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8").strip()
        for package in _SQL_PACKAGES
        for file in (files(package) / "sql").iterdir()
    }


def names() -> set[str]:
    """The results that have a definition."""
    return set(_load_sql_queries())


def resolve_dependencies(name: str) -> list[str]:
    """The other results that one is built from, each after those that it needs itself."""
    needed: list[str] = []
    for table in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", select(name)):
        if table in _load_sql_queries():
            needed += [*resolve_dependencies(table), table]
    return list(dict.fromkeys(needed))


def select(name: str) -> str:
    """One result's own SELECT."""
    return _load_sql_queries()[name]


def build_statement(name: str) -> str:
    """One result's definition as a single statement that needs the input tables only."""
    steps = ",\n".join(
        f"{step} AS (\n{select(step)}\n)" for step in resolve_dependencies(name)
    )
    return (
        f"WITH {steps}\nSELECT * FROM (\n{select(name)}\n)" if steps else select(name)
    )
