"""DuckDB SQL reference queries that tests use to verify results that need no trained model."""

from __future__ import annotations

from importlib.resources import files

_SQL_DIR = files("formulint.llm") / "sql"

NEAR_DUPLICATE_GROUPS = (_SQL_DIR / "near_duplicate_groups.sql").read_text(
    encoding="utf-8"
)
REPEATED_PASSAGES = (_SQL_DIR / "repeated_passages.sql").read_text(encoding="utf-8")
