"""Statistics and graph operators over triples tables."""

from __future__ import annotations

from pathlib import Path

# SQL files live beside the code of the query they describe.
_SQL_DIRS = tuple(Path(__file__).parent.parent / pkg / "sql" for pkg in ("operators", "sources", "plans"))


def reference_sql(name: str) -> str:
    """The DuckDB SQL that states what the operator ``name`` returns, written from its definition.

    It reads the tables as views under their own names and is used to test
    the Spark plans, not to run them.
    """
    for folder in _SQL_DIRS:
        path = folder / f"{name}.sql"
        if path.exists():
            return path.read_text()
    raise KeyError(name)


def reference_sql_names() -> list[str]:
    return sorted(p.stem for folder in _SQL_DIRS for p in folder.glob("*.sql"))
