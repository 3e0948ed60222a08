"""Expected query results, defined in DuckDB SQL over views named after the input tables."""

from __future__ import annotations

from importlib.resources import files

_SQL_FOLDER = files("marginpost.queries") / "sql"
_SHARED_SQL_FILE = "_shared_terms.sql"


def load_expected_sql(query_name: str) -> str:
    """Combine the shared definitions and the query's SQL into one self-contained statement."""
    shared_sql = (_SQL_FOLDER / _SHARED_SQL_FILE).read_text(encoding="utf-8")
    query_sql = (_SQL_FOLDER / f"{query_name}.sql").read_text(encoding="utf-8")
    return f"{shared_sql}SELECT * FROM (\n{query_sql})"


def list_queries_with_sql() -> list[str]:
    """Return the sorted names of the queries that have reference SQL."""
    names = (
        entry.name for entry in _SQL_FOLDER.iterdir() if entry.name != _SHARED_SQL_FILE
    )
    return sorted(name.removesuffix(".sql") for name in names)
