"""DuckDB SQL equivalents for cross-checking the corpus queries that can be expressed in SQL."""

from collections.abc import Callable
from importlib.resources import files


def load_corpus_sql(query: Callable) -> str | None:
    """Return the contents of `sql/<query name>.sql`, or None if the file does not exist."""
    sql_file = files(__package__) / "sql" / f"{query.__name__}.sql"
    return sql_file.read_text("utf-8") if sql_file.is_file() else None
