"""DuckDB reference queries that the tests use to cross-check job results.

A job's reference query is `sql/<job name>.sql` in the job's package. It can read the input tables
by name and the shared views in `sql/shared_views.sql`. It returns the expected result for the
job's default parameters.
"""

from collections.abc import Callable
from importlib.resources import files


def crosscheck_sql(job: Callable) -> str | None:
    """Return the self-contained reference query for `job`, or None if it has no SQL equivalent."""
    sql_file = files(job.__module__.rpartition(".")[0]) / "sql" / f"{job.__name__}.sql"
    return (
        with_shared_views(sql_file.read_text("utf-8")) if sql_file.is_file() else None
    )


def with_shared_views(query: str) -> str:
    """Prepend the shared view definitions to a query."""
    views = (files("plangap") / "sql" / "shared_views.sql").read_text("utf-8")
    return f"{views}SELECT * FROM (\n{query}\n)"
