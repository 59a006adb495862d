"""Helpers for comparing Spark results with DuckDB reference results."""

import math
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from plangap.crosscheck import with_shared_views


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def query(data_dir: str, sql: str) -> list[tuple]:
    """Run a query with the shared views available and return its rows."""
    return run_sql(data_dir, with_shared_views(sql))[1]


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def assert_matches_sql(
    df: DataFrame, data_dir: str, sql: str, ordered: bool = False
) -> None:
    columns, expected = run_sql(data_dir, sql)
    assert df.columns in (columns, ["budget_id", *columns])
    try:
        assert_same_rows(collect_rows(df, *columns), expected, ordered)
    except AssertionError as error:
        error.add_note(f"on the tables in {data_dir}")
        raise


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], ordered: bool = False
) -> None:
    """Assert that rows match, comparing floats to nine digits and all other values exactly."""
    actual, expected = (
        [tuple(map(_normalize_value, row)) for row in rows]
        for rows in (actual, expected)
    )
    if not ordered:
        actual, expected = sorted(actual, key=_sort_key), sorted(
            expected, key=_sort_key
        )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def _normalize_value(value):
    return round(value.timestamp() * 1e6) if isinstance(value, datetime) else value


def _sort_key(row: tuple) -> tuple:
    exact_keys = [
        (0,) if value is None or isinstance(value, float) else (1, value)
        for value in row
    ]
    return exact_keys, [value for value in row if isinstance(value, float)]


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-7)
    return one == other


def physical_plan(df: DataFrame) -> str:
    """Return the formatted `explain` output, which includes the executed plan after a `collect`."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")
