"""Aggregate plan and actuals to a common grain.

Joining plan rows to transaction lines would count each budget once per line. Instead, both sides
are unioned and summed in one aggregation. This avoids join fan-out, needs a single shuffle, and
lets partial aggregation reduce even a high-volume unit to one row per task before that shuffle.

The output rows are called cells: the grain columns plus `budget` and `actual`.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plangap.functions.money import sum_lines


def align(
    plan: DataFrame, actuals: DataFrame, grain: Sequence[str], *measures: Column
) -> DataFrame:
    """Sum `budget` and `actual` to the given grain; a missing side is null.

    `measures` are additional aggregates evaluated over the union of both inputs, where columns
    that exist on only one side are null for rows from the other.
    """
    sums = sum_lines("budget").alias("budget"), sum_lines("actual").alias("actual")
    return union_by_name([plan, actuals]).groupBy(*grain).agg(*sums, *measures)


def align_matched(
    plan: DataFrame, actuals: DataFrame, grain: Sequence[str], *measures: Column
) -> DataFrame:
    """Align plan and actuals, keeping only cells present in both."""
    return keep_matched(align(plan, actuals, grain, *measures))


def align_plan_driven(
    plan: DataFrame, actuals: DataFrame, grain: Sequence[str], *measures: Column
) -> DataFrame:
    """Align plan and actuals, keeping all planned cells and filling missing actuals with 0."""
    return keep_planned(align(plan, actuals, grain, *measures))


def keep_matched(cells: DataFrame) -> DataFrame:
    """Drop cells with a null budget or actual."""
    return cells.filter("budget IS NOT NULL AND actual IS NOT NULL")


def keep_planned(cells: DataFrame) -> DataFrame:
    """Drop cells with a null budget and fill null actuals with 0."""
    return fill_missing_amounts(cells.filter("budget IS NOT NULL"), "actual")


def fill_missing_amounts(cells: DataFrame, *amount_cols: str) -> DataFrame:
    """Fill nulls in the given amount columns with 0."""
    return cells.withColumns(
        {name: F.expr(f"coalesce({name}, 0)") for name in amount_cols}
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_tagged(tag_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a `tag_col` column that identifies each row's source."""
    return union_by_name(
        df.select(F.lit(name).alias(tag_col), "*") for name, df in dfs.items()
    )


def union_variances(cells_by_area: Mapping[str, DataFrame]) -> DataFrame:
    """Union the cells of several areas, tagged with an `area` column."""
    return union_tagged("area", cells_by_area)
