"""Change detection between two plan versions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plangap.areas import AREAS, OPEX
from plangap.functions.money import as_total, sum_lines
from plangap.model import CELL_KEY, Source, open_model
from plangap.operators.align import union_tagged, union_variances
from plangap.plans.uploads import with_uploads_applied
from plangap.sources.parquet import has_table, read_table


def changed_cells(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the cells whose `budget` differs between two plans, with the change type in `change`.

    Rows are aggregated per cell before comparison, so splitting rows or changing their IDs does
    not count as a change.
    """
    versions = {"before": before, "after": after}
    sums = (
        sum_lines("budget", f"version = '{name}'").alias(f"budget_{name}")
        for name in versions
    )
    change_type = F.expr("""
        CASE
            WHEN budget_before IS NULL THEN 'added'
            WHEN budget_after IS NULL THEN 'removed'
            WHEN budget_after > budget_before THEN 'raised'
            ELSE 'cut'
        END
        """)
    return (
        union_tagged("version", versions)
        .groupBy(*CELL_KEY)
        .agg(*sums)
        .filter("NOT budget_before <=> budget_after")
        .withColumn(
            "difference",
            as_total("zeroifnull(budget_after) - zeroifnull(budget_before)"),
        )
        .withColumn("change", change_type)
    )


def plan_version_changes(
    spark: SparkSession,
    source: Source,
    *,
    revised_dir: str | None = None,
    years: Sequence[int] = (),
) -> DataFrame:
    """Return the cells a revision adds, removes, raises or cuts, optionally filtered to `years`.

    `revised_dir` contains a new `budget_revenue`, a new `budget_opex` or both, as published by
    the plan derivation and merge jobs. If omitted, the pending uploads are used as the revision.
    """
    model = open_model(spark, source)
    if revised_dir is None:
        tables, revised = [OPEX.plan_table], with_uploads_applied(model)
    else:
        plan_tables = (area.plan_table for area in AREAS)
        tables = [name for name in plan_tables if has_table(spark, revised_dir, name)]
        revised = model.replacing(
            **{name: read_table(spark, revised_dir, name) for name in tables}
        )
    if not tables:
        raise ValueError(f"{revised_dir} holds neither budget_revenue nor budget_opex")
    return union_variances(
        {
            old_book.area.name: changed_cells(old_book.plan, new_book.plan)
            for old_book, new_book in zip(model.books(*years), revised.books(*years))
            if old_book.area.plan_table in tables
        }
    )
