"""Backtesting of planning methods against actuals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plangap.areas import TOLERANCE
from plangap.functions.money import percent_of, sum_lines, total
from plangap.functions.variance import is_beyond
from plangap.model import CELL_KEY, PLAN_YEAR, Book, Source, open_model
from plangap.operators.align import align, union_by_name, union_variances
from plangap.plans.derive import derive_opex_plan, derive_revenue_plan


def plan_accuracy(
    spark: SparkSession, source: Source, *, year: int = PLAN_YEAR
) -> DataFrame:
    """Measure the accuracy of the approved and derived plans against the year's actuals.

    Both are evaluated on the same cells: those with a known unit, both budgets and an actual.
    `bias_pct` is the plan total minus the actual total, and `error_pct` is the sum of absolute
    errors across cells. Both are expressed as a percentage of the actual total.
    """
    model = open_model(spark, source)
    derived_model = model.replacing(
        budget_revenue=derive_revenue_plan(model.sales(year - 1), year),
        budget_opex=derive_opex_plan(model.table("opex_assumptions"), year),
    )
    pairs = zip(model.books(year), derived_model.books(year))
    cells = union_variances(
        {book.area.name: _common_cells(book, derived) for book, derived in pairs}
    )
    return (
        cells.unpivot(["area", "actual"], ["approved", "derived"], "plan", "budget")
        .groupBy("area", "plan")
        .agg(
            F.expr("count(*) AS n_cells"),
            F.count_if(is_beyond(TOLERANCE)).alias("n_flagged"),
            total("budget").alias("budget"),
            total("actual").alias("actual"),
            total("abs(actual - budget)").alias("absolute_error"),
        )
        .withColumn("bias_pct", percent_of("budget - actual", "actual"))
        .withColumn("error_pct", percent_of("absolute_error", "actual"))
    )


def _common_cells(approved: Book, derived: Book) -> DataFrame:
    plans = union_by_name(
        [approved.plan, derived.plan.withColumnRenamed("budget", "derived")]
    )
    cells = align(
        plans, approved.actuals, CELL_KEY, sum_lines("derived").alias("derived")
    )
    return approved.labelled(cells.dropna()).withColumnRenamed("budget", "approved")
