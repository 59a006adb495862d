"""Full-precision cell tables (one row per unit and month) for downstream analysis."""

from pyspark.sql import DataFrame, SparkSession

from plangap.areas import OPEX, POLARITY, REVENUE, TOLERANCE
from plangap.model import CELL_KEY, PLAN_YEAR, Source, open_model
from plangap.operators import align, measures


def matched_opex_cells(spark: SparkSession, source: Source) -> DataFrame:
    """Return OpEx by department and month, for all years, where both budget and actuals exist."""
    opex = open_model(spark, source).opex()
    cells = align.align_matched(opex.plan, opex.actuals, CELL_KEY)
    return cells.withColumnRenamed("unit_id", "department_id")


def planned_revenue_cells(spark: SparkSession, source: Source) -> DataFrame:
    """Return budget and sales per planned region and month, for all years; missing sales are 0."""
    revenue = open_model(spark, source).revenue()
    cells = align.align_plan_driven(revenue.plan, revenue.actuals, CELL_KEY)
    return cells.withColumnRenamed("unit_id", "region_id")


def labelled_cells(spark: SparkSession, source: Source) -> DataFrame:
    """Return the union of monthly revenue and OpEx cells for all years, with unit names."""
    return open_model(spark, source).cells()


def cell_variances(
    spark: SparkSession, source: Source, *, year: int = PLAN_YEAR
) -> DataFrame:
    """Return the unrounded variance amount and percentage for each monthly cell."""
    return measures.variance_measures(open_model(spark, source).cells(year)).drop(
        "year", "unit"
    )


def flagged_revenue_cells(
    spark: SparkSession,
    source: Source,
    *,
    year: int = PLAN_YEAR,
    threshold: float = REVENUE.tolerance,
) -> DataFrame:
    """Label monthly revenue cells as in the annual report: FLAG beyond the threshold, else OK."""
    cells = open_model(spark, source).revenue(year).monthly_cells()
    return measures.flag_symmetric(cells, threshold).selectExpr(
        "unit_id AS region_id", "month", "budget", "actual", "exception_flag"
    )


def classified_opex_cells(
    spark: SparkSession,
    source: Source,
    *,
    year: int = PLAN_YEAR,
    upper: float = OPEX.tolerance,
    lower: float = -OPEX.tolerance,
) -> DataFrame:
    """Classify monthly OpEx cells as in the annual report: overspent, underspent or on plan."""
    cells = open_model(spark, source).opex(year).monthly_cells()
    return measures.flag_banded(cells, upper, lower).selectExpr(
        "unit_id AS department_id", "month", "budget", "actual", "exception_flag"
    )


def favorability(
    spark: SparkSession, source: Source, *, year: int = PLAN_YEAR
) -> DataFrame:
    """Return each monthly cell's traffic-light status and variance (positive is favorable)."""
    cells = measures.favorability(
        open_model(spark, source).cells(year), POLARITY, TOLERANCE
    )
    return cells.drop("year", "unit", "budget", "actual")
