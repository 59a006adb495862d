"""Data for the unit-by-month heatmaps: the variance percentage grid and two colour scales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plangap.areas import HEAT_SPAN, IS_REVENUE, POLARITY, REVENUE
from plangap.functions.heat import fixed_scale, relative_scale
from plangap.functions.periods import IS_CALENDAR_MONTH, MONTH_NAMES, MONTHS
from plangap.functions.variance import variance_pct
from plangap.model import PLAN_YEAR, Source, open_model
from plangap.operators.median import exact_medians_by_group
from plangap.reports.dashboard import roll_up_months
from plangap.sources.workspace import checkpoint_reliably


def percentage_grid(cells: DataFrame) -> DataFrame:
    """Pivot a year's cells to one row per area and unit, with columns `pct_jan` to `pct_dec`."""
    month_cols = (
        F.expr(f"max(if(month = {month}, pct, NULL)) AS pct_{name[:3].lower()}")
        for month, name in zip(MONTHS, MONTH_NAMES)
    )
    monthly_df = cells.filter(IS_CALENDAR_MONTH).withColumn("pct", variance_pct())
    return monthly_df.groupBy("area", "unit_id", "unit").agg(*month_cols)


def fixed_heatmap(cells: DataFrame) -> DataFrame:
    """Compute each cell's heat score and colour on its area's fixed scale."""
    scale_cols = (
        column.alias(name) for name, column in fixed_scale(HEAT_SPAN, POLARITY).items()
    )
    return cells.select("area", "unit_id", "month", *scale_cols)


def relative_heatmap(cells: DataFrame) -> DataFrame:
    """Add a `heat` score by scaling `variance_pct` to its area's minimum, midpoint and maximum."""
    cells = checkpoint_reliably(cells)
    median = exact_medians_by_group(
        cells.filter(IS_REVENUE), "area", "variance_pct"
    ).get(REVENUE.name, 0.0)
    area_bounds = cells.groupBy("area").agg(
        F.expr("min(variance_pct) AS low"),
        F.when(F.expr(IS_REVENUE), median).otherwise(0.0).alias("mid"),
        F.expr("max(variance_pct) AS high"),
    )
    heat = relative_scale("variance_pct", "low", "mid", "high", POLARITY)
    scored_df = cells.join(F.broadcast(area_bounds), "area").withColumn("heat", heat)
    return scored_df.drop("low", "mid", "high")


def variance_grid(
    spark: SparkSession, source: Source, *, year: int = PLAN_YEAR
) -> DataFrame:
    """Pivot variance percentages to one row per unit and one column per month, null if missing."""
    return percentage_grid(open_model(spark, source).cells(year))


def heat_fixed(
    spark: SparkSession, source: Source, *, year: int = PLAN_YEAR
) -> DataFrame:
    """Return each cell's heat score and colour, capped at 50% for revenue and 30% for OpEx."""
    return fixed_heatmap(open_model(spark, source).cells(year))


def heat_relative(
    spark: SparkSession, source: Source, *, year: int = PLAN_YEAR
) -> DataFrame:
    """Return each cell's heat score, scaled to its area's range of variance percentages.

    The midpoint is the median for revenue and zero variance for OpEx.
    """
    cells = (
        open_model(spark, source).cells(year).withColumn("variance_pct", variance_pct())
    )
    return relative_heatmap(cells.select("area", "unit_id", "month", "variance_pct"))


def heat_annual(
    spark: SparkSession, source: Source, *, year: int = PLAN_YEAR
) -> DataFrame:
    """Return the workbook's annual unit totals, with heat scores scaled to each area's range."""
    return relative_heatmap(roll_up_months(open_model(spark, source).cells(year)))
