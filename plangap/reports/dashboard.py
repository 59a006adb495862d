"""Dashboard KPIs and summary tables, all derived from the monthly revenue and OpEx cells."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plangap.areas import IS_OPEX, IS_REVENUE, POLARITY, TOLERANCE, area_flag
from plangap.functions.money import as_total, total
from plangap.functions.variance import is_beyond, variance_pct
from plangap.model import PLAN_YEAR, Source, open_model
from plangap.operators.ranking import top_k

TOP_VARIANCES = 10


def headline_figures(cells: DataFrame) -> DataFrame:
    """Return one row with each area's variance amount and percentage and the flagged cell count."""
    totals = cells.agg(
        total("budget", IS_REVENUE).alias("planned_revenue"),
        total("actual", IS_REVENUE).alias("revenue"),
        total("budget", IS_OPEX).alias("planned_spend"),
        total("actual", IS_OPEX).alias("spend"),
        F.count_if(is_beyond(TOLERANCE)).alias("flagged_exceptions"),
        F.expr("count(*) AS n_cells"),
    )
    return totals.select(
        as_total("revenue - planned_revenue").alias("revenue_variance"),
        variance_pct("revenue", "planned_revenue").alias("revenue_variance_pct"),
        as_total("planned_spend - spend").alias("opex_variance_favorable"),
        variance_pct("spend", "planned_spend").alias("opex_variance_pct"),
        "flagged_exceptions",
        "n_cells",
    )


def roll_up_months(cells: DataFrame) -> DataFrame:
    """Aggregate cells by unit. `variance_pct` is computed from totals, not averaged over months."""
    return (
        cells.groupBy("area", "unit_id", "unit")
        .agg(total("budget").alias("budget"), total("actual").alias("actual"))
        .withColumn("variance_pct", variance_pct())
    )


def count_exceptions(cells: DataFrame) -> DataFrame:
    """Count cells by area and exception flag."""
    flagged_df = cells.withColumn("exception_flag", area_flag())
    return flagged_df.groupBy("area", "exception_flag").agg(
        F.expr("count(*) AS n_cells")
    )


def most_severe(cells: DataFrame, k: int = TOP_VARIANCES) -> DataFrame:
    """Return the top `k` cells by absolute variance percentage.

    Ties are broken by area (revenue first), then by ascending unit ID and month.
    """
    variance_df = cells.filter("budget != 0").withColumn("variance_pct", variance_pct())
    severity_order = [
        F.abs("variance_pct").desc(),
        F.expr(IS_REVENUE).desc(),
        "unit_id",
        "month",
    ]
    return top_k(variance_df, severity_order, k).selectExpr(
        "position",
        "area",
        "unit_id",
        "unit",
        "month",
        "variance_pct",
        f"{POLARITY} * (actual - budget) >= 0 AS is_favorable",
    )


def kpi_summary(
    spark: SparkSession, source: Source, *, year: int = PLAN_YEAR
) -> DataFrame:
    """Return the five KPI card values and the underlying cell count.

    The OpEx amount is signed so that a saving is positive; the OpEx percentage is not.
    """
    return headline_figures(open_model(spark, source).cells(year))


def annual_from_monthly(
    spark: SparkSession, source: Source, *, year: int = PLAN_YEAR
) -> DataFrame:
    """Aggregate monthly cells by region and department for the dashboard's full-year table.

    Amounts with no matching cell are excluded, so totals can differ from the annual reports.
    """
    return roll_up_months(open_model(spark, source).cells(year))


def exception_counts(
    spark: SparkSession, source: Source, *, year: int = PLAN_YEAR
) -> DataFrame:
    """Count monthly cells by area and exception flag; unflagged cells have an empty label."""
    return count_exceptions(open_model(spark, source).cells(year))


def top_variances(
    spark: SparkSession,
    source: Source,
    *,
    year: int = PLAN_YEAR,
    k: int = TOP_VARIANCES,
) -> DataFrame:
    """Return the `k` monthly cells with the largest absolute variance percentage."""
    return most_severe(open_model(spark, source).cells(year), k)
