"""Variance trend analysis: cumulative variance, breach streaks, spikes and full-year forecasts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plangap.areas import OPEX, POLARITY, TOLERANCE
from plangap.functions.money import as_total, sum_lines, total
from plangap.functions.periods import IS_CALENDAR_MONTH
from plangap.functions.variance import is_above, is_beyond, variance_pct
from plangap.model import PLAN_YEAR, Book, Source, open_model
from plangap.operators.align import align_plan_driven, union_variances
from plangap.operators.series import (
    growth_rates,
    consecutive_month_runs,
    rising_variance_runs,
    trailing_sums,
    year_to_date,
)

YEAR_END_MONTH = 10
"""First month of the fourth quarter."""

SPIKE_THRESHOLD = 10
"""Fourth-quarter overspend, in percent of budget, above which a spike is reported."""


def find_breach_streaks(cells: DataFrame, min_months: int) -> DataFrame:
    """Find streaks of consecutive months that breach the area's tolerance in the same direction.

    `cells` must hold a single year of cells, unioned across areas.
    """
    breaches = cells.filter(is_beyond(TOLERANCE)).withColumn(
        "is_over", F.expr("actual > budget")
    )
    favorable_variance = total(f"{POLARITY} * (actual - budget)").alias(
        "favorable_variance"
    )
    streaks = consecutive_month_runs(
        breaches, ["area", "unit_id", "is_over"], favorable_variance
    )
    return streaks.filter(f"n_months >= {min_months}").drop("is_over")


def find_year_end_spikes(
    cells: DataFrame, from_month: int, threshold: float
) -> DataFrame:
    """Find units that are more than `threshold` percent over budget from `from_month` onward.

    Units whose total for the earlier months is already above the OpEx tolerance are excluded.
    """
    period_filters = {
        "earlier": f"month < {from_month}",
        "year_end": f"month >= {from_month}",
    }
    aggregates = (
        total(measure, condition).alias(f"{period}_{measure}")
        for period, condition in period_filters.items()
        for measure in ("budget", "actual")
    )
    return (
        cells.groupBy("unit_id")
        .agg(*aggregates)
        .filter("earlier_budget > 0 AND year_end_budget > 0")
        .filter(~is_above(OPEX.tolerance, "earlier_actual", "earlier_budget"))
        .filter(is_above(threshold, "year_end_actual", "year_end_budget"))
        .select(
            "unit_id",
            variance_pct("earlier_actual", "earlier_budget").alias("earlier_pct"),
            variance_pct("year_end_actual", "year_end_budget").alias("year_end_pct"),
            as_total("year_end_actual - year_end_budget").alias("year_end_overspend"),
        )
    )


def ytd_variance(spark: SparkSession, source: Source) -> DataFrame:
    """Compute year-to-date OpEx variance by department to reveal gradual overspend."""
    cells = open_model(spark, source).opex().monthly_cells()
    return year_to_date(cells, "unit_id").withColumnRenamed("unit_id", "department_id")


def creep_detection(
    spark: SparkSession, source: Source, *, year: int = PLAN_YEAR, min_rises: int = 3
) -> DataFrame:
    """Find departments whose OpEx variance rose in consecutive months, even if under budget."""
    runs = rising_variance_runs(
        open_model(spark, source).opex(year).monthly_cells(), min_rises
    )
    return runs.selectExpr(
        "unit_id AS department_id",
        "first_month",
        "last_month",
        "rises",
        "last_pct - first_pct AS total_rise",
    )


def persistent_variances(
    spark: SparkSession, source: Source, *, year: int = PLAN_YEAR, min_months: int = 3
) -> DataFrame:
    """Find units with consecutive monthly breaches in the same direction, favorable or not."""
    return find_breach_streaks(open_model(spark, source).cells(year), min_months).drop(
        "n_months"
    )


def year_end_spikes(
    spark: SparkSession,
    source: Source,
    *,
    year: int = PLAN_YEAR,
    from_month: int = YEAR_END_MONTH,
    threshold: float = SPIKE_THRESHOLD,
) -> DataFrame:
    """Find departments with a fourth-quarter spending spike and no earlier overspend.

    In the full-year variance, the first three quarters dilute such a spike.
    """
    cells = open_model(spark, source).opex(year).monthly_cells()
    return find_year_end_spikes(cells, from_month, threshold).withColumnRenamed(
        "unit_id", "department_id"
    )


def period_growth(
    spark: SparkSession, source: Source, *, year: int = PLAN_YEAR
) -> DataFrame:
    """Compute month-over-month and year-over-year revenue growth by region."""
    sales = open_model(spark, source).sales(year - 1, year)
    actual = sum_lines("net_revenue").alias("actual")
    return growth_rates(
        sales.groupBy("region_id", "year", "month").agg(actual), "region_id"
    )


def rolling_variance(
    spark: SparkSession, source: Source, *, year: int = PLAN_YEAR, months: int = 3
) -> DataFrame:
    """Compute revenue variance over a trailing window to smooth out noise in small regions.

    The window can extend into the prior year.
    """
    cells = open_model(spark, source).revenue(year - 1, year).monthly_cells()
    rolling_totals = trailing_sums(cells.filter(IS_CALENDAR_MONTH), "unit_id", months)
    return rolling_totals.withColumnRenamed("unit_id", "region_id")


def full_year_outlook(
    spark: SparkSession,
    source: Source,
    *,
    year: int = PLAN_YEAR,
    through_month: int = 9,
) -> DataFrame:
    """Forecast each unit's full year, both as actuals plus remaining budget and by run rate."""
    books = open_model(spark, source).books(year)
    totals = union_variances(
        {book.area.name: _year_to_date_totals(book, through_month) for book in books}
    )
    return totals.select(
        "area",
        "unit_id",
        "budget",
        "ytd_budget",
        F.expr("actual AS ytd_actual"),
        as_total("actual + budget - ytd_budget").alias("outlook"),
        F.expr("try_divide(double(budget) * actual, ytd_budget) AS run_rate_outlook"),
    )


def _year_to_date_totals(book: Book, through_month: int) -> DataFrame:
    ytd_filter = f"month BETWEEN 1 AND {through_month}"
    totals = align_plan_driven(
        book.plan.filter(IS_CALENDAR_MONTH),
        book.actuals.filter(ytd_filter),
        ["unit_id"],
        total("budget", ytd_filter).alias("ytd_budget"),
    )
    return book.labelled(totals)
