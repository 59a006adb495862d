"""The six standard variance reports.

Amounts are shown in whole dollars and percentages to one decimal, each rounded from its exact
value. Flags use the unrounded percentage, so 10.04% is shown as 10.0 but is still flagged.

Each job publishes its report as sorted CSV under `output_dir` and returns the same rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plangap.areas import OPEX, REVENUE
from plangap.functions.money import display_percent, whole_dollars
from plangap.functions.variance import SYMMETRIC_LABELS, is_beyond, variance_pct
from plangap.model import PLAN_YEAR, Book, Source, open_model, union_monthly_cells
from plangap.operators.align import align_matched
from plangap.operators.measures import flag_banded, flag_symmetric
from plangap.sources.csv import write_report_csv
from plangap.sources.versions import publishing
from plangap.sources.workspace import checkpoint_reliably

EXCEPTION_THRESHOLD = 10
"""Variance threshold, in percent, for monthly cells of either area in reports and alerts."""

_MEASURE_COLUMNS = ("budget", "actual", "variance_dollar", "variance_pct")


def annual_revenue_report(revenue: Book) -> DataFrame:
    """Return annual variance for regions with both budget and actuals, lowest percentage first."""
    flagged_df = flag_symmetric(revenue.annual_cells(), REVENUE.tolerance)
    return (
        _round_for_display(flagged_df)
        .selectExpr(
            "unit_id AS region_id",
            "unit AS region_name",
            *_MEASURE_COLUMNS,
            "exception_flag",
        )
        .orderBy(F.asc_nulls_first("variance_pct"), "region_id")
    )


def monthly_revenue_report(revenue: Book) -> DataFrame:
    """Return variance for each planned region and month, sorted by name and month."""
    cells = revenue.monthly_cells().orderBy("unit", "month", "unit_id")
    unit_cols = "unit_id AS region_id", "unit AS region_name"
    return _round_for_display(cells).selectExpr(*unit_cols, "month", *_MEASURE_COLUMNS)


def annual_opex_report(opex: Book) -> DataFrame:
    """Return annual variance for departments with budget and actuals, highest percentage first."""
    flagged_df = flag_banded(opex.annual_cells(), OPEX.tolerance, -OPEX.tolerance)
    unit_cols = "unit_id AS department_id", "unit AS department_name", "cost_center"
    return (
        _round_for_display(flagged_df)
        .selectExpr(*unit_cols, *_MEASURE_COLUMNS, "exception_flag")
        .orderBy(F.desc_nulls_last("variance_pct"), "department_id")
    )


def monthly_opex_report(opex: Book) -> DataFrame:
    """Return variance for department-months with budget and actuals, sorted by name and month."""
    cells = opex.monthly_cells().orderBy("unit", "month", "unit_id")
    flagged_df = flag_symmetric(cells, EXCEPTION_THRESHOLD, SYMMETRIC_LABELS)
    unit_cols = "unit_id AS department_id", "unit AS department_name"
    return _round_for_display(flagged_df).selectExpr(
        *unit_cols, "month", *_MEASURE_COLUMNS, "exception_flag"
    )


def net_report(revenue: Book, opex: Book) -> DataFrame:
    """Return company totals for each month that has budget and actuals in both areas."""
    revenue_df = align_matched(revenue.plan, revenue.actuals, ["month"]).alias("income")
    opex_df = align_matched(opex.plan, opex.actuals, ["month"]).alias("costs")
    amount_exprs = {
        "budget_revenue": "income.budget",
        "actual_revenue": "income.actual",
        "revenue_variance": "income.actual - income.budget",
        "budget_opex": "costs.budget",
        "actual_opex": "costs.actual",
        "opex_variance_favorable": "costs.budget - costs.actual",
        "net_variance_vs_plan": "income.actual - income.budget + costs.budget - costs.actual",
    }
    rounded_cols = (
        whole_dollars(expr).alias(name) for name, expr in amount_exprs.items()
    )
    return (
        revenue_df.join(opex_df, "month")
        .select("month", *rounded_cols)
        .orderBy("month")
    )


def exceptions(
    revenue: Book, opex: Book, threshold: float = EXCEPTION_THRESHOLD
) -> DataFrame:
    """Return monthly cells that exceed the threshold, ranked by absolute unrounded percentage."""
    rounded_pct = display_percent("actual - budget", "budget").alias("variance_pct")
    return (
        union_monthly_cells([revenue, opex])
        .filter(is_beyond(threshold))
        .orderBy(F.abs(variance_pct()).desc(), "area", "unit_id", "month")
        .select("area", "unit_id", "unit", "month", rounded_pct)
    )


def write_report(report: DataFrame, path: str) -> None:
    """Write a report as CSV, casting percentages to decimal to avoid scientific notation."""
    pct_cols = [name for name, dtype in report.dtypes if dtype == "double"]
    decimal_cols = {
        name: F.expr(f"CAST({name} AS decimal(38, 1))") for name in pct_cols
    }
    write_report_csv(report.withColumns(decimal_cols), path)


def revenue_variance_annual(
    spark: SparkSession,
    source: Source,
    *,
    year: int = PLAN_YEAR,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the primary report: annual revenue variance by region, flagged beyond +/-10%.

    Annual totals include sales in unplanned months.
    """
    report = annual_revenue_report(open_model(spark, source).revenue(year))
    return _publish(report, output_dir, "revenue_variance_annual")


def revenue_variance_monthly(
    spark: SparkSession,
    source: Source,
    *,
    year: int = PLAN_YEAR,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish revenue variance by region and month; a planned month without sales shows -100%."""
    report = monthly_revenue_report(open_model(spark, source).revenue(year))
    return _publish(report, output_dir, "revenue_variance_monthly")


def opex_variance_annual(
    spark: SparkSession,
    source: Source,
    *,
    year: int = PLAN_YEAR,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish annual OpEx variance by department, classified against a +/-5% tolerance band.

    Annual totals include unplanned months and year-end adjustments.
    """
    report = annual_opex_report(open_model(spark, source).opex(year))
    return _publish(report, output_dir, "opex_variance_annual")


def opex_variance_monthly(
    spark: SparkSession,
    source: Source,
    *,
    year: int = PLAN_YEAR,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish OpEx variance by department and month, flagged beyond +/-10%."""
    report = monthly_opex_report(open_model(spark, source).opex(year))
    return _publish(report, output_dir, "opex_variance_monthly")


def net_variance_monthly(
    spark: SparkSession,
    source: Source,
    *,
    year: int = PLAN_YEAR,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the company's monthly net variance: revenue above plan plus spend below plan."""
    report = net_report(*open_model(spark, source).books(year))
    return _publish(report, output_dir, "net_variance_monthly")


def exceptions_report(
    spark: SparkSession,
    source: Source,
    *,
    year: int = PLAN_YEAR,
    threshold: float = EXCEPTION_THRESHOLD,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the monthly cells of either area that exceed the threshold, most severe first."""
    report = exceptions(*open_model(spark, source).books(year), threshold)
    return _publish(report, output_dir, "exceptions_report")


def _round_for_display(cells: DataFrame) -> DataFrame:
    return cells.withColumns(
        {
            "budget": whole_dollars("budget"),
            "actual": whole_dollars("actual"),
            "variance_dollar": whole_dollars("actual - budget"),
            "variance_pct": display_percent("actual - budget", "budget"),
        }
    )


def _publish(report: DataFrame, output_dir: str | None, name: str) -> DataFrame:
    """Write and return the report, checkpointing it to avoid rescanning the fact tables."""
    report = checkpoint_reliably(report)
    with publishing(report.sparkSession, output_dir, name) as version_dir:
        write_report(report, version_dir)
    return report
