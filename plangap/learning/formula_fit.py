"""Estimate each department's planning formula from its actual spend."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plangap.functions.money import sum_lines
from plangap.functions.periods import IS_CALENDAR_MONTH
from plangap.model import PLAN_YEAR, Source, open_model

NEGLIGIBLE_AMOUNT = 0.001
"""Fitted amounts below this magnitude are treated as rounding noise and reported as 0."""


def fit_formula(monthly_spend: DataFrame, step_month: int) -> DataFrame:
    """Fit spend = base + slope * month, plus a step from `step_month` onward, by least squares.

    `monthly_spend` has one row per `department_id` and `month`. The model is two parallel lines,
    so it has a closed-form solution: the slope is fitted on values mean-centred within each
    segment, and each line passes through its segment's means. Departments need at least two
    months before the step and one from the step onward.
    """
    segments = {"early": f"month < {step_month}", "late": f"month >= {step_month}"}
    window = "OVER (PARTITION BY department_id)"
    segment_means = {
        f"{segment}_{name}": F.expr(f"avg(if({condition}, {name}, NULL)) {window}")
        for segment, condition in segments.items()
        for name in ("month", "spend")
    }
    deviations = {
        "dx": F.expr(f"month - if({segments['early']}, early_month, late_month)"),
        "dy": F.expr(f"spend - if({segments['early']}, early_spend, late_spend)"),
    }
    slope = F.expr(f"try_divide(sum(dx * dy) {window}, sum(dx * dx) {window})")
    fit_exprs = {
        "base_amount": "max(early_spend - slope * early_month)",
        "monthly_slope": "max(slope)",
        "step_amount": "max(late_spend - early_spend - slope * (late_month - early_month))",
        "rmse": "sqrt(avg(pow(dy - slope * dx, 2)))",
    }
    return (
        monthly_spend.withColumns(segment_means)
        .withColumns(deviations)
        .withColumn("slope", slope)
        .groupBy("department_id")
        .agg(
            F.expr("int(count(*)) AS n_months"),
            F.expr(f"count_if({segments['early']}) AS n_early"),
            *(
                F.expr(f"if(abs({expr}) < {NEGLIGIBLE_AMOUNT}, 0, {expr}) AS {name}")
                for name, expr in fit_exprs.items()
            ),
        )
        .filter("n_early >= 2 AND n_months > n_early")
        .drop("n_early")
    )


def fit_opex_formula(
    spark: SparkSession, source: Source, *, year: int = PLAN_YEAR, step_month: int = 10
) -> DataFrame:
    """Fit a base, a monthly slope and a fourth-quarter step per department for the next plan.

    Months without ledger lines are treated as missing rather than zero.
    """
    lines = (
        open_model(spark, source).table("actual_opex", year).filter(IS_CALENDAR_MONTH)
    )
    spend = sum_lines("actual_amount").cast("double").alias("spend")
    return fit_formula(lines.groupBy("department_id", "month").agg(spend), step_month)
