"""Backtesting of alert rules against each unit's full-year variance."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plangap.areas import TOLERANCE
from plangap.functions.periods import IS_CALENDAR_MONTH
from plangap.functions.variance import Threshold, is_beyond
from plangap.model import PLAN_YEAR, Source, open_model

# Window frame for each aggregation period, in months relative to the current cell.
_WINDOW_FRAMES = {
    "month": "CURRENT ROW AND CURRENT ROW",
    "quarter": "2 PRECEDING AND CURRENT ROW",
    "to_date": "UNBOUNDED PRECEDING AND CURRENT ROW",
    "year": "UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING",
}


def backtest_alert_rules(
    spark: SparkSession,
    source: Source,
    *,
    year: int = PLAN_YEAR,
    wide_threshold: float = 25,
) -> DataFrame:
    """Count raised, confirmed and missed alerts by area, rule and month.

    Rules evaluate a single month ('monthly', or 'wide' with a wider threshold), a trailing
    three-month window ('rolling') or the year to date ('ytd'). An alert is confirmed if the unit's
    full-year variance breaches the tolerance in the same direction. A miss (false negative) is a
    cell with no alert whose unit breaches the tolerance for the full year.
    """
    cells = open_model(spark, source).cells(year).filter(IS_CALENDAR_MONTH)
    window_sums = (
        f"sum({measure}) OVER (PARTITION BY area, unit_id ORDER BY month RANGE BETWEEN {frame})"
        f" AS {period}_{measure}"
        for period, frame in _WINDOW_FRAMES.items()
        for measure in ("actual", "budget")
    )
    rules = {
        "monthly": _breach_direction("month"),
        "wide": _breach_direction("month", wide_threshold),
        "rolling": _breach_direction("quarter"),
        "ytd": _breach_direction("to_date"),
    }
    return (
        cells.selectExpr("area", "month", *window_sums)
        .withColumns({**rules, "outcome": _breach_direction("year")})
        .unpivot(["area", "month", "outcome"], list(rules), "rule", "alert")
        .groupBy("area", "rule", "month")
        .agg(
            F.expr("count(*) AS n_cells"),
            F.expr("count_if(alert != 0) AS n_alerts"),
            F.expr("count_if(alert != 0 AND alert = outcome) AS n_confirmed"),
            F.expr("count_if(alert = 0 AND outcome != 0) AS n_missed"),
        )
    )


def _breach_direction(period: str, threshold: Threshold = TOLERANCE) -> Column:
    """Return 1 (over budget) or -1 (under budget) if the period breaches the threshold, else 0."""
    actual_col = f"{period}_actual"
    budget_col = f"{period}_budget"
    direction = F.expr(f"int(sign({actual_col} - {budget_col}))")
    return F.when(is_beyond(threshold, actual_col, budget_col), direction).otherwise(0)
