"""Variance measures and flags for cells (rows with a `budget` and an `actual`)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plangap.functions.money import as_total
from plangap.functions.variance import (
    Threshold,
    banded_flag,
    is_beyond,
    symmetric_flag,
    variance_pct,
)

# Labels for the annual reports, which also label variances that are within the threshold.
REVENUE_REPORT_LABELS = ("FLAG", "OK")
OPEX_REPORT_LABELS = ("OVERSPEND - FLAG", "UNDERSPEND", "ON PLAN")


def variance_measures(cells: DataFrame, on_zero: float | None = None) -> DataFrame:
    """Add `variance_dollar` and `variance_pct`; the percentage is `on_zero` for a zero budget."""
    percentage = (
        variance_pct()
        if on_zero is None
        else F.coalesce(variance_pct(), F.lit(on_zero))
    )
    return cells.withColumns(
        {"variance_dollar": as_total("actual - budget"), "variance_pct": percentage}
    )


def flag_symmetric(
    cells: DataFrame,
    threshold: Threshold = 10,
    labels: tuple[str, str] = REVENUE_REPORT_LABELS,
) -> DataFrame:
    """Add an `exception_flag` that marks variances beyond the threshold in either direction."""
    return cells.withColumn("exception_flag", symmetric_flag(threshold, labels))


def flag_banded(
    cells: DataFrame,
    upper: Threshold = 5,
    lower: Threshold = -5,
    labels: tuple[str, str, str] = OPEX_REPORT_LABELS,
) -> DataFrame:
    """Add an `exception_flag` that classifies each cell as overspent, underspent or on plan."""
    return cells.withColumn("exception_flag", banded_flag(upper, lower, labels))


def favorability(
    cells: DataFrame, polarity: int | str, threshold: Threshold
) -> DataFrame:
    """Add `favorable_variance`, `is_favorable` and a red, yellow or green `status`.

    The sign comes from the dollar variance, not the percentage, so negative budgets cannot flip it.
    """
    favorable_variance = f"({polarity}) * (actual - budget)"
    colour = F.expr(f"if({favorable_variance} >= 0, 'green', 'red')")
    return cells.withColumns(
        {
            "favorable_variance": as_total(favorable_variance),
            "is_favorable": F.expr(f"{favorable_variance} >= 0"),
            "status": F.when(is_beyond(threshold), colour).otherwise("yellow"),
        }
    )
