"""OpEx exception history, reconstructed from ledger posting timestamps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plangap.areas import OPEX
from plangap.functions.money import as_total
from plangap.functions.periods import utc_date
from plangap.functions.variance import is_above
from plangap.model import CELL_KEY, PLAN_YEAR, Source, open_model
from plangap.operators.align import align


def overspend_history(
    spark: SparkSession,
    source: Source,
    *,
    year: int = PLAN_YEAR,
    threshold: float = OPEX.tolerance,
) -> DataFrame:
    """Return the dates on which each OpEx cell's overspend flag was raised or cleared.

    Simulates a check at the end of each UTC day. The result shows when an overspend first became
    detectable, and which overspends were later cleared by a reversal.
    """
    opex = open_model(spark, source).opex(year)
    lines = opex.actuals.withColumn("posted_on", utc_date("posted_at"))
    # The window has one row per day. The plan row has a null posting date, so it sorts first.
    window = f"OVER (PARTITION BY {', '.join(CELL_KEY)} ORDER BY posted_on NULLS FIRST)"
    daily_totals = align(opex.plan, lines, [*CELL_KEY, "posted_on"]).withColumns(
        {
            "budget": F.expr(f"max(budget) {window}"),
            "spend": as_total(f"sum(actual) {window}"),
        }
    )
    is_over = is_above(threshold, "spend")
    was_over = is_above(threshold, "spend - actual")
    transitions = daily_totals.filter("budget > 0").filter(is_over != was_over)
    return opex.labelled(transitions).select(
        F.expr("unit_id AS department_id"),
        "month",
        "posted_on",
        F.when(is_over, "raised").otherwise("cleared").alias("event"),
        "budget",
        "spend",
    )
