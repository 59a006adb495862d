"""Drill-down from OpEx variances to the underlying ledger lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plangap.areas import OPEX
from plangap.functions.money import as_total, total
from plangap.functions.periods import IS_CALENDAR_MONTH, utc_date
from plangap.functions.variance import is_above
from plangap.model import PLAN_YEAR, Source, open_model
from plangap.operators.ranking import top_k_per_group

CLOSING_DAY = 6
"""A period closes at 00:00 UTC on this day of the following month."""


def restatements_after_close(
    spark: SparkSession,
    source: Source,
    *,
    year: int = PLAN_YEAR,
    closing_day: int = CLOSING_DAY,
) -> DataFrame:
    """Return OpEx cells with postings after period close, with their at-close and current flags."""
    opex = open_model(spark, source).opex(year)
    close_date = F.expr(f"add_months(make_date({year}, 1, {closing_day}), month)")
    lines = opex.actuals.filter(IS_CALENDAR_MONTH)
    lines = lines.withColumn("is_late", utc_date("posted_at") >= close_date)
    cells = opex.with_actuals(lines).monthly_cells(
        total("actual", "NOT is_late").alias("actual_at_close"),
        F.expr("count_if(is_late) AS n_late"),
    )
    return cells.filter("n_late > 0").select(
        F.expr("unit_id AS department_id"),
        "month",
        "budget",
        "actual_at_close",
        "actual",
        "n_late",
        OPEX.flag("actual_at_close").alias("flag_at_close"),
        OPEX.flag().alias("flag_now"),
    )


def ledger_lines_behind_overspend(
    spark: SparkSession, source: Source, *, year: int = PLAN_YEAR, k: int = 3
) -> DataFrame:
    """Return the `k` largest ledger lines for each cell more than 5% over a positive budget."""
    opex = open_model(spark, source).opex(year)
    cell_key = ["unit_id", "month"]
    overspent_cells = (
        opex.monthly_cells()
        .filter(F.expr("budget > 0") & is_above(OPEX.tolerance))
        .select(*cell_key, as_total("actual - budget").alias("overspend"))
    )
    top_lines = top_k_per_group(
        opex.actuals, cell_key, [F.desc("actual"), "actual_id"], k
    )
    return top_lines.join(overspent_cells, cell_key).selectExpr(
        "unit_id AS department_id",
        "month",
        "position",
        "actual_id",
        "actual AS actual_amount",
        "memo",
        "overspend",
    )
