"""Daily pacing of month-to-date revenue against plan."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plangap.functions.money import as_total
from plangap.functions.periods import IS_CALENDAR_MONTH, days_in_month
from plangap.model import CELL_KEY, PLAN_YEAR, Source, open_model
from plangap.operators.align import align


def daily_pacing(
    spark: SparkSession, source: Source, *, year: int = PLAN_YEAR
) -> DataFrame:
    """Compute month-to-date revenue and prorated budget per planned region and calendar day.

    The budget is assigned to the first of the month, and running totals are computed only over days
    that have data. These are then forward-filled, so days without activity are never shuffled or
    sorted.
    """
    revenue = open_model(spark, source).revenue(year)
    plan = revenue.plan.filter(IS_CALENDAR_MONTH).withColumn("day", F.lit(1))
    window_sql = f"OVER (PARTITION BY {', '.join(CELL_KEY)} ORDER BY day)"
    day_ranges = align(plan, revenue.actuals, [*CELL_KEY, "day"]).withColumns(
        {
            "budget": F.expr(f"max(budget) {window_sql}"),
            "mtd_actual": as_total(f"coalesce(sum(actual) {window_sql}, 0)"),
            "last_day": F.coalesce(
                F.expr(f"lead(day) {window_sql} - 1"), days_in_month()
            ),
        }
    )
    return (
        revenue.labelled(day_ranges.filter("budget IS NOT NULL"))
        .withColumn("day", F.expr("explode(sequence(day, last_day))"))
        .withColumn("n_days", days_in_month())
        .select(
            F.expr("unit_id AS region_id"),
            F.expr("make_date(year, month, day) AS full_date"),
            as_total("budget * day / n_days").alias("mtd_budget"),
            "mtd_actual",
        )
        .withColumn("mtd_variance", as_total("mtd_actual - mtd_budget"))
    )
