"""Monthly phasing of annual revenue targets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plangap.functions.money import as_total, rounded_ratio, sum_lines, total
from plangap.functions.periods import MONTHS, explode_months
from plangap.model import PLAN_YEAR, Source, open_model


def seasonality_curve(sales: DataFrame) -> DataFrame:
    """Return a single row whose `curve` array holds cumulative weights for months 0 through 12.

    Each month's weight is its net revenue, clamped to a minimum of zero. If all weights are zero,
    the months are weighted equally.
    """
    monthly_revenue = sales.groupBy("month").agg(
        sum_lines("net_revenue").alias("revenue")
    )
    curve = F.array(
        *(total("greatest(revenue, 0)", f"month <= {month}") for month in (0, *MONTHS))
    )
    return monthly_revenue.agg(curve.alias("sold")).selectExpr(
        "if(sold[12] > 0, sold, sequence(0, 12)) AS curve"
    )


def phase_targets(targets: DataFrame, curve: DataFrame) -> DataFrame:
    """Split each `annual_budget` into twelve monthly rows according to the seasonality curve.

    Monthly amounts are the differences between rounded year-to-date amounts. Each is within a
    cent of its exact share, and together they sum exactly to the annual budget.
    """
    ytd_columns = {
        "through_month": rounded_ratio("annual_budget * curve[month]", "curve[12]", 2),
        "before_month": rounded_ratio(
            "annual_budget * curve[month - 1]", "curve[12]", 2
        ),
    }
    return (
        targets.withColumn("curve", curve.scalar())
        .select("*", explode_months())
        .withColumns(ytd_columns)
        .select(
            *targets.drop("annual_budget").columns,
            "month",
            "annual_budget",
            F.expr(
                "double(curve[month] - curve[month - 1]) / double(curve[12]) AS month_share"
            ),
            as_total("through_month - before_month").alias("phased_budget"),
        )
    )


def phase_annual_plan(
    spark: SparkSession, source: Source, *, year: int = PLAN_YEAR
) -> DataFrame:
    """Phase each region's annual target by prior-year company seasonality, preserving its total."""
    model = open_model(spark, source)
    plan = model.table("budget_revenue", year)
    targets = plan.groupBy("region_id").agg(
        total("budgeted_revenue").alias("annual_budget")
    )
    return phase_targets(targets, seasonality_curve(model.sales(year - 1)))
