"""Weighted allocation of costs and sales to regions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plangap.functions.money import as_total
from plangap.functions.periods import IS_CALENDAR_MONTH, explode_months
from plangap.model import PLAN_YEAR, Source, open_model
from plangap.operators import allocation
from plangap.operators.align import align, union_by_name, fill_missing_amounts
from plangap.operators.running import running_totals
from plangap.sources.workspace import stage


def usable_weights(region_weights: DataFrame, *grain: str) -> DataFrame:
    """Sum weights by `grain`, excluding negative weights and null regions, years or weights."""
    valid_rows = region_weights.filter(
        "region_id IS NOT NULL AND year IS NOT NULL AND weight >= 0"
    )
    return valid_rows.groupBy(*grain).agg(F.expr("sum(weight) AS weight"))


def weight_buckets(spark: SparkSession, source: Source) -> DataFrame:
    """Convert region weights to cumulative half-open intervals, both per year and overall."""
    weights = usable_weights(
        open_model(spark, source).table("region_weights"), "year", "region_id"
    )
    intervals = running_totals(
        weights, ["year", "region_id"], {"overall_upper": "weight"}
    )
    intervals = intervals.withColumn("overall_lower", F.expr("overall_upper - weight"))
    year_totals = intervals.groupBy("year").agg(
        F.expr("min(overall_lower) AS year_start"), F.expr("sum(weight) AS total")
    )
    return intervals.join(stage(year_totals), "year").selectExpr(
        "year",
        "region_id",
        "weight",
        "overall_lower - year_start AS lower_bound",
        "overall_upper - year_start AS upper_bound",
        "total",
        "overall_lower",
        "overall_upper",
    )


def weighted_assign(spark: SparkSession, source: Source, *, seed: int = 0) -> DataFrame:
    """Assign each ledger line to a region by weighted sampling, using weights from all years."""
    model = open_model(spark, source)
    ledger_lines = model.table("actual_opex").select("actual_id", "actual_amount")
    weights = usable_weights(model.table("region_weights"), "region_id")
    return allocation.weighted_assign(
        ledger_lines, weights, "actual_id", "region_id", seed
    )


def weighted_assign_grouped(
    spark: SparkSession, source: Source, *, year: int = PLAN_YEAR, seed: int = 0
) -> DataFrame:
    """Resample each sales line's region using its year's weights, for a territory what-if."""
    model = open_model(spark, source)
    years = (year - 1, year)
    weights = usable_weights(model.table("region_weights"), "year", "region_id")
    return allocation.weighted_assign_grouped(
        model.sales(*years).select("transaction_id", "year"),
        weights.withColumnRenamed("region_id", "assigned_region_id"),
        by="year",
        groups=years,
        key="transaction_id",
        member="assigned_region_id",
        seed=seed,
    )


def allocate_opex_to_regions(
    spark: SparkSession, source: Source, *, year: int = PLAN_YEAR
) -> DataFrame:
    """Allocate total OpEx to regions by weight and compute each region's monthly net variance."""
    model = open_model(spark, source)
    revenue, opex = model.books(year)
    weights = model.table("region_weights", year)
    share = F.col("weight") / usable_weights(weights).scalar()
    region_months = (
        usable_weights(weights, "region_id")
        .filter("weight > 0")
        .select(F.expr("region_id AS unit_id"), share.alias("share"), explode_months())
    )
    cells = align(
        union_by_name([revenue.plan, region_months]),
        revenue.actuals,
        ["unit_id", "month"],
        F.expr("max(share) AS share"),
    )
    monthly_opex = (
        align(opex.plan, opex.actuals, ["month"])
        .filter(IS_CALENDAR_MONTH)
        .selectExpr("month", "budget AS planned_spend", "actual AS spend")
    )
    joined = cells.filter("share IS NOT NULL").join(
        F.broadcast(monthly_opex), "month", "left"
    )
    return fill_missing_amounts(
        joined, "budget", "actual", "planned_spend", "spend"
    ).select(
        F.expr("unit_id AS region_id"),
        "month",
        as_total("actual - budget").alias("revenue_variance"),
        F.expr("share * planned_spend AS allocated_budget"),
        F.expr("share * spend AS allocated_actual"),
        F.expr("actual - budget + share * (planned_spend - spend) AS net_variance"),
    )
