"""Exception threshold calibration.

Percentage variance is much noisier on small budgets than on large ones, so a single threshold flags
too many small cells. These jobs quantify that effect and provide size-dependent thresholds.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plangap.areas import REVENUE, TOLERANCE
from plangap.functions.money import total
from plangap.functions.variance import is_beyond, min_required_tolerance, variance_pct
from plangap.model import PLAN_YEAR, Source, open_model
from plangap.operators.grains import REGION_GRAINS, aggregate_by_grains
from plangap.operators.running import running_totals

CANDIDATE_THRESHOLDS = range(5, 101, 5)


def grain_aware_flags(
    spark: SparkSession,
    source: Source,
    *,
    year: int = PLAN_YEAR,
    cell_threshold: int = 25,
    total_threshold: int = REVENUE.tolerance,
) -> DataFrame:
    """Flag revenue variances using a wide threshold for cells and a tighter one for rollups."""
    cells = open_model(spark, source).revenue(year).monthly_cells()
    grain_totals = aggregate_by_grains(
        cells.withColumnRenamed("unit_id", "region_id"),
        REGION_GRAINS,
        total("budget").alias("budget"),
        total("actual").alias("actual"),
    )
    threshold_sql = f"if(grain = 'region_month', {cell_threshold}, {total_threshold})"
    return grain_totals.withColumns(
        {
            "variance_pct": variance_pct(),
            "threshold": F.expr(threshold_sql),
            "is_flagged": is_beyond(threshold_sql),
        }
    )


def threshold_sweep(
    spark: SparkSession,
    source: Source,
    *,
    year: int = PLAN_YEAR,
    thresholds: Sequence[int] = CANDIDATE_THRESHOLDS,
) -> DataFrame:
    """Compute the cell count and total absolute variance flagged by each candidate threshold.

    Cells are aggregated once into a histogram of integer percentages, and only that small
    histogram is compared with every candidate.
    """
    if not thresholds or any(
        threshold < 0 or threshold % 1 for threshold in thresholds
    ):
        raise ValueError("thresholds must be whole percentages of 0 or more")
    bucket = F.least(
        F.zeroifnull(min_required_tolerance()), F.lit(max(thresholds) + 1)
    ).cast("int")
    histogram = (
        open_model(spark, source)
        .cells(year)
        .groupBy("area", bucket.alias("needed"))
        .agg(F.expr("count(*) AS n"), total("abs(actual - budget)").alias("variance"))
    )
    return (
        histogram.withColumn("threshold", F.explode(F.lit(sorted(set(thresholds)))))
        .groupBy("area", "threshold")
        .agg(
            F.expr("sum(n) AS n_cells"),
            F.expr("sum(if(needed > threshold, n, 0)) AS n_flagged"),
            total("variance", "needed > threshold").alias("flagged_variance"),
        )
    )


def add_size_band(cells: DataFrame) -> DataFrame:
    """Filter to positive budgets and add `size_band`, the number of integer digits in the budget."""
    return cells.filter("budget > 0").withColumn(
        "size_band", F.expr("length(floor(budget))")
    )


def fit_thresholds(cells: DataFrame, coverage_pct: int) -> DataFrame:
    """Find the smallest integer threshold covering `coverage_pct` of cells per area and size band.

    The quantile is exact, computed from a cumulative histogram of integer percentages.
    """
    histogram = cells.groupBy(
        "area", "size_band", min_required_tolerance().alias("needed")
    ).count()
    cumulative_counts = running_totals(
        histogram,
        ["needed"],
        {"n_within": "count"},
        {"n_cells": "count"},
        by=["area", "size_band"],
    )
    return (
        cumulative_counts.filter(f"100 * n_within >= {coverage_pct} * n_cells")
        .groupBy("area", "size_band")
        .agg(F.expr("bigint(min(needed)) AS learned"))
    )


def learn_flag_thresholds(
    spark: SparkSession,
    source: Source,
    *,
    year: int = PLAN_YEAR,
    coverage_pct: int = 90,
) -> DataFrame:
    """Flag cells using thresholds fitted to cover `coverage_pct` of prior-year cells per size band.

    Size bands with no prior-year data fall back to the area's default tolerance.
    """
    model = open_model(spark, source)
    # Safe to broadcast: at most 2 areas x 26 size bands, as a budget has up to 26 integer digits.
    thresholds = F.broadcast(
        fit_thresholds(add_size_band(model.cells(year - 1)), coverage_pct)
    )
    return (
        add_size_band(model.cells(year))
        .join(thresholds, ["area", "size_band"], "left")
        .withColumn("threshold", F.expr(f"coalesce(learned, {TOLERANCE})"))
        .withColumn("is_flagged", is_beyond("threshold"))
        .selectExpr("area", "unit_id", "month", "size_band", "threshold", "is_flagged")
    )
