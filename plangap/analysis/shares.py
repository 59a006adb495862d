"""Outlier-robust trend detection for each region's share of company revenue."""

import math
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plangap.functions.money import percent_of, sum_lines
from plangap.model import PLAN_YEAR, Source, open_model
from plangap.sources.workspace import stage


def softening_regions(
    spark: SparkSession, source: Source, *, year: int = PLAN_YEAR, z: float = 1.96
) -> DataFrame:
    """Test each region's share of company revenue for a monotonic trend over two years.

    Only months with positive company revenue are included. Across all pairs of these months,
    `trend_score` is the number of increases minus decreases (Mann-Kendall), and `share_slope` is
    the median change in percentage points per month (Theil-Sen). A trend is significant if its
    score is more than `z` standard deviations from zero.
    """
    revenue = open_model(spark, source).revenue(year - 1, year)
    by_period = revenue.actuals.groupBy(
        "unit_id", F.expr("year * 12 + month AS period")
    )
    cells = stage(by_period.agg(sum_lines("actual").alias("actual")))
    company_totals = (
        cells.groupBy("period").agg(F.sum("actual").alias("total")).filter("total > 0")
    )
    totals_by_period = dict(sorted(company_totals.collect()))

    shares = [
        percent_of(f"zeroifnull(revenues[{period}])", f"{total:f}")
        for period, total in totals_by_period.items()
    ]
    # 24 months give at most 276 pairs, so a region's slopes fit in a single array column.
    pairs_sql = ", ".join(
        f"({start_idx}, {end_idx}, {end - start})"
        for (start_idx, start), (end_idx, end) in combinations(
            enumerate(totals_by_period), 2
        )
    )
    slopes_sql = f"""sort_array(transform(
        CAST(array({pairs_sql}) AS array<struct<early: int, late: int, months: int>>),
        pair -> (shares[pair.late] - shares[pair.early]) / pair.months))"""
    n = len(totals_by_period)
    critical_value = z * math.sqrt(n * (n - 1) * (2 * n + 5) / 18)
    regions = cells.groupBy("unit_id").agg(
        F.expr("map_from_entries(collect_list(struct(period, actual))) AS revenues")
    )
    return (
        revenue.labelled(regions)
        .withColumn("shares", F.array(*shares).cast("array<double>"))
        .withColumn("slopes", F.expr(slopes_sql))
        .selectExpr(
            "unit_id AS region_id",
            "aggregate(slopes, 0, (score, slope) -> score + int(sign(slope))) AS trend_score",
            "(get(slopes, (size(slopes) - 1) div 2) + get(slopes, size(slopes) div 2)) / 2"
            " AS share_slope",
            f"""CASE WHEN trend_score < {-critical_value} THEN 'softening'
                WHEN trend_score > {critical_value} THEN 'gaining' ELSE 'steady' END AS trend""",
        )
    )
