"""Median polish (Tukey, 1977) of the region-by-month table of variance percentages.

The median is translation-equivariant, so after each sweep a region's effect is the median of its
percentages minus the month effects, and vice versa. The month effects are therefore the only
state carried between sweeps: region effects are recomputed within each region's row, so the table
is not reshuffled after the initial grouping.

The number of distinct months in a plan is unbounded. If there are too many to hold on the driver,
both effects are computed as DataFrames and joined to the cells, with the same result.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plangap.functions.variance import variance_pct
from plangap.model import PLAN_YEAR, Source, open_model
from plangap.operators.lookup import skew_aware_join
from plangap.operators.median import exact_medians_by_group, ranked_medians
from plangap.sources.workspace import checkpoint_reliably, stage, stage_with_metrics

NEGLIGIBLE_PCT = 1e-6
"""Percentages below this magnitude are treated as floating-point error and reported as 0."""

_MONTHS_IN_MEMORY = 64


def median_polish(cells: DataFrame, sweeps: int) -> DataFrame:
    """Add `unit_effect` and `month_effect` to rows of `unit_id`, `month` and `variance_pct`."""
    cells, [n_cells, n_months] = stage_with_metrics(
        cells.select("unit_id", "month", "variance_pct"),
        "count(*)",
        "approx_count_distinct(month)",
    )
    if n_months > _MONTHS_IN_MEMORY:
        return _median_polish_with_joins(cells, sweeps)
    cells_by_unit = checkpoint_reliably(
        cells.groupBy("unit_id").agg(
            F.expr("collect_list(struct(month, variance_pct)) AS months")
        )
    )
    month_effects = {}
    for _ in range(sweeps):
        fitted = _with_unit_effects(cells_by_unit, month_effects)
        month_effects = exact_medians_by_group(
            fitted, "month", "variance_pct - unit_effect", n_cells
        )
    return fitted.withColumn(
        "month_effect", F.expr(_month_effect_sql("month", month_effects))
    )


def region_month_effects(
    spark: SparkSession, source: Source, *, year: int = PLAN_YEAR, sweeps: int = 5
) -> DataFrame:
    """Decompose each revenue variance percentage into a region effect, month effect and residual.

    Using medians prevents a single outlier from distorting its region and month effects.
    """
    if sweeps < 1:
        raise ValueError("median polish takes at least one sweep")
    cells = open_model(spark, source).revenue(year).monthly_cells().filter("budget > 0")
    exprs = {
        "variance_pct": "variance_pct",
        "region_effect": "unit_effect",
        "month_effect": "month_effect",
        "residual": "variance_pct - unit_effect - month_effect",
    }
    return median_polish(
        cells.withColumn("variance_pct", variance_pct()), sweeps
    ).selectExpr(
        "unit_id AS region_id",
        "month",
        *(
            f"if(abs({sql}) < {NEGLIGIBLE_PCT}, 0, {sql}) AS {name}"
            for name, sql in exprs.items()
        ),
    )


def _median_polish_with_joins(cells: DataFrame, sweeps: int) -> DataFrame:
    def with_medians(
        df: DataFrame, key: str, other_key: str, value: str, alias: str
    ) -> DataFrame:
        medians = stage(ranked_medians(df, key, value, other_key).toDF(key, alias))
        return stage(skew_aware_join(df.drop(alias), medians, [key], other_key))

    df = cells.withColumn("month_effect", F.lit(0.0))
    for _ in range(sweeps):
        df = with_medians(
            df, "unit_id", "month", "variance_pct - month_effect", "unit_effect"
        )
        df = with_medians(
            df, "month", "unit_id", "variance_pct - unit_effect", "month_effect"
        )
    return df


def _with_unit_effects(
    cells_by_unit: DataFrame, month_effects: Mapping[int, float]
) -> DataFrame:
    residual = f"cell.variance_pct - {_month_effect_sql('cell.month', month_effects)}"
    sorted_residuals = F.expr(f"sort_array(transform(months, cell -> {residual}))")
    median = F.expr(
        "(ordered[(size(ordered) - 1) div 2] + ordered[size(ordered) div 2]) / 2"
    )
    return (
        cells_by_unit.withColumn("ordered", sorted_residuals)
        .withColumn("unit_effect", median)
        .selectExpr("unit_id", "unit_effect", "inline(months)")
    )


def _month_effect_sql(month: str, effects: Mapping[int, float]) -> str:
    entries = ", ".join(f"{number}, {effect!r}D" for number, effect in effects.items())
    return f"map({entries})[{month}]" if effects else "0"
