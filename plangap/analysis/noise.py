"""Distinguish significant revenue variances from noise caused by a few large orders."""

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plangap.areas import REVENUE
from plangap.functions.money import total
from plangap.functions.variance import is_above, variance_pct
from plangap.model import CELL_KEY, PLAN_YEAR, Source, open_model
from plangap.operators.align import keep_planned
from plangap.operators.lookup import skew_aware_join
from plangap.operators.ranking import top_k_per_group
from plangap.sources.workspace import stage

BAND_QUANTILES = (0.05, 0.95)
"""Quantiles for the lower and upper bounds of a noise band."""

_RESAMPLES = 384

# Large cells are resampled in chunks of about this many lines to avoid task skew.
_LINES_PER_CHUNK = 256


def large_order_sensitivity(
    spark: SparkSession, source: Source, *, year: int = PLAN_YEAR
) -> DataFrame:
    """Check whether each cell over 10% above plan still breaches without its two largest lines."""
    revenue = open_model(spark, source).revenue(year)
    above_plan = revenue.monthly_cells(F.expr("count(actual) AS n_lines")).where(
        F.expr("budget > 0") & is_above(REVENUE.tolerance)
    )
    largest_lines = top_k_per_group(revenue.actuals, CELL_KEY, [F.desc("actual")], 2)
    top_two_totals = largest_lines.groupBy(*CELL_KEY).agg(
        total("actual").alias("top_two")
    )
    return above_plan.join(top_two_totals, list(CELL_KEY)).select(
        F.expr("unit_id AS region_id"),
        "month",
        "n_lines",
        "top_two",
        variance_pct().alias("variance_pct"),
        variance_pct("actual - top_two").alias("variance_pct_without"),
        (~is_above(REVENUE.tolerance, "actual - top_two")).alias("is_explained"),
    )


def variance_noise_bands(
    spark: SparkSession, source: Source, *, year: int = PLAN_YEAR, seed: int = 0
) -> DataFrame:
    """Estimate a confidence interval (noise band) for each monthly revenue variance.

    Uses a Poisson bootstrap: each line gets a Poisson(1) weight in each resample. Weights are
    derived from a hash of the transaction id, so the result is independent of partitioning. A cell
    is flagged `is_beyond_noise` if its entire band lies outside the tolerance.
    """
    revenue = open_model(spark, source).revenue(year)
    cell_summary = stage(revenue.all_cells(F.expr("count(actual) AS n_lines")))
    low_sql, high_sql = (
        f"ordered[int({quantile} * size(ordered))]" for quantile in BAND_QUANTILES
    )
    bands = (
        _resample_chunks(revenue.actuals, cell_summary, seed)
        .selectExpr(*CELL_KEY, "posexplode(revenues) AS (resample, revenue)")
        .groupBy(*CELL_KEY, "resample")
        .agg(F.expr("sum(CAST(revenue AS decimal(28, 2))) AS revenue"))
        .groupBy(*CELL_KEY)
        .agg(F.expr("sort_array(collect_list(revenue)) AS ordered"))
        .selectExpr(*CELL_KEY, f"{low_sql} AS low", f"{high_sql} AS high")
    )
    cells = revenue.labelled(keep_planned(cell_summary)).where("budget > 0")
    is_beyond_noise = (
        f"low_pct > {REVENUE.tolerance} OR high_pct < -{REVENUE.tolerance}"
    )
    return (
        cells.join(bands, list(CELL_KEY), "left")
        .select(
            F.expr("unit_id AS region_id"),
            "month",
            variance_pct().alias("variance_pct"),
            variance_pct("zeroifnull(low)").alias("low_pct"),
            variance_pct("zeroifnull(high)").alias("high_pct"),
        )
        .withColumn("is_beyond_noise", F.expr(is_beyond_noise))
    )


def _resample_chunks(lines: DataFrame, cell_summary: DataFrame, seed: int) -> DataFrame:
    """Compute a `revenues` array for each chunk of a cell's lines, with one sum per resample.

    Single-chunk cells have no partial sums to merge, so only their two band bounds are emitted.
    """
    large_cells = cell_summary.where(f"n_lines > {_LINES_PER_CHUNK}")
    large_cells = large_cells.selectExpr(
        *CELL_KEY, f"ceil(n_lines / {_LINES_PER_CHUNK}) AS n_parts"
    )
    lines = lines.selectExpr(
        *CELL_KEY, f"xxhash64(bigint({seed}), transaction_id) AS draw", "actual"
    )
    revenues = _poisson_resampler()("lines.draw", "lines.amount", F.isnull("part"))
    return (
        skew_aware_join(lines, large_cells, CELL_KEY, "draw", "left")
        .groupBy(*CELL_KEY, F.expr("pmod(draw, n_parts) AS part"))
        .agg(
            F.expr(
                "sort_array(collect_list(struct(draw, double(actual) AS amount))) AS lines"
            )
        )
        .withColumn("revenues", revenues)
    )


def _poisson_resampler() -> Callable[[str, str, Column], Column]:
    """Build a pandas UDF that computes bootstrap sums from per-line seeds and amounts.

    For a single-chunk cell, the UDF returns only the lower and upper band bounds.
    """
    bound_indices = [int(quantile * _RESAMPLES) for quantile in BAND_QUANTILES]
    poisson_cdf = np.cumsum(
        [math.exp(-1) / math.factorial(count) for count in range(10)]
    )
    weight_lookup = np.searchsorted(
        poisson_cdf, (np.arange(2**16) + 0.5) / 2**16
    ).astype(np.uint8)
    state_offsets = np.arange(_RESAMPLES // 4, dtype=np.uint64) * np.uint64(
        0x9E3779B97F4A7C15
    )

    def resample(
        seeds: np.ndarray, amounts: np.ndarray, is_single_chunk: bool
    ) -> np.ndarray:
        # Each line seeds a SplitMix64 sequence; every 16 bits of output select one Poisson weight.
        bits = seeds.view(np.uint64)[:, None] + state_offsets
        bits = (bits ^ bits >> 30) * np.uint64(0xBF58476D1CE4E5B9)
        bits = (bits ^ bits >> 27) * np.uint64(0x94D049BB133111EB)
        sums = amounts @ weight_lookup.take((bits ^ bits >> 31).view(np.uint16))
        return np.sort(sums)[bound_indices] if is_single_chunk else sums

    @F.pandas_udf("array<double>")
    def resample_udf(
        seeds: pd.Series, amounts: pd.Series, is_single_chunk: pd.Series
    ) -> pd.Series:
        return pd.Series(list(map(resample, seeds, amounts, is_single_chunk)))

    return resample_udf
