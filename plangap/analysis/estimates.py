"""Approximate aggregates from sketches and samples, with known error and bounded memory."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plangap.functions.money import as_total
from plangap.model import PLAN_YEAR, Source, open_model
from plangap.operators.align import align_plan_driven
from plangap.operators.grains import REGION_GRAINS, aggregate_by_grains
from plangap.operators.lookup import skew_aware_join

# 2**14 HyperLogLog registers give a standard error of 0.8%. Low-cardinality cells use a sparse,
# nearly exact representation.
_DISTINCT_SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 4000


def approx_active_customers(
    spark: SparkSession, source: Source, *, year: int = PLAN_YEAR
) -> DataFrame:
    """Estimate distinct active customers by region and month, with rollups.

    Rollups merge the per-cell HyperLogLog sketches, so a customer active in many cells counts once.
    """
    cell_sketches = (
        open_model(spark, source)
        .sales(year)
        .groupBy("region_id", "month")
        .agg(
            F.expr("count(*) AS n_lines"),
            F.expr(
                f"hll_sketch_agg(customer_id, {_DISTINCT_SKETCH_BITS}) AS customers"
            ),
        )
    )
    return aggregate_by_grains(
        cell_sketches,
        REGION_GRAINS,
        F.expr("sum(n_lines) AS n_lines"),
        F.expr("hll_sketch_estimate(hll_union_agg(customers)) AS n_customers"),
    )


def approx_line_quantiles(
    spark: SparkSession, source: Source, *, year: int = PLAN_YEAR
) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of line revenue per country and channel."""
    revenue = open_model(spark, source).revenue(year)
    quantiles_sql = (
        f"percentile_approx(actual, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY})"
    )
    country_lookup = revenue.units.select("unit_id", "country")
    return (
        skew_aware_join(revenue.actuals, country_lookup, ["unit_id"], "transaction_id")
        .groupBy("country", "channel_id")
        .agg(F.expr("count(*) AS n_lines"), F.expr(f"{quantiles_sql} AS q"))
        .selectExpr("* EXCEPT (q)", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99")
    )


def approx_frequent_customers(
    spark: SparkSession,
    source: Source,
    *,
    year: int = PLAN_YEAR,
    min_share: float = 0.002,
) -> DataFrame:
    """Find customers with at least `min_share` of annual sales lines, for `year` and the prior year.

    A frequent-items sketch avoids shuffling a count for every customer. Its error is well below
    `min_share / 4`, so a cutoff of `0.75 * min_share` gives no false negatives and excludes all
    customers with a share below `min_share / 2`.
    """
    top_k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(20 / min_share)
    return (
        open_model(spark, source)
        .sales(year - 1, year)
        .filter("customer_id IS NOT NULL")
        .groupBy("year")
        .agg(
            F.expr("count(*) AS year_lines"),
            F.expr(
                f"approx_top_k(customer_id, {top_k}, {max_items_tracked}) AS leaders"
            ),
        )
        .selectExpr("year", "inline(leaders) AS (customer_id, est_lines)", "year_lines")
        .filter(f"est_lines >= {0.75 * min_share}D * year_lines")
    )


def flash_revenue_estimate(
    spark: SparkSession,
    source: Source,
    *,
    year: int = PLAN_YEAR,
    one_in: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Estimate monthly company revenue and its standard error from a sample of sales lines.

    Sampling hashes the transaction id, so it is deterministic and independent of row order.
    """
    revenue = open_model(spark, source).revenue(year)
    hash_cutoff = -(2**63) + (2**64 - 1) // one_in
    sample = revenue.actuals.filter(
        f"xxhash64(bigint({seed}), transaction_id) <= {hash_cutoff}"
    )
    sampling_variance_sql = (
        f"{one_in * (one_in - 1)} * coalesce(sum(actual * actual), 0)"
    )
    monthly_totals = align_plan_driven(
        revenue.plan,
        sample,
        ["month"],
        F.expr("count(actual) AS n_sampled"),
        F.expr(f"sqrt({sampling_variance_sql}) AS std_error"),
    )
    estimate = as_total(f"{one_in} * actual").alias("est_actual")
    return monthly_totals.select("month", "budget", "n_sampled", estimate, "std_error")
