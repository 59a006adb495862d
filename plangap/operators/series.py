"""Window functions over monthly time series.

Inputs are pre-aggregated to one row per unit and month, and every window is partitioned by unit.
Partition size is therefore bounded by the number of months, regardless of transaction volume.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plangap.functions.money import as_total
from plangap.functions.variance import variance_pct

# RANGE frames are ordered by this index so that a missing month does not shift the frame bounds.
_MONTH_INDEX = "year * 12 + month"


def year_to_date(cells: DataFrame, unit_col: str) -> DataFrame:
    """Compute the year-to-date budget, actual and variance for each unit and month."""
    ytd_window = f"OVER (PARTITION BY {unit_col}, year ORDER BY month)"
    sums = cells.select(
        unit_col,
        "year",
        "month",
        as_total(f"sum(budget) {ytd_window}").alias("ytd_budget"),
        as_total(f"sum(actual) {ytd_window}").alias("ytd_actual"),
    )
    return sums.withColumns(
        {
            "ytd_variance": as_total("ytd_actual - ytd_budget"),
            "ytd_variance_pct": variance_pct("ytd_actual", "ytd_budget"),
        }
    )


def trailing_sums(cells: DataFrame, unit_col: str, months: int) -> DataFrame:
    """Compute rolling sums per unit over `months` calendar months, including the current one."""
    if months < 1:
        raise ValueError("a window must cover at least one month")
    window = f"OVER (PARTITION BY {unit_col} ORDER BY {_MONTH_INDEX} RANGE {months - 1} PRECEDING)"
    sums = cells.select(
        unit_col,
        "year",
        "month",
        F.expr(f"int(count(*) {window}) AS n_months"),
        as_total(f"sum(budget) {window}").alias("rolling_budget"),
        as_total(f"sum(actual) {window}").alias("rolling_actual"),
    )
    return sums.withColumn(
        "rolling_variance_pct", variance_pct("rolling_actual", "rolling_budget")
    )


def growth_rates(monthly: DataFrame, unit_col: str) -> DataFrame:
    """Add `mom_pct` and `yoy_pct`, null where the prior period's `actual` is missing or zero."""
    lag_columns = {
        name: F.expr(
            f"max(actual) OVER (PARTITION BY {unit_col} ORDER BY {_MONTH_INDEX}"
            f" RANGE BETWEEN {offset} PRECEDING AND {offset} PRECEDING)"
        )
        for name, offset in (("last_month", 1), ("last_year", 12))
    }
    growth_columns = {
        "mom_pct": variance_pct("actual", "last_month"),
        "yoy_pct": variance_pct("actual", "last_year"),
    }
    return (
        monthly.withColumns(lag_columns).withColumns(growth_columns).drop(*lag_columns)
    )


def consecutive_month_runs(
    cells: DataFrame, by: Sequence[str], *measures: Column
) -> DataFrame:
    """Aggregate each group's consecutive months into `first_month`, `last_month` and `n_months`."""
    run_id = F.expr(
        f"bigint(month) - row_number() OVER (PARTITION BY {', '.join(by)} ORDER BY month)"
    )
    return (
        cells.withColumn("_run", run_id)
        .groupBy(*by, "_run")
        .agg(
            F.expr("min(month) AS first_month"),
            F.expr("max(month) AS last_month"),
            F.expr("int(count(*)) AS n_months"),
            *measures,
        )
        .drop("_run")
    )


def rising_variance_runs(cells: DataFrame, min_rises: int) -> DataFrame:
    """Find each unit's runs of consecutive months with an increasing variance percentage.

    `cells` must cover a single year. A run starts in the month before its first increase. A
    missing month or a zero budget ends it.
    """
    lag_expr = (
        "lag(struct(month, budget, actual)) OVER (PARTITION BY unit_id ORDER BY month)"
    )
    # Cross-multiply instead of dividing so that equal percentages compare as exactly equal.
    change_expr = "actual * before.budget - before.actual * budget"
    increases = (
        cells.filter("budget != 0")
        .withColumn("before", F.expr(lag_expr))
        .filter("bigint(month) - before.month = 1")
        .filter(f"sign({change_expr}) * sign(budget) * sign(before.budget) > 0")
        .withColumns(
            {
                "pct": variance_pct(),
                "pct_before": variance_pct("before.actual", "before.budget"),
            }
        )
    )
    runs = consecutive_month_runs(
        increases,
        ["unit_id"],
        F.expr("min(pct_before) AS first_pct"),
        F.expr("max(pct) AS last_pct"),
        F.expr("max(pct - pct_before) AS largest_rise"),
    )
    return (
        runs.filter(f"n_months >= {min_rises}")
        .withColumn("first_month", F.expr("first_month - 1"))
        .withColumnRenamed("n_months", "rises")
    )
