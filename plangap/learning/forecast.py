"""Forecast revenue by region and month for comparison with the uniform-growth plan.

Prior-year revenue for a single region and month is noisy because it depends on a few orders. This
forecast estimates seasonality at the company level instead and allocates it top-down to regions:

    forecast = company forecast * the region's share of lines * its relative line value

The company forecast is the same month of the prior year, scaled by year-to-date growth. The share
is exponentially weighted toward recent months, with the decay factor tuned on the last months of
the training period.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plangap.functions.money import grown, sum_lines, total
from plangap.model import PLAN_YEAR, Source, open_model
from plangap.plans.derive import PLANNED_GROWTH
from plangap.sources.workspace import checkpoint_reliably

DECAYS = (1.0, 0.9, 0.8, 0.7, 0.6)
"""Candidate decay factors: the weight of a month relative to the following month."""

# Line count at which a region's average line value gets the same weight as the company average.
_CREDIBILITY_LINES = 200
_VALIDATION_MONTHS = 3

# Month indices run from 0 (January of the prior year) to 23.
_PERIODS = range(24)


@dataclass(frozen=True)
class _CompanyTotals:
    """Company-wide revenue and line counts for each period before the forecast origin."""

    revenue: Sequence[float]
    lines: Sequence[int]

    def forecast(self, period: int) -> float:
        ytd_revenue = self.revenue[12:]
        prior_ytd_total = sum(self.revenue[: len(ytd_revenue)])
        if prior_ytd_total <= 0:
            return sum(self.revenue[-3:]) / 3
        return self.revenue[period - 12] * sum(ytd_revenue) / prior_ytd_total


def forecast_revenue(
    spark: SparkSession,
    source: Source,
    *,
    year: int = PLAN_YEAR,
    through_month: int = 9,
) -> DataFrame:
    """Forecast each region's remaining months, alongside the uniform-growth plan and actuals.

    Only sales dated up to the end of `through_month` affect the forecast.
    """
    if not 1 <= through_month <= 11:
        raise ValueError("through_month must leave months on both sides of it")
    revenue = open_model(spark, source).revenue(year - 1, year)
    origin = 12 + through_month
    period_col = F.expr(f"(year - {year - 1}) * 12 + month - 1 AS period")
    agg_exprs = F.expr("count(*) AS n_lines"), sum_lines("actual").alias("actual")
    history = revenue.actuals.groupBy("unit_id", period_col).agg(*agg_exprs)
    history = checkpoint_reliably(revenue.labelled(history).select(*history.columns))
    company = _collect_company_totals(history, origin)

    share = _weighted_revenue_share(
        company, origin, _select_best_decay(history, company, origin)
    )
    horizon = _PERIODS[origin:]
    month_structs = ", ".join(
        f"struct({period - 11} AS month, {company.forecast(period)!r}D AS company_forecast,"
        f" actual_{period - 12} AS last_year, actual_{period} AS actual)"
        for period in horizon
    )
    return (
        history.groupBy("unit_id")
        .agg(
            share.alias("share"),
            F.expr("min(period) AS since"),
            *_actuals(horizon, (0, 12)),
        )
        .filter(f"since < {origin}")
        .selectExpr("unit_id", "share", f"inline(array({month_structs}))")
        .select(
            F.expr("unit_id AS region_id"),
            "month",
            F.expr("greatest(share * company_forecast, 0) AS forecast"),
            grown("last_year", PLANNED_GROWTH).alias("naive_plan"),
            "actual",
        )
    )


def _collect_company_totals(history: DataFrame, origin: int) -> _CompanyTotals:
    monthly = (
        history.filter(f"period < {origin}").groupBy("period").sum("actual", "n_lines")
    )
    revenue = [0.0] * origin
    line_counts = [0] * origin
    for period, amount, n_lines in monthly.collect():
        revenue[period], line_counts[period] = float(amount), n_lines
    return _CompanyTotals(revenue, line_counts)


def _weighted_revenue_share(
    company: _CompanyTotals, origin: int, decay: float
) -> Column:
    """Build an aggregate for a region's share of company revenue from periods before `origin`.

    Integer weights keep the sums independent of row order.
    """
    weights = [
        round(1e4 * decay ** (origin - 1 - period)) + 1 for period in range(origin)
    ]
    weighted_lines = sum(
        weight * n_lines for weight, n_lines in zip(weights, company.lines)
    )
    share_sql = f"sum(n_lines * get(array({', '.join(map(str, weights))}), period))"
    share_sql += f" / {max(weighted_lines, 1)}"
    avg_line_value = sum(company.revenue[:origin]) / max(sum(company.lines[:origin]), 1)
    if avg_line_value > 0:
        train_filter = f"FILTER (WHERE period < {origin})"
        share_sql += f" * (sum(actual) {train_filter} / {avg_line_value!r}D + {_CREDIBILITY_LINES})"
        share_sql += f" / (sum(n_lines) {train_filter} + {_CREDIBILITY_LINES})"
    return F.expr(f"coalesce({share_sql}, 0)")


def _select_best_decay(
    history: DataFrame, company: _CompanyTotals, origin: int
) -> float:
    """Return the decay with the lowest absolute error on the holdout months before `origin`."""
    holdout = _PERIODS[origin - _VALIDATION_MONTHS : origin]
    shares = F.array(
        *(_weighted_revenue_share(company, holdout.start, decay) for decay in DECAYS)
    )
    error_sql = " + ".join(
        f"abs(share * {company.revenue[period]!r}D - actual_{period})"
        for period in holdout
    )
    best = (
        history.groupBy("unit_id")
        .agg(shares.alias("shares"), *_actuals(holdout, (0,)))
        .selectExpr("*", "posexplode(shares) AS (candidate, share)")
        .groupBy("candidate")
        .agg(F.expr(f"sum(CAST({error_sql} AS decimal(28, 2))) AS error"))
        .orderBy("error", "candidate")
        .first()
    )
    return DECAYS[best.candidate if best else 0]


def _actuals(periods: range, lags: Sequence[int]) -> list[Column]:
    """Build a revenue aggregate for each period and lag, named after the lagged period."""
    lagged = (period - lag for period in periods for lag in lags)
    return [
        total("actual", f"period = {period}").alias(f"actual_{period}")
        for period in lagged
    ]
