"""Matrix balancing of the revenue plan, preserving its regional and monthly totals.

The balanced plan is prior-year revenue times a region factor and a month factor. Given the month
factors, each region's factor can be computed from its own row and target. This leaves at most
twelve unknowns, and evaluating a candidate solution takes one aggregation over the regions.
Newton's method converges in a few such passes, whereas iterative proportional fitting (RAS) can
take thousands.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plangap.functions.money import total
from plangap.functions.periods import IS_CALENDAR_MONTH
from plangap.model import PLAN_YEAR, Source, open_model
from plangap.operators.align import align
from plangap.sources.workspace import checkpoint_reliably

TOLERANCE = 1e-11
"""Maximum relative error between a month's balanced total and its target."""

_MAX_LOG_STEP = 4.0

# A step this small changes each total by at most a fraction of the tolerance.
_STALLED_STEP = TOLERANCE / 100


@dataclass(frozen=True)
class _SolverState:
    """Log month factors, the resulting monthly totals and their Jacobian (`sensitivity`)."""

    log_factors: np.ndarray
    totals: np.ndarray
    sensitivity: np.ndarray


def balance_plan_to_targets(
    spark: SparkSession, source: Source, *, year: int = PLAN_YEAR
) -> DataFrame:
    """Apply each region's prior-year seasonality while preserving regional and monthly totals.

    Only positive plan rows contribute to the targets. Prior revenue is clamped to a minimum of
    1.00 so that every cell has a positive weight.
    """
    model = open_model(spark, source)
    plan = model.revenue(year).plan.filter(f"budget > 0 AND {IS_CALENDAR_MONTH}")
    balanced = balance(plan, model.revenue(year - 1).actuals)
    return balanced.withColumnRenamed("unit_id", "region_id")


def balance(plan: DataFrame, prior_actuals: DataFrame) -> DataFrame:
    """Balance `plan` to the seasonality of `prior_actuals`.

    `plan` must contain only positive budgets and valid calendar months.
    """
    targets = dict(
        sorted(plan.groupBy("month").agg(F.expr("double(sum(budget))")).collect())
    )
    pivot_sql = ", ".join(
        f"greatest(max(if(month = {month}, actual, NULL)), 1)" for month in targets
    )
    units = checkpoint_reliably(
        align(plan, prior_actuals, ["unit_id", "month"])
        .groupBy("unit_id")
        .agg(
            total("budget").cast("double").alias("target"),
            F.expr(
                f"CAST(array({pivot_sql}) AS array<decimal(28, 2)>) AS prior_revenue"
            ),
        )
        .filter("target > 0")
        .withColumn("pattern", F.expr("CAST(prior_revenue AS array<double>)"))
    )
    return _compute_monthly_shares(units, _solve_month_factors(units, targets)).select(
        "unit_id",
        F.get(F.lit(list(targets)).cast("array<int>"), "slot").alias("month"),
        F.expr("prior_revenue[slot] AS prior_revenue"),
        F.expr("target * share AS balanced_plan"),
    )


def _compute_monthly_shares(units: DataFrame, factors: Sequence[float]) -> DataFrame:
    """Return one row per unit and month index (`slot`), with its `share` and the `shares` array."""
    weight_exprs = [
        f"pattern[{index}] * {float(factor)!r}D" for index, factor in enumerate(factors)
    ]
    shares_sql = ", ".join(f"{weight_expr} / weight" for weight_expr in weight_exprs)
    return (
        units.withColumn("weight", F.expr(" + ".join(weight_exprs) or "0"))
        .withColumn("shares", F.expr(f"CAST(array({shares_sql}) AS array<double>)"))
        .selectExpr("*", "posexplode(shares) AS (slot, share)")
    )


def _solve_month_factors(
    units: DataFrame, targets_by_month: Mapping[int, float]
) -> np.ndarray:
    """Solve for the factors that match monthly totals to their targets, with no iteration limit."""
    targets = np.array(list(targets_by_month.values()))
    if len(targets) < 2:
        return np.ones_like(targets)
    state = _evaluate_factors(units, np.zeros_like(targets))
    damping = 1.0
    while True:
        residual = targets - state.totals
        if np.max(np.abs(residual) / targets) <= TOLERANCE:
            return np.exp(state.log_factors)
        step = damping * _newton_step(state, targets)
        if not np.max(np.abs(step)) > _STALLED_STEP:
            raise ArithmeticError(
                "the plan cannot be balanced any closer in double precision"
            )
        candidate = _evaluate_factors(units, state.log_factors + step)
        # The totals are the gradient of a convex function, so the residual projected onto the step
        # decreases monotonically. A large negative value means the step has overshot.
        if step @ (targets - candidate.totals) >= -0.5 * abs(step @ residual):
            state, damping = candidate, min(1.0, 2 * damping)
        else:
            damping /= 2


def _evaluate_factors(units: DataFrame, log_factors: np.ndarray) -> _SolverState:
    """Compute monthly totals and their Jacobian in one pass, collecting at most 12x12 sums."""
    agg_exprs = (
        F.expr(f"sum(target * share * shares[{i}])") for i in range(len(log_factors))
    )
    rows = (
        _compute_monthly_shares(units, np.exp(log_factors))
        .groupBy("slot")
        .agg(*agg_exprs)
        .collect()
    )
    share_products = np.array([row[1:] for row in sorted(rows)])
    totals = share_products.sum(axis=1)
    np.fill_diagonal(share_products, 0.0)
    return _SolverState(
        log_factors, totals, np.diag(share_products.sum(axis=1)) - share_products
    )


def _newton_step(state: _SolverState, targets: np.ndarray) -> np.ndarray:
    """Compute a Newton step for the log factors, capped at `_MAX_LOG_STEP`.

    Scaling all factors equally has no effect, so the month with the largest target is held fixed.
    """
    is_free = np.arange(len(targets)) != np.argmax(targets)
    step = np.zeros_like(targets)
    step[is_free] = np.linalg.solve(
        state.sensitivity[is_free][:, is_free], (targets - state.totals)[is_free]
    )
    return step * _MAX_LOG_STEP / max(np.max(np.abs(step)), _MAX_LOG_STEP)
