"""Variance percentages and threshold-based exception rules.

The rules cross-multiply decimals instead of dividing, so a cell exactly on its threshold is never
flagged because of a rounding error. A zero budget has a null percentage and never breaches a
threshold; a negative budget keeps its sign in the denominator.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from plangap.functions.money import percent_of

Threshold = int | float | Decimal | str
"""A threshold in percent: either a number or a SQL expression evaluated per row."""

# Exception labels: (beyond the threshold, within it) and (above the band, below it, within it).
SYMMETRIC_LABELS = ("FLAG", "")
BANDED_LABELS = ("OVERSPEND", "UNDERSPEND", "")


def variance_pct(actual: str = "actual", budget: str = "budget") -> Column:
    """Return the unrounded variance as a percentage of budget, or null for a zero budget."""
    return percent_of(f"({actual}) - ({budget})", budget)


def is_above(
    threshold: Threshold, actual: str = "actual", budget: str = "budget"
) -> Column:
    """Check whether the exact variance percentage is strictly above `threshold`."""
    return F.expr(f"{_compare_variance_sql(threshold, actual, budget)} > 0")


def is_below(
    threshold: Threshold, actual: str = "actual", budget: str = "budget"
) -> Column:
    """Check whether the exact variance percentage is strictly below `threshold`."""
    return F.expr(f"{_compare_variance_sql(threshold, actual, budget)} < 0")


def is_beyond(
    threshold: Threshold, actual: str = "actual", budget: str = "budget"
) -> Column:
    """Check whether the exact variance percentage exceeds `threshold` in either direction."""
    return F.expr(
        f"({budget}) != 0 AND 100 * abs(({actual}) - ({budget})) > ({threshold}) * abs({budget})"
    )


def min_required_tolerance() -> Column:
    """Return the smallest integer threshold a cell does not breach, or null for a zero budget."""
    numerator = "100 * abs(actual - budget)"
    remainder = f"try_mod({numerator}, budget)"
    return F.expr(
        f"floor(try_divide({numerator} - {remainder}, abs(budget))) + int({remainder} > 0)"
    )


def symmetric_flag(
    threshold: Threshold,
    labels: tuple[str, str] = SYMMETRIC_LABELS,
    actual: str = "actual",
    budget: str = "budget",
) -> Column:
    """Label a variance by its magnitude, regardless of direction."""
    beyond, within = labels
    return F.when(is_beyond(threshold, actual, budget), beyond).otherwise(within)


def banded_flag(
    upper: Threshold,
    lower: Threshold,
    labels: tuple[str, str, str] = BANDED_LABELS,
    actual: str = "actual",
    budget: str = "budget",
) -> Column:
    """Label a variance as above, below or within a tolerance band."""
    above, below, within = labels
    return (
        F.when(is_above(upper, actual, budget), above)
        .when(is_below(lower, actual, budget), below)
        .otherwise(within)
    )


def _compare_variance_sql(threshold: Threshold, actual: str, budget: str) -> str:
    """Build SQL for the sign of the variance percentage minus `threshold`; 0 for a zero budget."""
    return (
        f"sign(100 * ({actual}) - (100 + ({threshold})) * ({budget})) * sign({budget})"
    )
