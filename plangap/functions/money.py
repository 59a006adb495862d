"""Exact decimal arithmetic for monetary amounts, rounding half away from zero."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_money(amount: str) -> Column:
    """Round to cents by casting to decimal(18, 2), the type used for stored amounts."""
    return F.expr(f"CAST({amount} AS decimal(18, 2))")


def as_total(amount: str) -> Column:
    """Round to cents by casting to decimal(28, 2), the wider type used for totals."""
    return F.expr(f"CAST({amount} AS decimal(28, 2))")


def total(amount: str, where: str | None = None) -> Column:
    """Sum an amount over the rows matching `where`, returning 0 if no rows match."""
    return as_total(f"coalesce(sum({_conditional_amount_sql(amount, where)}), 0)")


def sum_lines(amount: str, where: str | None = None) -> Column:
    """Sum a posted amount efficiently over a large table, returning null if no rows match.

    Spark buffers a wide decimal sum as bytes, which it deserializes and serializes for each row.
    Summing integer cents cuts fact aggregation time by a third, and summing the high and low
    digits separately keeps both sums well clear of overflow.
    """
    cents = _conditional_amount_sql(
        f"bigint(CAST({amount} AS decimal(28, 2)) * 100)", where
    )
    return as_total(f"sum({cents} div 100000) * 1000.0 + sum({cents} % 100000) * 0.01")


def grown(amount: str, growth_rate: Decimal | float) -> Column:
    """Apply a growth rate such as 0.10 to an amount and round to cents."""
    return as_total(f"({amount}) * {1 + Decimal(str(growth_rate)):f}")


def whole_dollars(amount: str) -> Column:
    """Round an amount to whole dollars for display."""
    return F.expr(f"bigint(round({amount}))")


def percent_of(numerator: str, denominator: str) -> Column:
    """Return 100 * numerator / denominator as a double, or null for a zero denominator.

    Both amounts are scaled to whole cents before the cast to double, so the division is the only
    rounding step: equal ratios produce equal doubles, and ranking ties are exact. Adding zero
    converts the -0.0 that a negative denominator can produce to 0.0.
    """
    return F.expr(
        f"try_divide(double(({numerator}) * 10000), double(({denominator}) * 100)) + 0"
    )


def rounded_ratio(numerator: str, denominator: str, places: int) -> Column:
    """Return the exact quotient rounded to `places` decimals, or null for a zero denominator.

    Spark keeps only six decimal places when dividing wide decimals, so double rounding would
    turn 10.0499996 into 10.1. Subtracting the remainder first truncates the quotient to
    `places + 1` decimals, which is all that rounding needs. The denominator's scale plus `places`
    must not exceed five.
    """
    quantum = Decimal(1).scaleb(-places - 1)
    remainder = f"try_mod({numerator}, ({denominator}) * {quantum:f})"
    return F.expr(
        f"round(try_divide(({numerator}) - {remainder}, {denominator}), {places})"
    )


def display_percent(numerator: str, denominator: str) -> Column:
    """Return 100 * numerator / denominator, rounded exactly to one decimal for display."""
    return rounded_ratio(f"100 * ({numerator})", denominator, 1).cast("double")


def _conditional_amount_sql(amount: str, where: str | None) -> str:
    return f"if({where}, {amount}, NULL)" if where else amount
