"""Tests for column expressions, using exact fractions and Python's datetime as references."""

import math
import random
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest

from plangap.functions.display import format_template
from plangap.functions.heat import fixed_scale
from plangap.functions.money import (
    rounded_ratio,
    display_percent,
    sum_lines,
    whole_dollars,
)
from plangap.functions.periods import date_key, utc_date
from plangap.functions.variance import (
    is_above,
    is_below,
    is_beyond,
    min_required_tolerance,
    variance_pct,
)
from tests.compare import collect_rows
from tests.tables import money, utc

MAX_AMOUNT = Decimal("9999999999999999.99")


def cells(spark, pairs):
    rows = [(money(budget), money(actual)) for budget, actual in pairs]
    return spark.createDataFrame(rows, "budget decimal(28, 2), actual decimal(28, 2)")


def exact_pct(budget, actual) -> Fraction:
    return 100 * Fraction(actual - budget) / Fraction(budget)


def round_half_away_from_zero(value: Fraction, places: int) -> Fraction:
    rounded = Fraction(math.floor(abs(value) * 10**places + Fraction(1, 2)), 10**places)
    return rounded if value >= 0 else -rounded


@pytest.fixture(scope="module")
def close_calls(spark):
    """Budget/actual pairs of all magnitudes within a cent of a threshold or rounding boundary."""
    rng = random.Random(1)
    pairs = [
        (Decimal("0.01"), MAX_AMOUNT),
        (MAX_AMOUNT, -MAX_AMOUNT),
        (-MAX_AMOUNT, Decimal("0.01")),
    ]
    for _ in range(3000):
        budget = Decimal(
            rng.choice([-20, 20]) * rng.randint(1, 10 ** rng.randint(0, 13))
        )
        pct = Decimal(
            rng.choice(["10", "-10", "5", "-5", "10.05", "-0.05", "7.5", "0"])
        )
        pairs.append(
            (budget, budget * (1 + pct / 100) + Decimal(rng.randint(-1, 1)) / 100)
        )
    return cells(spark, pairs)


def test_display_percent_rounds_from_exact_value(close_calls):
    percent_df = close_calls.select("*", display_percent("actual - budget", "budget"))
    for budget, actual, pct in percent_df.collect():
        assert pct == float(round_half_away_from_zero(exact_pct(budget, actual), 1))


def test_ratios_round_to_cents_from_exact_value(close_calls):
    ratios_df = close_calls.select("*", rounded_ratio("actual * 10", "budget", 2))
    for budget, actual, ratio in ratios_df.collect():
        assert ratio == round_half_away_from_zero(
            10 * Fraction(actual) / Fraction(budget), 2
        )


def test_thresholds_are_strict_and_exact(close_calls):
    result_df = close_calls.select(
        "*", is_above(7.5), is_below(-5), is_beyond(10), min_required_tolerance()
    )
    for budget, actual, *results in result_df.collect():
        pct = exact_pct(budget, actual)
        assert results == [
            pct > Fraction(15, 2),
            pct < -5,
            abs(pct) > 10,
            math.ceil(abs(pct)),
        ]


def test_zero_budget_has_null_percentage_and_breaches_no_threshold(spark):
    result_df = cells(spark, [(0, 25)]).select(
        variance_pct(),
        min_required_tolerance(),
        is_above(5),
        is_below(-5),
        is_beyond(10),
    )
    assert collect_rows(result_df) == [(None, None, False, False, False)]


def test_equal_ratios_produce_identical_doubles(spark):
    same_ratio_df = cells(
        spark, [(Decimal("0.03") * n, Decimal("0.04") * n) for n in range(1, 500)]
    )
    assert collect_rows(same_ratio_df.select(variance_pct()).distinct()) == [(100 / 3,)]


def test_whole_dollars_rounds_half_away_from_zero(spark):
    rounded_df = cells(spark, [(100.5, -2.5)]).select(
        whole_dollars("budget"), whole_dollars("actual")
    )
    assert collect_rows(rounded_df) == [(101, -3)]


def test_sum_lines_is_exact_beyond_long_range(spark):
    lines_df = cells(spark, [(MAX_AMOUNT, -MAX_AMOUNT)] * 5000 + [(-0.01, 1234.56)])
    sums_df = lines_df.agg(
        sum_lines("budget"), sum_lines("actual"), sum_lines("actual", "false")
    )
    assert collect_rows(sums_df) == [
        (5000 * MAX_AMOUNT - money(0.01), money(1234.56) - 5000 * MAX_AMOUNT, None)
    ]


def test_date_key_is_null_only_for_invalid_dates(spark):
    def get_expected_key(*parts):
        try:
            return int(date(*parts).strftime("%Y%m%d"))
        except (TypeError, ValueError):
            return None

    years = (None, 0, 1900, 2000, 2024, 2025, 2**31 - 1)
    rows = [
        (year, month, day) for year in years for month in range(14) for day in range(33)
    ]
    keys_df = spark.createDataFrame(rows, "y int, m int, d int").select(
        "*", date_key("y", "m", "d")
    )
    assert collect_rows(keys_df) == [(*row, get_expected_key(*row)) for row in rows]


def test_utc_date_changes_at_utc_midnight(spark):
    timestamps = [
        utc(2025, 3, 31, 23, 59, 59, 999999),
        utc(2025, 4, 1),
        utc(1969, 12, 31, 23, 59),
    ]
    dates_df = spark.createDataFrame(
        [(ts,) for ts in timestamps], "at timestamp"
    ).select(utc_date("at"))
    assert collect_rows(dates_df) == [(ts.date(),) for ts in timestamps]


def test_fixed_scale_interpolates_between_three_color_stops(spark):
    costs_df = cells(spark, [(100, 200), (100, 115), (100, 100), (100, 70), (0, 5)])
    assert collect_rows(
        costs_df.withColumns(fixed_scale(30, -1)), "heat", "red", "green", "blue"
    ) == [
        (-1.0, 248, 105, 107),
        (-0.5, 252, 170, 120),
        (0.0, 255, 235, 132),
        (1.0, 99, 190, 123),
        (None, None, None, None),
    ]


def test_format_template_formats_values_and_propagates_nulls(spark):
    df = spark.sql("SELECT -1234567.5 AS gap, 10.05D AS pct, double(NULL) AS missing")
    formatted_df = df.select(
        format_template("It's {gap:dollars} \\ {pct:change}"),
        format_template("up {missing:pct}"),
    )
    assert collect_rows(formatted_df) == [("It's $1,234,568 \\ +10.1%", None)]


def test_percentage_rounded_to_zero_has_no_minus_sign(spark):
    formatted_df = spark.sql("SELECT -0.04D AS pct").select(
        format_template("{pct:change} {pct:pct} {pct:points}")
    )
    assert collect_rows(formatted_df) == [("+0.0% 0.0% 0.0",)]
