"""Tests that estimates stay within their stated error bounds of the exact results."""

import math
from bisect import bisect_left, bisect_right

import numpy as np
import pytest

from plangap import Model
from plangap.analysis import estimates
from plangap.analysis.noise import variance_noise_bands
from tests.compare import query, collect_rows
from tests.tables import write_cells


@pytest.fixture(params=["awkward", "large"])
def any_data(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_customer_counts_are_within_tolerance(spark, any_data):
    exact_rows = query(
        any_data,
        "SELECT region_id, month, count(*), count(DISTINCT customer_id)"
        " FROM sales WHERE year = 2025 GROUP BY CUBE (region_id, month)",
    )
    approx_rows = collect_rows(estimates.approx_active_customers(spark, any_data))
    approx_counts = {row[1:4]: row[4] for row in approx_rows}
    assert len(approx_rows) == len(exact_rows)
    errors = [(abs(approx_counts[row[:3]] - row[3]), row[3]) for row in exact_rows]
    assert all(error <= max(0.15 * exact_count, 5) for error, exact_count in errors)
    assert (
        np.mean([error <= max(0.05 * exact_count, 2) for error, exact_count in errors])
        >= 0.99
    )


def test_approx_quantiles_are_input_values_within_rank_error(spark, any_data):
    values_by_group = dict(
        query(
            any_data,
            "SELECT (country, channel_id), list(net_revenue ORDER BY net_revenue)"
            " FROM sales JOIN dim_region USING (region_id) WHERE year = 2025 GROUP BY 1",
        )
    )
    approx_rows = collect_rows(estimates.approx_line_quantiles(spark, any_data))
    assert len(approx_rows) == len(values_by_group)
    for country, channel, n, *quantiles in approx_rows:
        values = values_by_group[country, channel]
        assert n == len(values) and quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            ranks = range(
                bisect_left(values, value) + 1, bisect_right(values, value) + 1
            )
            assert any(abs(rank - probability * n) <= 0.001 * n + 1 for rank in ranks)


def test_finds_all_frequent_customers_and_excludes_rare_ones(spark, any_data):
    exact_rows = query(
        any_data,
        "SELECT year, customer_id, count(*), sum(count(*)) OVER (PARTITION BY year)"
        " FROM two_years_of_sales WHERE customer_id IS NOT NULL GROUP BY 1, 2",
    )
    frequent_customers = collect_rows(
        estimates.approx_frequent_customers(spark, any_data)
    )
    approx_counts = {row[:2]: row[2:] for row in frequent_customers}
    assert approx_counts.keys() <= {row[:2] for row in exact_rows}
    for year, customer_id, n_lines, year_total in exact_rows:
        if (year, customer_id) in approx_counts:
            estimate, reported_total = approx_counts[year, customer_id]
            assert reported_total == year_total and n_lines >= 0.001 * year_total
            assert abs(estimate - n_lines) <= 0.001 * year_total
        else:
            assert n_lines < 0.002 * year_total


def test_flash_estimate_is_within_sampling_error(spark, any_data):
    sales_sql = "SELECT month, list(net_revenue::DOUBLE) FROM sales WHERE year = 2025 GROUP BY 1"
    amounts_by_month = dict(query(any_data, sales_sql))
    budget_sql = "SELECT month, sum(budgeted_revenue) FROM budget_revenue WHERE year = 2025 GROUP BY 1"
    monthly_rows = estimates.flash_revenue_estimate(spark, any_data).collect()
    assert {row.month: row.budget for row in monthly_rows} == dict(
        query(any_data, budget_sql)
    )
    for row in monthly_rows:
        amounts = np.array(amounts_by_month.get(row.month, []))
        assert (
            abs(row.n_sampled - len(amounts) / 10) <= 1.5 * math.sqrt(len(amounts)) + 1
        )
        assert abs(float(row.est_actual) - amounts.sum()) <= 15 * np.linalg.norm(
            amounts
        )
        if len(amounts) > 5000:
            assert row.std_error == pytest.approx(3 * np.linalg.norm(amounts), rel=1)


def test_flash_estimate_is_exact_when_all_rows_are_sampled(spark, small):
    monthly_df = estimates.flash_revenue_estimate(spark, small, one_in=1)
    exact_sql = "SELECT month, count(*), sum(net_revenue), 0 FROM sales WHERE year = 2025 GROUP BY 1"
    assert sorted(collect_rows(monthly_df.drop("budget"))) == sorted(
        query(small, exact_sql)
    )


@pytest.mark.parametrize("data", ["awkward", "medium"])
def test_noise_bands_match_row_level_poisson_bootstrap(spark, request, data):
    data_dir = request.getfixturevalue(data)
    cells = query(
        data_dir,
        "SELECT unit_id, c.month, budget::DOUBLE, pct, list(coalesce(net_revenue, 0)::DOUBLE)"
        " FROM cells c LEFT JOIN sales s ON (region_id, s.year, s.month) = (unit_id, 2025, c.month)"
        " WHERE area = 'Revenue' AND budget > 0 GROUP BY ALL ORDER BY ALL",
    )
    bands = {row[:2]: row for row in variance_noise_bands(spark, data_dir).collect()}
    assert len(bands) == len(cells)
    rng = np.random.default_rng(9)
    within_tolerance = []
    for unit_id, month, budget, pct, amounts in cells:
        band = bands[unit_id, month]
        resampled = 100 * (
            rng.poisson(size=(4000, len(amounts))) @ amounts / budget - 1
        )
        p1, p10, p90, p99 = (
            np.percentile(resampled, [1, 10, 90, 99]) + [-1e-6, 1e-6] * 2
        )
        within_tolerance.append(
            p1 <= band.low_pct <= p10 and p90 <= band.high_pct <= p99
        )
        assert band.variance_pct == pytest.approx(pct)
        assert band.is_beyond_noise == (band.low_pct > 10 or band.high_pct < -10)
        assert any(amounts) or band.low_pct == band.high_pct == -100
    assert np.mean(within_tolerance) >= 0.99


def test_noise_bands_are_deterministic_and_accurate_across_group_sizes(spark, data_dir):
    sizes = {1: 1, 2: 13, 3: 100_000}
    model_dir = write_cells(
        data_dir, [(unit_id, 1, [10 * n], []) for unit_id, n in sizes.items()], []
    )
    sales_df = spark.range(sum(sizes.values())).selectExpr(
        "id AS transaction_id",
        "1 + bigint(id > 0) + bigint(id > 13) AS region_id",
        "20250101 AS date_key",
        "10.00 AS net_revenue",
    )
    bands, repartitioned_bands = (
        sorted(
            variance_noise_bands(
                spark, Model(spark, model_dir, fact_sales=df)
            ).collect()
        )
        for df in (sales_df, sales_df.repartition(3))
    )
    assert bands == repartitioned_bands
    for band, n in zip(bands, sizes.values(), strict=True):
        resampled = 100 * (np.random.default_rng(n).poisson(n, 100_000) / n - 1)
        p1, p10, p90, p99 = np.percentile(resampled, [1, 10, 90, 99])
        assert p1 <= band.low_pct <= p10 and p90 <= band.high_pct <= p99
