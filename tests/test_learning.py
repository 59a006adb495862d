"""Test fitted models against reference implementations if exact, otherwise on holdout accuracy."""

import random

import numpy as np
import pandas as pd
import pytest

from plangap import Model
from plangap.analysis.estimates import flash_revenue_estimate
from plangap.analysis.noise import variance_noise_bands
from plangap.functions.money import as_money
from plangap.learning import patterns
from plangap.learning.effects import region_month_effects
from plangap.learning.forecast import forecast_revenue
from plangap.learning.formula_fit import fit_opex_formula
from plangap.learning.overspend import predict_year_end_overspend
from plangap.learning.patterns import cluster_spend_patterns, describe_spend_patterns
from plangap.learning.unusual import unusual_ledger_lines
from plangap.operators import lookup
from plangap.plans.allocation import weighted_assign, weighted_assign_grouped
from plangap.plans.phasing import phase_annual_plan
from plangap.sources.schemas import SCHEMAS
from tests.compare import assert_same_rows, query, collect_rows
from tests.tables import (
    add_file,
    cost_plan,
    department,
    expense,
    read_rows,
    region,
    sale,
    utc,
    write_model,
)


@pytest.fixture(scope="module")
def reordered(medium, tmp_path_factory) -> str:
    """Write the medium dataset in random row order, with each table split across several files."""
    folder = tmp_path_factory.mktemp("reordered")
    for name in SCHEMAS:
        rows = read_rows(medium, name)
        random.Random(10).shuffle(rows)
        for part in range(3):
            add_file(folder, name, rows[part::3])
    return str(folder)


@pytest.mark.parametrize(
    "job",
    [
        cluster_spend_patterns,
        flash_revenue_estimate,
        forecast_revenue,
        phase_annual_plan,
        predict_year_end_overspend,
        region_month_effects,
        unusual_ledger_lines,
        variance_noise_bands,
        weighted_assign,
        weighted_assign_grouped,
    ],
)
def test_results_are_independent_of_row_order_and_partitioning(
    spark, settings, monkeypatch, medium, reordered, job
):
    expected = sorted(collect_rows(job(spark, medium)))
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", 0)
    settings(
        {
            "spark.sql.shuffle.partitions": "5",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    assert expected and sorted(collect_rows(job(spark, reordered))) == expected


@pytest.mark.parametrize("data", ["awkward", "medium"])
def test_effects_match_five_sweeps_of_reference_median_polish(spark, request, data):
    data_dir = request.getfixturevalue(data)
    sql = "SELECT unit_id, month, pct FROM cells WHERE area = 'Revenue' AND budget > 0"
    cells = pd.DataFrame(query(data_dir, sql), columns=["unit", "month", "pct"])
    cells = cells.assign(unit_effect=0.0, month_effect=0.0, residual=cells.pct)
    for group_col in ("unit", "month") * 5:
        medians = cells.groupby(group_col).residual.transform("median")
        cells[f"{group_col}_effect"] += medians
        cells["residual"] -= medians
    result = np.array(sorted(collect_rows(region_month_effects(spark, data_dir))))
    assert result == pytest.approx(
        cells.sort_values(["unit", "month"]).to_numpy(), 1e-9, 1e-6
    )


def test_effects_are_unchanged_when_months_exceed_in_memory_limit(
    spark, awkward, monkeypatch
):
    in_memory = collect_rows(region_month_effects(spark, awkward, sweeps=2))
    monkeypatch.setattr("plangap.learning.effects._MONTHS_IN_MEMORY", 0)
    joined = collect_rows(region_month_effects(spark, awkward, sweeps=2))
    assert in_memory and np.array(sorted(joined)) == pytest.approx(
        np.array(sorted(in_memory))
    )


def test_formula_fit_matches_least_squares_solution(spark, awkward):
    spend = query(
        awkward,
        "SELECT unit_id, list([1, month, (month >= 10)::INT, actual::DOUBLE]) FROM booked"
        " WHERE area = 'OpEx' AND year = 2025 AND month BETWEEN 1 AND 12 GROUP BY 1",
    )
    fits = collect_rows(fit_opex_formula(spark, awkward))
    assert fits
    for unit, n_months, *fitted in fits:
        months = np.array(dict(spend)[unit])
        solution = np.linalg.lstsq(months[:, :3], months[:, 3])[0]
        rmse = np.sqrt(np.mean((months[:, :3] @ solution - months[:, 3]) ** 2))
        assert [n_months, *fitted] == pytest.approx(
            [len(months), *solution, rmse], abs=1e-3
        )


def test_formula_fit_recovers_coefficients_from_noiseless_data(spark, data_dir):
    lines = [
        expense(1, m, f"{10**9 + 45 * m + 250 * (m >= 10)}.07")
        for m in (1, 2, 5, 10, 12)
    ]
    lines += [expense(2, month, 5) for month in (1, 10, 11)]
    fits = fit_opex_formula(spark, write_model(data_dir, actual_opex=lines))
    assert collect_rows(fits) == [
        pytest.approx((1, 5, 10**9 + 0.07, 45, 250, 0), rel=1e-8, abs=0)
    ]


@pytest.mark.parametrize("data", ["medium", "large"])
def test_forecast_outperforms_uniform_growth_baseline(spark, request, data):
    data_dir = request.getfixturevalue(data)
    result = forecast_revenue(spark, data_dir)
    expected = query(
        data_dir,
        "SELECT region_id, m, round(1.1 * sum(if((year, month) = (2024, m), net_revenue, 0)), 2),"
        " sum(if((year, month) = (2025, m), net_revenue, 0))"
        " FROM (SELECT *, unnest([10, 11, 12]) AS m FROM two_years_of_sales)"
        " JOIN dim_region USING (region_id) GROUP BY 1, 2 HAVING min(date_key) <= 20250930",
    )
    assert_same_rows(collect_rows(result.drop("forecast")), expected)
    rows = result.toPandas().astype(float)
    assert np.isfinite(rows.forecast).all() and (rows.forecast >= 0).all()
    errors = rows[["forecast", "naive_plan"]].sub(rows.actual, axis=0).abs().sum()
    assert errors.forecast <= 0.8 * errors.naive_plan


def test_forecast_has_no_leakage_from_holdout_months(spark, medium, data_dir):
    history = [
        line for line in read_rows(medium, "fact_sales") if line["date_key"] <= 20250930
    ]
    train_dir = write_model(
        data_dir, fact_sales=history, dim_region=read_rows(medium, "dim_region")
    )
    columns = "region_id", "month", "forecast"
    full, truncated = (
        collect_rows(forecast_revenue(spark, data), *columns)
        for data in (medium, train_dir)
    )
    assert sorted(full) == sorted(truncated)


@pytest.mark.parametrize(("amount", "expected"), [(90, 90), (0, 0), (-90, 0)])
def test_forecast_falls_back_to_run_rate_without_prior_year(
    spark, data_dir, amount, expected
):
    lines = [sale(1, 20250001 + 100 * month, amount) for month in (7, 8, 9)]
    data = write_model(data_dir, fact_sales=lines, dim_region=[region(1)])
    result = forecast_revenue(spark, data)
    assert [row.forecast for row in result.collect()] == pytest.approx([expected] * 3)


@pytest.mark.parametrize(
    ("data", "most_left"), [("awkward", 1), ("medium", 0.4), ("large", 0.4)]
)
def test_clusters_explain_most_of_the_variance(spark, request, data, most_left):
    data_dir = request.getfixturevalue(data)
    cells = query(
        data_dir,
        "SELECT unit_id, month, pct FROM cells"
        " WHERE area = 'OpEx' AND budget > 0 AND month BETWEEN 1 AND 12",
    )
    months = pd.DataFrame(cells).pivot(index=0, columns=1, values=2).clip(-30, 30)
    profiles = months.fillna(0)
    result = cluster_spend_patterns(spark, data_dir).toPandas()
    result = result.set_index("department_id").sort_index()
    assert result.n_months.to_dict() == months.count(axis=1).to_dict()
    assert list(result.cluster.unique()) == [1, 2, 3, 4, 5]
    residuals = profiles - profiles.groupby(result.cluster).transform("mean")
    assert list(result.distance) == pytest.approx(
        np.linalg.norm(residuals, axis=1), abs=1e-9
    )
    total_sum_of_squares = ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    assert (result.distance**2).sum() <= most_left * total_sum_of_squares


def test_equal_profiles_share_a_cluster(spark, data_dir):
    units = range(1, 9)
    data = write_model(
        data_dir,
        dim_department=[department(unit) for unit in units],
        budget_opex=[cost_plan(unit, 1, 100) for unit in units],
        actual_opex=[expense(unit, 1, 120 if unit % 2 else 90) for unit in units],
    )
    expected = [(unit, 1, 2 - unit % 2, 0.0) for unit in units]
    assert_same_rows(cluster_spend_patterns(spark, data).collect(), expected)


def test_synthetic_patterns_get_expected_labels(spark, data_dir):
    profiles = {
        "steady": [1, -1] * 6,
        "creeping": [2 * month for month in range(1, 13)],
        "year-end spike": [0] * 9 + [10, 20, 900],
        "saving": [-10] * 12,
        "overspending": [8] * 12,
    }
    units = dict(enumerate([*profiles.values()] * 2))
    cells = [
        (unit, month, pct) for unit in units for month, pct in enumerate(units[unit], 1)
    ]
    data = write_model(
        data_dir,
        dim_department=[department(unit) for unit in (*units, 99)],
        budget_opex=[
            cost_plan(99, 1, 0),
            *(cost_plan(unit, m, 100) for unit, m, _ in cells),
        ],
        actual_opex=[
            expense(99, 1, 5),
            *(expense(unit, m, 100 + pct) for unit, m, pct in cells),
        ],
    )
    assert sorted(collect_rows(describe_spend_patterns(spark, data))) == [
        (1, "steady", 2, 1, 0, -1, 1, 1),
        (2, "creeping", 2, 2, 13, 24, 24, 12),
        (3, "year-end spike", 2, 0, 0, 30, 30, 12),
        (4, "saving", 2, -10, -10, -10, -10, 1),
        (5, "overspending", 2, 8, 8, 8, 8, 1),
    ]


def test_rare_patterns_are_detected_in_imbalanced_data(spark):
    pct = """CASE WHEN department_id % 1000 != 7 THEN 0 ELSE element_at(array(
        30, -30, if(month IN (7, 8), 30, 0), if(month >= 11, 30, 0)
    ), int(department_id div 1000 % 4 + 1)) END"""
    units = spark.range(20_000).selectExpr(
        "id AS department_id", "'' AS department_name"
    )
    cells = units.selectExpr(
        "department_id", "2025 AS year", "explode(sequence(1, 12)) AS month"
    )
    spend = cells.withColumn("actual_amount", as_money(f"100 + {pct}"))
    plan = cells.withColumn("budgeted_amount", as_money("100"))
    model = Model(spark, dim_department=units, budget_opex=plan, actual_opex=spend)

    result = sorted(collect_rows(cluster_spend_patterns(spark, model)))
    assert {row[2:] for row in result} == {(cluster, 0.0) for cluster in range(1, 6)}
    repartitioned = model.replacing(actual_opex=spend.repartition(5, "month"))
    assert sorted(collect_rows(cluster_spend_patterns(spark, repartitioned))) == result
    assert dict(
        collect_rows(describe_spend_patterns(spark, model), "pattern", "n_departments")
    ) == {
        "steady": 19_980,
        "overspending": 5,
        "saving": 5,
        "seasonal spike": 5,
        "year-end spike": 5,
    }


def test_empty_cluster_is_reseeded(spark, monkeypatch, small):
    original_init = patterns._with_more_centres
    bad_centroids = np.array([[0.0] * 12, [999.0] * 12])

    def init_with_bad_centroids(profiles, centroids, k, seed):
        return (
            original_init(profiles, centroids, k, seed) if centroids else bad_centroids
        )

    monkeypatch.setattr(patterns, "_with_more_centres", init_with_bad_centroids)
    assert set(collect_rows(cluster_spend_patterns(spark, small, k=2), "cluster")) == {
        (1,),
        (2,),
    }


def test_overspend_prediction_has_high_auc_and_is_calibrated(spark, large):
    result = predict_year_end_overspend(spark, large)
    labels = query(
        large,
        "SELECT unit_id, actual > 1.05 * budget FROM unit_years WHERE area = 'OpEx' AND budget > 0"
        " AND unit_id IN (FROM actual_opex SELECT department_id WHERE year = 2025 AND month <= 6)",
    )
    assert_same_rows(collect_rows(result.drop("probability")), labels)
    predictions = result.toPandas()
    ranks = predictions.probability.rank()[predictions.is_overspent]
    roc_auc = (ranks.mean() - (len(ranks) + 1) / 2) / (len(predictions) - len(ranks))
    assert roc_auc >= 0.9
    assert predictions.probability.between(0, 1).all()
    assert abs(predictions.probability.mean() - predictions.is_overspent.mean()) <= 0.05


def test_overspend_prediction_has_no_leakage_from_second_half_of_year(
    spark, medium, data_dir
):
    tables = {
        name: read_rows(medium, name) for name in ("budget_opex", "dim_department")
    }
    history = [
        r
        for r in read_rows(medium, "actual_opex")
        if (r["year"], r["month"]) <= (2025, 6)
    ]
    train_dir = write_model(data_dir, actual_opex=history, **tables)
    full, truncated = (
        predict_year_end_overspend(spark, data) for data in (medium, train_dir)
    )
    assert sorted(collect_rows(full.drop("is_overspent"))) == sorted(
        collect_rows(truncated.drop("is_overspent"))
    )


def test_overspend_probability_is_one_half_without_history(spark, data_dir):
    data = write_model(
        data_dir,
        dim_department=[department(1)],
        budget_opex=[cost_plan(1, 1, 100)],
        actual_opex=[expense(1, 1, 100), expense(1, 13, 5.01)],
    )
    assert collect_rows(predict_year_end_overspend(spark, data)) == [(1, 0.5, True)]


def test_injected_anomalies_rank_highest(spark, data_dir):
    rng = random.Random(11)
    scales = {1: 100, 2: 5000}
    normal_lines = [
        expense(
            unit,
            month,
            rng.uniform(0.5, 1.5) * scale,
            memo=f"{rng.choice('AB')} {number}",
        )
        for unit, scale in scales.items()
        for month in range(1, 13)
        for number in range(10)
    ]
    # The three anomalies and the memo are synthetic test data.
    anomalies = {
        "far larger than the department usually posts; takes its month far over budget": expense(
            1, 3, 1000, memo="A 1"
        ),
        "posted at an unusual time": expense(
            2, 3, 5000, memo="A 1", posted_at=utc(2025, 9, 9)
        ),
        "unusual memo": expense(2, 3, 5000, memo="A 1 and a holiday for the family"),
    }
    plan = [
        cost_plan(unit, month, 11 * scales[unit])
        for unit in scales
        for month in range(1, 13)
    ]
    data = write_model(
        data_dir, actual_opex=[*normal_lines, *anomalies.values()], budget_opex=plan
    )
    flagged_rows = unusual_ledger_lines(spark, data).collect()
    assert {row.reasons: row.actual_id for row in flagged_rows} == {
        reason: line["actual_id"] for reason, line in anomalies.items()
    }
    all_rows = unusual_ledger_lines(spark, data, min_score=0).collect()
    assert [row.position for row in all_rows] == list(range(1, len(normal_lines) + 4))
    assert all_rows[:3] == flagged_rows


def test_tenfold_entry_errors_rank_near_the_top(spark, large):
    # Inject synthetic data entry errors: about one charge in 200 is multiplied by 10.
    model = Model(spark, large)
    is_error = "pmod(hash(actual_id), 200) = 0 AND actual_amount > 0"
    ledger = model.table("actual_opex")
    corrupted = ledger.withColumn(
        "actual_amount", as_money(f"if({is_error}, 10, 1) * actual_amount")
    )
    ranked = unusual_ledger_lines(spark, model.replacing(actual_opex=corrupted))
    n_errors = ledger.where(is_error).count()
    assert (
        ranked.where(f"{is_error} AND position <= {2 * n_errors}").count()
        >= 0.8 * n_errors
    )
