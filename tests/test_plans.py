"""Test plan derivation, phasing, balancing, allocation and revision."""

import math
from bisect import bisect_right
from collections import Counter, defaultdict
from decimal import Decimal
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pytest

from plangap import Model
from plangap.plans import allocation, derive, uploads
from plangap.plans.balancing import balance_plan_to_targets
from plangap.plans.phasing import phase_annual_plan
from plangap.plans.revisions import plan_version_changes
from plangap.plans.scenarios import scenario_amounts
from plangap.sources.versions import current_version
from tests.compare import assert_same_rows, query, collect_rows
from tests.tables import (
    add_file,
    cost_plan,
    expense,
    money,
    read_rows,
    revenue_plan,
    sale,
    upload,
    write_model,
)

# Maps each department to its formula (base, slope, step from October), its scenario rules (first
# month, last month, factor, drift) and its expected annual totals (planned, under the scenario).
WORKED_FORMULAS = {
    1: (
        (170000, 4500, 25000),
        [(1, 9, "1.015", "0"), (10, 10, "1.12", "0"), (11, 12, "1.32", "0")],
        ("2466000.00", "2678707.50"),
    ),
    3: ((90000, 0, 0), [(1, 12, "1", "0.018")], ("1080000.00", "1206360.00")),
    4: (
        (125000, 1800, 15000),
        [(1, 9, "0.94", "0"), (10, 10, "1.08", "0"), (11, 12, "1.28", "0")],
        ("1685400.00", "1715672.00"),
    ),
    5: ((70000, 500, 0), [(1, 12, "0.90", "0")], ("879000.00", "791100.00")),
}


@pytest.fixture(params=["awkward", "small", "medium"])
def any_data(request) -> str:
    return request.getfixturevalue(request.param)


def test_formulas_and_scenarios_match_closed_form_totals(spark, data_dir):
    rows = [
        {
            "assumption_id": unit,
            "department_id": unit,
            "year": 2025,
            "base_amount": money(base),
            "monthly_slope": money(slope),
            "step_amount": money(step),
            "step_month": 10,
            "scenarios": [
                ("outcome", *rule[:2], *map(Decimal, rule[2:])) for rule in rules
            ],
        }
        for unit, ((base, slope, step), rules, _) in WORKED_FORMULAS.items()
    ]
    data = write_model(data_dir, opex_assumptions=rows)
    assumptions = Model(spark, data).table("opex_assumptions")
    plan = derive.derive_opex_plan(assumptions, 2025)
    cells = plan.withColumnRenamed("budgeted_amount", "budget")
    result = scenario_amounts(cells, assumptions, ["Outcome"])
    assert_same_rows(
        result.groupBy("department_id").sum("budget", "scenario_amount").collect(),
        [
            (unit, *map(money, totals))
            for unit, (_, _, totals) in WORKED_FORMULAS.items()
        ],
    )


@pytest.mark.parametrize("job", [derive.plan_from_prior_year, derive.formula_plan])
def test_budget_ids_are_unique_and_not_null(spark, settings, medium, job):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    ids = [row.budget_id for row in job(spark, medium).collect()]
    assert ids and None not in ids and len(set(ids)) == len(ids)


def test_rederiving_a_year_overwrites_only_that_year(spark, data_dir, output_dir):
    data = write_model(
        data_dir, fact_sales=[sale(1, 20240105, 100), sale(1, 20250105, 200)]
    )
    for year, growth in ((2025, 0.1), (2026, 0.1), (2025, -0.025)):
        derive.plan_from_prior_year(
            spark, data, year=year, growth=growth, output_dir=output_dir
        )
    stored = derive.read_derived_plans(spark, output_dir, "budget_revenue")
    assert sorted(collect_rows(stored, "year", "budgeted_revenue")) == [
        (2025, money(97.5)),
        (2026, 220),
    ]
    assert stored.select("budget_id").distinct().count() == 2


def test_phasing_preserves_annual_totals_exactly(spark, any_data):
    sales_sql = "SELECT month, greatest(sum(net_revenue), 0) FROM sales WHERE year = 2024 GROUP BY 1"
    weights = Counter(
        {month: Fraction(weight) for month, weight in query(any_data, sales_sql)}
    )
    targets_sql = (
        "SELECT region_id, sum(budgeted_revenue) FROM budget_revenue WHERE year = 2025"
    )
    phased = defaultdict(list)
    for row in phase_annual_plan(spark, any_data).collect():
        share = weights[row.month] / weights.total()
        assert row.month_share == pytest.approx(float(share))
        assert (
            abs(Fraction(row.phased_budget) - Fraction(row.annual_budget) * share)
            < 0.01
        )
        phased[row.region_id].append(row.phased_budget)
    assert {len(months) for months in phased.values()} == {12}
    assert {unit: sum(months) for unit, months in phased.items()} == dict(
        query(any_data, f"{targets_sql} GROUP BY 1")
    )


def test_phasing_uses_equal_weights_without_seasonality(spark, data_dir):
    data = write_model(
        data_dir,
        budget_revenue=[revenue_plan(1, 1, -1)],
        fact_sales=[sale(1, 20240301, -5)],
    )
    amounts = Counter(
        row.phased_budget for row in phase_annual_plan(spark, data).collect()
    )
    assert amounts == {money(-0.08): 8, money(-0.09): 4}


def assert_balanced(spark, data_dir: str) -> None:
    """Assert the plan meets region and month targets and is the prior scaled by row and column."""
    result = balance_plan_to_targets(spark, data_dir).toPandas().astype(float)
    pivoted = result.pivot(index="region_id", columns="month")
    for group_col, axis in (("region_id", 1), ("month", 0)):
        targets = query(
            data_dir,
            f"SELECT {group_col}, sum(budgeted_revenue)::DOUBLE FROM budget_revenue"
            " WHERE year = 2025 AND month BETWEEN 1 AND 12 AND budgeted_revenue > 0 GROUP BY 1",
        )
        totals = pivoted.balanced_plan.sum(axis=axis).to_dict()
        assert totals == pytest.approx(dict(targets), rel=1e-9)
    factors = (pivoted.balanced_plan / pivoted.prior_revenue).to_numpy()
    assert factors == pytest.approx(
        np.outer(factors[:, 0], factors[0]) / factors[0, 0], rel=1e-9
    )
    sales_sql = "SELECT (region_id, month), sum(net_revenue)::DOUBLE FROM sales WHERE year = 2024"
    prior = dict(query(data_dir, f"{sales_sql} GROUP BY 1"))
    for row in result.itertuples():
        assert row.prior_revenue == pytest.approx(
            max(prior.get((row.region_id, row.month), 0), 1)
        )


def test_balanced_plan_matches_region_and_month_targets(spark, any_data):
    assert_balanced(spark, any_data)


@pytest.mark.parametrize(
    "months", [[7], [2, 9], range(1, 13)], ids=["one", "two", "twelve"]
)
def test_balancing_converges_when_prior_year_is_far_from_targets(
    spark, data_dir, months
):
    plan = [
        revenue_plan(unit, month, 10 ** (month % 9) / 100)
        for unit, month in enumerate(months)
    ]
    sales = [sale(unit, 20240001 + 100 * (12 - unit), 10**12) for unit in range(12)]
    assert_balanced(spark, write_model(data_dir, budget_revenue=plan, fact_sales=sales))


def assert_drawn_in_proportion(draws: list[tuple], weights: list[tuple]) -> None:
    members, member_weights = zip(*sorted(weights))
    bounds = list(accumulate(member_weights))
    assert all(
        0 <= draw and members[bisect_right(bounds, draw)] == assigned
        for draw, assigned in draws
    )
    counts = Counter(member for _, member in draws)
    for member, weight in weights:
        expected = len(draws) * weight / bounds[-1]
        assert abs(counts[member] - expected) <= 6 * math.sqrt(expected) + 6


def test_ledger_lines_are_assigned_in_proportion_to_weights(spark, any_data):
    assigned = collect_rows(allocation.weighted_assign(spark, any_data))
    lines = query(any_data, "SELECT actual_id, actual_amount FROM actual_opex")
    assert_same_rows([row[:2] for row in assigned], lines)
    weights = query(
        any_data, "SELECT region_id, sum(weight) FROM usable_weights GROUP BY 1"
    )
    assert_drawn_in_proportion([row[2:] for row in assigned], weights)


def test_sales_lines_are_reassigned_using_per_year_weights(spark, any_data):
    assigned = collect_rows(allocation.weighted_assign_grouped(spark, any_data))
    lines = query(any_data, "SELECT transaction_id, year FROM two_years_of_sales")
    assert_same_rows([row[:2] for row in assigned], lines)
    for year in (2024, 2025):
        weights_sql = (
            f"SELECT region_id, weight FROM usable_weights WHERE year = {year}"
        )
        draws = [row[2:] for row in assigned if row[1] == year]
        assert_drawn_in_proportion(draws, query(any_data, weights_sql))


def test_assignment_is_null_without_positive_weights(spark, data_dir):
    data = write_model(
        data_dir,
        actual_opex=[expense(1, 1, 5)],
        fact_sales=[sale(1, 20250101, 5)],
        region_weights=[{"region_id": 1, "year": 2025, "weight": 0}],
    )
    for job in (allocation.weighted_assign, allocation.weighted_assign_grouped):
        assert [row[2:] for row in collect_rows(job(spark, data))] == [(None, None)]


def test_different_seeds_produce_different_draws(spark, small):
    first, second = (
        set(collect_rows(allocation.weighted_assign(spark, small, seed=n)))
        for n in (1, 2)
    )
    assert first != second


def test_invalid_upload_lines_are_quarantined_with_source_location(
    spark, data_dir, output_dir
):
    # The malformed line is synthetic test data.
    lines = [upload("header", 1), upload("7,1,2025,1,5", 2), upload("7,1,2025,Q1,5", 3)]
    data = write_model(data_dir, budget_uploads=lines)
    uploads.type_budget_uploads(spark, data, output_dir=output_dir)
    folder = current_version(spark, f"{output_dir}/typed_uploads")
    assert [row["budgeted_amount"] for row in read_rows(folder, "plan_lines")] == [5]
    assert [list(row.values())[1:] for row in read_rows(folder, "quarantine")] == [
        ["plan.csv", 3, "7,1,2025,Q1,5"]
    ]


def test_merging_uploads_is_idempotent(spark, data_dir, output_dir):
    lines = [
        upload("1,1,2025,1,150"),
        upload("2,1,2025,2,100.00"),
        upload("3,1,2025,3,5"),
    ]
    plan = [cost_plan(1, month, 100, budget_id=month) for month in (1, 2)]
    data = write_model(data_dir, budget_opex=plan, budget_uploads=lines)
    first = uploads.merge_budget_uploads(spark, data, output_dir=output_dir)
    columns = "budget_id", "budgeted_amount", "previous_amount", "origin"
    assert_same_rows(
        collect_rows(first, *columns),
        [(1, 150, 100, "updated"), (2, 100, 100, "kept"), (3, 5, None, "inserted")],
    )
    assert read_rows(data, "budget_opex") == plan

    merged_dir = current_version(spark, f"{output_dir}/merged_opex_plan")
    add_file(merged_dir, "budget_uploads", lines)
    second = uploads.merge_budget_uploads(spark, merged_dir, output_dir=output_dir)
    assert_same_rows(
        collect_rows(second, *columns),
        [(1, 150, 150, "kept"), (2, 100, 100, "kept"), (3, 5, 5, "kept")],
    )


def test_derived_plan_is_compared_with_approved_plan_by_cell(
    spark, data_dir, output_dir
):
    approved = [(1, 60), (1, 50), (2, 100), (3, 200), (4, 0)]
    data = write_model(
        data_dir,
        budget_revenue=[
            revenue_plan(1, 1, 9, 2024),
            *(revenue_plan(1, *row) for row in approved),
        ],
        fact_sales=[sale(1, 20240001 + 100 * month, 100) for month in (1, 2, 3, 5)],
    )
    derive.plan_from_prior_year(spark, data, output_dir=output_dir)
    draft_dir = current_version(spark, f"{output_dir}/budget_revenue/2025")
    changes = plan_version_changes(spark, data, revised_dir=draft_dir, years=[2025])
    assert_same_rows(
        collect_rows(changes, "month", "difference", "change"),
        [(2, 10, "raised"), (3, -90, "cut"), (4, 0, "removed"), (5, 110, "added")],
    )
    with pytest.raises(ValueError, match="holds neither"):
        plan_version_changes(spark, data, revised_dir=output_dir)
