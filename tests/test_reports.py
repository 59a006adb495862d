"""Tests for the reports, using small datasets with hand-calculated results."""

import pytest

from plangap import Model
from plangap.analysis.trends import ytd_variance
from plangap.controls.coverage import reconcile_revenue_reports
from plangap.reports import bi, dashboard, exports, heatmaps, pages, variance
from plangap.reports.bi_model import export_bi_model, open_bi_model
from plangap.reports.commentary import variance_commentary
from plangap.sources.schemas import SCHEMAS
from plangap.sources.versions import current_version
from tests.awkward import NAMES, generate_edge_case_tables
from tests.compare import assert_same_rows, collect_rows
from tests.tables import (
    add_file,
    cost_plan,
    department,
    expense,
    money,
    read_csv_records,
    read_rows,
    region,
    revenue_plan,
    sale,
    write_cells,
    write_model,
)

# Full-year worked example: (budget, actual) for regions 1 to 5 and departments 1 to 5.
REGION_YEARS = [
    ("6301924.00", "7094729.45"),
    ("5090424.43", "4548997.25"),
    ("5480465.24", "3096550.13"),
    ("2750450.03", "2573786.81"),
    ("1201255.77", "1408055.23"),
]
DEPARTMENT_YEARS = [
    ("2466000.00", "2678707.50"),
    ("1502400.00", "1496244.00"),
    ("1080000.00", "1206360.00"),
    ("1685400.00", "1715672.00"),
    ("879000.00", "791100.00"),
]

# Each entry is (unit ID, month, budget amounts, actual amounts).
EDGE_CELLS = [
    (1, 1, [100], [60, 50]),
    (1, 2, [100], [110.04]),
    (1, 3, [100], []),
    (1, 4, [], [40]),
    (2, 1, [0], [25]),
    (3, 1, [-100], [-120]),
    (4, 1, [100.5], [103]),
    (5, 1, [60, 40], [95]),
    (404, 1, [1], [1000]),
]

REPORTS = [
    variance.revenue_variance_annual,
    variance.revenue_variance_monthly,
    variance.opex_variance_annual,
    variance.opex_variance_monthly,
    variance.net_variance_monthly,
    variance.exceptions_report,
]


@pytest.fixture(scope="module")
def worked_year(tmp_path_factory) -> str:
    cells = (
        [
            (unit_id, 1, [budget], [actual])
            for unit_id, (budget, actual) in enumerate(totals, 1)
        ]
        for totals in (REGION_YEARS, DEPARTMENT_YEARS)
    )
    return write_cells(tmp_path_factory.mktemp("worked"), *cells)


@pytest.fixture(scope="module")
def edges(tmp_path_factory) -> str:
    return write_cells(tmp_path_factory.mktemp("edges"), EDGE_CELLS, EDGE_CELLS)


def test_regions_are_sorted_by_variance_pct_ascending(spark, worked_year):
    report_df = variance.revenue_variance_annual(spark, worked_year)
    assert collect_rows(
        report_df, "region_id", "variance_dollar", "variance_pct", "exception_flag"
    ) == [
        (3, -2383915, -43.5, "FLAG"),
        (2, -541427, -10.6, "FLAG"),
        (4, -176663, -6.4, "OK"),
        (1, 792805, 12.6, "FLAG"),
        (5, 206799, 17.2, "FLAG"),
    ]


def test_departments_are_sorted_by_variance_pct_descending(spark, worked_year):
    report_df = variance.opex_variance_annual(spark, worked_year)
    assert collect_rows(report_df, "department_id", *report_df.columns[-3:]) == [
        (3, 126360, 11.7, "OVERSPEND - FLAG"),
        (1, 212708, 8.6, "OVERSPEND - FLAG"),
        (4, 30272, 1.8, "ON PLAN"),
        (2, -6156, -0.4, "ON PLAN"),
        (5, -87900, -10.0, "UNDERSPEND"),
    ]


def test_kpi_summary_reports_unfavorable_amounts_as_negative(spark, worked_year):
    assert collect_rows(dashboard.kpi_summary(spark, worked_year)) == [
        (
            money("-2102400.60"),
            pytest.approx(-10.1, abs=0.05),
            money("-275283.50"),
            pytest.approx(3.6, abs=0.05),
            7,
            10,
        )
    ]


def test_budgeted_month_without_sales_has_zero_actual(spark, edges):
    assert collect_rows(
        variance.revenue_variance_monthly(spark, edges).drop("region_name")
    ) == [
        (1, 1, 100, 110, 10, 10.0),
        (1, 2, 100, 110, 10, 10.0),
        (1, 3, 100, 0, -100, -100.0),
        (2, 1, 0, 25, 25, None),
        (3, 1, -100, -120, -20, 20.0),
        (4, 1, 101, 103, 3, 2.5),
        (5, 1, 100, 95, -5, -5.0),
    ]


def test_monthly_opex_flags_on_unrounded_pct_and_excludes_months_without_actuals(
    spark, edges
):
    report_df = variance.opex_variance_monthly(spark, edges).filter(
        "department_id <= 2"
    )
    assert collect_rows(report_df, "month", "variance_pct", "exception_flag") == [
        (1, 10.0, ""),
        (2, 10.0, "FLAG"),
        (1, None, ""),
    ]


def test_unbudgeted_months_are_included_in_annual_report_but_not_in_rollup(
    spark, edges
):
    annual_df = variance.revenue_variance_annual(spark, edges).filter("region_id = 1")
    rollup_df = dashboard.annual_from_monthly(spark, edges)
    rollup_df = rollup_df.filter("area = 'Revenue' AND unit_id = 1")
    buckets = dict(
        collect_rows(reconcile_revenue_reports(spark, edges), "bucket", "amount")
    )
    assert (annual_df.first().actual, rollup_df.first().actual) == (260, money(220.04))
    assert (buckets["unplanned_month"], buckets["unknown_region"]) == (40, 1000)


@pytest.mark.parametrize("report", REPORTS)
def test_report_respects_year_parameter(spark, edges, data_dir, report):
    other_year_dir = write_cells(data_dir, EDGE_CELLS, EDGE_CELLS, year=2031)
    rows = collect_rows(report(spark, other_year_dir, year=2031))
    assert rows and rows == collect_rows(report(spark, edges))


@pytest.mark.parametrize("report", REPORTS)
def test_published_csv_preserves_report_row_order(
    spark, settings, awkward, output_dir, report
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = report(spark, awkward, output_dir=output_dir).collect()
    assert read_csv_records(
        current_version(spark, f"{output_dir}/{report.__name__}")
    ) == [
        {
            name: "" if value is None else csv_text(value)
            for name, value in row.asDict().items()
        }
        for row in rows
    ]


def csv_text(value) -> str:
    return f"{value:.1f}" if isinstance(value, float) else str(value)


def test_splitting_sales_lines_does_not_change_revenue_reports(
    spark, awkward, data_dir
):
    tables = generate_edge_case_tables()
    tables["fact_sales"] = [
        {**line, "transaction_id": sign * line["transaction_id"], "net_revenue": amount}
        for line in tables["fact_sales"]
        for sign, amount in ((1, money(1.23)), (-1, line["net_revenue"] - money(1.23)))
    ]
    split_dir = write_model(data_dir, **tables)
    for report in (variance.revenue_variance_annual, variance.revenue_variance_monthly):
        assert collect_rows(report(spark, split_dir)) == collect_rows(
            report(spark, awkward)
        )


def test_final_ytd_totals_match_annual_totals(spark, awkward):
    ytd_rows = (
        ytd_variance(spark, awkward).filter("year = 2025").orderBy("month").collect()
    )
    final_ytd = {
        row.department_id: (row.ytd_budget, row.ytd_actual) for row in ytd_rows
    }
    annual_rows = (
        dashboard.annual_from_monthly(spark, awkward).filter("area = 'OpEx'").collect()
    )
    assert final_ytd and final_ytd == {
        row.unit_id: (row.budget, row.actual) for row in annual_rows
    }


def test_model_loads_tables_lazily_and_ignores_files_added_later(spark, data_dir):
    add_file(data_dir, "budget_revenue", [revenue_plan(1, 1, 100)])
    add_file(data_dir, "fact_sales", [sale(1, 20250110, 30)])
    model = Model(spark, str(data_dir))
    assert collect_rows(bi.monthly_trend(spark, model)) == [(1, 100, 30)]
    add_file(data_dir, "fact_sales", [sale(1, 20250111, 5)])
    assert collect_rows(bi.monthly_trend(spark, model)) == [(1, 100, 30)]
    assert collect_rows(bi.monthly_trend(spark, str(data_dir))) == [(1, 100, 35)]


def test_model_can_be_built_from_dataframes(spark):
    tables = {
        "fact_sales": [sale(1, 20250101, 150)],
        "budget_revenue": [revenue_plan(1, 1, 100)],
        "dim_region": [region(1, "North")],
    }
    model = Model(
        spark, **{n: spark.createDataFrame(r, SCHEMAS[n]) for n, r in tables.items()}
    )
    report_df = variance.revenue_variance_annual(spark, model)
    assert collect_rows(report_df) == [(1, "North", 100, 150, 50, 50.0, "FLAG")]
    with pytest.raises(ValueError, match="budget_opex"):
        variance.opex_variance_annual(spark, model)


@pytest.mark.parametrize(
    ("chosen", "expected"),
    [
        ({}, (3, 1)),
        ({"region": 5}, (5, 1)),
        ({"region": "Nowhere", "department": "Department 2"}, (2,)),
    ],
)
def test_drill_through_accepts_id_or_name(spark, worked_year, chosen, expected):
    detail_df = bi.drill_through(spark, worked_year, **chosen)
    assert tuple(row.unit_id for row in detail_df.collect()) == expected


def test_slicers_filter_only_their_own_area(spark, edges):
    measures_df = bi.measures_at_grain(spark, edges, months=[1], regions=[1, 5])
    columns = "budget_revenue", "actual_revenue", "budget_opex", "actual_opex"
    assert collect_rows(measures_df.filter("grain = 'total'"), *columns) == [
        (200, 205, 201.5, 1213)
    ]
    assert {
        row.unit_id for row in measures_df.filter("grain = 'region'").collect()
    } == {1, 5}


def test_new_export_replaces_previous_version(spark, edges, worked_year, output_dir):
    exports.export_variance_extracts(spark, edges, output_dir=output_dir)
    exports.export_variance_extracts(spark, worked_year, output_dir=output_dir)
    version_dir = current_version(spark, f"{output_dir}/extracts")
    records = read_csv_records(f"{version_dir}/department_variance_annual")
    assert list(records[0]) == ["department_name", "cost_center", "budget", "actual"]
    assert_same_rows(
        [(record["budget"], record["actual"]) for record in records], DEPARTMENT_YEARS
    )


def test_workbook_sheets_are_written_with_exception_flags(spark, edges, output_dir):
    exports.workbook_variance_sheets(spark, edges, output_dir=output_dir)
    version_dir = current_version(spark, f"{output_dir}/workbook")
    flags = [
        {row["exception_flag"] for row in read_rows(version_dir, sheet)}
        for sheet in ("region_sheet", "department_sheet")
    ]
    assert flags == [{"", "FLAG"}, {"", "OVERSPEND"}]


def test_bi_model_export_preserves_region_and_department_names(
    spark, awkward, output_dir
):
    export_bi_model(spark, awkward, output_dir=output_dir)
    version_dir = current_version(spark, f"{output_dir}/bi_model")
    for dimension in ("region", "department"):
        records = read_csv_records(f"{version_dir}/dim_{dimension}.csv")
        assert [record[f"{dimension}_name"] for record in records] == NAMES


def test_exported_bi_model_reproduces_reports(spark, awkward, output_dir):
    export_bi_model(spark, awkward, output_dir=output_dir)
    imported_model = open_bi_model(
        spark, current_version(spark, f"{output_dir}/bi_model"), 2025
    )
    for report in (variance.revenue_variance_annual, variance.exceptions_report):
        assert collect_rows(report(spark, imported_model)) == collect_rows(
            report(spark, awkward)
        )


def test_commentary_reports_revenue_misses_cost_creep_and_savings(spark, data_dir):
    revenue = [(1, 1, [1000], [400]), (2, 1, [1000], [1500]), (3, 1, [0], [300])]
    costs = [(1, month, [100], [100 + 2 * month]) for month in range(1, 13)]
    costs += [(2, month, [100], [90]) for month in range(1, 13)]
    costs += [
        (3, month, [100], [100 + month / 100 + 50 * (month == 12)])
        for month in range(1, 13)
    ]
    rows = variance_commentary(spark, write_cells(data_dir, revenue, costs)).collect()
    assert [row.position for row in rows] == list(range(1, len(rows) + 1))
    assert [(row.topic, row.unit_id) for row in rows if row.unit_id] == [
        ("miss", 1),
        ("gain", 2),
        ("gain", 3),
        ("creep", 1),
        ("spike", 3),
        ("saving", 2),
    ]
    text = " ".join(row.commentary for row in rows)
    assert "Revenue came to $2,200, which is $200 above plan." in text
    assert "cancels 75.0% of what the regions above plan gained" in text
    assert "rose 11 months running, from +2.0% in January to +24.0% in December" in text
    assert "from January to December, saving $120." in text
    assert (
        "revenue $200 above plan and costs $87 above plan, the company is $113 better"
        in text
    )
    assert "which it overspent by $50, or 16.8%." in text
    assert text.count("Its plan is zero") == 1 and "no revenue" not in text


def test_commentary_distinguishes_no_revenue_from_low_revenue(spark, data_dir):
    rows = variance_commentary(
        spark, write_cells(data_dir, [(1, 1, [1000], [])], [])
    ).collect()
    assert [row.topic for row in rows] == ["headline", "miss", "noise"]
    assert "It booked no revenue in its planned months" in rows[1].commentary


@pytest.mark.parametrize("data", ["awkward", "empty"])
def test_published_panels_match_standalone_jobs(spark, request, output_dir, data):
    data_dir = request.getfixturevalue(data)
    jobs = {
        "kpis": dashboard.kpi_summary,
        "findings": variance_commentary,
        "full_year": dashboard.annual_from_monthly,
        "grid": heatmaps.variance_grid,
        "colours": heatmaps.heat_fixed,
        "exception_counts": dashboard.exception_counts,
        "top_variances": dashboard.top_variances,
    }
    row_counts = dict(
        collect_rows(pages.publish_dashboard(spark, data_dir, output_dir=output_dir))
    )
    version_dir = current_version(spark, f"{output_dir}/dashboard")
    assert row_counts.keys() == jobs.keys()
    for panel, job in jobs.items():
        published_rows = [tuple(row.values()) for row in read_rows(version_dir, panel)]
        assert len(published_rows) == row_counts[panel]
        assert_same_rows(published_rows, job(spark, data_dir).collect())
