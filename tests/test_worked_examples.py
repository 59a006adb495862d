"""Check job output against hand-calculated results for a small fictional company.

The expected values are calculated independently of the SQL statements.

2025 revenue (budget, actual):                   2025 OpEx (budget, actual):
    region 1   Jan 100, 150   Feb 100, 50            department 1   Jan 100, 150   Feb 100, 105
    region 2   Jan 200, 220   Apr 100, 0             department 2   Jan 200, 150
"""

from datetime import date
from decimal import Decimal

import pytest

from plangap.catalog import all_jobs
from tests.compare import assert_same_rows, collect_rows
from tests.tables import (
    cost_plan,
    department,
    event,
    expense,
    money,
    product,
    region,
    revenue_plan,
    sale,
    upload,
    utc,
    write_cells,
    write_model,
)

JOBS = all_jobs()


@pytest.fixture(scope="module")
def company(tmp_path_factory) -> str:
    discounted = {
        "gross_revenue": money(150),
        "discount_amt": money(30),
        "gross_profit": money(30),
    }
    peak = {
        "scenario": "peak",
        "first_month": 1,
        "last_month": 1,
        "factor": Decimal("1.44"),
    }
    return write_model(
        tmp_path_factory.mktemp("company"),
        dim_region=[region(1, "North"), region(2, "South", None)],
        dim_department=[department(1, "Shop"), department(2, "Yard")],
        dim_product=[product(1, 10, 4), product(2, 30, 5, None)],
        dim_customer=[{"customer_id": 1, "customer_name": "Ash", "segment": "Trade"}],
        budget_revenue=[
            revenue_plan(1, 12, 125, 2024),
            *(
                revenue_plan(*cell)
                for cell in [(1, 1, 100), (1, 2, 100), (2, 1, 200), (2, 4, 100)]
            ),
        ],
        fact_sales=[
            sale(1, 20240110, 60, quantity=6),
            sale(
                1, 20241210, 100, quantity=2, product_id=2, customer_id=2, channel_id=2
            ),
            sale(1, 20250110, 120, quantity=10, transaction_id=-1, **discounted),
            sale(1, 20250120, 30, product_id=3, customer_id=None, channel_id=None),
            sale(
                1, 20250214, 50, quantity=2, product_id=2, customer_id=2, channel_id=2
            ),
            sale(2, 20250131, 220, customer_id=3, channel_id=9, transaction_id=-2),
        ],
        budget_opex=[
            cost_plan(1, 1, 100, budget_id=0),
            cost_plan(1, 2, 100),
            cost_plan(2, 1, 200),
        ],
        actual_opex=[
            expense(1, 1, 100, actual_id=1),
            expense(1, 1, 30, actual_id=3, posted_at=utc(2025, 2, 6)),
            expense(1, 1, 30, actual_id=2, posted_at=utc(2025, 2, 7), memo="fee"),
            expense(1, 1, -10, actual_id=4, posted_at=utc(2025, 2, 7)),
            expense(1, 2, 125, actual_id=5),
            expense(1, 2, -20, actual_id=6, posted_at=utc(2025, 3, 5, 23)),
            expense(2, 1, 150, actual_id=7),
        ],
        opex_assumptions=[
            {"assumption_id": 1, "department_id": 1, "year": 2025}
            | {"base_amount": money(153), "scenarios": [peak]}
        ],
        region_weights=[
            {"region_id": unit, "year": 2025, "weight": unit**2} for unit in (1, 2)
        ],
        budget_uploads=[upload("0,1,2025,1,150")],
        sales_feed=[event(1, -1, utc(2025, 3, 1), month=2, quantity=5)],
    )


# Maps each job name to a SQL filter on its output, followed by the expected rows.
WORKED_EXAMPLES = {
    "favorability": (
        "month = 1",
        ("Revenue", 1, 1, 50, True, "green"),
        ("Revenue", 2, 1, 20, True, "yellow"),
        ("OpEx", 1, 1, -50, False, "red"),
        ("OpEx", 2, 1, 50, True, "green"),
    ),
    "enrich_star": (
        "year_month = '2025-01'",
        (-1, date(2025, 1, 10), 1, "2025-01", "North", "Arland", "Product 1", "Tools")
        + ("Ash", "Trade", 120),
        (
            -2,
            date(2025, 1, 31),
            1,
            "2025-01",
            "South",
            None,
            "Product 1",
            "Tools",
            None,
            None,
            220,
        ),
    ),
    "actuals_by_grain": (
        "true",
        ("region", 1, None, 3, 200),
        ("region", 2, None, 1, 220),
        ("month", None, 1, 3, 370),
        ("month", None, 2, 1, 50),
        ("region_month", 1, 1, 2, 150),
        ("region_month", 1, 2, 1, 50),
        ("region_month", 2, 1, 1, 220),
    ),
    "exception_counts": (
        "true",
        ("Revenue", "FLAG", 3),
        ("Revenue", "", 1),
        ("OpEx", "OVERSPEND", 1),
        ("OpEx", "UNDERSPEND", 1),
        ("OpEx", "", 1),
    ),
    "variance_grid": (
        "unit_id = 2",
        ("Revenue", 2, "South", 10.0, None, None, -100.0, *[None] * 8),
        ("OpEx", 2, "Yard", -25.0, *[None] * 11),
    ),
    # The median revenue variance is -20%, the midpoint of -50% and 10%.
    "heat_relative": (
        "true",
        ("Revenue", 1, 1, 50.0, 1.0),
        ("Revenue", 2, 1, 10.0, 30 / 70),
        ("Revenue", 1, 2, -50.0, -30 / 80),
        ("Revenue", 2, 4, -100.0, -1.0),
        ("OpEx", 1, 1, 50.0, -1.0),
        ("OpEx", 1, 2, 5.0, -0.1),
        ("OpEx", 2, 1, -25.0, 1.0),
    ),
    "heat_annual": (
        "true",
        ("Revenue", 1, "North", 200, 200, 0.0, 1.0),
        ("Revenue", 2, "South", 300, 220, -80 / 3, -1.0),
        ("OpEx", 1, "Shop", 200, 255, 27.5, -1.0),
        ("OpEx", 2, "Yard", 200, 150, -25.0, 1.0),
    ),
    # Three cells tie at 50% absolute variance: revenue ranks first, then the earlier month.
    "top_variances": (
        "position <= 5",
        (1, "Revenue", 2, "South", 4, -100.0, False),
        (2, "Revenue", 1, "North", 1, 50.0, True),
        (3, "Revenue", 1, "North", 2, -50.0, False),
        (4, "OpEx", 1, "Shop", 1, 50.0, False),
        (5, "OpEx", 2, "Yard", 1, -25.0, True),
    ),
    "period_growth": (
        "region_id = 1",
        (1, 2024, 1, 60, None, None),
        (1, 2024, 12, 100, None, None),
        (1, 2025, 1, 150, 50.0, 150.0),
        (1, 2025, 2, 50, -200 / 3, None),
    ),
    "rolling_variance": (
        "month IN (2, 4)",
        (1, 2025, 2, 3, 325, 300, -100 / 13),
        (2, 2025, 4, 1, 100, 0, -100.0),
    ),
    "grain_aware_flags": (
        "coalesce(region_id, 2) = 2 AND coalesce(month, 1) = 1",
        ("total", None, None, 500, 420, -16.0, 10, True),
        ("month", None, 1, 300, 370, 70 / 3, 10, True),
        ("region", 2, None, 300, 220, -80 / 3, 10, True),
        ("region_month", 2, 1, 200, 220, 10.0, 25, False),
    ),
    "margin_and_mix": (
        "year = 2025 AND coalesce(member_id, 1) = 1",
        ("region", 2025, 1, 200, 110, 55.0, 20000 / 420),
        ("product", 2025, 1, 340, 250, 25000 / 340, 34000 / 420),
        ("channel", 2025, 1, 120, 30, 25.0, 12000 / 420),
        ("channel", 2025, None, 30, 30, 100.0, 3000 / 420),
    ),
    # February's OpEx budget (100) and actual (105) are allocated by the 1:4 region weights.
    "allocate_opex_to_regions": (
        "month = 2",
        (1, 2, -50, 20.0, 21.0, -51.0),
        (2, 2, 0, 80.0, 84.0, -4.0),
    ),
    # The derived plans are 1.1 * 60 for North in January and 153 per month for Shop.
    "plan_accuracy": (
        "true",
        ("Revenue", "approved", 1, 1, 100, 150, 50, -100 / 3, 100 / 3),
        ("Revenue", "derived", 1, 1, 66, 150, 84, -56.0, 56.0),
        ("OpEx", "approved", 2, 1, 200, 255, 55, -5500 / 255, 5500 / 255),
        ("OpEx", "derived", 2, 1, 306, 255, 51, 20.0, 20.0),
    ),
    "closest_scenario": (
        "true",
        (1, 2, "peak", 55, 11, 80.0),
        (2, 1, None, 50, 50, 0.0),
    ),
    # The actual-to-budget revenue ratio is 370 / 300 in January and 0.5 in February.
    "flexed_opex_variance": (
        "true",
        (1, 1, 100, 150, money(123.33), money(23.33), money(26.67)),
        (1, 2, 100, 105, 50, -50, 55),
        (2, 1, 200, 150, money(246.67), money(46.67), money(-96.67)),
    ),
    "plan_coverage_gaps": ("true", ("Revenue", 2, 4, "no_actual", 1, 100, True)),
    "overspend_history": (
        "true",
        (1, 1, date(2025, 2, 6), "raised", 100, 130),
        (1, 2, date(2025, 2, 15), "raised", 100, 125),
        (1, 2, date(2025, 3, 5), "cleared", 100, 105),
    ),
    "restatements_after_close": ("true", (1, 1, 100, 100, 150, 3, "", "OVERSPEND")),
    "ledger_lines_behind_overspend": (
        "true",
        (1, 1, 1, 1, 100, None, 50),
        (1, 1, 2, 2, 30, "fee", 50),
        (1, 1, 3, 3, 30, None, 50),
    ),
    "upload_impact": ("true", (1, 200, 250, 255, "OVERSPEND", "")),
    # The feed moves the January sale of 120 to February and updates it to 5 units at 10 each.
    "feed_impact": (
        "true",
        (1, 1, 100, 150, 30, "FLAG", "FLAG"),
        (1, 2, 100, 50, 100, "FLAG", ""),
    ),
    "growth_against_plan": ("true", (1, 160, 200, 200, 25.0, 25.0, 0.0)),
    "shortfall_concentration": ("true", (2, 1, 80, 80, 100.0, None)),
    "variance_drivers": ("true", (2, 1, 1, 0, 220, 220)),
    # North sold 12 units, up from 8 at an average price of 20 in the prior year.
    # At prior-year prices, those 12 units total 200.
    "price_volume_bridge": (
        "true",
        (1, 160, 200, 80, -40, -30, 30),
        (2, 0, 220, 0, 0, 0, 220),
    ),
    "customer_revenue_bridge": (
        "true",
        ("Trade", "grown", 1, 60, 120),
        (None, "shrunk", 1, 100, 50),
        (None, "new", 1, 0, 220),
        (None, "anonymous", 0, 0, 30),
    ),
    "country_quarter_variance": (
        "true",
        ("Arland", 2024, 4, 125, 100, True, -20.0),
        ("Arland", 2025, 1, 200, 200, True, 0.0),
        (None, 2025, 1, 200, 220, True, 10.0),
        (None, 2025, 2, 100, 0, False, -100.0),
    ),
    "channel_mix_shift": (
        "true",
        (1, 1, 37.5, 60.0, 22.5),
        (1, 2, 62.5, 25.0, -37.5),
        (1, None, 0.0, 15.0, 15.0),
        (2, 9, None, 100.0, None),
    ),
    "monthly_reporting_pack": (
        "year = 2025 AND month = 1 AND grain IN ('total', 'segment')",
        ("total", 2025, 1, None, None, 2, 370, 7.5, 28000 / 370),
        ("segment", 2025, 1, None, "Trade", 1, 120, 20.0, 25.0),
        ("segment", 2025, 1, None, None, 1, 250, 0.0, 100.0),
    ),
    "large_order_sensitivity": ("true", (1, 1, 2, 150, 50.0, -100.0, True)),
    "daily_pacing": (
        "month(full_date) = 2 AND day(full_date) IN (13, 14, 28)",
        (1, date(2025, 2, 13), money(46.43), 0, money(-46.43)),
        (1, date(2025, 2, 14), 50, 50, 0),
        (1, date(2025, 2, 28), 100, 50, -50),
    ),
    "threshold_sweep": (
        "threshold IN (5, 50)",
        ("Revenue", 5, 4, 4, 220),
        ("Revenue", 50, 4, 1, 100),
        ("OpEx", 5, 3, 2, 100),
        ("OpEx", 50, 3, 0, 0),
    ),
    # The only prior-year revenue cell missed budget by 20%; there is no prior-year OpEx cell.
    "learn_flag_thresholds": (
        "month = 1",
        ("Revenue", 1, 1, 3, 20, True),
        ("Revenue", 2, 1, 3, 20, False),
        ("OpEx", 1, 1, 3, 5, True),
        ("OpEx", 2, 1, 3, 5, True),
    ),
    "channel_gross_to_net": (
        "year = 2025 AND month = 1",
        (1, 2025, 1, "store", "known", 1, 150, 0, 30, 0, 120),
        (9, 2025, 1, None, "unknown", 1, 220, 0, 0, 0, 220),
        (None, 2025, 1, None, "missing", 1, 30, 0, 0, 0, 30),
    ),
    # North ends the year on budget, so its alerts are false positives.
    # Shop ends the year overspent, which February's monthly variance alone does not flag.
    "backtest_alert_rules": (
        "month = 2 AND rule IN ('monthly', 'ytd')",
        ("Revenue", "monthly", 2, 1, 1, 0, 0),
        ("Revenue", "ytd", 2, 1, 0, 0, 0),
        ("OpEx", "monthly", 2, 1, 0, 0, 1),
        ("OpEx", "ytd", 2, 1, 1, 1, 0),
    ),
}


@pytest.mark.parametrize("name", WORKED_EXAMPLES)
def test_job_output_matches_hand_calculated_rows(spark, company, name):
    row_filter, *expected = WORKED_EXAMPLES[name]
    assert_same_rows(
        collect_rows(JOBS[name](spark, company).filter(row_filter)), expected
    )


def test_negative_budget_does_not_invert_favorability(spark, data_dir):
    cells = [(1, 1, [-100], [-120])]
    assert_same_rows(
        collect_rows(JOBS["favorability"](spark, write_cells(data_dir, cells, cells))),
        [("Revenue", 1, 1, -20, False, "red"), ("OpEx", 1, 1, 20, True, "green")],
    )


def test_full_year_outlook_ignores_q4_actuals(spark, data_dir):
    input_path = write_cells(data_dir, [(1, 9, [100], [80]), (1, 10, [300], [999])], [])
    outlook_df = JOBS["full_year_outlook"](spark, input_path)
    assert collect_rows(outlook_df) == [("Revenue", 1, 400, 100, 80, 380, 320)]


def test_shortfalls_accumulate_by_rank_and_offset_gains(spark, data_dir):
    cells = [
        (1, 1, [100], [90]),
        (2, 1, [100], [70]),
        (3, 1, [100], [180]),
        (4, 1, [100], [90]),
    ]
    shortfalls_df = JOBS["shortfall_concentration"](
        spark, write_cells(data_dir, cells, [])
    )
    assert sorted(collect_rows(shortfalls_df)) == [
        (1, 2, 10, 40, 80.0, 50.0),
        (2, 1, 30, 30, 60.0, 37.5),
        (4, 3, 10, 50, 100.0, 62.5),
    ]


def test_outlier_order_does_not_mask_declining_region_trend(spark, data_dir):
    cells = [(1, month, [], [60 - 2 * month]) for month in range(1, 11)] + [
        (1, 5, [], [9000])
    ]
    cells += [(2, month, [], [40 + 2 * month]) for month in range(1, 11)]
    assert_same_rows(
        collect_rows(
            JOBS["softening_regions"](spark, write_cells(data_dir, cells, []))
        ),
        [(1, -37, -2.0, "softening"), (2, 37, 2.0, "gaining")],
    )


def test_custom_channels_are_validated_and_override_defaults(spark, company):
    def get_channel_names(*rows):
        channels_df = spark.createDataFrame(rows, "channel_id int, channel_name string")
        gross_to_net_df = JOBS["channel_gross_to_net"](
            spark, company, channels=channels_df
        )
        return set(collect_rows(gross_to_net_df, "channel_name"))

    assert get_channel_names((9, "fair")) == {("fair",), (None,)}
    for invalid_row in [(9, "again"), (None, "nobody"), (1, None)]:
        with pytest.raises(ValueError):
            get_channel_names((9, "fair"), invalid_row)
