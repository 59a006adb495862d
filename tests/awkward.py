"""A small synthetic dataset covering the edge cases and data quality issues the jobs must handle.

Values are sampled from short lists so that ties, zero sums, duplicate postings and cells exactly
on a threshold are common. The malformed names and CSV lines are synthetic test data.
"""

import random
from datetime import timedelta
from decimal import Decimal

from tests.tables import (
    cost_plan,
    department,
    event,
    expense,
    money,
    product,
    region,
    revenue_plan,
    revision,
    sale,
    upload,
    utc,
)

NAMES = [
    "North",
    "North",
    "north",
    "",
    "NULL",
    " padded ",
    'Coast, "new"',
    "two\nlines \\ 2",
    "return\r\nfeed\r",
    "Ölberg 北",
    "\U0001f600",
    "\uff5e",
    "#hash",
    '""',
]
NEAR_BUDGET = [90, 95, 100, 100.5, 105, 110, 110.04]
AMOUNTS = [0, 0.01, 5, 10, 45, 50, 50, 55, *NEAR_BUDGET, -50, -100, 987654.32]
BUDGETS = [0, 0.03, 50, 100, 100, 100, 100, 100, 100.5, 200, -100, 123456.78]
BAD_KEYS = [
    0,
    -20250101,
    20250229,
    20251131,
    20251301,
    20250100,
    20231231,
    20260101,
    2147483647,
]
MEMOS = [
    None,
    "",
    " ",
    "rent",
    " Rent ",
    "RENT",
    "café",
    "CAFÉ",
    "\trent",
    "two\nlines",
]
UPLOAD_LINES = [
    "{id},3,2025,4,100.00",
    "{id},3,2025,04,100",
    '"{id}","99","2024","12","-7.5"',
    ' {id} , 3 , 2025 , 1 , "0.10" \r',
    "000{id},3,0001,1,9999999999999999.99",
    '{id},3,2025,1," 5"',
    '{id},3,2025,1,""5""',
    '{id},3,2025,1,"5',
    "{id},3,2025,13,5",
    "{id},3,2025,0,5",
    "{id},3,25,1,5",
    "{id},3,2025,1,5.123",
    "{id},3,2025,1,5.",
    "{id},3,2025,1,+5",
    "{id},3,2025,1,1e3",
    "{id},3,2025,1,5\n",
    "{id},3,2025,1,\t5",
    "{id},3,2025,1,٥",
    "{id},3,2025,1,12345678901234567",
    '{id},3,2025,1,"1,000.00"',
    "{id},3,2025,1,",
    "{id},3,2025,1,5" + "," * 3000,
    "{id};3;2025;1;5",
    "\ufeff{id},3,2025,1,5",
    "1234567890123456789,3,2025,1,5",
    "",
]

# Covers a chain under department 1, an unknown parent, a self-referencing department, and a
# three-node cycle with descendants.
PARENTS = [None, 1, 2, 3, 4, 1, 999, 7, 9, 11, 12, 10, 12, 13]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    pick = rng.choice
    units = [*range(1, len(NAMES)), 9_000_000_001]

    def pick_skewed_unit() -> int:
        return 1 if rng.random() < 1 / 3 else pick([*units, len(NAMES)])

    def pick_timestamp():
        boundary = utc(
            pick([2024, 2025, 2025, 2025, 2026]), rng.randint(1, 12), pick([1, 6, 20])
        )
        return boundary + timedelta(microseconds=pick([-1, 0, 0, 1, 43_200_000_000]))

    def generate_periods():
        for unit in units:
            for year in (2023, 2024, 2025):
                for month in range(0, 14):
                    in_range = year > 2023 and 1 <= month <= 12
                    for _ in range(
                        pick([0, 1, 1, 1, 1, 1, 2] if in_range else [0] * 9 + [1])
                    ):
                        yield unit, month, year

    def make_sale() -> dict:
        date_key = (
            pick([2024, 2025]) * 10000
            + rng.randint(1, 12) * 100
            + pick([1, 15, 29, 30, 31])
        )
        return sale(
            pick([unit for unit in [pick_skewed_unit()] if unit != 5] or [1]),
            pick(BAD_KEYS) if rng.random() < 0.05 else date_key,
            pick(AMOUNTS),
            product_id=pick([1, 2, 3, 4, 5, 6, 7, 404]),
            channel_id=pick([1, 2, None]),
            customer_id=pick(
                [1, 1, None, 404, rng.randint(2, 150), rng.randint(2, 150)]
            ),
            quantity=pick([1, 1, 2, 3, 7, 0, -1]),
            unit_cost=money(pick([0, 0, 3.33])),
            discount_amt=money(pick([0, 0, 0, 1.25])),
            posted_at=pick_timestamp(),
        )

    def make_event(event_id: int) -> dict:
        return event(
            event_id,
            pick(
                [None, *[pick(sales[:40])["transaction_id"], -rng.randint(1, 40)] * 8]
            ),
            utc(2025, 6, rng.randint(1, 3)),
            is_void=pick([False, False, False, None, True]),
            year=pick([2024, 2025] * 8 + [2023, None, 2147483647]),
            month=pick([1, 2, 2, 11] * 4 + [0, 13, None]),
            day_of_month=pick([1, 15, 28] * 4 + [29, 31, None]),
            product_id=pick([1, 2, 3] * 5 + [404, None]),
            region_id=pick([1, 2, 404] * 5 + [None]),
            quantity=pick([1, 3, 0, -1, 7] * 3 + [None]),
            discount_rate=pick(
                [None, *map(Decimal, "0 0.05 0.125 0.5 1 1.001 -0.001".split())]
            ),
            note=pick(MEMOS),
        )

    def make_scenario_rule() -> dict | None:
        rule = {
            "scenario": pick(
                ["savings", "peak", "PEAK", "Inflation", "pea\u212a", " peak", None]
            ),
            "first_month": pick([1, 1, 4, 10, None]),
            "last_month": pick([3, 12, 12, 13, None]),
            "factor": pick([Decimal("0.905"), Decimal("1.3333"), Decimal("1"), None]),
            "drift": pick([Decimal("0.0185"), Decimal("-0.2"), None]),
        }
        return pick([rule] * 9 + [None])

    def make_revisions(
        rows: list[dict], unit_column: str, amount_column: str
    ) -> list[dict]:
        target_rows = [
            *rng.sample(rows, 40),
            *({"budget_id": budget_id} for budget_id in (-1, -2, -3, None)),
        ]
        messages = [
            revision(
                pick(target_rows),
                rng.randint(1, 3),
                is_removed=pick([False, False, None, True]),
                year=pick([2025] * 8 + [2024, None]),
                month=pick([*range(0, 14), None]),
                **{unit_column: pick([pick_skewed_unit()] * 9 + [None])},
                **{amount_column: pick([money(pick(BUDGETS))] * 9 + [None])},
            )
            for _ in range(150)
        ]
        return messages + rng.choices(messages, k=30)

    sales = [make_sale() for _ in range(900)]
    sales += [
        dict(
            line,
            transaction_id=10**12 + index,
            posted_at=pick([line["posted_at"], pick_timestamp()]),
        )
        for index, line in enumerate(rng.choices(sales[:15], k=40))
    ]
    plan = [
        cost_plan(unit, month, pick(BUDGETS), year)
        for unit, month, year in generate_periods()
    ]
    ledger = [
        expense(
            unit,
            month,
            pick(AMOUNTS),
            year,
            posted_at=pick_timestamp(),
            memo=pick(MEMOS),
        )
        for unit, month, year in [*generate_periods(), *[(1, 3, 2025)] * 150]
        if unit not in (3, 4)
    ]
    ledger += [
        expense(unit, month, 97 + unit * month)
        for unit in (3, 4)
        for month in range(1, 14)
    ]
    plan = [row for row in plan if row["department_id"] != 3]
    plan += [cost_plan(3, month, 100) for month in range(1, 14) if month != 6]
    events = [make_event(event_id) for event_id in range(400)]
    unchanged_line = (
        "{budget_id},{department_id},{year},{month},{budgeted_amount}".format(
            **plan[-2]
        )
    )
    csv_lines = [
        template.format(
            id=pick([pick(plan[:12])["budget_id"], 10**9 + rng.randint(1, 6)])
        )
        for template in UPLOAD_LINES * 6
    ]
    tables = {
        "fact_sales": sales,
        "sales_feed": events + rng.choices(events, k=60),
        "budget_revenue": [
            revenue_plan(unit, month, 0 if unit == 6 else pick(BUDGETS), year)
            for unit, month, year in generate_periods()
        ],
        "budget_opex": plan,
        "actual_opex": ledger,
        "dim_region": [
            region(region_id, name, pick(["Arland", "arland", "", None]))
            for region_id, name in enumerate(NAMES, 1)
        ],
        "dim_department": [
            department(
                department_id,
                name,
                cost_center=["K1", "", None][department_id % 3],
                parent_id=parent_id,
            )
            for department_id, (name, parent_id) in enumerate(
                zip(NAMES, PARENTS, strict=True), 1
            )
        ],
        "dim_customer": [
            {
                "customer_id": customer_id,
                "customer_name": pick(NAMES),
                "segment": pick(["Trade", "TRADE ", "Home", None]),
                "region_id": pick([1, 2, 404, None]),
            }
            for customer_id in range(1, 140)
        ],
        "dim_product": [
            product(
                product_id,
                pick([0, 0.1, 19.99, 33.33]),
                7.77,
                pick(["Bath", "bath", None]),
            )
            for product_id in range(1, 9)
        ],
        "opex_assumptions": [
            {
                "assumption_id": assumption_id,
                "department_id": pick_skewed_unit(),
                "year": pick([2024, 2025, 2025]),
                "base_amount": money(pick(BUDGETS)),
                "monthly_slope": pick([None, money(-20.01), money(3)]),
                "step_amount": pick([None, money(25)]),
                "step_month": pick([None, 0, 10, 13]),
                "scenarios": pick(
                    [None, [], *[[make_scenario_rule() for _ in range(8)]] * 4]
                ),
            }
            for assumption_id in rng.sample(range(100), 60)
        ],
        "region_weights": [
            {
                "region_id": pick([pick_skewed_unit()] * 9 + [None]),
                "year": pick([2023, 2024, 2025, 2025, None]),
                "weight": pick([0, 0, 1, 5, 40, -3, None, 2147483647]),
            }
            for _ in range(120)
        ],
        "budget_uploads": [
            upload(
                line, pick([1, *[2] * 9]), received_at=utc(2025, 1, rng.randint(1, 2))
            )
            for line in [*csv_lines, None, None]
        ]
        + [upload(unchanged_line)],
    }
    return tables | {
        "revenue_revisions": make_revisions(
            tables["budget_revenue"], "region_id", "budgeted_revenue"
        ),
        "opex_revisions": make_revisions(plan, "department_id", "budgeted_amount"),
    }
