"""Test that reporting pack results do not depend on which lines are aggregated before shuffling."""

import pytest

from plangap.analysis.mix import monthly_reporting_pack
from plangap.crosscheck import crosscheck_sql
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.tables import money, product, sale, write_model

PRODUCTS = [product(1, 5, 1, "Tools"), product(2, 5, 1, "Bath"), product(3, 5, 1, None)]


def customer(customer_id: int | None, segment: str | None) -> dict:
    return {"customer_id": customer_id, "customer_name": "Customer", "segment": segment}


def write_purchases(folder, purchases) -> str:
    """Write one sales line per (customer, month, product) tuple. Some IDs have no dimension row."""
    return write_model(
        folder,
        fact_sales=[
            sale(
                1,
                20250001 + 100 * month,
                n % 97 - 9,
                customer_id=cust_id,
                product_id=prod_id,
            )
            for n, (cust_id, month, prod_id) in enumerate(purchases)
        ],
        dim_product=PRODUCTS,
        dim_customer=[customer(n, ["Trade", "Home", None][n % 3]) for n in range(2500)],
    )


def shuffle_row_counts(df) -> list[int]:
    """Return the sorted row counts written by shuffles containing customer_id and category.

    The DataFrame must already have been collected.
    """
    counts = []
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName().endswith("QueryStage"):
            node = node.plan()
        columns = node.output().toString()
        if (
            node.nodeName() == "Exchange"
            and "customer_id#" in columns
            and "category#" in columns
        ):
            counts.append(node.metrics().apply("shuffleRecordsWritten").value())
        stack += [node.children().apply(n) for n in range(node.children().size())]
    return sorted(counts)


@pytest.mark.parametrize("hot_customer", [0, None])
def test_infrequent_customers_are_shuffled_once_and_hot_key_is_preaggregated(
    spark, no_broadcasts, data_dir, hot_customer
):
    infrequent_rows = [(n, 1 + n % 2, 1 + n % 5) for n in range(1, 6001)]
    infrequent_rows += [
        (n, 1, prod_id) for n in range(1, 101) for prod_id in (1, 1, 3, 4, None)
    ]
    hot_key_rows = [(hot_customer, 1, 1 + n % 4) for n in range(2000)]
    folder = write_purchases(data_dir, infrequent_rows + hot_key_rows)
    pack = monthly_reporting_pack(spark, folder)
    assert_matches_sql(pack, folder, crosscheck_sql(monthly_reporting_pack))
    pack.collect()
    assert shuffle_row_counts(pack) == [3, 3, len(infrequent_rows)]


def test_all_lines_are_preaggregated_for_repeat_customers(spark, data_dir):
    folder = write_purchases(data_dir, [(n, 1, 1 + n % 4) for n in range(2000)] * 4)
    pack = monthly_reporting_pack(spark, folder)
    assert_matches_sql(pack, folder, crosscheck_sql(monthly_reporting_pack))
    pack.collect()
    assert shuffle_row_counts(pack) == [2000, 2000]


@pytest.mark.parametrize("n_others", [0, 5000], ids=["frequent", "occasional"])
def test_duplicate_dimension_rows_fan_out_and_null_customer_is_not_counted(
    spark, data_dir, n_others
):
    lines = [(1, 1), (1, 1), (1, 2), (None, 1)]
    sales = [
        sale(1, 20250101, 10, customer_id=cust_id, product_id=prod_id)
        for cust_id, prod_id in lines
    ]
    folder = write_model(
        data_dir,
        fact_sales=sales
        + [sale(1, 20250201, 1, customer_id=10 + n) for n in range(n_others)],
        dim_product=[*PRODUCTS, PRODUCTS[1]],
        dim_customer=[
            customer(1, "Trade"),
            customer(1, "Trade"),
            customer(None, "Home"),
        ],
    )
    january = monthly_reporting_pack(spark, folder).filter(
        "month = 1 AND grain LIKE '%segment'"
    )
    expected = [
        ("Tools", "Trade", 2, money(40)),
        ("Bath", "Trade", 2, money(40)),
        (None, "Trade", 2, money(80)),
        ("Tools", None, 0, money(10)),
        (None, None, 0, money(10)),
    ]
    assert_same_rows(
        collect_rows(january, "category", "segment", "n_customers", "revenue"), expected
    )
