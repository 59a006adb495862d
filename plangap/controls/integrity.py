"""Data integrity checks on the stored tables: constraint violations and duplicate postings."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plangap.areas import OPEX, REVENUE
from plangap.model import PLAN_YEAR, Model, Source, open_model
from plangap.operators.align import union_variances
from plangap.operators.constraints import (
    count_violations,
    foreign_key,
    not_null,
    unique,
)
from plangap.operators.copies import find_duplicate_lines
from plangap.operators.facts import build_date_dimension
from plangap.sources.schemas import SCHEMAS, STAR_TABLES
from plangap.sources.workspace import run_concurrently

OPTIONAL_COLUMNS = ("memo", "parent_id")

MODEL_RULES = (
    *(unique(table, "primary_key", SCHEMAS[table].names[0]) for table in STAR_TABLES),
    *(
        not_null(
            table,
            *(name for name in SCHEMAS[table].names if name not in OPTIONAL_COLUMNS)
        )
        for table in STAR_TABLES
    ),
    foreign_key("fact_sales", "date_key", "dim_date"),
    foreign_key("fact_sales", "product_id", "dim_product"),
    foreign_key("fact_sales", "region_id", "dim_region"),
    foreign_key("fact_sales", "customer_id", "dim_customer"),
    foreign_key("dim_customer", "region_id", "dim_region"),
    foreign_key("budget_revenue", "region_id", "dim_region"),
    foreign_key("budget_opex", "department_id", "dim_department"),
    foreign_key("actual_opex", "department_id", "dim_department"),
    unique("budget_revenue", "one_row_per_cell", "region_id", "year", "month"),
    unique("budget_opex", "one_row_per_cell", "department_id", "year", "month"),
)

# Postings that match on all of these columns are treated as potential duplicates.
SALE_DEDUP_COLUMNS = (
    "date_key",
    "product_id",
    "region_id",
    "channel_id",
    "customer_id",
    "quantity",
    "net_revenue",
)
LEDGER_DEDUP_COLUMNS = ("department_id", "year", "month", "actual_amount", "memo")


def check_constraints(
    spark: SparkSession, source: Source, *, year: int = PLAN_YEAR
) -> DataFrame:
    """Count the rows violating each primary key, not-null, foreign key and unique constraint."""
    model = open_model(spark, source)
    tables = {name: model.table(name) for name in STAR_TABLES}
    tables["dim_date"] = build_date_dimension(
        spark, date(year - 1, 1, 1), date(year, 12, 31)
    )
    return count_violations(tables, MODEL_RULES)


def duplicate_postings(spark: SparkSession, source: Source) -> DataFrame:
    """Find sales and ledger lines that duplicate an earlier line and may inflate the actuals.

    Memos are trimmed and lowercased before comparison, and null memos are treated as empty.
    """
    model = open_model(spark, source)
    checks = {REVENUE.name: _find_duplicate_sales, OPEX.name: _find_duplicate_expenses}
    results = run_concurrently(spark, lambda check: check(model), checks.values())
    return union_variances(dict(zip(checks, results)))


def _find_duplicate_sales(model: Model) -> DataFrame:
    duplicates = find_duplicate_lines(
        model.table("fact_sales"), "transaction_id", SALE_DEDUP_COLUMNS
    )
    return duplicates.selectExpr(
        "transaction_id AS row_id", "original_id", "net_revenue AS amount"
    )


def _find_duplicate_expenses(model: Model) -> DataFrame:
    lines = model.table("actual_opex").withColumn(
        "memo", F.expr("lower(trim(coalesce(memo, '')))")
    )
    duplicates = find_duplicate_lines(lines, "actual_id", LEDGER_DEDUP_COLUMNS)
    return duplicates.selectExpr(
        "actual_id AS row_id", "original_id", "actual_amount AS amount"
    )
