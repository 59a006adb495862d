"""Coverage checks that identify the data excluded from reports and the reason for exclusion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plangap.functions.money import total
from plangap.functions.periods import date_key_parts, is_valid_date
from plangap.model import PLAN_YEAR, Book, Source, open_model
from plangap.operators.align import align, union_by_name, union_variances

# Reconciliation buckets in priority order. Each sales line is assigned to the first match.
BUCKETS = (
    "outside_calendar",
    "other_year",
    "unknown_region",
    "unplanned_region",
    "unplanned_month",
    "reported",
)


def find_unmatched_cells(book: Book) -> DataFrame:
    """Return cells that have only plan rows or only actuals, with their row count and amount."""
    cells = book.all_cells(F.expr("count(*) AS n_rows")).filter(
        "budget IS NULL OR actual IS NULL"
    )
    known_units = book.units.selectExpr("unit_id", "true AS is_known")
    return cells.join(known_units, "unit_id", "left").selectExpr(
        "unit_id",
        "month",
        "if(budget IS NULL, 'no_plan', 'no_actual') AS gap",
        "n_rows",
        "coalesce(budget, actual) AS amount",
        "is_known IS TRUE AS is_known_unit",
    )


def plan_coverage_gaps(
    spark: SparkSession, source: Source, *, year: int = PLAN_YEAR
) -> DataFrame:
    """Find cells that have a budget but no actuals, or actuals but no budget.

    Gaps are based on row existence, so rows that sum to zero do not count as a gap.
    """
    books = open_model(spark, source).books(year)
    return union_variances(
        {book.area.name: find_unmatched_cells(book) for book in books}
    )


def reconcile_revenue_reports(
    spark: SparkSession, source: Source, *, year: int = PLAN_YEAR
) -> DataFrame:
    """Reconcile sales to the revenue reports, totalling reported and excluded lines by bucket.

    'reported' matches the monthly revenue report total, and 'reported' plus 'unplanned_month'
    matches the annual report total. The six buckets sum to the fact table total.
    """
    model = open_model(spark, source)
    revenue = model.revenue(year)
    lines = model.table("fact_sales").withColumns(date_key_parts())
    exclusion_reason = F.when(
        is_valid_date("year", "month", "day") & F.expr(f"year IN ({year - 1}, {year})"),
        F.expr(f"if(year = {year}, NULL, 'other_year')"),
    ).otherwise("outside_calendar")
    # Null out region and month for lines excluded by date, so they aggregate to at most two rows.
    lines = lines.withColumn("excluded_as", exclusion_reason).selectExpr(
        "excluded_as",
        "if(excluded_as IS NULL, region_id, NULL) AS unit_id",
        "if(excluded_as IS NULL, month, NULL) AS month",
        "net_revenue AS actual",
    )
    grain = ["excluded_as", "unit_id", "month"]
    cells = align(revenue.plan, lines, grain, F.expr("count(actual) AS n_lines"))
    bucket = F.expr("""
        CASE
            WHEN excluded_as IS NOT NULL THEN excluded_as
            WHEN is_known IS NULL THEN 'unknown_region'
            WHEN count(budget) OVER (PARTITION BY unit_id) = 0 THEN 'unplanned_region'
            WHEN budget IS NULL THEN 'unplanned_month'
            ELSE 'reported'
        END
        """)
    known_units = revenue.units.selectExpr("unit_id", "true AS is_known")
    classified_cells = cells.join(known_units, "unit_id", "left").withColumn(
        "bucket", bucket
    )
    all_buckets = spark.tvf.explode(F.lit(list(BUCKETS))).toDF("bucket")
    return (
        union_by_name([classified_cells, all_buckets])
        .groupBy("bucket")
        .agg(
            F.expr("coalesce(sum(n_lines), 0) AS n_lines"),
            total("actual").alias("amount"),
        )
    )
