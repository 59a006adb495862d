"""Derivation of revenue plans from prior-year sales and OpEx plans from assumptions.

Plans are stored per year, so rerunning a year replaces only that year's plan.
"""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from plangap.functions.money import as_money, grown, sum_lines
from plangap.functions.periods import explode_months
from plangap.model import PLAN_YEAR, Source, open_model
from plangap.operators.ranking import latest_per_key
from plangap.sources.folders import list_names
from plangap.sources.parquet import table_path, write_table
from plangap.sources.schemas import MONEY, SCHEMAS
from plangap.sources.versions import current_version, publishing

PLANNED_GROWTH = Decimal("0.10")
"""Default year-over-year growth rate, applied uniformly across the revenue plan."""

# Size of the ID range reserved for each year's plan rows.
_IDS_PER_YEAR = 2**49


def derive_revenue_plan(
    prior_sales: DataFrame, year: int, growth: Decimal | float = PLANNED_GROWTH
) -> DataFrame:
    """Build `budget_revenue` rows from monthly regional sales, applying growth before rounding."""
    totals = prior_sales.groupBy("region_id", "month").agg(
        sum_lines("net_revenue").alias("sold")
    )
    plan = totals.withColumn("budgeted_revenue", grown("sold", growth).cast(MONEY))
    return _as_plan_rows(plan, year, "region_id", "budgeted_revenue")


def latest_assumptions(assumptions: DataFrame) -> DataFrame:
    """Return the latest assumptions for each department and year."""
    return latest_per_key(assumptions, ["department_id", "year"], ["assumption_id"])


def derive_opex_plan(assumptions: DataFrame, year: int) -> DataFrame:
    """Build `budget_opex` rows from a base amount, monthly slope and step change at `step_month`."""
    latest = latest_assumptions(assumptions.filter(f"year = {year}").drop("scenarios"))
    amount = as_money(
        "base_amount + coalesce(monthly_slope, 0) * month"
        " + coalesce(if(month >= step_month, step_amount, 0), 0)"
    )
    plan = latest.select("*", explode_months()).withColumn("budgeted_amount", amount)
    return _as_plan_rows(plan, year, "department_id", "budgeted_amount")


def plan_from_prior_year(
    spark: SparkSession,
    source: Source,
    *,
    year: int = PLAN_YEAR,
    growth: Decimal | float = PLANNED_GROWTH,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish a revenue plan that applies a uniform growth rate to prior-year sales.

    No plan row is generated for a region and month without sales.
    """
    plan = derive_revenue_plan(open_model(spark, source).sales(year - 1), year, growth)
    return _publish(plan, output_dir, "budget_revenue", year)


def formula_plan(
    spark: SparkSession,
    source: Source,
    *,
    year: int = PLAN_YEAR,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish a twelve-month OpEx plan derived from each department's latest assumptions."""
    plan = derive_opex_plan(open_model(spark, source).table("opex_assumptions"), year)
    return _publish(plan, output_dir, "budget_opex", year)


def read_derived_plans(spark: SparkSession, output_dir: str, table: str) -> DataFrame:
    """Read the current version of `budget_revenue` or `budget_opex` for every derived year."""
    base_dir = f"{output_dir}/{table}"
    versions = (
        current_version(spark, f"{base_dir}/{year}")
        for year in list_names(spark, base_dir)
    )
    return spark.read.schema(SCHEMAS[table]).parquet(
        *(table_path(v, table) for v in versions if v)
    )


def _publish(
    plan: DataFrame, output_dir: str | None, table: str, year: int
) -> DataFrame:
    with publishing(plan.sparkSession, output_dir, f"{table}/{year}") as version_dir:
        return write_table(plan, version_dir, table)


def _as_plan_rows(
    plan: DataFrame, year: int, unit_col: str, amount_col: str
) -> DataFrame:
    """Assign row IDs without a global sort. IDs are nondeterministic until the plan is written."""
    id_expr = f"monotonically_increasing_id() + {year * _IDS_PER_YEAR} AS budget_id"
    return plan.selectExpr(id_expr, unit_col, f"{year} AS year", "month", amount_col)
