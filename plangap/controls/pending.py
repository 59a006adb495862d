"""Dry-run analysis of how pending changes would affect the reports. Nothing is merged."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plangap.areas import OPEX, REVENUE
from plangap.functions.money import sum_lines
from plangap.model import CELL_KEY, PLAN_YEAR, Source, open_model
from plangap.operators.align import align, union_by_name, fill_missing_amounts
from plangap.plans.uploads import with_uploads_applied
from plangap.sources.workspace import stage
from plangap.warehouse.feed import validate_feed, current_versions


def upload_impact(
    spark: SparkSession, source: Source, *, year: int = PLAN_YEAR
) -> DataFrame:
    """Return departments whose annual budget the uploads would change, with before/after flags.

    This reveals cases where a budget owner hides an overspend by raising the budget.
    """
    model = open_model(spark, source)
    updated_opex = with_uploads_applied(model).opex(year)
    current_plan = model.opex(year).plan.withColumnRenamed("budget", "budget_before")
    totals = align(
        union_by_name([updated_opex.plan, current_plan]),
        updated_opex.actuals,
        ["unit_id"],
        sum_lines("budget_before").alias("budget_before"),
    )
    totals = updated_opex.labelled(
        fill_missing_amounts(totals, "budget_before", "budget", "actual")
    )
    return totals.filter("budget != budget_before").select(
        F.expr("unit_id AS department_id"),
        "budget_before",
        F.expr("budget AS budget_after"),
        "actual",
        OPEX.flag(budget="budget_before").alias("flag_before"),
        OPEX.flag().alias("flag_after"),
    )


def feed_impact(
    spark: SparkSession, source: Source, *, year: int = PLAN_YEAR
) -> DataFrame:
    """Return monthly revenue cells that the sales feed would change, with before/after flags."""
    model = open_model(spark, source)
    revenue = model.revenue(year)
    changes = stage(current_versions(validate_feed(model, year)))
    changed_keys = changes.selectExpr("transaction_id", "true AS is_replaced")
    existing_lines = revenue.actuals.join(
        changed_keys, "transaction_id", "left"
    ).selectExpr(
        *CELL_KEY, "actual AS actual_before", "if(is_replaced, NULL, actual) AS actual"
    )
    upserts = (
        model.replacing(fact_sales=changes.filter("NOT is_void")).revenue(year).actuals
    )
    cells = revenue.with_actuals(
        union_by_name([existing_lines, upserts])
    ).monthly_cells(F.zeroifnull(sum_lines("actual_before")).alias("actual_before"))
    return cells.filter("actual != actual_before").select(
        F.expr("unit_id AS region_id"),
        "month",
        "budget",
        "actual_before",
        F.expr("actual AS actual_after"),
        REVENUE.flag("actual_before").alias("flag_before"),
        REVENUE.flag().alias("flag_after"),
    )
