"""OpEx budget and actuals rolled up through the department hierarchy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plangap.functions.money import as_total
from plangap.functions.variance import variance_pct
from plangap.model import PLAN_YEAR, Source, open_model
from plangap.operators.align import align
from plangap.operators.hierarchy import compute_subtree_totals


def department_tree_rollup(
    spark: SparkSession, source: Source, *, year: int = PLAN_YEAR
) -> DataFrame:
    """Return annual budget and actuals for each department, including all its descendants.

    Supports hierarchies of any depth. Each department is counted once, even if there are cycles.
    """
    opex = open_model(spark, source).opex(year)
    direct_totals = opex.units.join(
        align(opex.plan, opex.actuals, ["unit_id"]), "unit_id", "left"
    )
    departments = direct_totals.selectExpr(
        "unit_id AS id",
        "parent_id",
        "1L AS n_departments",
        "coalesce(budget, 0) AS budget",
        "coalesce(actual, 0) AS actual",
    )
    return compute_subtree_totals(
        departments, ["n_departments", "budget", "actual"]
    ).select(
        F.expr("id AS department_id"),
        "depth",
        "n_departments",
        as_total("budget").alias("budget"),
        as_total("actual").alias("actual"),
        variance_pct().alias("variance_pct"),
    )
