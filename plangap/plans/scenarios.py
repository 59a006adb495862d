"""What-if scenarios for the OpEx plan and flexible budgets based on sales volume."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plangap.functions.money import as_total, percent_of, rounded_ratio, total
from plangap.model import PLAN_YEAR, Source, open_model
from plangap.operators.align import align_plan_driven
from plangap.plans.derive import latest_assumptions
from plangap.sources.workspace import stage

SCENARIOS = ("savings", "peak", "inflation")


def scenario_amounts(
    cells: DataFrame, rules: DataFrame, scenarios: Sequence[str]
) -> DataFrame:
    """Return one row per scenario and plan cell, scaling the budget by (factor + drift * month).

    `rules` contains a `scenarios` array per department. The first entry that matches the scenario
    name, has a non-null factor and covers the cell's month is applied. If no entry matches, the
    budget is unchanged.
    """
    matching_rules = (
        f"filter(scenarios, entry -> {_ascii_lower('entry.scenario')} = {_ascii_lower('scenario')}"
        " AND entry.factor IS NOT NULL"
        " AND entry.first_month <= month AND month <= entry.last_month)"
    )
    multiplier = "coalesce(rule.factor + coalesce(rule.drift, 0) * month, 1)"
    return (
        cells.join(rules.select("department_id", "scenarios"), "department_id", "left")
        .withColumn("scenario", F.explode(F.lit(list(dict.fromkeys(scenarios)))))
        .withColumn("rule", F.expr(f"get({matching_rules}, 0)"))
        .select(
            "scenario",
            *cells.columns,
            as_total(f"budget * {multiplier}").alias("scenario_amount"),
            F.expr("rule IS NOT NULL AS is_covered"),
        )
    )


def apply_scenario(
    spark: SparkSession,
    source: Source,
    *,
    year: int = PLAN_YEAR,
    scenarios: Sequence[str] = SCENARIOS,
) -> DataFrame:
    """Apply each department's scenario rules (e.g. savings, peak, inflation) to the OpEx plan."""
    model = open_model(spark, source)
    plan = model.table("budget_opex", year)
    cells = plan.groupBy("department_id", "month").agg(
        total("budgeted_amount").alias("budget")
    )
    rules = latest_assumptions(model.table("opex_assumptions", year))
    return scenario_amounts(cells, rules, scenarios)


def closest_scenario(
    spark: SparkSession,
    source: Source,
    *,
    year: int = PLAN_YEAR,
    scenarios: Sequence[str] = SCENARIOS,
) -> DataFrame:
    """Find the scenario that best fits each department's spend and the share of error it explains.

    A plan's error is the sum of its absolute monthly OpEx errors. `scenario` is null if no
    scenario has a lower error than the approved plan. Ties are broken alphabetically.
    """
    model = open_model(spark, source)
    cells = (
        model.opex(year).monthly_cells().withColumnRenamed("unit_id", "department_id")
    )
    rules = latest_assumptions(model.table("opex_assumptions", year))
    return (
        scenario_amounts(cells, rules, scenarios)
        .groupBy("department_id", "scenario")
        .agg(
            F.expr("int(count(*)) AS n_months"),
            total("abs(actual - budget)").alias("plan_error"),
            total("abs(actual - scenario_amount)").alias("error"),
        )
        .groupBy("department_id", "n_months", "plan_error")
        .agg(F.expr("min(struct(error, scenario)) AS best"))
        .selectExpr(
            "department_id",
            "n_months",
            "if(best.error < plan_error, best.scenario, NULL) AS scenario",
            "plan_error",
            "least(best.error, plan_error) AS remaining_error",
        )
        .withColumn(
            "explained_pct", percent_of("plan_error - remaining_error", "plan_error")
        )
    )


def flexed_opex_variance(
    spark: SparkSession, source: Source, *, year: int = PLAN_YEAR
) -> DataFrame:
    """Decompose each OpEx variance into a volume variance and a spending variance.

    The flexed budget is scaled by the month's ratio of actual to planned company revenue. Months
    without a positive revenue plan keep their original budget.
    """
    revenue, opex = open_model(spark, source).books(year)
    monthly_sales = (
        align_plan_driven(revenue.plan, revenue.actuals, ["month"])
        .filter("budget > 0")
        .selectExpr("month", "budget AS planned_sales", "actual AS sales")
    )
    flexed_budget = F.coalesce(
        rounded_ratio("budget * sales", "planned_sales", 2), "budget"
    )
    return (
        opex.monthly_cells()
        .join(stage(monthly_sales), "month", "left")
        .withColumn("flexed", flexed_budget)
        .select(
            F.expr("unit_id AS department_id"),
            "month",
            "budget",
            "actual",
            as_total("flexed").alias("flexed_budget"),
            as_total("flexed - budget").alias("volume_variance"),
            as_total("actual - flexed").alias("spending_variance"),
        )
    )


def _ascii_lower(expr: str) -> str:
    """Build a SQL expression that lowercases ASCII letters only.

    Unlike `lower`, this does not map Unicode lookalikes such as the Kelvin sign to ASCII.
    """
    return f"translate({expr}, '{ascii_uppercase}', '{ascii_lowercase}')"
