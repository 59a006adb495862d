"""Dashboard variance commentary, derived from the monthly cells so it reconciles with the KPIs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plangap.analysis.trends import (
    SPIKE_THRESHOLD,
    YEAR_END_MONTH,
    find_breach_streaks,
    find_year_end_spikes,
)
from plangap.areas import AREAS, IS_OPEX, IS_REVENUE, POLARITY, TOLERANCE
from plangap.functions.display import format_template
from plangap.functions.money import as_total, percent_of, total
from plangap.functions.periods import month_name
from plangap.functions.variance import is_beyond, variance_pct
from plangap.model import PLAN_YEAR, Source, open_model
from plangap.operators.align import union_tagged
from plangap.operators.ranking import top_k, top_k_per_group
from plangap.operators.series import rising_variance_runs
from plangap.sources.workspace import checkpoint_reliably

UNITS_PER_TOPIC = 3

MIN_RISES = 4
"""Minimum consecutive monthly variance increases for cost creep; none may exceed half the total."""

MIN_SAVING_MONTHS = 6
"""Minimum consecutive months for a saving to count as sustained."""

NOISY_SHARE_PCT = 33
"""Percentage of flagged cells above which an exception list is too noisy to be useful."""

# Sentence templates by topic, in display order. A sentence is omitted if any of its values is null.
COMMENTARY_TEMPLATES = {
    "headline": (
        "{area} came to {actual:dollars}, which is {variance:dollars} {side} plan.",
        "That is a variance of {variance_pct:change}.",
        "Of {n_units:count} {kind}s, {n_worse:count} did worse than planned by {losses:dollars}"
        " and {n_better:count} did better by {gains:dollars}.",
        "The first group cancels {cancelled_pct:pct} of what the second gained.",
    ),
    "net": (
        "With revenue {revenue:dollars} {revenue_side} plan and costs {costs:dollars} {cost_side}"
        " plan, the company is {variance:dollars} {outcome} than planned.",
    ),
    "miss": (
        "{name} missed its revenue plan by {variance:dollars}.",
        "That is {variance_pct:change} on a plan of {budget:dollars}.",
        "It booked {no_revenue} in its planned months, so check that its sales are being posted.",
        "This miss alone cancels {offset_pct:pct} of what the regions above plan gained; the best"
        " of them, {company.best.name}, gained {company.best.variance:dollars}.",
    ),
    "gain": (
        "{name} beat its revenue plan by {variance:dollars}.",
        "That is {variance_pct:change} on a plan of {budget:dollars}.",
        "Its plan is {no_plan}, so this says more about the plan than about its sales.",
        "It makes up for {offset_pct:pct} of the other regions' misses.",
    ),
    "creep": (
        "Costs crept up at {name}: its variance rose {rises} months running, from"
        " {first_pct:change} in {from_month} to {last_pct:change} in {to_month}, never by more"
        " than {largest_rise:points} points in a month.",
        "It ends the year {variance:dollars} over budget.",
    ),
    "spike": (
        "{name} stood at {earlier_pct:change} against budget until the last quarter, which it"
        " overspent by {year_end_overspend:dollars}, or {year_end_pct:pct}.",
    ),
    "saving": (
        "{name} stayed well under budget in every month from {from_month} to {to_month}, saving"
        " {favorable_variance:dollars}.",
    ),
    "noise": (
        "{n_flagged:count} of {n_cells:count} monthly {area} cells ({flagged_pct:pct}) are more"
        " than {tolerance}% off plan.",
        "That is {too_many} to act on one by one; a wider band or rolling sums will say more.",
    ),
}


def findings(cells: DataFrame, k: int = UNITS_PER_TOPIC) -> DataFrame:
    """Build commentary on a year's materialized cells of both areas, up to `k` units per topic."""
    unit_totals = checkpoint_reliably(_annual_unit_totals(cells))
    area_totals = checkpoint_reliably(_annual_area_totals(unit_totals))
    topic_dfs = {
        "headline": area_totals,
        "net": _annual_company_totals(area_totals),
        **_revenue_subjects(
            unit_totals.filter(IS_REVENUE), area_totals.filter(IS_REVENUE), k
        ),
        **_cost_subjects(cells.filter(IS_OPEX), unit_totals.filter(IS_OPEX), k),
        "noise": area_totals,
    }
    commentary = union_tagged(
        "topic",
        {topic: _render_commentary(topic, df) for topic, df in topic_dfs.items()},
    )
    display_order = [
        F.array_position(F.lit(list(COMMENTARY_TEMPLATES)), F.col("topic")),
        F.expr(IS_OPEX),
        F.abs("favorable_variance").desc(),
        "commentary",
    ]
    max_findings = len(COMMENTARY_TEMPLATES) * max(k, len(AREAS))
    return top_k(commentary, display_order, max_findings).selectExpr(
        "position", "* EXCEPT (position)"
    )


def variance_commentary(
    spark: SparkSession,
    source: Source,
    *,
    year: int = PLAN_YEAR,
    k: int = UNITS_PER_TOPIC,
) -> DataFrame:
    """Generate commentary on offsetting revenue variances, cost creep and sustained savings.

    Each finding includes its subject and that subject's full-year variance for reconciliation.
    """
    return findings(checkpoint_reliably(open_model(spark, source).cells(year)), k)


def _annual_unit_totals(cells: DataFrame) -> DataFrame:
    unit_totals = cells.groupBy("area", "unit_id", "unit").agg(
        total("budget").alias("budget"),
        total("actual").alias("actual"),
        F.expr("count(*) AS n_cells"),
        F.count_if(is_beyond(TOLERANCE)).alias("n_flagged"),
    )
    # Names may be empty, duplicated or multiline, so append the ID and normalize whitespace.
    display_name = F.expr(
        r"trim(regexp_replace(concat(unit, ' (no. ', unit_id, ')'), r'\s+', ' '))"
    )
    return _with_variance(unit_totals).withColumn("name", display_name)


def _annual_area_totals(unit_totals: DataFrame) -> DataFrame:
    area_totals = unit_totals.groupBy("area").agg(
        total("budget").alias("budget"),
        total("actual").alias("actual"),
        total("variance", "variance > 0").alias("gains"),
        total("variance", "variance < 0").alias("losses"),
        F.expr("count(*) AS n_units"),
        F.expr("count_if(variance > 0) AS n_better"),
        F.expr("count_if(variance < 0) AS n_worse"),
        F.expr("sum(n_cells) AS n_cells"),
        F.expr("sum(n_flagged) AS n_flagged"),
        F.expr("max(struct(variance, name)) AS best"),
    )
    return _with_variance(area_totals).selectExpr(
        "*",
        "bigint(NULL) AS unit_id",
        "if(actual < budget, 'below', 'above') AS side",
        f"if({IS_REVENUE}, 'region', 'department') AS kind",
        "if(losses < 0 AND -losses <= gains, -100 * losses / gains, NULL) AS cancelled_pct",
        f"{TOLERANCE} AS tolerance",
        "100 * n_flagged / n_cells AS flagged_pct",
        f"if(flagged_pct > {NOISY_SHARE_PCT}, 'too many', NULL) AS too_many",
    )


def _annual_company_totals(area_totals: DataFrame) -> DataFrame:
    """Return one row of revenue, OpEx and net variance, or no rows if either area has no cells."""
    company_totals = area_totals.agg(
        F.expr(f"max(variance) FILTER (WHERE {IS_REVENUE}) AS revenue"),
        F.expr(f"max(variance) FILTER (WHERE {IS_OPEX}) AS costs"),
        total("variance").alias("variance"),
    )
    return company_totals.dropna().selectExpr(
        "*",
        "string(NULL) AS area",
        "bigint(NULL) AS unit_id",
        "if(revenue < 0, 'below', 'above') AS revenue_side",
        "if(costs < 0, 'above', 'below') AS cost_side",
        "if(variance < 0, 'worse off', 'better off') AS outcome",
    )


def _with_variance(totals: DataFrame) -> DataFrame:
    """Add `variance` (positive is favorable) and `variance_pct` (not adjusted for polarity)."""
    return totals.withColumns(
        {
            "variance": as_total(f"{POLARITY} * (actual - budget)"),
            "variance_pct": variance_pct(),
        }
    )


def _revenue_subjects(
    regions: DataFrame, revenue_totals: DataFrame, k: int
) -> dict[str, DataFrame]:
    context_cols = {
        "company": revenue_totals.selectExpr("struct(gains, losses, best)").scalar(),
        "no_revenue": F.expr("if(actual = 0, 'no revenue', NULL)"),
        "no_plan": F.expr(
            "CASE WHEN budget = 0 THEN 'zero' WHEN budget < 0 THEN 'negative' END"
        ),
    }

    def select_top_regions(amount_expr: str, offset_field: str) -> DataFrame:
        top_regions = _top_k_positive(regions, amount_expr, k).withColumns(context_cols)
        return top_regions.withColumn(
            "offset_pct", percent_of("-variance", f"company.{offset_field}")
        )

    return {
        "miss": select_top_regions("-variance", "gains"),
        "gain": select_top_regions("variance", "losses"),
    }


def _cost_subjects(
    cells: DataFrame, departments: DataFrame, k: int
) -> dict[str, DataFrame]:
    creep_runs = rising_variance_runs(cells, MIN_RISES).filter(
        "largest_rise <= (last_pct - first_pct) / 2"
    )
    saving_runs = (
        find_breach_streaks(cells, MIN_SAVING_MONTHS)
        .filter("favorable_variance > 0")
        .drop("area")
    )
    month_cols = {
        "from_month": month_name("first_month"),
        "to_month": month_name("last_month"),
    }

    def select_top_departments(runs: DataFrame, amount_expr: str) -> DataFrame:
        """Keep each department's longest run, then return the top `k` by positive `amount_expr`."""
        longest_first = [F.expr("first_month - last_month"), "first_month"]
        longest_runs = top_k_per_group(runs, ["unit_id"], longest_first, 1).drop(
            "position"
        )
        return _top_k_positive(
            longest_runs.join(departments, "unit_id"), amount_expr, k
        ).withColumns(month_cols)

    spikes = find_year_end_spikes(cells, YEAR_END_MONTH, SPIKE_THRESHOLD).join(
        departments, "unit_id"
    )
    return {
        "creep": select_top_departments(creep_runs, "-variance"),
        "spike": _top_k_positive(spikes, "year_end_overspend", k),
        "saving": select_top_departments(saving_runs, "favorable_variance"),
    }


def _top_k_positive(df: DataFrame, amount_expr: str, k: int) -> DataFrame:
    positive_df = df.filter(f"{amount_expr} > 0")
    return positive_df.orderBy(F.expr(amount_expr).desc(), "unit_id").limit(k)


def _render_commentary(topic: str, df: DataFrame) -> DataFrame:
    text = F.concat_ws(
        " ", *(format_template(template) for template in COMMENTARY_TEMPLATES[topic])
    )
    return df.select(
        "area",
        "unit_id",
        F.expr("variance AS favorable_variance"),
        text.alias("commentary"),
    )
