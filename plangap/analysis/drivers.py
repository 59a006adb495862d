"""Revenue variance attribution by region, product, price and customer."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plangap.areas import REVENUE
from plangap.functions.money import (
    as_total,
    grown,
    percent_of,
    rounded_ratio,
    sum_lines,
    total,
)
from plangap.functions.variance import is_beyond, variance_pct
from plangap.model import PLAN_YEAR, Source, open_model
from plangap.operators.align import align_plan_driven, union_by_name
from plangap.operators.ranking import top_k_per_group
from plangap.operators.running import running_totals
from plangap.plans.derive import PLANNED_GROWTH


def growth_against_plan(
    spark: SparkSession, source: Source, *, year: int = PLAN_YEAR
) -> DataFrame:
    """Compare planned and actual year-over-year revenue growth for each region.

    A region can miss an ambitious plan and still have grown. Only regions with a plan and positive
    prior-year revenue are included.
    """
    model = open_model(spark, source)
    revenue = model.revenue(year)
    prior_actuals = model.revenue(year - 1).actuals.selectExpr(
        "unit_id", "actual AS prior_actual"
    )
    regions = align_plan_driven(
        revenue.plan,
        union_by_name([revenue.actuals, prior_actuals]),
        ["unit_id"],
        sum_lines("prior_actual").alias("prior_actual"),
    )
    return revenue.labelled(regions.filter("prior_actual > 0")).select(
        F.expr("unit_id AS region_id"),
        "prior_actual",
        "budget",
        "actual",
        variance_pct("budget", "prior_actual").alias("planned_growth_pct"),
        variance_pct("actual", "prior_actual").alias("actual_growth_pct"),
        percent_of("actual - budget", "prior_actual").alias("gap_points"),
    )


def shortfall_concentration(
    spark: SparkSession, source: Source, *, year: int = PLAN_YEAR
) -> DataFrame:
    """Rank the regions below plan by shortfall.

    Cumulative shortfall is reported as a percentage of both the total shortfall and the total
    surplus of the regions above plan.
    """
    regions = open_model(spark, source).revenue(year).annual_cells()
    shortfall_sql = "greatest(shortfall, 0)"
    ranked = running_totals(
        regions.select("unit_id", as_total("budget - actual").alias("shortfall")),
        order_by=[F.desc("shortfall"), "unit_id"],
        running={"position": "1", "missed_so_far": shortfall_sql},
        totals={"missed": shortfall_sql, "gained": "greatest(-shortfall, 0)"},
    )
    return ranked.filter("shortfall > 0").select(
        F.expr("unit_id AS region_id"),
        "position",
        "shortfall",
        as_total("missed_so_far").alias("cumulative_shortfall"),
        percent_of("missed_so_far", "missed").alias("cumulative_share_pct"),
        percent_of("missed_so_far", "gained").alias("gains_cancelled_pct"),
    )


def variance_drivers(
    spark: SparkSession,
    source: Source,
    *,
    year: int = PLAN_YEAR,
    growth: Decimal | float = PLANNED_GROWTH,
    k: int = 5,
) -> DataFrame:
    """Return the top `k` products by absolute variance for each region flagged for the year.

    Product variance is measured against a baseline of prior-year revenue increased by `growth`.
    """
    model = open_model(spark, source)
    flagged_regions = (
        model.revenue(year).annual_cells().filter(is_beyond(REVENUE.tolerance))
    )
    products = (
        model.sales(year - 1, year)
        .groupBy("region_id", "product_id")
        .agg(*_prior_and_current_sums("net_revenue", year))
        .withColumn("baseline", grown("net_revenue_before", growth))
        .withColumn("gap", as_total("net_revenue_now - baseline"))
    )
    drivers = top_k_per_group(
        products, ["region_id"], [F.abs("gap").desc(), "product_id"], k
    )
    return drivers.join(
        flagged_regions.selectExpr("unit_id AS region_id"), "region_id"
    ).selectExpr(
        "region_id",
        "position",
        "product_id",
        "baseline",
        "net_revenue_now AS product_actual",
        "gap",
    )


def price_volume_bridge(
    spark: SparkSession, source: Source, *, year: int = PLAN_YEAR
) -> DataFrame:
    """Decompose each region's revenue change into volume, mix, price and range effects.

    Products with a positive quantity in both years are bridged from prior-year to current revenue
    in three steps: current quantity is valued at the prior-year average price (volume), then at
    each product's prior-year price (mix), then at current prices (price). All other products make
    up the range effect. Each step starts where the last ended, so effects reconcile to the cent.
    """
    sales = open_model(spark, source).sales(year - 1, year)
    products = sales.groupBy("region_id", "product_id").agg(
        *_prior_and_current_sums("net_revenue", year),
        F.expr(f"sum(if(year < {year}, quantity, 0)) AS quantity_before"),
        F.expr(f"sum(if(year = {year}, quantity, 0)) AS quantity_now"),
    )
    is_comparable = "quantity_before > 0 AND quantity_now > 0"
    value_at_prior_price = rounded_ratio(
        "quantity_now * net_revenue_before", "quantity_before", 2
    )
    regions = (
        products.withColumn(
            "at_old_price", F.when(F.expr(is_comparable), value_at_prior_price)
        )
        .groupBy("region_id")
        .agg(
            total("net_revenue_before").alias("all_before"),
            total("net_revenue_now").alias("all_now"),
            total("at_old_price").alias("at_own_old_prices"),
            *(total(name, is_comparable).alias(name) for name in products.columns[2:]),
        )
        .withColumn("at_average_old_price", F.zeroifnull(value_at_prior_price))
    )
    effects = {
        f"revenue_{year - 1}": "all_before",
        f"revenue_{year}": "all_now",
        "volume_effect": "at_average_old_price - net_revenue_before",
        "mix_effect": "at_own_old_prices - at_average_old_price",
        "price_effect": "net_revenue_now - at_own_old_prices",
        "range_effect": "(all_now - net_revenue_now) - (all_before - net_revenue_before)",
    }
    return regions.select(
        "region_id", *(as_total(sql).alias(name) for name, sql in effects.items())
    )


def customer_revenue_bridge(
    spark: SparkSession, source: Source, *, year: int = PLAN_YEAR
) -> DataFrame:
    """Aggregate prior-year and current-year revenue by segment and customer movement.

    Customers are classified as new, lost, grown, shrunk, flat or anonymous.
    """
    model = open_model(spark, source)
    customer_spend = (
        model.sales(year - 1, year)
        .groupBy("customer_id")
        .agg(
            sum_lines("net_revenue", f"year < {year}").alias("spent_before"),
            sum_lines("net_revenue", f"year = {year}").alias("spent_now"),
        )
    )
    movement = F.expr("""
        CASE
            WHEN customer_id IS NULL THEN 'anonymous'
            WHEN spent_before IS NULL THEN 'new'
            WHEN spent_now IS NULL THEN 'lost'
            WHEN spent_now > spent_before THEN 'grown'
            WHEN spent_now < spent_before THEN 'shrunk'
            ELSE 'flat'
        END
        """)
    return (
        customer_spend.join(model.table("dim_customer"), "customer_id", "left")
        .groupBy("segment", movement.alias("movement"))
        .agg(
            F.expr("count(customer_id) AS n_customers"),
            total("spent_before").alias(f"revenue_{year - 1}"),
            total("spent_now").alias(f"revenue_{year}"),
        )
    )


def _prior_and_current_sums(measure: str, year: int) -> tuple[Column, Column]:
    """Return the sums of `measure` for the prior year and for `year`, each defaulting to 0."""
    return (
        F.zeroifnull(sum_lines(measure, f"year < {year}")).alias(f"{measure}_before"),
        F.zeroifnull(sum_lines(measure, f"year = {year}")).alias(f"{measure}_now"),
    )
