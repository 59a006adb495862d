"""Line-level operations on the sales fact table: filtering, enrichment, repricing and repair."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plangap.functions.money import as_money, rounded_ratio
from plangap.model import PLAN_YEAR, Source, open_model
from plangap.operators import facts
from plangap.sources.versions import publishing
from plangap.warehouse.load import store_tables

FOURTH_QUARTER = (10, 11, 12)


def filter_period(
    spark: SparkSession,
    source: Source,
    *,
    year: int = PLAN_YEAR,
    months: Sequence[int] | None = FOURTH_QUARTER,
) -> DataFrame:
    """Filter sales lines to a reporting period by sale date. `months=None` selects the full year."""
    lines = facts.filter_period(
        open_model(spark, source).table("fact_sales", year), [year], months
    )
    return lines.selectExpr(
        "transaction_id",
        "make_date(year, month, day) AS sale_date",
        "region_id",
        "customer_id",
        "net_revenue",
    )


def enrich_star(
    spark: SparkSession, source: Source, *, year: int = PLAN_YEAR
) -> DataFrame:
    """Enrich two years of sales lines with calendar, region, product and customer attributes.

    Lines must have a valid date and a matching region and product. The customer is optional.
    """
    model = open_model(spark, source)
    dimensions = {
        "customer_id": model.table("dim_customer").drop("region_id"),
        "region_id": model.table("dim_region"),
        "product_id": model.table("dim_product"),
    }
    enriched = facts.enrich_star(
        model.sales(year - 1, year), dimensions, optional=["customer_id"]
    )
    return enriched.selectExpr(
        "transaction_id",
        "make_date(year, month, day) AS full_date",
        "int((month + 2) div 3) AS quarter",
        "lpad(year, 4, '0') || '-' || lpad(month, 2, '0') AS year_month",
        "region_name",
        "country",
        "product_name",
        "category",
        "customer_name",
        "segment",
        "net_revenue",
    )


def reprice_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Recalculate each sales line at the current catalogue price and cost.

    Quantity and discount rate are preserved, with the rate rounded to three decimals as in the feed.
    `profit_change` is relative to the booked profit. Lines with unknown products are dropped.
    """
    model = open_model(spark, source)
    lines = model.table("fact_sales").select(
        "transaction_id",
        "product_id",
        "quantity",
        rounded_ratio("discount_amt", "gross_revenue", 3).alias("discount_rate"),
        F.expr("gross_profit AS booked_profit"),
    )
    enriched = facts.enrich_star(lines, {"product_id": model.table("dim_product")})
    return facts.derive_line_amounts(enriched, "discount_rate").select(
        "transaction_id",
        "gross_revenue",
        "discount_amt",
        "net_revenue",
        "total_cost",
        "gross_profit",
        as_money("gross_profit - booked_profit").alias("profit_change"),
    )


def repair_line_economics(
    spark: SparkSession, source: Source, *, output_dir: str | None = None
) -> DataFrame:
    """Recompute net revenue, cost and profit, publish the fact table and return the corrections.

    The stored gross revenue, discount, quantity and unit cost are assumed to be correct. The
    `corrections` table is published alongside the fact table as an audit trail.
    """
    lines = open_model(spark, source).table("fact_sales")
    with publishing(spark, output_dir, "repaired_sales") as folder:
        _, corrections = store_tables(
            folder,
            fact_sales=facts.derive_net_amounts(lines),
            corrections=line_corrections(lines),
        )
    return corrections


def line_corrections(lines: DataFrame) -> DataFrame:
    """Return the corrected amounts and net revenue change for lines with incorrect amounts."""
    derived_columns = ("net_revenue", "total_cost", "gross_profit")
    amounts_struct = f"struct({', '.join(derived_columns)})"
    net_change = as_money("net_revenue - stored.net_revenue")
    return (
        facts.derive_net_amounts(lines.withColumn("stored", F.expr(amounts_struct)))
        .filter(f"{amounts_struct} != stored")
        .select("transaction_id", *derived_columns, net_change.alias("net_change"))
    )
