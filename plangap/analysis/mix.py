"""Sales summarised by region, country, product, channel and customer segment."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plangap.functions.money import (
    as_total,
    percent_of,
    display_percent,
    sum_lines,
    total,
)
from plangap.functions.periods import IS_CALENDAR_MONTH
from plangap.functions.variance import variance_pct
from plangap.model import PLAN_YEAR, Source, open_model
from plangap.operators.align import align
from plangap.operators.grains import REGION_GRAINS, aggregate_by_grains
from plangap.operators.lookup import skew_aware_join
from plangap.sources.workspace import checkpoint_reliably

MIX_DIMENSIONS = {
    "region": ("year", "region_id"),
    "product": ("year", "product_id"),
    "channel": ("year", "channel_id"),
}
REPORT_GRAINS = {
    "total": ("year", "month"),
    "category": ("year", "month", "category"),
    "segment": ("year", "month", "segment"),
    "category_segment": ("year", "month", "category", "segment"),
}

# Pre-aggregation grain: one row per customer, category and month.
_PURCHASE_GRAIN = ("year", "month", "category", "customer_id")

# Approximate size of a pre-aggregated row relative to a raw line, due to its wider decimals.
_MIN_PREAGGREGATION_RATIO = 1.5

# Bounds on k for the top-k customer sketch, which tracks 10 * k items.
_MIN_LEADERS, _MAX_LEADERS = 1_000, 100_000


def actuals_by_grain(
    spark: SparkSession, source: Source, *, year: int = PLAN_YEAR
) -> DataFrame:
    """Aggregate the year's line counts and net revenue by region, by month and by both."""
    cells = (
        open_model(spark, source)
        .sales(year)
        .groupBy("region_id", "month")
        .agg(F.expr("count(*) AS n_lines"), sum_lines("net_revenue").alias("actual"))
    )
    grains = {name: REGION_GRAINS[name] for name in ("region", "month", "region_month")}
    agg_exprs = F.expr("sum(n_lines) AS n_lines"), total("actual").alias("actual")
    return aggregate_by_grains(cells, grains, *agg_exprs)


def country_quarter_variance(
    spark: SparkSession, source: Source, *, year: int = PLAN_YEAR
) -> DataFrame:
    """Compute revenue variance by country for each planned quarter of `year` and the prior year.

    Actuals include all of a country's sales, even from regions and months that have no plan.
    """
    revenue = open_model(spark, source).revenue(year - 1, year)
    quarter = F.expr("int((month + 2) div 3)")
    regions = align(
        revenue.plan.filter(IS_CALENDAR_MONTH).withColumn("quarter", quarter),
        revenue.actuals.withColumn("quarter", quarter),
        ["unit_id", "year", "quarter"],
    )
    return (
        revenue.labelled(regions)
        .groupBy("country", "year", "quarter")
        .agg(
            as_total("sum(budget)").alias("budget"),
            total("actual").alias("actual"),
            F.expr("count(actual) > 0 AS has_actuals"),
        )
        .filter("budget IS NOT NULL")
        .withColumn("variance_pct", variance_pct())
    )


def margin_and_mix(
    spark: SparkSession, source: Source, *, year: int = PLAN_YEAR
) -> DataFrame:
    """Compute two years of revenue, gross margin and revenue share by region, product and channel."""
    dimension_totals = checkpoint_reliably(
        aggregate_by_grains(
            open_model(spark, source).sales(year - 1, year),
            MIX_DIMENSIONS,
            sum_lines("net_revenue").alias("revenue"),
            sum_lines("gross_profit").alias("gross_profit"),
        )
    )
    channel_totals = dimension_totals.filter("grain = 'channel'")
    annual_totals = channel_totals.groupBy("year").agg(
        total("revenue").alias("year_revenue")
    )
    return dimension_totals.join(F.broadcast(annual_totals), "year").select(
        F.expr("grain AS dimension"),
        "year",
        F.expr("coalesce(region_id, product_id, channel_id) AS member_id"),
        "revenue",
        "gross_profit",
        percent_of("gross_profit", "revenue").alias("margin_pct"),
        percent_of("revenue", "year_revenue").alias("share_pct"),
    )


def channel_mix_shift(
    spark: SparkSession, source: Source, *, year: int = PLAN_YEAR
) -> DataFrame:
    """Compare each channel's share of regional revenue year over year, in percentage points."""
    channel_totals = (
        open_model(spark, source)
        .sales(year - 1, year)
        .groupBy("region_id", "channel_id")
        .agg(
            F.zeroifnull(sum_lines("net_revenue", f"year < {year}")).alias("old"),
            F.zeroifnull(sum_lines("net_revenue", f"year = {year}")).alias("new"),
        )
    )
    region_totals = {
        f"all_{period}": as_total(f"sum({period}) OVER (PARTITION BY region_id)")
        for period in ("old", "new")
    }
    return channel_totals.withColumns(region_totals).select(
        "region_id",
        "channel_id",
        display_percent("old", "all_old").alias(f"share_{year - 1}"),
        display_percent("new", "all_new").alias(f"share_{year}"),
        display_percent("new * all_old - old * all_new", "all_old * all_new").alias(
            "shift_points"
        ),
    )


def monthly_reporting_pack(
    spark: SparkSession, source: Source, *, year: int = PLAN_YEAR
) -> DataFrame:
    """Report monthly buyers, revenue, discount and margin by category and segment, with subtotals.

    Buyer counts are exact without a distinct count per subtotal. Each customer has one segment, so
    counts are additive across segments. Across categories, a customer is counted only in their
    first category of the month, in sort order.

    Lines are shuffled once, by customer. Pre-aggregation requires an extra shuffle, so it is
    applied only to frequent buyers.
    """
    model = open_model(spark, source)
    measures = ("net_revenue", "gross_revenue", "discount_amt", "gross_profit")
    rollup_aggs = [total(name).alias(name) for name in measures]
    line_aggs = [sum_lines(name).alias(name) for name in measures]
    sales = model.sales(year - 1, year)
    category_lookup = model.table("dim_product").select("product_id", "category")
    customers = model.table("dim_customer")
    lines = skew_aware_join(
        sales, category_lookup, ["product_id"], "transaction_id", "left"
    )
    is_frequent = _frequent_buyer_condition(lines)
    preaggregated = lines.filter(is_frequent).groupBy(*_PURCHASE_GRAIN).agg(*line_aggs)
    remaining_lines = lines.filter(~is_frequent).select(*_PURCHASE_GRAIN, *measures)
    base_totals = _aggregate_by_category_and_segment(
        preaggregated, customers.filter(is_frequent), *rollup_aggs
    ).union(_aggregate_by_category_and_segment(remaining_lines, customers, *line_aggs))
    n_customers = F.expr(
        "if(grouping(category) = 1, sum(n_first), sum(n_buyers)) AS n_customers"
    )
    return aggregate_by_grains(
        base_totals, REPORT_GRAINS, n_customers, *rollup_aggs
    ).select(
        "grain",
        *REPORT_GRAINS["category_segment"],
        "n_customers",
        F.expr("net_revenue AS revenue"),
        percent_of("discount_amt", "gross_revenue").alias("discount_pct"),
        percent_of("gross_profit", "net_revenue").alias("margin_pct"),
    )


def _frequent_buyer_condition(lines: DataFrame) -> Column:
    """Build a predicate for the lines to pre-aggregate before the shuffle by customer.

    It matches hot keys: customer ids, including null, with more than 0.1% of all lines or more than
    a quarter of a shuffle partition. If pre-aggregation would also shrink the remaining lines, it
    matches all customers. The choice affects performance only, not results.
    """
    n_partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    top_k = min(max(4 * n_partitions, _MIN_LEADERS), _MAX_LEADERS)
    customer_hash_sql = "xxhash64(bigint(customer_id))"
    n_lines, n_groups, top_customers = lines.select(
        F.count("*"),
        F.approx_count_distinct(F.xxhash64(*_PURCHASE_GRAIN)),
        F.expr(f"approx_top_k({customer_hash_sql}, {top_k}, {10 * top_k})"),
    ).first()
    hot_keys = {
        f"{key}L": count for key, count in top_customers if count * top_k > n_lines
    }
    if n_lines - sum(hot_keys.values()) > _MIN_PREAGGREGATION_RATIO * n_groups:
        return F.lit(True)
    return (
        F.expr(f"{customer_hash_sql} IN ({', '.join(hot_keys)})")
        if hot_keys
        else F.lit(False)
    )


def _aggregate_by_category_and_segment(
    sales: DataFrame, customers: DataFrame, *agg_exprs: Column
) -> DataFrame:
    """Compute monthly `agg_exprs` and distinct buyers (`n_buyers`) by category and segment.

    `n_first` counts each buyer only in their first category of the month, in sort order.
    """
    window_sql = "OVER (PARTITION BY customer_id, year, month ORDER BY category)"
    return (
        # Repartition by customer so the window and the join share one shuffle.
        sales.repartition("customer_id")
        .selectExpr(
            "*", f"row_number() {window_sql} AS place", f"rank() {window_sql} AS rank"
        )
        .join(customers, "customer_id", "left")
        .groupBy(*REPORT_GRAINS["category_segment"])
        .agg(
            F.expr("count_if(place = rank AND customer_id IS NOT NULL) AS n_buyers"),
            F.expr("count_if(place = 1 AND customer_id IS NOT NULL) AS n_first"),
            *agg_exprs,
        )
    )
