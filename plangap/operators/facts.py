"""Date handling, derived amounts and dimension joins for fact tables."""

from collections.abc import Collection, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plangap.functions.money import as_money
from plangap.functions.periods import (
    date_key,
    date_key_parts,
    is_valid_date,
    month_name,
)
from plangap.operators.lookup import skew_aware_join


def filter_period(
    lines: DataFrame,
    years: Sequence[int],
    months: Sequence[int] | None = None,
    key: str = "date_key",
) -> DataFrame:
    """Keep lines whose YYYYMMDD key is a valid date in the period; add `year`, `month` and `day`.

    An empty `years` or `months` filter is ignored. The period is expressed as range predicates
    on the raw key, so Parquet predicate pushdown can skip row groups.
    """
    if years:
        first, last = (min(months), max(months)) if months else (1, 12)
        ranges = (
            f"{key} BETWEEN {year}{first:02d}01 AND {year}{last:02d}31"
            for year in years
        )
        lines = lines.filter(" OR ".join(ranges))
    valid_df = lines.withColumns(date_key_parts(key)).filter(
        is_valid_date("year", "month", "day")
    )
    return valid_df.filter(F.col("month").isin(*months)) if months else valid_df


def attach_date_key(
    df: DataFrame, year: str = "year", month: str = "month", day: str = "day_of_month"
) -> DataFrame:
    """Add `date_key`, the join key for the date dimension; it is null for invalid dates."""
    return df.withColumn("date_key", date_key(year, month, day))


def build_date_dimension(
    spark: SparkSession, start_date: date, end_date: date
) -> DataFrame:
    """Build the date dimension, one row per day (inclusive). Fiscal years start in January."""
    if end_date < start_date:
        raise ValueError(
            f"the calendar would end on {end_date}, before it starts on {start_date}"
        )
    offsets = spark.range((end_date - start_date).days + 1, numPartitions=1)
    days = offsets.selectExpr(f"date_add(DATE '{start_date}', int(id)) AS full_date")
    return days.select(
        date_key("year(full_date)", "month(full_date)", "day(full_date)").alias(
            "date_key"
        ),
        "full_date",
        F.expr("day(full_date) AS day"),
        F.expr("month(full_date) AS month"),
        month_name("month(full_date)").alias("month_name"),
        F.expr("quarter(full_date) AS quarter"),
        F.expr("year(full_date) AS year"),
        F.expr("year(full_date) AS fiscal_year"),
        F.expr("left(string(full_date), 7) AS year_month"),
        F.expr("int(full_date = last_day(full_date)) AS is_month_end"),
    )


def derive_line_amounts(lines: DataFrame, discount_rate: str = "0") -> DataFrame:
    """Derive all five amounts from `quantity`, `unit_price`, `unit_cost` and a discount rate."""
    gross = "quantity * unit_price"
    discounted = lines.withColumns(
        {
            "gross_revenue": as_money(gross),
            "discount_amt": as_money(f"{gross} * coalesce({discount_rate}, 0)"),
        }
    )
    return derive_net_amounts(discounted)


def derive_net_amounts(lines: DataFrame) -> DataFrame:
    """Derive net revenue, cost and profit from a line's gross revenue, discount and unit cost."""
    net = "(gross_revenue - discount_amt)"
    cost = "quantity * unit_cost"
    return lines.withColumns(
        {
            "net_revenue": as_money(net),
            "total_cost": as_money(cost),
            "gross_profit": as_money(f"{net} - {cost}"),
        }
    )


def enrich_star(
    fact: DataFrame,
    dimensions: Mapping[str, DataFrame],
    optional: Collection[str] = (),
    line_id: str = "transaction_id",
) -> DataFrame:
    """Join a fact table to `dimensions`, a mapping of join key to dimension table.

    Keys in `optional` use a left join; all others use an inner join. List the largest dimension
    first, so the fact rows are still narrow if a shuffle is needed.
    """
    enriched = fact
    for key, dimension in dimensions.items():
        how = "left" if key in optional else "inner"
        enriched = skew_aware_join(
            enriched, dimension, [key], line_id, how, origin=fact
        )
    return enriched
