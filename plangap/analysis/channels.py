"""Gross-to-net revenue reconciliation by sales channel."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plangap.functions.money import as_total, sum_lines
from plangap.model import PLAN_YEAR, Source, open_model

CHANNEL_NAMES = {1: "store", 2: "web", 3: "phone", 4: "trade"}


def channel_gross_to_net(
    spark: SparkSession,
    source: Source,
    *,
    year: int = PLAN_YEAR,
    channels: str | DataFrame | None = None,
) -> DataFrame:
    """Reconcile gross sales, returns and discounts to net revenue by channel and month.

    Covers `year` and the prior year. `channels` overrides the four default channels with a
    DataFrame or Parquet path containing `channel_id` and `channel_name`. Lines with a null or
    unknown channel are retained and flagged in `channel_status`. `unexplained` is the residual:
    booked net revenue that the other amounts do not account for.
    """
    channel_lookup = _channel_table(spark, channels)
    measures = {
        "gross_sales": sum_lines("gross_revenue", "quantity >= 0"),
        "gross_returns": sum_lines("-gross_revenue", "quantity < 0"),
        "discounts": sum_lines("discount_amt"),
        "net_revenue": sum_lines("net_revenue"),
    }
    agg_exprs = (
        F.zeroifnull(measure).alias(name) for name, measure in measures.items()
    )
    status_sql = "if(channel_id IS NULL, 'missing', if(channel_name IS NULL, 'unknown', 'known'))"
    return (
        open_model(spark, source)
        .sales(year - 1, year)
        .groupBy("channel_id", "year", "month")
        .agg(F.expr("count(*) AS n_lines"), *agg_exprs)
        .join(channel_lookup, "channel_id", "left")
        .select(
            "channel_id",
            "year",
            "month",
            "channel_name",
            F.expr(f"{status_sql} AS channel_status"),
            "n_lines",
            "gross_sales",
            "gross_returns",
            "discounts",
            as_total("net_revenue - gross_sales + gross_returns + discounts").alias(
                "unexplained"
            ),
            "net_revenue",
        )
    )


def _channel_table(spark: SparkSession, channels: str | DataFrame | None) -> DataFrame:
    if channels is None:
        rows = ", ".join(
            f"({channel_id}L, '{name}')" for channel_id, name in CHANNEL_NAMES.items()
        )
        return spark.sql(f"VALUES {rows} AS channels(channel_id, channel_name)")
    df = spark.read.parquet(channels) if isinstance(channels, str) else channels
    df = df.selectExpr("bigint(channel_id) AS channel_id", "channel_name")
    n_rows, n_distinct_ids, n_names = df.selectExpr(
        "count(*)", "count(DISTINCT channel_id)", "count(channel_name)"
    ).first()
    if not n_rows == n_distinct_ids == n_names:
        raise ValueError("every channel needs a name and an id of its own")
    return df
