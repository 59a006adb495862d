"""Streaming revenue aggregates: variance to plan per cell and trailing totals per country."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plangap.functions.money import as_total, sum_lines, total
from plangap.functions.periods import utc_date
from plangap.functions.variance import variance_pct
from plangap.model import PLAN_YEAR, Model
from plangap.operators.align import fill_missing_amounts
from plangap.sources.batches import KeyedTable
from plangap.sources.parquet import read_table, stream_table
from plangap.sources.workspace import output_location
from plangap.streaming.cells import stream_cell_updates, planned_cells
from plangap.streaming.runner import FILES_PER_BATCH, run_stream

_CELL_SCHEMA = (
    "unit_id bigint, month int, budget decimal(28, 2), actual decimal(28, 2), n_lines bigint,"
    " last_posted_at timestamp, variance_pct double"
)
_WINDOW_SCHEMA = "country string, last_day date, n_lines bigint, revenue decimal(28, 2)"


def cells_table(spark: SparkSession, location: str) -> KeyedTable:
    """Return the table of actual versus budgeted revenue for each planned region and month."""
    return KeyedTable(
        spark, f"{location}/cells", _CELL_SCHEMA, key=["unit_id", "month"]
    )


def windows_table(spark: SparkSession, location: str) -> KeyedTable:
    """Return the table of trailing line counts and revenue, keyed by country and window end date."""
    return KeyedTable(
        spark, f"{location}/windows", _WINDOW_SCHEMA, key=["country", "last_day"]
    )


def stream_revenue_variance(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = PLAN_YEAR,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Update the revenue variance for each planned region and month as sales lines arrive."""
    location = output_location(spark, output_dir, f"revenue_variance/{year}")
    sales = stream_table(spark, data_dir, "fact_sales", files_per_batch)
    revenue = Model(spark, data_dir, fact_sales=sales).revenue(year)
    table = cells_table(spark, location)
    totals = revenue.actuals.groupBy(*table.key).agg(
        sum_lines("actual").alias("actual"),
        F.expr("count(*) AS n_lines"),
        F.expr("max(posted_at) AS last_posted_at"),
    )

    def write_batch(cells: DataFrame, batch_id: int) -> None:
        cells = fill_missing_amounts(cells, "n_lines").withColumn(
            "variance_pct", variance_pct()
        )
        table.apply(cells, batch_id)

    stream_cell_updates(
        planned_cells(revenue), totals, table, location, write_batch, poll_seconds
    )
    return table.read().withColumnRenamed("unit_id", "region_id")


def stream_trailing_revenue(
    spark: SparkSession,
    data_dir: str,
    *,
    days: int = 7,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain revenue per country over trailing windows, to detect a stalled market or feed.

    Each window covers `days` UTC dates of `posted_at`. Unknown regions and missing countries are
    grouped under a null country.
    """
    if days < 1:
        raise ValueError("a window must cover at least one day")
    location = output_location(spark, output_dir, f"trailing_revenue/{days}_days")
    table = windows_table(spark, location)
    regions = read_table(spark, data_dir, "dim_region")
    join_condition = F.expr(
        "batch.country <=> stored.country AND batch.last_day = stored.last_day"
    )

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        batch_totals = window_sums(lines, regions, days).alias("batch")
        windows = batch_totals.join(
            table.read().alias("stored"), join_condition, "left"
        ).select(
            "batch.country",
            "batch.last_day",
            F.expr("batch.n_lines + coalesce(stored.n_lines, 0) AS n_lines"),
            as_total("batch.revenue + coalesce(stored.revenue, 0)").alias("revenue"),
        )
        table.apply(windows, batch_id)

    sales = stream_table(spark, data_dir, "fact_sales", files_per_batch)
    run_stream(sales, location, process_batch, poll_seconds)
    return table.read()


def window_sums(lines: DataFrame, regions: DataFrame, days: int) -> DataFrame:
    """Aggregate sales lines into line counts and revenue per country and trailing window.

    Lines are pre-aggregated by region and day before the join to `regions`, then by country and
    day before each day is exploded into the windows that contain it.
    """
    agg_cols = F.expr("sum(n_lines) AS n_lines"), total("revenue").alias("revenue")
    return (
        lines.groupBy("region_id", utc_date("posted_at").alias("day"))
        .agg(F.expr("count(*) AS n_lines"), sum_lines("net_revenue").alias("revenue"))
        .join(regions, "region_id", "left")
        .groupBy("country", "day")
        .agg(*agg_cols)
        .withColumn("days_left", F.expr(f"explode(sequence(0, {days - 1}))"))
        .groupBy("country", F.expr("date_add(day, days_left) AS last_day"))
        .agg(*agg_cols)
    )
