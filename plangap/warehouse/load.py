"""Load the star schema. A published folder can serve as the `data_dir` of any report."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plangap.functions.periods import date_key_parts
from plangap.model import PLAN_YEAR, Source, open_model
from plangap.operators.align import union_tagged, fill_missing_amounts
from plangap.operators.facts import build_date_dimension
from plangap.sources.parquet import check_schema, read_table, write_table
from plangap.sources.schemas import AMOUNT_COLUMNS, STAR_TABLES
from plangap.sources.versions import publishing
from plangap.sources.workspace import run_concurrently


def store_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a model table and read it back. Fact and plan tables are partitioned by `year`."""
    if name == "fact_sales":
        df = df.withColumn("year", date_key_parts()["year"])
    return write_table(
        df, folder, name, partition_by=["year"] if name in AMOUNT_COLUMNS else []
    )


def store_tables(folder: str, **tables: DataFrame) -> list[DataFrame]:
    """Write tables concurrently, read them back and return them in argument order."""
    spark = next(iter(tables.values())).sparkSession
    return run_concurrently(
        spark, lambda name: store_table(tables[name], folder, name), tables
    )


def copy_tables(
    spark: SparkSession, data_dir: str, folder: str, table_names: Sequence[str]
) -> dict[str, DataFrame]:
    """Copy input tables unchanged. Nothing is written unless all pass schema validation."""
    run_concurrently(
        spark, lambda name: check_schema(spark, data_dir, name), table_names
    )
    copies = store_tables(
        folder, **{name: read_table(spark, data_dir, name) for name in table_names}
    )
    return dict(zip(table_names, copies))


def control_totals(tables: dict[str, DataFrame]) -> DataFrame:
    """Return row counts and totals per table and year. Dimensions get year 0 and a null amount."""
    amounts = {
        name: (
            df.selectExpr("year", f"{AMOUNT_COLUMNS[name]} AS amount")
            if name in AMOUNT_COLUMNS
            else df.selectExpr("0 AS year")
        )
        for name, df in tables.items()
    }
    return (
        union_tagged("table_name", amounts)
        .groupBy("table_name", "year")
        .agg(F.expr("count(*) AS n_rows"), F.expr("sum(amount) AS amount"))
    )


def write_model_tables(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Publish a new copy of the eight model tables and return its control totals."""
    with publishing(spark, output_dir, "model") as folder:
        return control_totals(copy_tables(spark, data_dir, folder, STAR_TABLES))


def calendar_dim(
    spark: SparkSession,
    source: Source,
    *,
    first_day: date = date(PLAN_YEAR - 1, 1, 1),
    last_day: date = date(PLAN_YEAR, 12, 31),
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the date dimension and return it with the number of sales lines per day."""
    with publishing(spark, output_dir, "calendar") as folder:
        dim_date = write_table(
            build_date_dimension(spark, first_day, last_day), folder, "dim_date"
        )
    daily_counts = (
        open_model(spark, source)
        .table("fact_sales")
        .filter(f"date_key BETWEEN {first_day:%Y%m%d} AND {last_day:%Y%m%d}")
        .groupBy("date_key")
        .agg(F.expr("count(*) AS n_lines"))
    )
    return fill_missing_amounts(
        dim_date.join(daily_counts, "date_key", "left"), "n_lines"
    )
