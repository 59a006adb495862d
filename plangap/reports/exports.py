"""CSV exports for the workbook and the dashboards.

Each job publishes its files atomically and returns the data read back from them.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plangap.areas import Area
from plangap.model import PLAN_YEAR, Book, Source, open_model
from plangap.operators.align import union_by_name, union_variances
from plangap.operators.measures import variance_measures
from plangap.reports.variance import monthly_opex_report, write_report
from plangap.sources.csv import export_csv, read_typed_csv
from plangap.sources.parquet import write_table
from plangap.sources.versions import publishing
from plangap.sources.workspace import run_concurrently

Extracts = Mapping[tuple[Area, str], DataFrame]
"""Extracts keyed by area and grain ('annual' or 'monthly')."""


def monthly_extract(book: Book) -> DataFrame:
    """Return the unit name, month, budget and actual of each monthly cell, at cent precision."""
    return book.monthly_cells().selectExpr("unit", "month", "budget", "actual")


def annual_extract(book: Book) -> DataFrame:
    """Return each unit's name, annual budget and actual, plus the cost centre for departments."""
    label_cols = ["unit", "cost_center"] if book.area.is_cost else ["unit"]
    return book.annual_cells().selectExpr(*label_cols, "budget", "actual")


def dashboard_extracts(books: Iterable[Book]) -> Extracts:
    """Build the annual and monthly extracts for each book."""
    builders = {"annual": annual_extract, "monthly": monthly_extract}
    return {
        (book.area, grain): build(book)
        for book in books
        for grain, build in builders.items()
    }


def export_extract(df: DataFrame, directory: str, area: Area, grain: str) -> DataFrame:
    """Write an extract, such as `region_variance_monthly`, to CSV and read it back."""
    name_col = f"{area.unit}_name"
    path = f"{directory}/{area.unit}_variance_{grain}"
    exported_df = export_csv(
        df.withColumnRenamed("unit", name_col), path, ("budget", "actual")
    )
    return exported_df.withColumnRenamed(name_col, "unit")


def export_extracts(
    spark: SparkSession, extracts: Extracts, directory: str
) -> Extracts:
    """Write extracts concurrently and read them back."""
    exported_dfs = run_concurrently(
        spark, lambda key: export_extract(extracts[key], directory, *key), extracts
    )
    return dict(zip(extracts, exported_dfs))


def variance_extract(
    spark: SparkSession, source: Source, *, year: int = PLAN_YEAR
) -> DataFrame:
    """Return the union of the four dashboard extracts without exporting them."""
    return _union_extracts(
        dashboard_extracts(_load_summarised_books(spark, source, year))
    )


def export_variance_extracts(
    spark: SparkSession,
    source: Source,
    *,
    year: int = PLAN_YEAR,
    output_dir: str | None = None,
) -> DataFrame:
    """Export annual and monthly budget and actuals by region and by department as CSV."""
    extracts = dashboard_extracts(_load_summarised_books(spark, source, year))
    with publishing(spark, output_dir, "extracts") as version_dir:
        return _union_extracts(export_extracts(spark, extracts, version_dir))


def workbook_variance_sheets(
    spark: SparkSession,
    source: Source,
    *,
    year: int = PLAN_YEAR,
    output_dir: str | None = None,
) -> DataFrame:
    """Build the workbook's region and department sheets from the two monthly CSV extracts."""
    books = open_model(spark, source).books(year)
    with publishing(spark, output_dir, "workbook") as version_dir:

        def write_sheet(book: Book) -> tuple[str, DataFrame]:
            extract_df = export_extract(
                monthly_extract(book), version_dir, book.area, "monthly"
            )
            sheet_df = variance_measures(extract_df).withColumn(
                "exception_flag", book.area.flag()
            )
            return book.area.name, write_table(
                sheet_df, version_dir, f"{book.area.unit}_sheet"
            )

        return union_variances(dict(run_concurrently(spark, write_sheet, books)))


def export_opex_report(
    spark: SparkSession,
    source: Source,
    *,
    year: int = PLAN_YEAR,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the monthly OpEx report to CSV and read it back as a consumer would."""
    report = monthly_opex_report(open_model(spark, source).opex(year))
    with publishing(spark, output_dir, "opex_variance_monthly") as version_dir:
        write_report(report, version_dir)
    return read_typed_csv(spark, version_dir, report.schema)


def _load_summarised_books(
    spark: SparkSession, source: Source, year: int
) -> list[Book]:
    return run_concurrently(
        spark, Book.summarised, open_model(spark, source).books(year)
    )


def _union_extracts(extracts: Extracts) -> DataFrame:
    combined_df = union_by_name(
        df.withColumns({"area": F.lit(area.name), "grain": F.lit(grain)})
        for (area, grain), df in extracts.items()
    )
    return combined_df.selectExpr(
        "area", "grain", "unit", "cost_center", "month", "budget", "actual"
    )
