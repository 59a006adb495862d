"""Rebuild the model, both plans and all reports in a single run."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from plangap.areas import AREAS, OPEX, REVENUE
from plangap.functions.variance import variance_pct
from plangap.model import PLAN_YEAR, Book, Model
from plangap.operators.align import union_variances
from plangap.operators.facts import build_date_dimension
from plangap.operators.measures import flag_banded, flag_symmetric
from plangap.plans.derive import derive_opex_plan, derive_revenue_plan
from plangap.reports import variance
from plangap.reports.dashboard import headline_figures
from plangap.reports.exports import dashboard_extracts, export_extracts
from plangap.sources import folders
from plangap.sources.csv import write_report_csv
from plangap.sources.parquet import read_table, list_table_files
from plangap.sources.pins import fingerprint
from plangap.sources.versions import new_version, resumed_version
from plangap.sources.workspace import run_concurrently, output_location
from plangap.warehouse.load import copy_tables, store_tables

_COPIED_TABLES = ("fact_sales", "actual_opex", "dim_region", "dim_department")


def full_rebuild(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = PLAN_YEAR,
    output_dir: str | None = None,
) -> DataFrame:
    """Build the model, derive both plans, and write the resulting reports, extracts and KPIs.

    Output is published atomically at the end, so a failed run leaves the previous version live and
    is safe to retry. If the model was already written and the year and input files are unchanged,
    the retry resumes from that point without copying the fact tables again.

    A published rebuild contains the `model` folder, with all other output in the current version
    of `results`. Returns the unrounded annual variances.
    """
    input_fingerprint = fingerprint(
        list_table_files(spark, data_dir, (*_COPIED_TABLES, "opex_assumptions"))
    )
    model_marker = f"_MODEL_OF_{year}_FROM_{input_fingerprint}"
    with resumed_version(
        spark, output_location(spark, output_dir, "rebuild"), model_marker
    ) as folder:
        if not folders.exists(spark, f"{folder}/{model_marker}"):
            build_model(spark, data_dir, f"{folder}/model", year)
            folders.touch(spark, f"{folder}/{model_marker}")
        books = Model(spark, f"{folder}/model").books(year)
        revenue, opex = run_concurrently(spark, Book.summarised, books)
        with new_version(spark, f"{folder}/results") as results_dir:
            writers = write_reports, write_dashboard_files
            run_concurrently(
                spark, lambda write: write(spark, revenue, opex, results_dir), writers
            )
    annual_variances = union_variances(
        {
            REVENUE.name: flag_symmetric(revenue.annual_cells(), REVENUE.tolerance),
            OPEX.name: flag_banded(
                opex.annual_cells(), OPEX.tolerance, -OPEX.tolerance
            ),
        }
    )
    return annual_variances.withColumn("variance_pct", variance_pct()).selectExpr(
        "area", "unit_id", "budget", "actual", "variance_pct", "exception_flag"
    )


def build_model(spark: SparkSession, data_dir: str, folder: str, year: int) -> None:
    """Write the actuals and their dimensions, the date dimension and both derived plans."""
    copy_tables(spark, data_dir, folder, _COPIED_TABLES)
    store_tables(
        folder,
        dim_date=build_date_dimension(spark, date(year - 1, 1, 1), date(year, 12, 31)),
        budget_revenue=derive_revenue_plan(Model(spark, folder).sales(year - 1), year),
        budget_opex=derive_opex_plan(
            read_table(spark, data_dir, "opex_assumptions"), year
        ),
    )


def write_reports(spark: SparkSession, revenue: Book, opex: Book, folder: str) -> None:
    """Write the six variance reports."""
    reports = {
        "revenue_variance_annual": variance.annual_revenue_report(revenue),
        "revenue_variance_monthly": variance.monthly_revenue_report(revenue),
        "opex_variance_annual": variance.annual_opex_report(opex),
        "opex_variance_monthly": variance.monthly_opex_report(opex),
        "net_variance_monthly": variance.net_report(revenue, opex),
        "exceptions_report": variance.exceptions(revenue, opex),
    }
    reports_by_path = {
        f"{folder}/reports/{name}": report for name, report in reports.items()
    }
    run_concurrently(
        spark,
        lambda path: variance.write_report(reports_by_path[path], path),
        reports_by_path,
    )


def write_dashboard_files(
    spark: SparkSession, revenue: Book, opex: Book, folder: str
) -> None:
    """Write the four extracts and the KPIs computed from the exported monthly extracts."""
    extracts = export_extracts(
        spark, dashboard_extracts([revenue, opex]), f"{folder}/extracts"
    )
    cells = union_variances({area.name: extracts[area, "monthly"] for area in AREAS})
    write_report_csv(headline_figures(cells), f"{folder}/kpi_summary")
