"""CSV export and import of the BI model: two dimension tables and four fact tables.

Budgets and actuals are stored in separate fact tables so that the BI tool can slice them without
join fan-out duplicating budget amounts.
"""

import re

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plangap.areas import OPEX, REVENUE
from plangap.functions.money import as_total, sum_lines, total
from plangap.functions.periods import date_key
from plangap.functions.variance import variance_pct
from plangap.model import PLAN_YEAR, Model, Source, open_model
from plangap.operators.align import align, union_tagged, union_variances
from plangap.operators.merge import have_same_rows
from plangap.sources import folders
from plangap.sources.csv import read_header, read_typed_csv, write_report_csv
from plangap.sources.parquet import write_table
from plangap.sources.schemas import ID, INT, SCHEMAS, STRING, TOTAL, columns
from plangap.sources.versions import publishing
from plangap.sources.workspace import run_concurrently

BI_SCHEMAS: dict[str, StructType] = {
    "dim_region": SCHEMAS["dim_region"],
    "dim_department": SCHEMAS["dim_department"],
    "budget_revenue": SCHEMAS["budget_revenue"],
    "actual_revenue_by_region_month": columns(
        region_id=ID, month=INT, actual_revenue=TOTAL
    ),
    "budget_opex": SCHEMAS["budget_opex"],
    # Exclude the posting timestamp and free-text memo, which no measure uses.
    "actual_opex": StructType(
        [
            field
            for field in SCHEMAS["actual_opex"]
            if field.name not in ("posted_at", "memo")
        ]
    ),
}

# Fact table -> (row ID expression, unit ID column, amount column).
_RECORD_COLUMNS = {
    "budget_revenue": ("budget_id", "region_id", "budgeted_revenue"),
    "actual_revenue_by_region_month": ("0L", "region_id", "actual_revenue"),
    "budget_opex": ("budget_id", "department_id", "budgeted_amount"),
    "actual_opex": ("actual_id", "department_id", "actual_amount"),
}

# Area -> (dimension table, attribute shown with the unit name, budget table, actuals table).
_AREA_TABLES = {
    REVENUE: (
        "dim_region",
        "country",
        "budget_revenue",
        "actual_revenue_by_region_month",
    ),
    OPEX: ("dim_department", "cost_center", "budget_opex", "actual_opex"),
}
_OPTIONAL_COLUMNS = ("parent_id",)


class InvalidInputFileError(ValueError):
    """An input file is missing, lacks a required column or contains a malformed record."""


class ExportMismatchError(RuntimeError):
    """The rows read back from an export differ from the rows that were written."""


def export_bi_model(
    spark: SparkSession,
    source: Source,
    *,
    year: int = PLAN_YEAR,
    output_dir: str | None = None,
) -> DataFrame:
    """Export a year's BI model as six CSV tables and return the amounts read back from the export.

    Nothing is published unless both dimension tables pass a CSV round-trip check.
    """
    model = open_model(spark, source)
    with publishing(spark, output_dir, "bi_model") as version_dir:

        def export_table(name: str) -> None:
            df = bi_table(model, name, year)
            write_report_csv(df, f"{version_dir}/{name}.csv")
            if name not in _RECORD_COLUMNS and not have_same_rows(
                df, _read(spark, version_dir, name)
            ):
                raise ExportMismatchError(f"{name} changed on its way through CSV")

        run_concurrently(spark, export_table, BI_SCHEMAS)
    fact_tables = {
        name: _read(spark, version_dir, name).select(
            F.expr(f"{id_expr} AS row_id"),
            F.expr(f"{unit_col} AS unit_id"),
            "month",
            as_total(amount_col).alias("amount"),
        )
        for name, (id_expr, unit_col, amount_col) in _RECORD_COLUMNS.items()
    }
    return union_tagged("export_name", fact_tables)


def import_bi_model(
    spark: SparkSession,
    delivery_dir: str,
    *,
    year: int = PLAN_YEAR,
    output_dir: str | None = None,
) -> DataFrame:
    """Import a BI model's six CSVs as typed tables and return totals by region and department.

    Each table is a file or directory named `<name>.csv`. Columns are matched by name, and
    `parent_id` is optional. Invalid input raises `InvalidInputFileError` and leaves the previous
    import as the current version. Records with no matching unit are aggregated into one extra row
    per area, with a null ID and name.
    """
    with publishing(spark, output_dir, "imported_bi_model") as version_dir:

        def import_table(name: str) -> DataFrame:
            df = _read_external_table(spark, delivery_dir, name)
            try:
                return write_table(df, version_dir, name)
            except (PySparkException, Py4JJavaError) as error:
                if not re.search("FAILED_READ_FILE|a CSV record has no", str(error)):
                    raise
                raise InvalidInputFileError(
                    f"{name}.csv has a malformed record"
                ) from error

        tables = dict(
            zip(BI_SCHEMAS, run_concurrently(spark, import_table, BI_SCHEMAS))
        )
    return union_variances(
        {
            area.name: _summary(tables, year, *spec)
            for area, spec in _AREA_TABLES.items()
        }
    )


def open_bi_model(spark: SparkSession, folder: str, year: int) -> Model:
    """Load the six `<name>.csv` BI tables as a model for the variance reports and dashboard.

    Each region's monthly revenue becomes a single sales line dated the first of that month.
    """
    tables = {name: _read_external_table(spark, folder, name) for name in BI_SCHEMAS}
    sales = tables.pop("actual_revenue_by_region_month").select(
        "region_id",
        date_key(str(year), "month", "1").alias("date_key"),
        F.expr("actual_revenue AS net_revenue"),
    )
    return Model(spark, fact_sales=sales, **tables)


def bi_table(model: Model, name: str, year: int) -> DataFrame:
    """Build the named BI export table for the given year."""
    if name in SCHEMAS:
        return model.table(name, year).selectExpr(*BI_SCHEMAS[name].names)
    revenue = sum_lines("net_revenue").alias("actual_revenue")
    return model.sales(year).groupBy("region_id", "month").agg(revenue)


def _read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    required_columns = BI_SCHEMAS[name].names if name in _RECORD_COLUMNS else ()
    return read_typed_csv(
        spark, f"{folder}/{name}.csv", BI_SCHEMAS[name], required_columns
    )


def _read_external_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an external CSV table, allowing extra or reordered columns."""
    path = f"{folder}/{name}.csv"
    schema = BI_SCHEMAS[name]
    if not folders.exists(spark, path):
        raise InvalidInputFileError(f"{name}.csv is missing from {folder}")
    header, line_sep = read_header(spark, path)
    missing_fields = [field for field in schema if field.name not in header]
    if missing_required := [
        field.name for field in missing_fields if field.name not in _OPTIONAL_COLUMNS
    ]:
        raise InvalidInputFileError(f"{name}.csv lacks {missing_required}")
    column_types = {field.name: field.dataType for field in schema}
    file_schema = columns(
        **{column: column_types.get(column, STRING) for column in header}
    )
    required_columns = schema.names if name in _RECORD_COLUMNS else schema.names[:1]
    df = read_typed_csv(spark, path, file_schema, required_columns, line_sep)
    null_columns = {
        field.name: F.lit(None).cast(field.dataType) for field in missing_fields
    }
    return df.withColumns(null_columns).select(schema.names)


def _summary(
    tables: dict[str, DataFrame],
    year: int,
    dim_table: str,
    detail_col: str,
    plan_table: str,
    actuals_table: str,
) -> DataFrame:
    def select_amounts(name: str, alias: str) -> DataFrame:
        _, unit_col, amount_col = _RECORD_COLUMNS[name]
        df = tables[name].filter(
            f"year = {year}" if "year" in tables[name].columns else "true"
        )
        return df.selectExpr(f"{unit_col} AS unit_id", f"{amount_col} AS {alias}")

    n_records = F.expr("count(*) AS n_records")
    sums = align(
        select_amounts(plan_table, "budget"),
        select_amounts(actuals_table, "actual"),
        ["unit_id"],
        n_records,
    )
    id_col, name_col = tables[dim_table].columns[:2]
    units = (
        tables[dim_table]
        .select(id_col, name_col, detail_col)
        .toDF("unit_id", "unit", "detail")
    )
    return (
        sums.join(units, sums["unit_id"] == units["unit_id"], "left")
        .groupBy(units["unit_id"], "unit", "detail")
        .agg(
            F.sum("n_records").alias("n_records"),
            total("budget").alias("budget"),
            total("actual").alias("actual"),
        )
        .withColumn("variance_pct", F.zeroifnull(variance_pct()))
    )
