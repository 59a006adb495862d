"""Month-end close: lock months in order and carry late postings forward."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plangap.areas import area_flag
from plangap.controls.ledger import CLOSING_DAY
from plangap.functions.money import as_total, sum_lines, total
from plangap.functions.periods import MONTHS, utc_date
from plangap.model import PLAN_YEAR, Book, Source, open_model
from plangap.operators.align import align, union_by_name, union_variances
from plangap.sources.csv import write_report_csv
from plangap.sources.parquet import table_path
from plangap.sources.versions import get_batch_range, live_versions, new_version
from plangap.sources.workspace import (
    run_concurrently,
    output_location,
    stage,
    write_tables,
)

ADJUSTMENT_MONTH = 13
"""Adjustment period that stays open and receives lines posted after the December close."""

_UNIT_KEY = ["area", "unit_id"]
_CELL_KEY = [*_UNIT_KEY, "month"]
_AMOUNT_COLUMNS = ("budget", "actual", "carried_in")
_CELL_SCHEMA = (
    "area string, unit_id bigint, month int, budget decimal(28, 2), actual decimal(28, 2),"
    " carried_in decimal(28, 2), n_lines bigint, ytd_variance decimal(28, 2), exception_flag string"
)


class ReconciliationError(RuntimeError):
    """Raised when the booked totals do not match the input line totals."""


def month_end_close(
    spark: SparkSession,
    source: Source,
    *,
    year: int = PLAN_YEAR,
    through_month: int = 12,
    output_dir: str | None = None,
) -> DataFrame:
    """Close the months through `through_month` and return the cells of closed and open months.

    A month closes at 00:00 UTC on the sixth day of the next month. Each line is booked to the
    earliest month, starting from its own, that was open when it was posted. Previously closed
    months are immutable, so their late-arriving lines are booked to the first open month.

    Newly closed months are published atomically once their totals reconcile with the input. The
    output is the `cells` table, a `journal` of carried-forward lines, and an exceptions CSV per month.
    """
    if through_month not in MONTHS:
        raise ValueError("only the months 1 to 12 can be closed")
    location = output_location(spark, output_dir, f"close/{year}")
    versions = live_versions(spark, location)
    first_open_month = get_batch_range(versions[-1]).stop if versions else 1
    books = open_model(spark, source).books(year)
    lines = union_variances({book.area.name: _booked_lines(book) for book in books})
    plan = union_variances({book.area.name: book.plan for book in books})

    closed_cells = read_closed_cells(spark, location)
    booked_cells = stage(
        _booked_cells(plan.filter(f"month BETWEEN 1 AND {ADJUSTMENT_MONTH}"), lines)
    )
    adjustments = _prior_period_adjustments(
        booked_cells, closed_cells, first_open_month
    )
    open_cells = stage(
        _with_flag_and_ytd(
            union_by_name(
                [booked_cells.filter(f"month >= {first_open_month}"), adjustments]
            ),
            closed_cells,
        )
    )
    cells = union_by_name([closed_cells, open_cells])
    if months_to_close := range(first_open_month, through_month + 1):
        carried_forward = union_by_name(
            [
                lines.filter("month > own_month"),
                adjustments.select(*_CELL_KEY, "actual"),
            ]
        )
        with new_version(spark, location, months_to_close) as folder:
            _write_closed_months(open_cells, carried_forward, months_to_close, folder)
            _reconcile_totals(cells, lines)
    return cells.drop("n_lines")


def read_closed_cells(spark: SparkSession, location: str) -> DataFrame:
    """Read the cells of all closed months at `location`."""
    paths = [table_path(folder, "cells") for folder in live_versions(spark, location)]
    return spark.read.schema(_CELL_SCHEMA).parquet(*paths)


def _booked_lines(book: Book) -> DataFrame:
    """Return each line with its original month (`own_month`) and booked month (`month`)."""
    id_column = "actual_id" if book.area.is_cost else "transaction_id"
    booked_month = F.least(
        F.greatest("month", _earliest_open_month()), F.lit(ADJUSTMENT_MONTH)
    )
    return book.actuals.filter(f"month BETWEEN 1 AND {ADJUSTMENT_MONTH}").select(
        F.col(id_column).alias("line_id"),
        "unit_id",
        "posted_at",
        F.col("month").alias("own_month"),
        booked_month.alias("month"),
        "actual",
    )


def _earliest_open_month() -> Column:
    """Return the first month still open at `posted_at`, counted from January of the line's year."""
    shifted_date = F.date_sub(utc_date("posted_at"), CLOSING_DAY - 1)
    return (F.year(shifted_date) - F.col("year")) * 12 + F.month(shifted_date)


def _booked_cells(plan: DataFrame, lines: DataFrame) -> DataFrame:
    carried_in = sum_lines("actual", "month > own_month").alias("carried_in")
    return align(plan, lines, _CELL_KEY, carried_in, F.expr("count(actual) AS n_lines"))


def _prior_period_adjustments(
    booked_cells: DataFrame, closed_cells: DataFrame, first_open_month: int
) -> DataFrame:
    """Return the per-unit difference between the recomputed and stored totals of closed months."""
    recomputed = booked_cells.filter(f"month < {first_open_month}").select(
        *_UNIT_KEY, "actual", "n_lines"
    )
    return (
        union_by_name(
            [
                recomputed,
                closed_cells.selectExpr(
                    *_UNIT_KEY, "-actual AS actual", "-n_lines AS n_lines"
                ),
            ]
        )
        .groupBy(_UNIT_KEY)
        .agg(total("actual").alias("actual"), F.sum("n_lines").alias("n_lines"))
        .filter("actual != 0 OR n_lines != 0")
        .withColumns({"month": F.lit(first_open_month), "carried_in": F.col("actual")})
    )


def _with_flag_and_ytd(open_cells: DataFrame, closed_cells: DataFrame) -> DataFrame:
    """Return the open cells with an exception flag and a YTD variance that includes closed months."""
    aggregates = [total(column).alias(column) for column in _AMOUNT_COLUMNS]
    running_variance = f"sum(actual - budget) OVER (PARTITION BY {', '.join(_UNIT_KEY)} ORDER BY month)"
    return (
        union_by_name(
            [
                open_cells.groupBy(_CELL_KEY).agg(
                    *aggregates, F.sum("n_lines").alias("n_lines")
                ),
                closed_cells,
            ]
        )
        .withColumn("ytd_variance", as_total(running_variance))
        .filter("exception_flag IS NULL")
        .withColumn("exception_flag", area_flag())
    )


def _write_closed_months(
    cells: DataFrame, carried_forward: DataFrame, months: range, folder: str
) -> None:
    is_closing = F.col("month").isin(*months)
    journal = carried_forward.filter(is_closing).withColumnRenamed(
        "month", "booked_month"
    )
    stored_cells, _ = write_tables(
        folder, cells=cells.filter(is_closing), journal=journal
    )

    def write_exceptions(month: int) -> None:
        flagged = stored_cells.filter(f"month = {month} AND exception_flag != ''").drop(
            "n_lines"
        )
        write_report_csv(flagged, f"{folder}/exceptions/month_{month:02d}")

    run_concurrently(cells.sparkSession, write_exceptions, months)


def _reconcile_totals(cells: DataFrame, lines: DataFrame) -> None:
    negated_lines = lines.selectExpr("area", "-actual AS actual", "-1 AS n_lines")
    differences = (
        union_by_name([cells.select("area", "actual", "n_lines"), negated_lines])
        .groupBy("area")
        .agg(sum_lines("actual").alias("amount"), F.sum("n_lines").alias("n_lines"))
    )
    if mismatch := differences.filter("amount != 0 OR n_lines != 0").first():
        raise ReconciliationError(
            f"{mismatch.area} is off by {mismatch.amount} and {mismatch.n_lines} lines"
        )
