"""Alerts that are raised and cleared as cells cross the exception threshold."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plangap.areas import IS_REVENUE
from plangap.functions.money import sum_lines
from plangap.functions.variance import is_beyond, variance_pct
from plangap.model import PLAN_YEAR, Model
from plangap.operators.align import union_variances
from plangap.operators.lookup import broadcast_if_small
from plangap.reports.variance import EXCEPTION_THRESHOLD
from plangap.sources.batches import BatchLog, KeyedTable
from plangap.sources.parquet import stream_table
from plangap.sources.pins import pin_parameters
from plangap.sources.workspace import checkpoint_reliably, output_location
from plangap.streaming.cells import stream_cell_updates, planned_cells
from plangap.streaming.runner import FILES_PER_BATCH

_KEY = ["area", "unit_id", "month"]
_ALERT_SCHEMA = (
    "area string, unit_id bigint, month int, budget decimal(28, 2), actual decimal(28, 2),"
    " variance_pct double"
)


def open_alerts_table(spark: SparkSession, location: str) -> KeyedTable:
    """Return the table of cells that currently exceed the threshold, with their latest amounts."""
    schema = f"{_ALERT_SCHEMA}, is_open boolean"
    return KeyedTable(
        spark, f"{location}/open", schema, _KEY, deleted_when="NOT is_open"
    )


def alert_log(spark: SparkSession, location: str) -> BatchLog:
    """Return the alert log, which has one row per 'raised' or 'cleared' event."""
    return BatchLog(spark, f"{location}/log", f"{_ALERT_SCHEMA}, event string")


def stream_exception_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = PLAN_YEAR,
    threshold: float = EXCEPTION_THRESHOLD,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain open exception alerts from the sales and ledger streams, and log state changes.

    A planned revenue cell with no sales starts with an open alert. A cost cell is only evaluated
    once it has a ledger line.
    """
    location = output_location(spark, output_dir, f"exception_alerts/{year}")
    pin_parameters(spark, location, threshold=float(threshold))
    streams = {
        name: stream_table(spark, data_dir, name, files_per_batch)
        for name in ("fact_sales", "actual_opex")
    }
    books = Model(spark, data_dir, **streams).books(year)
    plan = union_variances({book.area.name: planned_cells(book) for book in books})
    lines = union_variances({book.area.name: book.actuals for book in books})
    totals = lines.groupBy(_KEY).agg(
        sum_lines("actual").alias("actual"), F.expr("true AS has_lines")
    )
    alerts = open_alerts_table(spark, location)
    log = alert_log(spark, location)
    alert_cols = {
        "variance_pct": variance_pct(),
        "is_open": F.expr(f"{IS_REVENUE} OR has_lines IS TRUE") & is_beyond(threshold),
    }

    def write_batch(cells: DataFrame, batch_id: int) -> None:
        evaluated_cells = checkpoint_reliably(
            cells.withColumns(alert_cols).drop("has_lines")
        )
        previous_alerts = alerts.look_up(
            broadcast_if_small(evaluated_cells.select(_KEY))
        )
        changes = checkpoint_reliably(alert_changes(evaluated_cells, previous_alerts))
        # Write the log first: a restart recomputes the same changes only until alerts are updated.
        log.apply(changes.filter("event IS NOT NULL").drop("is_open"), batch_id)
        alerts.apply(changes.drop("event"), batch_id)

    stream_cell_updates(plan, totals, alerts, location, write_batch, poll_seconds)
    return alerts.read().drop("is_open")


def alert_changes(cells: DataFrame, previous_alerts: DataFrame) -> DataFrame:
    """Return cells whose alert is or was open, with `event` set where the state changed."""
    event_expr = (
        "CASE WHEN NOT is_open THEN 'cleared' WHEN was_open IS NULL THEN 'raised' END"
    )
    return (
        cells.join(previous_alerts.selectExpr(*_KEY, "true AS was_open"), _KEY, "left")
        .filter("is_open OR was_open")
        .withColumn("event", F.expr(event_expr))
        .drop("was_open")
    )
