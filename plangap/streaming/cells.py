"""Join streaming aggregates to a static plan."""

from pyspark.sql import DataFrame

from plangap.functions.money import total
from plangap.model import Book
from plangap.operators.align import fill_missing_amounts
from plangap.operators.lookup import broadcast_if_small
from plangap.sources.batches import KeyedTable
from plangap.sources.pins import fingerprint, pin_parameters
from plangap.sources.workspace import checkpoint_reliably, stage
from plangap.streaming.runner import BatchHandler, run_stream


def planned_cells(book: Book) -> DataFrame:
    """Return the total `budget` per known `unit_id` and `month` for a single-year book."""
    budgets = book.plan.groupBy("unit_id", "month").agg(total("budget").alias("budget"))
    return book.labelled(budgets).selectExpr("unit_id", "month", "budget")


def stream_cell_updates(
    plan: DataFrame,
    totals: DataFrame,
    table: KeyedTable,
    location: str,
    write_batch: BatchHandler,
    poll_seconds: int | None,
) -> None:
    """Call `write_batch` to update `table` with the planned cells whose `actual` changed.

    Lines are aggregated in streaming state before the join to the plan, so budgets are never
    double-counted. The first batch includes every planned cell, so that cells that never receive
    a line are written too.
    """
    plan = stage(plan)
    pin_parameters(plan.sparkSession, location, plan=fingerprint(plan))

    def process_batch(updated_totals: DataFrame, batch_id: int) -> None:
        # Materialize even a replayed batch: streaming state only advances when it is computed.
        updated_totals = checkpoint_reliably(updated_totals)
        if table.has_batch(batch_id):
            return
        if table.last_batch is None:
            cells = plan.join(updated_totals, table.key, "left")
        else:
            cells = plan.join(broadcast_if_small(updated_totals), table.key)
        # Rebalance to avoid writing one small file per state partition in every batch.
        write_batch(
            fill_missing_amounts(cells, "actual").hint("rebalance", *table.key),
            batch_id,
        )

    run_stream(totals, location, process_batch, poll_seconds)
    if table.last_batch is None:
        process_batch(plan.sparkSession.createDataFrame([], totals.schema), 0)
