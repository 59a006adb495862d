"""Streaming ingestion of the sales order feed."""

from pyspark.sql import DataFrame, SparkSession

from plangap.model import PLAN_YEAR
from plangap.sources.batches import KeyedTable
from plangap.sources.parquet import read_table, stream_table
from plangap.sources.pins import pin_parameters
from plangap.sources.schemas import SCHEMAS
from plangap.sources.workspace import run_concurrently, output_location
from plangap.streaming.runner import FILES_PER_BATCH, run_stream
from plangap.warehouse.feed import (
    VERSION_COLUMNS,
    validate_events,
    current_versions,
    rejected_events,
)


def transactions_table(spark: SparkSession, location: str) -> KeyedTable:
    """Return the table holding the latest version of each transaction as a priced sales line."""
    return KeyedTable(
        spark,
        f"{location}/transactions",
        f"{SCHEMAS['fact_sales'].toDDL()}, event_id bigint, is_void boolean",
        key=["transaction_id"],
        deleted_when="is_void",
        newest_by=VERSION_COLUMNS,
    )


def quarantine_table(spark: SparkSession, location: str) -> KeyedTable:
    """Return the table of rejected events and their `reason`, deduplicated by `event_id`."""
    schema = f"{SCHEMAS['sales_feed'].toDDL()}, reason string"
    return KeyedTable(spark, f"{location}/quarantine", schema, key=["event_id"])


def stream_sales_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = PLAN_YEAR,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Validate and price incoming feed events, and upsert the latest version of each transaction.

    The target table orders versions and keeps tombstones for voids, so the stream is stateless
    and a late or duplicate event cannot overwrite a newer one.
    """
    location = output_location(spark, output_dir, "sales_ingest")
    pin_parameters(spark, location, year=year)
    targets = {
        transactions_table(spark, location): current_versions,
        quarantine_table(spark, location): rejected_events,
    }
    products = read_table(spark, data_dir, "dim_product")

    def process_batch(events: DataFrame, batch_id: int) -> None:
        validated = validate_events(events, products, (year - 1, year))
        run_concurrently(
            spark,
            lambda table: table.apply(targets[table](validated), batch_id),
            targets,
        )

    feed = stream_table(spark, data_dir, "sales_feed", files_per_batch)
    run_stream(feed, location, process_batch, poll_seconds)
    current = transactions_table(spark, location).read()
    return current.selectExpr(
        "transaction_id", "event_id", "date_key", "region_id", "net_revenue"
    )
