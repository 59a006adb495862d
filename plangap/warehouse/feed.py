"""Process the order feed: unpriced change events that insert, update or void a sales line.

Events may be duplicated or arrive out of order. Neither affects the result, because the current
version of a transaction depends only on `sent_at` and `event_id`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plangap.model import PLAN_YEAR, Model, Source, open_model
from plangap.operators.align import union_by_name
from plangap.operators.facts import attach_date_key, derive_line_amounts
from plangap.operators.lookup import skew_aware_join
from plangap.operators.merge import merge_changes
from plangap.operators.ranking import latest_per_key
from plangap.sources.schemas import FACT_COLUMNS, SCHEMAS
from plangap.sources.versions import publishing
from plangap.sources.workspace import write_tables
from plangap.warehouse.load import store_table

VERSION_COLUMNS = ("posted_at", "event_id")
"""Columns that order a transaction's versions, after `sent_at` is mapped to `posted_at`."""

_PRICED_COLUMNS = (
    "date_key",
    "unit_price",
    "unit_cost",
    "gross_revenue",
    "discount_amt",
    "net_revenue",
    "total_cost",
    "gross_profit",
)


def validate_events(
    feed: DataFrame, products: DataFrame, years: Sequence[int]
) -> DataFrame:
    """Add each event's date key, catalogue price and cost, and first validation error (`fault`).

    Void events require only a transaction id. All other events must have a valid date in `years`.
    """
    catalogue = products.select("product_id", "unit_price", "unit_cost")
    validation_error = F.expr(f"""
        CASE
            WHEN transaction_id IS NULL THEN 'missing_field'
            WHEN is_void THEN NULL
            WHEN region_id IS NULL OR quantity IS NULL THEN 'missing_field'
            WHEN date_key IS NULL OR year NOT IN ({", ".join(map(str, years))}) THEN 'bad_date'
            WHEN unit_price IS NULL THEN 'unknown_product'
            WHEN discount_rate < 0 OR discount_rate > 1 THEN 'bad_discount'
        END
        """)
    enriched = skew_aware_join(feed, catalogue, ["product_id"], "event_id", "left")
    return attach_date_key(enriched).withColumn("fault", validation_error)


def validate_feed(model: Model, year: int) -> DataFrame:
    """Validate the model's feed against its catalogue, allowing dates in `year` or the prior year."""
    return validate_events(
        model.table("sales_feed"), model.table("dim_product"), (year - 1, year)
    )


def rejected_events(checked: DataFrame) -> DataFrame:
    """Return deduplicated invalid events with their source columns and a rejection `reason`."""
    invalid_events = checked.filter("fault IS NOT NULL")
    return invalid_events.selectExpr(
        *SCHEMAS["sales_feed"].names, "fault AS reason"
    ).distinct()


def price_valid_events(checked: DataFrame) -> DataFrame:
    """Convert valid events to sales lines posted at `sent_at`, keeping `event_id` and `is_void`."""
    valid_events = checked.filter("fault IS NULL").withColumns(
        {
            "posted_at": F.expr("sent_at"),
            "is_void": F.expr("is_void IS TRUE"),
            # Void events must not be priced because their other fields are not validated.
            "quantity": F.expr("if(is_void, NULL, quantity)"),
        }
    )
    return derive_line_amounts(valid_events, "discount_rate").selectExpr(
        *FACT_COLUMNS, "event_id", "is_void"
    )


def current_versions(checked: DataFrame) -> DataFrame:
    """Return the latest valid event for each transaction, priced unless it is a void."""
    return latest_per_key(
        price_valid_events(checked), ["transaction_id"], VERSION_COLUMNS
    )


def date_feed_events(spark: SparkSession, source: Source) -> DataFrame:
    """Return the date key of each distinct feed event, or null if its date is missing or invalid."""
    feed = open_model(spark, source).table("sales_feed")
    return attach_date_key(
        feed.select("event_id", "year", "month", "day_of_month").distinct()
    )


def price_sales_feed(
    spark: SparkSession,
    source: Source,
    *,
    year: int = PLAN_YEAR,
    output_dir: str | None = None,
) -> DataFrame:
    """Price every version of each order line from the catalogue and quarantine invalid events.

    Returns each distinct non-void event with a `status` of 'ok' or its validation error.
    """
    checked = validate_feed(open_model(spark, source), year).filter(
        "is_void IS NOT TRUE"
    )
    with publishing(spark, output_dir, "priced_feed") as folder:
        priced, rejected = write_tables(
            folder,
            priced_lines=price_valid_events(checked).drop("is_void").distinct(),
            quarantine=rejected_events(checked),
        )
    return union_by_name(
        [
            priced.selectExpr(
                "event_id", "transaction_id", "'ok' AS status", *_PRICED_COLUMNS
            ),
            rejected.selectExpr("event_id", "transaction_id", "reason AS status"),
        ]
    )


def merge_sales_feed(
    spark: SparkSession,
    source: Source,
    *,
    year: int = PLAN_YEAR,
    output_dir: str | None = None,
) -> DataFrame:
    """Merge the feed into the sales fact table and return each line with its `origin`.

    The merged table, including `origin`, is published together with the applied change events
    and the quarantined events.
    """
    model = open_model(spark, source)
    fact_sales = model.table("fact_sales").selectExpr(*FACT_COLUMNS)
    checked = validate_feed(model, year)
    with publishing(spark, output_dir, "merged_sales") as folder:
        changes, _ = write_tables(
            folder,
            changes=current_versions(checked),
            quarantine=rejected_events(checked),
        )
        merged = merge_changes(
            fact_sales, changes, "transaction_id", deleted_when="is_void"
        )
        stored_sales = store_table(merged.drop("previous"), folder, "fact_sales")
    return stored_sales.selectExpr(
        "transaction_id",
        "date_key",
        "product_id",
        "region_id",
        "quantity",
        "net_revenue",
        "origin",
    )
