"""Track the ledger line that first pushed a department over its monthly budget."""

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from plangap.areas import OPEX
from plangap.functions.money import as_total, sum_lines, total
from plangap.functions.variance import is_above
from plangap.operators.lookup import skew_aware_join
from plangap.operators.running import running_totals
from plangap.sources.batches import BatchLog, KeyedTable
from plangap.sources.parquet import read_table, stream_table
from plangap.sources.pins import fingerprint, pin_parameters
from plangap.sources.workspace import output_location, stage
from plangap.streaming.runner import FILES_PER_BATCH, run_stream

_CELL_KEY = ["department_id", "year", "month"]
_PARTITION_COLUMNS = ["year", "month", "bucket"]
_LINE_SCHEMA = (
    "actual_id bigint, department_id bigint, year int, month int, actual_amount decimal(18, 2),"
    " posted_at timestamp, bucket int"
)
_CROSSING_SCHEMA = (
    "department_id bigint, year int, month int, budget decimal(28, 2), actual_id bigint,"
    " posted_at timestamp, spend_at_crossing decimal(28, 2), final_actual decimal(28, 2)"
)


def crossings_table(spark: SparkSession, location: str) -> KeyedTable:
    """Return the table with one row per cell whose running spend has exceeded the limit."""
    return KeyedTable(
        spark,
        f"{location}/crossings",
        _CROSSING_SCHEMA,
        _CELL_KEY,
        deleted_when="actual_id IS NULL",
    )


def first_crossings(lines: DataFrame, threshold: float) -> DataFrame:
    """Return each cell's first line where running spend exceeds `budget` by more than `threshold`.

    The line's columns are null for cells that never cross the threshold.
    """
    order_cols = ["posted_at", "actual_id"]
    crossing = F.when(is_above(threshold, "spend"), F.struct(*order_cols, "spend"))
    return (
        running_totals(lines, order_cols, {"spend": "actual_amount"}, by=_CELL_KEY)
        .groupBy(*_CELL_KEY, "budget")
        .agg(
            F.min(crossing).alias("first"),
            sum_lines("actual_amount").alias("final_actual"),
        )
        .select(
            *_CELL_KEY,
            "budget",
            "first.actual_id",
            "first.posted_at",
            as_total("first.spend").alias("spend_at_crossing"),
            "final_actual",
        )
    )


def lines_to_replay(
    ledger: DataFrame,
    budgets: DataFrame,
    threshold: float,
    batch_df: DataFrame,
    batch_id: int,
) -> DataFrame:
    """Return all lines, with their `budget`, for cells whose crossing the batch may have changed.

    Cells whose charges stay within the limit even without reversals are skipped: they cannot cross
    it in any line order, and never did. Only the period and bucket partitions in the batch are read.
    """
    affected_partitions = batch_df.select(_PARTITION_COLUMNS).distinct().collect()
    lines = ledger.filter(_partition_filter(affected_partitions, _PARTITION_COLUMNS))
    candidates = (
        lines.groupBy(_CELL_KEY)
        .agg(
            sum_lines("actual_amount", "actual_amount > 0").alias("charges"),
            F.expr("max(batch_id) AS last_batch"),
        )
        .filter(f"last_batch = {batch_id}")
        .join(
            budgets.filter(_partition_filter(affected_partitions, ["year", "month"])),
            _CELL_KEY,
        )
        .filter(is_above(threshold, "charges"))
        .select(*_CELL_KEY, "budget")
    )
    return skew_aware_join(
        lines.drop("batch_id", "bucket"), stage(candidates), _CELL_KEY, "actual_id"
    )


def stream_overspend_crossings(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = OPEX.tolerance,
    buckets: int = 4,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Track the posting that first took each cost cell over budget by more than `threshold`.

    The default threshold is 5%. Late-arriving lines are ordered by `posted_at` and can move or
    cancel a crossing. That cannot be derived from aggregates, so lines are stored in a table rather
    than in memory, and each batch recomputes only the affected cells that could exceed the limit.
    Lines are partitioned by period and department hash bucket. A late line requires reading its
    month and bucket partition, so choose `buckets` to keep each partition near one gigabyte.
    """
    location = output_location(spark, output_dir, "overspend_crossings")
    ledger = BatchLog(
        spark, f"{location}/lines", _LINE_SCHEMA, partition_by=_PARTITION_COLUMNS
    )
    crossings = crossings_table(spark, location)
    plan = read_table(spark, data_dir, "budget_opex")
    budgets = plan.groupBy(_CELL_KEY).agg(total("budgeted_amount").alias("budget"))
    budgets = stage(budgets.filter("budget > 0"), partition_by=["year", "month"])
    params = {
        "plan": fingerprint(budgets),
        "threshold": float(threshold),
        "buckets": buckets,
    }
    pin_parameters(spark, location, **params)
    bucket_col = F.expr(f"pmod(hash(department_id), {buckets})")

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        if crossings.has_batch(batch_id):
            return
        batch_df = lines.drop("memo").withColumn("bucket", bucket_col)
        ledger.apply(batch_df, batch_id)
        replay_lines = lines_to_replay(
            ledger.read(), budgets, threshold, batch_df, batch_id
        )
        crossings.apply(first_crossings(replay_lines, threshold), batch_id)

    postings = stream_table(spark, data_dir, "actual_opex", files_per_batch)
    run_stream(postings, location, process_batch, poll_seconds)
    return crossings.read()


def _partition_filter(partitions: list[Row], columns: list[str]) -> Column:
    """Build a predicate matching `partitions` on `columns` that allows partition pruning."""
    partition_keys = {"/".join(str(row[col]) for col in columns) for row in partitions}
    return F.concat_ws("/", *columns).isin(partition_keys)
