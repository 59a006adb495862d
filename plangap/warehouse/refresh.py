"""Refresh monthly revenue actuals incrementally, without re-aggregating the whole fact table.

Each run first ingests all new data in one scan: lines in unprocessed posting periods, plus
late-arriving lines in new files. It publishes their per-batch totals with a file manifest, then
applies the batches in order. An interrupted run therefore resumes from its own published totals,
regardless of what has arrived since.
"""

from collections.abc import Sequence
from datetime import UTC, datetime
from itertools import filterfalse, pairwise
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plangap.functions.money import as_total, sum_lines
from plangap.model import PLAN_YEAR, Source, open_model
from plangap.operators.align import union_by_name
from plangap.sources import folders
from plangap.sources.batches import KeyedTable
from plangap.sources.parquet import table_path
from plangap.sources.pins import ParameterMismatchError, pin_parameters
from plangap.sources.versions import get_batch_range, current_version, new_version
from plangap.sources.workspace import output_location, write_tables

Period = tuple[datetime | None, datetime | None]
"""Half-open interval [start, end); None leaves that side unbounded."""

_KEY = ["region_id", "year", "month"]
_SUMS_SCHEMA = (
    "region_id bigint, year int, month int, n_lines bigint, actual decimal(28, 2)"
)
_SCHEMA = f"{_SUMS_SCHEMA}, opening_actual decimal(28, 2), n_refreshes int"


def monthly_actuals_table(spark: SparkSession, location: str) -> KeyedTable:
    """Open the monthly actuals table, which is empty if nothing has been written yet."""
    return KeyedTable(spark, location, _SCHEMA, _KEY)


def merge_batch_totals(
    table: KeyedTable, batch_totals: DataFrame, batch_id: int
) -> None:
    """Upsert a batch's totals by region and month, adding to stored totals of any age.

    The first batch initialises the table. Reapplying a batch is a no-op.
    """
    if table.last_batch is None:
        cells = batch_totals.selectExpr(
            "*", "actual AS opening_actual", "0 AS n_refreshes"
        )
    else:
        cells = (
            batch_totals.alias("batch")
            .join(table.look_up(batch_totals).alias("stored"), _KEY, "left")
            .select(
                *_KEY,
                F.expr("batch.n_lines + coalesce(stored.n_lines, 0) AS n_lines"),
                as_total("batch.actual + coalesce(stored.actual, 0)").alias("actual"),
                "opening_actual",
                F.expr("coalesce(n_refreshes, 0) + 1 AS n_refreshes"),
            )
        )
    table.apply(cells, batch_id)


def refresh_actuals_incremental(
    spark: SparkSession,
    source: Source,
    *,
    year: int = PLAN_YEAR,
    cutoffs: Sequence[datetime] | None = None,
    until: datetime | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Build the monthly revenue actuals in batches, resuming where the previous run stopped.

    `cutoffs` split the lines into batches by `posted_at`. By default, the initial load covers
    postings before October, followed by one batch per month of Q4 and one for the remainder.
    Naive datetimes are treated as UTC.

    A scheduled run may end its last batch at `until`; the next run should add that time to `cutoffs`.
    Lines arriving after their period was applied form an extra batch, so a rerun always matches a
    full rebuild up to that time. This requires the fact table to be an append-only set of files.
    Raises `ParameterMismatchError` if a previously ingested file was modified or deleted.
    """
    if cutoffs is None:
        cutoff_months = (year, 10), (year, 11), (year, 12), (year + 1, 1)
        cutoffs = [datetime(*year_month, 1) for year_month in cutoff_months]
    location = output_location(spark, output_dir, "monthly_actuals")
    table = monthly_actuals_table(spark, location)
    periods = _posting_periods(cutoffs, until)
    period_params = {
        f"period_{n}": f"{start} to {end}" for n, (start, end) in enumerate(periods)
    }
    pin_parameters(spark, location, year=year, **period_params)

    staging_dir = f"{location}/intake"
    _apply_pending_batches(spark, table, staging_dir)
    _ingest_new_sales(
        open_model(spark, source).sales(year - 1, year), periods, staging_dir
    )
    _apply_pending_batches(spark, table, staging_dir)
    return table.read()


def _ingest_new_sales(
    sales: DataFrame, periods: Sequence[Period], location: str
) -> None:
    """Publish per-batch totals for any unprocessed periods and late-arriving lines."""
    spark = sales.sparkSession
    files = _input_files(sales)
    first_batch_id = 0
    n_ingested_periods = 0
    batches = []
    if previous_version := current_version(spark, location):
        first_batch_id = get_batch_range(previous_version).stop
        n_ingested_periods = int(
            *folders.list_names(spark, f"{previous_version}/n_periods")
        )
        if n_ingested_periods > len(periods):
            return
        if new_files := _find_new_files(files, previous_version):
            new_lines = sales.filter(F.col("_metadata.file_path").isin(new_files))
            late_lines = _filter_posted_between(
                new_lines, None, periods[n_ingested_periods - 1][1]
            )
            batches = (
                []
                if late_lines.isEmpty()
                else [late_lines.withColumn("batch_id", F.lit(first_batch_id))]
            )

    next_batch_id = first_batch_id + len(batches)
    pending_periods = periods[n_ingested_periods:]
    if pending_periods:
        cutoff_flags = (
            (F.col("posted_at") >= start).cast("int")
            for start, _ in pending_periods[1:]
        )
        pending_lines = _filter_posted_between(
            sales, pending_periods[0][0], pending_periods[-1][1]
        )
        batches.append(
            pending_lines.withColumn(
                "batch_id", sum(cutoff_flags, F.lit(next_batch_id))
            )
        )
    if batches:
        aggregates = F.expr("count(*) AS n_lines"), sum_lines("net_revenue").alias(
            "actual"
        )
        batch_totals = (
            union_by_name(batches).groupBy("batch_id", *_KEY).agg(*aggregates)
        )
        with new_version(
            spark, location, range(first_batch_id, next_batch_id + len(pending_periods))
        ) as folder:
            write_tables(folder, sums=batch_totals, files=files)
            folders.touch(spark, f"{folder}/n_periods/{len(periods)}")


def _input_files(df: DataFrame) -> DataFrame:
    """Return the path, size and modification time of each input file without opening it."""
    listing = df.sparkSession.read.format("binaryFile").load(
        [*map(unquote, df.inputFiles())]
    )
    return listing.select("_metadata.*").select(
        "file_path", "file_size", "file_modification_time"
    )


def _find_new_files(files: DataFrame, previous_version: str) -> list[str]:
    """Return the paths of files not listed in the previous version's manifest."""
    manifest = files.sparkSession.read.schema(files.schema).parquet(
        table_path(previous_version, "files")
    )
    if changed_file := manifest.subtract(files).first():
        raise ParameterMismatchError(
            f"{changed_file.file_path} has changed or gone; use a new output folder"
        )
    return [file.file_path for file in files.subtract(manifest).collect()]


def _apply_pending_batches(
    spark: SparkSession, table: KeyedTable, location: str
) -> None:
    """Merge any unapplied batches from the latest staged version into the table."""
    if latest_version := current_version(spark, location):
        batch_totals = spark.read.schema(f"batch_id int, {_SUMS_SCHEMA}").parquet(
            table_path(latest_version, "sums")
        )
        for batch_id in filterfalse(table.has_batch, get_batch_range(latest_version)):
            merge_batch_totals(
                table,
                batch_totals.filter(f"batch_id = {batch_id}").drop("batch_id"),
                batch_id,
            )


def _posting_periods(
    cutoffs: Sequence[datetime], until: datetime | None
) -> list[Period]:
    end = until and _to_utc(until)
    starts = sorted(
        start for start in map(_to_utc, cutoffs) if end is None or start < end
    )
    return list(pairwise([None, *starts, end]))


def _to_utc(time: datetime) -> datetime:
    return time.astimezone(UTC) if time.tzinfo else time.replace(tzinfo=UTC)


def _filter_posted_between(
    lines: DataFrame, start: datetime | None, end: datetime | None
) -> DataFrame:
    if start is not None:
        lines = lines.filter(F.col("posted_at") >= start)
    if end is not None:
        lines = lines.filter(F.col("posted_at") < end)
    return lines
