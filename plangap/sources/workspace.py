"""Stage intermediate results on shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from plangap.sources import folders
from plangap.sources.parquet import write_table

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_CONCURRENT_ACTIONS = 8

_staging_folder: ContextVar[str | None] = ContextVar("staging_folder", default=None)

Item = TypeVar("Item")
Result = TypeVar("Result")


def shared_folder(spark: SparkSession) -> str:
    """The folder that the session names in `spark.checkpoint.dir`.

    Without that setting the context's checkpoint folder is used. Only a local session may have
    neither, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="plangap-"))
    return configured_dir or sc.getCheckpointDir()


def output_location(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return the path of output `name` under `output_dir`, defaulting to a new shared folder."""
    folder = output_dir or f"{_application_folder(spark)}/output-{uuid4().hex}"
    return f"{folder}/{name}"


@contextmanager
def cleaning_up(spark: SparkSession) -> Iterator[None]:
    """Delete the tables staged in this block on exit, so consume any results inside the block.

    Inputs, outputs and tables staged by other threads or runs are not affected.
    """
    with folders.temporary(spark, _application_folder(spark)) as folder:
        token = _staging_folder.set(folder)
        try:
            yield
        finally:
            _staging_folder.reset(token)


def stage(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize `rows` to a staging table and return a DataFrame that reads it back.

    This gives Spark accurate size statistics. In a join, the table is broadcast if it is small
    enough, and otherwise shuffled in a way that lets adaptive query execution split skewed keys.
    """
    folder = _staging_folder.get() or _application_folder(rows.sparkSession)
    return write_table(rows, folder, f"stage-{uuid4().hex}", partition_by)


def stage_with_metrics(rows: DataFrame, *agg_exprs: str) -> tuple[DataFrame, list]:
    """Stage `rows` and collect aggregate metrics during the write, avoiding an extra Spark job."""
    observation = Observation()
    metric_cols = (F.expr(agg_expr).alias(agg_expr) for agg_expr in agg_exprs)
    staged_df = stage(rows.observe(observation, *metric_cols))
    return staged_df, [observation.get[agg_expr] for agg_expr in agg_exprs]


def stage_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Stage `rows` and collect the row count during the write."""
    staged_df, [row_count] = stage_with_metrics(rows, "count(*)")
    return staged_df, row_count


def checkpoint_reliably(rows: DataFrame) -> DataFrame:
    """Materialize `rows` with a reliable checkpoint, which preserves row order."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently, so small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def write_tables(folder: str, **tables: DataFrame) -> list[DataFrame]:
    """Write tables concurrently and return DataFrames that read them back, in argument order."""
    spark = next(iter(tables.values())).sparkSession
    return run_concurrently(
        spark, lambda name: write_table(tables[name], folder, name), tables
    )


def _application_folder(spark: SparkSession) -> str:
    return f"{shared_folder(spark)}/plangap-{spark.sparkContext.applicationId}"
