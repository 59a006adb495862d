"""Run a streaming query into tables that apply each micro-batch exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from plangap.sources.workspace import cleaning_up

FILES_PER_BATCH = 1000
"""Maximum number of files per micro-batch, which limits reprocessing after a restart."""

BatchHandler = Callable[[DataFrame, int], None]


def run_stream(
    stream: DataFrame, location: str, handler: BatchHandler, poll_seconds: int | None
) -> None:
    """Call `handler` for each micro-batch not yet committed to the checkpoint under `location`.

    Without `poll_seconds`, process the available input and return. Otherwise, poll for new input
    at that interval until the query is stopped.

    Batch IDs start at 1, reserving 0 for a table's initial state. After a restart, the last batch
    may be replayed with the same rows and ID. Staging tables are deleted after each batch, so
    temporary storage does not grow.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cleaning_up(batch_df.sparkSession):
            handler(batch_df, batch_id + 1)

    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", f"{location}/checkpoint")
    )
    if poll_seconds is None:
        query = writer.trigger(availableNow=True).start()
    else:
        query = writer.trigger(processingTime=f"{poll_seconds} seconds").start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
