"""Parquet tables written in numbered batches with exactly-once semantics.

Each batch is published as one directory whose name includes the batch ID, so its data and commit
record become visible atomically. Each table has a single writer, which applies batches in
ascending order.

Directories are compacted into one every 8 batches, again every 64, and so on. This tiered
compaction keeps the directory count and write amplification low, even for long-running streams.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plangap.operators.ranking import latest_per_key
from plangap.sources.versions import get_batch_range, live_versions, new_version

COMPACTION_INTERVAL = 8


class BatchLog:
    """An append-only table. `schema` is a DDL string.

    Set `partition_by` to enable partition pruning for reads that filter on those columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        fold_every: int = COMPACTION_INTERVAL,
        partition_by: Sequence[str] = (),
    ):
        if fold_every < 2:
            raise ValueError("it takes at least two batches to fold them")
        self._spark = spark
        self._location = location
        self._schema = f"{schema}, batch_id bigint"
        self._fold_every = fold_every
        self._partition_by = list(partition_by)
        self._folders = live_versions(spark, location)

    @property
    def last_batch(self) -> int | None:
        """The ID of the latest committed batch, if any."""
        return get_batch_range(self._folders[-1])[-1] if self._folders else None

    def has_batch(self, batch_id: int) -> bool:
        return self.last_batch is not None and batch_id <= self.last_batch

    def apply(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch idempotently, skipping it if it is already committed."""
        if not self.has_batch(batch_id):
            batch_df = df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            self._folders.append(self._publish(batch_df, range(batch_id, batch_id + 1)))
            self._fold(batch_id + 1)

    def read(self) -> DataFrame:
        """Return all rows, each with the `batch_id` that wrote it."""
        return self._rows_in(self._folders)

    def _fold(self, end: int) -> None:
        """Compact the largest complete block of batches ending at `end` (exclusive)."""
        block_size = 1
        while block_size < end and end % (block_size * self._fold_every) == 0:
            block_size *= self._fold_every
        batch_range = range(end - block_size, end)
        earlier_paths = [
            path
            for path in self._folders
            if get_batch_range(path).start not in batch_range
        ]
        if len(paths_to_compact := self._folders[len(earlier_paths) :]) > 1:
            compacted_df = self._worth_keeping(
                self._rows_in(paths_to_compact), is_whole_table=not earlier_paths
            )
            self._folders = [*earlier_paths, self._publish(compacted_df, batch_range)]

    def _worth_keeping(self, df: DataFrame, is_whole_table: bool) -> DataFrame:
        return df

    def _rows_in(self, paths: Sequence[str]) -> DataFrame:
        reader = self._spark.read.schema(self._schema)
        if self._partition_by and paths:
            # Spark's partition discovery supports only one root path per read.
            return reduce(DataFrame.unionByName, map(reader.parquet, paths))
        return reader.parquet(*paths)

    def _publish(self, df: DataFrame, batch_range: range) -> str:
        if self._partition_by:
            df = df.hint("rebalance", *self._partition_by)
        with new_version(self._spark, self._location, batch_range) as version_dir:
            df.write.parquet(version_dir, partitionBy=self._partition_by or None)
        return version_dir


class KeyedTable(BatchLog):
    """A merge-on-read table that supports upserts and deletes by key.

    Each batch writes only its own rows and must contain at most one row per key. Reads
    deduplicate to the latest row for each key.

    Args:
        key: The primary key columns.
        deleted_when: SQL predicate that marks a row as a tombstone for its key.
        newest_by: Ordering columns that determine the latest row, instead of arrival order.
            If set, tombstones are retained indefinitely so late-arriving rows cannot undo deletes.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        key: Sequence[str],
        deleted_when: str = "false",
        newest_by: Sequence[str] = (),
        fold_every: int = COMPACTION_INTERVAL,
    ):
        super().__init__(spark, location, schema, fold_every)
        self.key = list(key)
        self._is_live = f"({deleted_when}) IS NOT TRUE"
        self._newest_by = newest_by

    def read(self) -> DataFrame:
        """Return the latest row for each key, excluding deleted keys."""
        return self._current(super().read())

    def look_up(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows for the keys in `keys_df`, using null-safe equality.

        If the keys can be broadcast, only matching rows are shuffled rather than the whole table.
        """
        join_condition = F.expr(
            " AND ".join(f"stored.{name} <=> wanted.{name}" for name in self.key)
        )
        lookup_keys = keys_df.select(*self.key).alias("wanted")
        return self._current(
            super()
            .read()
            .alias("stored")
            .join(lookup_keys, join_condition, "left_semi")
        )

    def _current(self, df: DataFrame) -> DataFrame:
        latest_df = self._newest(df) if len(self._folders) > 1 else df
        return latest_df.filter(self._is_live).drop("batch_id")

    def _worth_keeping(self, df: DataFrame, is_whole_table: bool) -> DataFrame:
        """Deduplicate by key, dropping tombstones only if no older rows remain or can arrive."""
        latest_df = self._newest(df)
        return (
            latest_df.filter(self._is_live)
            if is_whole_table and not self._newest_by
            else latest_df
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, self.key, self._newest_by or ["batch_id"])
