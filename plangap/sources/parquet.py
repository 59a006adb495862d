"""Parquet table I/O. Each table is stored as `<name>.parquet`, a single file or a directory."""

from collections.abc import Sequence
from functools import lru_cache

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from plangap.sources import folders
from plangap.sources.schemas import SCHEMAS, STORAGE_COLUMNS


class SchemaMismatchError(ValueError):
    """Raised when a table's columns or types do not match its declared schema."""


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def has_table(spark: SparkSession, folder: str, name: str) -> bool:
    return folders.exists(spark, table_path(folder, name))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, raising if a declared column is missing."""
    _require_columns(spark, table_path(folder, name), name)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def list_table_files(
    spark: SparkSession, folder: str, names: Sequence[str]
) -> DataFrame:
    """List the path, length and modification time of the tables' files without opening them."""
    paths = [table_path(folder, name) for name in names]
    return spark.read.load(paths, "binaryFile", recursiveFileLookup=True).drop(
        "content"
    )


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read an input table as a streaming file source."""
    path = table_path(folder, name)
    _require_columns(spark, path, name)
    if folders.is_file(spark, path):
        # The file source accepts a directory or a glob pattern, but not a plain file path.
        path = f"{folder}/{{{name}}}.parquet"
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)


def write_table(
    df: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a table that must not already exist, and return a DataFrame that reads it back."""
    path = table_path(folder, name)
    df.write.parquet(path, partitionBy=list(partition_by) or None)
    stored_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return stored_df.select(*df.columns) if partition_by else stored_df


def check_schema(spark: SparkSession, folder: str, name: str) -> None:
    """Raise `SchemaMismatchError` unless the table has exactly the declared columns and types."""
    stored_df = spark.read.parquet(table_path(folder, name), mergeSchema=True)
    actual = set(stored_df.drop(*STORAGE_COLUMNS.get(name, ())).dtypes)
    expected = {(field.name, field.dataType.simpleString()) for field in SCHEMAS[name]}
    if actual != expected:
        raise SchemaMismatchError(
            f"{name} lacks {sorted(expected - actual)} and has {sorted(actual - expected)} instead"
        )


def _require_columns(spark: SparkSession, path: str, name: str) -> None:
    """Spark would read a missing column as null, and a report would then show total misses."""
    if folders.exists(spark, path):
        actual = _stored_columns(
            spark, path, folders.get_modification_time(spark, path)
        )
        if actual and (
            missing := [col for col in SCHEMAS[name].names if col not in actual]
        ):
            raise SchemaMismatchError(f"{name} lacks {missing}")


@lru_cache(maxsize=256)
def _stored_columns(spark: SparkSession, path: str, modified_at: int) -> frozenset[str]:
    """Return the lowercased column names from one table file, or an empty set if there are none.

    `modified_at` is only part of the cache key, so that a modified table is read again.
    """
    try:
        return frozenset(map(str.lower, spark.read.parquet(path).columns))
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return frozenset()
