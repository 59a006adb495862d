"""Shared helpers for Python tasks: code distribution, size-bounded text batches and file I/O."""

import re
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from uuid import uuid4
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_PACKAGE = Path(__file__).parents[1]

# Each task holds several off-heap copies of its batch, and text fills Spark's default of 64 MB.
_BATCH_BYTES = 4 * 2**20
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, unless loaded from an archive."""
    archive = Path(
        SparkFiles.getRootDirectory(), "outgoing", f"{_PACKAGE.name}-code.zip"
    )
    if archive.exists() or not _PACKAGE.is_dir():
        return
    archive.parent.mkdir(exist_ok=True)
    with ZipFile(archive, "w") as zip_file:
        for module in _PACKAGE.rglob("*.py"):
            zip_file.writestr(
                module.relative_to(_PACKAGE.parent).as_posix(), module.read_bytes()
            )
    spark.sparkContext.addPyFile(str(archive))


def map_batches(df: DataFrame, func: Callable, schema: StructType | str) -> DataFrame:
    """Apply `func` with `mapInArrow`, shipping this package to the executors first.

    If the session has no Arrow batch byte limit configured, set one suitable for text.
    """
    spark = df.sparkSession
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, _BATCH_BYTES)
    ship_package(spark)
    return df.mapInArrow(func, schema)


def map_texts(
    df: DataFrame, func: Callable[[str], tuple], result_ddl: str
) -> DataFrame:
    """Replace the non-null `text` column with the results of `func`, typed by `result_ddl`."""
    result_schema = StructType.fromDDL(result_ddl)
    arrow_schema = to_arrow_schema(result_schema)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, 2**20):
            results = zip(*map(func, batch["text"].to_pylist()))
            batch = batch.drop_columns("text")
            for field, values in zip(arrow_schema, results):
                batch = batch.append_column(field, pa.array(values, field.type))
            yield batch

    return map_batches(
        df, process_batches, StructType([*df.drop("text").schema, *result_schema])
    )


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], n_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most `n_bytes` of text, excluding each slice's last row."""
    for batch in batches:
        for start, end in split_by_weight(
            pc.binary_length(batch["text"]).to_numpy(), n_bytes
        ):
            yield batch.slice(start, end - start)


def split_by_weight(weights: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return contiguous index ranges, each weighing at most `limit` without its last element."""
    bucket_ids = (np.cumsum(weights, dtype=np.int64) - weights) // limit
    starts = np.flatnonzero(np.diff(bucket_ids, prepend=-1)).tolist()
    return zip(starts, [*starts[1:], len(weights)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indexes of the ranges given by `starts` and `lengths`."""
    indexes = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    indexes += np.arange(len(indexes))
    return indexes


def open_file(location: str) -> pa.NativeFile:
    """Open a file in shared storage for random-access reads."""
    file_system, path = _resolve_filesystem(location)
    return file_system.open_input_file(path)


@contextmanager
def create_file(location: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so that task retries are safe."""
    file_system, path = _resolve_filesystem(location)
    folder, _, name = path.rpartition("/")
    file_system.create_dir(folder)
    temp_path = f"{folder}/.{name}.{uuid4().hex}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    file_system.move(temp_path, path)


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    location = re.sub("^file:/+", "/", location)
    if "://" not in location:
        return LocalFileSystem(), location
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", location))
