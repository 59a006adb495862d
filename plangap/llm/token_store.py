"""Binary storage for a tokenized corpus, with random access to individual tokens.

A store is a folder of `.dac` files and a Parquet table `segments`. Each file is a sequence of
segments, which hold whole documents and are small enough to build in memory. The table records each
segment's file, byte offset and `start`, its global token offset in the store.

A segment consists of little-endian 64-bit words: the magic bytes, the document count, then the
document ids, their null flags and their token counts, then the directly addressable codes of all
their tokens.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plangap.llm import addressable_codes
from plangap.llm.addressable_codes import WORD, AddressableCodes
from plangap.llm.rows import sanitised_text
from plangap.llm.tasks import create_file, map_batches, open_file, slice_text_batches
from plangap.llm.tokens import (
    SLICE_BYTES,
    encoder_for,
    serialise_token_ids,
    read_tokenizer,
)
from plangap.operators.lookup import skew_aware_join
from plangap.operators.running import running_totals
from plangap.sources import folders
from plangap.sources.parquet import table_path, write_table
from plangap.sources.workspace import stage

_MAGIC_BYTES = b"TOKDAC01"
_BIN_TOKENS = 2**21


def write_token_store(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int
) -> DataFrame:
    """Tokenize each `text`, append `end_id` and write the ids in ascending `doc_id` order.

    Returns the segments table. It is written last, so a store without it is incomplete.
    The folder must not exist yet, and must be in storage shared by all executors.

    A null or empty text is stored as just the end id, and a text is never split across segments.
    Null document ids sort first. Rows with duplicate ids are all stored, ordered by text. Empty
    input produces an empty store. Other columns are ignored.
    """
    if folders.exists(docs.sparkSession, folder):
        raise FileExistsError(folder)
    sorted_docs = (
        docs.select(F.col("doc_id").cast("long"), sanitised_text())
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    write_partition = partial(
        _write_file, folder, read_tokenizer(tokenizer_path), end_id
    )
    schema = "part long, file string, byte_offset long, n_docs long, n_tokens long"
    segment_metadata = stage(map_batches(sorted_docs, write_partition, schema))
    with_totals = running_totals(
        segment_metadata, ["part", "byte_offset"], {"so_far": "n_tokens"}
    )
    segments = with_totals.withColumn("start", F.expr("so_far - n_tokens")).drop(
        "part", "so_far"
    )
    return write_table(segments, folder, "segments")


def read_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document: doc_id, start, n_tokens and `ids` as little-endian uint32."""
    segments = spark.read.parquet(table_path(folder, "segments"))
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    repartitioned = segments.repartition(n_partitions, "file", "byte_offset")
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return map_batches(repartitioned, partial(_read_documents, folder), schema)


def lookup_tokens(positions: DataFrame, folder: str) -> DataFrame:
    """Look up the `token_id` at each `position` in the store without decoding adjacent tokens.

    Null and out-of-range positions are dropped. Duplicate positions each produce a row.
    """
    segments = positions.sparkSession.read.parquet(table_path(folder, "segments"))
    bins = f"explode(sequence(start div {_BIN_TOKENS}, (start + n_tokens - 1) div {_BIN_TOKENS}))"
    binned = positions.selectExpr(
        "bigint(position) AS position", f"position div {_BIN_TOKENS} bin"
    )
    lookups = (
        skew_aware_join(
            binned, segments.withColumn("bin", F.expr(bins)), ["bin"], "position"
        )
        .filter("position >= start AND position < start + n_tokens")
        .select("file", "byte_offset", "start", "position")
        .sortWithinPartitions("position")
    )
    return map_batches(
        lookups, partial(_read_tokens, folder), "position long, token_id long"
    )


class _Segment:
    """Lazy reader for a stored segment."""

    def __init__(self, file: pa.NativeFile, byte_offset: int):
        self._file, self._byte_offset = file, byte_offset
        header = self._read(0, 2)
        if header[:1].tobytes() != _MAGIC_BYTES:
            raise ValueError(f"no segment of token ids begins at byte {byte_offset}")
        self._n_docs = int(header[1])
        self.codes = AddressableCodes(
            lambda start, n: self._read(2 + 3 * self._n_docs + start, n)
        )

    def documents(self) -> tuple[pa.Array, np.ndarray]:
        """Return the document ids and their token counts."""
        doc_ids, is_null, counts = (
            self._read(2, 3 * self._n_docs).view("<i8").reshape(3, -1)
        )
        return pa.array(doc_ids, mask=is_null == 1), counts

    def _read(self, word_offset: int, n_words: int) -> np.ndarray:
        content = self._file.read_at(8 * n_words, self._byte_offset + 8 * word_offset)
        return np.frombuffer(content, WORD, n_words)


def _write_file(
    folder: str, tokenizer: str, end_id: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    slices = slice_text_batches(batches, SLICE_BYTES)
    if (first_slice := next(slices, None)) is None:
        return
    partition_id = TaskContext.get().partitionId()
    file_name = f"part-{partition_id:07d}.dac"
    segments = []
    with create_file(f"{folder}/{file_name}") as file:
        for docs in chain([first_slice], slices):
            ids, counts = encoder_for(tokenizer).encode(docs["text"], end_id)
            location = {
                "part": partition_id,
                "file": file_name,
                "byte_offset": file.tell(),
            }
            segments.append({**location, "n_docs": len(docs), "n_tokens": len(ids)})
            is_null = docs["doc_id"].is_null().to_numpy(zero_copy_only=False)
            header = [
                [len(docs)],
                docs["doc_id"].fill_null(0).to_numpy(),
                is_null,
                counts,
            ]
            file.write(_MAGIC_BYTES + np.concatenate(header, dtype="<i8").tobytes())
            file.write(addressable_codes.encode(ids).tobytes())
    yield pa.RecordBatch.from_pylist(segments)


def _read_documents(
    folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for segment_row in chain.from_iterable(batch.to_pylist() for batch in batches):
        with open_file(f"{folder}/{segment_row['file']}") as file:
            segment = _Segment(file, segment_row["byte_offset"])
            (doc_ids, counts), ids = segment.documents(), segment.codes.decode()
        starts = segment_row["start"] + np.cumsum(counts) - counts
        columns = [doc_ids, starts, counts, serialise_token_ids(ids, counts)]
        yield pa.record_batch(columns, names=["doc_id", "start", "n_tokens", "ids"])


def _read_tokens(
    folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = []
        by_segment = groupby(
            batch.to_pylist(), itemgetter("file", "byte_offset", "start")
        )
        for (file_name, byte_offset, start), lookups in by_segment:
            with open_file(f"{folder}/{file_name}") as file:
                codes = _Segment(file, byte_offset).codes
                ids.extend(codes[row["position"] - start] for row in lookups)
        yield batch.select(["position"]).append_column(
            "token_id", pa.array(ids, pa.int64())
        )
