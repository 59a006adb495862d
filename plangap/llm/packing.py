"""Pack documents into fixed-length training sequences with little padding."""

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plangap.llm.packing_plan import Pattern, plan_packing
from plangap.llm.rows import sanitised_text
from plangap.llm.tasks import map_batches, concat_ranges, slice_text_batches
from plangap.llm.tokens import (
    SLICE_BYTES,
    encoder_for,
    serialise_token_ids,
    read_tokenizer,
)
from plangap.operators.running import running_totals
from plangap.sources.workspace import stage


@dataclass(frozen=True)
class Packing:
    """Document pieces and their placements, kept separate so token ids are shuffled at most once.

    Attributes:
        pieces: piece_id, doc_id, start, length, doc_tokens, and `ids` as little-endian uint32.
        places: piece_id, sequence_id and offset. The last two are zero-based with no gaps.
    """

    pieces: DataFrame
    places: DataFrame
    window: int

    def placed(self, *columns: Column | str) -> DataFrame:
        """Return the given columns for each piece, followed by its sequence_id and offset."""
        selected = self.pieces.select("piece_id", *columns)
        return selected.join(self.places, "piece_id").drop("piece_id")

    def sequences(self, pad_id: int = 0) -> DataFrame:
        """Return each sequence's padded `ids` and the `doc_ids` and `lengths` of its pieces."""
        sorted_pieces = F.array_sort(
            F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
        )
        padding = F.lit(pad_id.to_bytes(4, "little") * self.window)
        ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
        return (
            self.placed("doc_id", "length", "ids")
            .groupBy("sequence_id")
            .agg(sorted_pieces.alias("pieces"))
            .select(
                "sequence_id",
                F.substring(F.concat(ids, padding), 1, 4 * self.window).alias("ids"),
                F.col("pieces.doc_id").alias("doc_ids"),
                F.col("pieces.length").alias("lengths"),
            )
        )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    window: int = 2048,
    max_depth: int = 3,
) -> Packing:
    """Tokenize each `text`, append `end_id`, and pack the ids into sequences of `window` tokens.

    Only documents longer than the window are split, into full windows and a remainder. The packing
    plan is computed from the histogram of piece lengths, using least squares over combinations of
    up to `max_depth` lengths, followed by best fit. The n-th piece of a given length is assigned
    to the plan's n-th slot for that length.

    A null or empty text produces one piece containing only the end id. Rows with null or duplicate
    ids are packed too, and pieces of equal length are placed in `doc_id` order. Empty input
    produces no sequences. Other columns are ignored.
    """
    if window < 1 or max_depth < 1:
        raise ValueError("window and max_depth must be positive")
    texts = docs.select(F.col("doc_id").cast("long"), sanitised_text())
    split_fn = partial(
        _tokenize_and_split, read_tokenizer(tokenizer_path), end_id, window
    )
    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    piece_id = F.monotonically_increasing_id()
    pieces = stage(
        map_batches(texts, split_fn, schema).withColumn("piece_id", piece_id)
    )

    histogram = dict(pieces.groupBy("length").count().collect())
    slots = _build_slot_table(
        docs.sparkSession, plan_packing(histogram, window, max_depth)
    )
    order_by = ["doc_id", "start", "piece_id"]
    ranked = running_totals(
        pieces.select("length", *order_by), order_by, {"nth": "1"}, by=["length"]
    )
    placements = (
        ranked.join(F.broadcast(slots), "length")
        .filter("nth >= first_nth AND nth < first_nth + n_slots")
        .selectExpr(
            "piece_id",
            "first_sequence + (nth - first_nth) div per_sequence AS sequence_id",
            "first_offset + (nth - first_nth) % per_sequence * length AS offset",
        )
    )
    return Packing(pieces, placements, window)


def _tokenize_and_split(
    tokenizer: str, end_id: int, window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for docs in slice_text_batches(batches, SLICE_BYTES):
        ids, token_counts = encoder_for(tokenizer).encode(docs["text"], end_id)
        n_pieces = -(-token_counts // window)
        doc_indices = np.repeat(np.arange(len(docs)), n_pieces)
        starts = window * concat_ranges(np.zeros_like(token_counts), n_pieces)
        lengths = np.minimum(token_counts[doc_indices] - starts, window)
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"].take(doc_indices),
                "start": starts,
                "length": lengths,
                "doc_tokens": token_counts[doc_indices],
                "ids": serialise_token_ids(ids, lengths),
            }
        )


def _build_slot_table(spark: SparkSession, patterns: list[Pattern]) -> DataFrame:
    """Build one row per run of each pattern. Row count scales with the window, not the corpus."""
    rows, allocated, sequence_id = [], Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, n_pieces in pattern.runs:
            n_slots = n_pieces * pattern.repeats
            rows.append(
                (length, allocated[length] + 1, n_slots, n_pieces, sequence_id, offset)
            )
            allocated[length] += n_slots
            offset += length * n_pieces
        sequence_id += pattern.repeats
    names = [
        "length",
        "first_nth",
        "n_slots",
        "per_sequence",
        "first_sequence",
        "first_offset",
    ]
    columns = np.array(rows, np.int64).reshape(-1, len(names)).T
    return spark.createDataFrame(pa.table(list(columns), names=names))
