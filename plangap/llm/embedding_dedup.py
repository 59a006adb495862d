"""Near-duplicate embedding detection using tiled int8 dot products with rigorous error bounds.

A unit vector x is stored as a scale times int8 codes, with a quantisation error of norm e(x). By
the Cauchy-Schwarz inequality, the dot product of two quantised vectors differs from their cosine
similarity by at most e(x) + e(y) + e(x) e(y). This bound classifies almost every pair. Only pairs
whose error interval contains the threshold are recomputed in double precision.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plangap.llm.components import connected_components
from plangap.llm.rows import can_broadcast_rows
from plangap.llm.tasks import ship_package
from plangap.llm.tiles import replicate_to_tiles, merge_components
from plangap.operators.lookup import skew_aware_join
from plangap.sources.workspace import stage, stage_with_count

# Vectors per side of each matrix multiplication, small enough to keep the result in the CPU cache.
_BLOCK_ROWS = 512

# Well above the single-precision rounding error from scaling a product and adding its bounds.
_ROUNDING_TOLERANCE = 1e-5

_IS_VALID_EMBEDDING = """vec_id IS NOT NULL AND label IS NOT NULL
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))
    AND exists(embedding, x -> x != 0)"""

# A 128-bit hash that identifies exact duplicates within a label.
_DIGEST = """concat_ws(
    ':', hex(xxhash64(1, label, embedding)), hex(xxhash64(2, reverse(embedding), label)))"""


class Quantised(NamedTuple):
    """Unit vectors as `scales` times int8 `codes`, with quantisation error norms in `errors`."""

    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    def rows(self, row_slice: slice) -> "Quantised":
        return Quantised(*(field[row_slice] for field in self))


def quantise(vectors: np.ndarray) -> Quantised:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    scales = (np.abs(unit_vectors).max(axis=1) / 127).astype(np.float32)
    codes = np.rint(unit_vectors / scales[:, None]).astype(np.int8)
    errors = np.linalg.norm(
        unit_vectors - codes * scales[:, None].astype(np.float64), axis=1
    )
    return Quantised(codes, scales, errors.astype(np.float32))


def find_candidate_pairs(
    left: Quantised, right: Quantised, threshold: float
) -> tuple[np.ndarray, ...]:
    """Return index pairs whose cosine may reach the threshold, and a mask of definite matches."""
    # NumPy has no fast integer matrix multiplication, but float32 is exact for integers below 2**24.
    exact_dtype = np.float32 if left.codes.shape[1] * 127**2 < 2**24 else np.float64
    products = left.codes.astype(exact_dtype) @ right.codes.astype(exact_dtype).T
    products *= right.scales
    # Prune most pairs using each row's widest error margin before computing per-pair margins.
    cutoffs = (
        threshold - _quantisation_error_bound(left.errors, right.errors.max())
    ) / left.scales
    rows, columns = np.divmod(
        np.flatnonzero(products >= cutoffs[:, None]), len(right.codes)
    )
    estimates = products[rows, columns] * left.scales[rows]
    margins = _quantisation_error_bound(left.errors[rows], right.errors[columns])
    is_candidate = estimates + margins >= threshold
    return (
        rows[is_candidate],
        columns[is_candidate],
        (estimates - margins >= threshold)[is_candidate],
    )


def group_similar_embeddings(
    embeddings: DataFrame, threshold: float = 0.93, chunk_numbers: int = 2**20
) -> DataFrame:
    """Group near-duplicates, returning vec_id, n_links, component_id and `kept` per input row.

    Two rows with the same `label` are linked if the cosine similarity of their `embedding` is at
    least `threshold`, with no false negatives. `n_links` counts a row's direct links.
    `component_id` is the smallest id in its connected component, and that id is kept. Exact
    duplicates are compared only once. The remaining work is quadratic in a label's size, so labels
    should be clusters of moderate size. Each task holds about twice `chunk_numbers` vector elements.

    A row has no links if its id or label is null, or its vector is null, empty or zero, or has a
    null or non-finite element. Vectors of different lengths are not compared. Repeated rows count
    as exact duplicates, and rows that share an id are in one component. A row with a null id is
    kept. An empty table produces no rows. Other columns are ignored.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("a cosine lies between -1 and 1")
    hashed = embeddings.select("vec_id", "label", "embedding").withColumn(
        "digest", F.expr(f"if({_IS_VALID_EMBEDDING}, {_DIGEST}, NULL)")
    )
    distinct_vectors = stage(
        hashed.filter(_IS_VALID_EMBEDDING)
        .groupBy(
            "digest",
            F.expr("md5(concat(size(embedding), ':', string(label))) AS block"),
        )
        .agg(
            F.expr("min(vec_id) AS node"),
            F.expr("count(*) AS n_copies"),
            F.expr("first(embedding) AS embedding"),
        )
    )
    ship_package(embeddings.sparkSession)
    node_type = distinct_vectors.schema["node"].dataType.simpleString()
    tile_results, n_tile_results = stage_with_count(
        replicate_to_tiles(
            distinct_vectors, ["block"], "digest", chunk_numbers, "size(embedding)"
        )
        .groupBy("block", "low", "high")
        .applyInArrow(
            lambda tile: _compare_tile(tile, threshold),
            f"digest string, node {node_type}, root {node_type}, n_links long",
        )
    )
    members, n_members = connected_components(tile_results.select("root", "node"))
    link_summary = (
        tile_results.groupBy("digest", "node")
        .agg(F.sum("n_links").alias("n_links"))
        .join(
            F.broadcast(members) if can_broadcast_rows(n_members) else members,
            "node",
            "left",
        )
    )
    keys = hashed.select("vec_id", F.coalesce("digest", F.lit("")).alias("digest"))
    return (
        skew_aware_join(
            keys,
            link_summary,
            ["digest"],
            "vec_id",
            "left",
            is_small=can_broadcast_rows(n_tile_results),
        )
        .selectExpr(
            "vec_id",
            "zeroifnull(n_links) AS n_links",
            "coalesce(component, node, vec_id) AS component_id",
        )
        .withColumn("kept", F.expr("vec_id <=> component_id"))
    )


def _compare_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return the linked vectors of a tile, each with its tile-local link count and component root."""
    tile = tile.sort_by([("chunk", "ascending"), ("node", "ascending")])
    vectors = tile["embedding"].combine_chunks().flatten().to_numpy().astype(np.float64)
    vectors = vectors.reshape(len(tile), -1)
    # Scaling by a power of two preserves cosines and avoids overflow or underflow when squaring.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    quantised = quantise(vectors)
    n_copies = tile["n_copies"].to_numpy()

    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    n_low = np.count_nonzero(tile["chunk"].to_numpy() == low)
    n_links = n_copies - 1 if low == high else np.zeros_like(n_copies)
    roots = np.arange(len(tile))
    for left_block in _block_slices(0, n_low):
        right_blocks = _block_slices(
            left_block.start if low == high else n_low, len(tile)
        )
        for left, right in _find_similar_pairs(
            vectors, quantised, left_block, right_blocks, threshold
        ):
            np.add.at(n_links, left, n_copies[right])
            np.add.at(n_links, right, n_copies[left])
            roots = merge_components(roots, left, right)
    columns = [tile["digest"], tile["node"], tile["node"].take(roots), n_links]
    return pa.table(columns, names=["digest", "node", "root", "n_links"]).filter(
        n_links > 0
    )


def _find_similar_pairs(
    vectors: np.ndarray,
    quantised: Quantised,
    left_block: slice,
    right_blocks: list[slice],
    threshold: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield similar index pairs (left < right) between `left_block` and each of `right_blocks`."""
    for right_block in right_blocks:
        pairs = find_candidate_pairs(
            quantised.rows(left_block), quantised.rows(right_block), threshold
        )
        left = pairs[0] + left_block.start
        right = pairs[1] + right_block.start
        is_certain = pairs[2]
        is_linked = left < right
        uncertain = np.flatnonzero(is_linked & ~is_certain)
        for batch in _block_slices(0, len(uncertain)):
            x = vectors[left[uncertain[batch]]]
            y = vectors[right[uncertain[batch]]]
            cosines = np.vecdot(x, y) / np.sqrt(np.vecdot(x, x) * np.vecdot(y, y))
            is_linked[uncertain[batch]] = cosines >= threshold
        if is_linked.any():
            yield left[is_linked], right[is_linked]


def _block_slices(start: int, end: int) -> list[slice]:
    return [slice(i, min(i + _BLOCK_ROWS, end)) for i in range(start, end, _BLOCK_ROWS)]


def _quantisation_error_bound(
    left_errors: np.ndarray, right_errors: np.ndarray
) -> np.ndarray:
    """Return an upper bound on the difference between a quantised dot product and the true cosine."""
    return left_errors + right_errors + left_errors * right_errors + _ROUNDING_TOLERANCE
