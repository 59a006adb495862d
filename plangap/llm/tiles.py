"""Pairwise comparison within arbitrarily large groups, split into tiles of bounded size.

Each tile's task emits a spanning forest of the edges it finds, so a large group of near-duplicates
produces roughly one row per member rather than one per pair.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plangap.llm.rows import can_broadcast_rows
from plangap.operators.lookup import skew_aware_join
from plangap.sources.workspace import stage_with_count


def replicate_to_tiles(
    df: DataFrame,
    keys: Sequence[str],
    id_col: str,
    chunk_size: int,
    row_size: str = "1",
) -> DataFrame:
    """Assign each row a `chunk` and replicate it to every tile (`low`, `high`) of that chunk.

    Rows are grouped by `keys`. A group whose total `row_size` is at most `chunk_size` has one chunk
    and one tile. A larger group is hash-partitioned on `id_col` into chunks of about that size,
    with one tile per chunk and one per pair of chunks.
    """
    n_chunks = F.expr(f"int(ceil(sum({row_size}) / {chunk_size})) AS n_chunks")
    chunk_counts = df.groupBy(*keys).agg(n_chunks)
    hot_keys, n_hot = stage_with_count(chunk_counts.filter("n_chunks > 1"))
    return (
        skew_aware_join(
            df, hot_keys, keys, id_col, "left", is_small=can_broadcast_rows(n_hot)
        )
        .withColumn("n_chunks", F.expr("coalesce(n_chunks, 1)"))
        .withColumn("chunk", F.expr(f"int(pmod(xxhash64({id_col}), n_chunks))"))
        .withColumn("partner", F.expr("explode(sequence(0, n_chunks - 1))"))
        .withColumns(
            {"low": F.least("chunk", "partner"), "high": F.greatest("chunk", "partner")}
        )
        .drop("n_chunks", "partner")
    )


def merge_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the union-find roots after adding edges. A root is its component's smallest index."""
    roots = roots.copy()
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots
