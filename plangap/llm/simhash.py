"""Near-duplicate detection using SimHash and an inverted index keyed by (position, byte).

Two fingerprints within Hamming distance d match in at least 8 - d of their 8 bytes. The index is
used to count the matching bytes of each pair, and the Hamming distance is computed only for pairs
that reach this minimum.

A global posting list would hold 1/256 of the corpus, so the index is sharded by *anchors*: small
sets of byte positions, chosen so that every pair that reaches the minimum matches on at least one.
With billions of fingerprints, wider anchors produce smaller shards and find the same pairs.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import combinations, islice, repeat
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from plangap.llm.components import connected_components
from plangap.llm.rows import (
    ROW_KEY,
    semi_join_documents,
    can_broadcast_rows,
    select_keyed_texts,
    anti_join_documents,
)
from plangap.llm.tasks import map_batches, map_texts, concat_ranges, split_by_weight
from plangap.llm.tiles import replicate_to_tiles, merge_components
from plangap.operators.lookup import skew_aware_join
from plangap.sources.workspace import stage, stage_with_metrics

_SEED = 42
_SHINGLES_PER_BATCH = 2**16 - 1
_PAIRS_PER_BATCH = 2**19
_MATCHES_PER_BATCH = 2**17
_SHARDS_OF_THREE_BYTES = 256**3
_TILE_KEY = ("anchor", "anchor_bytes", "low", "high")

Anchors = list[tuple[int, ...]]


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """Return the SimHash of a text as a signed 64-bit integer, or 0 if it has no words.

    The text is split on ASCII whitespace, with A-Z lower-cased. A bit is set if it is set in the
    XXH64 hash of more than half of the shingles. A text shorter than a shingle counts as one.
    """
    words = text.encode().lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxh64_intdigest, shingles, repeat(_SEED))
    n_shingles = len(words) - width + 1
    bit_counts = np.zeros(64, np.int64)
    for _ in range(0, n_shingles, _SHINGLES_PER_BATCH):
        batch = np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int(np.packbits(2 * bit_counts > n_shingles).view("<i8")[0])


def group_by_simhash(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    chunk_rows: int = 512,
) -> DataFrame:
    """Group near-duplicate documents into connected components by SimHash.

    Returns one row per input row: doc_id, text_hash, `fingerprint` and `component_id`. Fingerprints
    within Hamming distance `max_distance` are connected, and `component_id` is the smallest doc_id
    in the component. `chunk_rows` limits task size and does not affect the result.

    Texts are never truncated. Null and empty texts have fingerprint 0, which is matched like any
    other. Rows with the same id belong to one component. A row with a null id takes the component
    of an identical fingerprint, or null if there is none. Empty input produces no rows. Other
    columns are ignored.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    texts = select_keyed_texts(docs)
    fingerprints = map_texts(
        texts, lambda text: (fingerprint(text, shingle_words),), "fingerprint long"
    )
    return group_fingerprints(stage(fingerprints), max_distance, chunk_rows)


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int, chunk_rows: int
) -> DataFrame:
    """Add `component_id` to a staged DataFrame with doc_id and fingerprint columns.

    Each distinct fingerprint is indexed once. Only those with a duplicate or edge are joined back.
    """
    if not 0 <= max_distance < 8:
        raise ValueError("only a distance of 0 to 7 bits guarantees an equal byte")
    nodes, [n_nodes, n_duplicated] = stage_with_metrics(
        fingerprints.groupBy("fingerprint")
        .agg(F.expr("min(doc_id) AS node"), F.expr("count(*) > 1 AS is_copied"))
        .filter("node IS NOT NULL"),
        "count(*)",
        "count_if(is_copied)",
    )
    shard_by = build_anchors(
        8 - max_distance, wide=n_nodes > _SHARDS_OF_THREE_BYTES * chunk_rows
    )
    edges = _build_edges(nodes.drop("is_copied"), shard_by, max_distance, chunk_rows)
    members, n_members = connected_components(edges)
    component_lookup = (
        nodes.join(
            F.broadcast(members) if can_broadcast_rows(n_members) else members,
            "node",
            "left",
        )
        .filter("is_copied OR component IS NOT NULL")
        .selectExpr("fingerprint", "coalesce(component, node) AS component")
    )
    is_small = can_broadcast_rows(n_duplicated + n_members)
    grouped = skew_aware_join(
        fingerprints,
        component_lookup,
        ["fingerprint"],
        "doc_id",
        "left",
        is_small=is_small,
    )
    return grouped.selectExpr(
        *fingerprints.columns, "coalesce(component, doc_id) AS component_id"
    )


def deduplicate_by_group(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep the document with the smallest id in each `group_by_simhash` group, with all columns.

    Rows with the same id and text are deduplicated to a single row.
    """
    is_canonical = F.col("doc_id").eqNullSafe(F.col("component_id"))
    duplicate_keys = stage(
        groups.filter(is_canonical)
        .groupBy(*ROW_KEY)
        .count()
        .filter("count > 1")
        .drop("count")
    )
    unique_docs = anti_join_documents(
        docs, groups.filter(~is_canonical).select(*ROW_KEY).union(duplicate_keys)
    )
    return unique_docs.union(
        semi_join_documents(docs, duplicate_keys).dropDuplicates(["doc_id", "text"])
    )


def build_anchors(min_matches: int, wide: bool = False) -> Anchors:
    """Return sets of byte positions such that any `min_matches` positions contain at least one set.

    By the pigeonhole principle, one half of a fingerprint holds at least half of the matches. Where
    this yields 8 sets of three positions, `wide` returns 14 sets of four instead: any five
    positions from 0 to 7 include four whose XOR is 0.
    """
    size = -(-min_matches // 2)
    if wide and size == 3:
        return [
            anchor for anchor in combinations(range(8), 4) if reduce(xor, anchor) == 0
        ]
    return [
        anchor
        for half in (range(4), range(4, 8))
        for anchor in combinations(half, size)
    ]


def _build_edges(
    nodes: DataFrame, shard_by: Anchors, max_distance: int, chunk_rows: int
) -> DataFrame:
    masks = (sum(0xFF << 8 * position for position in anchor) for anchor in shard_by)
    masked_sql = ", ".join(
        f"fingerprint & {np.uint64(mask).astype(np.int64)}L" for mask in masks
    )
    entries = nodes.selectExpr(
        "*", f"posexplode(array({masked_sql})) AS (anchor, anchor_bytes)"
    )
    tiles = replicate_to_tiles(
        entries, ["anchor", "anchor_bytes"], "fingerprint", chunk_rows
    )
    sorted_tiles = tiles.repartition(*_TILE_KEY).sortWithinPartitions(
        *_TILE_KEY, "node"
    )
    node_type = nodes.schema["node"].dataType.simpleString()
    link_fn = partial(_link_tiles, shard_by, max_distance)
    return map_batches(sorted_tiles, link_fn, f"a {node_type}, b {node_type}")


def _link_tiles(
    shard_by: Anchors, max_distance: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entries, tile_ids in _rebatch_by_tile(batches):
        fingerprints = entries["fingerprint"].to_numpy().view("<u8")
        anchor_positions = np.array(shard_by)[entries["anchor"].to_numpy()]
        roots = np.arange(len(entries))
        for left, right in _find_candidate_pairs(
            fingerprints, anchor_positions, tile_ids, 8 - max_distance
        ):
            within_distance = (
                np.bitwise_count(fingerprints[left] ^ fingerprints[right])
                <= max_distance
            )
            roots = merge_components(
                roots, left[within_distance], right[within_distance]
            )
        non_roots = np.flatnonzero(roots != np.arange(len(entries)))
        nodes = entries["node"]
        yield pa.record_batch(
            {"a": nodes.take(roots[non_roots]), "b": nodes.take(non_roots)}
        )


def _find_candidate_pairs(
    fingerprints: np.ndarray,
    anchor_positions: np.ndarray,
    tile_ids: np.ndarray,
    min_matches: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of same-tile row pairs (left < right) matching in at least `min_matches` bytes."""
    # All rows in a tile share the anchor bytes, so these count as matches without being indexed. If
    # the anchor alone is enough, one byte stays indexed, as pairs are only found via posting lists.
    implicit_matches = anchor_positions[:, : min_matches - 1]
    rows, positions = np.nonzero(
        (implicit_matches[:, :, None] != np.arange(8)).all(axis=1)
    )
    posting_keys = (tile_ids[rows] * 8 + positions) * 256 + fingerprints.view(np.uint8)[
        rows * 8 + positions
    ]
    order = np.argsort(posting_keys, kind="stable")
    rows = rows[order]
    posting_keys = posting_keys[order]

    next_indices = np.arange(1, len(rows) + 1)
    n_pairs = np.searchsorted(posting_keys, posting_keys, side="right") - next_indices
    n_matches = np.bincount(rows, n_pairs).astype(np.int64)
    for start, end in split_by_weight(n_matches, _MATCHES_PER_BATCH):
        batch = np.flatnonzero((rows >= start) & (rows < end))
        left = np.repeat(rows[batch], n_pairs[batch])
        right = rows[concat_ranges(next_indices[batch], n_pairs[batch])]
        pairs, match_counts = np.unique(
            left * len(fingerprints) + right, return_counts=True
        )
        yield np.divmod(
            pairs[match_counts + implicit_matches.shape[1] >= min_matches],
            len(fingerprints),
        )


def _rebatch_by_tile(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch sorted rows by pair count without splitting tiles, yielding (batch, per-row tile ids)."""

    def split_batch(rows: pa.RecordBatch, bounds: np.ndarray) -> Iterator[tuple]:
        sizes = np.diff(bounds)
        for start, end in split_by_weight(sizes**2, _PAIRS_PER_BATCH):
            tile_ids = np.repeat(np.arange(end - start), sizes[start:end])
            yield rows[bounds[start] : bounds[end]], tile_ids

    pending_tile = None
    for batch in batches:
        rows = (
            batch if pending_tile is None else pa.concat_batches([pending_tile, batch])
        )
        keys = np.stack([rows[name].to_numpy() for name in _TILE_KEY])
        starts = np.flatnonzero(
            np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0))
        )
        yield from split_batch(rows, starts)
        pending_tile = rows[starts[-1] :]
    if pending_tile is not None:
        yield from split_batch(pending_tile, np.array([0, len(pending_tile)]))
