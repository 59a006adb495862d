"""Compute connected components of arbitrarily large graphs using only DataFrame operations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plangap.llm.rows import can_broadcast_rows
from plangap.operators.lookup import skew_aware_join
from plangap.sources.workspace import stage, stage_with_count

# Duplicate clusters have a small diameter, so they merge in a few passes when ordered by node id.
_PASSES_IN_NODE_ORDER = 4


def connected_components(edges: DataFrame) -> tuple[DataFrame, int]:
    """Return a DataFrame of each non-isolated `node` and its `component`, plus the node count.

    `component` is the smallest node id in the component. `edges` has two columns of integers or
    digests. Self-loops, duplicate edges and edges with a null endpoint are ignored.

    Each pass maps every node to the minimum of itself and its neighbours, then contracts the graph
    to the edges between those groups. Later passes order nodes by a reseeded hash, so even a long
    chain needs only a logarithmic number of passes (Bögeholz, Brand and Todor, 2020). Neighbours
    are aggregated map-side and high-degree nodes are salted in joins, so no task holds all of one
    node's edges.
    """
    edges, n_edges = stage_with_count(edges.toDF("a", "b").filter("a != b"))
    mappings = []
    while n_edges:
        mapping, n_nodes = stage_with_count(_find_min_neighbours(edges, len(mappings)))
        mappings.append((mapping, n_nodes))
        remapped = edges
        for endpoint, other in ("ab", "ba"):
            remapped = _remap_column(
                remapped, endpoint, other, mapping, n_nodes, origin=edges
            )
        contracted = remapped.filter("a != b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        edges, n_edges = stage_with_count(contracted.distinct())
    if not mappings:
        return edges.toDF("node", "component"), 0

    labels, n_labelled = mappings[-1]
    for mapping, n_nodes in reversed(mappings[:-1]):
        labels = _remap_column(mapping, "component", "node", labels, n_labelled)
        n_labelled = n_nodes
    if len(mappings) > _PASSES_IN_NODE_ORDER:
        labels = stage(labels)
        min_nodes, n_components = stage_with_count(
            labels.groupBy("component").agg(F.min("node"))
        )
        labels = _remap_column(labels, "component", "node", min_nodes, n_components)
    return labels, n_labelled


def _find_min_neighbours(edges: DataFrame, n_passes: int) -> DataFrame:
    # Use each hash seed for two passes: a high-degree node first takes its minimum neighbour's
    # label, then its remaining neighbours merge into it.
    sort_key = (
        "{}" if n_passes < _PASSES_IN_NODE_ORDER else f"xxhash64({n_passes // 2}, {{}})"
    )
    min_endpoint = (
        f"if({sort_key.format('a')} <= {sort_key.format('b')}, a, b) AS leader"
    )
    return (
        edges.selectExpr("explode(array(a, b)) AS node", min_endpoint)
        .groupBy("node")
        .agg(F.expr(f"min_by(leader, {sort_key.format('leader')}) AS component"))
    )


def _remap_column(
    df: DataFrame,
    column: str,
    salt: str,
    mapping: DataFrame,
    n_mapping_rows: int,
    origin: DataFrame | None = None,
) -> DataFrame:
    """Replace values in `column` using an (old, new) `mapping`, keeping unmatched values."""
    mapping = mapping.toDF(column, "new_name")
    is_small = can_broadcast_rows(n_mapping_rows)
    joined = skew_aware_join(
        df, mapping, [column], salt, "left", origin=origin, is_small=is_small
    )
    return joined.withColumn(column, F.coalesce("new_name", column)).select(*df.columns)
