import random

import numpy as np
import pyarrow as pa

from plangap.llm.components import connected_components
from plangap.llm.tiles import replicate_to_tiles, merge_components
from tests.compare import collect_rows
from tests.llm.corpus import reference_connected_components


def collect_components(spark, edges) -> dict:
    edge_table = pa.table(
        [pa.array(endpoints, pa.int64()) for endpoints in zip(*edges)], names=["x", "y"]
    )
    components_df, n_nodes = connected_components(spark.createDataFrame(edge_table))
    rows = collect_rows(components_df, "node", "component")
    assert len(rows) == n_nodes
    return dict(rows)


def test_long_chain_and_random_graph_match_reference(spark):
    rng = random.Random(0)
    edges = [(n, n + 1) for n in range(400)]
    edges += [tuple(rng.sample(range(1000, 1400), 2)) for _ in range(250)]
    nodes = {node for edge in edges for node in edge}
    assert collect_components(spark, edges) == reference_connected_components(
        nodes, edges
    )


def test_high_degree_node_is_salted_when_broadcast_is_disabled(spark, no_broadcasts):
    edges = [(n, 3000) for n in range(3000)] * 2 + [(-2, -1)]
    assert collect_components(spark, edges) == dict.fromkeys(range(3001), 0) | {
        -2: -2,
        -1: -2,
    }


def test_ignores_self_loops_and_null_endpoints(spark):
    assert collect_components(spark, [(1, 1), (2, None), (None, None)]) == {}


def test_merging_edges_in_batches_matches_reference():
    left, right = np.random.default_rng(1).integers(0, 300, (2, 260))
    roots = merge_components(
        merge_components(np.arange(300), left[:99], right[:99]), left[99:], right[99:]
    )
    assert dict(enumerate(roots)) == reference_connected_components(
        range(300), list(zip(left, right))
    )


def test_skewed_group_is_split_into_bounded_tiles(spark):
    df = spark.range(3000).selectExpr("id", "if(id % 3 = 0, 0, id) AS team")
    tile_sizes = collect_rows(
        replicate_to_tiles(df, ["team"], "id", 100)
        .groupBy("team", "low", "high")
        .count()
    )
    assert sum(team == 0 for team, *_ in tile_sizes) == 55
    assert max(size for *_, size in tile_sizes) < 260
