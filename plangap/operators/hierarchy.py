"""Roll up values in a parent-child hierarchy of any depth, including one with cycles.

Uses pointer doubling. After iteration k, each node stores its ancestor 2**k levels up and the sums
over nodes fewer than 2**k levels below it. A million-node chain takes twenty iterations, each over
one row per node; the transitive closure is never materialized. Many nodes may share an ancestor
or a cycle, so joins on those keys use `skew_aware_join`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plangap.operators.align import union_by_name
from plangap.operators.lookup import fits_broadcast, skew_aware_join
from plangap.sources.workspace import stage, stage_with_metrics


def compute_subtree_totals(nodes: DataFrame, amount_cols: Sequence[str]) -> DataFrame:
    """Sum `amount_cols` over each node's subtree: the node itself and all its descendants.

    `nodes` must have a unique `id`, a `parent_id` and non-null amounts. The result has `id`, the
    sums, and `depth`: the distance to a root (a node whose parent is null or unknown), or null if
    the ancestor chain enters a cycle.
    """
    initial_state = stage(
        nodes.selectExpr(
            "id",
            "parent_id AS ancestor",
            "1L AS chain_length",
            "id AS lowest_id",
            *amount_cols,
        )
    )
    is_small = fits_broadcast(initial_state)
    state, prev_n_reached = initial_state, None
    while True:
        state, (n_active, n_reached, n_relabelled) = stage_with_metrics(
            _pointer_doubling_step(state, amount_cols, is_small),
            "count(ancestor)",
            "count_if(is_reached)",
            "count_if(is_reached AND is_relabelled)",
        )
        if n_active == 0:
            return state.selectExpr(
                "id", "int(chain_length - 1) AS depth", *amount_cols
            )
        # If doubling the distance still reaches the same nodes, they must all be on cycles.
        if n_reached == prev_n_reached and n_relabelled == 0:
            return _correct_cycle_totals(state, initial_state, amount_cols, is_small)
        prev_n_reached = n_reached


def _pointer_doubling_step(
    state: DataFrame, amount_cols: Sequence[str], is_small: bool
) -> DataFrame:
    """Propagate each node's sums to its ancestor, then point it at that ancestor's ancestor."""
    active = state.filter("ancestor IS NOT NULL")
    current = state.selectExpr(
        "id", "chain_length", "lowest_id", "lowest_id AS old_lowest", *amount_cols
    )
    from_descendants = active.selectExpr(
        "ancestor AS id", "true AS is_reached", *amount_cols
    )
    chains = state.selectExpr("id AS via", "ancestor", "chain_length", "lowest_id")
    from_ancestors = skew_aware_join(
        active.selectExpr("id", "ancestor AS via"),
        chains,
        ["via"],
        "id",
        is_small=is_small,
    )
    grouped = union_by_name([current, from_descendants, from_ancestors]).groupBy("id")
    return grouped.agg(
        F.expr("max(ancestor) AS ancestor"),
        F.expr("sum(chain_length) AS chain_length"),
        F.expr("min(lowest_id) AS lowest_id"),
        F.expr("count(is_reached) > 0 AS is_reached"),
        F.expr("min(lowest_id) < min(old_lowest) AS is_relabelled"),
        *_sum_exprs(amount_cols),
    ).filter("chain_length IS NOT NULL")


def _correct_cycle_totals(
    state: DataFrame,
    initial_state: DataFrame,
    amount_cols: Sequence[str],
    is_small: bool,
) -> DataFrame:
    """Recompute totals for nodes on a cycle, which repeated traversal has overcounted.

    Such a node's subtree is every node that leads into its cycle. A cycle's lowest id labels it.
    """
    cycle_nodes = state.filter("is_reached").selectExpr("id", "lowest_id AS loop")
    cycle_lookup = cycle_nodes.withColumnRenamed("id", "ancestor")
    cycle_totals = (
        skew_aware_join(
            state.select("id", "ancestor"),
            cycle_lookup,
            ["ancestor"],
            "id",
            is_small=is_small,
        )
        .join(initial_state.select("id", *amount_cols), "id")
        .groupBy("loop")
        .agg(*_sum_exprs(amount_cols))
    )
    non_cycle_nodes = state.filter("NOT is_reached").selectExpr(
        "id", "if(ancestor IS NULL, int(chain_length - 1), NULL) AS depth", *amount_cols
    )
    corrected = skew_aware_join(
        cycle_nodes, cycle_totals, ["loop"], "id", is_small=is_small
    )
    return union_by_name([non_cycle_nodes, corrected.drop("loop")])


def _sum_exprs(amount_cols: Sequence[str]) -> list[Column]:
    return [F.expr(f"sum({name}) AS {name}") for name in amount_cols]
