"""Test the distributed operators against pure Python reference implementations."""

import random
import statistics
from collections import Counter, defaultdict
from datetime import date
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from plangap.operators.align import align, align_matched, align_plan_driven
from plangap.operators.allocation import build_weight_intervals, weighted_assign
from plangap.operators.constraints import (
    count_violations,
    foreign_key,
    not_null,
    unique,
)
from plangap.operators.copies import find_duplicate_lines
from plangap.operators.facts import build_date_dimension, filter_period
from plangap.operators.hierarchy import compute_subtree_totals
from plangap.operators.median import exact_medians_by_group
from plangap.operators.merge import apply_changes, have_same_rows
from plangap.operators.running import running_totals
from plangap.operators.series import consecutive_month_runs
from tests.compare import assert_same_rows, collect_rows


@pytest.fixture
def many_slices(settings):
    """Disable AQE shuffle partition coalescing to simulate a large input."""
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def test_alignment_does_not_fan_out_budget_rows(spark):
    plan = spark.createDataFrame([(1, 60), (1, 40), (2, 100)], "month int, budget int")
    lines = spark.createDataFrame([(1, 1)] * 110 + [(3, 40)], "month int, actual int")
    matched = (1, 100, 110)
    assert_same_rows(
        align(plan, lines, ["month"]).collect(),
        [matched, (2, 100, None), (3, None, 40)],
    )
    assert_same_rows(align_matched(plan, lines, ["month"]).collect(), [matched])
    assert_same_rows(
        align_plan_driven(plan, lines, ["month"]).collect(), [matched, (2, 100, 0)]
    )


def test_filter_period_supports_non_consecutive_months(spark):
    keys = [20250228, 20250229, 20250301, 20251130, 20251131, 20241130]
    lines = spark.createDataFrame([(key,) for key in keys], "date_key int")
    assert collect_rows(filter_period(lines, [2025], [11, 2])) == [
        (20250228, 2025, 2, 28),
        (20251130, 2025, 11, 30),
    ]


def test_date_dimension_includes_start_and_end_dates(spark):
    days = build_date_dimension(spark, date(2024, 2, 28), date(2024, 3, 1))
    assert collect_rows(
        days, "date_key", "month_name", "year_month", "is_month_end"
    ) == [
        (20240228, "February", "2024-02", 0),
        (20240229, "February", "2024-02", 1),
        (20240301, "March", "2024-03", 0),
    ]
    with pytest.raises(ValueError, match="before it starts"):
        build_date_dimension(spark, date(2024, 3, 1), date(2024, 2, 28))


def test_running_totals_accumulate_across_partitions(spark, many_slices):
    rng = random.Random(2)
    groups = [rng.choice([0, 0, rng.randint(1, 30)]) for _ in range(3000)]
    rows = [(group, key, rng.randint(-9, 9)) for key, group in enumerate(groups)]
    expected = []
    for group in range(31):
        group_rows = [row for row in reversed(rows) if row[0] == group]
        sums = list(accumulate(amount for *_, amount in group_rows))
        expected += [
            (*row, running_sum, sums[-1]) for row, running_sum in zip(group_rows, sums)
        ]
    df = spark.createDataFrame(rows, "grp int, key int, amount int")
    result = running_totals(
        df, [F.desc("key")], {"so_far": "amount"}, {"net": "amount"}, ["grp"]
    )
    assert_same_rows(result.collect(), expected)


def test_missing_month_ends_consecutive_run(spark):
    cells = [(1, 1), (1, 2), (1, 4), (1, 5), (1, 6), (2, 7)]
    runs = consecutive_month_runs(
        spark.createDataFrame(cells, "id int, month int"), ["id"]
    )
    assert_same_rows(runs.collect(), [(1, 1, 2, 2), (1, 4, 6, 3), (2, 7, 7, 1)])


@pytest.mark.parametrize("max_values", [10, 10**6])
def test_medians_are_exact_regardless_of_in_memory_limit(
    spark, many_slices, max_values
):
    rng = random.Random(3)
    groups = {
        "even": [rng.lognormvariate(0, 5) for _ in range(60_000)],
        "odd": [rng.gauss(0, 1) for _ in range(5001)],
        "tied in the middle": [
            rng.choice([-100.0, rng.uniform(-900, 900)]) for _ in range(8000)
        ],
        "tied up to the middle": [0.0] * 3000 + [1 + rng.random() for _ in range(3000)],
        "tied from the middle": [5.0] * 3000 + [rng.random() for _ in range(3000)],
        "single": [7.0],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    df = spark.createDataFrame([*rows, ("no values", None)], "name string, x double")
    result = exact_medians_by_group(df, "name", "x", max_values=max_values)
    assert result == {
        name: statistics.median(values) for name, values in groups.items()
    }


def reference_hierarchy_rollup(parents: dict) -> list[tuple]:
    """Compute each node's depth, subtree size and subtree sum of IDs by traversing ancestors."""
    depths, subtrees = {}, defaultdict(list)
    for start in parents:
        visited, node = set(), start
        while node in parents and node not in visited:
            visited.add(node)
            subtrees[node].append(start)
            node = parents[node]
        depths[start] = None if node in parents else len(visited) - 1
    return [
        (node, depths[node], len(subtrees[node]), sum(subtrees[node]))
        for node in parents
    ]


def random_parents(seed: int) -> dict:
    rng = random.Random(seed)
    return {
        node: rng.choice([None, -1, *rng.sample(range(300), 80)]) for node in range(300)
    }


@pytest.mark.parametrize(
    "parents",
    [
        {node: node - 1 for node in range(700)},
        {node: (node + 1) % 37 for node in range(37)},
        {node: (node + 1) % 8 if node < 8 else node - 1 for node in range(50)},
        {1: 1, 2: None, **{node: node - 1 for node in range(3, 40)}},
        random_parents(4),
        random_parents(5),
    ],
    ids=[
        "deep chain",
        "long loop",
        "loop with a tail",
        "own parent",
        "random",
        "random again",
    ],
)
def test_subtree_totals_count_each_node_once(spark, parents):
    rows = [(node, parent, 1, node) for node, parent in parents.items()]
    nodes = spark.createDataFrame(rows, "id long, parent_id long, n long, amount long")
    assert_same_rows(
        compute_subtree_totals(nodes, ["n", "amount"]).collect(),
        reference_hierarchy_rollup(parents),
    )


def test_weight_intervals_are_contiguous(spark):
    weights = spark.createDataFrame(
        [(3, 0), (1, 38), (4, 20), (2, 42)], "id int, weight long"
    )
    assert_same_rows(
        collect_rows(
            build_weight_intervals(weights, ["id"]),
            "id",
            "lower_bound",
            "upper_bound",
            "total",
        ),
        [(1, 0, 38, 100), (2, 38, 80, 100), (3, 80, 80, 100), (4, 80, 100, 100)],
    )


def test_assigns_one_member_per_row_with_skewed_weights(spark, many_slices):
    weights = spark.range(30_000).selectExpr(
        "id AS member", "if(id = 0, 90000L, 1L) AS weight"
    )
    assigned = weighted_assign(
        spark.range(5000), weights, "id", "member", seed=7
    ).collect()
    assert sorted(row.id for row in assigned) == list(range(5000))
    assert all(row.member == max(row.draw - 89_999, 0) for row in assigned)


def test_duplicates_reference_earliest_line_in_skewed_groups(spark):
    rng = random.Random(6)
    values = [None, 1, 1, 1, 1, 1, *range(2, 9)]
    rows = [
        (key, rng.randint(0, 3), rng.choice(values), rng.choice(values))
        for key in range(4000)
    ]
    rows += [(4000, 0, None, 77), (4001, 0, 77, None)]
    first_keys = {}
    for key, _, *content in sorted(rows, key=lambda row: (row[1], row[0])):
        first_keys.setdefault(tuple(content), key)
    expected = [
        (key, first_keys[a, b], a, b)
        for key, _, a, b in rows
        if first_keys[a, b] != key
    ]
    lines = spark.createDataFrame(rows, "key long, posted_at int, a int, b int")
    assert_same_rows(find_duplicate_lines(lines, "key", ["a", "b"]).collect(), expected)


@pytest.mark.parametrize("n_others", [0, 2000], ids=["hot", "rare"])
def test_duplicate_detection_handles_null_and_repeated_keys(spark, n_others):
    rows = [(1, 5, None, None), (2, None, None, None), (3, 1, 7, None), (4, 1, None, 7)]
    rows += [(5, 1, 1, 1), (5, 1, 1, 1), (6, 2, 1, 1), (6, 2, 1, 1), (None, 3, 1, 1)]
    rows += [
        (None, 1, 2, 2),
        (7, 2, 2, 2),
        *((n, 0, n, n) for n in range(10, 10 + n_others)),
    ]
    lines = spark.createDataFrame(rows, "key long, posted_at int, a int, b int")
    expected = [(1, 2, None, None), (6, 5, 1, 1), (6, 5, 1, 1)]
    assert_same_rows(find_duplicate_lines(lines, "key", ["a", "b"]).collect(), expected)


def test_constraint_violations_are_counted(spark):
    rows = [(1, 1, "a"), (1, 9, None), (1, 9, ""), (2, None, None)]
    tables = {
        "lines": spark.createDataFrame(rows, "id long, owner long, note string"),
        "owners": spark.createDataFrame([(1,), (2,)], "owner long"),
    }
    constraints = [
        unique("lines", "primary_key", "id"),
        unique("lines", "one_per_owner", "id", "owner"),
        not_null("lines", "owner", "note"),
        foreign_key("lines", "owner", "owners"),
        unique("owners", "primary_key", "owner"),
    ]
    assert_same_rows(
        count_violations(tables, constraints).collect(),
        [
            ("lines", "primary_key", 2),
            ("lines", "one_per_owner", 1),
            ("lines", "not_null", 2),
            ("lines", "foreign_key:owner", 2),
            ("owners", "primary_key", 0),
        ],
    )


def test_apply_changes_upserts_and_deletes(spark):
    target = spark.createDataFrame(
        [(1, "a"), (2, "b"), (3, "c")], "id int, text string"
    )
    changes = spark.createDataFrame(
        [(2, "B", None), (3, None, True), (4, "d", False), (5, None, True)],
        "id int, text string, gone boolean",
    )
    merged = apply_changes(target, changes, "id", deleted_when="gone")
    assert Counter(collect_rows(merged)) == Counter([(1, "a"), (2, "B"), (4, "d")])


def test_row_comparison_counts_duplicates_and_distinguishes_null_from_empty_string(
    spark,
):
    def make_df(*values):
        return spark.createDataFrame([(value,) for value in values], "text string")

    assert have_same_rows(make_df("a", None), make_df(None, "a"))
    assert not have_same_rows(make_df("a", "a"), make_df("a"))
    assert not have_same_rows(make_df(""), make_df(None))
