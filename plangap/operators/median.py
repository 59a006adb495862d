"""Exact medians for groups that are too large for a single task.

Spark's `median` holds every distinct value of a group in memory. Clamping values to a bracket
(lower and upper bounds around the median) preserves the median while reducing cardinality. A
quantile sketch narrows the bracket by a factor of a few hundred per pass, until the values inside
it are known to fit in memory.
"""

import math
from collections.abc import Hashable

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from plangap.operators.running import running_totals

MAX_VALUES_IN_MEMORY = 200_000

_GRID_STEPS = 1000
_SKETCH_ACCURACY = 10 * _GRID_STEPS
_UNBOUNDED = (-math.inf, math.inf)

Bracket = tuple[float, float]


def exact_medians_by_group(
    df: DataFrame,
    by: str,
    value_col: str,
    n_rows: int | None = None,
    max_values: int = MAX_VALUES_IN_MEMORY,
) -> dict[Hashable, float]:
    """Return the median of `value_col` for a small number of groups, such as months or areas.

    Nulls are ignored, and even-sized groups average their two middle values. `df` is scanned once
    per pass, so stage it first. `n_rows` is an optional upper bound on group size; if it is at
    most `max_values`, the bracketing passes are skipped.
    """
    values = df.selectExpr(f"{by} AS member", f"double({value_col}) AS value")
    values = values.filter("value IS NOT NULL")
    if n_rows is None or n_rows > max_values:
        values = _with_brackets(values, _find_median_brackets(values, max_values))
        values = values.withColumn("value", F.expr("least(greatest(value, low), high)"))
    return dict(values.groupBy("member").agg(F.expr("median(value)")).collect())


def ranked_medians(
    df: DataFrame, by: str, value_col: str, tiebreaker: str
) -> DataFrame:
    """Return `by` and the `median` of `value_col`, for any number of groups of any size.

    Sorts all rows. All three columns must be non-null, and `tiebreaker` unique within each group.
    """
    values = df.selectExpr(by, tiebreaker, f"double({value_col}) AS value")
    ranked = running_totals(
        values, ["value", tiebreaker], {"nth": "1"}, {"n": "1"}, by=[by]
    )
    middle_rows = ranked.filter("2 * nth BETWEEN n AND n + 2")
    return middle_rows.groupBy(by).agg(F.expr("avg(value) AS median"))


def _find_median_brackets(
    values: DataFrame, max_values: int
) -> dict[Hashable, Bracket]:
    """Find a bracket around each group's median with at most `max_values` strictly inside."""
    inner_value = "if(value > low AND value < high, value, NULL)"
    grid = ", ".join(f"{step / _GRID_STEPS}D" for step in range(_GRID_STEPS + 1))
    measures = (
        F.expr("count(*) AS n"),
        F.expr("count_if(value <= low) AS n_below"),
        F.expr(f"count({inner_value}) AS n_inside"),
        F.expr(
            f"percentile_approx({inner_value}, array({grid}), {_SKETCH_ACCURACY}) AS quantiles"
        ),
    )
    brackets: dict[Hashable, Bracket] = {}
    while True:
        sketches = (
            _with_brackets(values, brackets).groupBy("member").agg(*measures).collect()
        )
        narrowed = brackets | {
            sketch.member: _narrow_bracket(
                brackets.get(sketch.member, _UNBOUNDED), sketch
            )
            for sketch in sketches
            if sketch.n_inside > max_values
        }
        if narrowed == brackets:
            return brackets
        brackets = narrowed


def _narrow_bracket(bracket: Bracket, sketch: Row) -> Bracket:
    """Narrow a bracket to the closest quantiles bounding the median, allowing for sketch error."""
    median_rank = (sketch.n + 1) / 2 - sketch.n_below
    low_idx = math.floor(_GRID_STEPS * (median_rank - 2) / sketch.n_inside) - 1
    high_idx = math.ceil(_GRID_STEPS * (median_rank + 2) / sketch.n_inside) + 1
    low = sketch.quantiles[min(low_idx, _GRID_STEPS)] if low_idx >= 0 else bracket[0]
    high = sketch.quantiles[max(high_idx, 0)] if high_idx <= _GRID_STEPS else bracket[1]
    return low, high


def _with_brackets(values: DataFrame, brackets: dict[Hashable, Bracket]) -> DataFrame:
    low, high = (F.lit(bound) for bound in _UNBOUNDED)
    for group, (group_low, group_high) in brackets.items():
        in_group = F.col("member").eqNullSafe(group)
        low = F.when(in_group, group_low).otherwise(low)
        high = F.when(in_group, group_high).otherwise(high)
    return values.withColumns({"low": low, "high": high})
