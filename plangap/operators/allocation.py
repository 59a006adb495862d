"""Reproducible random assignment of rows to members, in proportion to integer weights."""

from collections.abc import Hashable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plangap.operators.running import running_totals
from plangap.sources.workspace import stage

_BINS_PER_CHUNK = 10_000

# A group's total weight, and a bin width that yields roughly one bin per member.
_SCALE_SQL = (
    "named_struct('total', sum(weight), 'width', sum(weight) div count(*)) AS _scale"
)


def build_weight_intervals(
    weights: DataFrame, order_by: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Build cumulative `weight` intervals [`lower_bound`, `upper_bound`) within each group.

    The intervals span 0 to the group's `total`. A zero weight produces an empty interval.
    """
    cumulative = running_totals(
        weights, order_by, {"upper_bound": "weight"}, {"total": "weight"}, by
    )
    return cumulative.withColumn("lower_bound", F.expr("upper_bound - weight"))


def weighted_assign(
    df: DataFrame, weights: DataFrame, key: str, member: str, seed: int
) -> DataFrame:
    """Add a pseudorandom `draw` to each row, and the `member` whose weight interval contains it.

    `weights` has one row per member. The draw is a hash of the seed and the row's `key`, so it
    is stable across partitioning and task retries. Both columns are null if no weight is positive.
    """
    return _assign(df, weights, key, member, seed, by=[])


def weighted_assign_grouped(
    df: DataFrame,
    weights: DataFrame,
    by: str,
    groups: Sequence[Hashable],
    key: str,
    member: str,
    seed: int,
) -> DataFrame:
    """Like `weighted_assign`, with separate weights for each of the `groups` in column `by`."""
    return _assign(
        df, weights.filter(F.col(by).isin(*groups)), key, member, seed, by=[by]
    )


def _assign(
    df: DataFrame, weights: DataFrame, key: str, member: str, seed: int, by: list[str]
) -> DataFrame:
    """Range-join draws to weight intervals using equal-width bins.

    Binning turns this into an equi-join with two candidate intervals per draw on average.
    Draws are uniform over the bins, so skewed weights do not skew the join. Rows with a null
    draw are spread across negative bins, which never match.
    """
    weights = weights.filter("weight > 0")
    scales = weights.groupBy(*by).agg(F.expr(_SCALE_SQL))

    def with_scale(input_df: DataFrame) -> DataFrame:
        if by:
            # Safe to broadcast: one row per group listed by the caller.
            return input_df.join(F.broadcast(scales), by, "left")
        return input_df.withColumn("_scale", scales.scalar())

    bins = stage(
        _explode_bins(
            with_scale(build_weight_intervals(weights, [member], by)), [*by, member]
        )
    )
    key_hash = f"xxhash64(bigint({seed}), {key})"
    draws = (
        with_scale(df)
        .withColumn("draw", F.expr(f"pmod({key_hash}, _scale.total)"))
        .withColumn(
            "_bin", F.expr(f"coalesce(draw div _scale.width, -1 - ({key_hash} >>> 1))")
        )
    )
    same_bin = [draws[name] == bins[name] for name in (*by, "_bin")]
    in_interval = F.expr("lower_bound <= draw AND draw < upper_bound")
    assigned = draws.join(bins, [*same_bin, in_interval], "left")
    return assigned.select(*(draws[name] for name in df.columns), "draw", member)


def _explode_bins(intervals: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Explode each interval into one row per overlapping bin, in chunks to limit array size."""
    first_bin = "lower_bound div _scale.width"
    last_bin = "(upper_bound - 1) div _scale.width"
    chunks = F.expr(f"explode(sequence({first_bin}, {last_bin}, {_BINS_PER_CHUNK}))")
    return intervals.withColumn("_chunk", chunks).selectExpr(
        *keep_cols,
        "lower_bound",
        "upper_bound",
        f"explode(sequence(_chunk, least(_chunk + {_BINS_PER_CHUNK - 1}, {last_bin}))) AS _bin",
    )
