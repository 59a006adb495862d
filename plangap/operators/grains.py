"""Aggregate at multiple grains in one pass using grouping sets."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REGION_GRAINS = {
    "total": (),
    "region": ("region_id",),
    "month": ("month",),
    "region_month": ("region_id", "month"),
}


def aggregate_by_grains(
    df: DataFrame, grains: Mapping[str, Sequence[str]], *measures: Column
) -> DataFrame:
    """Aggregate `measures` for each named grouping set.

    The `grain` column holds the set's name, and columns outside that set are null. Each input
    row is processed once per grain, so pre-aggregate large tables to the finest grain.
    """
    columns = list(
        dict.fromkeys(column for grain in grains.values() for column in grain)
    )
    cases = " ".join(
        f"WHEN {_grouping_id(grain, columns)} THEN '{name}'"
        for name, grain in grains.items()
    )
    label = F.expr(f"CASE grouping_id() {cases} END AS grain")
    grouped = df.groupingSets([list(grain) for grain in grains.values()], *columns)
    return grouped.agg(label, *measures).selectExpr("grain", "* EXCEPT (grain)")


def _grouping_id(grain: Sequence[str], columns: Sequence[str]) -> int:
    """Compute Spark's `grouping_id` bitmask: one bit per column, set if it is rolled up."""
    return sum(
        1 << bit for bit, column in enumerate(reversed(columns)) if column not in grain
    )
