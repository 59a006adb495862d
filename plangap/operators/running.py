"""Running totals over groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plangap.sources.workspace import checkpoint_reliably


def running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    running: Mapping[str, str],
    totals: Mapping[str, str] | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add running totals (including the current row) and group totals.

    A plain window would sort each group in a single task. Instead, rows are range-partitioned
    and summed within each partition. Groups that span partitions are then offset by their
    subtotals from the other partitions.

    Args:
        order_by: Sort columns, which must not produce ties within a group.
        running: Maps each running total's column name to the non-null expression to sum.
        totals: Maps each group total's column name to the non-null expression to sum.
        by: Non-null grouping columns.
    """
    exprs = {**running, **(totals or {})}
    partitioned = df.repartitionByRange(*by, *order_by)
    # Range boundaries are sampled, so checkpoint to give both reads below the same partitioning.
    checkpointed = checkpoint_reliably(
        partitioned.withColumn("_slice", F.spark_partition_id())
    )
    partition_cols = [*by, "_slice"]

    window = Window.partitionBy(*partition_cols).orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    local_sums = {
        name: F.expr(f"sum({expr})").over(
            running_window if name in running else full_window
        )
        for name, expr in exprs.items()
    }
    subtotals = checkpointed.groupBy(*partition_cols).agg(
        *(F.expr(f"sum({expr}) AS {name}") for name, expr in exprs.items())
    )
    return (
        checkpointed.withColumns(local_sums)
        .join(
            F.broadcast(_carried(subtotals, by, running, totals or {})),
            partition_cols,
            "left",
        )
        .withColumns(
            {name: F.expr(f"{name} + coalesce(_carried.{name}, 0)") for name in exprs}
        )
        .drop("_slice", "_carried")
    )


def _carried(
    subtotals: DataFrame,
    by: Sequence[str],
    running: Mapping[str, str],
    totals: Mapping[str, str],
) -> DataFrame:
    """Compute per-partition offsets for groups that span multiple partitions.

    Only a partition's first and last groups can do so, giving at most two rows per partition.
    """
    window = Window.partitionBy(*by).orderBy("_slice")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = F.struct(
        *(F.sum(name).over(preceding_window).alias(name) for name in running),
        *((F.sum(name).over(full_window) - F.col(name)).alias(name) for name in totals),
    )
    return (
        subtotals.withColumns(
            {"_carried": offsets, "_pieces": F.count("*").over(full_window)}
        )
        .filter("_pieces > 1")
        .select(*by, "_slice", "_carried")
    )
