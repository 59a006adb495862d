"""Deduplication and top-k selection that reduce skewed groups before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by `key_cols`, keeping the row with the greatest `order_by` values."""
    payload = ", ".join(name for name in df.columns if name not in key_cols)
    latest = F.expr(
        f"max_by(struct({payload}), struct({', '.join(order_by)})) AS latest"
    )
    output_cols = (
        name if name in key_cols else f"latest.{name}" for name in df.columns
    )
    return df.groupBy(*key_cols).agg(latest).selectExpr(*output_cols)


def top_k_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top `k` rows per group, with a 1-based `position` column.

    Spark applies the limit in each task both before and after the shuffle (for `k` up to
    `spark.sql.optimizer.windowGroupLimitThreshold`), so no task receives an entire group.
    """
    position = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("position", position).filter(f"position <= {k}")


def top_k(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the global top `k` rows with their `position`. Only those go to a single partition."""
    position = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).withColumn("position", position)
