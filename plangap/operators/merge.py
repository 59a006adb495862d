"""Apply upserts and deletes to a table, and compare tables for equality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plangap.operators.align import union_by_name


def apply_changes(
    target: DataFrame, changes: DataFrame, key: str, deleted_when: str = "false"
) -> DataFrame:
    """Apply upserts and deletes. `changes` must have one row per key and all target columns.

    The target is joined only to the changed keys, so it is not shuffled if they can be broadcast.
    """
    unchanged = target.join(changes.select(key), key, "left_anti")
    upserts = changes.filter(f"({deleted_when}) IS NOT TRUE").selectExpr(
        *target.columns
    )
    return upserts.unionByName(unchanged)


def merge_changes(
    target: DataFrame, changes: DataFrame, key: str, deleted_when: str = "false"
) -> DataFrame:
    """Like `apply_changes`, but also return each row's `origin` and `previous` values.

    `origin` is 'kept', 'updated' or 'inserted'. Uses a single full outer join, so the target is
    read and shuffled once regardless of the number of changes.
    """
    value_cols = [name for name in target.columns if name != key]
    payload = f"struct({', '.join(value_cols)})"
    changed = changes.selectExpr(
        key, f"{payload} AS change", f"{deleted_when} AS is_deleted"
    )
    return (
        target.selectExpr(key, f"{payload} AS previous")
        .join(changed, key, "full")
        .filter("is_deleted IS NOT TRUE")
        .withColumns(
            {name: F.expr(f"coalesce(change, previous).{name}") for name in value_cols}
        )
        .selectExpr(
            *target.columns,
            "if(change IS NULL, 'kept', if(previous IS NULL, 'inserted', 'updated')) AS origin",
            "previous",
        )
    )


def have_same_rows(left: DataFrame, right: DataFrame) -> bool:
    """Check whether two DataFrames contain the same rows, including duplicate counts."""
    signed = union_by_name(
        [left.withColumn("_sign", F.lit(1)), right.withColumn("_sign", F.lit(-1))]
    )
    count_diffs = signed.groupBy(*left.columns).agg(F.expr("sum(_sign) AS _surplus"))
    return count_diffs.filter("_surplus != 0").isEmpty()
