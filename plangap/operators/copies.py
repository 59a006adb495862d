"""Detect duplicate transaction lines by content."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plangap.operators.lookup import hot_key_condition

_SALT_BUCKETS = 4096


def find_duplicate_lines(
    lines: DataFrame, key: str, content_cols: Sequence[str]
) -> DataFrame:
    """Return `key`, `original_id` and `content_cols` for each duplicate line.

    `original_id` identifies the line with the same content and the earliest `posted_at`, with
    ties broken by the lowest key. Content comparison is null-safe.

    Lines are shuffled once, by content. A frequency sketch detects heavily duplicated postings.
    These hot keys are salted across tasks, and their originals are found by a separate
    aggregation that combines map-side before the shuffle.
    """
    fingerprint = F.xxhash64(*content_cols)
    lines = lines.select(
        key, "posted_at", *content_cols, fingerprint.alias("fingerprint")
    )
    is_hot = hot_key_condition(lines, ["fingerprint"])
    # Omit a constant salt: Spark would prune it from the window keys only, adding a second shuffle.
    partition_cols = content_cols if is_hot == "false" else [*content_cols, "salt"]
    original_id_sql = f"""first({key}) OVER (PARTITION BY fingerprint, {", ".join(partition_cols)}
        ORDER BY posted_at, {key} ROWS UNBOUNDED PRECEDING)"""
    matched = (
        lines.withColumn(
            "salt", F.expr(f"if({is_hot}, pmod(hash({key}), {_SALT_BUCKETS}), 0)")
        )
        .drop("fingerprint")
        .repartition(*partition_cols)
        # The hash speeds up the sort but does not compress, so recompute it after the shuffle.
        .withColumn("fingerprint", fingerprint)
        .withColumn("original_id", F.expr(original_id_sql))
    )
    if is_hot != "false":
        earliest_id = F.expr(f"min(struct(posted_at, {key})).{key} AS earliest_id")
        hot_content = F.struct(*content_cols).alias("hot_content")
        hot_originals = lines.filter(is_hot).groupBy(hot_content).agg(earliest_id)
        same_content = F.struct(*content_cols) == F.col("hot_content")
        matched = matched.join(F.broadcast(hot_originals), same_content, "left")
        matched = matched.withColumn(
            "original_id", F.coalesce("earliest_id", "original_id")
        )
    return matched.filter(f"{key} != original_id").select(
        key, "original_id", *content_cols
    )
