"""Shared classifier helpers: bounded training samples and threshold tuning on held-out rows."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plangap.llm.rows import ROW_KEY, semi_join_documents, sanitised_text

_SCORE_BINS = 200

# Hold out one in this many texts from training, so that threshold tuning always has unseen rows.
_HOLDOUT_ONE_IN = 10


@dataclass(frozen=True)
class Sample:
    """Training texts with their labels and source row keys, plus population counts per label."""

    texts: pa.ChunkedArray
    labels: list
    keys: DataFrame
    population: Mapping


def draw_sample(
    docs: DataFrame, labelled: DataFrame, max_rows: int, max_bytes: int
) -> Sample:
    """Sample and collect up to `max_rows` distinct, untruncated texts within `max_bytes` in total.

    `labelled` is a materialised table of doc_id, text_hash, n_bytes and a non-null `label`.
    Sampling is by text hash, so it is independent of row order and partitioning. Classes are
    balanced as far as their row counts allow.
    """
    population = dict(labelled.groupBy("label").count().collect())
    class_sizes = F.create_map(
        *(F.lit(item) for pair in population.items() for item in pair)
    )
    class_size = class_sizes[F.col("label")] if population else F.lit(1)
    candidates = (
        labelled.filter(
            f"pmod(text_hash, {_HOLDOUT_ONE_IN}) > 0 AND n_bytes <= {max_bytes}"
        )
        .groupBy("text_hash", "n_bytes")
        .agg(F.min("doc_id").alias("doc_id"), F.max("label").alias("label"))
        .orderBy(
            F.shiftrightunsigned("text_hash", 11).cast("double") * class_size,
            "text_hash",
        )
        .limit(max_rows)
        .toArrow()
    )
    sampled = candidates.filter(
        np.cumsum(candidates["n_bytes"].to_numpy()) <= max_bytes
    )
    keys = docs.sparkSession.createDataFrame(sampled.select(ROW_KEY))
    matched = semi_join_documents(docs, keys).select(
        F.xxhash64("text").alias("text_hash"), sanitised_text()
    )
    texts = matched.distinct().toArrow().sort_by("text_hash")["text"]
    return Sample(
        texts, sampled.sort_by("text_hash")["label"].to_pylist(), keys, population
    )


def exclude_sampled_texts(df: DataFrame, sample: Sample) -> DataFrame:
    """Return the rows whose text is not in the sample."""
    return df.join(
        F.broadcast(sample.keys.select("text_hash")), "text_hash", "left_anti"
    )


def find_min_cost_thresholds(
    scored: DataFrame, group_cols: list[str], default: float, floor: float
) -> DataFrame:
    """Return the `threshold` of at least `floor` that minimises each group's total cost.

    A row whose `score` is at least the threshold adds its `cost`, which is negative for a true
    positive. Deviation from `default` is penalised, so it takes several rows to move a threshold.
    """
    score_bin = F.expr(
        f"int(least(floor(score * {_SCORE_BINS}), {_SCORE_BINS - 1})) AS bin"
    )
    bin_costs = scored.groupBy(*group_cols, score_bin).agg(F.sum("cost").alias("cost"))
    threshold = f"cut / {_SCORE_BINS}"
    cost = (
        "aggregate(bins, 0D, (total, one) -> total + if(one.bin >= cut, one.cost, 0))"
    )
    candidates = f"""transform(
        sequence({round(floor * _SCORE_BINS)}, {_SCORE_BINS - 1}),
        cut -> struct({cost} + 5 * abs({threshold} - {default}D), {threshold} AS threshold))"""
    return (
        bin_costs.groupBy(*group_cols)
        .agg(F.expr("collect_list(struct(bin, cost)) AS bins"))
        .select(*group_cols, F.expr(f"array_min({candidates}).threshold AS threshold"))
    )
