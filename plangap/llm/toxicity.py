"""Toxicity scoring with a convolutional classifier and per-language thresholds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plangap.llm.convolution import fit_classifier
from plangap.llm.rows import ROW_KEY, select_keyed_texts
from plangap.llm.tasks import map_texts
from plangap.llm.training import (
    find_min_cost_thresholds,
    draw_sample,
    exclude_sampled_texts,
)
from plangap.operators.lookup import skew_aware_join
from plangap.sources.workspace import stage

_MIN_THRESHOLD = 0.05


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    default_threshold: float = 0.3,
    false_negative_cost: float = 2.0,
    max_rows: int = 6000,
    max_bytes: int = 16 * 2**20,
) -> DataFrame:
    """Score each input row, returning doc_id, text_hash, `score`, `threshold` and `rejected`.

    `labels` has doc_id and `toxic` (0 or 1) for a subset of documents. The model is trained on a
    sample of those, capped at `max_rows` texts and `max_bytes`. Scores depend only on the text.
    Each `lang` gets the threshold that minimises cost on its held-out labelled rows, where a false
    negative costs `false_negative_cost` times as much as a false positive. Languages with few such
    rows keep `default_threshold`. A row is rejected if its score is at least its threshold.

    Texts are never truncated. A text that is null, empty or has no words scores 0, as do all texts
    if either class is missing from the sample. A null language is treated as a separate language.
    Null labels are ignored, and an id with conflicting labels counts as toxic. Duplicate rows and
    null ids are scored normally, but texts are deduplicated for training. Empty input produces no
    rows. Other columns are ignored.
    """
    doc_labels = labels.filter("doc_id IS NOT NULL AND int(toxic) IN (0, 1)")
    doc_labels = stage(
        doc_labels.groupBy("doc_id").agg(F.expr("max(int(toxic)) AS label"))
    )
    texts = select_keyed_texts(docs, F.coalesce("lang", F.lit("")).alias("lang"))
    text_sizes = stage(texts.select(*ROW_KEY, F.octet_length("text").alias("n_bytes")))
    labelled = text_sizes.filter("n_bytes > 0").join(doc_labels, "doc_id")
    sample = draw_sample(docs, labelled, max_rows, max_bytes)
    toxic_prior = sample.population.get(1, 0) / max(sum(sample.population.values()), 1)
    model = fit_classifier(sample.texts, sample.labels, toxic_prior)

    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    scored = stage(
        map_texts(texts, lambda text: (model_bc.value.score(text),), "score double")
    )
    holdout = exclude_sampled_texts(scored, sample).join(doc_labels, "doc_id")
    holdout = holdout.withColumn(
        "cost", F.expr(f"if(label = 1, -{false_negative_cost}D, 1D)")
    )
    thresholds = stage(
        find_min_cost_thresholds(holdout, ["lang"], default_threshold, _MIN_THRESHOLD)
    )
    return (
        skew_aware_join(scored, thresholds, ["lang"], "doc_id", "left")
        .fillna({"threshold": default_threshold})
        .selectExpr(*ROW_KEY, "score", "threshold", "score >= threshold AS rejected")
    )
