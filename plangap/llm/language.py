"""Language identification using averaged subword embeddings and a linear softmax classifier.

The model follows Joulin et al., "Bag of tricks for efficient text classification" (2017).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plangap.llm.characters import to_letter_codes, split_passages
from plangap.llm.rows import ROW_KEY, select_keyed_texts
from plangap.llm.tasks import map_texts
from plangap.llm.training import (
    find_min_cost_thresholds,
    draw_sample,
    exclude_sampled_texts,
)
from plangap.sources.workspace import stage

UNDETERMINED = "und"

_BUCKET_BITS = 17
_DIMENSIONS = 16
_LONGEST_SUBWORD = 4
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

_STEPS_PER_LANGUAGE = 2500
_SNIPPET_CHARS = (12, 240)
_EMBEDDING_LEARNING_RATE = 150.0
_OUTPUT_LEARNING_RATE = 0.005


@dataclass(frozen=True)
class LanguageModel:
    """An embedding per hash bucket, and output weights mapping their average to language logits.

    There is no bias and unseen buckets are zero, so an unknown script favours no language.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray

    def predict(self, text: str) -> tuple[str, float]:
        """Return the full text's top language and probability, or ('und', 0) if it has no letters."""
        table, weights = self._narrowest
        total, n_subwords = np.zeros(table.shape[1]), 0
        for buckets in map(subword_buckets, split_passages(text)):
            total += np.ones(len(buckets), np.float32) @ table.take(buckets, axis=0)
            n_subwords += len(buckets)
        if not n_subwords or not self.languages:
            return UNDETERMINED, 0.0
        probabilities = _softmax(total / n_subwords @ weights)
        return self.languages[probabilities.argmax()], float(probabilities.max())

    @cached_property
    def _narrowest(self) -> tuple[np.ndarray, np.ndarray]:
        """Return both linear layers, premultiplied when having few languages makes that cheaper."""
        if 0 < len(self.languages) < _DIMENSIONS:
            return self.embeddings @ self.weights, np.eye(len(self.languages))
        return self.embeddings, self.weights


def subword_buckets(text: str) -> np.ndarray:
    """Return the hash buckets of each word's character n-grams (n <= 4), including boundaries."""
    codes = to_letter_codes(text)
    is_letter = codes != 0
    hashes = (codes + 1) * _HASH_MULTIPLIER
    subword_hashes = [hashes.compress(is_letter)]
    is_subword = is_letter[:-1] | is_letter[1:]
    for offset in range(1, _LONGEST_SUBWORD):
        hashes = (
            (hashes[:-1] ^ (hashes[:-1] >> 15)) + codes[offset:]
        ) * _HASH_MULTIPLIER
        subword_hashes.append(hashes.compress(is_subword))
        is_subword = is_subword[:-1] & is_letter[offset:-1]
    return np.concatenate(subword_hashes) >> (32 - _BUCKET_BITS)


def fit_language_model(
    texts: Sequence[str], labels: Sequence[str], seed: int = 0
) -> LanguageModel:
    """Fit by stochastic gradient descent.

    Each step trains on a random snippet of a text, so the model also handles short texts.
    """
    rng = np.random.default_rng(seed)
    languages = tuple(sorted(set(labels)))
    embeddings = np.zeros((2**_BUCKET_BITS, _DIMENSIONS), np.float32)
    weights = rng.normal(0, _DIMENSIONS**-0.5, (_DIMENSIONS, len(languages))).astype(
        np.float32
    )

    n_steps = _STEPS_PER_LANGUAGE * len(languages)
    lengths = np.exp(rng.uniform(*np.log(_SNIPPET_CHARS), n_steps)).astype(int).tolist()
    for step, (index_frac, start_frac) in enumerate(rng.random((n_steps, 2)).tolist()):
        text = texts[int(index_frac * len(texts))]
        label = labels[int(index_frac * len(texts))]
        start = int(start_frac * max(len(text) - lengths[step] + 1, 1))
        subwords = subword_buckets(text[start : start + lengths[step]])
        buckets, counts = np.unique(subwords, return_counts=True)
        frequencies = counts.astype(np.float32) / max(len(subwords), 1)

        mean_embedding = frequencies @ embeddings[buckets]
        error = _softmax(mean_embedding @ weights)
        error[languages.index(label)] -= 1
        error *= 1 - step / n_steps
        embeddings[buckets] -= _EMBEDDING_LEARNING_RATE * np.outer(
            frequencies, weights @ error
        )
        weights -= _OUTPUT_LEARNING_RATE * np.outer(mean_embedding, error)
    return LanguageModel(languages, embeddings, weights)


def identify_languages(
    docs: DataFrame,
    known_language: Column | str = "lang",
    min_score: float = 0.5,
    error_cost: float = 1.0,
    max_rows: int = 4000,
    max_bytes: int = 16 * 2**20,
) -> DataFrame:
    """Return doc_id, text_hash, lang_pred, score, threshold and `rejected` for each input row.

    The model is fitted on a sample of the rows whose `known_language` is not null, capped at
    `max_rows` texts and `max_bytes`. Predictions depend only on the text. The threshold is
    calibrated on the held-out labelled rows: it is the value of at least `min_score` that minimises
    cost, where accepting a wrong prediction costs `error_cost` times as much as rejecting a correct
    one. Rows scoring below it are rejected. By default the threshold therefore rises only past
    scores whose predictions are mostly wrong, which keeps short texts and those that quote another
    language.

    Texts are never truncated. A text that is null, empty or has no letters gets 'und' with a score
    of 0 and is rejected, as is every text if no rows are labelled. Ties are broken alphabetically
    by language. Duplicate rows and null ids are scored normally, and duplicate texts are used only
    once for training. An empty table produces no rows. Other columns are ignored.
    """
    label = F.col(known_language) if isinstance(known_language, str) else known_language
    texts = select_keyed_texts(docs, label.alias("label"))
    sizes = texts.select(*ROW_KEY, "label", F.octet_length("text").alias("n_bytes"))
    labelled = stage(sizes).filter("label IS NOT NULL AND n_bytes > 0")
    sample = draw_sample(docs, labelled, max_rows, max_bytes)
    model = fit_language_model(sample.texts.to_pylist(), sample.labels)

    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    output_schema = "lang_pred string, score double"
    scored = stage(
        map_texts(
            texts, lambda text: broadcast_model.value.predict(text), output_schema
        )
    )
    holdout = exclude_sampled_texts(scored, sample).filter(
        "label IS NOT NULL AND score > 0"
    )
    holdout = holdout.withColumn(
        "cost", F.expr(f"if(lang_pred = label, -1D, {error_cost}D)")
    )
    threshold = (
        find_min_cost_thresholds(holdout, [], min_score, min_score).first().threshold
    )
    return scored.drop("label").withColumns(
        {
            "threshold": F.lit(threshold),
            "rejected": F.expr(f"score = 0 OR score < {threshold}D"),
        }
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max())
    return exp_logits / exp_logits.sum()
