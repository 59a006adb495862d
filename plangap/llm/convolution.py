"""A convolutional text classifier, based on Kim, "Convolutional neural networks for sentence
classification" (2014).

A word's vector is the sum of the hashed embeddings of the word and of its stems. Filters of several
widths are convolved with those vectors. Their activations are max-pooled globally, to detect
whether a pattern occurs, and max-pooled per segment and then averaged, to measure how often. Both
sets of features feed a logistic output unit.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from numpy.random import Generator

from plangap.llm.characters import to_letter_codes, split_passages

_BUCKET_BITS = 18
_DIMENSIONS = 8
_STEM_LETTERS = np.array([[4], [5], [7]])
_WIDTHS = (1, 2, 3)
_FILTERS_PER_WIDTH = 4
_POOL_WORDS = 64

_MIN_TEXTS_PER_TERM = 2
_PRIOR_TEXTS = 2.0
_EPOCHS = 2
_MIN_STEPS = 2000
_WORD_DROPOUT = 0.2
_LEARNING_RATES = {"embeddings": 0.02, "filters": 0.02, "output": 0.1}

_MAX_FILTER_WIDTH = max(_WIDTHS)
_FILTER_WIDTHS = np.repeat(_WIDTHS, _FILTERS_PER_WIDTH)

# All filters are stored at the maximum width; this mask selects the inputs that each one uses.
_FILTER_MASK = (
    np.arange(_MAX_FILTER_WIDTH * _DIMENSIONS) < _FILTER_WIDTHS[:, None] * _DIMENSIONS
)


@dataclass
class TextClassifier:
    """Model parameters. `owners` holds the hash of the single term assigned to each bucket.

    Any other term gets a zero embedding. Under max pooling, a single hash collision with a highly
    predictive term would otherwise determine the score of the whole text.
    """

    owners: np.ndarray
    embeddings: np.ndarray
    filters: np.ndarray
    filter_biases: np.ndarray
    output: np.ndarray
    output_bias: float

    def score(self, text: str) -> float:
        """Return the positive-class probability for the full text, or 0 if it has no words."""
        segment_maxima = [
            self._responses(self._windows(self.rows(terms))).max(axis=2)
            for terms in map(term_hashes, split_passages(text))
            if terms.size
        ]
        return (
            self._probability(_pool_activations(np.hstack(segment_maxima)))
            if segment_maxima
            else 0.0
        )

    def rows(self, terms: np.ndarray) -> np.ndarray:
        """Map term hashes to embedding row indices; out-of-vocabulary terms map to the zero row."""
        buckets = (terms >> (64 - _BUCKET_BITS)).astype(np.int32)
        return np.where(self.owners.take(buckets) == terms, buckets + 1, 0)

    def learn(self, rows: np.ndarray, label: int, rate: float) -> None:
        """Take one gradient step on the cross-entropy of one text, given its embedding `rows`."""
        windows = self._windows(rows)
        activations = self._responses(windows)
        segment_maxima = activations.max(axis=2)
        pooled = _pool_activations(segment_maxima)
        step = rate * (label - self._probability(pooled))
        if abs(step) < 1e-3:
            return

        n_filters, n_segments = segment_maxima.shape
        grad_maxima = np.repeat(
            self.output[n_filters:, None] / n_segments, n_segments, axis=1
        )
        grad_maxima[np.arange(n_filters), segment_maxima.argmax(axis=1)] += self.output[
            :n_filters
        ]
        grad_maxima *= step * (segment_maxima > 0)
        max_positions = activations.argmax(axis=2) + _POOL_WORDS * np.arange(n_segments)
        grad_words = grad_maxima[:, :, None, None] * self.filters.reshape(
            n_filters, 1, _MAX_FILTER_WIDTH, -1
        )
        selected_rows = _pad_rows(rows)[
            :, max_positions[:, :, None] + np.arange(_MAX_FILTER_WIDTH)
        ]

        self.output += _LEARNING_RATES["output"] * step * pooled
        self.output_bias += _LEARNING_RATES["output"] * step
        grad_filters = np.einsum("fs,fsi->fi", grad_maxima, windows[max_positions])
        self.filters += _LEARNING_RATES["filters"] * grad_filters * _FILTER_MASK
        self.filter_biases += _LEARNING_RATES["filters"] * grad_maxima.sum(axis=1)
        flat_indices = selected_rows[..., None] * _DIMENSIONS + np.arange(_DIMENSIONS)
        updates = np.broadcast_to(
            _LEARNING_RATES["embeddings"] * grad_words, flat_indices.shape
        )
        np.add.at(self.embeddings.ravel(), flat_indices.ravel(), updates.ravel())
        self.embeddings[0] = 0

    def _windows(self, rows: np.ndarray) -> np.ndarray:
        """Build sliding windows by concatenating each word's vector with those that follow it."""
        vectors = self.embeddings.take(_pad_rows(rows), axis=0).sum(axis=0)
        n_windows = len(vectors) - _MAX_FILTER_WIDTH + 1
        return np.hstack(
            [
                vectors[offset : offset + n_windows]
                for offset in range(_MAX_FILTER_WIDTH)
            ]
        )

    def _responses(self, windows: np.ndarray) -> np.ndarray:
        """Compute the filter activations, indexed by (filter, segment, word)."""
        activations = self.filters @ windows.T + self.filter_biases[:, None]
        return activations.reshape(len(activations), -1, _POOL_WORDS)

    def _probability(self, pooled: np.ndarray) -> float:
        return (
            float(1 + np.tanh((float(pooled @ self.output) + self.output_bias) / 2)) / 2
        )


def term_hashes(text: str) -> np.ndarray:
    """Return one column per word: its hash, then its stem hashes (0 if the word is too short)."""
    codes = to_letter_codes(text)
    boundaries = np.flatnonzero(np.diff(codes != 0))
    lengths = boundaries[1::2] - boundaries[::2]
    starts = np.cumsum(lengths) - lengths
    letters = codes.compress(codes != 0)
    positions = np.arange(len(letters)) - np.repeat(starts, lengths)

    # A term's hash is the sum of the hashes of its (position, letter) pairs.
    mixed = (positions << 21 | letters).view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ mixed >> 29) * np.uint64(0xBF58476D1CE4E5B9)
    prefix_sums = np.cumulative_sum(mixed ^ mixed >> 32, include_initial=True)
    stem_hashes = (
        prefix_sums.take(starts + _STEM_LETTERS, mode="clip") - prefix_sums[starts]
    )
    word_hashes = ~(prefix_sums[starts + lengths] - prefix_sums[starts])
    return np.vstack([word_hashes, stem_hashes * (lengths >= _STEM_LETTERS)])


def fit_classifier(
    texts: Sequence,
    labels: Sequence[int],
    positive_share: float | None = None,
    seed: int = 0,
) -> TextClassifier:
    """Fit by stochastic gradient descent, alternating between negative and positive examples.

    Each element of `texts` is converted with `str`. `positive_share` is the positive-class prior
    of the population, if it differs from the sample's. If either class has no words, there is
    nothing to discriminate and every text scores 0.
    """
    rng = np.random.default_rng(seed)
    labels = np.asarray(labels, int)
    model = _initialise_model(texts, labels, rng)
    examples = [[], []]
    for text, label in zip(texts, labels):
        if (rows := model.rows(_hash_all_terms(text))).size:
            examples[label].append(rows)
    if not all(examples):
        model.output_bias = -np.inf
        return model

    n_steps = max(_EPOCHS * len(labels), _MIN_STEPS)
    for step in range(n_steps):
        rows = examples[step % 2][rng.integers(len(examples[step % 2]))]
        keep_mask = rng.random(rows.shape[1]) >= _WORD_DROPOUT
        model.learn(rows * keep_mask, step % 2, 1 - step / n_steps)
    prior = labels.mean() if positive_share is None else positive_share
    model.output_bias += np.log(prior / (1 - prior))
    return model


def _initialise_model(
    texts: Sequence, labels: np.ndarray, rng: Generator
) -> TextClassifier:
    """Initialise embedding dimension 0 from term log odds, and one filter per width to sum it.

    Gradients reach only the words selected by max pooling. With random initialisation those are
    arbitrary, and the model would overfit long texts before finding the few predictive words.
    """
    terms, log_odds = _term_log_odds(texts, labels)
    magnitude_order = np.argsort(-np.abs(log_odds), kind="stable")
    buckets, first = np.unique(
        terms[magnitude_order] >> (64 - _BUCKET_BITS), return_index=True
    )
    owners = np.ones(2**_BUCKET_BITS, np.uint64)
    owners[buckets] = terms[magnitude_order[first]]
    embeddings = np.zeros((2**_BUCKET_BITS + 1, _DIMENSIONS), np.float32)
    embeddings[buckets + 1] = rng.normal(0, 0.05, (len(buckets), _DIMENSIONS))
    embeddings[buckets + 1, 0] = (
        np.maximum(log_odds[magnitude_order[first]], 0) ** 2 / 8
    )

    filters = (rng.normal(0, 0.2, _FILTER_MASK.shape) * _FILTER_MASK).astype(np.float32)
    log_odds_filters = slice(None, None, _FILTERS_PER_WIDTH)
    filters[log_odds_filters, ::_DIMENSIONS] = _FILTER_MASK[
        log_odds_filters, ::_DIMENSIONS
    ]
    biases = np.zeros(len(filters), np.float32)
    output = np.full(2 * len(filters), 0.1, np.float32)
    return TextClassifier(owners, embeddings, filters, biases, output, 0.0)


def _term_log_odds(
    texts: Sequence, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return terms meeting the minimum document frequency, with smoothed log odds of label 1."""
    terms_by_label = [[np.empty(0, np.uint64)], [np.empty(0, np.uint64)]]
    for text, label in zip(texts, labels):
        hashes = np.sort(_hash_all_terms(text), axis=None)
        terms_by_label[label].append(hashes[np.diff(hashes, prepend=np.uint64(0)) > 0])
    for label in (0, 1):
        terms_by_label[label] = np.unique(
            np.concatenate(terms_by_label[label]), return_counts=True
        )
    terms = np.unique(
        np.concatenate([vocab for vocab, _ in terms_by_label]), return_counts=True
    )[0]
    counts = np.zeros((2, len(terms)))
    for label, (vocab, doc_freqs) in enumerate(terms_by_label):
        counts[label, np.searchsorted(terms, vocab)] = doc_freqs
    totals = counts.sum(axis=1, keepdims=True) + 1
    is_frequent = counts.sum(axis=0) >= _MIN_TEXTS_PER_TERM
    smoothed_counts = counts[:, is_frequent] * totals.min() / totals + _PRIOR_TEXTS
    return terms[is_frequent], np.log(smoothed_counts[1] / smoothed_counts[0])


def _hash_all_terms(text) -> np.ndarray:
    return np.hstack([term_hashes(passage) for passage in split_passages(str(text))])


def _pad_rows(rows: np.ndarray) -> np.ndarray:
    """Zero-pad to a whole number of pooling segments, plus room for the last window."""
    n_words = rows.shape[1]
    padded = np.zeros(
        (len(rows), n_words + -n_words % _POOL_WORDS + _MAX_FILTER_WIDTH - 1), np.intp
    )
    padded[:, :n_words] = rows
    return padded


def _pool_activations(segment_maxima: np.ndarray) -> np.ndarray:
    rectified = np.maximum(segment_maxima, 0)
    return np.concatenate(
        [rectified.max(axis=1), rectified.sum(axis=1) / rectified.shape[1]]
    )
