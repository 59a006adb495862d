"""Tests that quantised tiles produce exactly the same edges as double-precision cosine similarity."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from plangap.llm.embedding_dedup import (
    group_similar_embeddings,
    find_candidate_pairs,
    quantise,
)
from tests.compare import collect_rows
from tests.llm.corpus import reference_connected_components, table

SCHEMA = "vec_id long, embedding array<double>, label int"


@pytest.mark.parametrize("dimensions", [1, 3, 64, 1500])
def test_similarity_bounds_are_valid_and_tight(dimensions):
    vectors = np.random.default_rng(0).standard_t(5, (200, dimensions))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T
    quantised = quantise(vectors)
    for threshold in np.linspace(-1, 1, 201).tolist():
        left, right, is_certain = find_candidate_pairs(quantised, quantised, threshold)
        candidate_cosines = cosines[left, right]
        assert np.count_nonzero(candidate_cosines >= threshold) == np.count_nonzero(
            cosines >= threshold
        )
        assert (candidate_cosines[is_certain] >= threshold).all()
        assert (np.abs(candidate_cosines[~is_certain] - threshold) < 0.15).all()


@pytest.mark.parametrize("chunk_numbers", [2**20, 1600])
def test_pairs_near_threshold_match_brute_force(spark, chunk_numbers):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, 16))[rng.integers(6, size=800)]
    vectors = centres + rng.normal(size=(800, 16)) * 0.28
    vectors[700:] = vectors[0]
    labels = (rng.random(800) < 0.1).astype(int).tolist()
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T
    assert np.count_nonzero(np.abs(cosines - 0.93) < 0.001) > 50

    pairs = combinations(range(800), 2)
    edges = [
        (a, b) for a, b in pairs if labels[a] == labels[b] and cosines[a, b] >= 0.93
    ]
    degrees = Counter(node for edge in edges for node in edge)
    components = reference_connected_components(range(800), edges)
    embeddings_df = table(spark, zip(range(800), vectors.tolist(), labels), SCHEMA)
    assert sorted(
        collect_rows(
            group_similar_embeddings(embeddings_df, chunk_numbers=chunk_numbers)
        )
    ) == [(n, degrees[n], components[n], components[n] == n) for n in range(800)]


def test_handles_edge_case_rows(spark, no_broadcasts):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, np.nan],
        [np.inf, 1.0],
    ] * 2
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    rows += [(12, [1.0, 1.0], None), (13, [1.0, 1.0], None), (14, [1.0, 1.0], 2)]
    rows += [(15, [1.0, 1.0, 0.0], 1), (None, [1.0, 1.0], 1)]
    rows += [
        (20, [1e300, 1e300], 1),
        (21, [1e-300, 1e-300], 1),
        *[(22, [1.0, 1.0], 1)] * 2,
    ]
    expected = [(n, 0, n, True) for n in [*range(16), None]]
    expected += [(20, 3, 20, True), (21, 3, 20, False), *[(22, 3, 20, False)] * 2]
    assert Counter(
        collect_rows(group_similar_embeddings(table(spark, rows, SCHEMA)))
    ) == Counter(expected)


def test_similarity_threshold_is_inclusive(spark):
    embeddings_df = table(spark, [(1, [3.0, 4.0], 0), (2, [1.0, 0.0], 0)], SCHEMA)
    assert collect_rows(
        group_similar_embeddings(embeddings_df, threshold=0.6), "n_links"
    ) == [(1,), (1,)]


def test_empty_input_returns_no_rows(spark):
    assert group_similar_embeddings(table(spark, [], SCHEMA)).count() == 0
