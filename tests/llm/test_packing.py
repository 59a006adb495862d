"""Tests that sequence packing preserves all tokens, respects the window size and adds little padding."""

from collections import Counter, defaultdict
from itertools import accumulate, combinations_with_replacement

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from plangap.llm.packing import pack_documents
from plangap.llm.packing_plan import (
    integer_partitions,
    least_squares_repeats,
    plan_packing,
    solve_patterns,
)
from plangap.llm.queries import TOKENIZER, build_packed_layout
from tests.compare import collect_rows
from tests.llm.corpus import generate_edge_case_rows, documents


def test_integer_partitions_match_brute_force():
    expected = {
        parts
        for parts in combinations_with_replacement(range(13), 3)
        if sum(parts) == 12
    }
    assert sorted(
        tuple(parts[::-1]) for parts in integer_partitions(12, 3).tolist()
    ) == sorted(expected)


@pytest.mark.parametrize("seed", range(5))
def test_repeats_satisfy_least_squares_optimality_conditions(seed):
    candidates = integer_partitions(32, 3)
    demand = np.append(
        0, np.random.default_rng(seed).integers(0, 1000, 32) ** 2 // 1000
    )
    packing_matrix = np.array(
        [np.bincount(parts, parts > 0, 33) for parts in candidates]
    )
    repeats = least_squares_repeats(candidates, demand.astype(float))
    gradient = packing_matrix @ (demand - repeats @ packing_matrix)
    assert repeats.min() >= 0 and gradient.max() < 1e-5
    assert np.abs(gradient[repeats > 0]).max() < 1e-5


@settings(max_examples=60, deadline=None)
@given(st.sampled_from([1, 7, 64, 301]), st.integers(1, 3), st.data())
def test_plan_exactly_covers_length_histogram(window, depth, data):
    counts = st.integers(1, 5) | st.integers(1, 10**12)
    histogram = data.draw(st.dictionaries(st.integers(1, window), counts))
    planned_counts = Counter()
    for pattern in plan_packing(histogram, window, depth):
        assert 0 < pattern.n_tokens <= window and pattern.repeats > 0
        for length, n_pieces in pattern.runs:
            planned_counts[length] += n_pieces * pattern.repeats
    assert planned_counts == histogram


def test_least_squares_packs_most_of_large_corpus_with_compact_plan():
    lengths = np.random.default_rng(0).lognormal(6.5, 1, 200_000).astype(int) % 2048 + 1
    histogram = {length: n * 10**5 for length, n in Counter(lengths.tolist()).items()}
    n_tokens = int(lengths.sum()) * 10**5
    solved_patterns = solve_patterns(histogram, 2048, 3)
    plan = plan_packing(histogram, 2048)
    assert (
        sum(pattern.n_tokens * pattern.repeats for pattern in solved_patterns)
        > 0.9 * n_tokens
    )
    assert 2048 * sum(pattern.repeats for pattern in plan) < 1.01 * n_tokens
    assert len(plan) < 4 * 2048


def test_every_token_is_packed_exactly_once_without_gaps(spark, token_ids):
    rows, window = generate_edge_case_rows(), 256
    packing = pack_documents(documents(spark, rows), TOKENIZER, end_id=1, window=window)
    pieces = packing.placed("doc_id", "start", "length", "doc_tokens", "ids").collect()
    expected = Counter(
        (
            doc_id,
            start,
            len(ids),
            np.array(ids[start : start + window], "<u4").tobytes(),
        )
        for doc_id, ids in ((doc_id, [*token_ids(text), 1]) for doc_id, text in rows)
        for start in range(0, len(ids), window)
    )
    assert (
        Counter((p.doc_id, p.start, p.doc_tokens, bytes(p.ids)) for p in pieces)
        == expected
    )

    pieces_by_sequence = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        pieces_by_sequence[piece.sequence_id].append(piece)
    sequences = packing.sequences(pad_id=0).collect()
    assert sorted(sequence.sequence_id for sequence in sequences) == list(
        range(len(pieces_by_sequence))
    )
    assert sum(piece.length for piece in pieces) > 0.99 * window * len(sequences)
    for sequence in sequences:
        sequence_pieces = pieces_by_sequence[sequence.sequence_id]
        *offsets, n_tokens = accumulate(sequence.lengths, initial=0)
        assert [
            piece.offset for piece in sequence_pieces
        ] == offsets and n_tokens <= window
        assert sequence.ids == b"".join(piece.ids for piece in sequence_pieces).ljust(
            4 * window, b"\0"
        )


def test_tie_breaking_is_independent_of_partitioning(spark):
    docs = documents(spark, [(n, "word " * (300 + n % 3 * 500)) for n in range(60)])
    original, repartitioned = (
        sorted(collect_rows(build_packed_layout(df)))
        for df in (docs, docs.repartition(3))
    )
    assert original == repartitioned


def test_empty_input_returns_no_sequences(spark):
    assert (
        pack_documents(documents(spark, []), TOKENIZER, end_id=1).sequences().count()
        == 0
    )
