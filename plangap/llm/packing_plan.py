"""Compute a packing plan from a length histogram using non-negative least squares (NNLS).

This follows Krell et al., "Efficient sequence packing without cross-contamination" (2021). Time
and memory scale with the window size, not the number of pieces.
"""

from collections import Counter, defaultdict
from dataclasses import dataclass

import numpy as np

# Lengths are rounded up into at most this many buckets so that all combinations can be enumerated.
_LENGTH_BUCKETS = 256


@dataclass(frozen=True)
class Pattern:
    """A layout shared by `repeats` sequences, given as `runs` of (length, piece count)."""

    runs: tuple[tuple[int, int], ...]
    repeats: int

    @property
    def n_tokens(self) -> int:
        return sum(length * n_pieces for length, n_pieces in self.runs)


def plan_packing(
    histogram: dict[int, int], window: int, max_depth: int = 3
) -> list[Pattern]:
    """Return patterns that together hold exactly `histogram[length]` pieces of each length."""
    remaining = Counter(histogram)
    patterns = solve_patterns(remaining, window, max_depth)
    for pattern in patterns:
        remaining.subtract({length: n * pattern.repeats for length, n in pattern.runs})
    return _fit_residuals(patterns, +remaining, window)


def solve_patterns(
    histogram: dict[int, int], window: int, max_depth: int
) -> list[Pattern]:
    """Build patterns from the rounded NNLS solution over combinations that fill the window.

    Repeat counts are capped by the number of available pieces.
    """
    bucket_width = -(-window // _LENGTH_BUCKETS)
    capacity = window // bucket_width
    remaining = Counter(
        {
            length: n
            for length, n in histogram.items()
            if length <= capacity * bucket_width
        }
    )
    demand = np.zeros(capacity + 1)
    for length, n_pieces in remaining.items():
        demand[-(-length // bucket_width)] += n_pieces
    candidates = integer_partitions(capacity, max_depth)
    repeat_counts = np.rint(least_squares_repeats(candidates, demand)).astype(np.int64)

    patterns = []
    for candidate_index in sorted(
        np.flatnonzero(repeat_counts), key=lambda index: -repeat_counts[index]
    ):
        buckets = [bucket for bucket in candidates[candidate_index].tolist() if bucket]
        repeats = int(repeat_counts[candidate_index])
        while repeats and (runs := _longest_pieces(buckets, bucket_width, remaining)):
            n_sequences = min(
                repeats, *(remaining[length] // n for length, n in runs.items())
            )
            remaining.subtract({length: n * n_sequences for length, n in runs.items()})
            patterns.append(Pattern(tuple(runs.items()), n_sequences))
            repeats -= n_sequences
    return patterns


def integer_partitions(total: int, max_parts: int) -> np.ndarray:
    """Return all partitions of `total` into up to `max_parts` parts, descending and zero-padded."""

    def generate(
        remainder: int, n_parts: int, upper_bound: int
    ) -> list[tuple[int, ...]]:
        if n_parts == 1:
            return [(remainder,)]
        heads = range(-(-remainder // n_parts), min(remainder, upper_bound) + 1)
        return [
            (head, *tail)
            for head in heads
            for tail in generate(remainder - head, n_parts - 1, head)
        ]

    return np.array(generate(total, max_parts, total))


def least_squares_repeats(candidates: np.ndarray, demand: np.ndarray) -> np.ndarray:
    """Solve for the non-negative repeat count of each candidate that best fits `demand`.

    Uses the Lawson-Hanson active-set method. The solution has no more non-zero entries than there
    are length buckets, so rounding it introduces little error.
    """
    active = np.empty(0, np.int64)
    repeats = np.empty(0)
    basis = np.empty((0, len(demand)))
    residual = demand
    tolerance = 1e-9 * max(demand.max(), 1)
    error = np.inf
    while residual @ residual < error:
        error = residual @ residual
        gains = residual[candidates].sum(axis=1)
        gains[active] = 0
        if gains[best := gains.argmax()] <= tolerance:
            break
        bucket_counts = np.bincount(candidates[best], candidates[best] > 0, len(demand))
        active = np.append(active, best)
        repeats = np.append(repeats, 0)
        basis = np.vstack([basis, bucket_counts])
        while (
            (unconstrained := np.linalg.solve(basis @ basis.T, basis @ demand)) < 0
        ).any():
            # Step towards the unconstrained optimum until a repeat count reaches zero, then drop it.
            negative = np.flatnonzero(unconstrained < 0)
            step_sizes = repeats[negative] / (
                repeats[negative] - unconstrained[negative]
            )
            keep_mask = np.arange(len(active)) != negative[step_sizes.argmin()]
            repeats = np.maximum(
                repeats + step_sizes.min() * (unconstrained - repeats), 0
            )[keep_mask]
            active = active[keep_mask]
            basis = basis[keep_mask]
        repeats = unconstrained
        residual = demand - unconstrained @ basis
    return np.bincount(active, repeats, len(candidates))


def _longest_pieces(
    buckets: list[int], bucket_width: int, remaining: Counter
) -> Counter | None:
    """Select the longest remaining length for each bucket, or return None if any is exhausted."""
    runs = Counter()
    for bucket in buckets:
        lengths = range(bucket * bucket_width, (bucket - 1) * bucket_width, -1)
        if not (
            length := next(
                (size for size in lengths if remaining[size] > runs[size]), 0
            )
        ):
            return None
        runs[length] += 1
    return runs


def _fit_residuals(
    patterns: list[Pattern], remaining: Counter, window: int
) -> list[Pattern]:
    """Pack the remaining pieces by best-fit decreasing, filling identical sequences in bulk."""
    by_free_space = defaultdict(list)

    def add_pattern(runs: tuple, repeats: int) -> None:
        if repeats:
            pattern = Pattern(runs, repeats)
            by_free_space[window - pattern.n_tokens].append(pattern)

    for pattern in [*patterns, Pattern((), remaining.total())]:
        add_pattern(pattern.runs, pattern.repeats)
    for length, n_pieces in sorted(remaining.items(), reverse=True):
        while n_pieces:
            space = min(space for space in by_free_space if space >= length)
            best_fit = by_free_space[space].pop()
            if not by_free_space[space]:
                del by_free_space[space]
            per_sequence = min(space // length, n_pieces)
            n_filled = min(best_fit.repeats, n_pieces // per_sequence)
            add_pattern((*best_fit.runs, (length, per_sequence)), n_filled)
            add_pattern(best_fit.runs, best_fit.repeats - n_filled)
            n_pieces -= per_sequence * n_filled
    return [
        pattern
        for space in sorted(by_free_space)
        for pattern in by_free_space[space]
        if pattern.runs
    ]
