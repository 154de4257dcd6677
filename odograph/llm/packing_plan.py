"""Plan sequence packing from a length histogram by non-negative least squares (Krell et al., 2021).

Lengths are rounded up into length classes. All combinations of a few classes that exactly fill a
window are enumerated, and their repeat counts are fitted to the histogram and rounded. Remaining
pieces are packed greedily by exact length. The cost depends on the window size, not the corpus size.
"""

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from odograph.llm import arrays

LENGTH_CLASSES = 256
PACKING_DEPTH = 4


class PackingPlan(NamedTuple):
    """Maps runs of pieces, sorted by ascending length, to runs of sequences."""

    shorter_pieces: np.ndarray
    first_pieces: np.ndarray
    first_sequences: np.ndarray
    per_sequence: np.ndarray

    def sequence_ids(self, lengths: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Return each piece's sequence id, given its zero-based rank among pieces of its length."""
        positions = self.shorter_pieces[lengths] + ranks
        run_idx = np.searchsorted(self.first_pieces, positions, "right") - 1
        sequence_offsets = (
            positions - self.first_pieces[run_idx]
        ) // self.per_sequence[run_idx]
        return self.first_sequences[run_idx] + sequence_offsets


def build_packing_plan(
    histogram: np.ndarray, depth: int = PACKING_DEPTH
) -> PackingPlan:
    """Assign every piece to a sequence. `histogram[n]` counts pieces of length n, 0 <= n <= window."""
    window = len(histogram) - 1
    offsets = arrays.counts_to_offsets(histogram)
    class_width = -(-window // LENGTH_CLASSES)
    class_ends = offsets[1::class_width]
    unassigned_ends = class_ends.copy()
    runs = []
    n_sequences = 0
    for pattern, repeats in fit_patterns(np.diff(class_ends, prepend=0), depth):
        for length_class, count in pattern.items():
            unassigned_ends[length_class] -= count * repeats
            runs.append((unassigned_ends[length_class], n_sequences, count))
        n_sequences += repeats

    # The fit consumed the longest pieces of each class, which need the least padding.
    limits = np.append(unassigned_ends, offsets[-1])[
        -(-np.arange(window + 1) // class_width)
    ]
    next_piece = offsets.copy()
    for pattern, repeats in greedy_patterns(
        np.clip(limits - offsets[:-1], 0, histogram)
    ):
        for length, count in pattern.items():
            runs.append((next_piece[length], n_sequences, count))
            next_piece[length] += count * repeats
        n_sequences += repeats
    return PackingPlan(offsets, *np.array(sorted(runs), np.int64).reshape(-1, 3).T)


def fit_patterns(counts: np.ndarray, depth: int) -> Iterator[tuple[Counter, int]]:
    """Yield class patterns that fill a window, with rounded repeat counts capped by `counts`."""
    combinations = enumerate_combinations(len(counts) - 1, depth)
    combinations = combinations[
        ((counts[combinations] > 0) | (combinations == 0)).all(axis=1)
    ]
    selected, fitted_repeats = solve_nnls(combinations, counts)
    remaining = counts.copy()
    for index in np.argsort(-fitted_repeats, kind="stable"):
        pattern = Counter(
            size for size in combinations[selected[index]].tolist() if size
        )
        if repeats := _consume_pattern(
            remaining, pattern, round(fitted_repeats[index])
        ):
            yield pattern, repeats


def enumerate_combinations(total: int, depth: int) -> np.ndarray:
    """Return every way to write `total` as a sum of `depth` non-decreasing, non-negative integers."""
    prefixes = np.empty((1, 0), int)
    min_part = np.zeros(1, int)
    remainder = np.array([total])
    for slots in range(depth, 1, -1):
        n_options = remainder // slots - min_part + 1
        min_part = arrays.concat_ranges(min_part, n_options)
        prefixes = np.column_stack([np.repeat(prefixes, n_options, axis=0), min_part])
        remainder = np.repeat(remainder, n_options) - min_part
    return np.column_stack([prefixes, remainder])


def solve_nnls(
    combinations: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Solve non-negative least squares with the Lawson-Hanson active-set method.

    Returns the indices of the selected combinations and their positive repeat counts.
    """
    target = counts[1:].astype(float)
    slot_classes = np.ascontiguousarray(combinations.T)
    selected = np.empty(0, int)
    repeats = np.empty(0)
    matrix = np.empty((0, len(target)))
    while len(combinations):
        residual = np.append(0, target - repeats @ matrix)
        gradient = sum(residual.take(classes) for classes in slot_classes)
        best = gradient.argmax()
        # Stop once the improvement is small enough to be lost in rounding.
        if gradient[best] < max(0.25, 1e-6 * target.max()):
            break
        selected = np.append(selected, best)
        repeats = np.append(repeats, 0)
        matrix = np.vstack(
            [matrix, np.bincount(combinations[best], minlength=len(counts))[1:]]
        )
        while (
            unconstrained := np.linalg.solve(matrix @ matrix.T, matrix @ target)
        ).min() <= 0:
            infeasible = np.flatnonzero(unconstrained <= 0)
            step_sizes = repeats[infeasible] / np.maximum(
                repeats[infeasible] - unconstrained[infeasible], 1e-300
            )
            repeats += step_sizes.min() * (unconstrained - repeats)
            keep_mask = np.arange(len(selected)) != infeasible[step_sizes.argmin()]
            selected = selected[keep_mask]
            repeats = repeats[keep_mask]
            matrix = matrix[keep_mask]
        repeats = unconstrained
        if selected[-1] != best:
            break
    return selected, repeats


def greedy_patterns(histogram: np.ndarray) -> Iterator[tuple[Counter, int]]:
    """Fill windows greedily, longest piece first, yielding each pattern and its maximum repeats."""
    remaining = histogram.copy()
    while remaining.any():
        available, pattern = remaining.copy(), Counter()
        capacity = len(remaining) - 1
        length = int(np.flatnonzero(remaining)[-1])
        while length:
            count = int(max(min(available[length], capacity // length - 2), 1))
            pattern[length] += count
            available[length] -= count
            capacity -= count * length
            length = _choose_next_length(available[: capacity + 1])
        yield pattern, _consume_pattern(remaining, pattern, remaining.max())


def _choose_next_length(available: np.ndarray) -> int:
    """Return a length that exactly fills the remaining capacity, alone or with one more piece.

    Falls back to the longest length that fits, or 0 if none does.
    """
    lengths = np.flatnonzero(available)
    gaps = len(available) - 1 - lengths
    exact_fits = lengths[(gaps == 0) | (available[gaps] > (gaps == lengths))]
    return int((exact_fits if len(exact_fits) else lengths).max(initial=0))


def _consume_pattern(remaining: np.ndarray, pattern: Counter, max_repeats: int) -> int:
    """Subtract `pattern` from `remaining` in place up to `max_repeats` times; return how many."""
    repeats = int(
        min(max_repeats, *(remaining[size] // count for size, count in pattern.items()))
    )
    for size, count in pattern.items():
        remaining[size] -= count * repeats
    return repeats
