"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

import heapq
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from odograph.llm import arrays


class Tile(NamedTuple):
    """A match of `length` tokens between the pattern and the text that overlaps no other tile."""

    pattern_start: int
    text_start: int
    length: int


def greedy_string_tiling(
    pattern: np.ndarray, text: np.ndarray, min_match: int
) -> list[Tile]:
    """Repeatedly mark the longest common run of unmarked tokens, down to length `min_match`.

    Ties are broken by earliest position in the pattern, then in the text. Each scan hashes windows
    of the search length, which is halved once no run of that length remains.
    """
    pattern_marked = np.zeros(len(pattern), bool)
    text_marked = np.zeros(len(text), bool)
    tiles = []
    search_length = max(min(len(pattern), len(text)), min_match + 1)
    unmarked_count = len(pattern)
    while search_length > min_match and unmarked_count:
        search_length = max(search_length // 2, min_match)
        queue = sorted(
            _find_maximal_matches(
                pattern, text, pattern_marked, text_marked, search_length
            )
        )
        while queue and unmarked_count >= search_length:
            neg_length, pattern_pos, text_pos = heapq.heappop(queue)
            pattern_span = slice(pattern_pos, pattern_pos - neg_length)
            text_span = slice(text_pos, text_pos - neg_length)
            is_invalid = (
                pattern_marked[pattern_span]
                | text_marked[text_span]
                | (pattern[pattern_span] != text[text_span])
            )
            if not is_invalid.any():
                pattern_marked[pattern_span] = text_marked[text_span] = True
                tiles.append(Tile(pattern_pos, text_pos, -neg_length))
                unmarked_count += neg_length
                continue
            for start, length in np.column_stack(arrays.find_runs(is_invalid)).tolist():
                if length >= search_length and not is_invalid[start]:
                    heapq.heappush(
                        queue, (-length, pattern_pos + start, text_pos + start)
                    )
    return tiles


def _hash_unmarked_windows(
    tokens: np.ndarray, is_marked: np.ndarray, width: int
) -> tuple:
    hashes = arrays.rolling_hashes(tokens, width)
    marked_prefix_sums = arrays.counts_to_offsets(is_marked)
    starts = np.flatnonzero(
        marked_prefix_sums[width:] == marked_prefix_sums[: len(hashes)]
    )
    return starts, hashes[starts]


def _find_maximal_matches(
    pattern: np.ndarray,
    text: np.ndarray,
    pattern_marked: np.ndarray,
    text_marked: np.ndarray,
    search_length: int,
) -> Iterator[tuple[int, int, int]]:
    """Yield (-length, pattern start, text start) for unmarked matches of at least `search_length`.

    A match is located by its first and last windows only, so periodic texts add no extra cost.
    """
    starts, pattern_hashes = _hash_unmarked_windows(
        pattern, pattern_marked, search_length
    )
    pattern_windows = dict(zip(starts.tolist(), pattern_hashes.tolist()))
    starts, text_hashes = _hash_unmarked_windows(text, text_marked, search_length)
    hits, _ = arrays.lookup_sorted(np.sort(pattern_hashes), text_hashes)
    text_windows = dict(zip(starts[hits].tolist(), text_hashes[hits].tolist()))
    for (diagonal, first), (_, last) in zip(
        _find_run_boundaries(pattern_windows, text_windows, -1),
        _find_run_boundaries(pattern_windows, text_windows, 1),
    ):
        yield first - last - search_length, first, first + diagonal


def _find_run_boundaries(
    pattern_windows: dict[int, int], text_windows: dict[int, int], step: int
) -> list[tuple[int, int]]:
    """Return (diagonal, pattern position) for matching windows whose neighbours at `step` differ."""
    positions_by_hash = defaultdict(lambda: defaultdict(list))
    for pattern_pos, window_hash in pattern_windows.items():
        positions_by_hash[window_hash][
            pattern_windows.get(pattern_pos + step, "no window")
        ].append(pattern_pos)
    return sorted(
        (text_pos - pattern_pos, pattern_pos)
        for text_pos, window_hash in text_windows.items()
        for neighbour_hash, starts in positions_by_hash[window_hash].items()
        if neighbour_hash != text_windows.get(text_pos + step)
        for pattern_pos in starts
    )
