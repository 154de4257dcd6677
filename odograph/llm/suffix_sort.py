"""Blockwise suffix sorting with a difference cover (Kärkkäinen, 2007).

For any two positions, some shift less than `COVER_PERIOD` moves both into the cover sample. Once
the sample suffixes are ranked, any two suffixes can be compared using `COVER_PERIOD` bytes and one
pair of ranks, regardless of their common prefix length. Each bucket of suffixes can therefore be
sorted without holding any other bucket in memory.
"""

from collections.abc import Iterator

import numpy as np

from odograph.llm import arrays

COVER_PERIOD = 32
# Every residue modulo COVER_PERIOD is the difference of two of these values.
DIFFERENCE_COVER = (0, 1, 2, 3, 7, 11, 19)
SUFFIXES_PER_BUCKET = 2**15

_IS_COVERED = np.isin(np.arange(COVER_PERIOD), DIFFERENCE_COVER)
_COVER_INDEX = np.cumsum(_IS_COVERED) - 1
_IS_COVERED_AFTER_SHIFT = _IS_COVERED[
    np.add.outer(np.arange(COVER_PERIOD), np.arange(COVER_PERIOD)) % COVER_PERIOD
]
_SHIFTS = (_IS_COVERED_AFTER_SHIFT[:, None] & _IS_COVERED_AFTER_SHIFT[None, :]).argmax(
    axis=2
)


def iter_sorted_buckets(
    data: np.ndarray, positions: np.ndarray, bucket_size: int = SUFFIXES_PER_BUCKET
) -> Iterator[np.ndarray]:
    """Yield the suffix array of `data`, restricted to `positions`, one bucket at a time.

    Suffixes with the same 8-byte prefix are always in the same bucket.
    """
    ranks = _rank_sample_suffixes(data, bucket_size)
    for bucket, starts, sizes in _sort_by_prefix(data, positions, bucket_size):
        yield _break_ties(bucket, starts, sizes, ranks)


def _sample_index(positions: np.ndarray) -> np.ndarray:
    periods = positions // COVER_PERIOD
    return (
        periods * len(DIFFERENCE_COVER)
        + _COVER_INDEX[positions - periods * COVER_PERIOD]
    )


def _sort_by_prefix(
    data: np.ndarray, positions: np.ndarray, bucket_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield buckets sorted by `COVER_PERIOD`-byte prefix, with the starts and sizes of ties."""
    bucket_keys = arrays.sliding_windows(data, ">u8")[positions].astype(np.uint64)
    prefixes = arrays.sliding_windows(data, f"S{COVER_PERIOD}")
    stride = max(bucket_size // 32, 1)
    splitters = np.unique(np.sort(bucket_keys[::stride])[:: bucket_size // stride])
    bucket_ids = np.searchsorted(splitters, bucket_keys, "right").astype(
        np.min_scalar_type(len(splitters))
    )
    del bucket_keys
    positions = positions[np.argsort(bucket_ids, kind="stable")]
    for bucket in np.split(positions, np.cumsum(np.bincount(bucket_ids))):
        if len(bucket):
            keys = prefixes[bucket]
            order = np.argsort(keys, kind="stable")
            yield bucket[order], *arrays.find_runs(
                *keys[order].view("u8").reshape(len(keys), -1).T
            )


def _rank_sample_suffixes(data: np.ndarray, bucket_size: int) -> np.ndarray:
    """Rank the sample suffixes by prefix doubling.

    Positions past the end of `data` get negative, decreasing ranks.
    """
    period_starts = np.arange(len(data) // COVER_PERIOD + 2) * COVER_PERIOD
    sample = np.add.outer(period_starts, DIFFERENCE_COVER).ravel()
    ranks = len(data) - 1 - sample
    num_ranked, tied = 0, [np.empty(0, int)]
    for bucket, starts, sizes in _sort_by_prefix(data, sample[ranks >= 0], bucket_size):
        indices = _sample_index(bucket)
        ranks[indices] = num_ranked + np.repeat(starts, sizes)
        tied.append(indices[np.repeat(sizes > 1, sizes)])
        num_ranked += len(bucket)

    tied = np.concatenate(tied)
    step = len(DIFFERENCE_COVER)
    while len(tied):
        keys = (ranks[tied] << 32) + ranks[tied + step]
        order = np.argsort(keys, kind="stable")
        tied = tied[order]
        starts, sizes = arrays.find_runs(keys[order])
        ranks[tied] += np.repeat(starts, sizes) - np.repeat(
            *arrays.find_runs(ranks[tied])
        )
        tied = tied[np.repeat(sizes > 1, sizes)]
        step = 2 * step
    return ranks


def _break_ties(
    bucket: np.ndarray, starts: np.ndarray, sizes: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Quicksort all tied runs in a bucket at once, comparing suffixes by their sample ranks."""
    while (is_tied := sizes > 1).any():
        starts, sizes = starts[is_tied], sizes[is_tied]
        indices = arrays.concat_ranges(starts, sizes)
        run_ids = arrays.group_indices(sizes)
        suffixes = bucket[indices]
        pivots = bucket[starts + sizes // 2][run_ids]
        shifts = _SHIFTS[suffixes % COVER_PERIOD, pivots % COVER_PERIOD]
        rank_diff = (
            ranks[_sample_index(suffixes + shifts)]
            - ranks[_sample_index(pivots + shifts)]
        )
        partition_keys = 3 * run_ids + np.sign(rank_diff)
        order = np.argsort(partition_keys, kind="stable")
        bucket[indices] = suffixes[order]
        run_starts, sizes = arrays.find_runs(partition_keys[order])
        starts = indices[run_starts]
    return bucket
