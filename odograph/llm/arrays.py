"""NumPy building blocks for ragged arrays and hashing, used inside tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

ColumnArrays = dict[str, np.ndarray]

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_LOW_32_BITS_MASK = np.uint64(2**32 - 1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble integers one-to-one into 64-bit hashes, with the SplitMix64 finaliser."""
    mixed = values.astype(np.uint64)
    mixed += GOLDEN_GAMMA
    mixed ^= mixed >> 30
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each of consecutive groups of `counts` items starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def group_indices(counts: np.ndarray) -> np.ndarray:
    """The group of each item, for consecutive groups of `counts` items."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """`counts` consecutive integers from each of `starts`, concatenated."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and length of each run of neighbours that are equal in all `columns`."""
    is_first = np.zeros(len(columns[0]), bool)
    is_first[:1] = True
    for column in columns:
        is_first[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_first)
    return starts, np.diff(starts, append=len(is_first))


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices whose sizes total less than `limit`, not counting their last item."""
    for start, count in zip(*find_runs(counts_to_offsets(sizes)[:-1] // limit)):
        yield slice(int(start), int(start + count))


def lookup_sorted(
    sorted_keys: np.ndarray, wanted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The indexes of those `wanted` that are among `sorted_keys`, and their first places there."""
    places = np.searchsorted(sorted_keys, wanted)
    inside = np.flatnonzero(places < len(sorted_keys))
    hits = inside[sorted_keys[places[inside]] == wanted[inside]]
    return hits, places[hits]


def lookup_hashes(
    sorted_keys: np.ndarray, wanted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """`find` for hashes. Their last bits mostly name one key or none, which spares the search."""
    last_bits = 2 ** (8 * len(sorted_keys)).bit_length() - 1
    slots = sorted_keys.astype(int) & last_bits
    numbers = np.arange(len(sorted_keys))
    unused, shared = -1, -2
    table = np.full(last_bits + 1, unused, np.int32)
    table[slots] = numbers
    table[slots[table[slots] != numbers]] = shared
    places = table.take(wanted.astype(int) & last_bits)
    likely = np.flatnonzero(places != unused)
    wanted = wanted[likely]
    places = places[likely].astype(int)
    unsure = np.flatnonzero(places == shared)
    places[unsure] = np.searchsorted(sorted_keys[:-1], wanted[unsure])
    hits = np.flatnonzero(sorted_keys[places] == wanted)
    return likely[hits], places[hits]


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """A stable `argsort` of unsigned hashes, by a plain sort of their leading bits and indexes."""
    bits = len(hashes).bit_length()
    dropped = max(int(hashes.max(initial=0)).bit_length() + bits - 64, 0)
    packed = hashes >> dropped << bits | np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    order = packed.view(np.int64) & (2**bits - 1)
    return order[np.argsort(hashes[order], kind="stable")] if dropped else order


def select(columns: ColumnArrays, rows: np.ndarray) -> ColumnArrays:
    """The same rows, by index or mask, of all columns."""
    return {name: values[rows] for name, values in columns.items()}


def sort_by(columns: ColumnArrays, *names: str) -> ColumnArrays:
    """All columns in the order of the named ones."""
    return select(columns, np.lexsort([columns[name] for name in reversed(names)]))


def is_duplicate_or_null(values: pa.Array) -> np.ndarray:
    """Which values are null, or equal to one before them."""
    numbers = values.dictionary_encode().indices.fill_null(-1).to_numpy()
    return np.diff(np.maximum.accumulate(numbers), prepend=-1) == 0


def merge_spans(
    groups: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unite the spans of each group that touch or overlap; sorted by group and start."""
    base = groups.astype(np.int64) << 32
    low = np.sort(base + starts)
    high = np.sort(base + ends)
    is_first = np.ones(len(low), bool)
    is_first[1:] = low[1:] > high[:-1]
    low = low[is_first]
    high = high[np.roll(is_first, -1)]
    return low >> 32, low & (2**32 - 1), high & (2**32 - 1)


def sliding_windows(data: np.ndarray, dtype: str) -> np.ndarray:
    """The bytes from each position on, read as one value of `dtype`; zeros follow the end."""
    padded = np.concatenate([data, np.zeros(np.dtype(dtype).itemsize, np.uint8)])
    return np.ndarray(len(data) + 1, dtype, padded, strides=(1,))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, read eight at a time."""
    blocks = sliding_windows(data, "<u8")
    lengths = ends - starts
    hashes = mix64(blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long = np.flatnonzero(lengths > 8)
    if len(long):
        counts = (lengths[long] - 1) >> 3
        span = np.repeat(long, counts)
        skipped = 8 * concat_ranges(1, counts)
        tails = (
            blocks[starts[span] + skipped]
            & _LOW_BYTE_MASKS[np.minimum(lengths[span] - skipped, 8)]
        )
        hashes[long] += np.add.reduceat(
            mix64(tails ^ mix64(skipped)), counts_to_offsets(counts)[:-1]
        )
    return hashes + lengths.astype(np.uint64) * GOLDEN_GAMMA


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """A Karp-Rabin hash of every `width` consecutive values, built by doubling the width."""
    if len(values) < width:
        return np.empty(0, np.uint64)
    values = values.astype(np.uint64, copy=False)
    hashes, covered = values, 1
    for bit in f"{width:b}"[1:]:
        hashes = (
            hashes[:-covered] * np.uint64(pow(int(GOLDEN_GAMMA), covered, 2**64))
            + hashes[covered:]
        )
        covered *= 2
        if bit == "1":
            hashes = hashes[:-1] * GOLDEN_GAMMA + values[covered:]
            covered += 1
    return mix64(hashes)


def minimizers(hashes: np.ndarray, width: int) -> np.ndarray:
    """For every `width` consecutive hashes, the index of the least; equal windows pick alike."""
    if len(hashes) < width:
        return np.empty(0, np.int64)
    least = (hashes & ~_LOW_32_BITS_MASK) | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    return (least & _LOW_32_BITS_MASK).view(np.int64)
