"""Text batches stored as flat arrays, with vectorized word tokenization and shingling."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from odograph.llm import arrays

# Texts are processed in chunks of about this size so that temporary arrays fit in the CPU cache.
CHUNK_BYTES = 2**18
# Per-row overhead added to the text size, so that empty texts also count toward the chunk limit.
ROW_BYTES = 64


class Words(NamedTuple):
    """The flattened words of a batch of texts; `offsets` indexes the first word of each text."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def of(self, row: int) -> np.ndarray:
        """Return the word hashes of the text at index `row`."""
        return self.hashes[self.offsets[row] : self.offsets[row + 1]]

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all word n-grams and the number of n-grams per text."""
        counts = np.maximum(self.counts - n + 1, 0)
        ngram_starts = arrays.concat_ranges(self.offsets[:-1], counts)
        return arrays.rolling_hashes(self.hashes, n)[ngram_starts], counts

    def shingles(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Like `grams`, but a text with 1 to `n - 1` words yields one shingle of all its words."""
        hashes, counts = self.grams(n)
        short_rows = np.flatnonzero((counts == 0) & (self.counts > 0))
        if len(short_rows):
            starts = self.offsets[short_rows]
            ends = self.offsets[short_rows + 1]
            text_hashes = arrays.span_hashes(
                self.hashes.view(np.uint8), 8 * starts, 8 * ends
            )
            hashes = np.insert(
                hashes, arrays.counts_to_offsets(counts)[short_rows], text_hashes
            )
            counts[short_rows] = 1
        return hashes, counts


def is_not_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes that are not ASCII whitespace (space, or tab to carriage return)."""
    return (data != 32) & (data - 9 > 4)


def is_letter(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes that are ASCII letters or part of a non-ASCII character."""
    return ((data | 32) - ord("a") < 26) | (data >= 128)


def is_letter_or_digit(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes that are ASCII digits or satisfy `is_letter`."""
    return is_letter(data) | (data - ord("0") < 10)


class Texts:
    """A batch of texts as one UTF-8 buffer, `data`, with `offsets`. Nulls are treated as empty."""

    def __init__(self, strings: pa.Array | pa.ChunkedArray):
        if isinstance(strings, pa.ChunkedArray):
            strings = strings.combine_chunks()
        self.array = strings.fill_null("") if strings.null_count else strings
        _, offsets, data = self.array.buffers()
        offset_dtype = np.int64 if pa.types.is_large_string(strings.type) else np.int32
        bounds = np.zeros(1, np.int64)
        if len(strings):
            bounds = np.frombuffer(
                offsets, offset_dtype, self.array.offset + len(strings) + 1
            )
            bounds = bounds[self.array.offset :].astype(np.int64)
        self.data = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]
        self.offsets = bounds - bounds[0]

    @classmethod
    def of(cls, strings: Iterable[str | None]) -> "Texts":
        """Create a batch from Python strings."""
        return cls(pa.array(strings, pa.string()))

    def __len__(self) -> int:
        return len(self.array)

    def chunks(self) -> Iterator[tuple[slice, "Texts"]]:
        """Yield (row slice, texts) chunks of about `CHUNK_BYTES`, without splitting any text."""
        for row_slice in arrays.bounded_slices(
            np.diff(self.offsets) + ROW_BYTES, CHUNK_BYTES
        ):
            yield row_slice, Texts(self.array[row_slice])

    def lower(self) -> "Texts":
        """Convert the texts to lowercase."""
        return Texts(pc.utf8_lower(self.array))

    def lower_ascii(self) -> "Texts":
        """Convert only the ASCII letters to lowercase."""
        return Texts(pc.ascii_lower(self.array))

    def without_typography(self) -> "Texts":
        """Replace curly quotes, dashes, wide spaces and similar characters with ASCII spaces.

        Covers the Latin-1 symbols up to U+00BF and general punctuation from U+2000 to U+207F.
        """
        data = self.data.copy()
        symbols = np.flatnonzero(data == 0xC2)
        punct = np.flatnonzero(data == 0xE2)
        punct = punct[data[punct + 1] <= 0x81]
        data[np.concatenate([symbols, symbols + 1, punct, punct + 1, punct + 2])] = ord(
            " "
        )
        return Texts(to_binary_array(data, np.diff(self.offsets)).view(pa.string()))

    def words(
        self, is_word_byte: Callable[[np.ndarray], np.ndarray] = is_not_space
    ) -> Words:
        """Tokenize each text into maximal runs of bytes that satisfy `is_word_byte`."""
        return self.spans(*self.word_bounds(is_word_byte(self.data)))

    def word_bounds(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and ends of the maximal runs within each text where `mask` is true."""
        mid_word = np.zeros(len(mask) + 1, bool)
        mid_word[1:-1] = mask[1:] & mask[:-1]
        mid_word[self.offsets] = False
        return (
            np.flatnonzero(mask & ~mid_word[:-1]),
            np.flatnonzero(mask & ~mid_word[1:]) + 1,
        )

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> Words:
        """Build `Words` from sorted, non-empty byte spans."""
        hashes = arrays.span_hashes(self.data, starts, ends)
        return Words(starts, ends, hashes, np.searchsorted(starts, self.offsets))

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return the bytes of each span."""
        data = self.data.tobytes()
        return [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())]

    def take(self, starts: np.ndarray, ends: np.ndarray) -> pa.BinaryArray:
        """Return the bytes of each span as an Arrow array; faster than `slices` for short spans."""
        return to_binary_array(
            self.data[arrays.concat_ranges(starts, ends - starts)], ends - starts
        )

    def replaced(
        self, starts: np.ndarray, ends: np.ndarray, replacements: Sequence[bytes]
    ) -> pa.BinaryArray:
        """Replace the given spans, which must be sorted and must not cross text boundaries."""
        parts = [b""] * (2 * len(starts) + 1)
        parts[::2] = self.slices(np.append(0, ends), np.append(starts, len(self.data)))
        parts[1::2] = replacements
        shifts = arrays.counts_to_offsets(
            np.fromiter(map(len, replacements), int) - (ends - starts)
        )
        offsets = self.offsets + shifts[np.searchsorted(starts, self.offsets)]
        return to_binary_array(
            np.frombuffer(b"".join(parts), np.uint8), np.diff(offsets)
        )

    def without(self, starts: np.ndarray, ends: np.ndarray) -> pa.BinaryArray:
        """Return the bytes of each text with the given spans removed."""
        return self.replaced(starts, ends, [b""] * len(starts))


class WordCache:
    """Caches a sequence of numeric values per word to avoid repeating expensive computations.

    A fixed-size, direct-mapped table points to the entries, which are allocated on demand. The
    cache is cleared when the number of entries or values reaches `CAPACITY`. Broadcast an empty
    cache with `broadcast_value` to give each Python worker its own copy, reused across tasks.
    """

    SLOT_BITS = 22
    CAPACITY = 2**23

    def __init__(self, dtype: type):
        self._dtype = dtype
        self._entries = self._used = self.CAPACITY

    def get(
        self, texts: Texts, words: Words, compute: Callable[[list[bytes]], tuple]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated values for all `words` and the number of values per word.

        `compute` is called with the list of uncached words and must return the same two arrays.
        """
        if max(self._entries, self._used) >= self.CAPACITY:
            self._clear()
        keys = words.hashes.view(np.int64)
        slots = keys & (len(self._slots) - 1)
        entries = self._slots[slots].astype(int)
        misses = np.flatnonzero((entries == 0) | (self._keys[entries] != keys))
        if len(misses):
            _, first_idx, inverse = np.unique(
                keys[misses], return_index=True, return_inverse=True
            )
            unique_misses = misses[first_idx]
            computed = compute(
                texts.slices(words.starts[unique_misses], words.ends[unique_misses])
            )
            self._slots[slots[unique_misses]] = new_entries = self._store(
                keys[unique_misses], *computed
            )
            entries[misses] = new_entries[inverse]
        starts = self._ends[entries - 1].astype(int)
        counts = self._ends[entries] - starts
        return self._values[arrays.concat_ranges(starts, counts)], counts

    def _clear(self) -> None:
        """Reset the cache to just entry 0, the sentinel for an empty slot."""
        self._keys, self._ends = np.zeros(1, np.int64), np.zeros(1, np.uint32)
        self._values = np.empty(0, self._dtype)
        self._slots = np.zeros(2**self.SLOT_BITS, np.uint32)
        self._entries, self._used = 1, 0

    def _store(
        self, keys: np.ndarray, values: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Append an entry for each key and return the indices of the new entries."""
        _write_to_buffer(self._keys, self._entries, keys)
        _write_to_buffer(self._ends, self._entries, self._used + np.cumsum(counts))
        _write_to_buffer(self._values, self._used, values)
        self._entries, self._used = self._entries + len(keys), self._used + len(values)
        return np.arange(self._entries - len(keys), self._entries)


def _write_to_buffer(buffer: np.ndarray, start: int, values: np.ndarray) -> None:
    """Write `values` at `start`, growing `buffer` in place to avoid holding a second copy.

    The buffer must not have any views, since resizing would invalidate them.
    """
    end = start + len(values)
    if end > len(buffer):
        buffer.resize(end + end // 16, refcheck=False)
    buffer[start:end] = values


def to_list_array(values: pa.Array | np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array in which row `i` holds the next `counts[i]` values."""
    return pa.ListArray.from_arrays(
        pa.array(arrays.counts_to_offsets(counts), pa.int32()), values
    )


def to_binary_array(values: np.ndarray, counts: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array whose row `i` is the raw bytes of the next `counts[i]` values."""
    offsets = pa.array(arrays.counts_to_offsets(counts) * values.itemsize, pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(counts), buffers)
