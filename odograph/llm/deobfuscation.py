"""Undo leetspeak, spaced-out letters and repeated letters by noisy-channel decoding.

Each suspicious word is expanded into a lattice of candidate spellings with channel costs. Viterbi
decoding picks the best path under a character language model trained on the corpus. Leaving a
character unchanged has no channel cost, so text changes only where the model prefers a candidate.
"""

import math
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odograph.llm.tasks import clean_text, map_batches, iter_text_chunks
from odograph.llm.texts import Texts

# Maps each leetspeak character to the letters it can represent.
LEETSPEAK = {
    b"0": b"o",
    b"1": b"il",
    b"3": b"e",
    b"4": b"a",
    b"5": b"s",
    b"6": b"gb",
    b"7": b"t",
    b"8": b"b",
    b"9": b"g",
    b"!": b"il",
    b"$": b"s",
    b"*": b"aeiou",
    b"+": b"t",
    b"@": b"a",
    b"|": b"il",
}
# Characters that can separate spaced-out letters.
SEPARATORS = b" ._-"
# Channel costs, as negative log odds relative to leaving the text unchanged.
SUBSTITUTION_COST = 1.5
REPETITION_COST = 0.5
DOUBLING_COST = 4.0
SPACING_COST = 0.3
NGRAM_ORDER = 4

# Model symbols: 0 for a word boundary, one shared symbol for digits, and code points for letters.
_DIGIT_SYMBOL = ord("0")
_SYMBOL_BITS = 21
# N-grams are hashed into a fixed number of slots, so model size is independent of the alphabet.
_SLOT_BITS = 22
_BACKOFF_WEIGHT = 8
_PRIOR_PROBABILITY = 1 / 32

_LEET_CODES = list(b"".join(LEETSPEAK))
_CHAR_RUN_PATTERN = re.compile(r"(.)\1*", re.DOTALL)
_COST_CACHE_SIZE = 2**18
_WORD_CACHE_SIZE = 2**17
_MAX_CACHED_WORD_BYTES = 64


class Deobfuscator:
    """An interpolated character n-gram model of order `NGRAM_ORDER`, with a Viterbi decoder."""

    def __init__(self, ngram_counts: np.ndarray):
        self._counts = ngram_counts.astype(np.float32)
        self._costs: dict[tuple[int, int], float] = {}
        self._readings: dict[bytes, bytes] = {}

    @classmethod
    def train(cls, docs: DataFrame) -> "Deobfuscator":
        """Train a model by counting the character n-grams in the `text` column."""
        texts = docs.select(clean_text().alias("text"))
        partial_counts = map_batches(texts, _count_ngrams, "gram long, uses long")
        counts = (
            partial_counts.groupBy("gram").agg(F.sum("uses").alias("uses")).toArrow()
        )
        return cls(
            np.bincount(
                counts["gram"].to_numpy(), counts["uses"].to_numpy(), 2**_SLOT_BITS
            )
        )

    def restore(self, texts: Texts) -> Texts:
        """Lowercase the texts and replace each suspicious word with its most likely decoding."""
        padded = _pad_texts(texts.lower())
        starts, ends = _find_obfuscated_words(padded)
        decoded_words = list(map(self._remembered, padded.slices(starts, ends)))
        restored = padded.replaced(starts, ends, decoded_words)
        return Texts(pc.binary_slice(restored, 0, -NGRAM_ORDER).cast(pa.string()))

    def decode(self, word: bytes) -> bytes:
        """Return the lowest-cost path through a word's lattice. States are n-gram contexts."""
        paths = {0: (0.0, None)}
        for candidates in (*lattice(word), [(b" ", 0.0)]):
            prev_paths, paths = paths, {}
            for context, (cost, backpointer) in prev_paths.items():
                for segment, channel_cost in candidates:
                    state, model_cost = self.read(context, segment)
                    total_cost = cost + channel_cost + model_cost
                    if state not in paths or total_cost < paths[state][0]:
                        paths[state] = total_cost, (backpointer, segment)
        backpointer = min(paths.values(), key=lambda path: path[0])[1]
        segments = []
        while backpointer:
            backpointer, segment = backpointer
            segments.append(segment)
        return b"".join(segments[:0:-1])

    def read(self, context: int, text: bytes) -> tuple[int, float]:
        """Return the context after `text` and its cost. A word boundary resets the context."""
        cost = 0.0
        for symbol in map(_char_to_symbol, text.decode()):
            if symbol or context:
                cost += self._cost(context, symbol)
                context = (
                    _truncate_context(context << _SYMBOL_BITS | symbol, NGRAM_ORDER - 1)
                    if symbol
                    else 0
                )
        return context, cost

    def _cost(self, context: int, symbol: int) -> float:
        if (context, symbol) not in self._costs:
            if len(self._costs) >= _COST_CACHE_SIZE:
                self._costs.clear()
            get_count = self._counts.item
            ngram_count = context_count = get_count(_ngram_slot(0, 0, 0))
            probability = _PRIOR_PROBABILITY
            for order in range(1, NGRAM_ORDER + 1):
                # Cap the count at those of the n-gram's substrings to correct for hash collisions.
                ngram_count = min(
                    ngram_count,
                    context_count,
                    get_count(
                        _ngram_slot(
                            _truncate_context(context, order - 1), symbol, order
                        )
                    ),
                )
                probability = (ngram_count + _BACKOFF_WEIGHT * probability) / (
                    context_count + _BACKOFF_WEIGHT
                )
                # An empty context marks the start of a word, so use the count of word endings.
                context_ngram = divmod(
                    _truncate_context(context, order), 2**_SYMBOL_BITS
                )
                context_count = min(
                    context_count,
                    get_count(_ngram_slot(*context_ngram, order if context else 1)),
                )
            self._costs[context, symbol] = -math.log(probability)
        return self._costs[context, symbol]

    def _remembered(self, word: bytes) -> bytes:
        if len(word) > _MAX_CACHED_WORD_BYTES:
            return self.decode(word)
        if word not in self._readings:
            if len(self._readings) >= _WORD_CACHE_SIZE:
                self._readings.clear()
            self._readings[word] = self.decode(word)
        return self._readings[word]


def lattice(word: bytes) -> Iterator[list[tuple[bytes, float]]]:
    """Yield the candidate spellings and channel costs for each run of identical characters."""
    for run in _CHAR_RUN_PATTERN.finditer(word.decode()):
        observed, character = run[0], run[1].encode()
        candidates = [(observed.encode(), 0.0)]
        if character in SEPARATORS:
            candidates.append((b"", SPACING_COST))
        substitutions = [
            (bytes([letter]), SUBSTITUTION_COST)
            for letter in LEETSPEAK.get(character, b"")
        ]
        if len(observed) < 3:
            candidates += [
                (letter * len(observed), cost) for letter, cost in substitutions
            ]
        for letter, cost in (
            [(character, 0.0)]
            if _char_to_symbol(run[1]) > _DIGIT_SYMBOL
            else substitutions
        ):
            if len(observed) == 2:
                candidates.append((letter, cost + DOUBLING_COST))
            elif len(observed) > 2:
                candidates += [
                    (letter * repeats, cost + REPETITION_COST) for repeats in (1, 2)
                ]
        yield candidates


def _pad_texts(texts: Texts) -> Texts:
    """Append newlines to each text so that lookahead and lookbehind never reach another text."""
    empty, padding = (
        pa.scalar(text, texts.array.type) for text in ("", "\n" * NGRAM_ORDER)
    )
    return Texts(pc.binary_join_element_wise(texts.array, empty, padding))


def _char_to_symbol(character: str) -> int:
    category = unicodedata.category(character)
    return ord(character) if category[0] in "LM" else _DIGIT_SYMBOL * (category == "Nd")


def _decode_characters(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of the texts and their model symbols."""
    code_points = np.frombuffer(
        texts.data.tobytes().decode().encode("utf-32-le"), np.int32
    )
    counts = np.bincount(code_points)
    symbol_table = np.zeros(len(counts), np.uint64)
    symbol_table[counts > 0] = [
        _char_to_symbol(chr(code)) for code in np.flatnonzero(counts)
    ]
    return code_points, symbol_table[code_points]


def _truncate_context(context: int | np.ndarray, num_symbols: int) -> int | np.ndarray:
    return context & (2 ** (_SYMBOL_BITS * num_symbols) - 1)


def _ngram_slot(
    context: int | np.ndarray, symbol: int | np.ndarray, order: int
) -> int | np.ndarray:
    """Return the hash slot of the n-gram of length `order` that ends in `symbol`."""
    hashed = (
        context * 0xBF58476D1CE4E5B9
        + (symbol * (NGRAM_ORDER + 1) + order) * 0x9E3779B97F4A7C15
    )
    return (hashed & (2**64 - 1)) >> (64 - _SLOT_BITS)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(2**_SLOT_BITS, np.int64)
    for _, texts in iter_text_chunks(batches):
        _, symbols = _decode_characters(_pad_texts(texts.lower()))
        contexts = np.zeros_like(symbols)
        in_word = np.ones(len(symbols), bool)
        for offset in range(NGRAM_ORDER - 1):
            prev_symbols = np.roll(symbols, offset + 1)
            in_word &= prev_symbols > 0
            contexts |= (prev_symbols * in_word) << (_SYMBOL_BITS * offset)
        should_count = (symbols | contexts) > 0
        symbols = symbols[should_count]
        contexts = contexts[should_count]
        counts[_ngram_slot(0, 0, 0)] += len(symbols)
        for order in range(1, NGRAM_ORDER + 1):
            np.add.at(
                counts,
                _ngram_slot(
                    _truncate_context(contexts, order - 1), symbols, order
                ).view(np.int64),
                1,
            )
    yield pa.record_batch({"gram": np.flatnonzero(counts), "uses": counts[counts > 0]})


def _find_obfuscated_words(padded: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Find words with leetspeak next to a letter, a tripled letter, or 3+ spaced-out characters."""
    code_points, symbols = _decode_characters(padded)
    is_letter = symbols > _DIGIT_SYMBOL
    is_leet = np.isin(code_points, _LEET_CODES, kind="sort")
    in_word = is_leet | (symbols > 0)
    # Treat exclamation marks at the end of a word as punctuation, not leetspeak.
    is_suspect = is_letter & (
        np.roll(is_leet, 1) | np.roll(is_leet & (code_points != ord("!")), -1)
    )
    is_suspect |= (
        is_letter
        & (code_points == np.roll(code_points, 1))
        & (code_points == np.roll(code_points, -1))
    )

    is_isolated = in_word & ~np.roll(in_word, 1) & ~np.roll(in_word, -1)
    is_separator = np.isin(code_points, list(SEPARATORS), kind="sort")
    is_separator &= np.roll(is_isolated, 1) & np.roll(is_isolated, -1)
    is_separator &= np.roll(is_separator, 2) | np.roll(is_separator, -2)
    is_suspect |= is_letter & (np.roll(is_separator, 1) | np.roll(is_separator, -1))

    byte_offsets = np.flatnonzero(padded.data & 0xC0 != 0x80)
    byte_lengths = np.diff(byte_offsets, append=len(padded.data))
    starts, ends = padded.word_bounds(np.repeat(in_word | is_separator, byte_lengths))
    word_indices = np.unique(
        np.searchsorted(starts, byte_offsets[is_suspect], "right") - 1
    )
    return starts[word_indices], ends[word_indices]
