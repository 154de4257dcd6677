"""Encode texts to token ids that exactly match the output of a `tokenizers` file."""

import os
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

from odograph.llm import arrays
from odograph.llm.texts import Texts, WordCache, Words, to_binary_array, is_not_space

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

_PROBE_TEXT = "It's one,  two.\n\tThree 45 über-all (end)."
_WORDS_PER_CALL = 500


def get_tokenizer_path(name: str) -> str:
    """Return the path of a vocabulary file in the directory set by `TOKENIZER_DIR`."""
    if TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise ValueError(f"Set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}")
    return os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], name)


class Encoder:
    """Encodes without special tokens, truncation or padding. Broadcast it before first use.

    If the tokenizer encodes words independently, each word is encoded once and cached, which is
    many times faster. Other tokenizers fall back to encoding the full texts.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._cache = WordCache(np.uint32)

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count per text."""
        if not self._reads_words_alone:
            return self._encode_each(texts.array.to_pylist())
        return self._encode_by_word(texts)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default: Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _ends_word(self) -> np.ndarray:
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab()
        is_word_end = np.zeros(max(vocabulary.values()) + 1, bool)
        if suffix:
            is_word_end[
                [
                    token_id
                    for token, token_id in vocabulary.items()
                    if token.endswith(suffix)
                ]
            ] = True
        return is_word_end

    @cached_property
    def _reads_words_alone(self) -> bool:
        return self._ends_word.any() and np.array_equal(
            self._encode_by_word(Texts.of([_PROBE_TEXT]))[0],
            self._encode_each([_PROBE_TEXT])[0],
        )

    def _encode_each(self, strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        ids = [encoding.ids for encoding in encodings]
        return np.fromiter(chain.from_iterable(ids), np.uint32), np.fromiter(
            map(len, ids), int
        )

    def _encode_by_word(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        texts, words = _normalize_words(texts)
        ids, counts = self._cache.get(texts, words, self._encode_words)
        return ids, np.diff(arrays.counts_to_offsets(counts)[words.offsets])

    def _encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        strings = np.array([word.decode() for word in words], object)
        is_alpha = np.fromiter(map(str.isalpha, strings), bool)
        alpha_words = strings[is_alpha].tolist()
        other_words = strings[~is_alpha].tolist()
        ids, counts = map(
            np.concatenate,
            zip(self._encode_each(other_words), self._encode_plain(alpha_words)),
        )
        inverse_order = np.argsort(np.argsort(is_alpha, kind="stable"), kind="stable")
        return (
            ids[
                arrays.concat_ranges(
                    arrays.counts_to_offsets(counts)[inverse_order],
                    counts[inverse_order],
                )
            ],
            counts[inverse_order],
        )

    def _encode_plain(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode alphabetic words in batches, then split the ids at end-of-word tokens."""
        batch_starts = range(0, len(words), _WORDS_PER_CALL)
        ids, _ = self._encode_each(
            [" ".join(words[start : start + _WORDS_PER_CALL]) for start in batch_starts]
        )
        word_ends = np.flatnonzero(self._ends_word[ids])
        if len(word_ends) != len(words):
            return self._encode_each(words)
        return ids, np.diff(word_ends, prepend=-1)


def _normalize_words(texts: Texts) -> tuple[Texts, Words]:
    """Split on whitespace and normalize words to fewer forms without changing their tokenization.

    An initial capital followed by a-z is lowercased, and a trailing comma or period after a
    lowercase Latin letter is split off as a separate word.
    """
    data = texts.data.copy()
    starts, ends = texts.word_bounds(is_not_space(data))
    first = starts[ends - starts > 2]
    last = ends[ends - starts > 2] - 1
    data[first[(data[first] - ord("A") < 26) & (data[first + 1] - ord("a") < 26)]] |= 32
    punct_positions = last[(data[last] == ord(",")) | (data[last] == ord("."))]
    # In UTF-8, the letters U+00DF to U+00F6 are encoded as C3 9F to C3 B6.
    is_accented = (data[punct_positions - 2] == 0xC3) & (
        data[punct_positions - 1] - 0x9F <= 0xB6 - 0x9F
    )
    split_points = punct_positions[
        is_accented | (data[punct_positions - 1] - ord("a") < 26)
    ]
    normalized = Texts(to_binary_array(data, np.diff(texts.offsets)))
    starts, ends = (
        np.sort(np.append(bounds, split_points), kind="stable")
        for bounds in (starts, ends)
    )
    return normalized, normalized.spans(starts, ends)
