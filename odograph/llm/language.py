"""Language identification using unigram models over a fixed vocabulary of word pieces.

Each language has its own piece probabilities. A word's likelihood is summed over all of its
segmentations, which avoids bias towards any one language's tokenisation. Training counts the
words of the whole labelled corpus once, and then runs expectation-maximisation on those counts.

Every text, even noise, has a best-fitting language. That language is therefore also compared with
a uniform background model, which represents all languages not seen in training.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odograph.llm import arrays
from odograph.llm.segmentation import Lattice, Vocabulary
from odograph.llm.tasks import (
    clean_text,
    map_batches,
    broadcast_value,
    iter_text_chunks,
    with_text_columns,
)
from odograph.llm.texts import Texts, WordCache, Words, is_letter
from odograph.llm.tokens import get_tokenizer_path
from odograph.runtime import materialize, scratch_scope

UNDETERMINED = "und"
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
# Limits the size of the model (one value per language and piece), which is collected and broadcast.
MAX_LANGUAGES = 256
# Longer runs of letters, as in scripts without spaces, are split into multiple words.
MAX_WORD_BYTES = 240

_SMOOTHING_WEIGHT = 1e-3
# Prior probability that a word is foreign to its text's language (names, loanwords, code).
_FOREIGN_WORD_PRIOR = 0.25
# Prior log odds that a text is in a known language.
_KNOWN_LANGUAGE_LOG_ODDS = 1.5
_WORD_COUNT_BATCH_SIZE = 2**21


@dataclass(frozen=True)
class LanguageModel:
    """The log probability of each piece of `vocabulary` in each of `languages`."""

    vocabulary: Vocabulary
    languages: list[str]
    log_probabilities: np.ndarray

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add or replace the `lang_pred` and `score` columns, based only on `text`.

        The score is the language's posterior probability, with the log evidence divided by the
        square root of the word count because words are not independent. A text in an unknown
        language gets the closest known language and a low score. Null texts and texts without
        letters get `und` and 0, as do all texts if the model has no languages. Ties are broken by
        language name, in ascending order.
        """
        broadcast_state = broadcast_value(
            docs.sparkSession, (self, WordCache(np.float32))
        )
        output_types = {"lang_pred": "string", "score": "double"}
        return with_text_columns(
            docs, output_types, lambda texts: _classify(texts, *broadcast_state.value)
        )

    def lattice(self, words: list[bytes]) -> Lattice:
        """Build the segmentation lattice, prepending the space that marks the start of a word."""
        return self.vocabulary.lattice([b" " + word for word in words])


def train(
    docs: DataFrame, vocabulary_path: str | None = None, num_iterations: int = 3
) -> LanguageModel:
    """Train a model on the `text` and `lang` columns. Duplicate rows are counted each time.

    Rows with a null `lang` or no words are ignored. Empty input gives a model with no languages.
    """
    vocabulary = Vocabulary.from_rank_file(
        vocabulary_path or get_tokenizer_path(VOCABULARY_FILE)
    )
    labelled_df = docs.select(
        F.col("lang").cast("string"), clean_text().alias("text")
    ).dropna()
    word_counts = map_batches(
        labelled_df, _count_words, "lang string, word binary, uses long"
    )
    with scratch_scope(docs.sparkSession):
        word_counts = materialize(
            word_counts.groupBy("lang", "word").agg(F.sum("uses").alias("uses"))
        )
        lang_rows = (
            word_counts.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
        )
        if len(lang_rows) > MAX_LANGUAGES:
            raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values")
        uniform = np.full(
            (vocabulary.size, len(lang_rows)), -np.log(vocabulary.size), np.float32
        )
        model = LanguageModel(
            vocabulary, sorted(row.lang for row in lang_rows), uniform
        )
        for _ in range(num_iterations if lang_rows else 0):
            model = _run_em_step(model, word_counts)
    return model


def filter_known_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the unmodified rows whose text scores at least `min_score` for a known language."""
    nested_df = docs.select(F.struct("*").alias("original"), "text")
    is_known = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    return model.predict(nested_df).where(is_known).select("original.*")


def _split_words(lowercased: Texts) -> Words:
    starts, ends = lowercased.word_bounds(is_letter(lowercased.data))
    chunk_counts = -((starts - ends) // MAX_WORD_BYTES)
    if chunk_counts.max(initial=0) > 1:
        starts = np.repeat(
            starts, chunk_counts
        ) + MAX_WORD_BYTES * arrays.concat_ranges(0, chunk_counts)
        ends = np.minimum(np.repeat(ends, chunk_counts), starts + MAX_WORD_BYTES)
    return lowercased.spans(starts, ends)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def aggregate_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        grouped = pa.concat_tables(tables).group_by(["lang", "word"], use_threads=False)
        counts = grouped.aggregate([([], "count_all")])
        return counts.rename_columns({"count_all": "uses"}).to_batches()

    buffer = []
    for batch, texts in iter_text_chunks(batches):
        lowercased = texts.lower()
        words = _split_words(lowercased)
        langs = batch["lang"].take(arrays.group_indices(words.counts))
        buffer.append(
            pa.table({"lang": langs, "word": lowercased.take(words.starts, words.ends)})
        )
        if sum(map(len, buffer)) >= _WORD_COUNT_BATCH_SIZE:
            yield from aggregate_counts(buffer)
            buffer = []
    if buffer:
        yield from aggregate_counts(buffer)


def _run_em_step(model: LanguageModel, word_counts: DataFrame) -> LanguageModel:
    """Run one EM iteration, re-estimating piece probabilities from per-language expected counts."""
    broadcast_model = broadcast_value(word_counts.sparkSession, model)
    partial_sums = map_batches(
        word_counts,
        lambda batches: _compute_expected_counts(batches, broadcast_model.value),
        "cell long, uses double",
    )
    sums = partial_sums.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    broadcast_model.destroy()
    counts = np.zeros(model.log_probabilities.shape)
    counts.flat[sums["cell"].to_numpy()] = sums["uses"].to_numpy()
    smoothed = (1 - _SMOOTHING_WEIGHT) * counts / counts.sum(
        axis=0
    ) + _SMOOTHING_WEIGHT / len(counts)
    return replace(model, log_probabilities=np.log(smoothed).astype(np.float32))


def _compute_expected_counts(
    batches: Iterator[pa.RecordBatch], model: LanguageModel
) -> Iterator[pa.RecordBatch]:
    log_probs = model.log_probabilities.ravel()
    counts = np.zeros(len(log_probs))
    for batch in batches:
        lattice = model.lattice(batch["word"].to_pylist())
        lang_indices = pc.index_in(batch["lang"], pa.array(model.languages)).to_numpy()
        flat_indices = (
            lattice.pieces * len(model.languages) + lang_indices[lattice.words]
        )
        weights = (
            lattice.posteriors(log_probs[flat_indices])
            * batch["uses"].to_numpy()[lattice.words]
        )
        np.add.at(counts, flat_indices, weights)
    yield pa.record_batch({"cell": np.flatnonzero(counts), "uses": counts[counts != 0]})


def _classify(texts: Texts, model: LanguageModel, cache: WordCache) -> list:
    num_languages = len(model.languages)
    if not num_languages:
        return [pa.repeat(UNDETERMINED, len(texts)), np.zeros(len(texts))]

    def compute_log_ratios(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        lattice = model.lattice(words)
        log_likelihoods = lattice.log_likelihoods(
            model.log_probabilities.take(lattice.pieces, axis=0)
        )
        uniform = np.full(
            len(lattice.pieces), -np.log(model.vocabulary.size), np.float32
        )
        log_ratios = log_likelihoods - lattice.log_likelihoods(uniform)[:, None]
        return log_ratios.ravel(), np.full(len(words), num_languages)

    lowercased = texts.lower()
    words = _split_words(lowercased)
    word_log_ratios = cache.get(lowercased, words, compute_log_ratios)[0].reshape(
        -1, num_languages
    )
    rows = arrays.group_indices(words.counts)
    damping = np.sqrt(np.maximum(words.counts, 1))
    evidence = (
        np.array(
            [np.bincount(rows, column, len(texts)) for column in word_log_ratios.T]
        )
        / damping
    )
    best_lang = evidence.argmax(axis=0)
    posterior_if_known = 1 / np.exp(evidence - evidence.max(axis=0)).sum(axis=0)

    mixed_log_ratios = _mix_with_background(
        word_log_ratios[np.arange(len(rows)), best_lang[rows]]
    )
    log_odds = (
        _KNOWN_LANGUAGE_LOG_ODDS
        + np.bincount(rows, mixed_log_ratios, len(texts)) / damping
    )
    has_letter = pc.match_substring_regex(texts.array, r"\p{L}").to_numpy(
        zero_copy_only=False
    )
    labels = pa.array([*model.languages, UNDETERMINED]).take(
        np.where(has_letter, best_lang, num_languages)
    )
    return [
        labels,
        has_letter * posterior_if_known * np.exp(-np.logaddexp(0, -log_odds)),
    ]


def _mix_with_background(log_ratios: np.ndarray) -> np.ndarray:
    """Mix the background model into per-word log-likelihood ratios to bound each word's penalty."""
    log_native_prior = math.log1p(-_FOREIGN_WORD_PRIOR)
    log_foreign_prior = math.log(_FOREIGN_WORD_PRIOR)
    return np.logaddexp(log_ratios + log_native_prior, log_foreign_prior)
