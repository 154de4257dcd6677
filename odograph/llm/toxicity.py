"""Score texts for toxicity after deobfuscating them.

Features are the length-normalized term frequencies of words and stems in the deobfuscated text.
Spark selects those associated with the toxic label, and a sparse logistic regression is fitted on
them. Weights are non-negative, so adding benign words cannot cancel out an insult.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odograph.llm import arrays
from odograph.llm.corpus import normalize_docs
from odograph.llm.deobfuscation import Deobfuscator
from odograph.llm.tasks import (
    map_batches,
    broadcast_value,
    iter_text_chunks,
    with_text_columns,
)
from odograph.llm.texts import Texts, is_letter, to_list_array
from odograph.runtime import materialize_with_metrics, scratch_scope

MAX_TRAINING_DOCUMENTS = 20_000
MAX_FEATURES = 2000
STEM_BYTE_LENGTHS = range(3, 13)

# Term frequency saturation: a feature's value is 0.5 at about one occurrence per this many words.
_WORDS_PER_USE = 400
_L1_PENALTY = 0.3
_L2_PENALTY = 0.003
_FIT_ITERATIONS = 40
_FILTER_BITS = 18


@dataclass(frozen=True)
class ToxicityModel:
    """A `deobfuscator` and a linear model with `weights` for the sorted hashes in `features`."""

    deobfuscator: Deobfuscator
    features: np.ndarray
    weights: np.ndarray
    bias: float = 0.0

    def score(self, docs: DataFrame, with_restored: bool = False) -> DataFrame:
        """Add or replace a `score` column from 0 to 1 and, optionally, the `restored` text.

        Only `text` is read, so identical texts get the same score. Null and empty texts get the
        lowest score, and an empty input returns an empty DataFrame.
        """
        broadcast_model = broadcast_value(docs.sparkSession, self)
        output_types = {"score": "double"} | (
            {"restored": "string"} if with_restored else {}
        )

        def score_batch(texts: Texts) -> list:
            model = broadcast_model.value
            restored = model.deobfuscator.restore(texts)
            rows, feature_indices, values = model.strengths(restored)
            logits = model.bias + np.bincount(
                rows, values * model.weights[feature_indices], len(texts)
            )
            return [_sigmoid(logits), restored.array][: len(output_types)]

        return with_text_columns(docs, output_types, score_batch)

    def strengths(self, restored: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text-by-feature matrix in COO format: rows, columns and values below 1."""
        rows, hashes, word_counts = _extract_stems(restored)
        candidates = np.flatnonzero(self._may_hold[hashes & (2**_FILTER_BITS - 1)])
        hits, feature_indices = arrays.lookup_sorted(self.features, hashes[candidates])
        packed_keys, term_counts = np.unique(
            rows[candidates[hits]] << 32 | feature_indices, return_counts=True
        )
        rows, feature_indices = np.divmod(packed_keys, 2**32)
        return (
            rows,
            feature_indices,
            term_counts / (term_counts + 1 + word_counts[rows] / _WORDS_PER_USE),
        )

    @cached_property
    def _may_hold(self) -> np.ndarray:
        return (
            np.bincount(
                self.features & (2**_FILTER_BITS - 1), minlength=2**_FILTER_BITS
            )
            > 0
        )


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_features: int = MAX_FEATURES,
) -> ToxicityModel:
    """Train the character model on all `docs`, and fit the weights on a sample of `labels`.

    `labels` has `doc_id` and `toxic` (0 or 1). Up to `max_documents` labelled ids are sampled by
    hash, which together with `max_features` bounds the matrix collected to the driver. Null labels
    and ids are ignored. An id with several labels is toxic if any label is, and an id with several
    texts uses the maximum text. Without toxic examples, every text gets the same low score.
    """
    spark = docs.sparkSession
    deobfuscator = Deobfuscator.train(docs)
    doc_labels = labels.select(
        F.col("doc_id").cast("long"), F.col("toxic").cast("boolean")
    ).dropna()
    doc_labels = doc_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    # Sample keys are uniformly distributed, so this filter keeps the final sort small at any scale.
    sample_key = F.pmod(F.xxhash64("doc_id"), F.lit(doc_labels.count() + 1))
    doc_labels = (
        doc_labels.where(sample_key <= 2 * max_documents)
        .orderBy(sample_key, "doc_id")
        .limit(max_documents)
    )
    examples = normalize_docs(docs).join(F.broadcast(doc_labels), "doc_id")
    broadcast_deobfuscator = broadcast_value(spark, deobfuscator)
    examples = with_text_columns(
        examples,
        {"text": "string"},
        lambda texts: [broadcast_deobfuscator.value.restore(texts).array],
    )
    with scratch_scope(spark):
        examples, counts = materialize_with_metrics(examples, toxic=F.count_if("toxic"))
        base_rate = (counts["toxic"] + 0.1) / (counts["rows"] + 1)
        features = _select_features(examples, base_rate, max_features)
        model = ToxicityModel(deobfuscator, features, np.zeros(len(features)))
        weights, bias = _fit_logistic_regression(
            _build_feature_matrix(examples, model), len(features)
        )
    return replace(
        model, features=features[weights > 0], weights=weights[weights > 0], bias=bias
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _extract_stems(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index and hash of every word and stem, and the word count per text."""
    texts = texts.without_typography()
    words = texts.words(is_letter)
    stem_counts = np.clip(
        words.ends - words.starts - STEM_BYTE_LENGTHS.start, 0, len(STEM_BYTE_LENGTHS)
    )
    starts = np.repeat(words.starts, stem_counts)
    stem_hashes = arrays.span_hashes(
        texts.data,
        starts,
        starts + arrays.concat_ranges(STEM_BYTE_LENGTHS.start, stem_counts),
    )
    rows = arrays.group_indices(words.counts)
    hashes = np.append(words.hashes, ~stem_hashes).view(np.int64)
    return np.append(rows, np.repeat(rows, stem_counts)), hashes, words.counts


def _select_features(
    examples: DataFrame, base_rate: float, max_features: int
) -> np.ndarray:
    """Select the features whose toxic document rate most significantly exceeds `base_rate`."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_text_chunks(batches):
            rows, hashes, _ = _extract_stems(texts)
            features, feature_indices = np.unique(hashes, return_inverse=True)
            packed_keys = np.sort(feature_indices << 32 | rows)
            feature_indices, rows = np.divmod(
                packed_keys[arrays.find_runs(packed_keys)[0]], 2**32
            )
            is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[rows]
            toxic_counts = np.bincount(
                feature_indices[is_toxic], minlength=len(features)
            )
            yield pa.record_batch(
                [features, np.bincount(feature_indices), toxic_counts],
                ["hash", "all", "toxic"],
            )

    grouped_counts = map_batches(
        examples, count_doc_frequencies, "hash long, all long, toxic long"
    ).groupBy("hash")
    significance = (F.sum("toxic") - base_rate * F.sum("all")) / F.sqrt(F.sum("all"))
    feature_scores = grouped_counts.agg(
        significance.alias("surplus"), F.sum("toxic").alias("toxic")
    )
    top_features = (
        feature_scores.where("surplus > 0 AND toxic > 1")
        .orderBy(F.desc("surplus"), "hash")
        .limit(max_features)
    )
    return np.sort(top_features.select("hash").toArrow()["hash"].to_numpy())


def _build_feature_matrix(examples: DataFrame, model: ToxicityModel) -> pa.Table:
    broadcast_model = broadcast_value(examples.sparkSession, model)

    def to_sparse_rows(texts: Texts) -> list:
        rows, *indices_and_values = broadcast_model.value.strengths(texts)
        return [
            to_list_array(array, np.bincount(rows, minlength=len(texts)))
            for array in indices_and_values
        ]

    output_types = {"features": "array<long>", "strengths": "array<double>"}
    return (
        with_text_columns(examples, output_types, to_sparse_rows)
        .drop("text")
        .toArrow()
        .sort_by("doc_id")
    )


def _fit_logistic_regression(
    matrix: pa.Table, num_features: int
) -> tuple[np.ndarray, float]:
    """Fit an elastic-net logistic regression with non-negative weights by coordinate descent."""
    labels = matrix["toxic"].to_numpy().astype(float)
    index_lists, value_lists = (
        matrix[name].combine_chunks() for name in ("features", "strengths")
    )
    feature_indices = index_lists.flatten().to_numpy()
    order = np.argsort(feature_indices, kind="stable")
    split_points = np.cumsum(np.bincount(feature_indices, None, num_features))
    rows_by_feature = np.split(
        index_lists.value_parent_indices().to_numpy()[order], split_points
    )
    values_by_feature = np.split(value_lists.flatten().to_numpy()[order], split_points)

    # One pseudo-observation with label 0.1 keeps the bias finite for any set of labels.
    weights = np.zeros(num_features)
    bias = -2.0
    margins = np.zeros(len(labels))
    for _ in range(_FIT_ITERATIONS):
        probs = _sigmoid(bias + np.append(margins, 0))
        step = (labels.sum() + 0.1 - probs.sum()) / (probs @ (1 - probs))
        bias += np.clip(step, -1, 1)
        for feature, (rows, values) in enumerate(
            zip(rows_by_feature[:num_features], values_by_feature)
        ):
            probs = _sigmoid(bias + margins[rows])
            weight = weights[feature]
            gradient = (
                values @ (labels[rows] - probs) - _L1_PENALTY - _L2_PENALTY * weight
            )
            if weight or gradient > 0:
                step = gradient / (
                    (values * values) @ (probs * (1 - probs)) + _L2_PENALTY
                )
                step = max(min(step, 1.0), -min(weight, 1.0))
                weights[feature] += step
                margins[rows] += step * values
    return weights, float(bias)
