"""Detect near-duplicate documents with b-bit MinHash.

1. Sketch each text in one pass: LSH band keys from the full MinHash values, and a signature from
   their low bits.
2. Deduplicate documents with identical shingle sets, keeping one representative.
3. Compare representatives that share a band by signature. Those with an estimated similarity near
   or above the threshold are connected into candidate groups.
4. Only then shuffle the texts by candidate group, and verify edges on the full shingle sets.

A template can put millions of dissimilar documents into one bucket. Such a large group is not
compared pairwise: it is split losslessly by prefix filtering on its members' rarest shared shingles
(Xiao et al., 2008).
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from odograph.llm import arrays
from odograph.llm.corpus import normalize_docs
from odograph.llm.linking import find_spanning_edges
from odograph.llm.signatures import BitLayout
from odograph.llm.tasks import with_text_columns
from odograph.llm.texts import Texts, to_binary_array, to_list_array
from odograph.operators.joins import SkewAwareLookup
from odograph.runtime import materialize

DOCS_PER_BLOCK = 2048
# A group is large if more than this many blocks' worth of members are not connected to its pivot.
LARGE_GROUP_BLOCKS = 2

_SKETCH_TYPES = {
    "n_shingles": "long",
    "n_bytes": "long",
    "digest": "binary",
    "buckets": "array<long>",
    "signature": "array<long>",
}
# The similarity estimate may be this many standard errors below the threshold.
_STANDARD_ERRORS = 6
# When sizing blocks, this many bytes of text count as one additional document.
_BYTES_PER_DOCUMENT = 2048


@dataclass(frozen=True)
class MinHashScheme:
    """Matches documents whose word shingle sets have a Jaccard similarity of at least `min_percent`.

    Words are split on ASCII whitespace, with A to Z lowercased; shingles are compared by 64-bit
    hash. A pair exactly at the threshold shares no band with probability at most `miss_rate`.
    """

    shingle_words: int = 5
    min_percent: int = 80
    permutations: int = 384
    bits: int = 2
    miss_rate: float = 1e-6

    @property
    def layout(self) -> BitLayout:
        """The bit layout used to pack MinHash values into a signature."""
        return BitLayout(self.permutations, self.bits)

    @property
    def band_rows(self) -> int:
        """The maximum rows per band that satisfy `miss_rate`; more rows mean fewer candidates."""
        threshold = self.min_percent / 100
        valid_row_counts = (
            rows
            for rows in range(1, self.permutations + 1)
            if (1 - threshold**rows) ** (self.permutations // rows) <= self.miss_rate
        )
        return max(valid_row_counts, default=1)

    def sketch(self, texts: Texts) -> list:
        """Return each text's shingle count, byte size, 128-bit set digest, band keys and signature."""
        sets = self.shingle_sets(texts)
        padded = [
            shingles if len(shingles) else np.zeros(1, np.uint64) for shingles in sets
        ]
        hashes = np.concatenate(padded)
        starts = arrays.counts_to_offsets(list(map(len, padded)))[:-1]
        checksums = [
            np.add.reduceat(values, starts) for values in (hashes, arrays.mix64(hashes))
        ]

        # Multiplying by an odd number permutes the odd 32-bit integers.
        factors = arrays.mix64(np.arange(self.permutations)).astype(np.uint32) | 1
        odd_hashes = hashes.astype(np.uint32) | 1
        minhashes = np.column_stack(
            [np.minimum.reduceat(odd_hashes * factor, starts) for factor in factors]
        )
        minhashes = arrays.mix64(minhashes + (np.arange(self.permutations) << 32))

        rows = self.band_rows
        bands = self.permutations // rows
        buckets = (
            minhashes[:, : bands * rows].reshape(len(texts), bands, rows).sum(axis=2)
        )
        return [
            np.fromiter(map(len, sets), int),
            np.diff(texts.offsets),
            to_binary_array(np.column_stack(checksums).ravel(), np.full(len(texts), 2)),
            to_list_array(buckets.astype(np.int64).ravel(), np.full(len(texts), bands)),
            to_list_array(
                self.layout.pack(minhashes).ravel(),
                np.full(len(texts), self.layout.words),
            ),
        ]

    def shingle_sets(self, texts: Texts) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text."""
        sets = []
        for _, chunk in texts.chunks():
            hashes, counts = chunk.lower_ascii().words().shingles(self.shingle_words)
            for shingles in np.split(hashes, np.cumsum(counts)[:-1]):
                shingles.sort()
                sets.append(
                    np.append(shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]])
                )
        return sets

    def by_signature(
        self, block: pa.RecordBatch
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        """Build a predicate on estimated similarity, with a wide margin to avoid false negatives."""
        layout = self.layout
        threshold = self.min_percent / 100
        collision_prob = 2.0**-self.bits
        match_prob = collision_prob + (1 - collision_prob) * threshold
        std_error = math.sqrt(match_prob * (1 - match_prob) / self.permutations) / (
            1 - collision_prob
        )
        cutoff = threshold - _STANDARD_ERRORS * std_error
        signatures = block["signature"].flatten().to_numpy().reshape(len(block), -1)
        return (
            lambda member, others: layout.estimate(
                signatures[member], signatures[others]
            )
            >= cutoff
        )

    def by_whole_set(
        self, block: pa.RecordBatch
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        """Build a predicate on exact Jaccard similarity.

        Near duplicates differ little from the block's majority shingles, so each set is stored as
        a delta from those. Two sets have the same symmetric difference as their deltas.
        """
        sets = self.shingle_sets(Texts(block["text"]))
        sizes = np.fromiter(map(len, sets), int)
        vocabulary, doc_freqs = np.unique(np.concatenate(sets), return_counts=True)
        majority_shingles = vocabulary[2 * doc_freqs > len(sets)]
        deltas = [
            np.setxor1d(shingles, majority_shingles, assume_unique=True)
            for shingles in sets
        ]
        delta_sizes = np.fromiter(map(len, deltas), int)
        offsets = arrays.counts_to_offsets(delta_sizes)
        shingle_ids = np.searchsorted(vocabulary, np.concatenate(deltas))

        def is_similar(member: int, others: np.ndarray) -> np.ndarray:
            in_member_delta = np.zeros(len(vocabulary), bool)
            in_member_delta[shingle_ids[offsets[member] : offsets[member + 1]]] = True
            hits = in_member_delta[
                shingle_ids[arrays.concat_ranges(offsets[others], delta_sizes[others])]
            ]
            overlap = np.diff(
                arrays.counts_to_offsets(hits)[
                    arrays.counts_to_offsets(delta_sizes[others])
                ]
            )
            diff_size = delta_sizes[member] + delta_sizes[others] - 2 * overlap
            total_size = sizes[member] + sizes[others]
            return 100 * (total_size - diff_size) >= self.min_percent * (
                total_size + diff_size
            )

        return is_similar


def group_near_duplicates(
    docs: DataFrame,
    scheme: MinHashScheme = MinHashScheme(),
    block_documents: int = DOCS_PER_BLOCK,
) -> DataFrame:
    """Cluster near duplicates, returning `doc_id`, `n_shingles`, `component_id` and `kept`.

    `component_id` is the minimum id in the connected component, and only that document is kept.
    A text shorter than one shingle counts as a single shingle; a null or blank text has no
    shingles and matches nothing. Rows with a null id are dropped, duplicate ids keep their
    greatest text, and other columns are ignored. Empty input gives empty output.
    `block_documents` limits how many documents a task compares at once and does not affect the
    result.
    """
    docs = normalize_docs(docs)
    sketches = materialize(
        with_text_columns(docs, _SKETCH_TYPES, scheme.sketch).drop("text")
    )
    duplicate_digests = (
        sketches.where("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    sketches = SkewAwareLookup(sketches, duplicate_digests, ["digest"]).join("left")
    sketches = sketches.withColumn("original", F.coalesce("original", "doc_id"))
    representatives = sketches.where("doc_id = original AND n_shingles > 0")

    def link_large_groups(crowds: DataFrame) -> DataFrame:
        subgroups = _get_group_members(
            _split_crowds(crowds, scheme), representatives, docs, block_documents
        )
        return find_spanning_edges(subgroups, scheme.by_whole_set).all()

    buckets = _get_bucket_members(representatives, block_documents)
    max_unresolved = LARGE_GROUP_BLOCKS * block_documents
    candidate_edges = find_spanning_edges(
        buckets, scheme.by_signature, max_unresolved, _link_all_candidates
    )
    candidates = _get_group_members(
        candidate_edges.components(), representatives, docs, block_documents
    )
    components = find_spanning_edges(
        candidates, scheme.by_whole_set, max_unresolved, link_large_groups
    ).least_ids()

    all_docs = sketches.select("doc_id", "n_shingles", "original")
    labeled = SkewAwareLookup(
        all_docs, components.toDF("original", "least"), ["original"]
    ).join("left")
    component_id = F.coalesce("least", "original")
    is_kept = F.col("doc_id") == component_id
    return labeled.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_kept.alias("kept"),
    )


def _get_bucket_members(representatives: DataFrame, block_documents: int) -> DataFrame:
    """Return the signatures in each shared bucket, deduplicating buckets with identical members."""
    entries = representatives.select("doc_id", F.explode("buckets").alias("bucket"))
    bucket_stats = entries.groupBy("bucket").agg(
        F.count("*").alias("size"),
        F.min("doc_id").alias("pivot"),
        F.bit_xor(F.xxhash64("doc_id")).alias("group"),
    )
    # Both sides are reshuffled, which lets adaptive query execution split a skewed bucket.
    members = entries.join(materialize(bucket_stats.where("size > 1")), "bucket")
    return (
        members.drop("bucket")
        .distinct()
        .join(representatives.select("doc_id", "signature"), "doc_id")
        .withColumn("blocks", F.ceil(F.col("size") / block_documents))
    )


def _get_group_members(
    groups: DataFrame, representatives: DataFrame, docs: DataFrame, block_documents: int
) -> DataFrame:
    """Return the members of each candidate group, joined with their texts."""
    members = groups.toDF("doc_id", "group")
    members = materialize(
        members.join(representatives.select("doc_id", "n_bytes"), "doc_id")
    )
    weighted_size = F.count("*") + F.sum("n_bytes") / _BYTES_PER_DOCUMENT
    group_stats = members.groupBy("group").agg(
        F.count("*").alias("size"),
        F.min("doc_id").alias("pivot"),
        F.least(F.ceil(weighted_size / block_documents), F.count("*")).alias("blocks"),
    )
    members = SkewAwareLookup(members.drop("n_bytes"), group_stats, ["group"]).join(
        "inner"
    )
    return SkewAwareLookup(docs, members, ["doc_id"]).join("inner")


def _link_all_candidates(crowds: DataFrame) -> DataFrame:
    return crowds.selectExpr("known AS source", "pivot AS target")


def _split_crowds(crowds: DataFrame, scheme: MinHashScheme) -> DataFrame:
    """Split large groups into overlapping subgroups (`doc_id`, `group`) covering all remaining edges.

    This is prefix filtering: two sets are compared in the subgroup of their rarest shared shingle.
    Their intersection contains only shingles that are at least as frequent, so each set must have
    enough of those. The bound is stricter for the smaller set, which must share a larger fraction.
    """

    def compute_shingles(texts: Texts) -> list[pa.Array]:
        sets = scheme.shingle_sets(texts)
        return [
            to_list_array(np.concatenate(sets).view(np.int64), list(map(len, sets)))
        ]

    members = with_text_columns(crowds, {"shingles": "array<long>"}, compute_shingles)
    shingles = materialize(members.select("doc_id", "known", "shingles")).selectExpr(
        "doc_id", "known", "bigint(size(shingles)) AS n", "explode(shingles) AS shingle"
    )
    doc_freqs = shingles.groupBy("shingle").count().where("count > 1")
    freq_rank = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.desc("count"), "shingle")
    )
    percent = scheme.min_percent
    scaled_min_overlap = scheme.min_percent * F.col("n")
    prefix_shingles = materialize(
        SkewAwareLookup(shingles, doc_freqs, ["shingle"])
        .join("inner")
        .withColumn("reach", freq_rank.cast("long"))
        .where(100 * F.col("reach") >= scaled_min_overlap)
    )
    groups = prefix_shingles.groupBy("shingle").agg(
        F.bit_xor(F.xxhash64("doc_id")).alias("group"),
        F.bool_or((100 + percent) * F.col("reach") >= 2 * scaled_min_overlap).alias(
            "has_smaller_set"
        ),
        (F.min("known") != F.max("known")).alias("is_open"),
    )
    groups = groups.where("has_smaller_set AND is_open").select("shingle", "group")
    return (
        SkewAwareLookup(prefix_shingles, groups, ["shingle"])
        .join("inner")
        .select("doc_id", "group")
        .distinct()
    )
