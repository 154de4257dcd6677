"""Find benchmark items in documents, even when their passages are reordered or interrupted.

Documents are joined with items on seeds of `min_match` tokens. A pair whose shared seeds could
cover enough of the item is tiled greedily, and is a leak if the tiles do cover that much.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from odograph.llm import arrays
from odograph.llm.corpus import normalize_docs
from odograph.llm.tasks import (
    clean_text,
    map_batches,
    broadcast_value,
    iter_text_chunks,
)
from odograph.llm.texts import Texts, Words, is_letter_or_digit
from odograph.llm.tiling import greedy_string_tiling
from odograph.operators.joins import SkewAwareLookup, can_broadcast
from odograph.runtime import materialize, materialize_with_metrics

COMMON_SEED_THRESHOLD = 32

_LEAK_SCHEMA = (
    "doc_id long, item_id long, coverage double,"
    " tiles array<struct<item_start: long, doc_start: long, length: long>>"
)
_TILES_ARROW_TYPE = pa.list_(
    pa.struct({"item_start": "int64", "doc_start": "int64", "length": "int64"})
)
_LEAK_ARROW_TYPE = pa.struct(
    {
        "doc_id": "int64",
        "item_id": "int64",
        "coverage": "double",
        "tiles": _TILES_ARROW_TYPE,
    }
)
_FILTER_BITS = 22


@dataclass(frozen=True)
class LeakCriterion:
    """An item has leaked if tiles of at least `min_match` tokens cover `min_coverage` of it.

    Tokens are lowercased alphanumeric runs, so matching ignores punctuation and whitespace.
    """

    min_match: int = 4
    min_coverage: float = 0.6

    def leak(
        self, doc_id: int, item_id: int, doc: np.ndarray, item: np.ndarray
    ) -> list[tuple]:
        """Return a list with one result row if the token sequences are a leak, else no rows."""
        tiles = greedy_string_tiling(item, doc, self.min_match)
        coverage = sum(tile.length for tile in tiles) / len(item)
        return [(doc_id, item_id, coverage, sorted(tiles))] * (
            coverage >= self.min_coverage
        )

    def is_within_reach(self, shared_seeds, assumed_covered, num_tokens):
        """Check whether the coverage upper bound meets `min_coverage`, for arrays or columns."""
        return (
            shared_seeds * self.min_match + assumed_covered
        ) / num_tokens >= self.min_coverage


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    criterion: LeakCriterion = LeakCriterion(),
    common_seed_items: int = COMMON_SEED_THRESHOLD,
) -> DataFrame:
    """Return one row per document and leaked item: `doc_id`, `item_id`, `coverage` and `tiles`.

    `benchmark` has `item_id` and `text`. If its measured size is small enough, it is broadcast and
    the documents are not shuffled; otherwise both sides are shuffled by seed, with the same result.
    Seeds that occur more than `common_seed_items` times in the benchmark are excluded from the
    join wherever that cannot cause a missed leak.

    Null texts are treated as empty, and texts shorter than a seed never match. Benchmark rows are
    deduplicated, and `item_id` may be null. Documents with a null id are dropped, and duplicate ids
    keep the maximum text. Other columns are ignored, and empty input gives an empty result.
    """
    spark = docs.sparkSession
    docs = normalize_docs(docs)
    items = benchmark.select(
        F.col("item_id").cast("long"), clean_text().alias("text")
    ).distinct()
    items, item_metrics = materialize_with_metrics(
        items.withColumn("item", F.xxhash64("item_id", "text")),
        bytes=F.sum(F.octet_length("text")),
    )
    seeds, seed_metrics = materialize_with_metrics(
        _build_item_seeds(items, criterion, common_seed_items)
    )
    if not can_broadcast(
        spark, seed_metrics["rows"] + item_metrics["rows"], item_metrics["bytes"] or 0
    ):
        return _join_by_seed(docs, items, seeds, criterion)
    index = broadcast_value(
        spark, _SeedIndex(items.toArrow(), seeds.toArrow(), criterion)
    )
    return map_batches(docs, lambda batches: index.value.search(batches), _LEAK_SCHEMA)


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, criterion: LeakCriterion = LeakCriterion()
) -> DataFrame:
    """Aggregate `find_leaks` per document: `doc_id`, `contaminated`, max `coverage`, `item_ids`.

    An uncontaminated document has a coverage of 0 and empty `item_ids`.
    """
    leaks = find_leaks(docs, benchmark, criterion).groupBy("doc_id")
    leaks = leaks.agg(
        F.max("coverage").alias("coverage"), F.collect_set("item_id").alias("items")
    )
    doc_ids = docs.select(F.col("doc_id").cast("long")).dropna().distinct()
    return doc_ids.join(leaks, "doc_id", "left").select(
        "doc_id",
        F.col("coverage").isNotNull().alias("contaminated"),
        F.zeroifnull("coverage").alias("coverage"),
        F.sort_array(F.coalesce("items", F.array())).alias("item_ids"),
    )


def _tokens(texts: Texts) -> Words:
    return texts.lower().without_typography().words(is_letter_or_digit)


def _extract_seeds(df: DataFrame, id_col: str, ngram_size: int) -> DataFrame:
    """Return one row per seed: `id_col`, hash `key`, `start` and the text's length in `tokens`."""

    def explode_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_text_chunks(batches):
            tokens = _tokens(texts)
            keys, counts = tokens.grams(ngram_size)
            rows = arrays.group_indices(counts)
            columns = (
                batch[id_col].take(rows),
                keys.view(np.int64),
                arrays.concat_ranges(0, counts),
            )
            yield pa.record_batch(
                [*columns, tokens.counts[rows]], [id_col, "key", "start", "tokens"]
            )

    schema = f"{id_col} long, key long, start long, tokens long"
    return map_batches(df.select(id_col, "text"), explode_seeds, schema)


def _build_item_seeds(
    items: DataFrame, criterion: LeakCriterion, common_seed_items: int
) -> DataFrame:
    """Return the item seeds to join on. Common seeds are dropped and their tokens assumed covered
    (counted in `granted`), unless those tokens alone could meet the coverage threshold.
    """
    seeds = materialize(_extract_seeds(items, "item", criterion.min_match))
    common_seeds = (
        seeds.groupBy("key").count().where(F.col("count") > common_seed_items)
    )
    is_common = F.col("count").isNotNull()
    item_window = Window.partitionBy("item")
    prev_start = F.lag("start").over(
        Window.partitionBy("item", is_common).orderBy("start")
    )
    added_tokens = F.when(
        is_common, F.least(F.col("start") - prev_start, F.lit(criterion.min_match))
    )
    seeds = (
        SkewAwareLookup(seeds, common_seeds, ["key"])
        .join("left")
        .repartition("item")
        .withColumn("adds", F.zeroifnull(added_tokens))
        .withColumn("granted", F.sum("adds").over(item_window))
    )
    keep_all_seeds = criterion.is_within_reach(0, F.col("granted"), F.col("tokens"))
    assumed_covered = (
        F.when(keep_all_seeds, 0).otherwise(F.col("granted")).alias("granted")
    )
    return seeds.where(keep_all_seeds | ~is_common).select(
        "key", "item", "tokens", assumed_covered
    )


def _join_by_seed(
    docs: DataFrame, items: DataFrame, seeds: DataFrame, criterion: LeakCriterion
) -> DataFrame:
    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_text_chunks(batches):
            doc_tokens = _tokens(texts)
            item_tokens = _tokens(Texts(batch["item_text"]))
            leaks = []
            for row, ids in enumerate(batch.select(["doc_id", "item_id"]).to_pylist()):
                leaks += criterion.leak(
                    **ids, doc=doc_tokens.of(row), item=item_tokens.of(row)
                )
            yield pa.RecordBatch.from_struct_array(pa.array(leaks, _LEAK_ARROW_TYPE))

    candidates = (
        _extract_seeds(docs, "doc_id", criterion.min_match)
        .select("doc_id", "key")
        .distinct()
        .join(seeds, "key")
        .groupBy("doc_id", "item", "granted", "tokens")
        .count()
        .where(
            criterion.is_within_reach(F.col("count"), F.col("granted"), F.col("tokens"))
        )
    )
    pairs = candidates.join(items.withColumnRenamed("text", "item_text"), "item")
    return map_batches(pairs.join(docs, "doc_id"), verify_candidates, _LEAK_SCHEMA)


class _SeedIndex:
    """In-memory index of a small benchmark's seeds and tokens, for a map-side join."""

    def __init__(self, items: pa.Table, seeds: pa.Table, criterion: LeakCriterion):
        items = items.sort_by("item")
        seeds = seeds.sort_by("key")
        self._criterion = criterion
        self._item_ids = items["item_id"].to_pylist()
        self._tokens = _tokens(Texts(items["text"]))
        self._keys = seeds["key"].to_numpy()
        self._items = np.searchsorted(
            items["item"].to_numpy(), seeds["item"].to_numpy()
        )
        self._granted = np.zeros(len(items), int)
        self._granted[self._items] = seeds["granted"].to_numpy()
        self._may_hold = np.zeros(2**_FILTER_BITS, bool)
        self._may_hold[self._keys & (2**_FILTER_BITS - 1)] = True

    def search(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_text_chunks(batches):
            tokens, leaks = _tokens(texts), []
            for row, item in self._candidates(tokens):
                ids = batch["doc_id"][row].as_py(), self._item_ids[item]
                leaks += self._criterion.leak(
                    *ids, tokens.of(row), self._tokens.of(item)
                )
            yield pa.RecordBatch.from_struct_array(pa.array(leaks, _LEAK_ARROW_TYPE))

    def _candidates(self, tokens: Words) -> Iterator[tuple[int, int]]:
        keys, counts = tokens.grams(self._criterion.min_match)
        keys = keys.view(np.int64)
        filter_hits = np.flatnonzero(self._may_hold[keys & (2**_FILTER_BITS - 1)])
        rows = (
            np.searchsorted(arrays.counts_to_offsets(counts), filter_hits, "right") - 1
        )
        rows, keys = np.unique(np.column_stack([rows, keys[filter_hits]]), axis=0).T
        match_starts = np.searchsorted(self._keys, keys)
        match_counts = np.searchsorted(self._keys, keys, "right") - match_starts
        packed_pairs = (
            np.repeat(rows, match_counts) << 32
            | self._items[arrays.concat_ranges(match_starts, match_counts)]
        )
        pairs, shared_seeds = np.unique(packed_pairs, return_counts=True)
        rows, items = np.divmod(pairs, 2**32)
        item_lengths = self._tokens.counts[items]
        is_candidate = self._criterion.is_within_reach(
            shared_seeds, self._granted[items], item_lengths
        )
        return zip(rows[is_candidate].tolist(), items[is_candidate].tolist())
