"""Partition a corpus into shards of bounded size and find duplicate keys across them.

Duplicate text detection derives many keys from each document, and most are unique. Shards therefore
shuffle only the keys first to learn which are duplicated; only the text behind those keys is
shuffled again. Spark shuffles the documents once and reuses that shuffle for every pass of a plan.
"""

from collections.abc import Callable, Mapping
from dataclasses import replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odograph.llm import arrays
from odograph.llm.arrays import ColumnArrays
from odograph.llm.census import DistributedKeyCounter, group_by_shard
from odograph.llm.tasks import clean_text
from odograph.llm.texts import CHUNK_BYTES, ROW_BYTES, Texts
from odograph.operators.joins import get_first_per_key
from odograph.runtime import collect_metrics

SHARD_BYTES_CONF_KEY = "spark.odograph.llm.shardBytes"
DEFAULT_SHARD_BYTES = 4 * 2**20
FAN_IN_CONF_KEY = "spark.odograph.llm.censusFanIn"
DEFAULT_FAN_IN = 2**14

# The prefilter has 2 ** this many possible prefixes per key, which keeps collisions rare.
_EXTRA_FILTER_BITS = 5


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Drop rows with a null `doc_id` and keep one row per ID, preferring the greatest `text`.

    Texts are shuffled only if there are duplicate IDs.
    """
    docs = docs.where(F.col("doc_id").isNotNull())
    metrics = collect_metrics(docs, ids=F.count_distinct("doc_id"))
    if metrics["ids"] == metrics["rows"]:
        return docs
    keyed_df = docs.select("doc_id", F.struct("*").alias("row"))
    order_by = [F.desc("row.text"), F.col("row").cast("string")]
    return get_first_per_key(keyed_df, ["doc_id"], order_by).select("row.*")


def normalize_docs(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and a cleaned, never-null `text`, then apply `deduplicate_by_id`."""
    return deduplicate_by_id(
        docs.select(F.col("doc_id").cast("long"), clean_text().alias("text"))
    )


class Shard(NamedTuple):
    """The documents in one shard, sorted by ascending ID."""

    number: int
    doc_ids: np.ndarray
    texts: Texts

    def rows_of(self, table: pa.Table) -> np.ndarray:
        """Return the row index within this shard of each `doc_id` in `table`."""
        return np.searchsorted(self.doc_ids, table["doc_id"].to_numpy())

    def gather(self, extract: Callable[[Texts], ColumnArrays]) -> ColumnArrays:
        """Apply `extract` to each chunk and concatenate the results, making `row` shard-relative."""
        parts = []
        for row_slice, texts in self.texts.chunks():
            extracted = extract(texts)
            parts.append(extracted | {"row": extracted["row"] + row_slice.start})
        return {
            name: np.concatenate([part[name] for part in parts]) for name in parts[0]
        }


class ShardedCorpus:
    """Normalized documents, hash-partitioned by ID into `count` shards.

    `docs` holds the output of `normalize_docs`, and `size` is its size in bytes. The shard size
    and the key counter's fan-in bound per-task memory and never affect results.
    """

    def __init__(self, docs: DataFrame):
        spark = docs.sparkSession
        docs = normalize_docs(docs)
        total_bytes = (
            collect_metrics(docs, size=F.sum(F.octet_length("text") + ROW_BYTES))[
                "size"
            ]
            or 0
        )
        shard_bytes = int(
            spark.conf.get(SHARD_BYTES_CONF_KEY, str(DEFAULT_SHARD_BYTES))
        )
        min_shards = min(
            spark.sparkContext.defaultParallelism, total_bytes // CHUNK_BYTES
        )
        self.docs, self.size = docs, total_bytes
        self.count = max(total_bytes // shard_bytes + 1, min_shards)
        self._fan_in = int(spark.conf.get(FAN_IN_CONF_KEY, str(DEFAULT_FAN_IN)))
        self._rows = docs.withColumn(
            "shard", F.pmod(F.xxhash64("doc_id"), F.lit(self.count))
        )

    def census(
        self, least: Mapping[str, type] | None = None, flags: int = 0
    ) -> DistributedKeyCounter:
        """Create a `DistributedKeyCounter` sized for this corpus's shards."""
        return replace(
            DistributedKeyCounter.of(self.count, self._fan_in, least or {}), flags=flags
        )

    def map(self, func: Callable[[Shard], pa.Table], schema: str) -> DataFrame:
        """Apply `func` to each shard."""
        return group_by_shard(self._rows).applyInArrow(
            lambda docs: func(_to_shard(docs)), schema
        )

    def map_with(
        self,
        side_df: DataFrame,
        func: Callable[[Shard, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup the corpus with `side_df` on `shard` and apply `func` to each group."""
        cogrouped = group_by_shard(self._rows).cogroup(side_df.groupBy("shard"))
        return cogrouped.applyInArrow(
            lambda docs, side_rows: func(_to_shard(docs), side_rows), schema
        )

    def map_repeated(
        self,
        extract_keys: Callable[[Shard], ColumnArrays],
        func: Callable[[Shard, ColumnArrays], pa.Table],
        schema: str,
        least: Mapping[str, type] | None = None,
        expected_keys: int | None = None,
    ) -> DataFrame:
        """Apply `func` to each shard and its `extract_keys` occurrences with a duplicate `key`.

        Each occurrence gains `total`, the key's corpus-wide count, and `least_<name>` for each
        column in `least` (a mapping of names to dtypes): its value at the key's first occurrence
        when ordered by those columns. Keys are pre-aggregated per shard, so even a hot key costs
        only one record per shard.

        If there are many keys and most are unique, pass their approximate count as `expected_keys`.
        Keys are then prefiltered by prefix, which shuffles far less and gives the same result.
        """
        counter = self.census(least)
        if expected_keys:
            partial_counts = self._sifted_reports(counter, extract_keys, expected_keys)
        else:
            partial_counts = self.map(
                lambda shard: counter.report(shard.number, extract_keys(shard)),
                counter.schema,
            )

        def process_duplicates(shard: Shard, result_batches: pa.Table) -> pa.Table:
            return func(
                shard, counter.keep_repeated(extract_keys(shard), result_batches)
            )

        return self.map_with(
            counter.answers(partial_counts), process_duplicates, schema
        )

    def _sifted_reports(
        self,
        counter: DistributedKeyCounter,
        extract_keys: Callable[[Shard], ColumnArrays],
        expected_keys: int,
    ) -> DataFrame:
        """Return partial counts for keys with a repeated prefix, which includes all duplicate keys."""
        prefix_bits = min(
            expected_keys.bit_length() + _EXTRA_FILTER_BITS, counter.key_bits
        )
        prefix_counter = replace(counter, least={}, key_bits=prefix_bits)

        def get_prefixes(occurrences: ColumnArrays) -> np.ndarray:
            return occurrences["key"] >> (counter.key_bits - prefix_bits)

        def count_prefixes(shard: Shard) -> pa.Table:
            return prefix_counter.report(
                shard.number, {"key": get_prefixes(extract_keys(shard))}
            )

        def count_candidate_keys(shard: Shard, result_batches: pa.Table) -> pa.Table:
            occurrences = extract_keys(shard)
            hits = prefix_counter.repeated(get_prefixes(occurrences), result_batches)
            return counter.report(shard.number, arrays.select(occurrences, hits))

        duplicate_prefixes = prefix_counter.answers(
            self.map(count_prefixes, prefix_counter.schema)
        )
        return self.map_with(duplicate_prefixes, count_candidate_keys, counter.schema)


def _to_shard(docs: pa.Table) -> Shard:
    docs = docs.sort_by("doc_id")
    return Shard(
        docs["shard"][0].as_py(), docs["doc_id"].to_numpy(), Texts(docs["text"])
    )
