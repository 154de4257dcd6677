"""Use sampling to detect hot keys that are too large for one task and choose their split points.

Sampling affects only how work is partitioned, never the results.
"""

from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from odograph.functions.clock import JSON_TIMESTAMP_OPTIONS

MIN_SLICE_ROWS_SETTING = "spark.odograph.minSliceRows"
MIN_SLICE_ROWS = 10_000
SLICES_PER_PARTITION = 4
# These two limits bound the collected sample, split points and hot keys for any input size.
MAX_SLICES = 20_000
SAMPLES_PER_SLICE = 20


class SplitPoint(NamedTuple):
    """A slice boundary within a hot key: the key's hash, and the composite sort key as JSON."""

    key_hash: int
    json: str


def find_split_points(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
    row_count: int | None = None,
) -> list[SplitPoint]:
    """Return sorted split points, about one slice apart, for each key that fills at least a slice.

    Counts the rows unless `row_count` is given, and samples large inputs.
    """
    row_count = df.count() if row_count is None else row_count
    rows_per_slice = _rows_per_slice(df.sparkSession, row_count)
    if row_count <= 2 * rows_per_slice:
        return []
    stride = min(SAMPLES_PER_SLICE, rows_per_slice)
    sample_df = (
        df.select(_composite_sort_key(keys, order_by).alias("place"))
        .sample(stride / rows_per_slice, seed=0)
        .orderBy("place")
        .limit(2 * stride * (row_count // rows_per_slice + 1))
        .select("place.key_hash", F.to_json("place", JSON_TIMESTAMP_OPTIONS))
    )
    candidates = [SplitPoint(*row) for row in sample_df.collect()[::stride]]
    candidates_per_key = Counter(point.key_hash for point in candidates)
    return [point for point in candidates if candidates_per_key[point.key_hash] > 1]


def is_hot_key(keys: Sequence[str], split_points: Sequence[SplitPoint]) -> Column:
    """Return whether a row's key hash appears in `split_points`. The result is never null."""
    hot_key_hashes = sorted({point.key_hash for point in split_points})
    return F.expr(
        f"xxhash64({', '.join(keys)}) IN ({', '.join(map(str, hot_key_hashes))})"
    )


def with_slice_id(
    df: DataFrame,
    name: str,
    keys: Sequence[str],
    order_by: Sequence[str],
    split_points: Sequence[SplitPoint],
) -> DataFrame:
    """Add a slice ID column `name`: the number of `split_points` at or before the row's sort key.

    Uses a binary search that resolves one bit per projection, so it stays in whole-stage codegen.
    """
    df = df.withColumns({"_place": _composite_sort_key(keys, order_by), name: F.lit(0)})
    array_type = f"array<{df.schema['_place'].dataType.simpleString()}>"
    for bit in reversed(range(len(split_points).bit_length())):
        midpoints_json = ",".join(
            point.json for point in split_points[2**bit - 1 :: 2 ** (bit + 1)]
        )
        midpoints = F.from_json(
            F.lit(f"[{midpoints_json}]"), array_type, JSON_TIMESTAMP_OPTIONS
        )
        in_upper_half = F.get(midpoints, name) <= F.col("_place")
        df = df.withColumn(
            name, 2 * F.col(name) + F.when(in_upper_half, 1).otherwise(0)
        )
    return df.drop("_place")


def _composite_sort_key(keys: Sequence[str], order_by: Sequence[str]) -> Column:
    return F.struct(F.xxhash64(*keys).alias("key_hash"), *order_by)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before adaptive coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def _rows_per_slice(spark: SparkSession, row_count: int) -> int:
    """Return the slice size: a fraction of a shuffle partition, so slices hash evenly to tasks."""
    min_rows = int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(MIN_SLICE_ROWS)))
    return max(
        min_rows,
        row_count
        // min(SLICES_PER_PARTITION * get_shuffle_partitions(spark), MAX_SLICES),
    )
