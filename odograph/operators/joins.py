"""Skew-aware joins and per-key ranking for data where one key has a large share of the rows."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from odograph.operators.skew import (
    find_split_points,
    is_hot_key,
    get_shuffle_partitions,
)
from odograph.runtime import materialize, materialize_with_metrics, collect_metrics

MAX_BROADCAST_SETTING = "spark.odograph.maxBroadcastBytes"
MAX_BROADCAST_BYTES = 32 * 2**20

_BYTES_PER_HASHED_ROW = 32
_MAX_SALT_BUCKETS = 1024
# Each key sets three of a Bloom filter cell's 64 bits, for a false positive rate of about 1%.
_KEYS_PER_CELL = 4


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Equi-join with null-safe key equality, keeping the key columns of `left`."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


class SkewAwareLookup:
    """Null-safe join of `rows`, which may have hot keys, to a lookup table with few rows per key.

    The lookup table is materialized first, unless `is_stored` is set, and broadcast if its measured
    size is small enough. Otherwise hot keys are detected by sampling and handled with a broadcast
    join on just those keys, so only the other rows are shuffled. If that subset is still too large
    to broadcast, the hot rows are salted. Adaptive query execution (AQE) alone is not enough: it
    detects skew from compressed sizes, and duplicate rows compress to almost nothing.

    If `few_match` is set and the lookup table is large, `rows` is first filtered with the Bloom
    filter in `split_by_keys`.

    `rows` may be scanned several times, so it should be cheap to read.
    """

    def __init__(
        self,
        rows: DataFrame,
        lookup_df: DataFrame,
        keys: Sequence[str],
        is_stored: bool = False,
        few_match: bool = False,
    ):
        lookup_df, is_small = _materialize_and_check_size(lookup_df, is_stored)
        self._unmatched = None
        if few_match and not is_small:
            rows, self._unmatched = split_by_keys(
                rows, lookup_df, keys, lookup_df.count()
            )
        if is_small:
            self._joins = [(rows, F.broadcast(lookup_df), keys)]
        elif split_points := find_split_points(rows, keys):
            is_hot = is_hot_key(keys, split_points)
            hot_join = _salt_join_inputs(
                rows.where(is_hot), lookup_df.where(is_hot), keys
            )
            self._joins = [hot_join, (rows.where(~is_hot), lookup_df, keys)]
        else:
            self._joins = [(rows, lookup_df, keys)]

    def join(self, how: str) -> DataFrame:
        """Return the `inner`, `left`, `left_semi` or `left_anti` join. Key types must match."""
        joined_dfs = [null_safe_join(*join_args, how) for join_args in self._joins]
        result_df = reduce(
            lambda hot_df, other_df: hot_df.drop("_salt").union(other_df), joined_dfs
        )
        if self._unmatched is None or how in ("inner", "left_semi"):
            return result_df
        return result_df.unionByName(self._unmatched, allowMissingColumns=True)


def _salt_join_inputs(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame, Sequence[str]]:
    lookup_df, is_small = _materialize_and_check_size(lookup_df, is_stored=False)
    if is_small:
        return rows, F.broadcast(lookup_df), keys
    # Salt by input partition ID, which also spreads exact duplicates across buckets.
    num_buckets = min(get_shuffle_partitions(rows.sparkSession), _MAX_SALT_BUCKETS)
    salted_df = rows.withColumn("_salt", F.spark_partition_id() % num_buckets)
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))
    )
    return salted_df, replicated_df, [*keys, "_salt"]


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize one side of a join and add a broadcast hint if it is small enough.

    AQE would also switch to a broadcast join, but only after shuffling the other side.
    """
    df, is_small = _materialize_and_check_size(df, is_stored=False)
    return F.broadcast(df) if is_small else df


def prefilter_by_keys(
    rows: DataFrame, keys_df: DataFrame, key: str, key_count: int | None = None
) -> DataFrame:
    """Drop most rows whose key is not in `keys_df`, if `keys_df` is small enough to broadcast.

    Use this before an exact join to avoid shuffling a large table for a few keys.
    """
    key_count = keys_df.count() if key_count is None else key_count
    if not can_broadcast(rows.sparkSession, key_count):
        return rows
    key_hashes_df = F.broadcast(keys_df.select(F.xxhash64(key).alias("_wanted")))
    return rows.join(key_hashes_df, F.xxhash64(key) == F.col("_wanted"), "left_semi")


def split_by_keys(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str], key_count: int
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches and definite non-matches for the keys in `keys_df`.

    Uses a Bloom filter capped at the broadcast threshold, so `rows` is not shuffled. The more keys
    the filter holds, the more false positives it lets through. Matching is null-safe, and key
    types must match.
    """
    max_cells = _get_broadcast_threshold(rows.sparkSession) // _BYTES_PER_HASHED_ROW
    num_cells = max(min(key_count // _KEYS_PER_CELL, max_cells), 1)
    hash_sql = f"xxhash64({', '.join(keys)})"
    cell_index = F.expr(f"pmod(shiftright({hash_sql}, 18), {num_cells})")
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_sql}, {offset}) & 63))"
            for offset in (0, 6, 12)
        )
    )
    bloom_df = materialize(
        keys_df.groupBy(cell_index.alias("_cell")).agg(F.bit_or(bitmask).alias("_bits"))
    )
    joined_df = rows.join(F.broadcast(bloom_df), cell_index == F.col("_cell"), "left")
    may_match = F.col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    return joined_df.where(may_match).drop(*bloom_df.columns), joined_df.where(
        ~may_match
    ).drop(*bloom_df.columns)


def _materialize_and_check_size(
    df: DataFrame, is_stored: bool
) -> tuple[DataFrame, bool]:
    """Materialize `df` unless `is_stored`, and return it with whether it can be broadcast."""
    size_bytes = F.zeroifnull(
        F.sum(F.octet_length(F.struct(*df.columns).cast("string")))
    )
    if is_stored:
        metrics = collect_metrics(df, bytes=size_bytes)
    else:
        df, metrics = materialize_with_metrics(df, bytes=size_bytes)
    return df, can_broadcast(df.sparkSession, metrics["rows"], metrics["bytes"])


def can_broadcast(spark: SparkSession, rows: int, value_bytes: int = 0) -> bool:
    """Return whether a join side of the given size fits within the broadcast threshold."""
    return rows * _BYTES_PER_HASHED_ROW + value_bytes <= _get_broadcast_threshold(spark)


def _get_broadcast_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(MAX_BROADCAST_SETTING, str(MAX_BROADCAST_BYTES)))


def get_nth_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the `n`th row for each key, sorted by `order_by`.

    Spark applies the rank limit before the shuffle, so each task shuffles at most `n` rows per
    key, even for a key with millions of rows.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("_rank", rank).where(F.col("_rank") == n).drop("_rank")


def get_top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows for each key by `order_by`. Costs the same as `get_nth_per_key`."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("_rank", rank).where(F.col("_rank") <= n).drop("_rank")


def get_first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key by `order_by`, as a deterministic `dropDuplicates`."""
    return get_nth_per_key(rows, keys, order_by, 1)
