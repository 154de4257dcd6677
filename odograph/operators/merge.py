"""Idempotent operations for merging a batch into stored rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from odograph.operators.joins import (
    SkewAwareLookup,
    get_first_per_key,
    prefilter_by_keys,
)

# New IDs are allocated from this many interleaved sequences, so tasks can number them in parallel.
_ID_SEQUENCES = 4096


def deduplicate_against_stored(
    batch_df: DataFrame,
    stored_df: DataFrame,
    key: str,
    order_by: Sequence[str],
    batch_size: int | None = None,
    mostly_stored: bool = False,
) -> DataFrame:
    """Return the first batch row by `order_by` for each new key. Keys must not be null.

    Most keys are unique, so only rows with duplicate keys are ranked. For a small batch, the stored
    keys are scanned but not shuffled. If `mostly_stored` is set, such as for a resent file, the few
    new keys are looked up instead and only their rows are shuffled. If the batch has no new keys,
    only its key column is read.
    """
    existing_keys_df = prefilter_by_keys(
        stored_df.select(key), batch_df, key, batch_size
    )
    if mostly_stored:
        new_keys_df = (
            batch_df.select(key).distinct().join(existing_keys_df, key, "left_anti")
        )
        new_rows_df = SkewAwareLookup(
            batch_df, new_keys_df, [key], few_match=True
        ).join("left_semi")
        return get_first_per_key(new_rows_df, [key], order_by)
    new_key_counts = Observation()
    duplicate_keys_df = (
        batch_df.select(key, F.lit(False).alias("is_stored"))
        .union(existing_keys_df.withColumn("is_stored", F.lit(True)))
        .groupBy(key)
        .agg(F.count("*").alias("rows"), F.bool_or("is_stored").alias("is_stored"))
        .observe(
            new_key_counts,
            F.expr("count_if(NOT is_stored) AS keys"),
            F.expr("count_if(NOT is_stored AND rows > 1) AS repeated_keys"),
        )
        .where("rows > 1")
    )
    # The lookup materializes `duplicate_keys_df` eagerly, which populates the observed counts.
    duplicate_lookup = SkewAwareLookup(batch_df, duplicate_keys_df, [key])
    if not new_key_counts.get["keys"]:
        return batch_df.limit(0)
    if not new_key_counts.get["repeated_keys"]:
        return duplicate_lookup.join("left_anti")
    new_duplicates_df = (
        duplicate_lookup.join("inner").where("NOT is_stored").select(*batch_df.columns)
    )
    return duplicate_lookup.join("left_anti").union(
        get_first_per_key(new_duplicates_df, [key], order_by)
    )


def merge_keep_earliest(
    stored_df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep the row with the lowest `ingest_seq` per key; `is_new` marks rows only in the batch."""
    combined_df = stored_df.withColumn("is_new", F.lit(False)).unionByName(
        batch_df.withColumn("is_new", F.lit(True))
    )
    return get_first_per_key(combined_df, keys, ["ingest_seq", "is_new"])


def with_surrogate_ids(
    df: DataFrame, stored_df: DataFrame, unique_key: str
) -> DataFrame:
    """Add a surrogate `id` greater than all stored IDs. IDs are unique but may have gaps."""
    sequence_id = F.pmod(F.xxhash64(unique_key), F.lit(_ID_SEQUENCES))
    row_number = (
        F.row_number()
        .over(Window.partitionBy(sequence_id).orderBy(unique_key))
        .cast("bigint")
    )
    next_id = stored_df.agg(F.zeroifnull(F.max("id")) + 1).scalar()
    offsets_df = df.withColumn("id", (row_number - 1) * _ID_SEQUENCES + sequence_id)
    return offsets_df.withColumn("id", F.col("id") + next_id)


def is_newer(*order_by: str) -> Column:
    """Return an `upsert` condition that the batch row sorts strictly after the stored row."""
    old, new = (
        F.struct(*(f"{side}.{name}" for name in order_by)) for side in ("old", "new")
    )
    return new > old


def upsert(
    stored_df: DataFrame,
    batch_df: DataFrame,
    keys: Sequence[str],
    preserve_columns: Sequence[str] = (),
    update_condition: Column | None = None,
) -> DataFrame:
    """Upsert `batch_df` into `stored_df` and add `merge_action`. Keys must be unique and not null.

    A matched row is overwritten with the batch values, including nulls, except for
    `preserve_columns`. `update_condition` can reference the structs `old` and `new`; a match that
    fails it is ignored. `merge_action` is one of inserted, updated, ignored or untouched.
    """
    value_columns = [name for name in stored_df.columns if name not in keys]
    old, new = F.col("old"), F.col("new")
    action = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "untouched")
        .when(F.lit(True) if update_condition is None else update_condition, "updated")
        .otherwise("ignored")
    )
    updated = F.struct(
        *(
            f"{'old' if name in preserve_columns else 'new'}.{name}"
            for name in value_columns
        )
    )
    merged = (
        F.when(action == "inserted", new)
        .when(action == "updated", updated)
        .otherwise(old)
    )
    return (
        stored_df.select(*keys, F.struct(*value_columns).alias("old"))
        .join(
            batch_df.select(*keys, F.struct(*value_columns).alias("new")),
            list(keys),
            "full",
        )
        .select(*keys, merged.alias("merged"), action.alias("merge_action"))
        .select(*keys, "merged.*", "merge_action")
        .select(*stored_df.columns, "merge_action")
    )
