"""Maintenance jobs that compact, repair or audit the stored tables between loads."""

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odograph.loading.loader import Loader
from odograph.loading.writes import validate_daily_metrics, upsert_fleet, stage_daily
from odograph.operators.audits import no_signal_alarms, outdated_daily_metrics
from odograph.operators.enrichment import apply_repairs, compute_segment_repairs
from odograph.operators.joins import split_by_keys
from odograph.operators.metrics import (
    compute_fleet_state,
    compute_daily_metrics_from_history,
)
from odograph.operators.series import EVENT_ORDER
from odograph.runtime import run_concurrently, materialize, materialize_with_metrics
from odograph.schemas import DAILY, STORED_TABLES, PartitionLayout, TableSpec
from odograph.sources.tables import (
    StagedChange,
    Table,
    date_partition_value,
    distinct_date_partitions,
    part_date,
)

TARGET_FILE_BYTES = 256 * 2**20


class CompactionError(RuntimeError):
    """Raised when compacted files fail the checksum comparison. The original files stay active."""


def compact(
    table: Table, target_bytes: int = TARGET_FILE_BYTES, rewrite_all: bool = False
) -> None:
    """Compact each date's parts into files of about `target_bytes` with disjoint sort key ranges.

    Dates with a single part are skipped unless `rewrite_all` is set.
    """
    parts_per_date = Counter(map(part_date, table.parts()))
    files_per_date = {
        date: math.ceil(table.size(table.parts([date])) / target_bytes)
        for date, part_count in parts_per_date.items()
        if rewrite_all or part_count > 1
    }
    if not files_per_date:
        return
    old_parts = table.parts(files_per_date)
    repartitioned_df = _repartition_by_range(
        table.scan(old_parts), table.layout, files_per_date
    )
    change = table.stage(repartitioned_df, replacing=old_parts, rebalance=False)
    old_checksum, new_checksum = run_concurrently(
        table.spark,
        lambda: _checksum(table, old_parts),
        lambda: _checksum(table, change.added),
    )
    if old_checksum != new_checksum:
        raise CompactionError(f"Compacting {table.path} would change its rows")
    table.commit(change)


def _repartition_by_range(
    rows: DataFrame, layout: PartitionLayout, files_per_date: Mapping[str, int]
) -> DataFrame:
    """Range-partition by date and sort key, without splitting dates that fit in a single file."""
    date = date_partition_value(layout.date) if layout.date else F.lit("")
    is_multi_file = date.isin(
        [
            partition
            for partition, file_count in files_per_date.items()
            if file_count > 1
        ]
    )
    sort_key = F.when(is_multi_file, F.struct(*(layout.order or rows.columns)))
    return rows.repartitionByRange(sum(files_per_date.values()), date, sort_key)


def _checksum(table: Table, parts: Sequence[str]) -> tuple:
    """Return an order-independent checksum: the row count and the sum of the row hashes."""
    # xxhash64 skips nulls, so include each column's null flag in the hash.
    row_hash = F.xxhash64(*table.types, *map(F.isnull, table.types))
    return tuple(
        table.scan(parts)
        .agg(F.count("*"), F.sum(row_hash.cast("decimal(28,0)")))
        .first()
    )


def history_by_date(history: Table) -> DataFrame:
    """Summarize the history table's contents and file count per event date."""
    history_df = history.scan(history.parts())
    date_stats = history_df.groupBy("event_date").agg(
        F.count("*").alias("events"),
        F.count_distinct("vehicle_id").alias("vehicles"),
        F.count_distinct("processed_at").alias("loads"),
        F.zeroifnull(F.sum("distance_diff_km")).alias("distance_km"),
    )
    files = history_df.select("event_date", F.input_file_name()).distinct()
    file_counts = files.groupBy("event_date").agg(F.count("*").alias("file_count"))
    return date_stats.join(file_counts, "event_date")


def repair_segments(history: Table) -> DataFrame:
    """Apply and return the repairs from `compute_segment_repairs`, rewriting only affected dates.

    Rows that need no repair are copied unchanged, without a shuffle.
    """
    repairs, stats = materialize_with_metrics(
        compute_segment_repairs(history.read()),
        dates=distinct_date_partitions("event_time"),
    )
    if dates := stats["dates"]:
        stored_df = history.read(dates)
        candidates_df, unaffected_df = split_by_keys(
            stored_df, repairs, ["tracking_id"], stats["rows"]
        )
        repair_change, copy_change = run_concurrently(
            history.spark,
            lambda: history.stage(apply_repairs(candidates_df, repairs)),
            lambda: history.stage(unaffected_df, rebalance=False),
        )
        history.commit(
            StagedChange(
                [*repair_change.added, *copy_change.added], history.parts(dates)
            )
        )
    return repairs


def rebuild_daily_metrics(
    daily: Table, history: DataFrame, load_time: datetime
) -> DataFrame:
    """Recompute and return the vehicle-days where any measure is inconsistent with history.

    Days with no events left in history, or whose new values violate the table's constraints, are
    left unchanged.
    """
    metrics = validate_daily_metrics(
        outdated_daily_metrics(
            compute_daily_metrics_from_history(history), daily.read()
        )
    )
    daily.commit(stage_daily(daily, metrics, load_time))
    return daily.read(metrics.measured["dates"]).join(
        metrics.storable, [*DAILY.key], "left_semi"
    )


def rebuild_fleet_state(
    fleet: Table, history: DataFrame, load_time: datetime
) -> DataFrame:
    """Upsert missing and stale states from each vehicle's latest stored event, and return them."""
    states = compute_fleet_state(history, EVENT_ORDER)
    merged_df = materialize(
        upsert_fleet(fleet.read(), states, load_time, ["event_time"])
    )
    fleet.commit(fleet.stage(merged_df, replacing=fleet.parts()))
    return merged_df.where("merge_action IN ('inserted', 'updated')")


def set_no_signal_alarms(
    fleet: Table, history: DataFrame, check_time: datetime
) -> DataFrame:
    """Write the flags from `no_signal_alarms` to the fleet table, and return its full result."""
    alarms = materialize(no_signal_alarms(fleet.read(), history, check_time))
    flags = alarms.select("vehicle_id", "has_no_signal_alarm")
    flagged_df = fleet.read().drop("has_no_signal_alarm").join(flags, "vehicle_id")
    fleet.commit(fleet.stage(flagged_df, replacing=fleet.parts()))
    return alarms


def audit_replay(
    loader: Loader, paths: Sequence[str], first_time: datetime, second_time: datetime
) -> DataFrame:
    """Load the same files twice, and count the rows the second run added or changed per table."""
    initial_totals = loader.store.totals()
    loader.load_files(paths, first_time)
    first_run_totals = loader.store.totals()
    first_run_parts = {
        spec.name: loader.store.table(spec).parts() for spec in STORED_TABLES
    }
    loader.load_files(paths, second_time)
    totals_by_phase = {
        "before": initial_totals,
        "after_first": first_run_totals,
        "after_second": loader.store.totals(),
    }

    def audit_table(spec: TableSpec) -> DataFrame:
        count_exprs = (
            f"{totals[spec.name].row_count}L AS rows_{phase}"
            for phase, totals in totals_by_phase.items()
        )
        diff_df = _diff_against_parts(
            spec, loader.store.table(spec), first_run_parts[spec.name]
        )
        return diff_df.selectExpr(f"'{spec.name}' AS table_name", *count_exprs, "*")

    return reduce(DataFrame.union, map(audit_table, STORED_TABLES))


def _diff_against_parts(
    spec: TableSpec, table: Table, previous_parts: Sequence[str]
) -> DataFrame:
    """Count rows of `previous_parts` whose values or load time changed, skipping active parts."""
    old_df = table.scan(sorted({*previous_parts} - {*table.parts()}))
    new_df = table.scan(sorted({*table.parts()} - {*previous_parts}))
    load_timestamp = F.lit(None) if spec.append_only else F.col(spec.load_time_column)
    value_columns = [
        name for name in spec.types if spec.append_only or name != spec.load_time_column
    ]
    row_struct = F.struct(
        F.struct(*value_columns).alias("values"), load_timestamp.alias("stamp")
    )
    joined_df = old_df.select(*spec.key, row_struct.alias("first")).join(
        new_df.select(*spec.key, row_struct.alias("second")), list(spec.key), "left"
    )
    load_time_changed = F.isnotnull("second") & ~F.equal_null(
        "first.stamp", "second.stamp"
    )
    return joined_df.agg(
        F.count_if(~F.equal_null("first.values", "second.values")).alias(
            "changed_rows"
        ),
        F.count_if(load_time_changed).alias("restamped_rows"),
    )
