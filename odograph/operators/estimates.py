"""Sketch-based approximate metrics for feeds too large to aggregate exactly on every run.

Each aggregation keeps fixed-size state per group and is partially aggregated before the shuffle.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from odograph.functions.clock import date_of, arrival_delay, to_decimal_seconds, is_late
from odograph.functions.geo import grid_cell
from odograph.functions.numbers import finite_or_null
from odograph.schemas import SENSOR_COLUMNS

# Approximate quantiles have a relative rank error of at most 1/2000.
QUANTILE_ACCURACY = 2000
# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8 percent.
DISTINCT_SKETCH_BITS = 14
# Minimum share of all late events for a cell to be a heavy hitter, subject to sketch error.
HEAVY_HITTER_MIN_SHARE = 0.0015
# Tracking this many cells bounds each count's error to 0.0003 of the total late event count.
MAX_TRACKED_CELLS = 10_000
_SKETCH_MERGE_GROUPS = 256


def _approx_quantiles(
    value: Column, probabilities: Mapping[str, float]
) -> list[Column]:
    estimates = F.percentile_approx(
        value, list(probabilities.values()), QUANTILE_ACCURACY
    )
    return [estimates[index].alias(name) for index, name in enumerate(probabilities)]


def estimate_sensor_quartiles(
    events: DataFrame,
    batch_column: str = "file_date",
    columns: Sequence[str] = SENSOR_COLUMNS,
) -> DataFrame:
    """Compute the count, min, max and approximate quartiles of finite readings per batch and sensor."""

    def build_summary(name: str) -> Column:
        value = finite_or_null(name)
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(value).alias("value_count"),
            F.min(value).alias("min_value"),
            *_approx_quantiles(value, {"p25": 0.25, "p50": 0.5, "p75": 0.75}),
            F.max(value).alias("max_value"),
        )

    per_batch = events.groupBy(batch_column).agg(
        F.array(*map(build_summary, columns)).alias("sensors")
    )
    return per_batch.select(batch_column, F.inline("sensors"))


def estimate_delay_percentiles(history: DataFrame) -> DataFrame:
    """Compute event counts, late event counts and approximate arrival delay percentiles per route."""
    probabilities = {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}
    return history.groupBy("route_id").agg(
        F.count("*").alias("events"),
        F.count_if(is_late()).alias("late_events"),
        *_approx_quantiles(
            to_decimal_seconds(arrival_delay()).cast("double"), probabilities
        ),
    )


def estimate_active_vehicles(history: DataFrame) -> DataFrame:
    """Estimate daily distinct vehicles and rolling 7-day distinct vehicles and drivers per company."""

    def build_hll_sketch(name: str) -> Column:
        # Hash the ID first, because the sketch ignores empty strings.
        hashed = F.when(F.isnotnull(name), F.xxhash64(name))
        return F.hll_sketch_agg(hashed, DISTINCT_SKETCH_BITS)

    day_keys = ["company_id", "operational_date"]
    week_window = (
        Window.partitionBy("company_id")
        .orderBy(F.unix_date(day_keys[1]))
        .rangeBetween(-6, 0)
    )
    return (
        history.withColumn(day_keys[1], date_of("event_time"))
        .groupBy(*day_keys)
        .agg(
            F.count("*").alias("events"),
            build_hll_sketch("vehicle_id").alias("vehicles"),
            build_hll_sketch("driver_id").alias("drivers"),
        )
        .select(
            *day_keys,
            "events",
            F.hll_sketch_estimate("vehicles").alias("vehicles_day"),
            F.hll_sketch_estimate(F.hll_union_agg("vehicles").over(week_window)).alias(
                "vehicles_week"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("drivers").over(week_window)).alias(
                "drivers_week"
            ),
        )
    )


def estimate_frequent_blind_spots(
    history: DataFrame, min_share: float = HEAVY_HITTER_MIN_SHARE
) -> DataFrame:
    """Return grid cells with roughly `min_share` or more of all late events, with estimated counts.

    Each task builds one frequent-items sketch. The sketches are merged in two stages, so that no
    single task has to receive all of them.
    """
    cells = history.where(is_late()).select(*grid_cell())
    sketches = (
        cells.withColumn("group", F.spark_partition_id() % _SKETCH_MERGE_GROUPS)
        .withColumn("cell", F.concat_ws(",", "zone_lat", "zone_lon"))
        .groupBy("group")
        .agg(
            F.expr(f"approx_top_k_accumulate(cell, {MAX_TRACKED_CELLS})").alias(
                "sketch"
            ),
            F.count("*").alias("events"),
        )
    )
    # Group by a constant so empty input yields no rows; a global merge of zero sketches would fail.
    merged = sketches.groupBy(F.lit(True)).agg(
        F.expr(f"approx_top_k_combine(sketch, {MAX_TRACKED_CELLS})").alias("sketch"),
        F.sum("events").alias("all_late_events"),
    )
    zone_lat, zone_lon = (
        F.split("item", ",")[index].cast("decimal(7,3)") for index in (0, 1)
    )
    top_cells = F.expr(f"approx_top_k_estimate(sketch, {MAX_TRACKED_CELLS})")
    return (
        merged.select(F.inline(top_cells), "all_late_events")
        .where(F.col("count") >= F.col("all_late_events") * min_share)
        .select(
            zone_lat.alias("zone_lat"),
            zone_lon.alias("zone_lon"),
            F.col("count").alias("estimated_events"),
            "all_late_events",
        )
    )
