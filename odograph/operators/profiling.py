"""Profile a raw feed before validation: schema, summary statistics and anomalies.

Functions that take `by` profile each group of those columns as a separate feed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odograph.functions.clock import date_of, arrival_delay, to_decimal_seconds, is_late
from odograph.functions.faults import (
    has_impossible_speed,
    is_from_future,
    is_incomplete,
    is_off_globe,
)
from odograph.functions.geo import grid_cell
from odograph.functions.numbers import finite_or_null, is_finite
from odograph.operators.enrichment import BATCH_ORDER
from odograph.operators.joins import SkewAwareLookup
from odograph.operators.quantiles import compute_exact_quantiles
from odograph.operators.series import OrderedSeries
from odograph.schemas import DEDUP_KEY, SENSOR_COLUMNS
from odograph.thresholds import CELL_DECIMAL_PLACES, LATE_MINUTES, MAX_SPEED_KMH

PREVIEW_ROWS = 5
QUARTILES = {"p25": 25, "p50": 50, "p75": 75}
DRIVER_CHANGE_ORDER = ("date", "vehicle_id")


def describe_columns(df: DataFrame) -> DataFrame:
    """Return each column's name, position, type, row count and null count in a single pass."""
    non_null_counts = F.array(*(F.count(df[name]) for name in df.columns))
    return describe_columns_from_counts(
        df.agg(F.count("*"), non_null_counts), df.dtypes
    )


def describe_columns_from_counts(
    counts_df: DataFrame, dtypes: Sequence[tuple[str, str]]
) -> DataFrame:
    """Build the `describe_columns` output from one row of (row count, array of non-null counts)."""
    column_names, data_types = map(list, zip(*dtypes))
    return (
        counts_df.toDF("row_count", "filled")
        .select("row_count", F.posexplode("filled").alias("index", "value_count"))
        .select(
            F.get(F.lit(column_names), "index").alias("column_name"),
            (F.col("index") + 1).alias("column_position"),
            F.get(F.lit(data_types), "index").alias("data_type"),
            "row_count",
            (F.col("row_count") - F.col("value_count")).alias("null_count"),
        )
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Count the nulls in each column. Empty strings and NaN do not count as null."""
    return describe_columns(df).select("column_name", "row_count", "null_count")


def _summary_stats(name: str) -> Column:
    finite_value = finite_or_null(name)
    return F.struct(
        F.lit(name).alias("column_name"),
        F.count(finite_value).alias("value_count"),
        F.count_if(F.isnull(name)).alias("null_count"),
        F.avg(finite_value).alias("mean_value"),
        F.stddev_samp(finite_value).alias("std_value"),
        F.min(finite_value).alias("min_value"),
        F.max(finite_value).alias("max_value"),
    )


def sensor_statistics(
    events: DataFrame, columns: Sequence[str] = SENSOR_COLUMNS, by: Sequence[str] = ()
) -> DataFrame:
    """Compute counts, mean, sample stddev, min, max and exact quartiles of the finite readings."""
    keys = [*by, "column_name"]
    summary_df = events.groupBy(*by).agg(
        F.array(*map(_summary_stats, columns)).alias("all")
    )
    readings_df = events.unpivot([*by], [*columns], "column_name", "value").where(
        is_finite("value")
    )
    quartiles_df = compute_exact_quantiles(readings_df, keys, "value", QUARTILES)
    statistics_df = summary_df.select(*by, F.inline("all")).join(
        quartiles_df, keys, "left"
    )
    return statistics_df.selectExpr("* EXCEPT (max_value)", "max_value")


def _find_duplicate_keys(events: DataFrame, key: Sequence[str]) -> DataFrame:
    return events.groupBy(*key).agg(F.count("*").alias("copies")).where("copies > 1")


def duplicate_rows(
    events: DataFrame, key: Sequence[str] = DEDUP_KEY, by: Sequence[str] = ()
) -> DataFrame:
    """Return all rows with a duplicate key, including the first, with their count in `copies`."""
    key = [*by, *key]
    return SkewAwareLookup(events, _find_duplicate_keys(events, key), key).join("inner")


def find_future_events(events: DataFrame) -> DataFrame:
    """Return events whose event time is later than the time they were received."""
    return events.where(is_from_future())


def find_invalid_coordinates(events: DataFrame) -> DataFrame:
    """Return events whose latitude or longitude is out of range."""
    return events.where(is_off_globe())


def find_impossible_speeds(
    events: DataFrame, min_speed: float = 0, max_speed: float = MAX_SPEED_KMH
) -> DataFrame:
    """Return events with a speed outside the range `min_speed` to `max_speed`."""
    return events.where(has_impossible_speed(min_speed, max_speed))


def late_events(events: DataFrame, minutes: int = LATE_MINUTES) -> DataFrame:
    """Return events that took more than `minutes` to arrive, longest delay first."""
    return (
        events.where(is_late(minutes))
        .withColumn(
            "delay_microseconds",
            (to_decimal_seconds(arrival_delay()) * 1_000_000).cast("bigint"),
        )
        .orderBy(F.desc("delay_microseconds"), "ingest_seq")
    )


def zone_sort_order() -> list[Column]:
    """Return the sort order for `weak_coverage_zones`: most delayed events first."""
    return [F.desc("total_delayed_events"), F.asc("zone_lat"), F.asc("zone_lon")]


def weak_coverage_zones(
    events: DataFrame,
    minutes: int = LATE_MINUTES,
    places: int = CELL_DECIMAL_PLACES,
    by: Sequence[str] = (),
    in_order: bool = True,
) -> DataFrame:
    """Return the count and mean delay of late events for each grid cell that has any."""
    total_delay = F.sum(to_decimal_seconds(arrival_delay())).cast("double")
    zones_df = (
        events.where(is_late(minutes))
        .groupBy(*by, *grid_cell(places))
        .agg(
            F.count("*").alias("total_delayed_events"),
            (total_delay / F.count("*")).alias("average_delay_seconds"),
        )
    )
    return zones_df.orderBy(*by, *zone_sort_order()) if in_order else zones_df


def driver_changes_raw(
    events: DataFrame, by: Sequence[str] = (), in_order: bool = True
) -> DataFrame:
    """Return vehicle-days with more than one distinct `driver_id`, counting null as a value."""
    # Wrap the value in a struct because `collect_list` drops nulls.
    driver_ids = F.collect_list(F.struct("driver_id"))["driver_id"]
    changes_df = (
        events.select(
            *by, "vehicle_id", date_of("event_time").alias("date"), "driver_id"
        )
        .distinct()
        .groupBy(*by, "vehicle_id", "date")
        .agg(
            F.count("*").alias("unique_drivers"),
            F.sort_array(driver_ids).alias("drivers_list"),
        )
        .where("unique_drivers > 1")
    )
    return changes_df.orderBy(*by, *DRIVER_CHANGE_ORDER) if in_order else changes_df


def odometer_resets(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return events whose odometer reading is lower than in the vehicle's previous row."""
    previous_km = F.col("previous.odometer_km")
    current_km = F.col("odometer_km")
    return (
        OrderedSeries(events, [*by, "vehicle_id"], BATCH_ORDER)
        .with_previous("odometer_km")
        .rows.where(current_km < previous_km)
        .withColumns(
            {
                "previous_odometer": previous_km,
                "odometer_drop": previous_km - current_km,
            }
        )
        .drop("previous")
    )


def compute_tracker_health(events: DataFrame) -> DataFrame:
    """Count the invalid, late, duplicate and out-of-order rows for each vehicle."""
    vehicle_events_df = events.where("vehicle_id IS NOT NULL")
    fault_counts_df = vehicle_events_df.groupBy("vehicle_id").agg(
        F.count("*").alias("events"),
        F.count_if(is_incomplete()).alias("missing_rows"),
        F.count_if(is_off_globe()).alias("bad_position_rows"),
        F.count_if(has_impossible_speed()).alias("bad_speed_rows"),
        F.count_if(is_from_future()).alias("future_rows"),
        F.count_if(is_late()).alias("late_rows"),
    )
    # Aggregate separately, or the distinct count would shuffle the counts above once per event ID.
    duplicate_counts_df = vehicle_events_df.groupBy("vehicle_id").agg(
        (F.count("tracking_id") - F.count_distinct("tracking_id")).alias("repeat_rows")
    )
    out_of_order_counts_df = (
        OrderedSeries(
            vehicle_events_df.where("event_time IS NOT NULL"),
            ["vehicle_id"],
            ["ingest_seq"],
        )
        .with_previous("event_time")
        .rows.where("event_time < previous.event_time")
        .groupBy("vehicle_id")
        .agg(F.count("*").alias("out_of_order_rows"))
    )
    counts_df = fault_counts_df.join(duplicate_counts_df, "vehicle_id").join(
        out_of_order_counts_df, "vehicle_id", "left"
    )
    return counts_df.fillna({"out_of_order_rows": 0})
