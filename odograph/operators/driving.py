"""Driving behaviour metrics derived from consecutive stored events."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from odograph.functions.clock import (
    date_of,
    elapsed,
    to_decimal_seconds,
    start_of_day,
    minutes_interval,
    time_since_previous,
    to_whole_seconds,
)
from odograph.functions.geo import distance_from_km
from odograph.functions.status import is_speeding
from odograph.operators.series import (
    EVENT_ORDER,
    OrderedSeries,
    first_event_value,
    build_vehicle_series,
)
from odograph.operators.time_joins import range_join
from odograph.runtime import materialize
from odograph.thresholds import (
    BREAK_MINUTES,
    GPS_JUMP_KM,
    MAX_SPEED_KMH,
    OVERSPEED_KMH,
    MAX_STEP_MINUTES,
)


def find_driver_handovers(history: DataFrame, min_handovers: int = 2) -> DataFrame:
    """Return vehicle-days with at least `min_handovers` driver changes. A, B, A counts as two."""
    day_keys = ["vehicle_id", "operation_date"]
    driver_events = history.where("driver_id IS NOT NULL").withColumn(
        day_keys[1], date_of("event_time")
    )
    handover_time = F.when(F.isnotnull("previous"), F.col("event_time"))
    return (
        OrderedSeries(driver_events, day_keys, EVENT_ORDER)
        .with_previous("driver_id")
        .rows.where("driver_id IS DISTINCT FROM previous.driver_id")
        .groupBy(*day_keys)
        .agg(
            F.count(handover_time).alias("handovers"),
            F.count_distinct("driver_id").alias("unique_drivers_count"),
            F.min(handover_time).alias("first_handover_at"),
            F.max(handover_time).alias("last_handover_at"),
        )
        .where(F.col("handovers") >= min_handovers)
    )


def sessionize_driver_shifts(
    history: DataFrame, break_minutes: int = BREAK_MINUTES
) -> DataFrame:
    """Sessionize each vehicle's events into shifts, split on a driver change or a gap over `break_minutes`."""
    same_driver = F.col("driver_id") == F.col("previous.driver_id")
    return (
        build_vehicle_series(history.where("driver_id IS NOT NULL"))
        .with_previous("driver_id", "event_time")
        .with_run_number(
            same_driver & (time_since_previous() <= minutes_interval(break_minutes))
        )
        .rows.groupBy("vehicle_id", "run", "driver_id")
        .agg(
            first_event_value("tracking_id").alias("first_tracking_id"),
            F.min("event_time").alias("shift_start"),
            F.max("event_time").alias("shift_end"),
            F.count("*").alias("events"),
            F.count_if(is_speeding()).alias("overspeed_events"),
            F.max("speed").alias("max_speed"),
        )
        .selectExpr("first_tracking_id", "* EXCEPT (first_tracking_id, run)")
    )


def find_driver_overlaps(shifts: DataFrame) -> DataFrame:
    """Return the periods in which a driver has overlapping shifts on two vehicles.

    Two shifts overlap if and only if one starts within the other, so only those pairs are joined.
    """
    intervals = materialize(
        shifts.where("shift_start < shift_end").select(
            "driver_id", "vehicle_id", "shift_start", "shift_end"
        )
    )
    pairs = range_join(
        intervals,
        intervals,
        "driver_id",
        ("shift_start", "shift_end"),
        "shift_start",
        "vehicle_id",
    )
    earlier, later = F.col("range"), F.col("point")
    return (
        pairs.where(
            "(range.shift_start, range.vehicle_id) < (point.shift_start, point.vehicle_id)"
        )
        .select(
            "range.driver_id",
            F.least(earlier["vehicle_id"], later["vehicle_id"]).alias("vehicle_a"),
            F.greatest(earlier["vehicle_id"], later["vehicle_id"]).alias("vehicle_b"),
            later["shift_start"].alias("overlap_start"),
            F.least(earlier["shift_end"], later["shift_end"]).alias("overlap_end"),
        )
        .where("vehicle_a != vehicle_b AND overlap_start < overlap_end")
        .withColumn(
            "overlap_seconds", to_whole_seconds(elapsed("overlap_start", "overlap_end"))
        )
    )


def detect_overspeed_episodes(
    history: DataFrame,
    limit_kmh: float = OVERSPEED_KMH,
    max_gap_minutes: int = MAX_STEP_MINUTES,
) -> DataFrame:
    """Group consecutive events above `limit_kmh` into episodes, so frequent reporting is not overcounted."""
    continues_run = (F.col("previous.speed") > limit_kmh) & (
        time_since_previous() <= minutes_interval(max_gap_minutes)
    )
    return (
        build_vehicle_series(history)
        .with_previous("speed", "event_time")
        .where(is_speeding(limit_kmh))
        .with_run_number(continues_run)
        .rows.groupBy("vehicle_id", "run")
        .agg(
            first_event_value("tracking_id").alias("first_tracking_id"),
            first_event_value("company_id").alias("company_id"),
            first_event_value("driver_id").alias("driver_id"),
            F.min("event_time").alias("started_at"),
            F.max("event_time").alias("ended_at"),
            F.count("*").alias("events"),
            F.max("speed").alias("max_speed"),
        )
        .selectExpr("first_tracking_id", "* EXCEPT (first_tracking_id, run)")
    )


def compute_daily_operating_time(
    history: DataFrame, max_step_minutes: int = MAX_STEP_MINUTES
) -> DataFrame:
    """Compute moving and stopped seconds per vehicle-day, with the time-weighted moving speed.

    Each step between consecutive events uses the earlier event's speed. A step that crosses
    midnight is split between the two dates.
    """
    start = F.col("previous.event_time")
    end = F.col("event_time")
    split_time = F.greatest(start, start_of_day("event_time"))
    intervals = (
        F.struct(
            lower.cast("date").alias("operational_date"),
            to_decimal_seconds(upper - lower).alias("seconds"),
        )
        for lower, upper in ((start, split_time), (split_time, end))
    )
    moving_seconds = F.when(F.col("speed") > 0, F.col("seconds")).otherwise(0)
    total_moving_seconds = F.sum(moving_seconds)
    weighted_speed_sum = F.sum(moving_seconds.cast("double") * F.col("speed"))
    return (
        build_vehicle_series(history)
        .with_previous("event_time", "speed")
        .rows.where(time_since_previous() <= minutes_interval(max_step_minutes))
        .select("vehicle_id", "previous.speed", F.inline(F.array(*intervals)))
        .where("seconds > 0")
        .groupBy("vehicle_id", "operational_date")
        .agg(
            total_moving_seconds.cast("double").alias("moving_seconds"),
            (F.sum("seconds") - total_moving_seconds)
            .cast("double")
            .alias("stopped_seconds"),
            F.try_divide(weighted_speed_sum, total_moving_seconds).alias(
                "avg_moving_speed_kmh"
            ),
        )
    )


def detect_gps_jumps(
    history: DataFrame, min_km: float = GPS_JUMP_KM, max_kmh: float = MAX_SPEED_KMH
) -> DataFrame:
    """Return events more than `min_km` from the previous event that imply a speed above `max_kmh`."""
    return (
        build_vehicle_series(history)
        .with_previous("tracking_id", "event_time", "latitude", "longitude")
        .rows.select(
            "tracking_id",
            "vehicle_id",
            "event_time",
            F.col("previous.tracking_id").alias("previous_tracking_id"),
            distance_from_km("previous").alias("distance_km"),
            to_decimal_seconds(time_since_previous())
            .cast("double")
            .alias("elapsed_seconds"),
        )
        .withColumn("implied_speed_kmh", _implied_speed())
        .where(_is_gps_jump(min_km, max_kmh))
    )


def _implied_speed() -> Column:
    return F.try_divide("distance_km", F.col("elapsed_seconds") / 3600)


def _is_gps_jump(min_km: float = GPS_JUMP_KM, max_kmh: float = MAX_SPEED_KMH) -> Column:
    return (F.col("distance_km") > min_km) & F.coalesce(
        _implied_speed() > max_kmh, F.lit(True)
    )


def compute_route_ridership(
    history: DataFrame, max_step_minutes: int = MAX_STEP_MINUTES
) -> DataFrame:
    """Aggregate service and demand per route and hour of day from segments between consecutive events.

    Each segment uses the route, hour and passenger count of its earlier event. Reporting gaps and
    GPS jumps are excluded. Segments with a null or negative passenger count are excluded from the
    load metrics only.
    """
    distance_km = F.col("distance_km")
    seconds = F.col("elapsed_seconds")
    load = F.col("load")
    passengers = F.col("previous.passenger_count")
    return (
        build_vehicle_series(history)
        .with_previous(
            "event_time", "latitude", "longitude", "route_id", "passenger_count"
        )
        .rows.select(
            "vehicle_id",
            "previous.route_id",
            F.hour("previous.event_time").alias("hour_of_day"),
            F.when(passengers >= 0, passengers).alias("load"),
            distance_from_km("previous").alias("distance_km"),
            to_decimal_seconds(time_since_previous())
            .cast("double")
            .alias("elapsed_seconds"),
        )
        .where((seconds > 0) & (seconds <= 60 * max_step_minutes) & ~_is_gps_jump())
        .groupBy("route_id", "hour_of_day")
        .agg(
            F.count_distinct("vehicle_id").alias("vehicles"),
            F.sum(distance_km).alias("vehicle_km"),
            (F.sum(distance_km) / (F.sum(seconds) / 3600)).alias("running_speed_kmh"),
            F.sum(load * distance_km).alias("passenger_km"),
            (F.sum(load * seconds) / F.sum(F.when(load.isNotNull(), seconds))).alias(
                "mean_load"
            ),
            F.max(load).alias("peak_load"),
        )
    )


def compare_odometer_to_gps(history: DataFrame) -> DataFrame:
    """Compare daily odometer and GPS distance, excluding odometer resets, and add cumulative mileage."""
    odometer_delta = F.col("odometer_km") - F.col("previous.odometer_km")
    is_valid_delta = odometer_delta >= 0
    odometer_distance = F.sum(F.when(is_valid_delta, odometer_delta).otherwise(0)).cast(
        "decimal(22,2)"
    )
    gps_distance = F.sum(
        F.when(is_valid_delta, distance_from_km("previous")).otherwise(0.0)
    )
    # A plain window is safe from skew here, as each vehicle has only one row per day.
    cumulative_window = Window.partitionBy("vehicle_id").orderBy("operational_date")
    cumulative_distance = (
        F.sum("odometer_distance_km").over(cumulative_window).cast("decimal(22,2)")
    )
    return (
        build_vehicle_series(history)
        .with_previous("odometer_km", "latitude", "longitude")
        .rows.groupBy("vehicle_id", date_of("event_time").alias("operational_date"))
        .agg(
            F.count_if(odometer_delta < 0).alias("resets"),
            odometer_distance.alias("odometer_distance_km"),
            gps_distance.alias("gps_distance_km"),
            F.try_divide(gps_distance, odometer_distance).alias("gps_ratio"),
        )
        .withColumn("running_odometer_km", cumulative_distance)
    )
