"""Business reports on the stored tables."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odograph.functions.clock import (
    date_of,
    arrival_delay,
    elapsed,
    to_decimal_seconds,
    is_late,
    timestamp_ntz_literal,
    to_whole_seconds,
)
from odograph.functions.geo import grid_cell
from odograph.functions.status import alarm_status_details
from odograph.operators.joins import prefilter_by_keys
from odograph.operators.time_joins import as_of_join, range_join
from odograph.thresholds import CELL_DECIMAL_PLACES, LATE_MINUTES, OVERSPEED_KMH, TOP_N

_ROUTE_POINT_COLUMNS = (
    "vehicle_id",
    "event_time",
    "latitude",
    "longitude",
    "speed",
    "distance_diff_km AS distance_from_prev_point",
)


class Route(NamedTuple):
    """A vehicle and an inclusive time range."""

    vehicle_id: str
    start: datetime
    end: datetime


def get_vehicle_route(history: DataFrame, route: Route) -> DataFrame:
    """Return the points of one route in chronological order.

    If `history` is partitioned by `event_date`, partitions outside the time range are pruned.
    """
    vehicle_id, start, end = route
    if "event_date" in history.columns:
        history = history.where(F.col("event_date").between(start.date(), end.date()))
    return (
        history.where(F.col("vehicle_id") == vehicle_id)
        .where(
            F.col("event_time").between(
                timestamp_ntz_literal(start), timestamp_ntz_literal(end)
            )
        )
        .orderBy("event_time", "tracking_id")
        .selectExpr(*_ROUTE_POINT_COLUMNS)
    )


def rank_overspeed_vehicles(
    history: DataFrame, overspeed_kmh: float = OVERSPEED_KMH, top_n: int = TOP_N
) -> DataFrame:
    """Return the `top_n` (vehicle, company) pairs with the most events above `overspeed_kmh`."""
    return (
        history.where(F.col("speed") > overspeed_kmh)
        .groupBy("vehicle_id", "company_id")
        .agg(
            F.count("*").alias("total_overspeed_events"),
            F.max("speed").alias("max_speed_recorded"),
        )
        .orderBy(F.desc("total_overspeed_events"), "vehicle_id", "company_id")
        .limit(top_n)
    )


def rank_companies_by_distance(history: DataFrame) -> DataFrame:
    """Rank companies by total stored distance, including their distinct vehicle counts."""
    return (
        history.groupBy("company_id")
        .agg(
            F.round(F.sum("distance_diff_km"), 2).alias("total_distance_km"),
            F.count_distinct("vehicle_id").alias("active_vehicles_in_period"),
        )
        .orderBy(F.desc_nulls_first("total_distance_km"), "company_id")
    )


def find_driver_changes(history: DataFrame) -> DataFrame:
    """Return vehicle-days with multiple non-null drivers, newest first, then most drivers first."""
    return (
        history.where("driver_id IS NOT NULL")
        .select(
            "vehicle_id", date_of("event_time").alias("operation_date"), "driver_id"
        )
        .distinct()
        .groupBy("vehicle_id", "operation_date")
        .agg(
            F.count("*").alias("unique_drivers_count"),
            F.sort_array(F.collect_list("driver_id")).alias("drivers_list"),
        )
        .where("unique_drivers_count > 1")
        .orderBy(F.desc("operation_date"), F.desc("unique_drivers_count"), "vehicle_id")
    )


def rank_blind_spots(
    history: DataFrame,
    late_minutes: int = LATE_MINUTES,
    decimal_places: int = CELL_DECIMAL_PLACES,
    top_n: int = TOP_N,
) -> DataFrame:
    """Return the `top_n` grid cells with the most late events, and those events' mean delay."""
    mean_delay_minutes = F.sum(to_decimal_seconds(arrival_delay())) / (
        F.count("*") * 60
    )
    return (
        history.where(is_late(late_minutes))
        .groupBy(*grid_cell(decimal_places))
        .agg(
            F.count("*").alias("total_delayed_events"),
            mean_delay_minutes.cast("decimal(14,2)").alias("average_delay_minutes"),
        )
        .orderBy(F.desc("total_delayed_events"), "zone_lat", "zone_lon")
        .limit(top_n)
    )


def active_alarms(fleet_state_df: DataFrame) -> DataFrame:
    """Return vehicles with active alarms and their most urgent label, latest update first."""
    return (
        fleet_state_df.where(
            "has_low_fuel_alarm OR has_overspeed_alarm OR has_no_signal_alarm"
        )
        .select(
            "vehicle_id",
            "driver_id",
            "operational_state",
            "fuel_level",
            "odometer_km",
            "latitude",
            "longitude",
            alarm_status_details().alias("alarm_status_details"),
            F.col("updated_at").alias("last_telemetry_received"),
        )
        .orderBy(F.desc_nulls_first("last_telemetry_received"), "vehicle_id")
    )


def get_requested_routes(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Return the `get_vehicle_route` points for all requests, numbered from 1 per request."""
    points_df = prefilter_by_keys(history, requests, "vehicle_id").selectExpr(
        "tracking_id", *_ROUTE_POINT_COLUMNS
    )
    matched_df = range_join(
        requests,
        points_df,
        "vehicle_id",
        ("from_time", "to_time"),
        "event_time",
        "tracking_id",
    )
    return matched_df.select("range.request_id", "point_no", "point.*")


def get_positions_as_of(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Return each requested vehicle's latest position as of `from_time`.

    `was_received` indicates whether that event had been received by `from_time`.
    """
    request_columns = ["request_id", "vehicle_id", "from_time"]
    position_columns = [
        "tracking_id",
        "event_time",
        "latitude",
        "longitude",
        "driver_id",
    ]
    points_df = prefilter_by_keys(history, requests, "vehicle_id").select(
        "vehicle_id", "received_at", *position_columns
    )
    matched_df = as_of_join(
        requests.select(*request_columns),
        points_df,
        "vehicle_id",
        "from_time",
        "event_time",
        "tracking_id",
    )
    return matched_df.select(*request_columns, "point.*").select(
        *request_columns,
        *position_columns,
        to_whole_seconds(elapsed("event_time", "from_time")).alias("age_seconds"),
        (F.col("received_at") <= F.col("from_time")).alias("was_received"),
    )


def company_daily_rollup(daily_df: DataFrame) -> DataFrame:
    """Aggregate stored daily metrics per company and day, per company, per day and overall."""
    total_distance = F.sum("total_distance_km")
    overspeed_count = F.sum("overspeed_events_count")
    aggregates = [
        F.count("*").alias("vehicle_days"),
        F.count_distinct("vehicle_id").alias("vehicles"),
        total_distance.alias("total_distance_km"),
        overspeed_count.alias("overspeed_events_count"),
        F.max("max_speed_kmh").alias("max_speed_kmh"),
        F.try_divide(overspeed_count * 100.0, total_distance).alias(
            "overspeed_per_100_km"
        ),
    ]
    keys = ["company_id", "operational_date"]
    grain = (
        F.when(F.grouping("company_id") == 1, "day")
        .when(F.grouping("operational_date") == 1, "company")
        .otherwise("company_day")
    )
    grouping_sets = [keys, ["company_id"], ["operational_date"]]
    subtotals_df = daily_df.groupingSets(grouping_sets, *keys).agg(
        grain.alias("grain"), *aggregates
    )
    # Compute the grand total separately, because a grouping set would omit it for empty input.
    grand_total_df = daily_df.agg(F.lit("all").alias("grain"), *aggregates)
    rollup_df = subtotals_df.unionByName(grand_total_df, allowMissingColumns=True)
    return rollup_df.selectExpr("grain", "* EXCEPT (grain)")
