"""Infer why a vehicle has stopped reporting: theft, breakdown or coverage loss.

There are no ground-truth labels to train on, so scoring is rule-based. Each indicator observed just
before the silence adds its weight to one cause, and the indicators are returned for a dispatcher
to review.
"""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odograph.functions.clock import (
    elapsed,
    is_late,
    minutes_interval,
    timestamp_ntz_literal,
)
from odograph.functions.status import STOPPED, has_low_fuel, operational_state
from odograph.operators.audits import no_signal_alarms
from odograph.operators.coverage import with_nearest_geofence
from odograph.operators.fuel import (
    is_plausible_distance,
    is_stationary_step,
    with_fuel_step,
)
from odograph.operators.joins import prefilter_by_keys
from odograph.operators.series import last_event_value, build_vehicle_series
from odograph.runtime import materialize, materialize_with_metrics
from odograph.thresholds import BREAK_MINUTES, GPS_JUMP_KM, SUDDEN_DROP_PCT

# Causes in descending order of severity; ties in weight go to the more severe cause.
THEFT, BREAKDOWN, COVERAGE_LOSS = CAUSES = ("theft", "breakdown", "coverage_loss")
# Minimum total weight to report a cause, so a single weak indicator is not enough.
MIN_EVIDENCE_WEIGHT = 2
PANIC_EVENT = "PANIC"
EMPTY_TANK_PCT = 3
LOW_BATTERY_PCT = 20

_STATE_COLUMNS = (
    "event_time",
    "latitude",
    "longitude",
    "operational_state",
    "driver_id",
    "fuel_level",
)


class _Indicator(NamedTuple):
    name: str
    cause: str
    weight: int
    is_seen: Column


def _cause_indicators() -> list[_Indicator]:
    def is_recent(time_column: str) -> Column:
        return elapsed(time_column, "event_time") <= minutes_interval(BREAK_MINUTES)

    is_stopped = F.col("operational_state") == STOPPED
    return [
        _Indicator("panic_button", THEFT, 3, is_recent("last_panic")),
        _Indicator(
            "moving_without_driver", THEFT, 1, ~is_stopped & F.isnull("driver_id")
        ),
        _Indicator("sudden_fuel_loss", THEFT, 1, is_recent("last_fuel_loss")),
        _Indicator("position_jump", THEFT, 1, is_recent("last_jump")),
        _Indicator("empty_tank", BREAKDOWN, 2, F.col("fuel_level") < EMPTY_TANK_PCT),
        _Indicator(
            "flat_battery", BREAKDOWN, 3, F.col("battery_level") < LOW_BATTERY_PCT
        ),
        _Indicator("low_fuel", BREAKDOWN, 1, has_low_fuel()),
        _Indicator(
            "stopped_with_passengers",
            BREAKDOWN,
            1,
            is_stopped & (F.col("passenger_count") > 0),
        ),
        _Indicator("inside_geofence", COVERAGE_LOSS, 2, F.col("gap_km") <= 0),
        _Indicator(
            "moving_near_geofence",
            COVERAGE_LOSS,
            2,
            ~is_stopped & (F.col("gap_km") > 0),
        ),
        _Indicator("late_events", COVERAGE_LOSS, 1, is_recent("last_late")),
    ]


def _get_last_known_state(
    fleet: DataFrame, history: DataFrame, check_time: datetime
) -> DataFrame:
    """Return each vehicle's latest state (from either table) and indicators as of `check_time`."""
    as_of = timestamp_ntz_literal(check_time)

    def last_event_time(condition: Column) -> Column:
        return F.max(F.when(condition, F.col("event_time")))

    is_fuel_loss = is_stationary_step() & (F.col("fuel_drop") >= SUDDEN_DROP_PCT)
    history_summary = (
        with_fuel_step(
            build_vehicle_series(history.where(F.col("received_at") <= as_of))
        )
        .withColumn("operational_state", operational_state())
        .withColumn("state", F.struct(*_STATE_COLUMNS))
        .groupBy("vehicle_id")
        .agg(
            *(
                last_event_value(name).alias(name)
                for name in ("state", "battery_level", "passenger_count")
            ),
            last_event_time(F.col("event_type") == PANIC_EVENT).alias("last_panic"),
            last_event_time(is_fuel_loss).alias("last_fuel_loss"),
            last_event_time(
                ~is_plausible_distance() & (F.col("distance_diff_km") > GPS_JUMP_KM)
            ).alias("last_jump"),
            last_event_time(is_late()).alias("last_late"),
        )
    )
    received_later = history.where(F.col("received_at") > as_of)
    known_states = fleet.where(F.col("event_time") <= as_of).join(
        received_later, "tracking_id", "left_anti"
    )
    return (
        known_states.select("vehicle_id", F.struct(*_STATE_COLUMNS).alias("stored"))
        .join(history_summary, "vehicle_id", "full")
        .withColumn("state", F.greatest("state", "stored"))
        .selectExpr("* EXCEPT (state, stored)", "state.*")
    )


def infer_silence_causes(
    fleet: DataFrame, history: DataFrame, geofences: DataFrame, check_time: datetime
) -> DataFrame:
    """Return the likely `cause` and its `signs` for each vehicle that is or was flagged as silent.

    Only data received by `check_time` is used. If no cause reaches `MIN_EVIDENCE_WEIGHT`, a stopped
    vehicle is classified as `parked` and any other as `unexplained`.
    """
    alarms = no_signal_alarms(fleet, history, check_time)
    silent_vehicles, metrics = materialize_with_metrics(
        alarms.where("has_no_signal_alarm OR previous_alarm")
    )
    vehicle_events = prefilter_by_keys(
        history, silent_vehicles, "vehicle_id", metrics["rows"]
    )
    last_state = _get_last_known_state(fleet, vehicle_events, check_time)
    vehicles = materialize(silent_vehicles.join(last_state, "vehicle_id", "left"))
    indicators = _cause_indicators()
    weights = {
        f"{cause}_weight": sum(
            F.when(ind.is_seen, ind.weight).otherwise(0)
            for ind in indicators
            if ind.cause == cause
        )
        for cause in CAUSES
    }
    max_weight = F.greatest(*weights, F.lit(MIN_EVIDENCE_WEIGHT))
    cause = F.coalesce(
        *(F.when(F.col(f"{name}_weight") == max_weight, name) for name in CAUSES),
        F.when(F.col("operational_state") == STOPPED, "parked").otherwise(
            "unexplained"
        ),
    )
    observed_indicators = F.array_compact(
        F.array(*(F.when(ind.is_seen, ind.name) for ind in indicators))
    )
    return (
        with_nearest_geofence(vehicles, geofences)
        .withColumns(weights)
        .select(
            "vehicle_id",
            cause.alias("cause"),
            observed_indicators.alias("signs"),
            *weights,
            "last_received_at",
            "silent_seconds",
            "latitude",
            "longitude",
            "cluster_id",
            "gap_km",
        )
    )
