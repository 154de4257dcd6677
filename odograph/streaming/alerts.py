"""Streaming alert jobs for the control centre, dispatchers and the security team."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odograph.functions.faults import is_valid_event
from odograph.functions.status import has_low_fuel, is_speeding
from odograph.operators.coverage import (
    compute_blind_spot_warnings,
    find_known_blind_spots,
)
from odograph.operators.fuel import is_stationary_step, with_fuel_step
from odograph.operators.merge import merge_keep_earliest
from odograph.operators.metrics import filter_by_vehicle_days
from odograph.operators.series import OrderedSeries
from odograph.runtime import materialize
from odograph.schemas import BY_EVENT_DATE, BY_VEHICLE
from odograph.sources.tables import StagedChange, Table
from odograph.streaming.days import find_recompute_scope
from odograph.streaming.job import MicroBatch, StreamJob
from odograph.thresholds import SUDDEN_DROP_PCT

_ALERT_BASE_TYPES = {
    "ingest_seq": "bigint",
    "vehicle_id": "string",
    "event_time": "timestamp_ntz",
}
_ALARMS = ("low_fuel", "overspeed")
ALARM_CHANGE_TYPES = {**_ALERT_BASE_TYPES, "alarm": "string", "transition": "string"}
WARNING_TYPES = {**_ALERT_BASE_TYPES, "cells_near": "bigint", "nearest_km": "double"}
THEFT_ALERT_TYPES = {
    "ingest_seq": "bigint",
    "tracking_id": "string",
    "vehicle_id": "string",
    "event_time": "timestamp_ntz",
    "previous_time": "timestamp_ntz",
    "latitude": "double",
    "longitude": "double",
    "fuel_drop": "decimal(5,2)",
}
_READING_TYPES = {
    **_ALERT_BASE_TYPES,
    "tracking_id": "string",
    "latitude": "double",
    "longitude": "double",
    "speed": "double",
    "fuel_level": "decimal(5,2)",
}


class AlarmChanges(StreamJob):
    """Records alarm transitions (raised or cleared). Rows must arrive in `ingest_seq` order.

    A row is ignored unless its event time is later than all earlier rows for the vehicle, so
    duplicates and out-of-order events cannot cause alarm flapping.
    """

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.changes = self._table("alarm_changes", ALARM_CHANGE_TYPES)
        state_types = {**_ALERT_BASE_TYPES, **dict.fromkeys(_ALARMS, "boolean")}
        self.states = self._table("alarm_states", state_types, BY_VEHICLE)

    def transform(self, stream: DataFrame) -> DataFrame:
        alarms = (
            condition.alias(name)
            for name, condition in zip(_ALARMS, (has_low_fuel(), is_speeding()))
        )
        return stream.where(is_valid_event()).select(*_ALERT_BASE_TYPES, *alarms)

    def apply(self, batch: MicroBatch) -> None:
        combined_df = (
            self.states.read()
            .withColumn("is_new", F.lit(False))
            .unionByName(batch.rows.withColumn("is_new", F.lit(True)))
        )
        # Pick the latest event time, breaking ties by the lowest `ingest_seq`.
        recency_key = F.struct("event_time", F.bitwise_not("ingest_seq"))
        states_df = combined_df.groupBy("vehicle_id").agg(
            F.max_by(F.struct(*self.states.types), recency_key).alias("state")
        )
        # Commit the states last, so a retried batch still reads the pre-batch states.
        batch.write(
            {
                self.changes: lambda table: table.stage(
                    _detect_alarm_transitions(combined_df)
                ),
                self.states: lambda table: table.stage(
                    states_df.select("state.*"), table.parts()
                ),
            }
        )

    def result(self) -> DataFrame:
        return self.changes.read()


def _detect_alarm_transitions(df: DataFrame) -> DataFrame:
    transitions = [
        F.when(
            F.col(alarm) != F.col(f"previous.{alarm}").eqNullSafe(True),
            F.struct(F.lit(alarm).alias("alarm"), F.col(alarm).alias("is_on")),
        )
        for alarm in _ALARMS
    ]
    return (
        OrderedSeries(df, ["vehicle_id"], ["is_new", "ingest_seq"])
        .with_earlier_max("newest", F.col("event_time"))
        .where("newest IS NULL OR event_time > newest")
        .with_previous(*_ALARMS)
        .rows.where("is_new")
        .select(*_ALERT_BASE_TYPES, F.inline(F.array(*transitions)))
        .where("alarm IS NOT NULL")
        .withColumn("transition", F.when(F.col("is_on"), "raised").otherwise("cleared"))
    )


class BlindSpotWarnings(StreamJob):
    """Emits a warning for each event of a moving vehicle near a blind spot found in `history`."""

    def __init__(self, spark: SparkSession, location: str, history: DataFrame):
        super().__init__(spark, location)
        self._spots = materialize(find_known_blind_spots(history))
        self.warnings = self._table("blind_spot_warnings", WARNING_TYPES)

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.where(is_valid_event()).select(
            *_ALERT_BASE_TYPES, "latitude", "longitude", "speed"
        )

    def apply(self, batch: MicroBatch) -> None:
        warnings_df = compute_blind_spot_warnings(batch.rows, self._spots)
        batch.write({self.warnings: lambda table: table.stage(warnings_df)})

    def result(self) -> DataFrame:
        return self.warnings.read()


class FuelTheftAlerts(StreamJob):
    """Alerts on sudden fuel drops in stationary vehicles, revising alerts as late readings arrive.

    A reading can add or retract alerts up to one step after it, and an alert depends on readings
    up to one step before it. Each micro-batch therefore recomputes the vehicle-days in that range.
    """

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.readings = self._table("fuel_readings", _READING_TYPES, BY_EVENT_DATE)
        self.alerts = self._table("fuel_theft_alerts", THEFT_ALERT_TYPES, BY_EVENT_DATE)

    def transform(self, stream: DataFrame) -> DataFrame:
        readings_df = stream.where(
            is_valid_event() & F.col("fuel_level").between(0, 100)
        )
        return readings_df.select(
            *(F.col(name).cast(dtype) for name, dtype in _READING_TYPES.items())
        )

    def apply(self, batch: MicroBatch) -> None:
        affected_days_df, dates, stored_df = find_recompute_scope(
            batch.rows, self.readings
        )
        readings_df = materialize(
            merge_keep_earliest(stored_df, batch.rows, ["vehicle_id", "event_time"])
        )

        def stage_alerts(table: Table) -> StagedChange:
            alerts_df = filter_by_vehicle_days(
                materialize(_detect_sudden_fuel_drops(readings_df)), affected_days_df
            )
            stale_keys_df = filter_by_vehicle_days(
                table.read(dates), affected_days_df
            ).select("ingest_seq")
            return table.stage_update(alerts_df, stale_keys_df, dates)

        batch.write(
            {
                self.readings: lambda table: table.stage(readings_df.where("is_new")),
                self.alerts: stage_alerts,
            }
        )

    def result(self) -> DataFrame:
        return self.alerts.read()


def _detect_sudden_fuel_drops(readings_df: DataFrame) -> DataFrame:
    return (
        with_fuel_step(OrderedSeries(readings_df, ["vehicle_id"], ["event_time"]))
        .where(is_stationary_step() & (F.col("fuel_drop") >= SUDDEN_DROP_PCT))
        .withColumn("previous_time", F.col("previous.event_time"))
        .select(*(F.col(name).cast(dtype) for name, dtype in THEFT_ALERT_TYPES.items()))
    )
