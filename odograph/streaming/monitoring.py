"""Streaming jobs that monitor feed quality, fleet state and vehicle connectivity."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from odograph.functions.clock import (
    is_late,
    minutes_interval,
    period_start,
    to_whole_seconds,
)
from odograph.functions.faults import REJECTION_REASONS, rejection_reason
from odograph.operators.metrics import compute_fleet_state
from odograph.runtime import materialize_with_metrics
from odograph.schemas import BY_VEHICLE, PartitionLayout
from odograph.sources.tables import distinct_date_partitions, part_date
from odograph.streaming.ingest import parse_valid_events
from odograph.streaming.job import MicroBatch, StreamJob

# A longer gap between a vehicle's events ends its contact session. Must divide 60 evenly.
SESSION_GAP_MINUTES = 5

_FAULT_COUNT_REASONS = {
    "missing_rows": REJECTION_REASONS["A"],
    "bad_position_rows": REJECTION_REASONS["B"],
    "bad_speed_rows": REJECTION_REASONS["C"],
    "future_rows": REJECTION_REASONS["E"],
}
QUALITY_TYPES = {
    "receipt_hour": "timestamp_ntz",
    "company_id": "string",
    **dict.fromkeys(
        ["events", *_FAULT_COUNT_REASONS, "sound_rows", "late_rows"], "bigint"
    ),
}
LIVE_STATE_TYPES = {
    "vehicle_id": "string",
    "message_id": "bigint",
    "tracking_id": "string",
    "event_time": "timestamp_ntz",
    "latitude": "double",
    "longitude": "double",
    "operational_state": "string",
    "driver_id": "string",
    "fuel_level": "double",
    "odometer_km": "double",
    "has_low_fuel_alarm": "boolean",
    "has_overspeed_alarm": "boolean",
}
SESSION_TYPES = {
    "vehicle_id": "string",
    "first_received_at": "timestamp_ntz",
    "last_received_at": "timestamp_ntz",
    "events": "bigint",
    "silence_seconds": "bigint",
}


class QualityMonitor(StreamJob):
    """Counts rows per company and receipt hour, as valid or by their first rejection reason."""

    output_mode = "update"
    time_column = "receipt_hour"

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        layout = PartitionLayout(
            "receipt_date", "receipt_hour", ("company_id", "receipt_hour")
        )
        self.counts = self._table("hourly_quality", QUALITY_TYPES, layout)

    def transform(self, stream: DataFrame) -> DataFrame:
        reason = F.col("reason")
        return (
            stream.withColumn("reason", rejection_reason())
            .groupBy(
                period_start("received_at", 60).alias("receipt_hour"), "company_id"
            )
            .agg(
                F.count("*").alias("events"),
                *(
                    F.count_if(reason == text).alias(name)
                    for name, text in _FAULT_COUNT_REASONS.items()
                ),
                F.count_if(reason.isNull()).alias("sound_rows"),
                F.count_if(reason.isNull() & is_late()).alias("late_rows"),
            )
        )

    def apply(self, batch: MicroBatch) -> None:
        keys_df = batch.rows.select("receipt_hour", "company_id")
        batch.write(
            {
                self.counts: lambda table: table.stage_update(
                    batch.rows, keys_df, batch.dates
                )
            }
        )

    def result(self) -> DataFrame:
        return self.counts.read()


class LiveFleetState(StreamJob):
    """Tracks each vehicle's state as of its latest accepted message, regardless of arrival order."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.states = self._table("live_fleet_state", LIVE_STATE_TYPES, BY_VEHICLE)

    def transform(self, stream: DataFrame) -> DataFrame:
        return compute_fleet_state(
            parse_valid_events(stream), ["event_time", "message_id"], ["message_id"]
        )

    def apply(self, batch: MicroBatch) -> None:
        keys_df = batch.rows.select("vehicle_id")
        batch.write(
            {self.states: lambda table: table.stage_update(batch.rows, keys_df)}
        )

    def result(self) -> DataFrame:
        return self.states.read()


class ContactSessions(StreamJob):
    """Sessionizes each vehicle's events by receipt time and records the gap after each session.

    Rows are first pre-aggregated per vehicle into periods of `SESSION_GAP_MINUTES`. Even the
    busiest vehicle then has only a few hundred partial sessions a day, so plain window functions
    can merge them. A session is partitioned by the start date of the next session, since no row
    received after that can change it.
    """

    time_column = "received_at"

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        layout = PartitionLayout(
            "settled_date", "next_received_at", ("vehicle_id", "first_received_at")
        )
        types = {**SESSION_TYPES, "next_received_at": "timestamp_ntz"}
        self.sessions = self._table("contact_sessions", types, layout)

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.select("vehicle_id", "received_at").dropna()

    def apply(self, batch: MicroBatch) -> None:
        period = period_start("received_at", SESSION_GAP_MINUTES).alias("period")
        partial_sessions_df = batch.rows.groupBy("vehicle_id", period).agg(
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
            F.count("*").alias("events"),
        )
        # A session is unaffected if the next one started before the vehicle's earliest new row.
        earliest_df = batch.rows.groupBy("vehicle_id").agg(
            F.min("received_at").alias("earliest")
        )
        is_unaffected = F.col("next_received_at") < F.col("earliest")
        # The partition value for open sessions (those with no next session) sorts after all dates.
        candidate_dates = {
            day
            for day in map(part_date, self.sessions.parts())
            if day >= min(batch.dates)
        }
        stored_df = self.sessions.read(candidate_dates).join(earliest_df, "vehicle_id")
        reopened_df, metrics = materialize_with_metrics(
            stored_df.where(~is_unaffected.eqNullSafe(True)),
            dates=distinct_date_partitions("next_received_at"),
        )
        sessions_df = _merge_sessions(
            partial_sessions_df.unionByName(reopened_df, allowMissingColumns=True)
        )
        stale_keys_df = reopened_df.select("vehicle_id", "first_received_at")
        dates = metrics["dates"]
        batch.write(
            {
                self.sessions: lambda table: table.stage_update(
                    sessions_df, stale_keys_df, dates
                )
            }
        )

    def result(self) -> DataFrame:
        return self.sessions.read().select(*SESSION_TYPES)


def _merge_sessions(partial_sessions_df: DataFrame) -> DataFrame:
    """Merge each vehicle's partial sessions that overlap or are at most the session gap apart."""
    window = Window.partitionBy("vehicle_id").orderBy("first_received_at")
    max_previous_end = F.max("last_received_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    start = F.col("first_received_at")
    end = F.col("last_received_at")
    return (
        partial_sessions_df.withColumn(
            "follows_silence",
            start - max_previous_end > minutes_interval(SESSION_GAP_MINUTES),
        )
        .withColumn("session", F.count_if("follows_silence").over(window))
        .groupBy("vehicle_id", "session")
        .agg(
            F.min(start).alias("first_received_at"),
            F.max(end).alias("last_received_at"),
            F.sum("events").alias("events"),
        )
        .withColumn("next_received_at", F.lead(start).over(window))
        .withColumn(
            "silence_seconds", to_whole_seconds(F.col("next_received_at") - end)
        )
    )
