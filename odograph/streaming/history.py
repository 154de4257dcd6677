"""Streaming load into the history, quarantine, fleet state and daily metrics tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odograph.functions.clock import utc_now
from odograph.functions.faults import is_valid_event
from odograph.loading import writes
from odograph.loading.store import TableStore
from odograph.loading.writes import (
    ValidatedBatch,
    wrap_validated_rows,
    validate_rows,
    validate_daily_metrics,
)
from odograph.operators.constraints import conform_to_schema, with_violation_reason
from odograph.operators.enrichment import SEGMENT_INPUT_COLUMNS, stored_segment_metrics
from odograph.operators.merge import deduplicate_against_stored
from odograph.operators.metrics import (
    compute_fleet_state,
    filter_by_vehicle_days,
    compute_daily_metrics_from_history,
    get_vehicle_days,
)
from odograph.operators.series import EVENT_ORDER, build_vehicle_series
from odograph.operators.validation import find_invalid_events
from odograph.runtime import run_concurrently, materialize
from odograph.schemas import FEED_COLUMNS, HISTORY, QUARANTINE
from odograph.sources.stored_ids import TrackingIdIndex
from odograph.sources.tables import StagedChange, Table
from odograph.streaming.days import VehicleDateIndex
from odograph.streaming.job import MicroBatch, StreamJob

HISTORY_BUCKETS = 8


class HistoryLoad(StreamJob):
    """Stores the first valid row for each tracking ID and keeps all derived values up to date.

    Unlike a batch load, it computes segments against stored events, so a late event is inserted in
    order and the next event's segment is recomputed. Daily metrics cover all of a day's stored
    events, and a vehicle's state never moves back in time. Each date partition is split into
    `buckets` by vehicle, and a late event rewrites only its own bucket; use more for a larger fleet.
    """

    def __init__(
        self, spark: SparkSession, location: str, buckets: int = HISTORY_BUCKETS
    ):
        super().__init__(spark, location)
        self.store = TableStore(spark, location, history_buckets=buckets)
        self.store.create()
        self._calendar = VehicleDateIndex(self.store.history)

    def transform(self, stream: DataFrame) -> DataFrame:
        return with_violation_reason(stream.select(*FEED_COLUMNS), HISTORY)

    def apply(self, batch: MicroBatch) -> None:
        now = utc_now()
        rejects, events = run_concurrently(
            self.spark,
            lambda: validate_rows(find_invalid_events(batch.rows), QUARANTINE),
            lambda: wrap_validated_rows(batch.rows.where(is_valid_event()), HISTORY),
        )
        days_df, dates = self._calendar.around(get_vehicle_days(events.storable))
        store = self.store
        validated_batches = [rejects, events]
        batch.write(
            {
                store.set_aside: lambda table: writes.stage_set_aside(
                    table, validated_batches, now
                ),
                store.quarantine: lambda table: writes.stage_quarantine(
                    table, rejects, now
                ),
                store.history: lambda table: _stage_history_merge(
                    table, events, days_df, dates, now
                ),
            },
            phase="events",
        )

        # Derive the summaries from committed history, so a retried batch gives the same results.
        stored_df = filter_by_vehicle_days(
            store.history.read(dates), days_df.where("may_change")
        )
        states_df = compute_fleet_state(stored_df, EVENT_ORDER)
        metrics = validate_daily_metrics(compute_daily_metrics_from_history(stored_df))
        self._calendar.add(metrics.rows)
        batch.write(
            {
                store.set_aside: lambda table: writes.stage_set_aside(
                    table, [metrics], now
                ),
                store.fleet: lambda table: writes.stage_fleet(
                    table, states_df, now, EVENT_ORDER
                ),
                store.daily: lambda table: writes.stage_daily(
                    table, metrics, now, keep=()
                ),
            },
            phase="summaries",
        )

    def result(self) -> DataFrame:
        """Return the stored history without the load time column."""
        return self.store.history.read().drop(HISTORY.load_time_column)


def _stage_history_merge(
    history: Table,
    events: ValidatedBatch,
    days_df: DataFrame,
    dates: list[str],
    load_time: datetime,
) -> StagedChange:
    """Stage inserts for new events and updates for the stored events that directly follow them.

    Segments are computed against the stored events on the vehicle-days in `days_df`.
    """
    incoming_df = events.storable.withColumn("tracking_id", F.lower("tracking_id"))
    candidate_ids_df = TrackingIdIndex(history).rivals_of(incoming_df, events.size)
    deduplicated_df = deduplicate_against_stored(
        incoming_df, candidate_ids_df, "tracking_id", ["ingest_seq"], events.size
    )
    new_df = conform_to_schema(deduplicated_df, HISTORY, load_time).withColumn(
        "is_new", F.lit(True)
    )
    stored_df = history.read(dates).withColumn("is_new", F.lit(False))
    pre_join_df = conform_to_schema(incoming_df, HISTORY, load_time).union(
        history.read(dates)
    )
    changed_df = materialize(
        build_vehicle_series(
            new_df.unionByName(filter_by_vehicle_days(stored_df, days_df)),
            like=pre_join_df,
        )
        .with_previous("is_new", *SEGMENT_INPUT_COLUMNS)
        .rows.where("is_new OR previous.is_new")
        .withColumns(stored_segment_metrics())
        .drop("previous")
    )
    return history.stage_update(
        changed_df, changed_df.where("NOT is_new").select("tracking_id"), dates
    )
