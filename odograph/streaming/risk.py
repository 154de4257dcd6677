"""Score incoming events with the saved models and maintain a risk score per vehicle."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from odograph.functions.clock import date_of, elapsed, to_decimal_seconds, utc_now
from odograph.functions.geo import distance_from_km
from odograph.functions.status import has_low_fuel, is_speeding
from odograph.loading.writes import upsert_fleet
from odograph.models.normal_fuel import FuelModel, step_km
from odograph.models.signal_loss import SignalLossModel
from odograph.operators.constraints import violation_reason
from odograph.operators.fuel import with_fuel_step
from odograph.operators.merge import deduplicate_against_stored
from odograph.operators.metrics import compute_fleet_state, filter_by_vehicle_days
from odograph.operators.series import OrderedSeries
from odograph.runtime import materialize
from odograph.schemas import (
    BY_EVENT_DATE,
    BY_OPERATIONAL_DATE,
    DAILY,
    EVENT_COLUMNS,
    FLEET,
)
from odograph.sources.tables import StagedChange, Table
from odograph.streaming.days import find_recompute_scope
from odograph.streaming.ingest import MESSAGE_EVENT_TYPES, parse_valid_events
from odograph.streaming.job import MicroBatch, StreamJob

# Maximum risk that each signal can contribute.
FUEL_LOSS_RISK = 0.95
SIGNAL_LOSS_RISK = 0.4
OVERSPEED_RISK = 0.3
LOW_FUEL_RISK = 0.2
# Half-life of an event's contribution to its vehicle's risk score, measured in event time.
HALF_LIFE_HOURS = 6

SCORED_TYPES = {
    **MESSAGE_EVENT_TYPES,
    **dict.fromkeys(
        ["fuel_drop", "anomaly_score", "late_probability", "risk_score"], "double"
    ),
}
# Per vehicle-day: the event with the highest time-decayed risk, and the latest event time.
_PEAK_TYPES = {
    "vehicle_id": "string",
    "operational_date": "date",
    "peak": "struct<event_time:timestamp_ntz,risk_score:double>",
    "last_time": "timestamp_ntz",
}
_BASELINE_COLUMNS = ("vehicle_id", "event_time", "latitude", "longitude", "fuel_level")
_SORT_COLUMNS = ("event_time", "message_id")


class RiskScoring(StreamJob):
    """Stores each accepted message once, with its scores, and updates a copy of `fleet`.

    An event is scored against the previous event, or against the vehicle's state in `fleet`. A late
    event is inserted in order and the next event is rescored, so scores do not depend on
    micro-batch boundaries. A vehicle's `risk_score` is the maximum of its event risks, decayed to
    the time of its latest event or state; it is null until the vehicle has a scored event.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        fleet: DataFrame,
        fuel_model: FuelModel,
        signal_model: SignalLossModel,
    ):
        super().__init__(spark, location)
        self._fuel_model = fuel_model
        self._signal_model = signal_model
        self.events = self._table("scored_events", SCORED_TYPES, BY_EVENT_DATE)
        self._peaks = self._table("daily_risk_peaks", _PEAK_TYPES, BY_OPERATIONAL_DATE)
        baseline_types = {name: FLEET.types[name] for name in _BASELINE_COLUMNS}
        self._baseline = Table(
            spark, f"{location}/first_states", baseline_types, FLEET.layout
        )
        self._baseline.create(fleet)
        state_types = {**FLEET.types, "risk_score": "double"}
        self.fleet = Table(spark, f"{location}/{FLEET.name}", state_types, FLEET.layout)
        self.fleet.create(fleet.withColumn("risk_score", F.lit(None).cast("double")))

    def transform(self, stream: DataFrame) -> DataFrame:
        return parse_valid_events(stream)

    def apply(self, batch: MicroBatch) -> None:
        days_df, dates, stored_df = find_recompute_scope(batch.rows, self.events)

        def stage_events(table: Table) -> StagedChange:
            existing_df = table.read(batch.dates)
            new_df = deduplicate_against_stored(
                batch.rows, existing_df, "message_id", ["received_at"], batch.size
            )
            changed_df = materialize(
                self._score(new_df, stored_df.select(*MESSAGE_EVENT_TYPES))
            )
            rescored_ids_df = changed_df.where("NOT is_new").select("message_id")
            return table.stage_update(changed_df, rescored_ids_df, dates)

        batch.write({self.events: stage_events})
        # Read the scores back from the committed table, so a retried batch gives the same results.
        scored_df = filter_by_vehicle_days(self.events.read(dates), days_df)
        batch.write(
            {
                self._peaks: lambda table: table.stage_update(
                    _peaks(scored_df), days_df, dates
                )
            }
        )
        batch.write(
            {
                self.fleet: lambda table: _stage_fleet_risk(
                    table, scored_df, self._peaks.read()
                )
            }
        )

    def result(self) -> DataFrame:
        """Return the fleet state with each vehicle's `risk_score`."""
        return self.fleet.read()

    def _score(self, new_df: DataFrame, stored_df: DataFrame) -> DataFrame:
        """Score the new events and rescore the stored events that now directly follow one."""
        existing_df = stored_df.unionByName(
            self._baseline.read(), allowMissingColumns=True
        )
        existing_df = existing_df.withColumn("is_new", F.lit(False))
        events_df = materialize(
            new_df.withColumn("is_new", F.lit(True)).unionByName(existing_df)
        )
        series = OrderedSeries(events_df, ["vehicle_id"], _SORT_COLUMNS)
        steps_df = materialize(
            with_fuel_step(series, "latitude", "longitude", "is_new")
            .where("message_id IS NOT NULL AND (is_new OR previous.is_new)")
            .withColumn("distance_diff_km", distance_from_km("previous"))
            .withColumn("step_km", step_km())
        )
        scored_df = self._signal_model.with_probability(
            self._fuel_model.with_anomaly_score(steps_df)
        )
        return scored_df.withColumn("risk_score", _event_risk())


def _event_risk() -> Column:
    """Return the probability that any signal indicates a problem, assuming independent signals."""
    is_stationary_loss = (F.col("speed") == 0) & (F.col("fuel_drop") > 0)
    # Anomaly scores up to 0.5 are within one band width of normal, so they add no risk.
    fuel_loss = F.when(is_stationary_loss, F.nanvl("anomaly_score", F.lit(1.0)) * 2 - 1)
    risks = [
        FUEL_LOSS_RISK * F.greatest(fuel_loss, F.lit(0.0)),
        SIGNAL_LOSS_RISK * F.zeroifnull("late_probability"),
        OVERSPEED_RISK * is_speeding().cast("double"),
        LOW_FUEL_RISK * has_low_fuel().cast("double"),
    ]
    return 1 - math.prod(1 - risk for risk in risks)


def _elapsed_half_lives(start: str, end: str) -> Column:
    return to_decimal_seconds(elapsed(start, end)).cast("double") / (
        3600 * HALF_LIFE_HOURS
    )


def _get_peak_decayed_risk(peaks_df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Return the `peak` with the highest time-decayed risk and the latest `last_time` per key."""
    log_weight = F.log2("peak.risk_score") + _elapsed_half_lives(
        "epoch", "peak.event_time"
    )
    max_peak = F.max_by("peak", F.struct(log_weight, "peak")).alias("peak")
    with_epoch_df = peaks_df.withColumn("epoch", F.expr("TIMESTAMP_NTZ '2000-01-01'"))
    return with_epoch_df.groupBy(*keys).agg(
        max_peak, F.max("last_time").alias("last_time")
    )


def _peaks(scored_df: DataFrame) -> DataFrame:
    peak_columns = {
        "operational_date": date_of("event_time"),
        "peak": F.struct("event_time", "risk_score"),
        "last_time": F.col("event_time"),
    }
    return _get_peak_decayed_risk(scored_df.withColumns(peak_columns), DAILY.key)


def _stage_fleet_risk(
    fleet: Table, scored_df: DataFrame, peaks_df: DataFrame
) -> StagedChange:
    states_df = compute_fleet_state(
        scored_df.where(violation_reason(FLEET, EVENT_COLUMNS).isNull()), _SORT_COLUMNS
    )
    merged_df = upsert_fleet(
        fleet.read().drop("risk_score"), states_df, utc_now(), ["event_time"]
    )
    decayed_risk = F.col("peak.risk_score") * F.pow(
        F.lit(0.5), _elapsed_half_lives("peak.event_time", "now")
    )
    fleet_risk_df = (
        merged_df.join(
            _get_peak_decayed_risk(peaks_df, FLEET.key), "vehicle_id", "left"
        )
        .withColumn("now", F.greatest("event_time", "last_time"))
        .withColumn("risk_score", decayed_risk)
    )
    return fleet.stage(fleet_risk_df, fleet.parts())
