"""Run each streaming job until it has processed all available input, and return its table.

Rerunning a job with the same `location` processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from odograph.models.normal_fuel import FuelModel, prepare_fuel_steps
from odograph.models.signal_loss import SignalLossModel
from odograph.runtime import run_concurrently, scratch_scope, temporary_location
from odograph.sources.dataset import Dataset
from odograph.sources.tables import exists
from odograph.streaming.alerts import AlarmChanges, BlindSpotWarnings, FuelTheftAlerts
from odograph.streaming.daily import LiveDailyMetrics
from odograph.streaming.history import HistoryLoad
from odograph.streaming.ingest import Deduplicate, MessageIngest
from odograph.streaming.monitoring import (
    ContactSessions,
    LiveFleetState,
    QualityMonitor,
)
from odograph.streaming.risk import RiskScoring


def history_load(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load the feed into four new tables, merging late events in event-time order."""
    job = HistoryLoad(spark, location or temporary_location(spark))
    return job.catch_up(Dataset(spark, data_dir).feed_stream()).result()


def message_ingest(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Parse and validate each broker message once, keeping malformed ones as dead letters."""
    job = MessageIngest(spark, location or temporary_location(spark))
    return job.catch_up(Dataset(spark, data_dir).message_stream()).result()


def deduplicate(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Deduplicate events within the stream and against the history table."""
    dataset = Dataset(spark, data_dir)
    job = Deduplicate(spark, location or temporary_location(spark), dataset.history())
    return job.catch_up(dataset.feed_stream()).result()


def quality_monitor(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Count invalid, valid and late rows per company and hour."""
    job = QualityMonitor(spark, location or temporary_location(spark))
    return job.catch_up(Dataset(spark, data_dir).feed_stream()).result()


def live_fleet_state(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Track each vehicle's position, state and alarms from broker messages."""
    job = LiveFleetState(spark, location or temporary_location(spark))
    return job.catch_up(Dataset(spark, data_dir).message_stream()).result()


def live_daily_metrics(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Maintain daily metrics per vehicle over all events, including arbitrarily late ones."""
    job = LiveDailyMetrics(spark, location or temporary_location(spark))
    return job.catch_up(Dataset(spark, data_dir).feed_stream()).result()


def alarm_changes(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Emit each on/off transition of a low-fuel or overspeed alarm."""
    job = AlarmChanges(spark, location or temporary_location(spark))
    return job.catch_up(Dataset(spark, data_dir).feed_stream()).result()


def contact_sessions(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Maintain each vehicle's contact sessions and the gaps between them."""
    job = ContactSessions(spark, location or temporary_location(spark))
    return job.catch_up(Dataset(spark, data_dir).feed_stream()).result()


def fuel_theft_alerts(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Alert on sudden fuel drops in stationary vehicles, updating as late readings arrive."""
    job = FuelTheftAlerts(spark, location or temporary_location(spark))
    return job.catch_up(Dataset(spark, data_dir).feed_stream()).result()


def blind_spot_warnings(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Emit a warning for each moving vehicle near a known blind spot."""
    dataset = Dataset(spark, data_dir)
    job = BlindSpotWarnings(
        spark, location or temporary_location(spark), dataset.history()
    )
    return job.catch_up(dataset.feed_stream()).result()


def risk_score(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Score the broker's events, and return the fleet state with a risk score per vehicle.

    Uses the fuel and signal loss models saved at `location`, first training any that are missing.
    """
    location, dataset = location or temporary_location(spark), Dataset(spark, data_dir)

    def load_or_train_fuel_model() -> FuelModel:
        path = f"{location}/fuel_model"
        if not exists(spark, path):
            FuelModel.fit(prepare_fuel_steps(dataset.history())).save(path)
        return FuelModel.load(spark, path)

    def load_or_train_signal_model() -> SignalLossModel:
        path = f"{location}/signal_loss_model"
        if not exists(spark, path):
            SignalLossModel.fit(dataset.history()).save(path)
        return SignalLossModel.load(spark, path)

    with scratch_scope(spark):
        models = run_concurrently(
            spark, load_or_train_fuel_model, load_or_train_signal_model
        )
    job = RiskScoring(spark, location, dataset.fleet(), *models)
    return job.catch_up(dataset.message_stream()).result()
