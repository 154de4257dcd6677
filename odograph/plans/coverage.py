"""Jobs that locate coverage blind spots and use them to explain why vehicles stop reporting."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from odograph.functions.clock import is_late
from odograph.models.evaluation import is_before_cutoff, evaluate_classifier
from odograph.models.signal_loss import SignalLossModel
from odograph.models.silence import infer_silence_causes
from odograph.operators import coverage, estimates
from odograph.plans.defaults import SILENCE_CHECK_TIME, TRAINING_CUTOFF
from odograph.runtime import materialize, scratch_scope, temporary_location
from odograph.sources.dataset import Dataset
from odograph.sources.files import Folder
from odograph.sources.outputs import write_output


def store_forward_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List coverage outages with their start and end locations and when their events arrived."""
    return coverage.detect_coverage_outages(Dataset(spark, data_dir).history())


def approx_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of transmission delay per route."""
    return estimates.estimate_delay_percentiles(Dataset(spark, data_dir).history())


def approx_heavy_blind_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which grid cells account for a large share of all late events (heavy hitters)."""
    return estimates.estimate_frequent_blind_spots(Dataset(spark, data_dir).history())


def blind_spot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge adjacent grid cells with mostly late events, so that a tunnel appears as one region."""
    return coverage.find_blind_spot_regions(Dataset(spark, data_dir).history())


def blind_spot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster late events with DBSCAN, assigning each to a cluster or to noise."""
    clusters = coverage.cluster_late_events(Dataset(spark, data_dir).history())
    return clusters.drop("vehicle_id", "delay_seconds")


def shadow_geofences(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Overwrite the geofence table with one circular geofence per cluster of late events."""
    location = location or temporary_location(spark)
    with scratch_scope(spark):
        clusters = coverage.cluster_late_events(Dataset(spark, data_dir).history())
        return write_output(
            coverage.shadow_geofences(clusters), f"{location}/shadow_geofences"
        )


def _load_or_build_geofences(
    spark: SparkSession, data_dir: str, location: str | None
) -> DataFrame:
    if location and Folder(spark, location).exists("shadow_geofences"):
        return spark.read.parquet(f"{location}/shadow_geofences")
    return shadow_geofences(spark, data_dir, location)


def geofence_warnings(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Report whether each vehicle is inside or near a blind spot geofence.

    Uses the geofences saved at `location`, building them first if they do not exist.
    """
    fleet = Dataset(spark, data_dir).fleet()
    return coverage.compute_geofence_warnings(
        fleet, _load_or_build_geofences(spark, data_dir, location)
    )


def geofence_backtest(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Measure how often geofences built from events before `cutoff` predict later signal loss."""
    location = location or temporary_location(spark)
    history = Dataset(spark, data_dir).history()
    with scratch_scope(spark):
        results = coverage.geofence_backtest(history, cutoff)
        results = write_output(results, f"{location}/tested_geofences")
    return results.select(
        "cluster_id", "radius_km", "trials", "losses", "loss_rate", "loss_share"
    )


def silence_cause(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    check_time: datetime = SILENCE_CHECK_TIME,
) -> DataFrame:
    """Score theft, breakdown and coverage loss as causes for each vehicle that stopped reporting.

    Uses the geofences saved at `location`, building them first if they do not exist.
    """
    dataset = Dataset(spark, data_dir)
    geofences = _load_or_build_geofences(spark, data_dir, location)
    return infer_silence_causes(
        dataset.fleet(), dataset.history(), geofences, check_time
    )


def signal_loss_prediction(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Train a signal loss model, score events from `cutoff` on, and save the model and metrics."""
    location = location or temporary_location(spark)
    history = Dataset(spark, data_dir).history()
    model = SignalLossModel.fit(history.where(is_before_cutoff(cutoff)))
    held_out = history.where(~is_before_cutoff(cutoff)).withColumn("is_late", is_late())
    columns = ["tracking_id", "vehicle_id", "is_late", "late_probability"]
    predictions = materialize(model.with_probability(held_out).select(*columns))
    metrics = evaluate_classifier(predictions, "is_late", "late_probability")
    model.save(f"{location}/signal_loss_model", metrics)
    return predictions
