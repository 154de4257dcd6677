"""Jobs for fuel consumption analysis, modelling and theft detection."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from odograph.models import features, fuel_curves, normal_fuel
from odograph.models.evaluation import is_before_cutoff, evaluate_classifier
from odograph.models.fuel_theft import FEATURES, TheftClassifier, build_theft_candidates
from odograph.models.normal_fuel import FuelModel
from odograph.operators import fuel
from odograph.plans.defaults import TRAINING_CUTOFF
from odograph.runtime import temporary_location
from odograph.sources.dataset import Dataset
from odograph.sources.outputs import write_output


def fuel_use_with_refills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily fuel use per vehicle, accounting for refills."""
    return fuel.compute_daily_fuel_use(Dataset(spark, data_dir).history())


def stationary_fuel_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """List sudden fuel drops in stationary vehicles, scored against each vehicle's baseline."""
    return fuel.detect_stationary_fuel_drops(Dataset(spark, data_dir).history())


def vehicle_day_features(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Overwrite the training table with same-day and preceding-week features per vehicle-day."""
    location = location or temporary_location(spark)
    dataset = Dataset(spark, data_dir)
    feature_rows = features.vehicle_day_features(dataset.daily(), dataset.history())
    return write_output(
        feature_rows, f"{location}/vehicle_day_features", by="operational_date"
    )


def fuel_curve_per_vehicle(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Fit and save a model of fuel use per kilometre for each vehicle."""
    location = location or temporary_location(spark)
    history = Dataset(spark, data_dir).history()
    return write_output(fuel_curves.fit_fuel_curves(history), f"{location}/fuel_curves")


def weekly_fuel_retrain(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Fit and evaluate a fuel model per company and week, and return all saved weeks.

    The output is partitioned by week, and a rerun overwrites only the partitions it produces.
    """
    location = location or temporary_location(spark)
    history = Dataset(spark, data_dir).history()
    models = fuel_curves.weekly_fuel_models(history)
    return write_output(
        models, f"{location}/weekly_fuel_models", by="week_start", keep_others=True
    )


def fuel_anomaly_scores(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Fit and save a baseline fuel model, then compute an anomaly score for each reading."""
    location = location or temporary_location(spark)
    steps = normal_fuel.prepare_fuel_steps(Dataset(spark, data_dir).history())
    model = FuelModel.fit(steps)
    model.save(f"{location}/fuel_model")
    return normal_fuel.score_anomalies(model, steps)


def fuel_level_forecast(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Fit and save a fuel model on readings before `cutoff`, then forecast the remaining ones."""
    location = location or temporary_location(spark)
    steps = normal_fuel.prepare_fuel_steps(Dataset(spark, data_dir).history())
    model = FuelModel.fit(steps.where(is_before_cutoff(cutoff)))
    model.save(f"{location}/fuel_forecast_model")
    return normal_fuel.forecast_fuel_level(
        model, steps.where(~is_before_cutoff(cutoff))
    )


def fuel_theft_classifier(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Train a fuel theft classifier and score all fuel drops.

    Labelled events before `cutoff` form the training set, and the rest form the test set.
    """
    location = location or temporary_location(spark)
    dataset = Dataset(spark, data_dir)
    candidates = build_theft_candidates(
        dataset.history(), dataset.fuel_verdicts(), cutoff
    )
    model = TheftClassifier.fit(candidates.where("data_split = 'train'"))
    scored = candidates.withColumn("theft_probability", model.probability()).drop(
        *FEATURES
    )
    metrics = evaluate_classifier(
        scored.where("data_split = 'test'"), "is_theft", "theft_probability"
    )
    model.save(spark, f"{location}/fuel_theft_model", metrics)
    return scored
