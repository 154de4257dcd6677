"""Jobs that profile the raw feed and depot CSV files before loading."""

from pyspark.sql import DataFrame, SparkSession

from odograph.operators import estimates, parsing, profiling
from odograph.operators.feed_summary import count_anomalies, profile_feed
from odograph.runtime import scratch_scope, temporary_location
from odograph.schemas import EVENT_COLUMNS
from odograph.sources.dataset import Dataset
from odograph.sources.outputs import write_output


def feed_profile(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write the feed's schema, statistics and previews; return its size and anomaly counts."""
    location = location or temporary_location(spark)
    events = Dataset(spark, data_dir).events()
    output_dir = f"{location}/feed_profile"
    with scratch_scope(spark):
        return profile_feed(
            events, lambda name, df: write_output(df, f"{output_dir}/{name}")
        )


def feed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the feed's event columns with their position, type, row count and null count."""
    return profiling.describe_columns(
        Dataset(spark, data_dir).feed().select(*EVENT_COLUMNS)
    )


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each event column."""
    return profiling.null_counts(Dataset(spark, data_dir).feed().select(*EVENT_COLUMNS))


def sensor_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics and exact quartiles for speed, fuel, battery and odometer."""
    return profiling.sensor_statistics(Dataset(spark, data_dir).events())


def approx_sensor_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each daily file's sensor quartiles in one pass, for drift monitoring."""
    return estimates.estimate_sensor_quartiles(Dataset(spark, data_dir).feed())


def anomaly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count anomalies by type, without writing the previews that `feed_profile` produces."""
    return count_anomalies(Dataset(spark, data_dir).events())


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all rows of duplicated events, including the first occurrence."""
    return profiling.duplicate_rows(Dataset(spark, data_dir).events())


def future_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """List events whose event time is later than their arrival time."""
    return profiling.find_future_events(Dataset(spark, data_dir).events())


def invalid_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List events with a latitude or longitude out of range."""
    return profiling.find_invalid_coordinates(Dataset(spark, data_dir).events())


def impossible_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """List events with a speed below 0 or above 150 km/h."""
    return profiling.find_impossible_speeds(Dataset(spark, data_dir).events())


def late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """List events that arrived more than five minutes late, longest delay first."""
    return profiling.late_events(Dataset(spark, data_dir).events())


def weak_coverage_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and average delay of late events per grid cell."""
    return profiling.weak_coverage_zones(Dataset(spark, data_dir).events())


def driver_changes_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """List vehicle-days with multiple distinct `driver_id` values, counting null as a value."""
    return profiling.driver_changes_raw(Dataset(spark, data_dir).events())


def odometer_resets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List events where a vehicle's odometer reading decreased."""
    return profiling.odometer_resets(Dataset(spark, data_dir).events())


def tracker_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count faults by type per vehicle, to identify trackers that need servicing."""
    return profiling.compute_tracker_health(Dataset(spark, data_dir).events())


def csv_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each depot file, to detect schema drift."""
    return parsing.infer_csv_types(Dataset(spark, data_dir).csv_lines())
