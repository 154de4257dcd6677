"""Jobs that derive shifts, speeding, operating time and mileage from the history table."""

from pyspark.sql import DataFrame, SparkSession

from odograph.operators import driving
from odograph.sources.dataset import Dataset


def driver_handovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List vehicle-days with at least two driver handovers."""
    return driving.find_driver_handovers(Dataset(spark, data_dir).history())


def driver_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each vehicle's events into driver shifts, with duration and speeding metrics."""
    return driving.sessionize_driver_shifts(Dataset(spark, data_dir).history())


def driver_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List periods in which the same driver is recorded in two vehicles."""
    return driving.find_driver_overlaps(driver_shifts(spark, data_dir))


def overspeed_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive events above 80 km/h into episodes."""
    return driving.detect_overspeed_episodes(Dataset(spark, data_dir).history())


def operating_time_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moving and stopped time per vehicle and day."""
    return driving.compute_daily_operating_time(Dataset(spark, data_dir).history())


def gps_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List GPS positions that imply an impossible speed and inflate a vehicle's distance."""
    return driving.detect_gps_jumps(Dataset(spark, data_dir).history())


def odometer_vs_gps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily GPS and odometer distances, with mileage corrected for odometer resets."""
    return driving.compare_odometer_to_gps(Dataset(spark, data_dir).history())


def route_ridership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distance, running speed and passenger load per route and hour of day."""
    return driving.compute_route_ridership(Dataset(spark, data_dir).history())
