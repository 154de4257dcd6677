"""Business reports and consistency checks on the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from odograph.operators import audits, estimates, reports
from odograph.plans.defaults import ROUTE
from odograph.sources.dataset import Dataset


def vehicle_route(
    spark: SparkSession, data_dir: str, route: reports.Route = ROUTE
) -> DataFrame:
    """List one vehicle's route points within a time range, in chronological order."""
    return reports.get_vehicle_route(Dataset(spark, data_dir).history_by_date(), route)


def top_overspeed_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten vehicles that most often exceeded 80 km/h."""
    return reports.rank_overspeed_vehicles(Dataset(spark, data_dir).history())


def company_distance_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank companies by total distance travelled."""
    return reports.rank_companies_by_distance(Dataset(spark, data_dir).history())


def driver_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List vehicle-days with multiple drivers, along with those drivers."""
    return reports.find_driver_changes(Dataset(spark, data_dir).history())


def blind_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten grid cells with the most late events."""
    return reports.rank_blind_spots(Dataset(spark, data_dir).history())


def active_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """List vehicles with an active alarm, each labelled with its highest-priority alarm."""
    return reports.active_alarms(Dataset(spark, data_dir).fleet())


def requested_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the numbered points of every route requested by the control centre."""
    dataset = Dataset(spark, data_dir)
    return reports.get_requested_routes(dataset.route_requests(), dataset.history())


def position_at_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each requested vehicle's latest event as of the start of the requested range."""
    dataset = Dataset(spark, data_dir)
    return reports.get_positions_as_of(dataset.route_requests(), dataset.history())


def company_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily metrics by company and day, with subtotals for dashboards."""
    return reports.company_daily_rollup(Dataset(spark, data_dir).daily())


def approx_active_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each company's distinct vehicle and driver counts per day and trailing week."""
    return estimates.estimate_active_vehicles(Dataset(spark, data_dir).history())


def daily_metrics_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List vehicle-days whose stored metrics do not match their stored events."""
    dataset = Dataset(spark, data_dir)
    return audits.daily_metrics_drift(dataset.history(), dataset.daily())


def fleet_state_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List vehicles whose stored state does not match their latest stored event."""
    dataset = Dataset(spark, data_dir)
    return audits.fleet_state_drift(dataset.history(), dataset.fleet())


def history_quarantine_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """List events present in both the quarantine and history tables."""
    dataset = Dataset(spark, data_dir)
    return audits.history_quarantine_overlap(dataset.history(), dataset.quarantine())
