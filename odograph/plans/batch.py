"""Individual load steps as standalone jobs. The whole feed is one batch unless stated otherwise."""

from pyspark.sql import DataFrame, SparkSession

from odograph.loading.writes import to_history_rows
from odograph.operators import constraints, metrics, reports, validation
from odograph.operators.enrichment import clean_and_enrich
from odograph.operators.parsing import parse_csv_lines
from odograph.runtime import materialize, temporary_location
from odograph.schemas import HISTORY, LINE_TYPES
from odograph.sources.dataset import Dataset
from odograph.sources.outputs import write_output


def csv_read_events(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Parse depot CSV lines into events, writing malformed lines to a side output."""
    location = location or temporary_location(spark)
    parsed = materialize(parse_csv_lines(Dataset(spark, data_dir).csv_lines()))
    malformed = parsed.where("problem IS NOT NULL").select(*LINE_TYPES, "problem")
    write_output(malformed, f"{location}/unreadable_csv_lines")
    return parsed.drop("line_text")


def all_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every quality rule that each raw row fails."""
    return validation.find_rule_failures(Dataset(spark, data_dir).events())


def quarantine_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row and its error reason for each rejected event id."""
    return validation.get_quarantine_rejects(Dataset(spark, data_dir).events())


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events whose id passes all quality rules."""
    return validation.get_clean_events(Dataset(spark, data_dir).events())


def clean_events_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first valid row of each event, flagging those that `clean_events` would drop."""
    return validation.get_clean_events_keep_first(Dataset(spark, data_dir).events())


def error_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected ids and their rows by error reason, treating each daily file as a batch."""
    return validation.compute_error_distribution(Dataset(spark, data_dir).feed())


def batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total, accepted and rejected records of each daily file, without loading it."""
    return validation.summarise_batches(Dataset(spark, data_dir).feed())


def enrich_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add distance, time gap and odometer reset flag to each accepted event."""
    return clean_and_enrich(Dataset(spark, data_dir).events())


def daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate accepted events by day, vehicle and company."""
    return metrics.compute_daily_metrics(enrich_events(spark, data_dir))


def latest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest accepted event for each vehicle, with all its columns."""
    return metrics.get_latest_events(clean_events(spark, data_dir))


def fleet_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each vehicle's position, state and alarms from its latest accepted event."""
    return metrics.compute_fleet_state(clean_events(spark, data_dir))


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the values in accepted events that violate the history table's constraints."""
    return constraints.find_constraint_violations(
        clean_events(spark, data_dir), HISTORY
    )


def company_ranking_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank companies by distance, as if the feed had been loaded into empty tables."""
    return reports.rank_companies_by_distance(
        to_history_rows(enrich_events(spark, data_dir))
    )
