"""Enrich events with the distance, elapsed time and odometer reset flag since the previous event."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odograph.functions.clock import time_since_previous, to_whole_seconds
from odograph.functions.geo import distance_from_km
from odograph.operators.joins import broadcast_if_small
from odograph.operators.series import OrderedSeries, build_vehicle_series
from odograph.operators.validation import get_clean_events
from odograph.schemas import HISTORY

# Sort order of a vehicle's events within a batch.
BATCH_ORDER = ("event_time", "tracking_id", "ingest_seq")
# Columns read from the previous event, and the columns derived from them.
SEGMENT_INPUT_COLUMNS = ("event_time", "latitude", "longitude", "odometer_km")
SEGMENT_COLUMNS = ("distance_diff_km", "time_diff_seconds", "is_odometer_reset")
# Coordinates lose precision when stored, so a recomputed distance may differ by this much.
REPAIR_TOLERANCE_KM = 0.001


def _segment_metrics() -> dict[str, Column]:
    """Build `SEGMENT_COLUMNS` from the `previous` struct, defaulting to 0, 0 and false if it is null."""
    odometer_decreased = F.col("odometer_km") < F.col("previous.odometer_km")
    return {
        "distance_diff_km": F.coalesce(distance_from_km("previous"), F.lit(0.0)),
        "time_diff_seconds": F.coalesce(
            to_whole_seconds(time_since_previous()), F.lit(0)
        ),
        "is_odometer_reset": F.coalesce(odometer_decreased, F.lit(False)),
    }


def stored_segment_metrics() -> dict[str, Column]:
    """Build `SEGMENT_COLUMNS` from `previous`, cast to the history schema. Overflows become null."""
    metrics = _segment_metrics()
    return {
        name: value.try_cast(HISTORY.types[name]) for name, value in metrics.items()
    }


def enrich(
    clean_events: DataFrame, like: DataFrame | None = None, size: int | None = None
) -> DataFrame:
    """Add `SEGMENT_COLUMNS` to a batch's accepted events. See `OrderedSeries` for `like` and `size`."""
    series = OrderedSeries(clean_events, ["vehicle_id"], BATCH_ORDER, like, size)
    with_previous = series.with_previous(*SEGMENT_INPUT_COLUMNS).rows
    return with_previous.withColumns(_segment_metrics()).drop("previous")


def clean_and_enrich(events: DataFrame) -> DataFrame:
    """Validate a raw batch and enrich the accepted events."""
    return enrich(get_clean_events(events), like=events)


def compute_segment_repairs(
    history: DataFrame, tolerance_km: float = REPAIR_TOLERANCE_KM
) -> DataFrame:
    """Recompute segment columns over each vehicle's full history and return the events that differ.

    A load sees only its own batch, so each vehicle's first event in a batch gets 0, and an event
    that arrives in a later load does not update the event that follows it.
    """
    old_distance = F.col("old.distance_diff_km")
    return (
        build_vehicle_series(history)
        .with_previous(*SEGMENT_INPUT_COLUMNS)
        .rows.withColumn("old", F.struct(*SEGMENT_COLUMNS))
        .withColumns(stored_segment_metrics())
        .where(
            old_distance.isNull()
            | (F.abs(old_distance - F.col("distance_diff_km")) > tolerance_km)
            | ~F.equal_null("old.time_diff_seconds", "time_diff_seconds")
            | ~F.equal_null("old.is_odometer_reset", "is_odometer_reset")
        )
        .withColumn("old_distance_km", old_distance)
        .select(
            "tracking_id",
            "vehicle_id",
            "event_time",
            "old_distance_km",
            *SEGMENT_COLUMNS
        )
    )


def apply_repairs(history: DataFrame, repairs: DataFrame) -> DataFrame:
    """Overwrite the segment columns in `history` with values from `repairs`, joined on `tracking_id`."""
    repair_struct = F.struct(*SEGMENT_COLUMNS).alias("repair")
    repair_lookup = broadcast_if_small(repairs.select("tracking_id", repair_struct))
    repaired_columns = {
        name: F.when(F.isnull("repair"), F.col(name)).otherwise(F.col("repair")[name])
        for name in SEGMENT_COLUMNS
    }
    return (
        history.join(repair_lookup, "tracking_id", "left")
        .withColumns(repaired_columns)
        .drop("repair")
    )
