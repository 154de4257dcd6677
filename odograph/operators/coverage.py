"""Detect mobile coverage blind spots from the late events that trackers buffered there."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odograph.functions.clock import (
    arrival_delay,
    elapsed,
    to_decimal_seconds,
    is_late,
    minutes_interval,
    time_since_previous,
    timestamp_ntz_literal,
    to_whole_seconds,
)
from odograph.functions.faults import is_off_globe
from odograph.functions.geo import cartesian_km, haversine_km, grid_cell
from odograph.operators.clustering import dbscan
from odograph.operators.components import with_connected_components
from odograph.operators.joins import SkewAwareLookup, null_safe_join
from odograph.operators.proximity import join_within_distance, join_within_place_radius
from odograph.operators.quantiles import compute_exact_median
from odograph.operators.series import (
    first_event_value,
    last_event_value,
    build_vehicle_series,
)
from odograph.runtime import materialize, materialize_with_metrics
from odograph.thresholds import BREAK_MINUTES, CELL_DECIMAL_PLACES, MAX_STEP_MINUTES

# DBSCAN parameters for late events: neighbourhood radius and minimum points to form a cluster.
CLUSTER_RADIUS_KM = 0.2
CLUSTER_MIN_POINTS = 5
# A vehicle within this distance of a geofence boundary is expected to lose signal soon.
NEAR_GEOFENCE_KM = 0.5
# Minimum late events for a cell to be a known blind spot, and the warning distance around it.
BLIND_SPOT_MIN_EVENTS = 3
NEAR_BLIND_SPOT_KM = 0.25
# Minimum late events for a cell to join a region. At least half of its events must also be late.
REGION_CELL_MIN_EVENTS = 2

_CELLS_PER_DEGREE = 10**CELL_DECIMAL_PLACES
_LONGITUDE_CELL_COUNT = 360 * _CELLS_PER_DEGREE
# (north, east) offsets to four of the eight adjacent cells; the rest are covered by symmetry.
_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def detect_coverage_outages(
    history: DataFrame, break_minutes: int = BREAK_MINUTES
) -> DataFrame:
    """Return one row per coverage outage, defined as a run of a vehicle's consecutive late events."""
    continues_run = F.col("previous.is_late") & (
        time_since_previous() <= minutes_interval(break_minutes)
    )
    return (
        build_vehicle_series(history.withColumn("is_late", is_late()))
        .with_previous("is_late", "event_time")
        .where("is_late")
        .with_run_number(continues_run)
        .rows.groupBy("vehicle_id", "run")
        .agg(
            first_event_value("tracking_id").alias("first_tracking_id"),
            F.min("event_time").alias("started_at"),
            F.max("event_time").alias("ended_at"),
            first_event_value("latitude").alias("start_latitude"),
            first_event_value("longitude").alias("start_longitude"),
            last_event_value("latitude").alias("end_latitude"),
            last_event_value("longitude").alias("end_longitude"),
            F.count("*").alias("events"),
            F.min("received_at").alias("first_received_at"),
            F.max(to_whole_seconds(arrival_delay())).alias("max_delay_seconds"),
        )
        .selectExpr("first_tracking_id", "* EXCEPT (first_tracking_id, run)")
    )


def cluster_late_events(
    history: DataFrame,
    radius_km: float = CLUSTER_RADIUS_KM,
    min_points: int = CLUSTER_MIN_POINTS,
) -> DataFrame:
    """Cluster late events by location with `dbscan`, including each event's `delay_seconds`."""
    late_events = history.where(is_late() & ~is_off_globe()).select(
        "tracking_id",
        "vehicle_id",
        "latitude",
        "longitude",
        to_decimal_seconds(arrival_delay()).alias("delay_seconds"),
    )
    return dbscan(late_events, "tracking_id", radius_km, min_points)


def shadow_geofences(
    clusters: DataFrame, margin_km: float = CLUSTER_RADIUS_KM
) -> DataFrame:
    """Build a circular geofence, with its median delay, for each cluster from `cluster_late_events`.

    The centroid is computed from the mean of the points' Cartesian coordinates, because averaging
    longitudes gives the wrong result across the antimeridian.
    """
    points = materialize(clusters.where("cluster_id IS NOT NULL"))
    x, y, z = map(F.avg, cartesian_km().values())
    centroids = points.groupBy("cluster_id").agg(
        F.count("*").alias("events"),
        F.count_distinct("vehicle_id").alias("vehicles"),
        F.degrees(F.atan2(z, F.hypot(x, y))).alias("centre_lat"),
        F.degrees(F.atan2(y, x)).alias("centre_lon"),
    )
    distance_to_centroid = haversine_km(
        "centre_lat", "centre_lon", "latitude", "longitude"
    )
    geofences = (
        SkewAwareLookup(points, centroids, ["cluster_id"])
        .join("inner")
        .groupBy(*centroids.columns)
        .agg((F.max(distance_to_centroid) + margin_km).alias("radius_km"))
    )
    median_delays = compute_exact_median(
        points, ["cluster_id"], "delay_seconds", "median"
    ).select(
        "cluster_id",
        (F.col("median").cast("double") / 60).alias("median_delay_minutes"),
    )
    return geofences.join(median_delays, "cluster_id")


def with_nearest_geofence(
    fleet: DataFrame,
    geofences: DataFrame,
    near_km: float = NEAR_GEOFENCE_KM,
    key: str = "vehicle_id",
) -> DataFrame:
    """Add the number of geofences within `near_km` of each row, and the nearest of them.

    `gap_km` is the distance to the geofence boundary and is negative inside the geofence.
    `key` must be unique in `fleet`.
    """
    search_areas = geofences.select(
        "cluster_id",
        "radius_km",
        F.col("centre_lat").alias("latitude"),
        F.col("centre_lon").alias("longitude"),
        (F.col("radius_km") + near_km).alias("reach_km"),
    )
    gap_km = F.col("distance_km") - F.col("place.radius_km")
    nearest = (
        join_within_place_radius(fleet.where(~is_off_globe()), search_areas)
        .groupBy(key)
        .agg(
            F.count("*").alias("geofences_near"),
            F.min_by("place.cluster_id", F.struct(gap_km, "place.cluster_id")).alias(
                "cluster_id"
            ),
            F.min(gap_km).alias("gap_km"),
        )
    )
    return fleet.join(nearest, key, "left").fillna({"geofences_near": 0})


def compute_geofence_warnings(fleet: DataFrame, geofences: DataFrame) -> DataFrame:
    """Classify each vehicle as inside, near or clear of geofences, and flag unexplained signal loss."""
    gap_km = F.col("gap_km")
    return with_nearest_geofence(fleet, geofences).select(
        "vehicle_id",
        "operational_state",
        "geofences_near",
        "cluster_id",
        gap_km,
        F.when(gap_km <= 0, "inside")
        .when(gap_km > 0, "near")
        .otherwise("clear")
        .alias("warning"),
        (F.col("has_no_signal_alarm").eqNullSafe(True) & gap_km.isNull()).alias(
            "unexplained_silence"
        ),
    )


def geofence_backtest(history: DataFrame, cutoff: datetime) -> DataFrame:
    """Build geofences from events received before `cutoff`, and score them on later events.

    A trial is an on-time event followed by another within `MAX_STEP_MINUTES`; it counts as a loss
    if that next event is late. Each geofence is scored on the trials it would have warned about.
    An extra row with a null `cluster_id` holds the remaining trials.
    """
    received_before_cutoff = F.col("received_at") < timestamp_ntz_literal(cutoff)
    geofences = materialize(
        shadow_geofences(cluster_late_events(history.where(received_before_cutoff)))
    )
    holdout_events = history.where(
        ~received_before_cutoff & (F.col("event_time") >= timestamp_ntz_literal(cutoff))
    )
    has_next_within_step = elapsed("event_time", "next.event_time") <= minutes_interval(
        MAX_STEP_MINUTES
    )
    trials, metrics = materialize_with_metrics(
        build_vehicle_series(holdout_events.withColumn("is_late", is_late()))
        .with_next("event_time", "is_late")
        .rows.where(~F.col("is_late") & has_next_within_step)
        .selectExpr("tracking_id", "latitude", "longitude", "next.is_late AS is_loss"),
        losses=F.count_if("is_loss"),
    )
    scores = with_nearest_geofence(trials, geofences, key="tracking_id").groupBy(
        "cluster_id"
    )
    scores = scores.agg(
        F.count("*").alias("trials"), F.count_if("is_loss").alias("losses")
    )
    unmatched_row = history.sparkSession.range(1).select(
        F.lit(None).cast("string").alias("cluster_id")
    )
    report_rows = geofences.unionByName(unmatched_row, allowMissingColumns=True)
    return (
        null_safe_join(report_rows, scores, ["cluster_id"], "left")
        .fillna(0, ["trials", "losses"])
        .withColumn("loss_rate", F.try_divide("losses", "trials"))
        .withColumn("loss_share", F.try_divide("losses", F.lit(metrics["losses"])))
    )


def find_known_blind_spots(
    history: DataFrame, min_events: int = BLIND_SPOT_MIN_EVENTS
) -> DataFrame:
    """Return the coordinates of grid cells with at least `min_events` late events."""
    return (
        history.where(is_late())
        .groupBy(*grid_cell())
        .count()
        .where(F.col("count") >= min_events)
        .selectExpr("double(zone_lat) AS latitude", "double(zone_lon) AS longitude")
    )


def compute_blind_spot_warnings(
    events: DataFrame, blind_spots: DataFrame, radius_km: float = NEAR_BLIND_SPOT_KM
) -> DataFrame:
    """Return moving-vehicle events within `radius_km` of blind spots, with count and nearest distance."""
    return (
        join_within_distance(events.where("speed > 0"), blind_spots, radius_km)
        .groupBy("ingest_seq", "vehicle_id", "event_time")
        .agg(F.count("*").alias("cells_near"), F.min("distance_km").alias("nearest_km"))
    )


def _cell_id_at_offset(north: int = 0, east: int = 0) -> Column:
    """Return the ID of the cell at an offset from the row's cell. IDs sort by latitude, then longitude."""
    lat_index = (F.col("zone_lat") * _CELLS_PER_DEGREE).cast("bigint") + north
    lon_index = ((F.col("zone_lon") + 180) * _CELLS_PER_DEGREE).cast("bigint") + east
    return lat_index * _LONGITUDE_CELL_COUNT + F.pmod(
        lon_index, F.lit(_LONGITUDE_CELL_COUNT)
    )


def find_blind_spot_regions(
    history: DataFrame, min_late_events: int = REGION_CELL_MIN_EVENTS
) -> DataFrame:
    """Return grid cells where at least half the events are late, with totals for their connected region."""
    zone_lon = F.col("zone_lon")
    cells = materialize(
        history.where(~is_off_globe())
        .select(*grid_cell(), is_late().alias("is_late"))
        .withColumn("zone_lon", F.when(zone_lon == 180, -zone_lon).otherwise(zone_lon))
        .groupBy("zone_lat", "zone_lon")
        .agg(F.count_if("is_late").alias("late_events"), F.count("*").alias("events"))
        .where(F.col("late_events") >= min_late_events)
        .where("2 * late_events >= events")
        .withColumn("cell", _cell_id_at_offset())
    )
    neighbour_id = F.explode(
        F.array(*(_cell_id_at_offset(*offset) for offset in _NEIGHBOUR_OFFSETS))
    )
    edges = cells.select(
        F.col("cell").alias("source"), neighbour_id.alias("target")
    ).join(cells.select(F.col("cell").alias("target")), "target", "left_semi")
    labelled_cells = materialize(with_connected_components(cells, edges, "cell"))
    regions = labelled_cells.groupBy("component").agg(
        F.min("zone_lat").alias("region_lat"),
        F.min_by("zone_lon", "cell").alias("region_lon"),
        F.count("*").alias("region_cells"),
        F.sum("late_events").alias("region_late_events"),
    )
    return (
        SkewAwareLookup(labelled_cells, regions, ["component"])
        .join("inner")
        .drop("events", "cell", "component")
    )
