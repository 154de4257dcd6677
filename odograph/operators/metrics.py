"""Aggregate events into daily metrics and the latest state for each vehicle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odograph.functions.clock import date_of
from odograph.functions.numbers import to_fixed_point, is_finite, rounded_quotients
from odograph.functions.status import has_low_fuel, is_speeding, operational_state
from odograph.operators.enrichment import BATCH_ORDER
from odograph.operators.joins import SkewAwareLookup
from odograph.operators.series import EVENT_ORDER
from odograph.schemas import DAILY
from odograph.thresholds import LOW_FUEL_PCT, OVERSPEED_KMH


def get_vehicle_days(events: DataFrame) -> DataFrame:
    """Return the distinct (`vehicle_id`, `operational_date`) pairs that have events."""
    return events.select(
        "vehicle_id", date_of("event_time").alias("operational_date")
    ).distinct()


def filter_by_vehicle_days(events: DataFrame, vehicle_days_df: DataFrame) -> DataFrame:
    """Return the events whose vehicle and date appear in `vehicle_days_df`."""
    dated_df = events.withColumn("operational_date", date_of("event_time"))
    return (
        SkewAwareLookup(dated_df, vehicle_days_df, DAILY.key)
        .join("left_semi")
        .drop("operational_date")
    )


def compute_daily_metrics(
    enriched_df: DataFrame, overspeed_kmh: float = OVERSPEED_KMH
) -> DataFrame:
    """Compute distance, speeds, fuel use and overspeed count per day, vehicle and company.

    A segment that crosses midnight is attributed to the later day. Fuel use is the day's first
    reading minus its last, so it can be negative after a refill.
    """
    keys = ["operational_date", "vehicle_id", "company_id"]
    sort_key = F.struct(*BATCH_ORDER)
    fuel_reading = F.struct(sort_key, "fuel_level")
    # Sum each day's speeds per magnitude band first to keep the mean exact.
    per_band_df = (
        enriched_df.withColumns(
            {"operational_date": date_of("event_time"), "term": to_fixed_point("speed")}
        )
        .groupBy(*keys, "term.band")
        .agg(
            F.sum("term.units").alias("units"),
            F.count("speed").alias("speeds"),
            F.max("speed").alias("top_speed"),
            F.bool_and(is_finite("speed")).alias("is_finite"),
            F.count_if(is_speeding(overspeed_kmh)).alias("speeding"),
            F.sum("distance_diff_km").alias("km"),
            F.min(fuel_reading).alias("first"),
            F.max(fuel_reading).alias("last"),
        )
    )
    per_day_df = per_band_df.groupBy(*keys).agg(
        F.expr("collect_list(struct(band, units)) FILTER (WHERE speeds > 0) AS terms"),
        *(F.sum(name).alias(name) for name in ("speeds", "speeding", "km")),
        F.max("top_speed").alias("top_speed"),
        F.bool_and("is_finite").alias("is_finite"),
        F.min("first")["fuel_level"].alias("first_fuel"),
        (-F.max("last")["fuel_level"]).alias("less_last_fuel"),
    )
    fuel_terms = F.array(to_fixed_point("first_fuel"), to_fixed_point("less_last_fuel"))
    exact_quotients = rounded_quotients({"terms": "speeds", "fuel_terms": "1"}, 2)
    all_speeds_finite = F.col("is_finite")
    return (
        per_day_df.withColumn("fuel_terms", fuel_terms)
        .withColumn("exact", exact_quotients)
        .select(
            *keys,
            F.round("km", 2).alias("total_distance_km"),
            F.when(all_speeds_finite, F.col("exact")[0]).alias("avg_speed_kmh"),
            F.when(all_speeds_finite, F.round("top_speed", 2)).alias("max_speed_kmh"),
            F.col("exact")[1].alias("estimated_fuel_consumption_pct"),
            F.col("speeding").alias("overspeed_events_count"),
        )
    )


def compute_daily_metrics_from_history(history: DataFrame) -> DataFrame:
    """Compute daily metrics from stored events, with exactly one complete row per vehicle-day.

    Each day is attributed to the company of its first event. Fuel use ignores null readings.
    """
    sort_key = F.struct(*EVENT_ORDER)
    fuel_sort_key = F.when(F.isnotnull("fuel_level"), sort_key)
    fuel_use = F.min_by("fuel_level", fuel_sort_key) - F.max_by(
        "fuel_level", fuel_sort_key
    )
    return history.groupBy(
        "vehicle_id", date_of("event_time").alias("operational_date")
    ).agg(
        F.min_by("company_id", sort_key).alias("company_id"),
        F.round(F.zeroifnull(F.sum("distance_diff_km")), 2).alias("total_distance_km"),
        F.round(F.sum("speed") / F.count("speed"), 2).alias("avg_speed_kmh"),
        F.max("speed").alias("max_speed_kmh"),
        F.zeroifnull(fuel_use).alias("estimated_fuel_consumption_pct"),
        F.count_if(is_speeding()).alias("overspeed_events_count"),
    )


def get_latest_events(
    events: DataFrame, order_by: Sequence[str] = BATCH_ORDER
) -> DataFrame:
    """Return the latest row for each vehicle by `order_by`.

    Uses an aggregation, so each task shuffles only one row per vehicle.
    """
    value_columns = [name for name in events.columns if name != "vehicle_id"]
    latest = F.max_by(F.struct(*value_columns), F.struct(*order_by)).alias("latest")
    per_vehicle_df = events.groupBy("vehicle_id").agg(latest)
    return per_vehicle_df.select("vehicle_id", "latest.*").select(*events.columns)


def compute_fleet_state(
    events: DataFrame,
    order_by: Sequence[str] = BATCH_ORDER,
    extra_columns: Sequence[str] = (),
    low_fuel_pct: float = LOW_FUEL_PCT,
    overspeed_kmh: float = OVERSPEED_KMH,
) -> DataFrame:
    """Return each vehicle's position, state, alarms and `extra_columns` at its latest event."""
    position_columns = [
        "vehicle_id",
        *extra_columns,
        "tracking_id",
        "event_time",
        "latitude",
        "longitude",
    ]
    reading_columns = ["driver_id", "fuel_level", "odometer_km"]
    required_columns = dict.fromkeys(
        [*position_columns, *reading_columns, "speed", *order_by]
    )
    return get_latest_events(events.select(*required_columns), order_by).select(
        *position_columns,
        operational_state().alias("operational_state"),
        *reading_columns,
        has_low_fuel(low_fuel_pct).alias("has_low_fuel_alarm"),
        is_speeding(overspeed_kmh).alias("has_overspeed_alarm"),
    )
