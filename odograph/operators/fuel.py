"""Fuel consumption and sudden fuel drops derived from consecutive stored events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odograph.functions.clock import (
    date_of,
    to_decimal_seconds,
    minutes_interval,
    time_since_previous,
)
from odograph.operators.joins import SkewAwareLookup
from odograph.operators.quantiles import compute_exact_median
from odograph.operators.series import EVENT_ORDER, OrderedSeries, build_vehicle_series
from odograph.runtime import materialize
from odograph.thresholds import (
    MAX_SPEED_KMH,
    REFILL_PCT,
    MAX_STEP_MINUTES,
    SUDDEN_DROP_PCT,
)


def with_fuel_step(series: OrderedSeries, *extra_previous_columns: str) -> DataFrame:
    """Add the `previous` struct, and the `step_seconds` and `fuel_drop` since the previous event.

    `fuel_drop` is null unless the event is a fuel step: it follows the previous event within
    `MAX_STEP_MINUTES` and both have a fuel reading.
    """
    time_gap = time_since_previous()
    fuel_drop = F.when(
        time_gap <= minutes_interval(MAX_STEP_MINUTES),
        F.col("previous.fuel_level") - F.col("fuel_level"),
    )
    with_previous = series.with_previous(
        "event_time", "fuel_level", "speed", *extra_previous_columns
    ).rows
    return with_previous.withColumns(
        {"step_seconds": to_decimal_seconds(time_gap), "fuel_drop": fuel_drop}
    )


def compute_fuel_steps(history: DataFrame) -> DataFrame:
    """Return the stored events that are fuel steps, as defined by `with_fuel_step`."""
    return with_fuel_step(build_vehicle_series(history)).where("fuel_drop IS NOT NULL")


def is_stationary_step() -> Column:
    """Check whether the vehicle was stationary at both ends of a fuel step."""
    return (F.col("speed") == 0) & (F.col("previous.speed") == 0)


def is_plausible_distance() -> Column:
    """Check that a fuel step's implied speed is at most `MAX_SPEED_KMH`, to rule out GPS jumps."""
    return F.col("distance_diff_km") * 3600 <= F.col("step_seconds") * MAX_SPEED_KMH


def is_driving_step() -> Column:
    """Check whether a fuel step is normal driving, with no stop, refill, sudden drop or GPS jump."""
    is_moving = (F.col("speed") > 0) & (F.col("distance_diff_km") > 0)
    return is_moving & is_plausible_distance() & (F.abs("fuel_drop") < REFILL_PCT)


def compute_daily_fuel_use(
    history: DataFrame, refill_pct: float = REFILL_PCT
) -> DataFrame:
    """Compute fuel used per vehicle-day as the first reading minus the last, plus any refills."""
    day_keys = ["vehicle_id", "operational_date"]
    readings = history.where("fuel_level IS NOT NULL").withColumn(
        day_keys[1], date_of("event_time")
    )
    fuel_delta = F.zeroifnull(F.col("fuel_level") - F.col("previous.fuel_level"))
    is_refill = fuel_delta >= refill_pct
    total_refilled = F.sum(F.when(is_refill, fuel_delta).otherwise(0))
    return (
        OrderedSeries(readings, day_keys, EVENT_ORDER)
        .with_previous("fuel_level")
        .rows.groupBy(*day_keys)
        .agg(
            F.count("*").alias("readings"),
            F.count_if(is_refill).alias("refills"),
            total_refilled.cast("decimal(16,2)").alias("refilled_pct"),
            (total_refilled - F.sum(fuel_delta))
            .cast("decimal(16,2)")
            .alias("consumed_pct"),
        )
    )


def detect_stationary_fuel_drops(
    history: DataFrame, min_drop_pct: float = SUDDEN_DROP_PCT
) -> DataFrame:
    """Return stationary drops of at least `min_drop_pct`, z-scored against the vehicle's stationary steps."""
    event_columns = [
        "tracking_id",
        "vehicle_id",
        "driver_id",
        "event_time",
        "latitude",
        "longitude",
    ]
    steps = compute_fuel_steps(history).where(is_stationary_step())
    stationary_steps = materialize(steps.select(*event_columns, "fuel_drop"))
    fuel_drop = F.col("fuel_drop").cast("double")
    drop_stats = stationary_steps.groupBy("vehicle_id").agg(
        F.avg(fuel_drop).alias("mean"),
        F.when(F.min(fuel_drop) < F.max(fuel_drop), F.stddev_samp(fuel_drop)).alias(
            "deviation"
        ),
    )
    baselines = drop_stats.join(
        compute_exact_median(stationary_steps, ["vehicle_id"], "fuel_drop", "median"),
        "vehicle_id",
    )
    sudden_drops = stationary_steps.where(F.col("fuel_drop") >= min_drop_pct)
    drops_with_baseline = SkewAwareLookup(sudden_drops, baselines, ["vehicle_id"]).join(
        "inner"
    )
    return drops_with_baseline.select(
        *stationary_steps.columns,
        F.col("median").cast("decimal(7,3)").alias("usual_drop"),
        ((fuel_drop - F.col("mean")) / F.col("deviation")).alias("z_score"),
    )
