"""Build the feature table for offline training."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from odograph.functions.clock import date_of, is_late
from odograph.schemas import DAILY

LOOKBACK_DAYS = 7


def vehicle_day_features(daily: DataFrame, history: DataFrame) -> DataFrame:
    """Return each stored vehicle-day with its event statistics and prior-week averages.

    No row uses data from a later date, so the features are free of look-ahead leakage.
    """
    event_stats = history.groupBy(
        "vehicle_id", date_of("event_time").alias("operational_date")
    ).agg(
        F.count("*").alias("events"),
        F.count_distinct("driver_id").alias("drivers"),
        (F.count_if(is_late()) / F.count("*")).alias("late_share"),
        (F.count_if(F.col("speed") <= 0) / F.count("*")).alias("stopped_share"),
    )
    # A plain window is safe from skew here: even a busy vehicle has only one row per day.
    vehicle_window = Window.partitionBy("vehicle_id").orderBy(
        F.unix_date("operational_date")
    )
    lookback_window = vehicle_window.rangeBetween(-LOOKBACK_DAYS, -1)
    prior_days = F.count("*").over(lookback_window)

    def prior_mean(column: str) -> Column:
        return F.try_divide(
            F.sum(column).over(lookback_window).cast("double"), prior_days
        )

    return (
        daily.select(*DAILY.key, "total_distance_km", "estimated_fuel_consumption_pct")
        .join(event_stats, list(DAILY.key), "left")
        .fillna({"events": 0, "drivers": 0})
        .withColumns(
            {
                "prior_days": prior_days,
                "prior_distance_km": prior_mean("total_distance_km"),
                "prior_fuel_pct": prior_mean("estimated_fuel_consumption_pct"),
            }
        )
    )
