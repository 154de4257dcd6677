"""Daily vehicle metrics that incorporate late events instead of being overwritten by them."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from odograph.functions.clock import date_of
from odograph.functions.faults import is_valid_event
from odograph.functions.geo import distance_between_km, distance_from_km
from odograph.functions.status import is_speeding
from odograph.operators.merge import merge_keep_earliest
from odograph.operators.metrics import filter_by_vehicle_days, get_vehicle_days
from odograph.operators.series import OrderedSeries
from odograph.runtime import materialize
from odograph.schemas import (
    BY_EVENT_DATE,
    BY_OPERATIONAL_DATE,
    DEDUP_KEY,
    DAILY,
    FEED_TYPES,
)
from odograph.sources.tables import StagedChange, Table
from odograph.streaming.days import VehicleDateIndex
from odograph.streaming.job import MicroBatch, StreamJob

_POINT_COLUMNS = (
    "ingest_seq",
    *DEDUP_KEY,
    "latitude",
    "longitude",
    "speed",
    "fuel_level",
)
_SORT_COLUMNS = ("event_time", "ingest_seq")
METRIC_TYPES = {
    "vehicle_id": "string",
    "operational_date": "date",
    "events": "bigint",
    "total_distance_km": "double",
    "avg_speed_kmh": "double",
    "max_speed_kmh": "double",
    "estimated_fuel_consumption_pct": "double",
    "overspeed_events_count": "bigint",
}
# Stored so a day's total can be updated without rereading its events when the previous day changes.
_DAY_BOUNDARY_TYPES = {
    "inner_distance_km": "double",
    "first_position": "struct<latitude:double,longitude:double>",
    "last_position": "struct<latitude:double,longitude:double>",
}


class LiveDailyMetrics(StreamJob):
    """Stores valid events and re-aggregates each vehicle-day affected by a micro-batch."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        point_types = {name: FEED_TYPES[name] for name in _POINT_COLUMNS}
        self.points = self._table("points", point_types, BY_EVENT_DATE)
        day_types = METRIC_TYPES | _DAY_BOUNDARY_TYPES
        self.days = self._table("live_daily_metrics", day_types, BY_OPERATIONAL_DATE)
        self._calendar = VehicleDateIndex(self.days)

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.where(is_valid_event()).select(*_POINT_COLUMNS)

    def apply(self, batch: MicroBatch) -> None:
        scope_df, dates = self._calendar.around(get_vehicle_days(batch.rows))
        batch_days_df = scope_df.where("is_touched")
        stored_df = filter_by_vehicle_days(self.points.read(batch.dates), batch_days_df)
        points_df = materialize(merge_keep_earliest(stored_df, batch.rows, DEDUP_KEY))
        batch.write(
            {
                self.points: lambda table: table.stage(points_df.where("is_new")),
                self.days: lambda table: _stage_daily_metrics(
                    table, _aggregate_vehicle_days(points_df), scope_df, dates
                ),
            }
        )
        self._calendar.add(batch_days_df)

    def result(self) -> DataFrame:
        return self.days.read().select(*METRIC_TYPES)


def _stage_daily_metrics(
    table: Table, recomputed_df: DataFrame, scope_df: DataFrame, dates: list[str]
) -> StagedChange:
    adjacent_df = table.read(dates).join(
        scope_df.where("is_touched IS NULL"), list(DAILY.key)
    )
    changed_df = materialize(
        _add_cross_day_distance(
            recomputed_df.withColumn("may_change", F.lit(True)), adjacent_df
        )
    )
    return table.stage_update(changed_df, changed_df.select(*DAILY.key), dates)


def _aggregate_vehicle_days(points_df: DataFrame) -> DataFrame:
    """Aggregate complete vehicle-days into the metrics that do not depend on other days."""
    dated_df = points_df.withColumn("operational_date", date_of("event_time"))
    sort_key = F.struct(*_SORT_COLUMNS)
    position = F.struct("latitude", "longitude")
    fuel_consumption = F.min_by("fuel_level", sort_key) - F.max_by(
        "fuel_level", sort_key
    )
    return (
        OrderedSeries(dated_df, DAILY.key, _SORT_COLUMNS)
        .with_previous("latitude", "longitude")
        .rows.groupBy(*DAILY.key)
        .agg(
            F.count("*").alias("events"),
            F.avg("speed").alias("avg_speed_kmh"),
            F.max("speed").alias("max_speed_kmh"),
            fuel_consumption.alias("estimated_fuel_consumption_pct"),
            F.count_if(is_speeding()).alias("overspeed_events_count"),
            F.zeroifnull(F.sum(distance_from_km("previous"))).alias(
                "inner_distance_km"
            ),
            F.min_by(position, sort_key).alias("first_position"),
            F.max_by(position, sort_key).alias("last_position"),
        )
    )


def _add_cross_day_distance(
    recomputed_df: DataFrame, adjacent_df: DataFrame
) -> DataFrame:
    """Add the distance from the previous day's last position to each day's total.

    Returns the recomputed days and any adjacent days whose total changes as a result.
    """
    previous_position = F.lag("last_position").over(
        Window.partitionBy("vehicle_id").orderBy("operational_date")
    )
    total_km = F.col("inner_distance_km") + F.zeroifnull(
        distance_between_km("day_before", "first_position")
    )
    # A recomputed day has no total yet, so it always counts as changed.
    return (
        recomputed_df.unionByName(adjacent_df, allowMissingColumns=True)
        .withColumn("day_before", previous_position)
        .where(F.col("may_change") & ~total_km.eqNullSafe(F.col("total_distance_km")))
        .withColumn("total_distance_km", total_km)
    )
