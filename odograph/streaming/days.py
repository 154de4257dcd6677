"""Find the stored vehicle-days that a micro-batch can affect, without scanning stored events."""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from odograph.functions.clock import date_of, minutes_interval
from odograph.operators.metrics import filter_by_vehicle_days, get_vehicle_days
from odograph.runtime import materialize_with_metrics
from odograph.schemas import BY_VEHICLE, DAILY
from odograph.sources.tables import Table, WriteId, distinct_date_partitions
from odograph.thresholds import MAX_STEP_MINUTES


class VehicleDateIndex:
    """Maps each vehicle to the dates on which it has rows in a date-partitioned table.

    The index records the table version it reflects. If it is stale after an interrupted run or a
    write by another job, it is rebuilt from the table.
    """

    def __init__(self, table: Table):
        types = {"vehicle_id": "string", "dates": "array<date>"}
        self._table = table
        self._dates = Table(table.spark, f"{table.path}/_calendar", types, BY_VEHICLE)

    def around(self, batch_days_df: DataFrame) -> tuple[DataFrame, list[str]]:
        """Return the given vehicle-days plus the nearest stored day on each side, and their dates.

        `may_change` flags each given day and the next stored day, whose first segment starts in it.
        """
        if self._table.parts() and not self._dates.has_applied(self._version):
            date_col = date_of(self._table.layout.date_of or self._table.layout.date)
            self._store(
                self._table.read().select(
                    "vehicle_id", date_col.alias("operational_date")
                )
            )
        stored_df = _explode_vehicle_days(
            self._dates.read().join(batch_days_df, "vehicle_id", "left_semi")
        )
        window = Window.partitionBy("vehicle_id").orderBy("operational_date")
        any_touched = F.bool_or("is_touched")
        days_df, metrics = materialize_with_metrics(
            stored_df.join(
                batch_days_df.withColumn("is_touched", F.lit(True)),
                list(DAILY.key),
                "full",
            )
            .withColumn("is_near", any_touched.over(window.rowsBetween(-1, 1)))
            .withColumn("may_change", any_touched.over(window.rowsBetween(-1, 0)))
            .where("is_near")
            .select(*DAILY.key, "is_touched", "may_change"),
            dates=distinct_date_partitions("operational_date"),
        )
        return days_df, metrics["dates"]

    def add(self, days_df: DataFrame) -> None:
        """Index the vehicle-days added to the table since `around` was called."""
        if not self._dates.has_applied(self._version):
            self._store(
                _explode_vehicle_days(self._dates.read()).union(
                    days_df.select(*DAILY.key)
                )
            )

    @property
    def _version(self) -> WriteId:
        return WriteId("table", self._table.version)

    def _store(self, days_df: DataFrame) -> None:
        index_df = days_df.groupBy("vehicle_id").agg(
            F.collect_set("operational_date").alias("dates")
        )
        self._dates.commit(
            self._dates.stage(index_df, self._dates.parts()), self._version
        )


def _explode_vehicle_days(index_df: DataFrame) -> DataFrame:
    return index_df.select("vehicle_id", F.explode("dates").alias("operational_date"))


class RecomputeScope(NamedTuple):
    """The vehicle-`days` to recompute, their partition `dates`, and the `stored` rows required."""

    days: DataFrame
    dates: list[str]
    stored: DataFrame


def find_recompute_scope(events_df: DataFrame, table: Table) -> RecomputeScope:
    """Find the vehicle-days that `events_df` affects and the stored rows needed to recompute them.

    An event affects steps ending up to `MAX_STEP_MINUTES` after it. A step can start up to that
    long before it ends, so the previous day's rows are read as well.
    """
    event_time = F.col("event_time")
    max_step = minutes_interval(MAX_STEP_MINUTES)
    bounds_df = events_df.withColumn(
        "event_time", F.explode(F.array(event_time, event_time + max_step))
    )
    day = F.col("operational_date")
    previous_day = F.date_sub("operational_date", 1)
    days_df, metrics = materialize_with_metrics(
        get_vehicle_days(bounds_df),
        dates=distinct_date_partitions(day),
        dates_before=distinct_date_partitions(previous_day),
    )
    required_days_df = days_df.withColumn(
        "operational_date", F.explode(F.array(day, previous_day))
    )
    stored_df = filter_by_vehicle_days(
        table.read(metrics["dates"] + metrics["dates_before"]), required_days_df
    )
    return RecomputeScope(days_df, metrics["dates"], stored_df)
