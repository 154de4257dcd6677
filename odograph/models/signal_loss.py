"""Estimate from an event's location the probability that poor coverage delays it.

The estimate is the late-event rate in the event's grid cell. Sparse cells are smoothed towards the
enclosing area's rate, and areas towards the fleet rate, so unseen locations also get an estimate.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from odograph.functions.clock import is_late
from odograph.models.evaluation import ClassifierMetrics
from odograph.operators.joins import SkewAwareLookup
from odograph.runtime import materialize_with_metrics
from odograph.sources.tables import load, save

# An area spans about 890 m of latitude and contains 16 cells.
AREAS_PER_DEGREE = 125
CELLS_PER_DEGREE = 500
# Weight of the prior (the enclosing level's rate), as a pseudo-count of events.
PRIOR_WEIGHT = 2.0


def _grid_cell(cells_per_degree: int) -> Column:
    scaled_lat, scaled_lon = (
        F.col(name).cast("double") * cells_per_degree
        for name in ("latitude", "longitude")
    )
    return F.struct(
        F.floor(scaled_lat).alias("row"), F.floor(scaled_lon).alias("column")
    )


def _smoothed_late_rate(counts: Column, prior_rate: Column) -> Column:
    smoothed_late_count = F.zeroifnull(counts["late"]) + PRIOR_WEIGHT * prior_rate
    return smoothed_late_count / (F.zeroifnull(counts["events"]) + PRIOR_WEIGHT)


@dataclass(frozen=True)
class SignalLossModel:
    """Location-based model of the late-event rate.

    `areas` holds total and late event counts per area (`counts`) and per cell (`cells`).
    `fleet_share` is None if there were no training events, in which case all predictions are null.
    """

    areas: DataFrame
    fleet_share: float | None

    @classmethod
    def fit(cls, history: DataFrame) -> Self:
        """Count total and late events by area and cell."""
        cell_counts = history.groupBy(
            _grid_cell(AREAS_PER_DEGREE).alias("area"),
            _grid_cell(CELLS_PER_DEGREE).alias("cell"),
        ).agg(F.count("*").alias("events"), F.count_if(is_late()).alias("late"))
        totals = F.struct(F.sum("events").alias("events"), F.sum("late").alias("late"))
        cell_map = F.map_from_entries(
            F.collect_list(F.struct("cell", F.struct("events", "late")))
        )
        areas, fleet_metrics = materialize_with_metrics(
            cell_counts.groupBy("area").agg(
                totals.alias("counts"), cell_map.alias("cells")
            ),
            share=F.sum("counts.late") / F.sum("counts.events"),
        )
        return cls(areas, fleet_metrics["share"])

    def with_probability(self, events: DataFrame) -> DataFrame:
        """Add `late_probability`, based only on the event's position."""
        area_rate = _smoothed_late_rate(F.col("counts"), F.lit(self.fleet_share))
        cell_rate = _smoothed_late_rate(
            F.try_element_at("cells", _grid_cell(CELLS_PER_DEGREE)), area_rate
        )
        with_area = events.withColumn("area", _grid_cell(AREAS_PER_DEGREE))
        with_counts = SkewAwareLookup(
            with_area, self.areas, ["area"], is_stored=True
        ).join("left")
        return with_counts.select(*events.columns, cell_rate.alias("late_probability"))

    def save(self, path: str, metrics: ClassifierMetrics | None = None) -> None:
        """Write the model as a table, with any test metrics as constant columns."""
        fleet_share = F.lit(self.fleet_share).cast("double").alias("fleet_share")
        save(
            self.areas.select(
                "*", fleet_share, *(metrics.columns() if metrics else ())
            ),
            path,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by `save`."""
        model_df = load(spark, path)
        first_row = model_df.select("fleet_share").first()
        return cls(
            model_df.select("area", "counts", "cells"),
            first_row.fleet_share if first_row else None,
        )
