"""Unsupervised model of normal fuel consumption, used for forecasts and anomaly scores.

A step's expected drop is its distance times the vehicle's consumption rate, which is shrunk towards
the fleet rate until the vehicle has driven enough. Residuals are normalised by a scale that grows
with the expected drop, so one set of quantiles gives a prediction interval for both stationary and
driving steps.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from odograph.operators.fuel import compute_fuel_steps, is_plausible_distance
from odograph.operators.joins import SkewAwareLookup
from odograph.operators.quantiles import compute_order_statistics
from odograph.runtime import materialize, materialize_with_metrics
from odograph.sources.tables import load, save
from odograph.thresholds import REFILL_PCT

# Weight of the fleet-rate prior, in equivalent kilometres of the vehicle's own driving.
FLEET_PRIOR_WEIGHT_KM = 2.0
# Sensor noise is about as large as the variation of an expected drop of this size.
NOISE_EQUIVALENT_PCT = 0.25
# Lower bound, median and upper bound of the 90 percent prediction interval.
BAND_QUANTILES = (0.05, 0.5, 0.95)
# Only steps in this top percentage by anomaly score can raise an alert.
ALERT_PERCENT = 5

_QUANTILE_ERROR = 0.001
_MIN_BAND_WIDTH = 0.01


def step_km() -> Column:
    """Return a step's stored distance, or a speed-based estimate if it is null or a GPS jump."""
    speeds = (
        F.greatest(F.col(name), F.lit(0.0)) for name in ("speed", "previous.speed")
    )
    estimated_km = sum(speeds) / 2 * F.col("step_seconds") / 3600
    return F.when(
        is_plausible_distance(), F.abs("distance_diff_km").cast("double")
    ).otherwise(estimated_km)


@dataclass(frozen=True)
class FuelModel:
    """Fuel consumption model for steps with `vehicle_id`, `fuel_drop` and `step_km`.

    `rates` holds each vehicle's `pct_per_km` and `doubt`, the weight given to the fleet rate.
    `band` holds the normalised residual quantiles. It is empty if there were no training steps, in
    which case all predictions are null.
    """

    rates: DataFrame
    fleet_rate: float
    band: tuple[float, ...] = ()

    @classmethod
    def fit(cls, steps: DataFrame) -> Self:
        """Fit the rates on moving steps with no refill or sudden loss, and `band` on all steps."""
        totals, fleet_metrics = materialize_with_metrics(
            steps.where((F.col("speed") > 0) & (F.abs("fuel_drop") < REFILL_PCT))
            .groupBy("vehicle_id")
            .agg(
                F.sum("fuel_drop").cast("double").alias("pct"),
                F.sum("step_km").alias("km"),
            ),
            rate=F.try_divide(F.sum("pct"), F.sum("km")),
        )
        fleet_rate = fleet_metrics["rate"] or 0.0
        weight = F.col("km") + FLEET_PRIOR_WEIGHT_KM
        rates = totals.select(
            "vehicle_id",
            ((F.col("pct") + FLEET_PRIOR_WEIGHT_KM * fleet_rate) / weight).alias(
                "pct_per_km"
            ),
            (FLEET_PRIOR_WEIGHT_KM / weight).alias("doubt"),
        )
        residuals = cls(rates, fleet_rate)._with_miss(steps)
        band = residuals.approxQuantile("miss", BAND_QUANTILES, _QUANTILE_ERROR)
        return cls(rates, fleet_rate, tuple(band))

    def save(self, path: str) -> None:
        """Write the model as a table, with fleet-level values in the null `vehicle_id` row."""
        fleet_df = self.rates.sparkSession.range(0, 1, numPartitions=1).select(
            F.lit(self.fleet_rate).alias("pct_per_km"),
            F.lit(list(self.band)).cast("array<double>").alias("band"),
        )
        save(self.rates.unionByName(fleet_df, allowMissingColumns=True), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by `save`."""
        model_df = load(spark, path)
        fleet_row = model_df.where("vehicle_id IS NULL").collect()[0]
        rates = model_df.where("vehicle_id IS NOT NULL").drop("band")
        return cls(rates, fleet_row.pct_per_km, tuple(fleet_row.band))

    def with_band(self, steps: DataFrame) -> DataFrame:
        """Add `least_drop`, `expected_drop` and `greatest_drop`, independent of the actual drop."""
        names = ("least_drop", "expected_drop", "greatest_drop")
        drops = (
            (F.col("by_rate") + F.col("unit") * F.lit(residual)).alias(name)
            for name, residual in zip(names, self.band or (None,) * len(names))
        )
        return self._with_miss(steps).select(*steps.columns, *drops)

    def with_anomaly_score(self, steps: DataFrame) -> DataFrame:
        """Add `anomaly_score`: 0 at the expected drop, 0.5 one interval width away, at most 1."""
        lower, median, upper = self.band or (0.0, 0.0, 1.0)
        deviation = F.abs(F.col("miss") - median) / max(upper - lower, _MIN_BAND_WIDTH)
        score = (1 - 1 / (1 + deviation)).alias("anomaly_score")
        return self._with_miss(steps).select(*steps.columns, score)

    def _with_miss(self, steps: DataFrame) -> DataFrame:
        predicted = F.coalesce("pct_per_km", F.lit(self.fleet_rate)) * F.col("step_km")
        scale = NOISE_EQUIVALENT_PCT + F.abs(predicted) * (
            1 + F.coalesce("doubt", F.lit(1.0))
        )
        with_rate = SkewAwareLookup(
            steps, self.rates, ["vehicle_id"], is_stored=True
        ).join("left")
        return with_rate.withColumns(
            {
                "by_rate": predicted,
                "unit": scale,
                "miss": (F.col("fuel_drop") - predicted) / scale,
            }
        )


def prepare_fuel_steps(history: DataFrame) -> DataFrame:
    """Materialize the fuel steps of `history` with the columns that `FuelModel` expects."""
    event_columns = [
        "tracking_id",
        "vehicle_id",
        "event_time",
        "speed",
        "distance_diff_km",
        "fuel_level",
    ]
    return materialize(
        compute_fuel_steps(history).select(
            *event_columns,
            F.col("previous.fuel_level").alias("previous_level"),
            "fuel_drop",
            step_km().alias("step_km"),
        )
    )


def score_anomalies(model: FuelModel, steps: DataFrame) -> DataFrame:
    """Score every step and flag stationary fuel losses in the top `ALERT_PERCENT` of scores."""
    scored = model.with_anomaly_score(steps)
    threshold_rank = F.expr(f"n + 1 - ({ALERT_PERCENT} * n + 99) DIV 100")
    threshold = compute_order_statistics(
        scored.withColumn("all", F.lit(0)),
        ["all"],
        "anomaly_score",
        {"threshold": threshold_rank},
    )
    is_anomalous = F.col("anomaly_score") >= threshold.select("threshold").scalar()
    is_alert = (F.col("speed") == 0) & (F.col("fuel_drop") > 0) & is_anomalous
    step_columns = [
        "tracking_id",
        "vehicle_id",
        "speed",
        "distance_diff_km",
        "fuel_drop",
    ]
    return scored.select(*step_columns, "anomaly_score", is_alert.alias("is_alert"))


def forecast_fuel_level(model: FuelModel, steps: DataFrame) -> DataFrame:
    """Forecast each step's fuel level and prediction interval, and flag readings below it."""
    previous_level = F.col("previous_level")
    return (
        model.with_band(steps)
        .select(
            "tracking_id",
            "vehicle_id",
            previous_level,
            "fuel_level",
            (previous_level - F.col("expected_drop")).alias("expected_level"),
            (previous_level - F.col("greatest_drop")).alias("lower_level"),
            (previous_level - F.col("least_drop")).alias("upper_level"),
        )
        .withColumn("below_band", F.col("fuel_level") < F.col("lower_level"))
    )
