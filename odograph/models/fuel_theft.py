"""Classify fuel drops as theft or sensor dips, using logistic regression on security team verdicts.

A sensor dip initially looks like a theft, but the fuel level recovers in the following readings.
"""

from dataclasses import dataclass
from datetime import datetime
from typing import Self

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from odograph.models.evaluation import ClassifierMetrics, is_before_cutoff
from odograph.operators.joins import broadcast_if_small
from odograph.operators.series import build_vehicle_series
from odograph.runtime import materialize
from odograph.sources.tables import load, save
from odograph.thresholds import SUDDEN_DROP_PCT

FEATURES = ("log_drop", "lasting_share", "is_standing", "is_unconfirmed")
# Labels are noisy and may be scarce, so regularise to keep the weights small.
REGULARISATION = 0.01


def get_latest_verdicts(verdicts: DataFrame) -> DataFrame:
    """Return the latest non-null `is_theft` verdict for each reviewed event."""
    latest = F.max_by("is_theft", F.struct("reviewed_at", "review_id")).alias(
        "is_theft"
    )
    return verdicts.where("is_theft IS NOT NULL").groupBy("tracking_id").agg(latest)


def build_theft_candidates(
    history: DataFrame, verdicts: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return labelled events and sudden drops while stationary, with `FEATURES` and `data_split`."""
    level_before = F.col("previous.fuel_level")
    # A sensor can dip twice in a row, so use the higher of the next two readings.
    level_after = F.greatest("next.fuel_level", "then.next.fuel_level")
    drop = F.greatest(level_before - F.col("fuel_level"), F.lit(0))
    lasting_share = F.coalesce(
        F.try_divide(level_before - level_after, drop),
        F.when(drop > 0, 0.5),
        F.lit(0.0),
    )
    is_stationary = F.col("speed") == 0
    features = {
        "log_drop": F.log1p(drop),
        "lasting_share": F.least(F.greatest(lasting_share, F.lit(0.0)), F.lit(1.0)),
        "is_standing": is_stationary,
        "is_unconfirmed": level_after.isNull(),
    }
    split = F.when(F.isnull("is_theft"), "unreviewed").when(
        is_before_cutoff(cutoff), "train"
    )
    return materialize(
        build_vehicle_series(history)
        .with_previous("fuel_level")
        .with_next("fuel_level")
        .with_next("next", name="then")
        .rows.join(
            broadcast_if_small(get_latest_verdicts(verdicts)), "tracking_id", "left"
        )
        .where(F.isnotnull("is_theft") | (is_stationary & (drop >= SUDDEN_DROP_PCT)))
        .select(
            "tracking_id",
            "vehicle_id",
            "is_theft",
            split.otherwise("test").alias("data_split"),
            *(features[name].cast("double").alias(name) for name in FEATURES),
        )
    )


@dataclass(frozen=True)
class TheftClassifier:
    """Logistic regression over `FEATURES`. The intercept is None if the training set was empty."""

    intercept: float | None
    weights: dict[str, float]

    @classmethod
    def fit(cls, train_df: DataFrame) -> Self:
        """Fit the model on labelled rows from `build_theft_candidates`."""
        if train_df.isEmpty():
            return cls(None, dict.fromkeys(FEATURES, 0.0))
        examples = train_df.select(
            array_to_vector(F.array(*FEATURES)).alias("features"),
            F.col("is_theft").cast("double").alias("label"),
        )
        model = LogisticRegression(family="binomial", regParam=REGULARISATION).fit(
            examples
        )
        return cls(
            model.intercept, dict(zip(FEATURES, model.coefficients.toArray().tolist()))
        )

    def probability(self) -> Column:
        """Return the theft probability as a native column expression over `FEATURES`."""
        terms = (F.col(name) * weight for name, weight in self.weights.items())
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))

    def save(self, spark: SparkSession, path: str, metrics: ClassifierMetrics) -> None:
        """Write the model and its test metrics as a single-row table."""
        model_df = spark.range(0, 1, numPartitions=1).select(
            F.lit(self.intercept).cast("double").alias("intercept"),
            *(F.lit(weight).alias(name) for name, weight in self.weights.items()),
            *metrics.columns(),
        )
        save(model_df, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by `save`."""
        row = load(spark, path).first()
        return cls(row.intercept, {name: row[name] for name in FEATURES})
