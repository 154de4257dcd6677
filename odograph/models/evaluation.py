"""Split events by time, and evaluate predicted probabilities on the holdout set."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odograph.functions.clock import timestamp_ntz_literal
from odograph.operators.series import OrderedSeries
from odograph.runtime import materialize_with_metrics, collect_metrics


class ClassifierMetrics(NamedTuple):
    """Binary classification metrics.

    `auc` is the fraction of positive-negative pairs where the positive scores higher, with ties
    counted as half.
    """

    rows: int
    positives: int
    auc: float | None
    mean_probability: float | None

    def columns(self) -> list[Column]:
        """Return the metrics as literal columns, to be saved with a model."""
        data_types = ("bigint", "bigint", "double", "double")
        return [
            F.lit(value).cast(data_type).alias(f"test_{name}")
            for name, value, data_type in zip(self._fields, self, data_types)
        ]


def is_before_cutoff(cutoff: datetime) -> Column:
    """Return whether an event is in the training set. Splitting by time prevents data leakage."""
    return F.col("event_time") < timestamp_ntz_literal(cutoff)


def evaluate_classifier(
    predictions: DataFrame, label_col: str, probability_col: str
) -> ClassifierMetrics:
    """Evaluate `probability_col` against the boolean `label_col`, skipping rows missing either."""
    counts_by_score, totals = materialize_with_metrics(
        predictions.dropna(subset=[label_col, probability_col])
        .groupBy(F.col(probability_col).alias("level"))
        .agg(
            F.count_if(label_col).alias("positives"),
            F.count_if(~F.col(label_col)).alias("negatives"),
        ),
        positives=F.zeroifnull(F.sum("positives")),
        negatives=F.zeroifnull(F.sum("negatives")),
        mass=F.expr("sum(level * (positives + negatives))"),
    )
    positives = totals["positives"]
    negatives = totals["negatives"]
    row_count = positives + negatives
    pair_count = positives * negatives
    score_series = OrderedSeries(
        counts_by_score.withColumn("all", F.lit(0)),
        ["all"],
        ["level"],
        size=totals["rows"],
    )
    cumulative_df = score_series.with_running_total("reached", F.col("negatives")).rows
    u_statistic = collect_metrics(
        cumulative_df, wins=F.expr("sum(positives * (reached - negatives / 2))")
    )["wins"]
    mean_probability = totals["mass"] / row_count if row_count else None
    return ClassifierMetrics(
        row_count,
        positives,
        u_statistic / pair_count if pair_count else None,
        mean_probability,
    )
