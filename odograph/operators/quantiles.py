"""Exact order statistics for groups that are too large for one task.

Spark's `percentile` collects all distinct values of a group in one buffer. This module instead
builds a histogram, ranks it with a skew-aware running total, and keeps only the requested ranks.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odograph.operators.series import OrderedSeries
from odograph.runtime import materialize_with_metrics


def compute_order_statistics(
    df: DataFrame, keys: Sequence[str], value_column: str, ranks: Mapping[str, Column]
) -> DataFrame:
    """Return each group's non-null value at each of `ranks`, with one column per rank.

    Each rank is an expression over the group size `n`, and is 1-based in ascending order.
    """
    histogram_df, metrics = materialize_with_metrics(
        df.where(F.isnotnull(value_column))
        .groupBy(*keys, value_column)
        .agg(F.count("*").alias("ties"))
    )
    series = OrderedSeries(histogram_df, keys, [value_column], size=metrics["rows"])
    ranked = series.with_running_total("last_rank", F.col("ties")).with_total(
        "n", F.col("ties")
    )
    first_rank = F.col("last_rank") - F.col("ties") + 1
    conditions = {
        name: rank.between(first_rank, F.col("last_rank"))
        for name, rank in ranks.items()
    }
    return (
        ranked.rows.where(reduce(or_, conditions.values()))
        .groupBy(*keys)
        .agg(
            *(
                F.max(F.when(at_rank, F.col(value_column))).alias(name)
                for name, at_rank in conditions.items()
            )
        )
    )


def compute_exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute exact percentiles for each group using the nearest-rank method.

    Percentile p is the smallest value with at least p percent of the values at or below it.
    """
    ranks = {
        name: F.expr(f"({percent:d} * n + 99) DIV 100")
        for name, percent in percentiles.items()
    }
    return compute_order_statistics(df, keys, value_column, ranks)


def compute_exact_median(
    df: DataFrame, keys: Sequence[str], value_column: str, output_column: str
) -> DataFrame:
    """Compute each group's exact median, averaging the two middle values if the count is even."""
    ranks = {"low": F.expr("(n + 1) DIV 2"), "high": F.expr("n DIV 2 + 1")}
    middle_values_df = compute_order_statistics(df, keys, value_column, ranks)
    return middle_values_df.select(
        *keys, ((F.col("low") + F.col("high")) / 2).alias(output_column)
    )
