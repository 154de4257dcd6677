"""Test sliced windows, and the joins and quantiles built on them, against brute-force results."""

import random
import statistics
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from odograph.operators import joins
from odograph.operators.quantiles import compute_exact_median, compute_exact_quantiles
from odograph.operators.series import OrderedSeries
from odograph.operators.skew import MIN_SLICE_ROWS_SETTING
from odograph.operators.time_joins import range_join
from tests.comparison import assert_same_rows, get_physical_plan
from tests.samples import create_df

COLUMN_TYPES = {"key": "string", "time": "int", "id": "int", "value": "int"}


@pytest.fixture(params=["plain", "sliced"])
def rows(request):
    if request.param == "sliced":
        request.getfixturevalue("as_if_large")
    rng = random.Random(0)
    return [
        {
            "key": rng.choice(["hot", "hot", None, f"rare{rng.randrange(40)}"]),
            "time": rng.choice([None, 7, 7, rng.randrange(100)]),
            "id": row_id,
            "value": rng.choice([None, *range(20)]),
        }
        for row_id in range(900)
    ]


def group_into_series(rows):
    def sort_key(row):
        return row["key"] or "", -1 if row["time"] is None else row["time"], row["id"]

    return [
        list(group)
        for _, group in groupby(sorted(rows, key=sort_key), lambda row: row["key"])
    ]


def test_window_functions_span_slice_boundaries_and_filters(spark, rows):
    result_df = (
        OrderedSeries(create_df(spark, rows, COLUMN_TYPES), ["key"], ["time", "id"])
        .with_previous("value")
        .where("time IS NULL OR time > 7")
        .with_next("id")
        .with_running_total("total", F.col("id"))
        .with_earlier_max("highest", F.col("value"))
        .rows.select("id", "previous.value", "next.id", "total", "highest")
    )
    expected = []
    for series in group_into_series(rows):
        lag_by_id = {
            row["id"]: prev_row["value"] for prev_row, row in zip(series, series[1:])
        }
        filtered = [row for row in series if row["time"] is None or row["time"] > 7]
        for i, row in enumerate(filtered):
            next_id = filtered[i + 1]["id"] if i + 1 < len(filtered) else None
            total = sum(other["id"] for other in filtered[: i + 1])
            prior_values = [
                other["value"] for other in filtered[:i] if other["value"] is not None
            ]
            prior_max = max(prior_values, default=None)
            expected.append(
                (row["id"], lag_by_id.get(row["id"]), next_id, total, prior_max)
            )
    assert_same_rows(result_df.collect(), expected)


def test_hot_key_with_identical_timestamps_is_split_across_tasks(spark, configure):
    configure(
        {
            MIN_SLICE_ROWS_SETTING: 100,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    skewed_df = spark.range(40_000).selectExpr("'hot' AS key", "7 AS time", "id")
    windowed_df = (
        OrderedSeries(skewed_df, ["key"], ["time", "id"]).with_previous("id").rows
    )
    lag_matches = F.count_if(F.col("previous.id") == F.col("id") - 1)
    task_counts = [
        row[1]
        for row in windowed_df.groupBy(F.spark_partition_id())
        .agg(lag_matches)
        .collect()
    ]
    assert sum(task_counts) == 39_999
    assert max(task_counts) < 40_000 / 3


def test_exact_quantiles(spark, rows):
    df = create_df(spark, rows, COLUMN_TYPES)
    values_by_key = {
        series[0]["key"]: values
        for series in group_into_series(rows)
        if (
            values := sorted(row["value"] for row in series if row["value"] is not None)
        )
    }
    assert_same_rows(
        compute_exact_median(df, ["key"], "value", "median").collect(),
        [
            (key, float(statistics.median(values)))
            for key, values in values_by_key.items()
        ],
    )
    assert_same_rows(
        compute_exact_quantiles(
            df, ["key"], "value", {"p25": 25, "p100": 100}
        ).collect(),
        [
            (key, values[(len(values) - 1) // 4], values[-1])
            for key, values in values_by_key.items()
        ],
    )


def test_range_join_numbers_points_within_each_range(spark, rows):
    bounds = [(7, 7), (-5, 500), (50, 20), (None, 9), (30, 60), (30, 60), (200, 300)]
    ranges = [
        {"key": key, "number": range_id, "low": low, "high": high}
        for key in ("hot", "rare1", "absent", None)
        for range_id, (low, high) in enumerate(bounds)
    ]
    ranges_df = create_df(
        spark, ranges, {"key": "string", "number": "int", "low": "int", "high": "int"}
    )
    joined_df = range_join(
        ranges_df,
        create_df(spark, rows, COLUMN_TYPES),
        "key",
        ("low", "high"),
        "time",
        "id",
    )
    valid_points = [
        row
        for series in group_into_series(rows)
        for row in series
        if row["time"] is not None
    ]
    expected = [
        (r["number"], point["id"], position)
        for r in ranges
        if r["key"] and r["low"]
        for position, point in enumerate(
            (
                p
                for p in valid_points
                if p["key"] == r["key"] and r["low"] <= p["time"] <= r["high"]
            ),
            1,
        )
    ]
    assert_same_rows(
        joined_df.select("range.number", "point.id", "point_no").collect(), expected
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_null_safe_join(spark, rows, how):
    df = create_df(spark, rows, COLUMN_TYPES)
    lookup_df = df.where("value = 3 AND time IS NULL").groupBy("key", "time").count()
    expected = joins.null_safe_join(df, lookup_df, ["key", "time"], how).collect()
    assert_same_rows(
        joins.SkewAwareLookup(df, lookup_df, ["key", "time"]).join(how).collect(),
        expected,
    )


def test_lookup_avoids_partition_skew_from_duplicate_rows(
    spark, as_if_large, configure
):
    configure({"spark.sql.adaptive.enabled": False})
    df = spark.range(0, 30_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key"
    )
    joined_df = joins.SkewAwareLookup(df, df.groupBy("key").count(), ["key"]).join(
        "inner"
    )
    task_counts = [
        row[1] for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(task_counts) == 30_000
    assert max(task_counts) < 30_000 / 8


def test_hot_key_is_salted_when_lookup_is_too_large_to_broadcast(
    spark, as_if_large, configure
):
    configure({"spark.sql.adaptive.enabled": False})
    df = spark.range(0, 8000, numPartitions=8).selectExpr("0 AS key")
    lookup_df = spark.range(50).selectExpr("0 AS key", "id")
    joined_df = joins.SkewAwareLookup(df, lookup_df, ["key"]).join("inner")
    task_counts = [
        row[1] for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert joined_df.columns == ["key", "id"]
    assert sum(task_counts) == 400_000 and max(task_counts) <= 200_000


def test_broadcasts_only_when_measured_size_is_below_threshold(
    spark, as_if_large, configure
):
    configure({joins.MAX_BROADCAST_SETTING: 10_000})
    keys_df = spark.range(100)
    wide_df = keys_df.withColumn("text", F.repeat(F.lit("x"), 500))
    assert "Broadcast" in get_physical_plan(
        keys_df.join(joins.broadcast_if_small(keys_df), "id")
    )
    assert "Broadcast" not in get_physical_plan(
        keys_df.join(joins.broadcast_if_small(wide_df), "id")
    )
