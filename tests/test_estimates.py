"""Tests that approximate aggregates stay within their error bounds of the exact results."""

import math

import pytest
from pyspark.sql import functions as F

from odograph.operators import estimates
from odograph.plans import coverage, profiling, reports
from tests.comparison import connect


@pytest.fixture(params=["large_dir", "hostile_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def run_reference_query(dataset_dir, query, *parameters):
    with connect(dataset_dir) as connection:
        return connection.execute(query, parameters).fetchall()


def assert_within_rank_error(estimates_by_quantile, sorted_values):
    count = len(sorted_values)
    for quantile, estimate in estimates_by_quantile.items():
        min_rank = max(math.ceil(quantile * count - 0.001 * count - 1), 1)
        max_rank = min(math.floor(quantile * count + 0.001 * count + 1), count)
        assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_approx_sensor_quartiles_are_within_rank_error(spark, folder):
    rows = profiling.approx_sensor_quartiles(spark, folder).collect()
    assert len(rows) == 4 * len(
        run_reference_query(folder, "SELECT DISTINCT file_date FROM telemetry_raw")
    )
    for row in rows:
        column_name = row.column_name
        [(values,)] = run_reference_query(
            folder,
            f"SELECT list_sort(list({column_name})) FROM telemetry_raw"
            f" WHERE isfinite({column_name}) AND file_date = ?",
            row.file_date,
        )
        assert row.value_count == len(values)
        assert (row.min_value, row.max_value) == (values[0], values[-1])
        assert_within_rank_error({0.25: row.p25, 0.5: row.p50, 0.75: row.p75}, values)


def test_approx_delay_percentiles_are_within_rank_error(spark, folder):
    delay_seconds_sql = "(epoch_us(received_at) - epoch_us(event_time)) / 1e6"
    query = f"SELECT route_id, list_sort(list({delay_seconds_sql})) FROM telemetry_history GROUP BY ALL"
    delays_by_route = dict(run_reference_query(folder, query))
    for (
        route_id,
        event_count,
        late_count,
        *percentiles,
    ) in coverage.approx_delay_percentiles(spark, folder).collect():
        values = delays_by_route.pop(route_id)
        assert (event_count, late_count) == (
            len(values),
            sum(value > 300 for value in values),
        )
        assert_within_rank_error(dict(zip((0.5, 0.95, 0.99), percentiles)), values)
    assert not delays_by_route


def test_approx_active_vehicles_are_within_tolerance(spark, folder):
    expected = run_reference_query(
        folder,
        """SELECT company_id, day, count(*) FILTER (event_time::DATE = day),
                  count(DISTINCT vehicle_id) FILTER (event_time::DATE = day),
                  count(DISTINCT vehicle_id), count(DISTINCT driver_id)
           FROM (SELECT DISTINCT company_id, event_time::DATE AS day FROM telemetry_history)
           JOIN telemetry_history USING (company_id)
           WHERE day - event_time::DATE BETWEEN 0 AND 6 GROUP BY company_id, day""",
    )
    actual = reports.approx_active_vehicles(spark, folder).collect()
    for actual_row, expected_row in zip(sorted(actual), sorted(expected), strict=True):
        assert actual_row[:3] == expected_row[:3]
        assert actual_row[3:] == pytest.approx(expected_row[3:], rel=0.05, abs=1)


def test_finds_heavy_hitters_when_cell_count_exceeds_sketch_capacity(spark):
    total_events, num_heavy_cells = 300_000, 100
    # Heavy-hitter cell k has 10 * (2k + 1) events; each remaining event is in a distinct cell.
    heavy_cell_index = F.when(
        F.col("id") % 3 == 0, F.floor(F.sqrt(F.floor(F.col("id") / 30)))
    )
    history_df = spark.range(0, total_events, numPartitions=6).select(
        (F.coalesce(heavy_cell_index, -1 - F.col("id") % 1000) / 1000)
        .cast("decimal(9,6)")
        .alias("latitude"),
        F.expr(
            "CAST(IF(id % 3 = 0, 0, id DIV 1000) / 1000 AS DECIMAL(9, 6)) AS longitude"
        ),
        F.expr("TIMESTAMP_NTZ '2024-03-04 08:00:00' AS event_time"),
        F.expr("TIMESTAMP_NTZ '2024-03-04 09:00:00' AS received_at"),
    )
    rows = estimates.estimate_frequent_blind_spots(history_df).collect()
    estimated_counts = {int(row.zone_lat * 1000): row.estimated_events for row in rows}
    exact_counts = {k: 10 * (2 * k + 1) for k in range(num_heavy_cells)}
    assert {row.all_late_events for row in rows} == {total_events}
    assert {
        k for k, count in exact_counts.items() if count > 0.002 * total_events
    } <= set(estimated_counts)
    assert all(exact_counts[k] >= 0.001 * total_events for k in estimated_counts)
    assert all(
        abs(estimate - exact_counts[k]) <= 0.0005 * total_events
        for k, estimate in estimated_counts.items()
    )
