"""Tests for job outputs that are not covered by a DuckDB reference query."""

import json
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from odograph.plans import batch, loads, profiling, reports
from odograph.schemas import EVENT_TYPES, FLEET, HISTORY, QUARANTINE, STORED_TABLES
from odograph.sources.dataset import Dataset
from odograph.sources.tables import load
from tests.comparison import assert_same_rows, connect


def test_feed_profile_writes_schema_statistics_and_previews(spark, data_dir, location):
    profiling.feed_profile(spark, data_dir, location)
    output_dirs = Path(location, "feed_profile").glob("[!_]*")
    outputs = {
        output_dir.name: spark.read.parquet(str(output_dir)).collect()
        for output_dir in output_dirs
    }
    events_df = Dataset(spark, data_dir).events()
    assert [
        (row.column_name, row.data_type) for row in outputs.pop("columns")
    ] == events_df.dtypes[1:]
    assert outputs["first_rows"] == events_df.orderBy("ingest_seq").take(5)
    assert outputs.pop("late_events") == profiling.late_events(spark, data_dir).take(10)
    assert len(outputs.pop("weak_coverage_zones")) == 10
    assert len(outputs.pop("sensor_statistics")) == 4
    assert [len(rows) for rows in outputs.values()] == [5] * 7


@pytest.mark.parametrize(
    "merge",
    [loads.history_insert, loads.fleet_state_upsert, loads.daily_metrics_upsert],
)
def test_merge_dead_letters_rejected_rows_and_is_idempotent(
    spark, hostile_dir, location, merge
):
    first_run_rows = merge(spark, hostile_dir, location).collect()
    rejected_rows = load(spark, f"{location}/set_aside_rows").collect()
    assert rejected_rows and all(
        "vehicle_id" in json.loads(row.row) for row in rejected_rows
    )
    assert_same_rows(merge(spark, hostile_dir, location).collect(), first_run_rows)


def test_created_tables_match_source_schema_and_row_counts(spark, hostile_dir):
    expected = []
    for spec in STORED_TABLES:
        source_df = spark.read.parquet(f"{hostile_dir}/{spec.name}.parquet")
        rows = source_df.collect()
        for position, (name, data_type) in enumerate(source_df.dtypes, 1):
            null_count = sum(row[name] is None for row in rows)
            expected.append(
                (
                    spec.name,
                    name,
                    position,
                    data_type,
                    name in spec.key,
                    len(rows),
                    null_count,
                )
            )
    assert_same_rows(loads.create_stored_tables(spark, hostile_dir).collect(), expected)


@pytest.mark.parametrize("dataset", ["data_dir", "hostile_dir"])
def test_quarantined_strings_round_trip_to_rejected_values(
    spark, request, location, dataset
):
    dataset_dir = request.getfixturevalue(dataset)
    existing_df = Dataset(spark, dataset_dir).quarantine()
    existing_ids = {row.tracking_id for row in existing_df.collect()} - {None}
    expected = [
        row[1:]
        for row in batch.quarantine_rejects(spark, dataset_dir).collect()
        if row.tracking_id not in existing_ids
        and all(len(str(value)) <= 255 for value in row)
    ]
    first_run_df = loads.quarantine_insert(spark, dataset_dir, location)
    typed_columns = [
        F.col(name).cast(data_type) for name, data_type in EVENT_TYPES.items()
    ]
    assert_same_rows(
        first_run_df.exceptAll(existing_df)
        .select(*typed_columns, "error_reason")
        .collect(),
        expected,
    )
    assert existing_df.exceptAll(first_run_df).isEmpty()

    second_run_df = loads.quarantine_insert(spark, dataset_dir, location)
    reinserted_rows = (
        second_run_df.exceptAll(first_run_df)
        .select(*typed_columns, "error_reason")
        .collect()
    )
    assert_same_rows(reinserted_rows, [row for row in expected if row[0] is None])
    assert second_run_df.select("id").distinct().count() == second_run_df.count()


def test_active_alarms_are_sorted_by_time_descending_nulls_first(spark, hostile_dir):
    with connect(hostile_dir) as connection:
        alarm_flags = connection.sql(
            "SELECT vehicle_id, COLUMNS('has_') FROM fleet_current_state"
        )
        flagged_vehicle_ids = {
            vehicle_id for vehicle_id, *alarms in alarm_flags.fetchall() if any(alarms)
        }
    alarms = reports.active_alarms(spark, hostile_dir).collect()
    timestamps = [row.last_telemetry_received or datetime.max for row in alarms]
    assert sorted(row.vehicle_id for row in alarms) == sorted(flagged_vehicle_ids)
    assert (
        timestamps == sorted(timestamps, reverse=True) and timestamps[0] == datetime.max
    )
