"""Test that jobs handle empty tables and produce scalable query plans."""

import pytest

from odograph.plans import coverage, driving, reports
from odograph.plans.catalog import JOBS
from tests import hostile
from tests.comparison import get_physical_plan
from tests.sweeps import submit_selected_job_checks

ROWS_FOR_EMPTY_TABLES = {
    "anomaly_counts": 8,
    "company_daily_rollup": 1,
    "create_stored_tables": 59,
    "database_publish": 4,
    "feed_columns": 15,
    "feed_profile": 25,
    "geofence_backtest": 1,
    "null_counts": 15,
    "sensor_statistics": 4,
    "table_audit": 4,
}


@pytest.fixture(scope="module")
def runs_on_empty_tables(request, spark, tmp_path_factory):
    dataset_dir = hostile.write_dataset(tmp_path_factory.mktemp("empty"), {})

    def check_row_count(name):
        assert len(
            JOBS[name](spark, dataset_dir).collect()
        ) == ROWS_FOR_EMPTY_TABLES.get(name, 0)

    yield from submit_selected_job_checks(request, check_row_count)


@pytest.mark.parametrize("name", JOBS)
def test_jobs_handle_empty_tables(runs_on_empty_tables, name):
    runs_on_empty_tables[name].result()


def test_reports_use_predicate_pushdown_and_column_pruning(spark, small_dir):
    route_plan = get_physical_plan(reports.vehicle_route(spark, small_dir))
    assert (
        "EqualTo(vehicle_id,VEH_0003)" in route_plan
        and "GreaterThanOrEqual(event_time" in route_plan
    )
    overspeed_plan = get_physical_plan(reports.top_overspeed_vehicles(spark, small_dir))
    assert (
        "GreaterThan(speed,80" in overspeed_plan
        and "TakeOrderedAndProject" in overspeed_plan
    )
    assert (
        "struct<vehicle_id:string,company_id:string,speed:decimal(5,2)>"
        in overspeed_plan
    )


@pytest.mark.parametrize(
    "job",
    [driving.driver_shifts, driving.overspeed_episodes, coverage.store_forward_outages],
)
def test_chained_windows_on_sliced_keys_scan_source_once(
    spark, hostile_dir, as_if_large, job
):
    plan = get_physical_plan(job(spark, hostile_dir))
    assert "_slice" in plan and plan.count("telemetry_history.parquet") == 1
