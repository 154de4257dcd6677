"""Tests for validation, enrichment and metrics against hand-calculated expected values."""

from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from odograph.functions.faults import REJECTION_REASONS, QualityRule
from odograph.operators import metrics, validation
from odograph.operators.constraints import find_constraint_violations
from odograph.operators.enrichment import clean_and_enrich
from odograph.schemas import HISTORY
from tests.comparison import assert_same_rows
from tests.samples import BOUNDARY_EVENTS, event, feed, ids, make_uuid


@pytest.fixture
def events(spark):
    return feed(spark, BOUNDARY_EVENTS)


def test_boundary_values_pass_and_invalid_row_rejects_all_rows_with_its_id(events):
    assert ids(validation.get_clean_events(events)) == [1, 2, 3, 4, 5, 6]


def test_each_rejected_id_reports_first_failing_rule(events):
    rejects_by_id = {
        row.tracking_id: row
        for row in validation.get_quarantine_rejects(events).collect()
    }
    expected_reasons = {
        make_uuid(number): REJECTION_REASONS[code]
        for number, code in zip(range(7, 13), "ABCDEC")
    }
    assert {
        tracking_id: row.error_reason for tracking_id, row in rejects_by_id.items()
    } == expected_reasons
    assert rejects_by_id[make_uuid(10)].speed == 31


def test_keep_first_deduplication_recovers_valid_rows(events):
    assert ids(
        validation.get_clean_events_keep_first(events).where("is_recovered")
    ) == [10, 12]


def test_custom_quality_rules_reject_rows(events):
    valid_df, rejected_df = validation.validate(
        events, [QualityRule("F", "Negative", F.col("speed") < 0)]
    )
    assert ids(valid_df) == [1, 2, 3, 4]
    assert ids(rejected_df.where("error_reason = 'Negative'")) == [5, 6]


def test_enrichment_computes_deltas_and_flags_odometer_resets(events):
    rows = clean_and_enrich(events).orderBy("ingest_seq").collect()
    assert [round(row.distance_diff_km, 4) for row in rows] == [
        0,
        1.1119,
        1.1119,
        2.2239,
        0,
        0,
    ]
    assert [row.time_diff_seconds for row in rows] == [0, 60, 57539, 1, 0, 60]
    assert ids(row for row in rows if row.is_odometer_reset) == [3]


def test_daily_metrics(events):
    assert_same_rows(
        metrics.compute_daily_metrics(clean_and_enrich(events)).collect(),
        [
            (date(2024, 3, 4), "V1", "C1", 2.22, 76.67, 150.0, -10.0, 1),
            (date(2024, 3, 5), "V1", "C1", 2.22, 81.0, 81.0, 0.0, 1),
            (date(2024, 3, 4), "V2", "C2", 0.0, -3.0, -1.0, 5.0, 0),
        ],
    )


def test_fleet_state(events):
    columns = ["tracking_id", "operational_state", "driver_id", "has_low_fuel_alarm"]
    fleet_state_df = metrics.compute_fleet_state(validation.get_clean_events(events))
    assert_same_rows(
        fleet_state_df.select(*columns, "has_overspeed_alarm").collect(),
        [
            (make_uuid(4), "en ruta", "D1", True, True),
            (make_uuid(6), "detenido", None, False, False),
        ],
    )


def test_constraints_are_checked_after_rounding(spark):
    rows = [
        event(
            0,
            tracking_id=make_uuid(0).upper(),
            fuel_level=999.994,
            route_id="🚌" * 50,
            company_id="",
        ),
        event(
            1,
            tracking_id=make_uuid(1) + "\n",
            fuel_level=999.995,
            route_id="r" * 51,
            speed=None,
        ),
    ]
    expected_violations = {
        "tracking_id": "format",
        "fuel_level": "range",
        "route_id": "length",
    }
    assert_same_rows(
        find_constraint_violations(feed(spark, rows), HISTORY).collect(),
        [
            (1, "speed", "missing"),
            *((1, *violation) for violation in expected_violations.items()),
        ],
    )


EVENT_STRATEGY = st.builds(
    event,
    number=st.integers(0, 1),
    tracking_id=st.sampled_from([None, "", "a", "A", "b"]),
    vehicle_id=st.sampled_from(["V1", "V2", None]),
    speed=st.sampled_from([30, None, 150, 151, float("nan")]),
)


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(rows=st.lists(EVENT_STRATEGY, max_size=8), partitions=st.integers(1, 3))
def test_every_id_is_either_accepted_or_quarantined_once(spark, rows, partitions):
    valid_df, rejected_df = validation.validate(
        feed(spark, rows).repartition(partitions)
    )
    accepted_ids = {row.tracking_id for row in valid_df.collect()}
    rejected_ids = [row.tracking_id for row in rejected_df.collect()]
    assert accepted_ids | set(rejected_ids) == {row["tracking_id"] for row in rows}
    assert len(accepted_ids | set(rejected_ids)) == len(accepted_ids) + len(
        rejected_ids
    )
