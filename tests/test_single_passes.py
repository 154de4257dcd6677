"""Test that a load validates its batch in a single pass. All events are synthetic."""

from itertools import product

import pytest
from pyspark.sql import functions as F

from odograph.functions.faults import QualityRule
from odograph.loading import writes
from odograph.operators import validation
from odograph.runtime import materialize
from odograph.schemas import HISTORY
from tests.comparison import get_physical_plan
from tests.samples import BOUNDARY_EVENTS, event, feed, ids, make_uuid

EVENT_OVERRIDES = [
    {},
    {"latitude": None},
    {"longitude": 200},
    {"speed": 200},
    {"delay": -1},
    {"speed": -1},
    {"vehicle_id": None},
    {"event_type": None},
]


def test_rejects_use_one_scan_and_prune_duplicates_before_each_shuffle(spark, tmp_path):
    path = str(tmp_path / "raw_events")
    feed(spark, BOUNDARY_EVENTS).write.parquet(path)
    plan = get_physical_plan(
        validation.get_quarantine_rejects(spark.read.parquet(path))
    )
    assert plan.count("raw_events") == 1
    assert "row_number(), 2, Partial" in plan and "row_number(), 1, Partial" in plan


@pytest.mark.parametrize("extra_code", ["0", "CC", "F"])
def test_rejects_keep_first_rule_failure_per_tracking_id(spark, extra_code):
    rows = [
        event(0, tracking_id=make_uuid(n), **overrides)
        for n, combination in enumerate(product(EVENT_OVERRIDES, repeat=3))
        for overrides in combination
    ]
    rows += [event(0, tracking_id=missing_id) for missing_id in (None, "") * 3] + [
        {},
        {},
    ]
    events_df = materialize(feed(spark, rows).repartition(3))
    rules = [QualityRule(extra_code, "Negative", F.col("speed") < 0)]
    expected = {}
    failures_df = validation.find_rule_failures(events_df, rules).orderBy(
        "rule_code", "ingest_seq"
    )
    for row in failures_df.collect():
        expected.setdefault(row.tracking_id, (row.ingest_seq, row.error_reason))
    rejects_df = validation.get_quarantine_rejects(events_df, rules).select(
        "ingest_seq", "error_reason"
    )
    assert sorted(rejects_df.collect()) == sorted(expected.values())


def test_latest_states_recheck_constraints_only_when_batch_has_invalid_rows(spark):
    states_df = writes.get_latest_states(
        writes.validate_rows(feed(spark, [event(1), event(2)]), HISTORY)
    )
    assert ids(states_df) == [2] and "company_id" not in get_physical_plan(states_df)
    batch_with_invalid_row = writes.validate_rows(
        feed(spark, [event(1), event(2, company_id=None)]), HISTORY
    )
    assert ids(writes.get_latest_states(batch_with_invalid_row)) == [1]
