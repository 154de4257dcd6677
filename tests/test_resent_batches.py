"""Test loading resent batches whose rows are mostly or all already stored. All data is synthetic."""

from datetime import datetime

import pytest

from odograph.loading import writes
from odograph.loading.store import TableStore
from odograph.operators.joins import MAX_BROADCAST_SETTING
from odograph.operators.merge import deduplicate_against_stored
from odograph.runtime import materialize
from odograph.schemas import HISTORY, QUARANTINE
from tests.comparison import get_physical_plan, watching_writes
from tests.samples import LOAD_TIME, event, feed, create_df, ids, make_uuid


def test_resent_batch_shuffles_only_new_rows(spark, location, configure, monkeypatch):
    configure({MAX_BROADCAST_SETTING: 1000, "spark.sql.autoBroadcastJoinThreshold": -1})
    history = TableStore(spark, location).history
    plans = []
    original_stage = history.stage

    def stage_spy(df):
        plans.append(get_physical_plan(df))
        return original_stage(df)

    def load_batch(num_rows, num_ids):
        df = spark.range(num_rows).selectExpr(
            f"string(id % {num_ids}) AS tracking_id",
            "'vehicle' AS vehicle_id",
            "timestamp_ntz'2024-03-01 08:00:00' AS event_time",
            "id AS odometer_km",
            "id AS ingest_seq",
            "string(NULL) AS refusal",
        )
        batch = writes.wrap_validated_rows(df, HISTORY)
        history.commit(writes.stage_history(history, batch, datetime(2024, 3, 2)))

    load_batch(200, num_ids=200)
    monkeypatch.setattr(history, "stage", stage_spy)
    load_batch(300, num_ids=205)
    stored_rows = history.read().select("tracking_id", "odometer_km").collect()
    assert sorted(stored_rows) == sorted((str(n), n) for n in range(205))
    assert "SortMergeJoin" not in plans[0]


@pytest.mark.parametrize(
    ("keys", "places", "scans"),
    [("", [], 0), ("aba", [], 0), ("aac", [2], 1), ("cacd", [0, 3], 2), ("cc", [0], 2)],
)
def test_deduplication_scans_batch_only_as_needed_for_new_keys(
    spark, keys, places, scans
):
    def create_keyed_df(key_chars):
        records = [
            {"key": key, "place": position} for position, key in enumerate(key_chars)
        ]
        return materialize(create_df(spark, records, {"key": "string", "place": "int"}))

    new_df = deduplicate_against_stored(
        create_keyed_df(keys), create_keyed_df("aabz"), "key", ["place"]
    )
    assert get_physical_plan(new_df).count("struct<key:string,place:int>") == scans
    assert sorted(row.place for row in new_df.collect()) == places


def test_large_batch_without_new_ids_runs_only_id_lookup(spark, location, as_if_large):
    history = TableStore(spark, location).history
    plans = []
    events = [*map(event, range(30)), event(30, tracking_id=make_uuid(1).upper())]
    events.append(event(31, tracking_id=None))
    batch = writes.validate_rows(feed(spark, events), HISTORY)
    history.commit(writes.stage_history(history, batch, LOAD_TIME))
    with watching_writes(lambda df: plans.append(get_physical_plan(df))):
        assert not writes.stage_history(history, batch, LOAD_TIME).added
    [lookup_plan] = plans
    assert "ShuffledHashJoin" in lookup_plan and "Bucketed: true" in lookup_plan

    batch_with_new_id = writes.validate_rows(feed(spark, [*events, event(40)]), HISTORY)
    history.commit(writes.stage_history(history, batch_with_new_id, LOAD_TIME))
    assert ids(history.read()) == [*range(30), 40]


def test_resent_rejects_append_only_rows_with_null_id(spark, location):
    quarantine = TableStore(spark, location).quarantine
    df = feed(spark, [event(1, tracking_id=""), {}]).selectExpr(
        "*", "'why' AS error_reason"
    )
    rejects = writes.validate_rows(df, QUARANTINE)
    for _ in range(2):
        quarantine.commit(writes.stage_quarantine(quarantine, rejects, LOAD_TIME))
    stored_rows = quarantine.read().orderBy("tracking_id").collect()
    assert [row.tracking_id for row in stored_rows] == [None, None, ""]
