"""Test joins where few rows match a lookup table too large to broadcast. All data is synthetic."""

import pytest

from odograph.loading import maintenance
from odograph.loading.store import TableStore
from odograph.operators.enrichment import apply_repairs
from odograph.operators.joins import (
    MAX_BROADCAST_SETTING,
    SkewAwareLookup,
    null_safe_join,
)
from odograph.schemas import HISTORY


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_prefiltering_non_matching_rows_preserves_join_result(spark, as_if_large, how):
    df = spark.range(900).selectExpr("id", "string(nullif(id % 400, 7)) AS name")
    lookup_df = spark.range(0, 400, 7).selectExpr(
        "string(nullif(id, 7)) AS name", "id AS value"
    )
    joined_df = SkewAwareLookup(df, lookup_df, ["name"], few_match=True).join(how)
    assert sorted(joined_df.collect()) == sorted(
        null_safe_join(df, lookup_df, ["name"], how).collect()
    )


def test_repair_joins_only_candidate_rows(spark, location, configure, monkeypatch):
    def create_events_df(distance_expr):
        exprs = {
            "tracking_id": "id",
            "vehicle_id": "id",
            "event_time": "date_add('2024-03-01', int(id % 3))",
            "distance_diff_km": distance_expr,
            "time_diff_seconds": 0,
            "is_odometer_reset": False,
        }
        columns = (
            f"CAST({exprs.get(n, 'NULL')} AS {t}) AS {n}"
            for n, t in HISTORY.types.items()
        )
        return spark.range(2000).selectExpr(*columns)

    def apply_repairs_spy(df, repairs_df):
        joined_counts.append(df.count())
        return apply_repairs(df, repairs_df)

    joined_counts = []
    history = TableStore(spark, location).history
    history.create(create_events_df("if(id % 50 = 0, 7, 0)"))
    configure({MAX_BROADCAST_SETTING: 500})
    monkeypatch.setattr(maintenance, "apply_repairs", apply_repairs_spy)
    assert maintenance.repair_segments(history).count() == 40
    assert sorted(history.read().collect()) == sorted(create_events_df(0).collect())
    assert 40 <= sum(joined_counts) < 200
