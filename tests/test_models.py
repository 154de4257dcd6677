"""Validate models against NumPy or by their accuracy on held-out events."""

import json
from datetime import datetime, timedelta

import numpy as np
import pytest
from odograph.models.evaluation import evaluate_classifier
from odograph.models.fuel_curves import weekly_fuel_models
from odograph.models.fuel_theft import TheftClassifier, build_theft_candidates
from odograph.models.signal_loss import SignalLossModel
from odograph.plans import coverage, fuel, sql, streams
from odograph.plans.defaults import TRAINING_CUTOFF
from odograph.sources.dataset import Dataset
from odograph.sources.tables import load
from tests import hostile
from tests.comparison import assert_same_rows, connect
from tests.samples import event, history, make_uuid

BEFORE_ALL_EVENTS = datetime(1900, 1, 1)


def compute_auc(positives, negatives):
    positives = np.asarray(positives, float)[:, None]
    negatives = np.asarray(negatives, float)
    return np.mean(positives > negatives) + np.mean(positives == negatives) / 2


def query_reference_steps(dataset_dir, query_name, columns):
    with connect(dataset_dir) as connection:
        return connection.execute(
            f"SELECT {columns} FROM ({sql.load_statements()[query_name]})"
        ).fetchall()


def test_rank_deficient_fit_has_null_coefficients(spark):
    minutes = [*range(40), 7 * 24 * 60, 7 * 24 * 60 + 1]
    collinear_events = [
        event(
            n,
            minute,
            speed=10 + 3 * n,
            distance_diff_km=0.1 + 0.007 * n,
            fuel_level=90 - n,
        )
        for n, minute in enumerate(minutes)
    ]
    [row] = weekly_fuel_models(history(spark, collinear_events)).collect()
    assert row[2:] == (39, 1, None, None, None, None, 0)


def test_stationary_fuel_losses_score_higher_than_normal_readings(spark, large_dir):
    rows = fuel.fuel_anomaly_scores(spark, large_dir).collect()
    loss_scores = [
        row.anomaly_score for row in rows if row.speed == 0 and row.fuel_drop >= 2
    ]
    normal_scores = [row.anomaly_score for row in rows if abs(row.fuel_drop) < 1]
    assert compute_auc(loss_scores, normal_scores) >= 0.9


@pytest.mark.parametrize("dataset", ["data_dir", "large_dir"])
def test_forecast_outperforms_last_value_baseline(spark, request, dataset):
    forecast = fuel.fuel_level_forecast(
        spark, request.getfixturevalue(dataset)
    ).collect()
    previous, actual, predicted, lower, upper, is_below = np.array(
        [r[2:] for r in forecast], float
    ).T
    assert np.median(abs(actual - predicted)) <= np.median(abs(actual - previous)) / 2
    assert np.all((lower <= predicted) & (predicted <= upper))
    assert 0.85 <= np.mean((lower <= actual) & (actual <= upper)) <= 0.95
    assert np.array_equal(is_below, actual < lower)


def test_classifier_separates_theft_from_sensor_dips_on_test_split(
    spark, large_dir, location
):
    rows = fuel.fuel_theft_classifier(spark, large_dir, location).collect()
    theft_scores, non_theft_scores = (
        [
            r.theft_probability
            for r in rows
            if r.data_split == "test" and r.is_theft is label
        ]
        for label in (True, False)
    )
    auc = compute_auc(theft_scores, non_theft_scores)
    assert auc >= 0.8
    model_path = f"{location}/fuel_theft_model"
    assert load(spark, model_path).first().test_auc == pytest.approx(auc, abs=1e-12)
    assert TheftClassifier.load(spark, model_path).weights["lasting_share"] > 0


def test_theft_features_pass_cross_validation_on_training_split(spark, large_dir):
    data = Dataset(spark, large_dir)
    candidates_df = build_theft_candidates(
        data.history(), data.fuel_verdicts(), TRAINING_CUTOFF
    )
    train_df = candidates_df.where("data_split = 'train'")
    for fold_filter in ("crc32(vehicle_id) % 2 = 0", "crc32(vehicle_id) % 2 = 1"):
        model = TheftClassifier.fit(train_df.where(f"NOT {fold_filter}"))
        scored_df = train_df.where(fold_filter).withColumn(
            "chance", model.probability()
        )
        assert evaluate_classifier(scored_df, "is_theft", "chance").auc >= 0.8


def test_auc_distinguishes_nearly_equal_probabilities(spark, as_if_large):
    scored_df = spark.range(90).selectExpr(
        "id * id % 7 < 2 AS label", "id DIV 3 * 1e-9 AS chance"
    )
    labels, probabilities = np.array(scored_df.collect(), float).T
    expected = compute_auc(probabilities[labels == 1], probabilities[labels == 0])
    assert evaluate_classifier(scored_df, "label", "chance").auc == pytest.approx(
        expected, abs=1e-12
    )


@pytest.mark.parametrize("verdict", [True, False])
def test_single_class_training_data_gives_constant_probability(
    spark, hostile_dir, verdict
):
    data = Dataset(spark, hostile_dir)
    candidates_df = build_theft_candidates(
        data.history(), data.fuel_verdicts(), TRAINING_CUTOFF
    )
    model = TheftClassifier.fit(candidates_df.where(f"is_theft = {verdict}"))
    assert candidates_df.select(model.probability()).distinct().collect() == [
        (float(verdict),)
    ]


@pytest.mark.parametrize("dataset", ["data_dir", "large_dir"])
def test_signal_loss_model_is_accurate_and_calibrated_on_test_split(
    spark, request, location, dataset
):
    dataset_dir = request.getfixturevalue(dataset)
    rows = coverage.signal_loss_prediction(spark, dataset_dir, location).collect()
    is_late, probabilities = np.array([row[2:] for row in rows], float).T
    auc = compute_auc(probabilities[is_late == 1], probabilities[is_late == 0])
    assert auc >= 0.75 and 0.5 <= probabilities.mean() / is_late.mean() <= 2
    model_path = f"{location}/signal_loss_model"
    assert load(spark, model_path).first().test_auc == pytest.approx(auc, abs=1e-12)
    unseen_location_df = history(spark, [event(1, latitude=-80)])
    assert (
        0
        < SignalLossModel.load(spark, model_path)
        .with_probability(unseen_location_df)
        .first()[-1]
        < 0.5
    )


@pytest.mark.parametrize(
    "job",
    [
        fuel.fuel_level_forecast,
        fuel.fuel_theft_classifier,
        coverage.signal_loss_prediction,
    ],
)
def test_predictions_are_null_without_training_data(spark, small_dir, job):
    assert {
        row[-1] for row in job(spark, small_dir, cutoff=BEFORE_ALL_EVENTS).collect()
    } == {None}


def test_silence_cause_is_inferred_from_preceding_events(spark, tmp_path):
    tunnel = {"latitude": 10, "longitude": 10}
    last_events = {
        "theft": {"event_type": "PANIC", **tunnel},
        "breakdown": {"speed": 0, "fuel_level": 1},
        "coverage_loss": tunnel,
        "parked": {"speed": 0},
        "unexplained": {},
        "heard_today": {"delay": 24 * 60},
    }
    events = [
        event(n, vehicle_id=name, **last_events[name])
        for n, name in enumerate(last_events)
    ]
    states = [
        e | {"operational_state": "en ruta" if e["speed"] else "detenido"}
        for e in events
    ]
    delayed_events = [event(100 + n, delay=20, **tunnel) for n in range(5)]
    future_event = event(
        200, 5 * 24 * 60, vehicle_id="parked", event_type="PANIC", **tunnel
    )
    states[3] |= future_event | {"operational_state": "en ruta"}
    events += [*delayed_events, future_event]
    tables = {"telemetry_history": events, "fleet_current_state": states}
    causes = coverage.silence_cause(
        spark, hostile.write_dataset(tmp_path, tables)
    ).collect()
    assert {r.vehicle_id: r.cause for r in causes} == {
        name: name for name in [*last_events][:-1]
    }
    assert [r.signs for r in causes if r.cause == "theft"] == [
        ["panic_button", "inside_geofence"]
    ]


def test_geofence_backtest_scores_events_after_cutoff(spark, tmp_path, location):
    tunnel = {"latitude": 10, "longitude": 10}
    cutoff = datetime(2024, 3, 4, 9)
    train_events = [event(n, delay=20, **tunnel) for n in range(5)]
    unused_geofence_events = [event(10 + n, delay=20, latitude=20) for n in range(5)]
    received_after_cutoff = [event(20 + n, delay=40, latitude=30) for n in range(5)]
    test_events = [
        event(60, **tunnel),
        event(61, **tunnel),
        event(66, delay=6),
        event(67),
    ]
    test_events += [event(68, delay=6), event(69), event(75, delay=6)]
    events = train_events + unused_geofence_events + received_after_cutoff + test_events
    dataset_dir = hostile.write_dataset(tmp_path, {"telemetry_history": events})
    expected_geofences = [
        (make_uuid(0), 0.2, 2, 1, 0.5, 0.5),
        (make_uuid(10), 0.2, 0, 0, None, 0.0),
    ]
    result_df = coverage.geofence_backtest(spark, dataset_dir, location, cutoff)
    assert_same_rows(
        result_df.collect(), [*expected_geofences, (None, None, 1, 1, 1.0, 0.5)]
    )
    assert "centre_lat" in spark.read.parquet(f"{location}/tested_geofences").columns


def test_warnings_use_saved_geofences(spark, small_dir, location):
    geofence_exprs = [
        "'saved' AS cluster_id",
        "0D AS centre_lat",
        "0D AS centre_lon",
        "3e4 AS radius_km",
    ]
    spark.range(1).selectExpr(geofence_exprs).write.parquet(
        f"{location}/shadow_geofences"
    )
    warnings_df = coverage.geofence_warnings(spark, small_dir, location)
    assert {row.cluster_id for row in warnings_df.collect()} == {"saved"}


def test_risk_score_rises_on_fuel_loss_then_decays(spark, tmp_path):
    stationary_events = [
        event(n, speed=0, fuel_level=50 + n % 3 * 0.02) for n in range(30)
    ]
    new_events = [event(100, 30, vehicle_id="calm", speed=0)]
    new_events += [
        event(101, 30, vehicle_id=v, speed=0, fuel_level=40) for v in ("now", "earlier")
    ]
    new_events += [
        event(102, 30 + 6 * 60, vehicle_id="earlier", speed=0, fuel_level=40)
    ]
    messages = [
        {"message_id": n, "broker_time": e["event_time"] + timedelta(seconds=1)}
        | {"payload": json.dumps(e, default=str)}
        for n, e in enumerate(new_events)
    ]
    states = [
        event(29, vehicle_id=e["vehicle_id"], operational_state="detenido")
        for e in new_events
    ]
    tables = {"telemetry_history": stationary_events, "fleet_current_state": states[:3]}
    dataset_dir = hostile.write_dataset(
        tmp_path, tables | {"tracker_messages": messages}
    )
    scores = {
        row.vehicle_id: row.risk_score
        for row in streams.risk_score(spark, dataset_dir).collect()
    }
    assert scores["calm"] < 0.1 and scores["now"] > 0.9
    assert scores["earlier"] == pytest.approx(scores["now"] / 2)
