"""Edge-case tests for column expressions."""

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from odograph.functions import clock, status
from odograph.functions.geo import EARTH_RADIUS_KM, haversine_km, grid_cell
from tests.samples import create_df


def evaluate_expression(spark, expression, inputs, **types):
    rows = [
        dict(zip(types, row if isinstance(row, tuple) else (row,))) for row in inputs
    ]
    return [
        row[0] for row in create_df(spark, rows, types).select(expression).collect()
    ]


def test_haversine_distance(spark):
    km_per_degree = math.pi * EARTH_RADIUS_KM / 180
    cases = {
        (0, 0, 0, 1): km_per_degree,
        (0, 179.5, 0, -179.5): km_per_degree,
        (90, 0, 90, 123): 0,
        (2.5, 0, -2.5, 180): 180 * km_per_degree,
        (None, 0, 1, 1): None,
    }
    column_types = dict.fromkeys("abcd", "double")
    expected = pytest.approx(list(cases.values()), abs=1e-9)
    assert (
        evaluate_expression(spark, haversine_km(*"abcd"), cases, **column_types)
        == expected
    )
    assert (
        evaluate_expression(spark, haversine_km(*"cdab"), cases, **column_types)
        == expected
    )


def test_grid_cell_rounds_decimal_representation_half_away_from_zero(spark):
    cases = {
        4.6005: 4.601,
        -4.6005: -4.601,
        4.6004996: 4.6,
        -0.0001: 0.0,
        math.inf: math.inf,
    }
    assert evaluate_expression(spark, grid_cell()[0], cases, latitude="double") == list(
        cases.values()
    )


def test_time_arithmetic_ignores_daylight_saving(spark, configure):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    timestamps = [
        (
            datetime(2024, 3, 10, 1, 59, 59, 900_000),
            datetime(2024, 3, 10, 2, 59, 1, 100_000),
        )
    ]
    expression = F.struct(
        clock.to_whole_seconds(clock.elapsed("a", "b")), clock.period_start("b", 5)
    )
    [result] = evaluate_expression(
        spark, expression, timestamps, a="timestamp_ntz", b="timestamp_ntz"
    )
    assert tuple(result) == (3541, datetime(2024, 3, 10, 2, 55))


def test_alarm_labels_follow_priority_order(spark):
    cases = {
        (True, True, True): "CRÍTICO: Bajo Combustible & Exceso de Velocidad",
        (True, None, True): "ALERTA: Bajo Combustible (<15%)",
        (False, True, True): "PELIGRO: Exceso de Velocidad (>80 km/h)",
        (None, False, True): "ALERTA: Pérdida de Señal GPS",
        (None, None, None): "Operación Normal",
    }
    column_types = {
        f"has_{name}_alarm": "boolean"
        for name in ("low_fuel", "overspeed", "no_signal")
    }
    assert evaluate_expression(
        spark, status.alarm_status_details(), cases, **column_types
    ) == list(cases.values())
