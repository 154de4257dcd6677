"""Tests that daily means and differences match exact rational arithmetic for finite readings."""

import math
import random
from fractions import Fraction

from pyspark.sql import functions as F

from odograph.operators.metrics import compute_daily_metrics
from tests.samples import event, feed


def compute_metrics(spark, groups):
    """Return the mean and the first-minus-last difference for each group of readings."""
    events = [
        event(
            number, vehicle_id=f"{vehicle_index:04d}", speed=reading, fuel_level=reading
        )
        for vehicle_index, readings in enumerate(groups)
        for number, reading in enumerate(readings)
    ]
    daily_metrics_df = compute_daily_metrics(
        feed(spark, events).withColumn("distance_diff_km", F.lit(0.0))
    )
    rows = daily_metrics_df.orderBy("vehicle_id").collect()
    return [(row.avg_speed_kmh, row.estimated_fuel_consumption_pct) for row in rows]


def round_half_up(value):
    return math.copysign(
        Fraction(math.floor(abs(value) * 100 + Fraction(1, 2)), 100), value
    )


def test_metrics_match_hand_calculated_values(spark):
    cases = {
        (1.0, 1.01): (1.01, -0.01),
        (-1.0, None, -1.01): (-1.01, 0.01),
        (-100000002.02, 1.01): (-50000000.51, -100000003.03),
        (0.01, -1e-20): (0.0, 0.01),
        (0.005, 5e-324): (0.0, 0.0),
        (1e300, 0.015, -1e300): (0.01, 2e300),
        (1e300,): (1e300, 0.0),
        (1, math.inf): (None, None),
        (2, math.nan, 1): (None, 1.0),
        (None,): (None, None),
    }
    assert compute_metrics(spark, cases) == list(cases.values())


def test_metrics_are_exact_across_magnitudes(spark):
    rng = random.Random(0)

    def generate_reading():
        significand = rng.choice(
            [5, 15, 101, rng.randrange(10**7), rng.randrange(10**14)]
        )
        return float(
            f"{rng.choice('+-')}{significand}e{rng.choice([-3] * 6 + [-2, 1, -14, -30, 250])}"
        )

    groups = [
        [generate_reading() for _ in range(rng.randint(1, 4))] for _ in range(600)
    ]
    exact_groups = [
        [Fraction(repr(value)) for value in readings] for readings in groups
    ]
    expected = [
        (
            round_half_up(sum(values) / len(values)),
            round_half_up(values[0] - values[-1]),
        )
        for values in exact_groups
    ]
    assert compute_metrics(spark, groups) == expected
