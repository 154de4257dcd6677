"""Boundary-value tests for the driving, fuel and report rules, with hand-calculated results."""

import math
from datetime import date, timedelta
from decimal import Decimal

import pytest

from odograph.operators import driving, fuel, profiling, reports
from odograph.schemas import DAILY, ROUTE_REQUEST_TYPES
from tests.comparison import assert_same_rows
from tests.samples import START_TIME, event, feed, create_df, history, ids, make_uuid

DAY, NEXT_DAY = date(2024, 3, 4), date(2024, 3, 5)
MIDNIGHT_OFFSET_MINUTES = 16 * 60
MICROSECOND_IN_MINUTES = 1e-6 / 60
KM_PER_DEGREE = 6371 * math.pi / 180


def timestamp_at(minute):
    return START_TIME + timedelta(minutes=minute)


def create_series_df(spark, column, values_by_minute, **overrides):
    rows = [
        event(number, minute, **{column: value}, **overrides)
        for number, (minute, value) in enumerate(values_by_minute)
    ]
    return history(spark, rows[::-1])


def assert_columns_equal(result_df, columns, expected):
    assert_same_rows(result_df.select(columns.split()).collect(), expected)


def test_handovers_skip_null_drivers_break_ties_by_id_and_reset_at_midnight(spark):
    drivers = [
        (0, "A"),
        (1, None),
        (2, "B"),
        (2, "A"),
        (MIDNIGHT_OFFSET_MINUTES, "B"),
        (MIDNIGHT_OFFSET_MINUTES + 1, "A"),
    ]
    handovers_df = driving.find_driver_handovers(
        create_series_df(spark, "driver_id", drivers)
    )
    assert_same_rows(
        handovers_df.collect(), [("V1", DAY, 2, 2, timestamp_at(2), timestamp_at(2))]
    )


def test_gap_of_exactly_thirty_minutes_does_not_split_shift(spark):
    drivers = [
        (0, "A"),
        (30, "A"),
        (60 + MICROSECOND_IN_MINUTES, "A"),
        (61, None),
        (62, "A"),
        (63, "B"),
    ]
    shifts_df = driving.sessionize_driver_shifts(
        create_series_df(spark, "driver_id", drivers)
    )
    assert_columns_equal(
        shifts_df,
        "first_tracking_id events",
        [(make_uuid(0), 2), (make_uuid(2), 2), (make_uuid(5), 1)],
    )


def test_adjacent_shifts_do_not_overlap(spark):
    shift_intervals = {"V1": (0, 20), "V2": (20, 30), "V3": (0, 5), "V4": (3, 3)}
    rows = [
        (vehicle, minute)
        for vehicle, interval in shift_intervals.items()
        for minute in interval
    ]
    events = [
        event(n, minute, vehicle_id=vehicle) for n, (vehicle, minute) in enumerate(rows)
    ]
    overlaps_df = driving.find_driver_overlaps(
        driving.sessionize_driver_shifts(history(spark, events))
    )
    assert_same_rows(
        overlaps_df.collect(),
        [("D1", "V1", "V3", timestamp_at(0), timestamp_at(5), 300)],
    )


def test_overspeed_episode_requires_speed_above_80_and_gaps_of_at_most_five_minutes(
    spark,
):
    speeds = [
        (0, 80.01),
        (5, 90),
        (10 + MICROSECOND_IN_MINUTES, 95),
        (11, 80),
        (12, 81),
    ]
    episodes_df = driving.detect_overspeed_episodes(
        create_series_df(spark, "speed", speeds)
    )
    assert_columns_equal(episodes_df, "events max_speed", [(2, 90), (1, 95), (1, 81)])


def test_operating_time_is_split_at_midnight(spark):
    minutes = [
        MIDNIGHT_OFFSET_MINUTES - 2,
        MIDNIGHT_OFFSET_MINUTES + 3,
        MIDNIGHT_OFFSET_MINUTES + 4,
        MIDNIGHT_OFFSET_MINUTES + 9 + MICROSECOND_IN_MINUTES,
    ]
    operating_time_df = driving.compute_daily_operating_time(
        create_series_df(spark, "speed", zip(minutes, (60, 0, 10, 10)))
    )
    assert_same_rows(
        operating_time_df.collect(),
        [("V1", DAY, 120, 0, 60), ("V1", NEXT_DAY, 180, 60, 60)],
    )


def test_gps_jump_requires_min_distance_and_either_excess_speed_or_zero_elapsed_time(
    spark,
):
    latitudes = [(0, 0), (0, 0.004), (0, 0.009), (1, 0.031), (2, 0.054)]
    jumps_df = driving.detect_gps_jumps(create_series_df(spark, "latitude", latitudes))
    expected = [(make_uuid(2), None), (make_uuid(4), 0.023 * KM_PER_DEGREE * 60)]
    assert_columns_equal(jumps_df, "tracking_id implied_speed_kmh", expected)


def test_odometer_distance_excludes_resets_and_accumulates_across_days(spark):
    readings = [(0, 100), (1, 103), (2, 1), (3, 1), (MIDNIGHT_OFFSET_MINUTES, 5)]
    mileage_df = driving.compare_odometer_to_gps(
        create_series_df(spark, "odometer_km", readings)
    )
    assert_columns_equal(
        mileage_df,
        "resets odometer_distance_km running_odometer_km",
        [(1, 3, 3), (0, 4, 7)],
    )


def test_segment_uses_route_hour_and_passenger_count_of_its_start_event(spark):
    readings = [
        (58, 0, 10),
        (59, 0.01, -1),
        (64, 0.02, 4),
        (69 + MICROSECOND_IN_MINUTES, 0.03, 4),
        (70, 1, 4),
    ]
    events = [
        event(n, minute, latitude=latitude, passenger_count=passengers, route_id="R")
        for n, (minute, latitude, passengers) in enumerate(readings)
    ]
    segment_km = 0.01 * KM_PER_DEGREE
    ridership_df = driving.compute_route_ridership(history(spark, events))
    assert_same_rows(
        ridership_df.collect(),
        [("R", 8, 1, 2 * segment_km, 20 * segment_km, 10 * segment_km, 10, 10)],
    )


def test_refill_threshold_is_inclusive(spark):
    fuel_levels = [
        (0, 50),
        (1, 40),
        (2, None),
        (3, 45),
        (4, 49.99),
        (5, 30),
        (MIDNIGHT_OFFSET_MINUTES, 90),
    ]
    fuel_use_df = fuel.compute_daily_fuel_use(
        create_series_df(spark, "fuel_level", fuel_levels), refill_pct=5
    )
    assert_same_rows(
        fuel_use_df.collect(), [("V1", DAY, 5, 1, 5, 25), ("V1", NEXT_DAY, 1, 0, 0, 0)]
    )


def test_stationary_fuel_drop_requires_two_percentage_points_within_five_minutes(spark):
    fuel_levels = [
        (0, 50),
        (5, 48),
        (6, 46.01),
        (11 + MICROSECOND_IN_MINUTES, 30),
        (12, 30),
    ]
    [drop] = fuel.detect_stationary_fuel_drops(
        create_series_df(spark, "fuel_level", fuel_levels, speed=0)
    ).collect()
    assert (drop.tracking_id, drop.fuel_drop, drop.usual_drop) == (
        make_uuid(1),
        2,
        Decimal("1.99"),
    )
    assert drop.z_score == pytest.approx(0.67 / math.sqrt(1.3267))


def test_tracker_health_does_not_flag_boundary_values(spark):
    rows = [
        event(1, 5, delay=5, speed=150, latitude=90),
        event(2, 5, delay=0, speed=0),
        event(2, 4, delay=5 + MICROSECOND_IN_MINUTES, speed=-0.01),
        event(3, event_time=None, longitude=180.01),
        event(4, 4, delay=-MICROSECOND_IN_MINUTES),
        event(5, vehicle_id=None),
    ]
    health_df = profiling.compute_tracker_health(feed(spark, rows))
    assert_same_rows(health_df.collect(), [("V1", 5, 1, 1, 1, 1, 1, 1, 1)])


def test_as_of_position_is_latest_event_at_or_before_request_time(spark):
    events_df = history(spark, [event(2, 0, delay=1), event(1, 0), event(3, 2)])
    requests = [
        {"request_id": number, "vehicle_id": "V1", "from_time": timestamp_at(minute)}
        for number, minute in enumerate(
            [-MICROSECOND_IN_MINUTES, 0, 1, 2 - MICROSECOND_IN_MINUTES]
        )
    ]
    positions_df = reports.get_positions_as_of(
        create_df(spark, requests, ROUTE_REQUEST_TYPES), events_df
    )
    expected = [(0, None, None), (1, 0, False), (2, 60, True), (3, 119, True)]
    assert_columns_equal(positions_df, "request_id age_seconds was_received", expected)
    assert ids(positions_df.where("request_id > 0")) == [2, 2, 2]


def test_rollup_counts_distinct_vehicles(spark):
    columns = ("vehicle_id", "company_id", "operational_date", "total_distance_km")
    daily_values = [
        ("V1", "C1", DAY, 10),
        ("V1", "C2", NEXT_DAY, 0),
        ("V2", "C1", NEXT_DAY, 40),
    ]
    rows = [
        dict(zip(columns, values), overspeed_events_count=1) for values in daily_values
    ]
    rollup_df = reports.company_daily_rollup(create_df(spark, rows, DAILY.types))
    expected = [("all", 2, 6.0), ("company", 2, 4.0), ("company", 1, None)]
    expected += [("day", 1, 10.0), ("day", 2, 5.0)]
    assert_columns_equal(
        rollup_df.where("grain != 'company_day'"),
        "grain vehicles overspeed_per_100_km",
        expected,
    )
