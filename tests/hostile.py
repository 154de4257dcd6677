"""Generate a small synthetic test dataset that is far dirtier than real data.

Values are sampled from short lists so that ties, duplicates and boundary values are frequent.
The data includes NaN, infinities, empty strings, coordinates at a pole and the 180th meridian,
a daylight-saving gap and a heavy skew toward one vehicle.
"""

import json
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from odograph import schemas
from odograph.functions.faults import REJECTION_REASONS
from tests.samples import create_arrow_table, make_uuid

TABLE_TYPES = {
    "telemetry_raw": schemas.FEED_TYPES,
    "telemetry_csv": schemas.LINE_TYPES,
    "tracker_messages": schemas.MESSAGE_TYPES,
    "route_requests": schemas.ROUTE_REQUEST_TYPES,
    "fuel_reviews": schemas.FUEL_REVIEW_TYPES,
    **{spec.name: spec.types for spec in schemas.STORED_TABLES},
}

_VEHICLES = ["VEH_0003"] * 5 + [
    "veh_0003",
    "VEH_0003 ",
    "VEH_ñ",
    "VEH_🚌",
    "VEH_Ａ",
    "",
]
_COORDINATES = [(0.0, 0.0), (4.6005, -74.1005), (-27.3, 179.9995), (89.9995, 10.0)]
_BASE_TIMES = [
    datetime(2004, 7, 7, 12),
    *(datetime(2024, 3, day, 23, 30) for day in (1, 3, 4, 5)),
    datetime(2024, 3, 10, 1, 45),
]
_NULL_AND_NON_FINITE = [None, math.nan, math.inf, -math.inf]
_INVALID_VALUES = {
    "tracking_id": [None, "", "not-a-uuid", "x" * 256],
    "vehicle_id": [None, "V" * 51],
    "company_id": [None, "C" * 51],
    "route_id": ['a, "b"', " padded ", "ñ" * 50, "r" * 300],
    "event_time": [None, datetime(1950, 1, 1), datetime(2030, 1, 1)],
    "received_at": [None],
    "latitude": [*_NULL_AND_NON_FINITE, 90.0, -90.0000001],
    "longitude": [*_NULL_AND_NON_FINITE, 180.0, -180.0, 999.0],
    "speed": [*_NULL_AND_NON_FINITE, 150.001, -999.994, -999.995],
    "fuel_level": [*_NULL_AND_NON_FINITE, 999.995, 100.001],
    "battery_level": [*_NULL_AND_NON_FINITE, 999.99],
    "odometer_km": [*_NULL_AND_NON_FINITE, 9999999999.995],
    "event_type": [None, "", "MORE_THAN_TEN"],
}


def _make_valid_event(rng: random.Random, event_id: int) -> dict:
    offset_seconds = 60 * rng.randrange(60) + rng.choice([0, 0, 0, 0.000001, 59.5])
    event_time = rng.choice(_BASE_TIMES) + timedelta(seconds=offset_seconds)
    delay = rng.choice([0, 2, 2, 300, 300.000001, 900.5, 90_000])
    latitude, longitude = rng.choice(_COORDINATES)
    max_jitter = rng.choice([2, 2, 6, 16])
    lat_offset, lon_offset = (
        rng.randint(-max_jitter, max_jitter) * 0.0005 for _ in range(2)
    )
    return {
        "tracking_id": make_uuid(event_id),
        "vehicle_id": (
            rng.choice(_VEHICLES) if rng.random() < 0.9 else f"RARE_{rng.randrange(30)}"
        ),
        "company_id": "CO_1" if rng.random() < 0.97 else rng.choice(["co_1", "CO_1 "]),
        "route_id": rng.choice([None, "R1", "R2", ""]),
        "driver_id": rng.choice(["D1"] * 12 + [None, "", "d1", "Dé"]),
        "event_time": event_time,
        "received_at": event_time + timedelta(seconds=delay),
        "latitude": round(min(latitude + lat_offset, 90), 7),
        "longitude": round((longitude + lon_offset + 180) % 360 - 180, 7),
        "speed": rng.choice(
            [0.0] * 6 + [-1.5, 1.0, 1.01, 1.005, 80.0, 80.004, 80.005, 95, 150]
        ),
        "fuel_level": rng.choice(
            [None, 14.995, 15.0, 16.995, 17.0, 18.2, 20.0, 22.005]
        ),
        "battery_level": rng.choice([None, 10.0, 88.8]),
        "odometer_km": rng.choice([0.0, 100.0, 100.004, 100.005, 2500.5]),
        "passenger_count": rng.choice([None, 0, 12]),
        "event_type": rng.choice(["PING", "PING", "STOP", "PANIC"]),
    }


def _make_dirty_events(rng: random.Random, count: int, start_id: int) -> list[dict]:
    events = []
    for event_id in range(start_id, start_id + count):
        row = _make_valid_event(rng, event_id)
        random_value = rng.random()
        if events and random_value < 0.08:
            row = {
                **rng.choice(events),
                rng.choice(["speed", "battery_level"]): row["speed"],
            }
        elif events and random_value < 0.16:
            existing_id = rng.choice(events)["tracking_id"]
            row["tracking_id"] = existing_id and rng.choice(
                [existing_id, existing_id.upper()]
            )
        while rng.random() < 0.25:
            column = rng.choice(list(_INVALID_VALUES))
            row[column] = rng.choice(_INVALID_VALUES[column])
        events.append(row)
    return events


def _make_csv_lines(rng: random.Random) -> list[dict]:
    columns = list(schemas.EVENT_COLUMNS)
    headers = {
        "a": columns,
        "a.b": [*reversed(columns), "firmware", "speed"],
        "é +%.csv": [name for name in columns if name != "battery_level"],
    }
    dirty_values = [
        "n/a",
        "12,5",
        " 1",
        "1e2",
        "12.0",
        "+.5",
        "2024-02-30 10:00:00",
        '"open',
        'a"b',
        '""',
    ]

    def format_field(value: object) -> str:
        if rng.random() < 0.01:
            return rng.choice(dirty_values)
        text = "" if value is None else str(value)
        return (
            '"' + text.replace('"', '""') + '"'
            if '"' in text or rng.random() < 0.05
            else text
        )

    lines = [{"file_name": "only_header", "line_no": 1, "line_text": ",".join(columns)}]
    for index, (name, header) in enumerate(headers.items()):
        events = _make_dirty_events(rng, 70, 60 * index)
        body = [
            ",".join(format_field(row.get(column, 7)) for column in header)
            for row in events
        ]
        texts = [
            ",".join(header),
            *body,
            "",
            ",".join(header),
            body[0][:40],
            body[1] + ",x",
        ]
        lines += [
            {"file_name": name, "line_no": n, "line_text": t}
            for n, t in enumerate(texts, 1)
        ]
    return rng.sample(lines, len(lines))


def _make_messages(rng: random.Random) -> list[dict]:
    type_mismatches = [
        {"speed": "30"},
        {"passenger_count": 1.5},
        {"vehicle_id": 7},
        {"event_time": "now"},
    ]
    messages = []
    for message_id, row in enumerate(_make_dirty_events(rng, 250, 5000)):
        broker_time = row.pop("received_at") or _BASE_TIMES[1]
        fields = {
            k: v for k, v in row.items() if not isinstance(v, float) or math.isfinite(v)
        }
        fields |= rng.choice(
            [{}] * 30 + [{"diag": {"speed": [1]}}] * 5 + type_mismatches
        )
        valid_json = json.dumps(fields, default=str)
        payload = rng.choice(
            [valid_json] * 50
            + [None, "", "[]", "null", valid_json[:-1], valid_json + " }"]
        )
        message = dict(
            zip(schemas.MESSAGE_TYPES, (message_id, "fleet/gps", broker_time, payload))
        )
        messages += [message] * rng.choice([1, 1, 1, 3])
    return rng.sample(messages, len(messages))


def _make_stored_tables(rng: random.Random) -> dict[str, list[dict]]:
    load_times = [None, datetime(2024, 3, 4, 2), datetime(2024, 3, 6, 2)]
    flags = [None, False, False, True]
    history = [
        _make_valid_event(rng, event_id)
        | {
            "distance_diff_km": rng.choice(
                [None, 0, 0.0001, 0.5, 1.2345, 2.5, 2.5001, 300]
            ),
            "time_diff_seconds": rng.choice([None, 0, 60]),
            "is_odometer_reset": rng.choice(flags),
            "processed_at": rng.choice(load_times),
        }
        for event_id in rng.sample(range(1000), 1000)
    ]
    for row in history[:12]:
        row["latitude"] = 95
    fleet = {
        row["vehicle_id"]: row
        | {name: rng.choice(flags) for name in schemas.FLEET.defaults}
        | {"operational_state": rng.choice(["en ruta", "detenido"])}
        | {"updated_at": rng.choice(load_times)}
        for row in [*history[300::-1], history[20] | {"vehicle_id": "RETIRED"}]
    }
    daily = {
        (row["vehicle_id"], day): row
        | {name: rng.choice([0, 2, 80, 150]) for name in schemas.DAILY_MEASURES}
        | {"operational_date": day, "updated_at": rng.choice(load_times)}
        for row in history[:250]
        for day in [row["event_time"].date() - timedelta(days=rng.choice([0, 0, 0, 7]))]
    }
    quarantine = [
        {name: value if value is None else str(value) for name, value in row.items()}
        | {"id": 3 * index, "quarantined_at": rng.choice(load_times)}
        | {
            "error_reason": rng.choice(
                [REJECTION_REASONS["D"]] * 4 + [REJECTION_REASONS["A"]]
            )
        }
        for index, row in enumerate(_make_dirty_events(rng, 150, 950))
    ]
    table_rows = (quarantine, history, list(fleet.values()), list(daily.values()))
    return {spec.name: rows for spec, rows in zip(schemas.STORED_TABLES, table_rows)}


def tables(seed: int) -> dict[str, list[dict]]:
    """Generate the rows of every table in the dataset, keyed by table name."""
    rng = random.Random(seed)
    feed = [
        row | {"ingest_seq": 2 * index, "file_date": date(2024, 3, 6 + index // 300)}
        for index, row in enumerate(_make_dirty_events(rng, 900, 940))
    ]
    times = [None, datetime(1900, 1, 1), datetime(9999, 12, 31)]
    times += [_make_valid_event(rng, 0)["event_time"] for _ in range(20)]
    requests = [
        {
            "request_id": request_id,
            "vehicle_id": rng.choice([*_VEHICLES, None, "UNKNOWN"]),
        }
        | {"from_time": rng.choice(times), "to_time": rng.choice(times)}
        for request_id in range(60)
    ]
    reviews = [
        {"review_id": review_id, "tracking_id": make_uuid(rng.randrange(900, 1020))}
        | {
            "reviewed_at": rng.choice(_BASE_TIMES),
            "is_theft": rng.choice([None, True, False]),
        }
        for review_id in range(150)
    ]
    return {
        "telemetry_raw": feed,
        "telemetry_csv": _make_csv_lines(rng),
        "tracker_messages": _make_messages(rng),
        "route_requests": requests,
        "fuel_reviews": reviews,
        **_make_stored_tables(rng),
    }


def write_dataset(output_dir: Path, rows_by_table: dict[str, list[dict]]) -> str:
    """Write each table as Parquet. Tables missing from `rows_by_table` are written empty."""
    for name, types in TABLE_TYPES.items():
        pq.write_table(
            create_arrow_table(rows_by_table.get(name, []), types),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
