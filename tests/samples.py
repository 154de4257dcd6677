"""Small hand-written test datasets and builders. All vehicles, people and IDs are fictional."""

import csv
import re
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from odograph.schemas import EVENT_COLUMNS, EVENT_TYPES, HISTORY, to_ddl

START_TIME = datetime(2024, 3, 4, 8)
LOAD_TIME = datetime(2024, 3, 6, 2)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def _to_arrow_array(values: list, data_type: str) -> pa.Array:
    if data_type in _ARROW_TYPES:
        return pa.array(values, _ARROW_TYPES[data_type])
    precision, scale = map(int, re.findall(r"\d+", data_type))
    quantum = Decimal(10) ** -scale
    decimals = [
        v if v is None else Decimal(str(v)).quantize(quantum, ROUND_HALF_UP)
        for v in values
    ]
    return pa.array(decimals, pa.decimal128(precision, scale))


def create_arrow_table(
    rows: Sequence[Mapping], column_types: Mapping[str, str]
) -> pa.Table:
    """Build an Arrow table from rows and Spark SQL type names. Missing values become null."""
    columns = {name: [row.get(name) for row in rows] for name in column_types}
    return pa.table(
        {
            name: _to_arrow_array(columns[name], data_type)
            for name, data_type in column_types.items()
        }
    )


def create_df(
    spark: SparkSession, rows: Sequence[Mapping], column_types: Mapping[str, str]
) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(rows, column_types), to_ddl(column_types)
    )


def make_uuid(number: int) -> str:
    return f"abcdef00-0000-4000-8000-{number:012d}"


def ids(rows: DataFrame | Iterable) -> list[int]:
    """Return the sorted numbers that `make_uuid` encoded in the rows' tracking IDs."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(int(row["tracking_id"][-12:]) for row in rows)


def event(
    number: int, minute: float | None = None, delay: float = 0.1, **changes
) -> dict:
    """Build a valid event `minute` minutes after `START_TIME`, received `delay` minutes later."""
    event_time = START_TIME + timedelta(minutes=number if minute is None else minute)
    return {
        "tracking_id": make_uuid(number),
        "vehicle_id": "V1",
        "company_id": "C1",
        "driver_id": "D1",
        "event_time": event_time,
        "received_at": event_time + timedelta(minutes=delay),
        "latitude": 4.6,
        "longitude": -74.1,
        "speed": 30.0,
        "fuel_level": 50.0,
        "odometer_km": 100.0,
        "event_type": "PING",
        **changes,
    }


def feed(spark: SparkSession, events: Sequence[Mapping]) -> DataFrame:
    """Create a raw batch DataFrame, assigning `ingest_seq` in input order."""
    rows = [{"ingest_seq": index, **row} for index, row in enumerate(events)]
    return create_df(spark, rows, {"ingest_seq": "bigint", **EVENT_TYPES})


def history(spark: SparkSession, events: Sequence[Mapping]) -> DataFrame:
    """Create a DataFrame of events with the history table schema."""
    return create_df(spark, events, HISTORY.types)


def write_csv(
    path: Path, events: Sequence[Mapping], columns: Sequence[str] = EVENT_COLUMNS
) -> str:
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file, quoting=csv.QUOTE_STRINGS, lineterminator="\n")
        writer.writerow(columns)
        writer.writerows([row.get(name) for name in columns] for row in events)
    return str(path)


_VEHICLE_2_FIELDS = {
    "vehicle_id": "V2",
    "company_id": "C2",
    "latitude": 90,
    "longitude": 180,
}
_VEHICLE_3_FIELDS = {"vehicle_id": "V3", "company_id": "C2"}
_MIDNIGHT_OFFSET_MINUTES = 16 * 60

# Events 1 to 6 have boundary values and pass validation. Events 7 to 12 are rejected.
BOUNDARY_EVENTS = [
    event(1, 0, speed=0),
    event(
        2,
        1,
        delay=5,
        driver_id="D2",
        latitude=4.61,
        speed=80,
        fuel_level=49,
        odometer_km=101,
    ),
    event(
        3,
        _MIDNIGHT_OFFSET_MINUTES - 0.5 / 60,
        10,
        latitude=4.62,
        speed=150,
        fuel_level=60,
        odometer_km=5,
    ),
    event(
        4,
        _MIDNIGHT_OFFSET_MINUTES + 1.1 / 60,
        0,
        latitude=4.64,
        speed=81,
        fuel_level=14.99,
        odometer_km=7,
    ),
    event(5, 60, **_VEHICLE_2_FIELDS, driver_id="D3", speed=-5, fuel_level=20),
    event(6, 61, **_VEHICLE_2_FIELDS, driver_id=None, speed=-1, fuel_level=15),
    event(7, vehicle_id=None, speed=200),
    event(8, **_VEHICLE_3_FIELDS, latitude=90.000001, speed=200),
    event(9, **_VEHICLE_3_FIELDS, speed=150.01),
    event(10, **_VEHICLE_3_FIELDS),
    event(10, **_VEHICLE_3_FIELDS, speed=31),
    event(11, delay=-1 / 60, **_VEHICLE_3_FIELDS),
    event(12, **_VEHICLE_3_FIELDS, speed=200),
    event(12, 13, **_VEHICLE_3_FIELDS),
]
