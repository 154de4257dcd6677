"""Schemas of the event feed, and the specifications of the four stored tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

EVENT_TYPES = {
    "tracking_id": "string",
    "vehicle_id": "string",
    "company_id": "string",
    "route_id": "string",
    "driver_id": "string",
    "event_time": "timestamp_ntz",
    "received_at": "timestamp_ntz",
    "latitude": "double",
    "longitude": "double",
    "speed": "double",
    "fuel_level": "double",
    "battery_level": "double",
    "odometer_km": "double",
    "passenger_count": "int",
    "event_type": "string",
}
EVENT_COLUMNS = tuple(EVENT_TYPES)
SENSOR_COLUMNS = ("speed", "fuel_level", "battery_level", "odometer_km")

# `ingest_seq` defines the ingestion order and can be any unique, sortable value.
FEED_COLUMNS = ("ingest_seq", *EVENT_COLUMNS)
FEED_TYPES = {"ingest_seq": "bigint", "file_date": "date", **EVENT_TYPES}

# Rows that match on these columns are duplicates of the same event.
DEDUP_KEY = ("tracking_id", "vehicle_id", "event_time", "event_type")

LINE_TYPES = {"file_name": "string", "line_no": "bigint", "line_text": "string"}
MESSAGE_TYPES = {
    "message_id": "bigint",
    "topic": "string",
    "broker_time": "timestamp_ntz",
    "payload": "string",
}
ROUTE_REQUEST_TYPES = {
    "request_id": "bigint",
    "vehicle_id": "string",
    "from_time": "timestamp_ntz",
    "to_time": "timestamp_ntz",
}
FUEL_REVIEW_TYPES = {
    "review_id": "bigint",
    "tracking_id": "string",
    "reviewed_at": "timestamp_ntz",
    "is_theft": "boolean",
}


def to_ddl(types: Mapping[str, str]) -> str:
    """Convert column types to a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in types.items())


@dataclass(frozen=True)
class PartitionLayout:
    """A table's physical layout: partitioned by `date`, with each file sorted by `order`.

    If `date` is not a table column, it is derived from the timestamp column `date_of`. With
    `buckets`, each date partition is also hash-bucketed by the first column of `order`, so that
    updates rewrite less data.
    """

    date: str | None = None
    date_of: str | None = None
    order: Sequence[str] = ()
    buckets: int = 0


# Optimized for lookups by vehicle and time, in place of a database index.
BY_EVENT_DATE = PartitionLayout(
    "event_date", "event_time", ("vehicle_id", "event_time", "tracking_id")
)
BY_RECEIPT_DATE = PartitionLayout(
    "receipt_date", "received_at", ("vehicle_id", "event_time")
)
BY_OPERATIONAL_DATE = PartitionLayout("operational_date", order=("vehicle_id",))
BY_VEHICLE = PartitionLayout(order=("vehicle_id",))


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and constraints. Parquet enforces none, so loads validate before writing."""

    name: str
    types: Mapping[str, str]
    key: tuple[str, ...]
    load_time_column: str
    append_only: bool
    layout: PartitionLayout = PartitionLayout()
    required: tuple[str, ...] = ()
    uuids: tuple[str, ...] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    defaults: Mapping[str, int | bool] = field(default_factory=dict)


QUARANTINE = TableSpec(
    name="quarantine_events",
    types={
        "id": "bigint",
        **dict.fromkeys(EVENT_COLUMNS, "string"),
        "error_reason": "string",
        "quarantined_at": "timestamp_ntz",
    },
    key=("id",),
    load_time_column="quarantined_at",
    append_only=True,
    required=("id", "error_reason"),
    max_lengths={name: 255 for name, dtype in EVENT_TYPES.items() if dtype == "string"},
)

HISTORY = TableSpec(
    name="telemetry_history",
    types={
        **EVENT_TYPES,
        "latitude": "decimal(9,6)",
        "longitude": "decimal(9,6)",
        "speed": "decimal(5,2)",
        "fuel_level": "decimal(5,2)",
        "battery_level": "decimal(5,2)",
        "odometer_km": "decimal(12,2)",
        "distance_diff_km": "decimal(10,4)",
        "time_diff_seconds": "int",
        "is_odometer_reset": "boolean",
        "processed_at": "timestamp_ntz",
    },
    key=("tracking_id",),
    load_time_column="processed_at",
    append_only=True,
    layout=BY_EVENT_DATE,
    required=(
        "tracking_id",
        "vehicle_id",
        "company_id",
        "event_time",
        "received_at",
        "latitude",
        "longitude",
        "speed",
        "odometer_km",
        "event_type",
    ),
    uuids=("tracking_id",),
    max_lengths={
        "vehicle_id": 50,
        "company_id": 50,
        "route_id": 50,
        "driver_id": 50,
        "event_type": 10,
    },
    defaults={
        "distance_diff_km": 0,
        "time_diff_seconds": 0,
        "is_odometer_reset": False,
    },
)

FLEET = TableSpec(
    name="fleet_current_state",
    types={
        "vehicle_id": "string",
        "tracking_id": "string",
        "event_time": "timestamp_ntz",
        "latitude": "decimal(9,6)",
        "longitude": "decimal(9,6)",
        "operational_state": "string",
        "driver_id": "string",
        "fuel_level": "decimal(5,2)",
        "odometer_km": "decimal(12,2)",
        "has_low_fuel_alarm": "boolean",
        "has_overspeed_alarm": "boolean",
        "has_no_signal_alarm": "boolean",
        "updated_at": "timestamp_ntz",
    },
    key=("vehicle_id",),
    load_time_column="updated_at",
    append_only=False,
    layout=BY_VEHICLE,
    required=(
        "vehicle_id",
        "tracking_id",
        "event_time",
        "latitude",
        "longitude",
        "operational_state",
        "odometer_km",
    ),
    uuids=("tracking_id",),
    max_lengths={"vehicle_id": 50, "operational_state": 20, "driver_id": 50},
    defaults={
        "has_low_fuel_alarm": False,
        "has_overspeed_alarm": False,
        "has_no_signal_alarm": False,
    },
)

DAILY_MEASURES = (
    "total_distance_km",
    "avg_speed_kmh",
    "max_speed_kmh",
    "estimated_fuel_consumption_pct",
    "overspeed_events_count",
)

DAILY = TableSpec(
    name="daily_operational_metrics",
    types={
        "vehicle_id": "string",
        "company_id": "string",
        "operational_date": "date",
        "total_distance_km": "decimal(12,2)",
        "avg_speed_kmh": "decimal(5,2)",
        "max_speed_kmh": "decimal(5,2)",
        "estimated_fuel_consumption_pct": "decimal(5,2)",
        "overspeed_events_count": "int",
        "updated_at": "timestamp_ntz",
    },
    key=("vehicle_id", "operational_date"),
    load_time_column="updated_at",
    append_only=False,
    layout=BY_OPERATIONAL_DATE,
    required=("vehicle_id", "company_id", "operational_date", *DAILY_MEASURES),
    max_lengths={"vehicle_id": 50, "company_id": 50},
    defaults=dict.fromkeys(DAILY_MEASURES, 0),
)

STORED_TABLES = (QUARANTINE, HISTORY, FLEET, DAILY)
