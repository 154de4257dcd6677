"""Date and time arithmetic on timezone-naive timestamps.

These helpers only subtract timestamps or extract their fields. Spark's `timestampdiff`,
`unix_timestamp` and `date_trunc` depend on the session time zone and shift with daylight saving.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from odograph.thresholds import LATE_MINUTES

# Options for Spark's JSON functions, which truncate timestamps to milliseconds by default.
JSON_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching the timestamps in the tables."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal, since `lit` would apply the system time zone."""
    return F.expr(f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'")


def minutes_interval(minutes: int) -> Column:
    """Return an interval literal of the given number of minutes."""
    return F.expr(f"INTERVAL {minutes:d} MINUTES")


def elapsed(start_col: str, end_col: str) -> Column:
    """Return the interval from `start_col` to `end_col`."""
    return F.col(end_col) - F.col(start_col)


def to_decimal_seconds(interval: Column) -> Column:
    """Convert an interval to decimal seconds with microsecond precision."""
    return interval.cast("decimal(18,6)")


def to_whole_seconds(interval: Column) -> Column:
    """Truncate an interval to whole seconds."""
    return interval.cast("bigint")


def arrival_delay() -> Column:
    """Return the interval from `event_time` to `received_at`."""
    return elapsed("event_time", "received_at")


def is_late(limit_minutes: int = LATE_MINUTES) -> Column:
    """Check whether the arrival delay is strictly greater than `limit_minutes`."""
    return arrival_delay() > minutes_interval(limit_minutes)


def time_since_previous() -> Column:
    """Return the interval from the event in the `previous` struct to the current event."""
    return elapsed("previous.event_time", "event_time")


def date_of(timestamp_col: str) -> Column:
    """Return the calendar date of a timestamp column."""
    return F.col(timestamp_col).cast("date")


def start_of_day(timestamp_col: str) -> Column:
    """Truncate a timestamp column to midnight."""
    return date_of(timestamp_col).cast("timestamp_ntz")


def period_start(timestamp_col: str, length_minutes: int) -> Column:
    """Floor a timestamp column to the start of its time bucket. `length_minutes` must divide 60."""
    start_minute = F.minute(timestamp_col) - F.minute(timestamp_col) % length_minutes
    return start_of_day(timestamp_col) + F.make_dt_interval(
        hours=F.hour(timestamp_col), mins=start_minute
    )
