"""Row-level data quality rules for telemetry events."""

from collections.abc import Iterable
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from odograph.thresholds import MAX_SPEED_KMH

# Rejection reasons by rule code, as they are stored in the quarantine table.
REJECTION_REASONS = {
    "A": "Missing required fields",
    "B": "Invalid GPS coordinates",
    "C": "Impossible speed (>150 km/h)",
    "D": "Duplicate event",
    "E": "Event time > received_at",
}
DUPLICATE_RULE_CODE = "D"
REQUIRED_FIELDS = ("vehicle_id", "event_time", "latitude", "longitude")


class QualityRule(NamedTuple):
    """A data quality rule. The lowest failing code sets the reason; a null condition passes."""

    code: str
    reason: str
    fails: Column


def is_incomplete() -> Column:
    """Check whether the vehicle ID, event time or either coordinate is null."""
    return reduce(or_, map(F.isnull, REQUIRED_FIELDS))


def is_off_globe() -> Column:
    """Check whether either coordinate is out of range or NaN, even if the other is null."""
    return (F.abs("latitude") > 90) | (F.abs("longitude") > 180)


def exceeds_max_speed(highest: float = MAX_SPEED_KMH) -> Column:
    """Check whether the speed is above `highest` or NaN."""
    # Parquet statistics omit NaN, so pushing down the comparison alone could skip NaN rows.
    return (F.col("speed") > highest) | F.isnan("speed")


def is_from_future() -> Column:
    """Check whether `event_time` is later than `received_at`."""
    return F.col("event_time") > F.col("received_at")


def has_impossible_speed(lowest: float = 0, highest: float = MAX_SPEED_KMH) -> Column:
    """Check whether the speed is out of range or NaN. Unlike the load rule, flags negatives."""
    return (F.col("speed") < lowest) | exceeds_max_speed(highest)


def row_quality_rules() -> list[QualityRule]:
    """Return the load's quality rules, except the duplicate check, which needs other rows."""
    missing_fields = is_incomplete()
    invalid_coords = is_off_globe()
    is_complete = ~missing_fields
    conditions = {
        "A": missing_fields,
        "B": is_complete & invalid_coords,
        "C": is_complete & ~invalid_coords & exceeds_max_speed(),
        "E": is_complete & is_from_future(),
    }
    return [
        QualityRule(code, REJECTION_REASONS[code], condition)
        for code, condition in conditions.items()
    ]


def failure(rule: QualityRule) -> Column:
    """Return a struct of `rule_code` and `error_reason` if the row fails `rule`, else null."""
    code = F.lit(rule.code).alias("rule_code")
    reason = F.lit(rule.reason).alias("error_reason")
    return F.when(rule.fails, F.struct(code, reason))


def first_failure(rules: Iterable[QualityRule]) -> Column:
    """Return the `failure` struct of the failing rule with the lowest code, or null."""
    return F.coalesce(*map(failure, sorted(rules, key=lambda rule: rule.code)))


def rejection_reason() -> Column:
    """Return the reason for the first failing rule in `row_quality_rules`, or null."""
    return F.coalesce(
        *(F.when(rule.fails, rule.reason) for rule in row_quality_rules())
    )


def is_valid_event(extra_rules: Iterable[QualityRule] = ()) -> Column:
    """Check whether the row passes all `row_quality_rules` and `extra_rules`; never null."""
    is_invalid = (
        is_incomplete() | is_off_globe() | exceeds_max_speed() | is_from_future()
    )
    return ~reduce(or_, (rule.fails for rule in extra_rules), is_invalid).eqNullSafe(
        True
    )
