"""Validate batches and stage their writes to each stored table.

Quarantine and history are first-write-wins per id; fleet state and daily metrics are
last-write-wins. Each `stage_` function writes files but leaves the commit to its caller.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odograph.functions.clock import JSON_TIMESTAMP_OPTIONS, timestamp_ntz_literal
from odograph.operators.constraints import (
    conform_to_schema,
    violation_reason,
    cast_to_table_types,
    with_violation_reason,
)
from odograph.operators.joins import get_first_per_key
from odograph.operators.merge import (
    deduplicate_against_stored,
    is_newer,
    upsert,
    with_surrogate_ids,
)
from odograph.operators.metrics import compute_fleet_state
from odograph.runtime import materialize_with_metrics, collect_metrics
from odograph.schemas import DAILY, EVENT_COLUMNS, FLEET, HISTORY, QUARANTINE, TableSpec
from odograph.sources.stored_ids import TrackingIdIndex
from odograph.sources.tables import StagedChange, Table, distinct_date_partitions

# Sort order that picks the row kept in history when batch rows share an id (case-insensitive).
_HISTORY_DEDUP_ORDER = ("vehicle_id", "event_time", "id_as_sent", "ingest_seq")


@dataclass(frozen=True)
class ValidatedBatch:
    """Materialized rows for a target table, with any constraint violation in `refusal`."""

    spec: TableSpec
    rows: DataFrame
    measured: dict[str, Any]

    @property
    def size(self) -> int:
        """The total number of rows, valid or not."""
        return self.measured["rows"]

    @property
    def refused(self) -> int:
        """The number of rows that violate the table's constraints."""
        return self.measured["refused"]

    @property
    def storable(self) -> DataFrame:
        """The rows that satisfy the table's constraints."""
        return self.rows.where("refusal IS NULL").drop("refusal")

    @property
    def complaint(self) -> str:
        """An error message summarizing the constraint violations."""
        return f"{self.spec.name} refuses {self.refused} rows (e.g. {self.measured['example']})"


def _violation_aggregates() -> dict[str, Column]:
    return {"refused": F.count("refusal"), "example": F.min("refusal")}


def validate_rows(
    df: DataFrame, spec: TableSpec, **aggregates: Column
) -> ValidatedBatch:
    """Validate `df` against the table's constraints, computing `aggregates` in the same pass."""
    validated_df = with_violation_reason(df, spec)
    return ValidatedBatch(
        spec,
        *materialize_with_metrics(
            validated_df, **_violation_aggregates(), **aggregates
        ),
    )


def wrap_validated_rows(df: DataFrame, spec: TableSpec) -> ValidatedBatch:
    """Wrap rows already written with a `refusal` column, avoiding the copy `validate_rows` makes."""
    return ValidatedBatch(spec, df, collect_metrics(df, **_violation_aggregates()))


def validate_daily_metrics(metrics: DataFrame) -> ValidatedBatch:
    """Validate daily metrics and collect their date partitions for `stage_daily`."""
    return validate_rows(
        metrics, DAILY, dates=distinct_date_partitions("operational_date")
    )


def stage_set_aside(
    table: Table, batches: Sequence[ValidatedBatch], load_time: datetime
) -> StagedChange:
    """Stage the invalid rows of `batches` in the dead-letter `table`."""
    invalid_dfs = [
        batch.rows.where("refusal IS NOT NULL").select(
            F.lit(batch.spec.name).alias("table_name"),
            "refusal",
            F.to_json(F.struct(*batch.storable.columns), JSON_TIMESTAMP_OPTIONS).alias(
                "row"
            ),
            timestamp_ntz_literal(load_time).alias("load_time"),
        )
        for batch in batches
        if batch.refused
    ]
    return (
        table.stage(reduce(DataFrame.union, invalid_dfs))
        if invalid_dfs
        else StagedChange()
    )


def stage_quarantine(
    table: Table, rejects: ValidatedBatch, load_time: datetime
) -> StagedChange:
    """Append rejected events, as text, whose id is null or not yet quarantined."""
    with_id_df = rejects.storable.where("tracking_id IS NOT NULL")
    stored_df = table.read()
    candidate_ids = TrackingIdIndex(table).rivals_of(with_id_df, rejects.size)
    new_df = deduplicate_against_stored(
        with_id_df, candidate_ids, "tracking_id", ["ingest_seq"], rejects.size
    )
    inserts_df = new_df.union(rejects.storable.where("tracking_id IS NULL"))
    return table.stage(
        conform_to_schema(
            with_surrogate_ids(inserts_df, stored_df, "ingest_seq"),
            QUARANTINE,
            load_time,
        )
    )


def _normalize_tracking_id(events: DataFrame) -> DataFrame:
    raw_id = F.col("tracking_id")
    return events.withColumns({"id_as_sent": raw_id, "tracking_id": F.lower(raw_id)})


def to_history_rows(enriched: DataFrame) -> DataFrame:
    """Return the rows a batch would insert into an empty history table, without the load time."""
    valid_df = _normalize_tracking_id(
        enriched.where(violation_reason(HISTORY, enriched.columns).isNull())
    )
    columns = [name for name in HISTORY.types if name != HISTORY.load_time_column]
    deduplicated_df = get_first_per_key(valid_df, ["tracking_id"], _HISTORY_DEDUP_ORDER)
    return deduplicated_df.select(*cast_to_table_types(HISTORY, columns))


def stage_history(
    table: Table, enriched: ValidatedBatch, load_time: datetime
) -> StagedChange:
    """Append the enriched events whose id is not yet stored in any date partition."""
    batch_df = _normalize_tracking_id(enriched.storable)
    batch_size = enriched.size
    lookup_stats = {}
    candidate_ids = TrackingIdIndex(table).rivals_of(
        batch_df, batch_size, lookup_stats.update
    )
    if lookup_stats.get("new") == 0:
        return StagedChange()
    is_mostly_duplicates = 2 * lookup_stats.get("stored", 0) > batch_size
    new_df = deduplicate_against_stored(
        batch_df,
        candidate_ids,
        "tracking_id",
        _HISTORY_DEDUP_ORDER,
        batch_size,
        is_mostly_duplicates,
    )
    return table.stage(conform_to_schema(new_df, HISTORY, load_time))


def get_latest_states(events: ValidatedBatch) -> DataFrame:
    """Return each vehicle's state at its latest event whose columns fit the history schema."""
    if not events.refused:
        return compute_fleet_state(events.rows)
    return compute_fleet_state(
        events.rows.where(violation_reason(HISTORY, EVENT_COLUMNS).isNull())
    )


def upsert_fleet(
    stored_df: DataFrame,
    states: DataFrame,
    load_time: datetime,
    newer_by: Sequence[str] = (),
) -> DataFrame:
    """Upsert `states` into the stored fleet rows, and return the result with `merge_action`.

    Loads never update the no-signal alarm. Unless `newer_by` names the columns that order two
    states, loading an old file overwrites a vehicle's newer state.
    """
    batch_df = conform_to_schema(states, FLEET, load_time)
    update_condition = is_newer(*newer_by) if newer_by else None
    return upsert(
        stored_df, batch_df, FLEET.key, ["has_no_signal_alarm"], update_condition
    )


def stage_fleet(
    table: Table, states: DataFrame, load_time: datetime, newer_by: Sequence[str] = ()
) -> StagedChange:
    """Overwrite the fleet table with the result of `upsert_fleet`."""
    return table.stage(
        upsert_fleet(table.read(), states, load_time, newer_by), table.parts()
    )


def stage_daily(
    table: Table,
    metrics: ValidatedBatch,
    load_time: datetime,
    keep: Sequence[str] = ("company_id",),
) -> StagedChange:
    """Upsert `metrics` into the affected date partitions, preserving stored `keep` columns."""
    dates = metrics.measured["dates"]
    batch_df = conform_to_schema(metrics.storable, DAILY, load_time)
    merged_df = upsert(table.read(dates), batch_df, DAILY.key, keep)
    return table.stage(merged_df, table.parts(dates))
