"""Roll back a bad load from the stored tables so that a corrected file can be loaded."""

from datetime import date, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odograph.functions.clock import (
    JSON_TIMESTAMP_OPTIONS,
    date_of,
    timestamp_ntz_literal,
)
from odograph.loading.store import TableStore
from odograph.operators.constraints import violation_reason
from odograph.operators.joins import SkewAwareLookup, prefilter_by_keys
from odograph.operators.metrics import (
    compute_fleet_state,
    filter_by_vehicle_days,
    compute_daily_metrics_from_history,
    get_vehicle_days,
)
from odograph.operators.series import EVENT_ORDER
from odograph.runtime import materialize, materialize_with_metrics, scratch_scope
from odograph.schemas import (
    DAILY,
    DAILY_MEASURES,
    FLEET,
    HISTORY,
    QUARANTINE,
    PartitionLayout,
    TableSpec,
)
from odograph.sources.tables import (
    StagedChange,
    Table,
    WriteId,
    distinct_date_partitions,
    commit_idempotently,
)

ROLLED_BACK_TYPES = {
    "table_name": "string",
    "vehicle_id": "string",
    "operational_date": "date",
    "row": "string",
    "load_date": "date",
}


def get_rollback_log(store: TableStore) -> Table:
    """Return the side output that records, as JSON, every row a rollback deleted or replaced."""
    path = f"{store.location}/rolled_back_rows"
    return Table(store.spark, path, ROLLED_BACK_TYPES, PartitionLayout("load_date"))


def roll_back(store: TableStore, load_date: date, now: datetime) -> DataFrame:
    """Delete the events and rejects loaded on `load_date`, and rebuild the derived tables.

    Metrics and states are rebuilt from the remaining events, or deleted if none remain or their
    values overflow. The rollback is idempotent: a rerun completes an interrupted one and is
    otherwise a no-op. Returns each vehicle-day that lost events, with its new metrics and state.
    """
    rollback_log = get_rollback_log(store)
    with scratch_scope(store.spark):
        _apply_rollback(store, rollback_log, load_date, now)
    deleted_events = rollback_log.read([str(load_date)]).where(
        F.col("table_name") == HISTORY.name
    )
    states = store.fleet.read().selectExpr(
        "vehicle_id", "tracking_id AS state_tracking_id"
    )
    return (
        deleted_events.groupBy(*DAILY.key)
        .agg(F.count("*").alias("removed_events"))
        .join(
            store.daily.read().select(*DAILY.key, *DAILY_MEASURES),
            list(DAILY.key),
            "left",
        )
        .join(states, "vehicle_id", "left")
    )


def _apply_rollback(
    store: TableStore, rollback_log: Table, load_date: date, now: datetime
) -> None:
    def matches_load_date(spec: TableSpec) -> Column:
        return date_of(spec.load_time_column).eqNullSafe(load_date)

    def stage_delete(spec: TableSpec) -> StagedChange:
        table = store.table(spec)
        old_parts = affected_parts[spec.name]
        return (
            table.stage(
                table.scan(old_parts).where(~matches_load_date(spec)), old_parts
            )
            if old_parts
            else StagedChange()
        )

    append_only_specs = (HISTORY, QUARANTINE)
    affected_parts = {
        spec.name: store.table(spec).parts_with(matches_load_date(spec))
        for spec in append_only_specs
    }
    if not any(affected_parts.values()):
        return
    events, rejects = (
        store.table(s).scan(affected_parts[s.name]).where(matches_load_date(s))
        for s in append_only_specs
    )

    vehicle_days, stats = materialize_with_metrics(
        get_vehicle_days(events), dates=distinct_date_partitions("operational_date")
    )
    dates, fleet = stats["dates"], store.fleet.read()
    old_metrics = materialize(
        store.daily.read(dates).join(vehicle_days, list(DAILY.key), "left_semi")
    )
    new_metrics = (
        compute_daily_metrics_from_history(
            filter_by_vehicle_days(
                store.history.read(dates).where(~matches_load_date(HISTORY)),
                vehicle_days,
            )
        )
        .drop("company_id")
        .join(old_metrics.select(*DAILY.key, "company_id"), list(DAILY.key))
        .where(violation_reason(DAILY, DAILY_MEASURES).isNull())
    )

    candidate_events = prefilter_by_keys(events, fleet, "tracking_id")
    old_states = materialize(fleet.join(candidate_events, "tracking_id", "left_semi"))
    vehicles = old_states.select("vehicle_id", "has_no_signal_alarm")
    history_lookup = SkewAwareLookup(
        store.history.read().where(~matches_load_date(HISTORY)), vehicles, FLEET.key
    )
    new_states = compute_fleet_state(
        history_lookup.join("inner"), EVENT_ORDER, ["has_no_signal_alarm"]
    )

    removed_rows = zip(
        (*append_only_specs, DAILY, FLEET), (events, rejects, old_metrics, old_states)
    )
    removed_rows = reduce(
        DataFrame.union,
        (_to_log_rows(spec, df, load_date) for spec, df in removed_rows),
    )
    # These changes are derived from history, so commit it last: a retry then sees the same input.
    stage_fns = {
        rollback_log: lambda table: table.stage(removed_rows),
        store.daily: lambda table: table.stage_update(
            _with_audit_timestamps(new_metrics, DAILY, now),
            old_metrics.select(*DAILY.key),
            dates,
        ),
        store.fleet: lambda table: table.stage_update(
            _with_audit_timestamps(new_states, FLEET, now),
            old_states.select(*FLEET.key),
        ),
        store.quarantine: lambda _: stage_delete(QUARANTINE),
        store.history: lambda _: stage_delete(HISTORY),
    }
    commit_idempotently(
        store.spark, WriteId(f"rollback-{load_date}", store.history.version), stage_fns
    )


def _with_audit_timestamps(df: DataFrame, spec: TableSpec, now: datetime) -> DataFrame:
    df = df.withColumn(spec.load_time_column, timestamp_ntz_literal(now))
    return df.select(
        *(F.col(name).cast(data_type) for name, data_type in spec.types.items())
    )


def _to_log_rows(spec: TableSpec, df: DataFrame, load_date: date) -> DataFrame:
    date_col = F.col("event_time" if "event_time" in spec.types else "operational_date")
    row_json = F.to_json(F.struct(*spec.types), JSON_TIMESTAMP_OPTIONS)
    columns = (
        F.lit(spec.name),
        "vehicle_id",
        date_col.try_cast("date"),
        row_json,
        F.lit(load_date),
    )
    return df.select(*columns).toDF(*ROLLED_BACK_TYPES)
