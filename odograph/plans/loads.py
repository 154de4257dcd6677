"""Jobs that write to the tables at `location`. Missing tables are first copied from the dataset."""

from collections.abc import Callable
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from odograph.loading import maintenance, publishing, rollback, writes
from odograph.loading.store import TableStore, compute_table_totals
from odograph.loading.writes import (
    ValidatedBatch,
    validate_rows,
    validate_daily_metrics,
)
from odograph.operators.audits import recoverable_duplicates
from odograph.plans import batch
from odograph.plans.defaults import BAD_LOAD_DATE, LOAD_TIME, SILENCE_CHECK_TIME
from odograph.runtime import run_concurrently, scratch_scope, temporary_location
from odograph.schemas import DAILY, FLEET, HISTORY, QUARANTINE, TableSpec
from odograph.sources.database import configured_or_embedded
from odograph.sources.dataset import Dataset
from odograph.sources.outputs import write_output
from odograph.sources.tables import StagedChange, Table, load, save, commit_idempotently


def _open_store(spark: SparkSession, location: str | None) -> TableStore:
    return TableStore(spark, location or temporary_location(spark))


def _merge_into_table(
    store: TableStore,
    data_dir: str,
    spec: TableSpec,
    load_time: datetime,
    prepare_batch: Callable[[], ValidatedBatch],
    stage_merge: Callable[[Table, ValidatedBatch, datetime], StagedChange],
) -> DataFrame:
    """Merge a validated batch into one table and return the updated table.

    Rows that violate the table's constraints go to the dead-letter table, `store.set_aside`.
    """
    with scratch_scope(store.spark):
        create_table = partial(
            store.create, Dataset(store.spark, data_dir).stored, [spec]
        )
        validated, _ = run_concurrently(store.spark, prepare_batch, create_table)
        stage_fns = {
            store.set_aside: lambda table: writes.stage_set_aside(
                table, [validated], load_time
            ),
            store.table(spec): lambda table: stage_merge(table, validated, load_time),
        }
        commit_idempotently(store.spark, None, stage_fns)
    return store.read(spec)


def create_stored_tables(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Create the four tables twice to demonstrate idempotency, and describe their contents."""
    location = location or temporary_location(spark)
    for _ in range(2):
        TableStore(spark, location).create(Dataset(spark, data_dir).stored)
    return TableStore(spark, location).describe()


def table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored table's row count and total distance, as in the post-load audit."""
    return compute_table_totals(Dataset(spark, data_dir).stored)


def quarantine_insert(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Insert the feed's rejects into quarantine, skipping existing ids, and return the table."""

    def prepare_batch() -> ValidatedBatch:
        return validate_rows(batch.quarantine_rejects(spark, data_dir), QUARANTINE)

    store = _open_store(spark, location)
    return _merge_into_table(
        store, data_dir, QUARANTINE, load_time, prepare_batch, writes.stage_quarantine
    )


def history_insert(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Insert enriched feed events into history, skipping existing ones, and return the table."""

    def prepare_batch() -> ValidatedBatch:
        return validate_rows(batch.enrich_events(spark, data_dir), HISTORY)

    store = _open_store(spark, location)
    return _merge_into_table(
        store, data_dir, HISTORY, load_time, prepare_batch, writes.stage_history
    )


def daily_metrics_upsert(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Upsert the metrics of each vehicle-day in the feed, and return the table."""

    def prepare_batch() -> ValidatedBatch:
        return validate_daily_metrics(batch.daily_metrics(spark, data_dir))

    return _merge_into_table(
        _open_store(spark, location),
        data_dir,
        DAILY,
        load_time,
        prepare_batch,
        writes.stage_daily,
    )


def _check_history_constraints(spark: SparkSession, data_dir: str) -> ValidatedBatch:
    return validate_rows(batch.clean_events(spark, data_dir), HISTORY)


def fleet_state_upsert(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Upsert the state of each vehicle in the feed, and return the table."""

    def stage_merge(
        table: Table, events: ValidatedBatch, merge_time: datetime
    ) -> StagedChange:
        return writes.stage_fleet(table, writes.get_latest_states(events), merge_time)

    prepare_batch = partial(_check_history_constraints, spark, data_dir)
    return _merge_into_table(
        _open_store(spark, location),
        data_dir,
        FLEET,
        load_time,
        prepare_batch,
        stage_merge,
    )


def fleet_state_upsert_newer(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Upsert vehicle states only where the feed is newer; `merge_action` records each outcome."""
    store = _open_store(spark, location)
    result_path = f"{store.location}/last_fleet_merge"

    def stage_merge(
        table: Table, events: ValidatedBatch, merge_time: datetime
    ) -> StagedChange:
        merged = writes.upsert_fleet(
            table.read(), writes.get_latest_states(events), merge_time, ["event_time"]
        )
        return table.stage(save(merged, result_path), replacing=table.parts())

    _merge_into_table(
        store,
        data_dir,
        FLEET,
        load_time,
        partial(_check_history_constraints, spark, data_dir),
        stage_merge,
    )
    return load(spark, result_path)


def late_event_backfill(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Insert the feed into history, then repair and list derived values left incorrect by loads."""
    location = location or temporary_location(spark)
    history_insert(spark, data_dir, location, load_time)
    return maintenance.repair_segments(TableStore(spark, location).history)


def daily_metrics_rebuild(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Recompute overwritten or missing daily metrics from history, and return the repaired rows."""
    store = _open_store(spark, location)
    dataset = Dataset(spark, data_dir)
    store.create(dataset.stored, [DAILY])
    return maintenance.rebuild_daily_metrics(store.daily, dataset.history(), load_time)


def fleet_state_rebuild(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Restore missing or stale vehicle states from history, and return the repaired rows."""
    store = _open_store(spark, location)
    dataset = Dataset(spark, data_dir)
    store.create(dataset.stored, [FLEET])
    return maintenance.rebuild_fleet_state(store.fleet, dataset.history(), load_time)


def no_signal_alarms(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    check_time: datetime = SILENCE_CHECK_TIME,
) -> DataFrame:
    """Set the no-signal alarm for vehicles that have not reported for a day, and clear the rest."""
    store = _open_store(spark, location)
    dataset = Dataset(spark, data_dir)
    store.create(dataset.stored, [FLEET])
    return maintenance.set_no_signal_alarms(store.fleet, dataset.history(), check_time)


def load_rollback(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    load_date: date = BAD_LOAD_DATE,
    now: datetime = LOAD_TIME,
) -> DataFrame:
    """Roll back one day's load from the four tables, and return the affected vehicle-days."""
    store = _open_store(spark, location)
    store.create(Dataset(spark, data_dir).stored)
    return rollback.roll_back(store, load_date, now)


def quarantine_recovery(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Export valid events that were quarantined only as duplicates, ready for reloading."""
    location = location or temporary_location(spark)
    dataset = Dataset(spark, data_dir)
    recovered = recoverable_duplicates(dataset.quarantine(), dataset.history())
    return write_output(recovered, f"{location}/recovered_events")


def database_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the four tables twice to demonstrate idempotency, and audit the database.

    Falls back to an in-memory Derby database if none is configured in the environment. It is
    visible only to this process, so the fallback works only in local mode.
    """
    stored = Dataset(spark, data_dir).stored
    with configured_or_embedded(spark) as database:
        for _ in range(2):
            publishing.publish_tables(database, stored)
        return publishing.audit_published(database, stored)
