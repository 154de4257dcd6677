"""Test that table commits are atomic and that only scratch data is ever deleted."""

from datetime import datetime
from pathlib import Path
from urllib.parse import urlparse

import pytest

from odograph.loading.maintenance import compact
from odograph.runtime import materialize, scratch_scope, get_checkpoint_dir
from odograph.schemas import PartitionLayout
from odograph.sources.files import ManagedFolder
from odograph.sources.stored_ids import TrackingIdIndex
from odograph.sources.tables import Table, WriteId, load, save, commit_idempotently
from tests.comparison import get_physical_plan, watching_writes
from tests.samples import create_df

COLUMN_TYPES = {"id": "int", "time": "timestamp_ntz"}
DAILY_LAYOUT = PartitionLayout("day", "time", ("id",))


@pytest.fixture
def table(spark, location):
    return Table(spark, location, COLUMN_TYPES, DAILY_LAYOUT)


def rows(spark, days_by_id):
    data = [
        {"id": key, "time": day and datetime(2024, 3, day)}
        for key, day in days_by_id.items()
    ]
    return create_df(spark, data, COLUMN_TYPES)


def read_stored_ids(table, dates=None):
    return sorted(
        row.id for row in Table.open(table.spark, table.path).read(dates).collect()
    )


def test_new_table_is_empty_and_second_create_is_noop(spark, table):
    table.create()
    table.create(rows(spark, {1: 1}))
    assert table.read().dtypes == list(COLUMN_TYPES.items())
    assert read_stored_ids(table) == []


def test_staged_rows_stay_invisible_until_committed(spark, table):
    table.create(rows(spark, {1: 1}))
    change = table.stage(rows(spark, {2: 2}), replacing=table.parts())
    assert read_stored_ids(table) == [1]
    table.commit(change)
    assert read_stored_ids(table) == [2]
    assert [Path(path).name for path in table.unused_parts()] == ["day=2024-03-01"]


def test_read_by_date_prunes_other_partitions(spark, table):
    table.create(rows(spark, {1: 1, 2: 2, 3: None}))
    assert read_stored_ids(table) == [1, 2, 3]
    assert read_stored_ids(table, ["2024-03-02"]) == [2]
    assert len(table.read(["2024-03-02"]).inputFiles()) == 1


def test_update_rewrites_only_parts_with_stale_rows(spark, table):
    table.create(rows(spark, {1: 1}))
    original_parts = table.parts()
    table.commit(table.stage(rows(spark, {2: 1, 3: 1, 4: None})))
    table.commit(table.stage_update(rows(spark, {9: 1}), rows(spark, {2: 1, 4: None})))
    assert read_stored_ids(table) == [1, 3, 9]
    assert set(original_parts) < set(table.parts())


def test_bucketed_table_update_rewrites_one_bucket(spark, location):
    table = Table(
        spark,
        location,
        COLUMN_TYPES,
        PartitionLayout("day", "time", ("id",), buckets=4),
    )
    table.create(rows(spark, dict.fromkeys(range(40), 1)))
    change = table.stage_update(rows(spark, {7: 2}), rows(spark, {7: 1}))
    table.commit(change)
    assert (len(change.dropped), len(table.parts())) == (1, 5)
    assert read_stored_ids(table) == list(range(40)) and read_stored_ids(
        table, ["2024-03-02"]
    ) == [7]


def test_large_batch_lookup_does_not_shuffle_stored_ids(spark, tmp_path, as_if_large):
    def create_id_range_df(start, end):
        time_expr = "timestamp_ntz '2024-03-01' + make_dt_interval(int(id % 2)) AS time"
        return spark.range(start, end, 1, 2).selectExpr(
            "string(id) AS tracking_id", time_expr
        )

    def find_conflicting_ids():
        plans = []
        with watching_writes(lambda df: plans.append(get_physical_plan(df))):
            conflicts_df = TrackingIdIndex(table).rivals_of(
                create_id_range_df(95, 205), 110
            )
        assert "Bucketed: true" in plans[0] and plans[0].count(") Exchange") == 1
        return sorted(int(row.tracking_id) for row in conflicts_df.collect())

    column_types = dict(create_id_range_df(0, 0).dtypes)
    layout = PartitionLayout("day", "time")
    table = Table(spark, str(tmp_path / "a table's folder"), column_types, layout)
    table.create(create_id_range_df(0, 100))
    assert find_conflicting_ids() == [95, 96, 97, 98, 99]
    table.commit(
        table.stage(create_id_range_df(203, 300), replacing=table.parts(["2024-03-02"]))
    )
    assert find_conflicting_ids() == [96, 98, 203, 204]
    assert len(list(Path(table.path, "_ids").glob("copy=*"))) == 2


def test_unpartitioned_table_can_be_compacted(spark, location):
    table = Table(spark, location, COLUMN_TYPES)
    for row_id in range(3):
        table.commit(table.stage(rows(spark, {row_id: 1})))
    compact(table)
    assert read_stored_ids(table) == [0, 1, 2] and len(table.read().inputFiles()) == 1


def test_concurrent_commit_is_rejected(spark, table):
    table.create()
    concurrent_writer = Table.open(spark, table.path)
    table.commit(table.stage(rows(spark, {1: 1})))
    with pytest.raises(FileExistsError):
        concurrent_writer.commit(concurrent_writer.stage(rows(spark, {2: 1})))
    assert read_stored_ids(table) == [1]


def test_duplicate_write_id_is_skipped(spark, table):
    for batch_id in (0, 0, 1, 0):
        commit_idempotently(
            spark,
            WriteId("job", batch_id),
            {table: lambda t: t.stage(rows(spark, {7: 1}))},
        )
    assert read_stored_ids(table) == [7, 7]


def test_staging_failure_leaves_all_tables_unchanged(spark, table, tmp_path):
    other_table = Table(spark, str(tmp_path / "other"), COLUMN_TYPES)
    stage_fns = {
        table: lambda t: t.stage(rows(spark, {1: 1})),
        other_table: lambda t: 1 / 0,
    }
    with pytest.raises(ZeroDivisionError):
        commit_idempotently(spark, None, stage_fns)
    assert table.version == other_table.version == 0


def test_save_overwrites_existing_rows(spark, location):
    save(rows(spark, {1: 1}), location)
    save(rows(spark, {}), location)
    assert load(spark, location).collect() == []


def test_scratch_files_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    checkpoint_dir = Path(urlparse(get_checkpoint_dir(spark)).path)
    with scratch_scope(spark):
        scratch_file = Path(urlparse(materialize(spark.range(1)).inputFiles()[0]).path)
        assert scratch_file.is_relative_to(checkpoint_dir) and scratch_file.exists()
    assert checkpoint_dir.exists() and not scratch_file.exists()


def test_managed_folder_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        ManagedFolder(spark, str(tmp_path))
