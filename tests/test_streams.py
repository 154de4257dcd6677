"""A stream's final result must not depend on batch boundaries, input order, failures or restarts."""

import os
import random
from contextlib import suppress
from itertools import batched
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from odograph.plans import sql, streams
from odograph.sources.tables import Table, load
from tests.comparison import connect

NUM_INPUT_FILES = 3
ORDER_DEPENDENT_JOBS = [streams.deduplicate, streams.alarm_changes]
ORDER_INDEPENDENT_JOBS = [
    streams.message_ingest,
    streams.quality_monitor,
    streams.live_fleet_state,
    streams.live_daily_metrics,
    streams.contact_sessions,
    streams.fuel_theft_alerts,
    streams.blind_spot_warnings,
]


class IncrementalSource:
    """A copy of a dataset whose raw telemetry and tracker messages arrive one file at a time."""

    def __init__(self, source_dir: str, folder: Path, shuffled: bool):
        self.folder, self._pieces = folder, {}
        folder.mkdir()
        for path in Path(source_dir).glob("*.parquet"):
            if path.stem not in ("telemetry_raw", "tracker_messages"):
                os.symlink(path, folder / path.name)
                continue
            (folder / path.name).mkdir()
            table = pq.read_table(path)
            row_indices = list(range(len(table)))
            if shuffled:
                random.Random(0).shuffle(row_indices)
            chunks = batched(row_indices, len(row_indices) // NUM_INPUT_FILES + 1)
            self._pieces[path.name] = [table.take(list(chunk)) for chunk in chunks]

    def deliver(self, file_index: int) -> str:
        for name, chunks in self._pieces.items():
            temp_path = self.folder / name / ".arriving"
            pq.write_table(chunks[file_index], temp_path)
            temp_path.rename(temp_path.with_name(f"{file_index}.parquet"))
        return str(self.folder)


def run_with_restart_after_each_commit(job, *args):
    original_commit = Table.commit
    committed_paths = []

    def commit_then_fail(table, *commit_args):
        original_commit(table, *commit_args)
        committed_paths.append(table.path)
        raise OSError("stopped by the test")

    with patch.object(Table, "commit", commit_then_fail):
        for _ in range(10):
            with suppress(StreamingQueryException):
                job(*args)
                return committed_paths
    raise AssertionError("the job never caught up")


def run_incrementally(spark, job, source_dir, tmp_path, location):
    source = IncrementalSource(
        source_dir, tmp_path / "arriving", shuffled=job in ORDER_INDEPENDENT_JOBS
    )
    job(spark, source.deliver(0), location)
    assert run_with_restart_after_each_commit(job, spark, source.deliver(1), location)
    return job(spark, source.deliver(2), location)


def test_dead_letters_preserve_original_payload(spark, hostile_dir, location):
    unreadable_df = streams.message_ingest(spark, hostile_dir, location).where(
        "status = 'unreadable'"
    )
    messages_df = spark.read.parquet(f"{hostile_dir}/tracker_messages.parquet")
    expected_df = messages_df.join(unreadable_df, "message_id", "left_semi").distinct()
    assert sorted(load(spark, f"{location}/dead_letters").collect()) == sorted(
        expected_df.collect()
    )
