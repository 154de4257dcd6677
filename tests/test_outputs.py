"""Test that job outputs are plain Parquet directories containing only the current rows."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from odograph.plans import coverage, fuel
from odograph.sources.outputs import write_output
from tests.comparison import assert_same_rows


@pytest.mark.parametrize("by", [None, "parity"])
def test_rerun_overwrites_rows_and_archives_old_files(spark, tmp_path, by):
    path = str(tmp_path / "numbers")
    for row_count in (5, 1, 0, 2):
        df = spark.range(0, row_count, 1, 2).selectExpr("id % 2 AS parity", "id")
        assert_same_rows(write_output(df, path, by).collect(), df.collect())
        assert sorted(pq.read_table(path)["id"].to_pylist()) == list(range(row_count))
    assert len(list(Path(tmp_path, "_replaced").iterdir())) == 3


def test_partition_overwrite_can_preserve_other_partitions(spark, location):
    for run, week_range in enumerate([(0, 0), (1, 3), (2, 4), (0, 0)]):
        df = spark.range(*week_range).selectExpr(f"{run} AS run", "id AS week")
        write_output(df, location, by="week", keep_others=True)
    assert_same_rows(spark.read.parquet(location).collect(), [(1, 1), (2, 2), (2, 3)])


@pytest.mark.parametrize(
    ("job", "folder"),
    [
        (coverage.shadow_geofences, "shadow_geofences"),
        (fuel.vehicle_day_features, "vehicle_day_features"),
        (fuel.weekly_fuel_retrain, "weekly_fuel_models"),
    ],
)
def test_job_rerun_leaves_no_duplicates_in_parquet_output(
    spark, data_dir, location, job, folder
):
    job(spark, data_dir, location)
    result_df = job(spark, data_dir, location)
    written_rows = (
        spark.read.parquet(f"{location}/{folder}").select(result_df.columns).collect()
    )
    assert written_rows and len(set(written_rows)) == len(written_rows)
    assert_same_rows(written_rows, result_df.collect())
