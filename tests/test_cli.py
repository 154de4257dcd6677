"""End-to-end tests for the CLI, from the initial load through reporting."""

import json

import pytest

from odograph.cli import main
from odograph.plans.catalog import JOBS
from tests.samples import BOUNDARY_EVENTS, event, write_csv

pytestmark = pytest.mark.usefixtures("spark")


def test_load_maintain_and_query(spark, tmp_path, location, capsys):
    def run_cli(*args, expected_exit_code=0):
        assert main([*args, "--tables", location]) == expected_exit_code
        return capsys.readouterr().out

    valid_csv = write_csv(tmp_path / "good.csv", BOUNDARY_EVENTS)
    invalid_csv = write_csv(
        tmp_path / "refused.csv", [event(20), event(21, odometer_km=None)]
    )
    runs = [
        json.loads(line)
        for line in run_cli(
            "load", valid_csv, invalid_csv, expected_exit_code=1
        ).splitlines()
    ]
    assert [entry["status"] for entry in runs] == ["loaded", "failed"]
    assert json.loads(run_cli("load", invalid_csv, "--set-aside"))["history_rows"] == 7
    assert "event_date=2024-03-04" in run_cli("maintain")
    assert "|7 " in run_cli("sql", "SELECT count(*) FROM telemetry_history")

    output_dir = str(tmp_path / "out")
    route_args = ["--vehicle", "V1", "--start", "2024-03-04", "--end", "2024-03-05"]
    assert "active_alarms" in run_cli("report", "--out", output_dir, *route_args)
    run_cli("job", "vehicle_day_features", "--out", output_dir)
    assert spark.read.parquet(f"{output_dir}/vehicle_day_features").count() == 3
    assert "removed_events" in run_cli("roll-back", "2024-03-04")


def test_profile_command_accepts_csv_path(spark, tmp_path, location, capsys):
    path = write_csv(tmp_path / "day.csv", [*BOUNDARY_EVENTS, event(20, speed="n/a")])
    assert main(["profile", path, "--out", location]) == 0
    assert "accepted_records" in capsys.readouterr().out

    def read_output(name, *columns):
        return spark.read.parquet(f"{location}/{name}").select(*columns).collect()

    measures = dict(read_output("measures", "measure", "value"))
    counts = [measures[name] for name in ("rows", "accepted_records", "duplicate_rows")]
    assert (len(measures), counts, measures["max_battery_level"]) == (
        56,
        [14, 6, 2],
        None,
    )
    assert read_output("unreadable_lines", "file_name", "line_no") == [("day.csv", 16)]
    assert sorted(read_output("first_rows", "ingest_seq")) == [
        (line,) for line in range(2, 7)
    ]
    assert (
        dict(read_output("columns", "column_name", "inferred_type"))["speed"]
        == "string"
    )


def test_help_describes_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["job", "--help"])
    help_lines = capsys.readouterr().out.partition("jobs:\n")[2].splitlines()
    assert [line.split()[0] for line in help_lines if line.endswith(".")] == list(JOBS)


def test_missing_tables_location_raises_file_not_found(location):
    with pytest.raises(FileNotFoundError):
        main(["sql", "SELECT 1", "--tables", location])
