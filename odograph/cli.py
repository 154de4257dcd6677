"""Load fleet telemetry into tables, run table maintenance, and generate reports."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date, datetime

from pyspark.sql import SparkSession

from odograph.functions.clock import utc_now
from odograph.loading import maintenance, publishing, rollback, sending
from odograph.loading.inspection import profile_csv
from odograph.loading.loader import Loader, LoadOptions
from odograph.loading.runs import Run
from odograph.loading.store import TableStore
from odograph.operators.reports import Route
from odograph.plans.catalog import JOBS
from odograph.schemas import STORED_TABLES
from odograph.session import build_session
from odograph.sources.database import Database
from odograph.sources.outputs import write_output

_Command = Callable[[SparkSession, argparse.Namespace], int | None]
_LOAD_FLAGS = {
    "set_aside": "put rows that a table refuses aside, instead of failing the file",
    "keep_first_copy": "keep one sound copy of a duplicated event",
    "only_newer_state": "never move a vehicle's state backwards",
    "multi_line": "allow line breaks in quoted fields",
}


def _print_runs(runs: Sequence[Run]) -> int:
    for run in runs:
        print(json.dumps(asdict(run), default=str))
    return int(any(run.error for run in runs))


def _load(spark: SparkSession, args: argparse.Namespace) -> int:
    """Load daily CSV files in the given order, each as its own batch."""
    options = LoadOptions(**{name: getattr(args, name) for name in _LOAD_FLAGS})
    if not args.send:
        return _print_runs(
            Loader(spark, args.tables, options).load_files(args.files, args.time)
        )
    database = Database.from_environment(spark)
    runs, audit_df = sending.load_and_send(
        database, args.tables, args.files, args.time, options
    )
    audit_df.show(len(runs) * len(STORED_TABLES), truncate=False)
    return _print_runs(runs)


def _profile(spark: SparkSession, args: argparse.Namespace) -> None:
    """Profile a CSV file, or each file under a folder, without loading anything."""
    metrics_df = profile_csv(spark, args.path, args.out)
    metrics_df.orderBy("file_name", "measure").show(args.rows, truncate=False)


def _rollback(spark: SparkSession, args: argparse.Namespace) -> None:
    """Roll back all loads from a given day."""
    rollback.roll_back(TableStore.open(spark, args.tables), args.date, args.time).show(
        truncate=False
    )


def _load_depots(spark: SparkSession, args: argparse.Namespace) -> int:
    """Load a folder of possibly malformed CSV files as one batch."""
    return _print_runs(
        [Loader(spark, args.tables).load_depot_folder(args.folder, args.time)]
    )


def _maintain(spark: SparkSession, args: argparse.Namespace) -> None:
    """Repair load inconsistencies, set no-signal alarms, compact, and list unused folders."""
    store = TableStore.open(spark, args.tables)
    maintenance.repair_segments(store.history)
    maintenance.compact(store.history)
    history_df = store.history.read()
    maintenance.rebuild_daily_metrics(store.daily, history_df, args.time)
    maintenance.rebuild_fleet_state(store.fleet, history_df, args.time)
    maintenance.set_no_signal_alarms(store.fleet, history_df, args.time)
    print(*store.unused_parts(), sep="\n")


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the six business reports."""
    route = Route(args.vehicle, args.start, args.end)
    publishing.publish_reports(
        TableStore.open(spark, args.tables), route, args.out
    ).show(truncate=False)


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally publish the tables to the database at ODOGRAPH_JDBC_URL."""
    database = Database.from_environment(spark)
    store = TableStore.open(spark, args.tables)
    print(json.dumps(sending.send(store, database)))
    if args.compare:
        publishing.audit_published(database, store.read).show(truncate=False)


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the first rows of a Spark SQL query on the tables."""
    TableStore.open(spark, args.tables).register_views()
    spark.sql(args.query).show(args.rows, truncate=False)


def _job(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a built-in job and show the first rows of its result."""
    job = JOBS[args.name]
    if args.out is None:
        result_df = job(spark, args.tables)
    else:
        job_kwargs = (
            {"location": args.out}
            if "location" in inspect.signature(job).parameters
            else {}
        )
        result_df = write_output(
            job(spark, args.tables, **job_kwargs), f"{args.out}/results/{args.name}"
        )
    result_df.show(args.rows, truncate=False)


def _format_job_list() -> str:
    lines = (
        f"  {name:28}{inspect.getdoc(job).splitlines()[0]}"
        for name, job in JOBS.items()
    )
    return "\n".join(["jobs:", *lines])


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="odograph", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, command: _Command, has_tables: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        if has_tables:
            subparser.add_argument(
                "--tables", required=True, help="the folder that holds the tables"
            )
        subparser.set_defaults(command=command)
        return subparser

    load_parser = add_command("load", _load)
    depots_parser = add_command("load-depots", _load_depots)
    load_parser.add_argument("files", nargs="+")
    for name, help_text in _LOAD_FLAGS.items():
        load_parser.add_argument(
            f"--{name.replace('_', '-')}", action="store_true", help=help_text
        )
    load_parser.add_argument(
        "--send", action="store_true", help="send each load on, as publish does"
    )
    depots_parser.add_argument("folder")
    rollback_parser = add_command("roll-back", _rollback)
    rollback_parser.add_argument(
        "date", type=date.fromisoformat, help="the day of the load"
    )
    for command_parser in (
        load_parser,
        depots_parser,
        rollback_parser,
        add_command("maintain", _maintain),
    ):
        command_parser.add_argument(
            "--time",
            type=datetime.fromisoformat,
            default=utc_now(),
            help="default: now, in UTC",
        )

    report_parser = add_command("report", _report)
    report_parser.add_argument(
        "--out", required=True, help="the folder for the reports"
    )
    report_parser.add_argument(
        "--vehicle", required=True, help="the vehicle of the route report"
    )
    for option in ("--start", "--end"):
        report_parser.add_argument(
            option, required=True, type=datetime.fromisoformat, help="inclusive"
        )
    publish_parser = add_command("publish", _publish)
    publish_parser.add_argument(
        "--compare", action="store_true", help="then compare every row"
    )

    profile_parser = add_command("profile", _profile, has_tables=False)
    profile_parser.add_argument("path")
    profile_parser.add_argument(
        "--out", required=True, help="the folder for measures and previews"
    )
    profile_parser.add_argument(
        "--rows", type=int, default=56, help="how many measures to show"
    )

    sql_parser = add_command("sql", _sql)
    job_parser = add_command("job", _job)
    sql_parser.add_argument("query")
    job_parser.formatter_class, job_parser.epilog = (
        argparse.RawDescriptionHelpFormatter,
        _format_job_list(),
    )
    job_parser.add_argument(
        "name", choices=JOBS, metavar="name", help="one of the jobs below"
    )
    job_parser.add_argument(
        "--out", help="keep the job's tables and its result in this folder"
    )
    for command_parser in (sql_parser, job_parser):
        command_parser.add_argument(
            "--rows", type=int, default=20, help="how many rows to show"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status, which is 1 if a load failed."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig()
    logging.getLogger("odograph").setLevel(logging.INFO)
    return args.command(build_session(), args) or 0
