"""Materialize intermediate results to shared storage and run Spark actions concurrently."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from odograph.sources.files import ManagedFolder

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)
_application_folders: dict[str, str] = {}
_application_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory (`spark.checkpoint.dir`) shared by all executors."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="odograph-"))
    return context.getCheckpointDir()


def _create_scratch_folder(spark: SparkSession) -> ManagedFolder:
    return ManagedFolder(
        spark, f"{get_checkpoint_dir(spark).rstrip('/')}/odograph-{uuid.uuid4().hex}"
    )


def temporary_location(spark: SparkSession) -> str:
    """Return a unique path in the checkpoint directory that is deleted on application exit."""
    app_id = spark.sparkContext.applicationId
    with _application_lock:
        if app_id not in _application_folders:
            folder = _create_scratch_folder(spark)
            folder.remove_on_exit()
            _application_folders[app_id] = folder.path
    return f"{_application_folders[app_id]}/{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the files that `materialize` writes inside the block when the block exits.

    Outside a scope, intermediate results are kept until the application exits.
    """
    folder = _create_scratch_folder(spark)
    token = _scope_folder.set(folder.path)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up the shuffle files of each query in the block as soon as the query finishes.

    Otherwise they accumulate on disk until JVM garbage collection triggers their cleanup.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, True)
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write `rows` to the checkpoint directory and read them back, using `spark` if given.

    The Parquet copy survives executor loss, and gives downstream queries column pruning, filter
    pushdown and accurate size statistics for join planning.
    """
    spark = spark or rows.sparkSession
    scope_path = _scope_folder.get()
    path = (
        f"{scope_path}/{uuid.uuid4().hex}" if scope_path else temporary_location(spark)
    )
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _build_metric_columns(aggregates: Mapping[str, Column]) -> list[Column]:
    return [
        value.alias(name)
        for name, value in {"rows": F.count("*"), **aggregates}.items()
    ]


def collect_metrics(rows: DataFrame, **aggregates: Column) -> dict[str, Any]:
    """Return the row count (under the key `rows`) and the given global aggregates, by name."""
    return rows.agg(*_build_metric_columns(aggregates)).first().asDict()


def materialize_with_metrics(
    rows: DataFrame, spark: SparkSession | None = None, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Combine `materialize` and `collect_metrics` in a single pass."""
    observation = Observation()
    return (
        materialize(
            rows.observe(observation, *_build_metric_columns(aggregates)), spark
        ),
        observation.get,
    )


def create_empty_df(spark: SparkSession, types: Mapping[str, str]) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    null_exprs = (f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in types.items())
    return spark.range(1).selectExpr(*null_exprs).limit(0)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently and return their results in order.

    Waits for all actions to finish before returning or raising.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
