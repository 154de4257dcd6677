"""Base classes for streaming jobs, providing exactly-once writes of micro-batches to tables.

Trackers can deliver events days late and none may be dropped, so no job sets a watermark. Small
running aggregates are kept in Spark's state store. State that grows with event volume is kept in
the job's tables, where a micro-batch reads and rewrites only the affected date partitions.
"""

import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Any, ClassVar, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from odograph.runtime import materialize_with_metrics, scratch_scope
from odograph.schemas import PartitionLayout
from odograph.sources.tables import (
    StagedChange,
    Table,
    WriteId,
    distinct_date_partitions,
    commit_idempotently,
)

# PySpark sets up its callbacks on the first `foreachBatch` call, which is not thread-safe.
_callback_lock = threading.Lock()


@dataclass(frozen=True)
class MicroBatch:
    """One trigger's rows, with their count, distinct `date_partition_value` values and batch ID."""

    rows: DataFrame
    size: int
    dates: list[str]
    number: int

    def write(
        self,
        stages: Mapping[Table, Callable[[Table], StagedChange]],
        phase: str = "main",
    ) -> None:
        """Commit to the tables in order. On retry, skip those already committed in this phase."""
        commit_idempotently(
            self.rows.sparkSession, WriteId(f"stream-{phase}", self.number), stages
        )


class StreamJob(ABC):
    """Base class for jobs that incrementally update the tables under `location` from a stream.

    The checkpoint is stored there too, so a job restarted with the same location resumes from it.
    """

    output_mode: ClassVar[str] = "append"
    time_column: ClassVar[str] = "event_time"

    def __init__(self, spark: SparkSession, location: str):
        self.spark, self.location = spark, location

    @abstractmethod
    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming query, before `foreachBatch`."""

    @abstractmethod
    def apply(self, batch: MicroBatch) -> None:
        """Write one non-empty micro-batch of the transformed stream to the tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output that the job has written so far."""

    def start(self, stream: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start the query in the background, passing `trigger` to `DataStreamWriter.trigger`."""
        writer = self.transform(stream).writeStream
        with _callback_lock:
            writer = writer.foreachBatch(self._on_batch)
        if trigger:
            writer = writer.trigger(**trigger)
        checkpoint = f"{self.location}/checkpoint"
        return writer.start(outputMode=self.output_mode, checkpointLocation=checkpoint)

    def catch_up(self, stream: DataFrame) -> Self:
        """Process all input that has arrived since the last run, then stop."""
        self.start(stream, availableNow=True).awaitTermination()
        return self

    def _table(
        self,
        name: str,
        types: Mapping[str, str],
        layout: PartitionLayout = PartitionLayout(),
    ) -> Table:
        table = Table(self.spark, f"{self.location}/{name}", types, layout)
        table.create()
        return table

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            # Read back in the job's own session, because a stateful stream's session disables AQE.
            materialized_df, metrics = materialize_with_metrics(
                batch_df, self.spark, dates=distinct_date_partitions(self.time_column)
            )
            if metrics["rows"]:
                self.apply(
                    MicroBatch(
                        materialized_df, metrics["rows"], metrics["dates"], batch_id
                    )
                )
