"""Streaming jobs that ingest broker messages and deduplicate events."""

from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odograph.functions.faults import is_valid_event
from odograph.operators.joins import can_broadcast
from odograph.operators.merge import deduplicate_against_stored
from odograph.operators.parsing import ACCEPTED, UNREADABLE, parse_messages
from odograph.runtime import materialize, temporary_location
from odograph.schemas import (
    BY_RECEIPT_DATE,
    EVENT_TYPES,
    FEED_COLUMNS,
    MESSAGE_TYPES,
    PartitionLayout,
)
from odograph.sources.stored_ids import TrackingIdIndex
from odograph.sources.tables import Table
from odograph.streaming.job import MicroBatch, StreamJob

MESSAGE_EVENT_TYPES = {"message_id": "bigint", **EVENT_TYPES}


def parse_valid_events(messages_df: DataFrame) -> DataFrame:
    """Parse messages and return the events that pass validation, with their `message_id`."""
    return (
        parse_messages(messages_df)
        .where(F.col("status") == ACCEPTED)
        .select(*MESSAGE_EVENT_TYPES)
    )


class MessageIngest(StreamJob):
    """Routes each broker message exactly once to the accepted, quarantine or dead-letter table.

    A redelivered message keeps its broker time, so deduplication reads only that date's partition.
    """

    time_column = "broker_time"

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        rejected_types = {**MESSAGE_EVENT_TYPES, "error_reason": "string"}
        self.accepted = self._table(
            "accepted_events", MESSAGE_EVENT_TYPES, BY_RECEIPT_DATE
        )
        self.quarantined = self._table(
            "quarantined_events", rejected_types, BY_RECEIPT_DATE
        )
        self.dead_letters = self._table(
            "dead_letters",
            MESSAGE_TYPES,
            PartitionLayout("receipt_date", "broker_time"),
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        dead_letter_payload = F.when(F.col("status") == UNREADABLE, F.col("payload"))
        return parse_messages(stream).withColumn("payload", dead_letter_payload)

    def apply(self, batch: MicroBatch) -> None:
        tables = (self.accepted, self.quarantined, self.dead_letters)
        stored_ids_df = reduce(
            DataFrame.union, (t.read(batch.dates).select("message_id") for t in tables)
        )
        new_df = materialize(
            deduplicate_against_stored(
                batch.rows, stored_ids_df, "message_id", ["broker_time"], batch.size
            )
        )
        status = F.col("status")
        rejected_df = new_df.where(~status.isin(ACCEPTED, UNREADABLE)).withColumn(
            "error_reason", status
        )
        batch.write(
            {
                self.accepted: lambda table: table.stage(
                    new_df.where(status == ACCEPTED)
                ),
                self.quarantined: lambda table: table.stage(rejected_df),
                self.dead_letters: lambda table: table.stage(
                    new_df.where(status == UNREADABLE)
                ),
            }
        )

    def result(self) -> DataFrame:
        """Return one row per message, with its event and `status`."""
        accepted_df = self.accepted.read().withColumn("status", F.lit(ACCEPTED))
        rejected_df = self.quarantined.read().withColumnRenamed(
            "error_reason", "status"
        )
        dead_letters_df = self.dead_letters.read().select(
            "message_id", F.lit(UNREADABLE).alias("status")
        )
        return accepted_df.unionByName(rejected_df).unionByName(
            dead_letters_df, allowMissingColumns=True
        )


class Deduplicate(StreamJob):
    """Emits the first valid row for each tracking ID (case-insensitive) that is not in `history`.

    A micro-batch shuffles only its own IDs, not the stored ones. The first batch that is too large
    to broadcast buckets the IDs in `history`, and those buckets are reused until the job restarts.
    """

    def __init__(self, spark: SparkSession, location: str, history: DataFrame):
        super().__init__(spark, location)
        self._history_ids = history.select("tracking_id")
        self.events = self._table("new_events", {"ingest_seq": "bigint", **EVENT_TYPES})

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.where(is_valid_event() & F.isnotnull("tracking_id")).select(
            *FEED_COLUMNS
        )

    def apply(self, batch: MicroBatch) -> None:
        emitted_df = TrackingIdIndex(self.events, any_case=True).rivals_of(
            batch.rows, batch.size
        )
        candidate_ids_df = self._rivals_in_history(batch).union(
            emitted_df.select("tracking_id")
        )
        normalized_id = F.lower("tracking_id").alias("id")
        incoming_df = batch.rows.select("*", normalized_id)
        stored_ids_df = candidate_ids_df.select(normalized_id)
        new_df = deduplicate_against_stored(
            incoming_df, stored_ids_df, "id", ["ingest_seq"], batch.size
        )
        batch.write({self.events: lambda table: table.stage(new_df)})

    def result(self) -> DataFrame:
        return self.events.read()

    def _rivals_in_history(self, batch: MicroBatch) -> DataFrame:
        if can_broadcast(self.spark, batch.size):
            return self._history_ids
        return self._bucketed_history.rivals_of(batch.rows, batch.size)

    @cached_property
    def _bucketed_history(self) -> TrackingIdIndex:
        temp_table = Table(
            self.spark, temporary_location(self.spark), {"tracking_id": "string"}
        )
        temp_table.create(self._history_ids)
        return TrackingIdIndex(temp_table, any_case=True)
