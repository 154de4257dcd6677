"""Input for the built-in jobs: a directory containing the feed and the stored tables."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from odograph import schemas
from odograph.schemas import TableSpec, to_ddl
from odograph.sources.tables import WRITE_COLUMN, Table

_FEED_TABLE = ("telemetry_raw", schemas.FEED_TYPES)
_MESSAGES_TABLE = ("tracker_messages", schemas.MESSAGE_TYPES)


@dataclass(frozen=True)
class Dataset:
    """Reads `<folder>/<name>.parquet` with an explicit schema, avoiding a schema inference job.

    `folder` may also be a `TableStore` location, whose tables are read at their latest version.
    Streams read all pending files in one micro-batch, or only the oldest `files_per_batch` if set.
    """

    spark: SparkSession
    folder: str
    files_per_batch: int | None = None

    def feed(self) -> DataFrame:
        """Read parsed but unvalidated events, with their `ingest_seq` and `file_date`."""
        return self._read(*_FEED_TABLE)

    def events(self) -> DataFrame:
        """Read `feed` as a single batch, without the `file_date` column."""
        return self.feed().drop("file_date")

    def feed_stream(self) -> DataFrame:
        """Read `feed` as a stream that picks up new files as they arrive."""
        return self._stream(*_FEED_TABLE)

    def message_stream(self) -> DataFrame:
        """Read the message broker's log as a stream, with one row per delivery."""
        return self._stream(*_MESSAGES_TABLE)

    def csv_lines(self) -> DataFrame:
        """Read the raw lines of the CSV files sent by depots."""
        return self._read("telemetry_csv", schemas.LINE_TYPES)

    def stored(self, spec: TableSpec) -> DataFrame:
        """Read the stored table described by `spec`."""
        table = self._table(spec)
        return table.read() if table.version else self._read(spec.name, spec.types)

    def quarantine(self) -> DataFrame:
        """Read rejected events, with their fields as strings."""
        return self.stored(schemas.QUARANTINE)

    def history(self) -> DataFrame:
        """Read accepted events."""
        return self.stored(schemas.HISTORY)

    def history_by_date(self) -> DataFrame:
        """Read `history`, including `event_date` for partition pruning if partitioned by it."""
        table = self._table(schemas.HISTORY)
        return (
            table.scan(table.parts()).drop(WRITE_COLUMN)
            if table.version
            else self.history()
        )

    def fleet(self) -> DataFrame:
        """Read each vehicle's current state."""
        return self.stored(schemas.FLEET)

    def daily(self) -> DataFrame:
        """Read the daily metrics per vehicle."""
        return self.stored(schemas.DAILY)

    def route_requests(self) -> DataFrame:
        """Read the control centre's vehicle route requests."""
        return self._read("route_requests", schemas.ROUTE_REQUEST_TYPES)

    def fuel_verdicts(self) -> DataFrame:
        """Read the security team's reviews of suspected fuel theft."""
        return self._read("fuel_reviews", schemas.FUEL_REVIEW_TYPES)

    def _table(self, spec: TableSpec) -> Table:
        return Table(self.spark, f"{self.folder}/{spec.name}", spec.types, spec.layout)

    def _read(self, name: str, types: Mapping[str, str]) -> DataFrame:
        return self.spark.read.schema(to_ddl(types)).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def _stream(self, name: str, types: Mapping[str, str]) -> DataFrame:
        reader = self.spark.readStream.schema(to_ddl(types))
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        # Use a glob so that the path can match either a single file or a directory.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")
