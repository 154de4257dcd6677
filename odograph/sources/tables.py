"""Versioned Parquet tables with atomic commits.

Spark cannot update Parquet in place, and an interrupted overwrite loses rows. Every write therefore
goes to new directories, called parts, and is committed by adding a small manifest file that lists
the active parts::

    <table>/_versions/0000000002.json
    <table>/write=<id>/<date column>=2024-03-06/part-00000.parquet

Nothing is overwritten or deleted. An interrupted write leaves only orphaned parts.
"""

import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from odograph.functions.clock import date_of
from odograph.operators.joins import broadcast_if_small, null_safe_join
from odograph.runtime import run_concurrently, create_empty_df
from odograph.schemas import PartitionLayout, to_ddl
from odograph.sources.files import Folder, Journal

WRITE_COLUMN = "write"
# Spark's directory name for a null partition value.
_NULL_DATE_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_INITIAL_VERSION = {"number": 0, "parts": [], "progress": {}}


class WriteId(NamedTuple):
    """An idempotency key for one step of a writer, used to detect already committed writes."""

    writer: str
    step: int = 0


@dataclass(frozen=True)
class StagedChange:
    """Parts that are written but not yet committed, and the parts they replace."""

    added: Collection[str] = ()
    dropped: Collection[str] = ()


def date_partition_value(date_or_time: Column | str) -> Column:
    """Format a date or timestamp as the string used in date partition paths."""
    value = F.col(date_or_time) if isinstance(date_or_time, str) else date_or_time
    return F.coalesce(value.cast("date").cast("string"), F.lit(_NULL_DATE_PARTITION))


def distinct_date_partitions(date_or_time: Column | str) -> Column:
    """Aggregate the distinct `date_partition_value` values, a low-cardinality set."""
    return F.collect_set(date_partition_value(date_or_time))


class Table:
    """A snapshot of the table at `path` as of construction, plus this instance's own commits.

    A table supports one writer at a time. If another writer has committed since the snapshot,
    `commit` raises `FileExistsError` and leaves the table unchanged.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        types: Mapping[str, str],
        layout: PartitionLayout = PartitionLayout(),
    ):
        self.spark = spark
        self.types = dict(types)
        self.layout = layout
        self._folder = Folder(spark, path)
        self.path = self._folder.path
        self._versions = _versions(spark, self.path)
        self._current = self._versions.latest(_INITIAL_VERSION)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        """Open an existing table using the schema and layout of its latest version."""
        manifest = _versions(spark, path).latest(_INITIAL_VERSION)
        if not manifest["number"]:
            raise FileNotFoundError(f"There is no table at {path}")
        return cls(
            spark, path, manifest["types"], PartitionLayout(**manifest["layout"])
        )

    @property
    def version(self) -> int:
        """The number of commits so far; 0 if the table does not exist yet."""
        return self._current["number"]

    def create(self, df: DataFrame | None = None) -> None:
        """Create the table, empty or from `df`. Do nothing if it already exists."""
        if not self.version:
            self.commit(StagedChange() if df is None else self.stage(df))

    def parts(self, dates: Collection[str] | None = None) -> list[str]:
        """List the active parts, optionally filtered by their `date_partition_value`."""
        active_parts = self._current["parts"]
        return [
            part for part in active_parts if dates is None or part_date(part) in dates
        ]

    def parts_with(self, condition: Column) -> list[str]:
        """List the active parts that contain a row matching `condition`."""
        return self._parts_of(self.scan(self.parts()).where(condition))

    def part_name(self) -> Column:
        """Return an expression for the name of the part that each `scan` row comes from."""
        write_dir = F.concat(F.lit(f"{WRITE_COLUMN}="), WRITE_COLUMN)
        date_col = self.layout.date
        return (
            F.concat(write_dir, F.lit(f"/{date_col}="), date_partition_value(date_col))
            if date_col
            else write_dir
        )

    def has_files(self, part: str) -> bool:
        """Return whether a part, active or not, still exists in storage."""
        return self._folder.exists(part)

    def size(self, parts: Collection[str]) -> int:
        """Return the total size of `parts` in bytes."""
        return sum(map(self._folder.size, parts))

    def read(self, dates: Collection[str] | None = None) -> DataFrame:
        """Read the table, scanning only the partitions for `dates` if given."""
        return self.scan(self.parts(dates)).selectExpr(*self.types)

    def scan(self, parts: Sequence[str]) -> DataFrame:
        """Read `parts`, including the partition columns so that filters can prune partitions."""
        types = {**self.types, WRITE_COLUMN: "string"}
        if self.layout.date:
            types[self.layout.date] = "date"
        if not parts:
            return create_empty_df(self.spark, types)
        reader = self.spark.read.schema(to_ddl(types)).option("basePath", self.path)
        return reader.parquet(*self._at(parts))

    def stage(
        self, df: DataFrame, replacing: Collection[str] = (), rebalance: bool = True
    ) -> StagedChange:
        """Write `df` to new parts without committing them.

        Rows are rebalanced so that large date partitions get many files and small ones get few.
        Disable `rebalance` if `df` is already partitioned as it should be written.
        """
        stage_id = uuid.uuid4().hex
        df = df.selectExpr(*self.types)
        if self.layout.buckets:
            return StagedChange(self._stage_buckets(df, stage_id), replacing)
        write_dir = f"{WRITE_COLUMN}={stage_id}"
        writer = self._arrange(df, rebalance).write
        if not self.layout.date:
            writer.parquet(f"{self.path}/{write_dir}")
            return StagedChange([write_dir], replacing)
        writer.partitionBy(self.layout.date).parquet(f"{self.path}/{write_dir}")
        return StagedChange(self._dated_parts(write_dir), replacing)

    def stage_update(
        self,
        df: DataFrame,
        delete_keys_df: DataFrame,
        dates: Collection[str] | None = None,
    ) -> StagedChange:
        """Stage an upsert: delete rows matching `delete_keys_df` on its columns, and insert `df`.

        Only parts with matching rows are rewritten. Pass `dates` to limit the parts scanned.
        """
        join_keys = delete_keys_df.columns
        affected_parts = []
        if candidate_parts := self.parts(dates):
            delete_keys_df = broadcast_if_small(delete_keys_df)
            matched_df = null_safe_join(
                self.scan(candidate_parts), delete_keys_df, join_keys, "left_semi"
            )
            affected_parts = self._parts_of(matched_df)
        retained_df = null_safe_join(
            self.scan(affected_parts), delete_keys_df, join_keys, "left_anti"
        )
        return self.stage(
            retained_df.selectExpr(*self.types).union(df.selectExpr(*self.types)),
            affected_parts,
        )

    def commit(self, change: StagedChange, write_id: WriteId | None = None) -> None:
        """Atomically commit a staged change and record `write_id` as applied."""
        progress = dict(self._current["progress"])
        if write_id:
            progress[write_id.writer] = write_id.step
        manifest = {
            "number": self.version + 1,
            "types": self.types,
            "layout": asdict(self.layout),
            "parts": sorted({*self.parts(), *change.added} - {*change.dropped}),
            "progress": progress,
        }
        self._versions.add(manifest, manifest["number"])
        self._current = manifest

    def has_applied(self, write_id: WriteId) -> bool:
        """Return whether the writer has committed this step or a later one."""
        return self._current["progress"].get(write_id.writer, -1) >= write_id.step

    def forget_writers(self, is_finished: Callable[[str], bool]) -> None:
        """Drop the progress of writers that will never write again, as of the next commit."""
        progress = self._current["progress"]
        active = {
            writer: step for writer, step in progress.items() if not is_finished(writer)
        }
        self._current = {**self._current, "progress": active}

    def unused_parts(self) -> list[str]:
        """List paths of replaced or orphaned parts, deletable once no job reads or writes them."""
        parts = [
            name for name in self._folder.names() if name.startswith(f"{WRITE_COLUMN}=")
        ]
        if self.layout.date:
            parts = [
                part for write_dir in parts for part in self._dated_parts(write_dir)
            ]
        return self._at(sorted({*parts} - {*self.parts()}))

    def _at(self, parts: Sequence[str]) -> list[str]:
        return [f"{self.path}/{part}" for part in parts]

    def _parts_of(self, df: DataFrame) -> list[str]:
        return [row[0] for row in df.select(self.part_name()).distinct().collect()]

    def _stage_buckets(self, df: DataFrame, stage_id: str) -> list[str]:
        """Give each bucket its own write directory, so bucketing is transparent to readers."""
        layout = self.layout
        bucket = F.pmod(F.xxhash64(layout.order[0]), F.lit(layout.buckets))
        partition_cols = {
            WRITE_COLUMN: F.concat(F.lit(f"{stage_id}-"), bucket),
            layout.date: date_of(layout.date_of or layout.date),
        }
        df = df.withColumns(partition_cols).hint("rebalance", *partition_cols)
        writer = df.sortWithinPartitions(*partition_cols, *layout.order).write
        writer.mode("append").partitionBy(*partition_cols).parquet(self.path)
        write_dirs = (
            f"{WRITE_COLUMN}={stage_id}-{bucket_id}"
            for bucket_id in range(layout.buckets)
        )
        return [
            part for write_dir in write_dirs for part in self._dated_parts(write_dir)
        ]

    def _dated_parts(self, write_dir: str) -> list[str]:
        prefix = f"{self.layout.date}="
        return [
            f"{write_dir}/{name}"
            for name in self._folder.names(write_dir)
            if name.startswith(prefix)
        ]

    def _arrange(self, df: DataFrame, rebalance: bool) -> DataFrame:
        date_col = self.layout.date
        time_col = self.layout.date_of
        sort_cols = self.layout.order
        if not date_col:
            return df.sortWithinPartitions(*sort_cols) if sort_cols else df
        df = df.withColumn(date_col, date_of(time_col or date_col))
        if rebalance:
            # A batch is skewed towards one date, so also rebalance by hour to parallelize the write.
            hour = F.hour(time_col) if time_col else F.lit(0)
            df = (
                df.withColumn("_hour", hour)
                .hint("rebalance", date_col, "_hour")
                .drop("_hour")
            )
        return df.sortWithinPartitions(date_col, *sort_cols)


def _versions(spark: SparkSession, path: str) -> Journal:
    return Journal(spark, f"{path}/_versions")


def part_date(part: str) -> str:
    """Return a part's `date_partition_value`; empty if its table is not partitioned by date."""
    return part.partition("/")[2].partition("=")[2]


def commit_idempotently(
    spark: SparkSession,
    write_id: WriteId | None,
    stage_fns: Mapping[Table, Callable[[Table], StagedChange]],
    after_commit: Callable[[Table], None] = lambda table: None,
) -> None:
    """Stage changes to several tables concurrently, then commit them in the given order.

    Nothing is committed until all changes are staged. Tables that have already applied `write_id`
    are skipped, so retrying after a failure between two commits completes the remaining ones.
    """
    pending = [
        table for table in stage_fns if not (write_id and table.has_applied(write_id))
    ]
    changes = run_concurrently(
        spark, *(partial(stage_fns[table], table) for table in pending)
    )
    for table, change in zip(pending, changes):
        table.commit(change, write_id)
        after_commit(table)


def save(
    df: DataFrame, path: str, layout: PartitionLayout = PartitionLayout()
) -> DataFrame:
    """Overwrite the table at `path` with `df`, and read it back."""
    table = Table(df.sparkSession, path, dict(df.dtypes), layout)
    table.commit(table.stage(df, replacing=table.parts()))
    return table.read()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a table exists at `path`."""
    return _versions(spark, path).latest(_INITIAL_VERSION)["number"] > 0


def load(spark: SparkSession, path: str) -> DataFrame:
    """Read the existing table at `path`."""
    return Table.open(spark, path).read()
