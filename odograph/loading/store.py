"""Access to the four stored tables at one location, and to the side outputs of their loads."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from decimal import Decimal
from functools import partial, reduce
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odograph.operators.joins import can_broadcast
from odograph.operators.profiling import describe_columns
from odograph.runtime import run_concurrently
from odograph.schemas import (
    DAILY,
    FLEET,
    HISTORY,
    LINE_TYPES,
    QUARANTINE,
    STORED_TABLES,
    TableSpec,
)
from odograph.sources.files import Journal
from odograph.sources.stored_ids import TrackingIdIndex
from odograph.sources.tables import WRITE_COLUMN, Table

# Rows that violate a table's constraints are stored as JSON, which holds any size or type of value.
QUARANTINE_TYPES = {
    "table_name": "string",
    "refusal": "string",
    "row": "string",
    "load_time": "timestamp_ntz",
}
UNREADABLE_LINE_TYPES = {
    **LINE_TYPES,
    "problem": "string",
    "load_time": "timestamp_ntz",
}

_DISTANCE_COLUMNS = {HISTORY.name: "distance_diff_km", DAILY.name: "total_distance_km"}


def compute_table_totals(read_table: Callable[[TableSpec], DataFrame]) -> DataFrame:
    """Return each stored table's `row_count` and, if it has distances, its total `distance_km`."""

    def aggregate_table(spec: TableSpec) -> DataFrame:
        distance_column = _DISTANCE_COLUMNS.get(spec.name)
        return read_table(spec).agg(
            F.lit(spec.name).alias("table_name"),
            F.count("*").alias("row_count"),
            (
                F.zeroifnull(F.sum(distance_column)) if distance_column else F.lit(None)
            ).alias("distance_km"),
        )

    return reduce(DataFrame.union, map(aggregate_table, STORED_TABLES))


class TableTotals(NamedTuple):
    """A table's row count and total distance, which is 0 if it has no distances."""

    row_count: int
    distance_km: Decimal


class TableStore:
    """The tables under `location`, each in a directory named after it. See `Table`.

    With `history_buckets`, new history parts are also bucketed by vehicle; see `PartitionLayout`.
    """

    def __init__(self, spark: SparkSession, location: str, history_buckets: int = 0):
        self.spark, self.location = spark, location
        layouts = {spec.name: spec.layout for spec in STORED_TABLES}
        layouts[HISTORY.name] = replace(HISTORY.layout, buckets=history_buckets)
        self._tables = {
            spec.name: Table(
                spark, f"{location}/{spec.name}", spec.types, layouts[spec.name]
            )
            for spec in STORED_TABLES
        }
        self.quarantine, self.history = self.table(QUARANTINE), self.table(HISTORY)
        self.fleet, self.daily = self.table(FLEET), self.table(DAILY)
        self.set_aside = Table(spark, f"{location}/set_aside_rows", QUARANTINE_TYPES)
        self.unreadable_lines = Table(
            spark, f"{location}/unreadable_lines", UNREADABLE_LINE_TYPES
        )
        self._part_totals = Journal(spark, f"{location}/_part_totals")

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> Self:
        """Open an existing store. Raises on missing tables, so a mistyped path isn't read as empty."""
        store = cls(spark, location)
        if missing_tables := [
            name for name, table in store._tables.items() if not table.version
        ]:
            raise FileNotFoundError(
                f"{location} has no table {', '.join(missing_tables)}"
            )
        return store

    def table(self, spec: TableSpec) -> Table:
        """Return the stored table for `spec`."""
        return self._tables[spec.name]

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the stored table for `spec`."""
        return self.table(spec).read()

    def create(
        self,
        initial_rows: Callable[[TableSpec], DataFrame] | None = None,
        specs: Sequence[TableSpec] = STORED_TABLES,
    ) -> None:
        """Create any missing tables, either empty or seeded with `initial_rows`."""

        def create_table(spec: TableSpec) -> None:
            table = self.table(spec)
            table.create(initial_rows(spec) if initial_rows else None)
            # Large tables get large batches, so bucket their ids now instead of on the first load.
            if spec.append_only and not can_broadcast(
                self.spark, 0, table.size(table.parts())
            ):
                TrackingIdIndex(table).catch_up()

        missing_specs = [spec for spec in specs if not self.table(spec).version]
        run_concurrently(
            self.spark, *(partial(create_table, spec) for spec in missing_specs)
        )

    def register_views(self) -> None:
        """Register the current snapshot of each table as a temp view with the same name.

        History has an extra `event_date` column; filtering on it enables partition pruning.
        """
        for name, table in self._tables.items():
            df = table.scan(table.parts()).drop(WRITE_COLUMN)
            df.select(
                *dict.fromkeys([*table.types, *df.columns])
            ).createOrReplaceTempView(name)

    def totals(self) -> dict[str, TableTotals]:
        """Return totals by table name. Parts are immutable, so each is scanned once and cached."""
        cached_totals = self._part_totals.latest({})
        active_parts = {name: table.parts() for name, table in self._tables.items()}
        uncached_parts = {
            name: [p for p in active_parts[name] if f"{name}/{p}" not in cached_totals]
            for name in active_parts
        }
        if any(uncached_parts.values()):
            totals_dfs = [
                self._sum_parts(name, parts)
                for name, parts in uncached_parts.items()
                if parts
            ]
            cached_totals |= {
                row[0]: row[1:] for row in reduce(DataFrame.union, totals_dfs).collect()
            }
            paths = [
                f"{name}/{part}"
                for name, parts in active_parts.items()
                for part in parts
            ]
            cached_totals = {path: cached_totals.get(path, (0, "0")) for path in paths}
            self._part_totals.add(cached_totals)

        def sum_part_totals(name: str) -> TableTotals:
            part_totals = [
                cached_totals[f"{name}/{part}"] for part in active_parts[name]
            ]
            return TableTotals(
                sum(n for n, _ in part_totals),
                sum((Decimal(km) for _, km in part_totals), Decimal()),
            )

        return {name: sum_part_totals(name) for name in active_parts}

    def _sum_parts(self, name: str, parts: Sequence[str]) -> DataFrame:
        table = self._tables[name]
        total_distance = F.expr(
            f"string(coalesce(sum({_DISTANCE_COLUMNS.get(name, 0)}), 0))"
        )
        by_part = table.scan(parts).groupBy(
            F.concat(F.lit(f"{name}/"), table.part_name())
        )
        return by_part.agg(F.count("*"), total_distance)

    def unused_parts(self) -> list[str]:
        """Return `Table.unused_parts` across all four tables."""
        return [
            path for table in self._tables.values() for path in table.unused_parts()
        ]

    def describe(self) -> DataFrame:
        """Describe each table's columns as read: position, type, key flag, row and null counts."""

        def describe_table(spec: TableSpec) -> DataFrame:
            return describe_columns(self.read(spec)).select(
                F.lit(spec.name).alias("table_name"),
                "column_name",
                "column_position",
                "data_type",
                F.col("column_name").isin(*spec.key).alias("is_key"),
                "row_count",
                "null_count",
            )

        return reduce(DataFrame.union, map(describe_table, STORED_TABLES))
