"""Look up which of a batch's IDs already exist in a table, shuffling only the batch.

A small batch is broadcast-joined to the table's ID column. For larger batches, the IDs are also
indexed in `<table>/_ids`, bucketed by ID, so that the stored side of the join needs no shuffle.
Table parts are immutable, so each part's IDs are shuffled into buckets only once.
"""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from odograph.operators.joins import can_broadcast
from odograph.operators.skew import get_shuffle_partitions
from odograph.runtime import materialize
from odograph.sources.files import Folder, Journal
from odograph.sources.tables import Table

_ID_COLUMN = "tracking_id"


class TrackingIdIndex:
    """A bucketed index of a table's `tracking_id` values. The first write fixes the bucket count.

    With `any_case`, IDs are matched case-insensitively and may be returned in either case.
    """

    def __init__(self, table: Table, any_case: bool = False):
        self._table, self._spark = table, table.spark
        self._path = f"{table.path}/{'_ids_lower_case' if any_case else '_ids'}"
        self._id = (
            F.lower(_ID_COLUMN).alias(_ID_COLUMN) if any_case else F.col(_ID_COLUMN)
        )

    def rivals_of(
        self,
        batch_df: DataFrame,
        row_count: int,
        on_metrics: Callable[[dict], None] = lambda counts: None,
    ) -> DataFrame:
        """Return a superset of the stored IDs in `batch_df`, for `deduplicate_against_stored`.

        `row_count` is the size of the batch. If the bucketed index is used, `on_metrics` is called
        with the counts of `stored` and `new` IDs.
        """
        parts = self._table.parts()
        if not parts or can_broadcast(self._spark, row_count):
            return self._table.read()
        manifest = self.catch_up()
        batch_ids = batch_df.select(self._id).distinct()
        if can_broadcast(self._spark, row_count // manifest["buckets"]):
            # Each bucket of the batch fits in memory, so hash join to avoid sorting the stored IDs.
            batch_ids = batch_ids.hint("shuffle_hash")
        partition_specs = " ".join(
            f"PARTITION (copy = '{copy_id}')"
            for copy_id in {*manifest["of_part"].values()}
        )
        with self._in_catalog(manifest["buckets"]) as table_name:
            self._spark.sql(f"ALTER TABLE {table_name} ADD {partition_specs}")
            stored_ids = self._spark.table(table_name).where(F.col("part").isin(parts))
            joined_df = stored_ids.select(_ID_COLUMN, F.lit(True).alias("found")).join(
                batch_ids, _ID_COLUMN, "right"
            )
            observation = Observation()
            observed_df = joined_df.observe(
                observation,
                F.count("found").alias("stored"),
                F.count_if(F.isnull("found")).alias("new"),
            )
            matched_ids = materialize(observed_df.where("found").select(_ID_COLUMN))
        on_metrics(observation.get)
        return matched_ids

    def catch_up(self) -> dict:
        """Index new parts and return the manifest: `buckets` and `of_part` (part to copy ID)."""
        journal = Journal(self._spark, f"{self._path}/_copies")
        table = self._table
        manifest = journal.latest(
            {"buckets": get_shuffle_partitions(self._spark), "of_part": {}}
        )
        if new_parts := [
            part for part in table.parts() if part not in manifest["of_part"]
        ]:
            copy_id = uuid.uuid4().hex
            non_null_df = table.scan(new_parts).dropna(subset=_ID_COLUMN)
            index_df = non_null_df.select(self._id, table.part_name(), F.lit(copy_id))
            with self._in_catalog(manifest["buckets"]) as table_name:
                index_df.repartition(manifest["buckets"], _ID_COLUMN).write.insertInto(
                    table_name
                )
            manifest["of_part"] = {
                part: manifest["of_part"].get(part, copy_id) for part in table.parts()
            }
            journal.add(manifest)
        return manifest

    @contextmanager
    def _in_catalog(self, num_buckets: int) -> Iterator[str]:
        """Register a catalog table, as bucketing requires. It is external, so DROP keeps files."""
        table_name = f"odograph_ids_{uuid.uuid4().hex}"
        location = Folder(self._spark, self._path).qualified().replace("'", r"\'")
        self._spark.sql(
            f"CREATE TABLE {table_name} ({_ID_COLUMN} string, part string, copy string) USING parquet"
            f" PARTITIONED BY (copy) CLUSTERED BY ({_ID_COLUMN}) INTO {num_buckets} BUCKETS"
            f" LOCATION '{location}'"
        )
        try:
            yield table_name
        finally:
            self._spark.sql(f"DROP TABLE {table_name}")
