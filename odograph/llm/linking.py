"""Connect similar members within groups of any size, without materializing all pairs.

Each task runs a breadth-first search over a block of members and emits one edge per member. When a
group spans several blocks, its pivot (the minimum id) is replicated to each. Members that reach the
pivot within their block are already connected, so a large group of near duplicates takes linear
work. Only the remaining, unresolved members are compared against every block, which makes the
result exact. The caller can supply a fallback for groups with too many unresolved members.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odograph.llm import arrays
from odograph.llm.tasks import map_batches
from odograph.operators.components import with_connected_components
from odograph.operators.joins import SkewAwareLookup
from odograph.runtime import materialize, materialize_with_metrics

# Takes a block's rows and returns a predicate for which `others` are similar to a `member`.
SimilarityFactory = Callable[[pa.RecordBatch], Callable[[int, np.ndarray], np.ndarray]]

_ROWS_PER_BATCH = 10_000


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    func: Callable[[pa.RecordBatch], Sequence[np.ndarray]],
    output_columns: Sequence[str],
) -> DataFrame:
    """Apply `func` to each sorted group of bounded size. Key and output columns must be longs.

    Unlike `applyInArrow`, this transfers many small groups to Python in a single batch.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results, n_rows = [], 0
        for group in _groups(batches, keys):
            results.append(func(group))
            n_rows += len(group)
            if n_rows >= _ROWS_PER_BATCH:
                yield pa.record_batch(
                    list(map(np.concatenate, zip(*results))), list(output_columns)
                )
                results, n_rows = [], 0
        if results:
            yield pa.record_batch(
                list(map(np.concatenate, zip(*results))), list(output_columns)
            )

    sorted_df = df.repartition(*keys).sortWithinPartitions(*keys, *order_by)
    return map_batches(
        sorted_df,
        process_partition,
        ", ".join(f"{name} long" for name in output_columns),
    )


def _groups(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        starts, sizes = arrays.find_runs(*(batch[key].to_numpy() for key in keys))
        yield from map(batch.slice, starts[:-1].tolist(), sizes[:-1].tolist())
        pending = [batch.slice(starts[-1])]
    yield from pending


class SimilarityEdges(NamedTuple):
    """Edges (`source`, `target`) found `within` blocks and, if there are any, `across` blocks."""

    within: DataFrame
    across: DataFrame | None = None

    def all(self) -> DataFrame:
        """Return the union of the within-block and cross-block edges."""
        return self.within if self.across is None else self.within.union(self.across)

    def components(self) -> DataFrame:
        """Label each `doc_id` that has an edge with its connected `component`."""
        return _label_components(self.all())

    def least_ids(self) -> DataFrame:
        """Map each `doc_id` connected to a smaller id to its component's minimum id (`least`).

        Requires disjoint groups, so that within-block edges already point to local minimum ids.
        """
        local_roots = self.within.toDF("doc_id", "root")
        if self.across is None:
            return local_roots.toDF("doc_id", "least")
        root_components = materialize(_label_components(self.across)).toDF(
            "root", "component"
        )
        min_ids = root_components.groupBy("component").agg(F.min("root").alias("least"))
        lookup = SkewAwareLookup(
            local_roots,
            SkewAwareLookup(root_components, min_ids, ["component"]).join("inner"),
            ["root"],
        )
        return lookup.join("left").select(
            "doc_id", F.coalesce("least", "root").alias("least")
        )


def find_spanning_edges(
    members: DataFrame,
    similarity: SimilarityFactory,
    max_unresolved: float = math.inf,
    link_large_groups: Callable[[DataFrame], DataFrame] | None = None,
) -> SimilarityEdges:
    """Return edges with the same connected components as all similar pairs within each group.

    `members` has one row per `group` and `doc_id`, with the columns that `similarity` reads and
    the group's `pivot`, `size` and number of `blocks`. It is scanned again if any group has
    unresolved members. Groups with more than `max_unresolved` of them are delegated to
    `link_large_groups`, which receives their members with the current component label in `known`.
    """
    is_pivot = F.col("doc_id") == F.col("pivot")
    tiles = F.when(is_pivot, _index_range("blocks")).otherwise(F.array(_block_id()))
    singletons = members.withColumn("known", F.col("doc_id"))
    is_unresolved = (F.col("blocks") > 1) & (F.col("root") != F.col("pivot"))
    local_roots, metrics = materialize_with_metrics(
        _find_tile_roots(singletons, tiles, similarity).where(
            (F.col("root") != F.col("known")) | is_unresolved
        ),
        loose=F.count_if(is_unresolved),
    )
    within = local_roots.selectExpr("known AS source", "root AS target")
    if not metrics["loose"]:
        return SimilarityEdges(within)

    unresolved_counts = (
        local_roots.where(is_unresolved)
        .groupBy("group")
        .agg(F.count("*").alias("loose"))
    )
    pending_members = (
        SkewAwareLookup(members, unresolved_counts, ["group"])
        .join("inner")
        .join(
            local_roots.selectExpr("group", "known AS doc_id", "root AS known"),
            ["group", "doc_id"],
        )
    )
    is_large_group = F.col("loose") > max_unresolved
    across = _compare_across_blocks(pending_members.where(~is_large_group), similarity)
    if (
        metrics["loose"] > max_unresolved
        and not unresolved_counts.where(is_large_group).isEmpty()
    ):
        fallback_edges = materialize(
            link_large_groups(pending_members.where(is_large_group))
        )
        root_edges = within.join(
            _ends(fallback_edges).toDF("source"), "source", "left_semi"
        )
        across = across.union(fallback_edges).union(root_edges)
    across, metrics = materialize_with_metrics(
        across.where("source != target").distinct()
    )
    return SimilarityEdges(within, across if metrics["rows"] else None)


def _compare_across_blocks(
    members: DataFrame, similarity: SimilarityFactory
) -> DataFrame:
    """Compare in a grid of tiles, each pairing a block-sized row of unresolved members with a block."""
    n_rows = F.ceil(F.col("loose") / F.col("size") * F.col("blocks"))
    row_id = F.pmod(F.xxhash64("doc_id", "group"), F.col("rows"))
    column_tiles = F.transform(
        _index_range("rows"), lambda row: row * F.col("blocks") + _block_id()
    )
    row_tiles = F.transform(
        _index_range("blocks"), lambda block: row_id * F.col("blocks") + block
    )
    tiles = F.when(F.col("known") == F.col("pivot"), column_tiles).otherwise(
        F.array_union(column_tiles, row_tiles)
    )
    roots = _find_tile_roots(members.withColumn("rows", n_rows), tiles, similarity)
    return roots.selectExpr("known AS source", "root AS target")


def _ends(edges: DataFrame) -> DataFrame:
    return edges.select(
        F.explode(F.array("source", "target")).alias("doc_id")
    ).distinct()


def _label_components(edges: DataFrame) -> DataFrame:
    return with_connected_components(_ends(edges), edges, "doc_id")


def _block_id() -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.col("blocks"))


def _index_range(count_column: str) -> Column:
    return F.sequence(F.lit(0), F.col(count_column) - 1)


def _find_tile_roots(
    members: DataFrame, tiles: Column, similarity: SimilarityFactory
) -> DataFrame:
    """Within each tile, map each distinct `known` label to the minimum connected label (`root`)."""

    def find_roots(tile: pa.RecordBatch) -> list[np.ndarray]:
        labels = tile["known"].to_numpy()
        roots = labels[_find_component_roots(len(tile), similarity(tile))]
        run_starts, _ = arrays.find_runs(labels, roots)
        return [
            *(tile[name].to_numpy()[run_starts] for name in passthrough_columns),
            roots[run_starts],
        ]

    passthrough_columns = ("group", "pivot", "blocks", "known")
    tiled = members.withColumn("tile", F.explode(tiles))
    return map_groups(
        tiled,
        ["group", "tile"],
        ["known", "doc_id"],
        find_roots,
        [*passthrough_columns, "root"],
    )


def _find_component_roots(
    n_members: int, is_similar: Callable[[int, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Return the lowest index in each member's connected component, by breadth-first search."""
    roots = np.arange(n_members)
    unvisited = np.arange(n_members)
    while len(unvisited) > 1:
        component = [unvisited[0]]
        unvisited = unvisited[1:]
        for member in component:
            if not len(unvisited):
                break
            is_neighbor = is_similar(member, unvisited)
            component += unvisited[is_neighbor].tolist()
            unvisited = unvisited[~is_neighbor]
        roots[component] = component[0]
    return roots
