"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

In each iteration, every node maps to the node with the lowest hash among itself and its neighbours.
The graph shrinks by a constant factor regardless of its shape, so a chain of a million nodes takes
about twenty iterations, each cheaper than the last, and no component is collected in a single task.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odograph.operators.joins import null_safe_join
from odograph.runtime import materialize_with_metrics

# Contraction never adds edges, so the previous edge count bounds the number of output files needed.
_EDGES_PER_FILE = 250_000


def with_connected_components(
    nodes: DataFrame, edges: DataFrame, node_column: str
) -> DataFrame:
    """Add a `component` label that two nodes share if and only if `edges` connect them.

    `edges` has the columns `source` and `target`, which hold values of `node_column`.
    """
    mappings = []
    edges, metrics = materialize_with_metrics(_normalize_edges(edges))
    while metrics["rows"]:
        mappings.append(_find_representatives(edges, seed=len(mappings)))
        num_files = metrics["rows"] // _EDGES_PER_FILE + 1
        edges, metrics = materialize_with_metrics(
            _contract_edges(edges, mappings[-1]).coalesce(num_files)
        )

    singletons = nodes.withColumn("component", F.col(node_column))
    if not mappings:
        return singletons
    final_mapping = reduce(
        lambda acc, mapping: _relabel_nodes(mapping, "leader", acc), reversed(mappings)
    )
    return _relabel_nodes(singletons, "component", final_mapping)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = ("source", "target")
    ordered = edges.select(
        F.least(*endpoints).alias("source"), F.greatest(*endpoints).alias("target")
    )
    return ordered.where("source != target").distinct()


def _find_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each `node` in `edges` to the representative (`leader`) that it merges into."""
    source_hash, target_hash = (
        F.xxhash64(F.lit(seed), endpoint) for endpoint in ("source", "target")
    )
    min_hash_node = F.when(source_hash <= target_hash, F.col("source")).otherwise(
        F.col("target")
    )
    return (
        edges.withColumn("node", F.explode(F.array("source", "target")))
        .groupBy("node")
        .agg(F.min_by(min_hash_node, F.least(source_hash, target_hash)).alias("leader"))
    )


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace the nodes in `column` with their representatives; unmapped nodes are unchanged."""
    # Null-safe join keys force a new shuffle on both sides, so AQE can split skewed partitions.
    joined = null_safe_join(df, mapping.toDF(column, "_leader"), [column], "left")
    return joined.withColumn(column, F.coalesce("_leader", column)).drop("_leader")


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    return _normalize_edges(
        _relabel_nodes(_relabel_nodes(edges, "source", mapping), "target", mapping)
    )
