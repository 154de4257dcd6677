"""Exact DBSCAN (Ester et al., 1996) on the sphere, using a grid as in Gan and Tao (2015).

Space is partitioned into boxes small enough that all points in a box are neighbours. A box with at
least `min_points` points is dense (`is_crowded`): its points are all core points and form a single
*unit*. Every other point is its own unit. The number of units near any unit is bounded, regardless
of the number of points.

A singleton unit is compared with the points of nearby units. Two dense boxes are linked by any one
pair of neighbouring points; if their bounds are inconclusive, they are subdivided until the pair is
resolved. The cost is therefore linear in the number of points, even under heavy spatial skew, such
as when most points lie in one tunnel.
"""

import math
from collections.abc import Sequence
from functools import partial, reduce
from itertools import count
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odograph.functions.geo import AXES, cartesian_km, chord_km, distance_between_km
from odograph.operators.components import with_connected_components
from odograph.operators.joins import SkewAwareLookup
from odograph.operators.proximity import (
    MARGIN_KM,
    grid_cell_key,
    grid_cell_keys_between,
)
from odograph.runtime import run_concurrently, materialize

# Boxes with at most this many points are compared point by point instead of being subdivided.
SMALL_BOX_THRESHOLD = 32
# After this many halvings, a box is too small to contain two distinct positions.
_MAX_HALVINGS = 40
_EDGE_COLUMNS = ["source", "target"]


def dbscan(
    points: DataFrame,
    key: str,
    reach_km: float,
    min_points: int,
    few_points: int = SMALL_BOX_THRESHOLD,
) -> DataFrame:
    """Cluster geographic points, adding `point_role` (core, border or noise) and `cluster_id`.

    A cluster's ID is the minimum `key` of its core points; keys must be unique. A border point is
    assigned the lowest cluster ID among its core neighbours.
    """
    members = materialize(_assign_boxes(points, key, reach_km, min_points))
    pairs = materialize(_find_nearby_box_pairs(_compute_box_bounds(members), reach_km))
    neighbour_counts, dense_edges = run_concurrently(
        points.sparkSession,
        partial(_count_neighbours, pairs, members, reach_km),
        partial(_find_dense_cell_links, pairs, members, reach_km, few_points),
    )

    neighbour_totals = neighbour_counts.groupBy("source").agg(
        F.sum("points").alias("points")
    )
    core_units = (
        pairs.where("a.is_crowded AND source = target")
        .select("source")
        .union(neighbour_totals.where(F.col("points") >= min_points).select("source"))
    )
    core_edges = neighbour_counts.join(core_units, "source", "left_semi").join(
        core_units.toDF("target"), "target", "left_semi"
    )
    edges = core_edges.select(*_EDGE_COLUMNS).union(dense_edges)
    labels = _assign_cluster_labels(
        with_connected_components(core_units.toDF("unit"), edges, "unit"),
        neighbour_counts,
    )
    labelled = (
        SkewAwareLookup(members, labels, ["unit"])
        .join("left")
        .fillna({"point_role": "noise"})
    )
    return labelled.select(*points.columns, "point_role", "cluster_id")


def _box_side_km(reach_km: float) -> float:
    return (chord_km(reach_km) - MARGIN_KM) / math.sqrt(len(AXES))


def _grid_index(reach_km: float, depth: int) -> Column:
    scaled = (F.col(axis) / _box_side_km(reach_km) * 2.0**depth for axis in AXES)
    return F.struct(*map(F.floor, scaled))


def _assign_boxes(
    points: DataFrame, key: str, reach_km: float, min_points: int
) -> DataFrame:
    """Add each point's Cartesian coordinates, `unit` and `box` (initially equal to `unit`)."""
    with_cell = points.withColumns(cartesian_km()).withColumn(
        "cell", _grid_index(reach_km, 0)
    )
    dense_cells = (
        with_cell.groupBy("cell")
        .agg(F.min(key).alias("least_key"), F.count("*").alias("size"))
        .where(F.col("size") >= min_points)
    )
    unit = F.coalesce("least_key", key)
    return (
        SkewAwareLookup(with_cell, dense_cells, ["cell"])
        .join("left")
        .withColumns(
            {"unit": unit, "box": unit, "is_crowded": F.isnotnull("least_key")}
        )
        .drop("cell", "least_key", "size")
    )


def _compute_box_bounds(members: DataFrame, also_by: Sequence[str] = ()) -> DataFrame:
    """Return a `bounds` struct per box with its point count, extent and a sample position."""
    group_keys = ["box", "unit", "is_crowded"]
    bounds = F.struct(
        *group_keys,
        F.count("*").alias("size"),
        F.struct(*(F.min(axis).alias(axis) for axis in AXES)).alias("low"),
        F.struct(*(F.max(axis).alias(axis) for axis in AXES)).alias("high"),
        F.min(F.struct("latitude", "longitude")).alias("sample"),
    )
    return (
        members.groupBy(*group_keys, *also_by)
        .agg(bounds.alias("bounds"))
        .drop(*group_keys)
    )


def _extents_within_reach(
    a: tuple[str, str], b: tuple[str, str], reach_km: float
) -> Column:
    """Check whether two extents, each given as (low, high) struct names, are within `reach_km`."""
    (a_low, a_high), (b_low, b_high) = a, b
    gaps = (
        F.expr(
            f"greatest(0D, {a_low}.{axis} - {b_high}.{axis}, {b_low}.{axis} - {a_high}.{axis})"
        )
        for axis in AXES
    )
    return (
        reduce(add, (gap * gap for gap in gaps))
        <= (chord_km(reach_km) + MARGIN_KM) ** 2
    )


def _filter_nearby_boxes(candidates: DataFrame, reach_km: float) -> DataFrame:
    """Keep pairs of bounds `a` and `b` within `reach_km`, with units as `source` and `target`."""
    nearby = candidates.where(
        _extents_within_reach(("a.low", "a.high"), ("b.low", "b.high"), reach_km)
    )
    return nearby.selectExpr("a.unit AS source", "b.unit AS target", "a", "b")


def _find_nearby_box_pairs(boxes: DataFrame, reach_km: float) -> DataFrame:
    """Return all box pairs that pass `_filter_nearby_boxes`, in both directions and with self-pairs."""
    search_radius = reach_km + _box_side_km(reach_km) + MARGIN_KM
    cell_size = F.lit(2 * (search_radius + MARGIN_KM))
    corner = [F.col(f"bounds.low.{axis}") for axis in AXES]
    nearby_cells = grid_cell_keys_between(
        [c - search_radius for c in corner],
        [c + search_radius for c in corner],
        cell_size,
    )
    left = boxes.select(
        F.col("bounds").alias("a"), grid_cell_key(corner, cell_size).alias("cube")
    )
    right = boxes.select(
        F.col("bounds").alias("b"), F.explode(nearby_cells).alias("cube")
    )
    return _filter_nearby_boxes(left.join(right, "cube"), reach_km)


def _join_box_points(
    boxes: DataFrame, members: DataFrame, point_column: str
) -> DataFrame:
    """Join each row of `boxes` to the points in its `box`, as the struct `point_column`."""
    points = members.select(
        "box", F.struct("latitude", "longitude", *AXES).alias(point_column)
    )
    return SkewAwareLookup(points, boxes, ["box"]).join("inner")


def _find_neighbours(
    probes: DataFrame, members: DataFrame, reach_km: float
) -> DataFrame:
    """Return each probe's `source` and `target` once per neighbour of its point `p` in box `b`."""
    candidates = probes.where(
        _extents_within_reach(("p", "p"), ("b.low", "b.high"), reach_km)
    )
    return (
        _join_box_points(candidates.select(*_EDGE_COLUMNS, "p", "b.box"), members, "q")
        .where(
            _extents_within_reach(("p", "p"), ("q", "q"), reach_km)
            & (distance_between_km("p", "q") <= reach_km)
        )
        .select(*_EDGE_COLUMNS)
    )


def _count_neighbours(
    pairs: DataFrame, members: DataFrame, reach_km: float
) -> DataFrame:
    """Count the `points` in unit `target` that are neighbours of the singleton unit `source`."""
    probes = pairs.where("NOT a.is_crowded").withColumn(
        "p", F.struct("a.sample.*", "a.low.*")
    )
    neighbours = _find_neighbours(probes, members, reach_km)
    return materialize(
        neighbours.groupBy(*_EDGE_COLUMNS).agg(F.count("*").alias("points"))
    )


def _find_dense_cell_links(
    pairs: DataFrame, members: DataFrame, reach_km: float, few_points: int
) -> DataFrame:
    """Return the edges between dense units that have at least one pair of neighbouring points."""
    pairs = pairs.where("a.is_crowded AND b.is_crowded AND source < target")
    samples_in_reach = distance_between_km("a.sample", "b.sample") <= reach_km
    # Subdivision cannot separate coincident points, but they only need to be compared once.
    size_a, size_b = (f"IF({box}.low = {box}.high, 0, {box}.size)" for box in "ab")
    is_small = F.expr(f"least({size_a}, {size_b})") <= few_points
    a_is_smaller = f"{size_a} <= {size_b}"
    smaller_first = [
        f"IF({a_is_smaller}, a, b).box AS box",
        f"IF({a_is_smaller}, b, a) AS b",
    ]
    edges = []
    for depth in count(1):
        sample_edges = pairs.where(samples_in_reach).select(*_EDGE_COLUMNS)
        small_pairs = pairs.where(~samples_in_reach & is_small).selectExpr(
            *_EDGE_COLUMNS, *smaller_first
        )
        pointwise_edges = _find_neighbours(
            _join_box_points(small_pairs, members, "p").distinct(), members, reach_km
        )
        edges.append(materialize(sample_edges.union(pointwise_edges).distinct()))
        unresolved = pairs.where(~is_small).join(edges[-1], _EDGE_COLUMNS, "left_anti")
        if unresolved.isEmpty():
            return reduce(DataFrame.union, edges)
        if depth > _MAX_HALVINGS:
            raise ArithmeticError(
                f"Two boxes are still unsettled after {_MAX_HALVINGS} halvings"
            )
        pairs, members = _subdivide_boxes(unresolved, members, reach_km, depth)


def _subdivide_boxes(
    pairs: DataFrame, members: DataFrame, reach_km: float, depth: int
) -> tuple[DataFrame, DataFrame]:
    """Halve the boxes of `pairs` along each axis; return the nearby child pairs and the members."""
    parents = pairs.selectExpr("a.box AS parent_a", "b.box AS parent_b")
    parent_boxes = parents.select(
        F.explode(F.array("parent_a", "parent_b")).alias("box")
    )
    child_columns = {
        "parent": F.col("box"),
        "box": _grid_index(reach_km, depth).cast("string"),
    }
    members = materialize(
        SkewAwareLookup(members, parent_boxes, ["box"])
        .join("left_semi")
        .withColumns(child_columns)
    )
    child_bounds = _compute_box_bounds(members, also_by=["parent"])
    candidates = parents.join(child_bounds.toDF("parent_a", "a"), "parent_a").join(
        child_bounds.toDF("parent_b", "b"), "parent_b"
    )
    return materialize(_filter_nearby_boxes(candidates, reach_km)), members


def _assign_cluster_labels(
    core_units: DataFrame, neighbour_counts: DataFrame
) -> DataFrame:
    """Return the role and cluster ID of each non-noise unit, given the core units' components."""
    core_units = materialize(core_units)
    cluster_ids = core_units.groupBy("component").agg(F.min("unit").alias("cluster_id"))
    core_labels = (
        SkewAwareLookup(core_units, cluster_ids, ["component"])
        .join("inner")
        .select("unit", "cluster_id")
    )
    border_labels = (
        neighbour_counts.join(core_labels.toDF("target", "cluster_id"), "target")
        .groupBy(F.col("source").alias("unit"))
        .agg(F.min("cluster_id").alias("cluster_id"))
        .join(core_units, "unit", "left_anti")
    )
    return core_labels.withColumn("point_role", F.lit("core")).unionByName(
        border_labels.withColumn("point_role", F.lit("border"))
    )
