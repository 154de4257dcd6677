"""Spatial joins between points and nearby places, using an Earth-centred 3D grid index.

Each place is indexed under the cubic cells (at most eight) that its search radius overlaps, and
each point probes only its own cell. Cells are the same size everywhere, so the poles and the
antimeridian need no special handling.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odograph.functions.geo import AXES, cartesian_km, distance_from_km
from odograph.operators.joins import SkewAwareLookup

# Added to every search radius so that floating-point error cannot drop a match at a cell boundary.
MARGIN_KM = 1e-6


def grid_cell_key(point: Sequence[Column], cell_size: Column) -> Column:
    """Return a hashed join key for the grid cell containing `point`. Collisions are rare."""
    return F.xxhash64(cell_size, *(F.floor(coord / cell_size) for coord in point))


def grid_cell_keys_between(
    min_corner: Sequence[Column], max_corner: Sequence[Column], cell_size: Column
) -> Column:
    """Return the distinct keys of the grid cells that a bounding box overlaps.

    The box must be no wider than `cell_size`.
    """
    indices = [
        (F.floor(low / cell_size), F.floor(high / cell_size))
        for low, high in zip(min_corner, max_corner)
    ]
    return F.array_distinct(
        F.array(*(F.xxhash64(cell_size, *cell) for cell in product(*indices)))
    )


def join_within_distance(
    points: DataFrame, places: DataFrame, radius_km: float
) -> DataFrame:
    """Join each point to every place within `radius_km`, adding struct `place` and `distance_km`."""
    cell_size = 2 * (radius_km + 2 * MARGIN_KM)
    return _join_on_grid(
        points,
        places.withColumn("reach_km", F.lit(radius_km)),
        F.lit(cell_size),
        [cell_size],
    )


def join_within_place_radius(points: DataFrame, places: DataFrame) -> DataFrame:
    """Join like `join_within_distance`, using each place's own `reach_km` as the radius.

    Each place is indexed at the power-of-two cell size that fits its radius, so one very large
    radius does not coarsen the grid for the others. The Earth's size limits this to a few dozen
    grid resolutions.
    """
    cell_size = F.pow(
        F.lit(2.0), F.ceil(F.log2(2 * (F.col("reach_km") + 2 * MARGIN_KM)))
    )
    cell_sizes = [
        row.side for row in places.select(cell_size.alias("side")).distinct().collect()
    ]
    return _join_on_grid(points, places, cell_size, cell_sizes)


def _join_on_grid(
    points: DataFrame, places: DataFrame, cell_size: Column, cell_sizes: list[float]
) -> DataFrame:
    position = [F.col(axis) for axis in AXES]
    cell_size_col = F.col("_side")
    radius = F.col("reach_km") + MARGIN_KM
    min_corner = [coord - radius for coord in position]
    max_corner = [coord + radius for coord in position]
    cartesian_columns = cartesian_km()
    index_df = places.withColumns({**cartesian_columns, "_side": cell_size}).select(
        F.struct(*places.columns).alias("place"),
        F.explode(grid_cell_keys_between(min_corner, max_corner, cell_size_col)).alias(
            "_cube"
        ),
    )
    probe_df = (
        points.withColumns(cartesian_columns)
        .withColumn("_side", F.explode(F.lit(cell_sizes).cast("array<double>")))
        .withColumn("_cube", grid_cell_key(position, cell_size_col))
    )
    return (
        SkewAwareLookup(probe_df, index_df, ["_cube"])
        .join("inner")
        .select(
            *points.columns, "place", distance_from_km("place").alias("distance_km")
        )
        .where("distance_km <= place.reach_km")
    )
