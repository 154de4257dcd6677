"""As-of and time range joins that avoid a per-key cross join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odograph.operators.series import OrderedSeries
from odograph.runtime import materialize

# Ranges are joined to whole blocks of points, so each over-reads by less than two blocks.
POINTS_PER_BLOCK = 128
_BLOCKS_PER_ARRAY = 65_536


def as_of_join(
    probes: DataFrame,
    points: DataFrame,
    key: str,
    as_of_col: str,
    time_col: str,
    tiebreaker: str,
) -> DataFrame:
    """Add a `point` struct to each probe: the latest point for its key at or before `as_of_col`.

    Points are ordered by `time_col`, and the greatest `tiebreaker` wins ties. Probes and points are
    unioned into one sorted series, so no probe is compared with more than one point.
    """
    value_cols = [
        name for name in points.columns if name not in (key, time_col, tiebreaker)
    ]
    point_rows = points.dropna(subset=[key, time_col]).select(
        key,
        F.col(time_col).alias("_at"),
        F.lit(False).alias("_is_probe"),
        F.xxhash64(tiebreaker).alias("_spread"),
        F.struct(time_col, tiebreaker, *value_cols).alias("_point"),
    )
    probe_rows = probes.withColumns(
        {
            "_at": F.col(as_of_col),
            "_is_probe": F.lit(True),
            "_spread": F.xxhash64(*probes.columns),
        }
    )
    timeline = point_rows.unionByName(probe_rows, allowMissingColumns=True)
    series = OrderedSeries(timeline, [key], ["_at", "_is_probe", "_spread"])
    matched = series.with_earlier_max("point", F.col("_point")).rows
    return matched.where("_is_probe").select(*probes.columns, "point")


def range_join(
    ranges: DataFrame,
    points: DataFrame,
    key: str,
    bounds: tuple[str, str],
    time_col: str,
    tiebreaker: str,
) -> DataFrame:
    """Join each distinct range to the points with the same key and `time_col` within `bounds`.

    Both bounds are inclusive. Returns the structs `range` and `point`, plus `point_no`, the point's
    1-based position in its range, ordered by `time_col` and the unique `tiebreaker`.

    Sorting the bounds together with the points converts each range to a span of point ranks, and
    spans are equi-joined to points on blocks of ranks. The cost scales with the output size rather
    than the duration of a range, and numbering needs no per-range window.
    """
    start_col, end_col = bounds
    point_rows = points.dropna(subset=[key, time_col]).select(
        key,
        F.col(time_col).alias("at"),
        F.lit(0).alias("side"),
        F.col(tiebreaker).alias("tie"),
        F.struct(*points.columns).alias("point"),
    )
    bound_rows = ranges.where(
        F.isnotnull(key) & (F.col(start_col) <= F.col(end_col))
    ).select(
        key,
        F.stack(F.lit(2), start_col, F.lit(-1), end_col, F.lit(1)).alias("at", "side"),
        F.xxhash64(*ranges.columns).alias("spread"),
        F.struct(*ranges.columns).alias("range"),
    )
    timeline = point_rows.unionByName(bound_rows, allowMissingColumns=True)
    series = OrderedSeries(timeline, [key], ["at", "side", "tie", "spread"])
    is_point = F.col("side") == 0
    ranked = series.with_running_total("rank", is_point.cast("int")).rows
    ranked = materialize(ranked.select(key, "side", "rank", "range", "point"))

    spans = (
        ranked.where(~is_point)
        .groupBy(key, "range")
        .agg((F.min("rank") + 1).alias("first_rank"), F.max("rank").alias("last_rank"))
        .where("first_rank <= last_rank")
    )
    return (
        ranked.where(is_point)
        .select(key, _block_index("rank").alias("block"), "rank", "point")
        .join(_explode_blocks(spans), [key, "block"])
        .where("rank BETWEEN first_rank AND last_rank")
        .selectExpr("range", "point", "rank - first_rank + 1 AS point_no")
    )


def _block_index(rank_col: str) -> Column:
    return F.expr(f"{rank_col} DIV {POINTS_PER_BLOCK}")


def _explode_blocks(spans: DataFrame) -> DataFrame:
    """Explode each span into one row per `block`, in two steps to limit the array size."""
    first_block = _block_index("first_rank")
    last_block = _block_index("last_rank")
    chunks = F.sequence(first_block, last_block, F.lit(_BLOCKS_PER_ARRAY))
    blocks = F.sequence(
        "chunk", F.least(F.col("chunk") + (_BLOCKS_PER_ARRAY - 1), last_block)
    )
    return spans.withColumn("chunk", F.explode(chunks)).withColumn(
        "block", F.explode(blocks)
    )
