"""Skew-aware window functions over ordered series.

A plain window sorts each key in one task, which fails when one vehicle sends a third of all
events. `OrderedSeries` range-partitions each hot key into slices on the full sort order, so even
rows with identical timestamps (a stuck clock) or a burst of empty frames are split. Windows run per
slice, and one summary row per slice propagates the result across slice boundaries. Without hot
keys, the plan is a single plain window.
"""

import copy
from collections.abc import Callable, Sequence
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from odograph.operators.skew import find_split_points, is_hot_key, with_slice_id
from odograph.runtime import materialize

# Sort order of a vehicle's stored events.
EVENT_ORDER = ("event_time", "tracking_id")


class OrderedSeries:
    """Rows partitioned by `keys` and sorted by `order`, ascending with nulls first.

    `order` should be unique within each key. The constructor counts the rows, unless `size` is
    given, and samples large inputs. If `rows` is expensive to compute, pass as `like` a cheaper
    DataFrame with a similar key distribution, such as the rows before a join.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        like: DataFrame | None = None,
        size: int | None = None,
    ):
        self._rows = rows
        self._order = list(order)
        self._groups = list(keys)
        split_points = find_split_points(
            rows if like is None else like, keys, order, size
        )
        self._is_hot = is_hot_key(keys, split_points) if split_points else None
        if split_points:
            self._rows = with_slice_id(rows, "_slice", keys, order, split_points)
            self._groups.append("_slice")
        self._window = Window.partitionBy(*self._groups).orderBy(*order)
        self._slices_in_order = Window.partitionBy(*keys).orderBy("_slice")

    @property
    def rows(self) -> DataFrame:
        """The input DataFrame with the columns added so far."""
        return self._rows.drop("_slice")

    def where(self, condition: Column | str) -> Self:
        """Filter rows, preserving the partitioning so the next window needs no extra shuffle."""
        return self._over(self._rows.where(condition))

    def with_previous(self, *columns: str, name: str = "previous") -> Self:
        """Add a struct of the previous row's `columns`; null on the first row of a series."""
        return self._with_neighbour(name, F.struct(*columns), F.lag, F.max_by)

    def with_next(self, *columns: str, name: str = "next") -> Self:
        """Add a struct of the next row's `columns`; null on the last row of a series."""
        return self._with_neighbour(name, F.struct(*columns), F.lead, F.min_by)

    def with_running_total(self, name: str, value: Column) -> Self:
        """Add the cumulative sum of a non-null `value`, including the current row."""
        return self._with_running(
            name, value, F.sum, lambda local, carry: local + F.zeroifnull(carry), 0
        )

    def with_total(self, name: str, value: Column) -> Self:
        """Add the sum of `value` over each row's entire series."""
        unbounded = (Window.unboundedPreceding, Window.unboundedFollowing)
        df = self._rows.withColumn(
            name, F.sum(value).over(self._window.rowsBetween(*unbounded))
        )
        carry_value = F.sum("_summary").over(
            self._slices_in_order.rowsBetween(*unbounded)
        )
        return self._carry(
            df,
            name,
            F.sum(value),
            carry_value,
            lambda local, carry: F.coalesce(carry, local),
        )

    def with_earlier_max(self, name: str, value: Column) -> Self:
        """Add the running maximum of `value`, excluding the current row."""
        return self._with_running(name, value, F.max, F.greatest, -1)

    def with_run_number(self, continues_run: Column, name: str = "run") -> Self:
        """Number each series' runs, starting a new one wherever `continues_run` is false or null."""
        return self.with_running_total(name, F.when(continues_run, 0).otherwise(1))

    def _with_neighbour(
        self, name: str, value: Column, offset_fn: Callable, boundary_fn: Callable
    ) -> Self:
        df = self._rows.withColumn(name, offset_fn(value).over(self._window))
        carry_value = offset_fn("_summary").over(self._slices_in_order)
        return self._carry(
            df,
            name,
            boundary_fn(value, F.struct(*self._order)),
            carry_value,
            F.coalesce,
        )

    def _with_running(
        self,
        name: str,
        value: Column,
        agg_fn: Callable,
        merge_fn: Callable,
        frame_end: int,
    ) -> Self:
        running_window = self._window.rowsBetween(Window.unboundedPreceding, frame_end)
        df = self._rows.withColumn(name, agg_fn(value).over(running_window))
        preceding_slices = self._slices_in_order.rowsBetween(
            Window.unboundedPreceding, -1
        )
        carry_value = agg_fn("_summary").over(preceding_slices)
        return self._carry(df, name, agg_fn(value), carry_value, merge_fn)

    def _carry(
        self,
        rows: DataFrame,
        name: str,
        slice_summary: Column,
        carry_value: Column,
        merge_fn: Callable,
    ) -> Self:
        """Merge each slice's partial result in `name` with the value carried from other slices."""
        if self._is_hot is None:
            return self._over(rows)
        slice_key = F.struct(*self._groups)
        # Materialize to truncate the lineage, so later steps do not re-plan all the earlier ones.
        per_slice_df = materialize(
            self._rows.where(self._is_hot)
            .groupBy(*self._groups)
            .agg(slice_summary.alias("_summary"))
            .select(slice_key.alias("_address"), carry_value.alias("_carried"))
        )
        # Safe to broadcast: `skew.MAX_SLICES` bounds the number of slices for any input size.
        joined_df = rows.join(
            F.broadcast(per_slice_df), slice_key == F.col("_address"), "left"
        )
        merged_df = joined_df.withColumn(name, merge_fn(F.col(name), F.col("_carried")))
        return self._over(merged_df.drop("_address", "_carried"))

    def _over(self, rows: DataFrame) -> Self:
        series = copy.copy(self)
        series._rows = rows
        return series


def build_vehicle_series(
    history: DataFrame, like: DataFrame | None = None
) -> OrderedSeries:
    """Build a series of each vehicle's stored events in event-time order."""
    return OrderedSeries(history, ["vehicle_id"], EVENT_ORDER, like)


def first_event_value(name: str) -> Column:
    """Return an aggregate of the column's value at the group's earliest event, even if null."""
    return F.min_by(name, F.struct(*EVENT_ORDER))


def last_event_value(name: str) -> Column:
    """Return an aggregate of the column's value at the group's latest event, even if null."""
    return F.max_by(name, F.struct(*EVENT_ORDER))
