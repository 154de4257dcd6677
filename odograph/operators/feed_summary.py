"""Run all `profiling` checks on a feed, producing a count and a preview for each anomaly type."""

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odograph.functions.clock import arrival_delay, is_late
from odograph.functions.faults import has_impossible_speed, is_from_future, is_off_globe
from odograph.operators import profiling
from odograph.operators.joins import get_top_n_per_key
from odograph.operators.profiling import PREVIEW_ROWS
from odograph.runtime import run_concurrently, materialize_with_metrics, collect_metrics
from odograph.schemas import EVENT_COLUMNS
from odograph.thresholds import TOP_N

# Row-level predicates, which can all be counted in a single scan.
ROW_LEVEL_CHECKS = {
    "future_events": is_from_future,
    "invalid_coordinates": is_off_globe,
    "impossible_speeds": has_impossible_speed,
    "late_events": is_late,
}
# Cross-row checks, each of which requires a shuffle.
CROSS_ROW_CHECKS = {
    "duplicate_rows": profiling.duplicate_rows,
    "weak_coverage_zones": partial(profiling.weak_coverage_zones, in_order=False),
    "driver_changes_raw": partial(profiling.driver_changes_raw, in_order=False),
    "odometer_resets": profiling.odometer_resets,
}


def count_anomalies(events: DataFrame) -> DataFrame:
    """Return one row per anomaly check, with its name as `measure` and its row count as `total`."""
    wide_counts = [
        events.agg(
            *(total.alias(name) for name, total in _row_level_anomaly_counts().items())
        ),
        *(
            check(events).agg(F.count("*").alias(name))
            for name, check in CROSS_ROW_CHECKS.items()
        ),
    ]
    return reduce(
        DataFrame.union,
        (df.unpivot([], None, "measure", "total") for df in wide_counts),
    )


def build_preview(name: str, df: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Return the first rows of `df`, or the `TOP_N` late events or zones, per `group_by` key if given."""
    order_by, limit = ["ingest_seq"], PREVIEW_ROWS
    match name:
        case "late_events":
            order_by = [arrival_delay().desc(), "ingest_seq"]
            limit = TOP_N
        case "weak_coverage_zones":
            order_by = profiling.zone_sort_order()
            limit = TOP_N
        case "driver_changes_raw":
            order_by = profiling.DRIVER_CHANGE_ORDER
    if not group_by:
        return df.orderBy(*order_by).limit(limit)
    return get_top_n_per_key(df, group_by, order_by, limit)


def profile_feed(
    events: DataFrame, write: Callable[[str, DataFrame], object]
) -> DataFrame:
    """Write the feed's column summary, sensor statistics, and event and anomaly previews via `write`.

    Returns the same counts as `count_anomalies`, plus the row count, column count and null count
    per column. Each cross-row check is computed once and reused for its preview and its count.
    """
    single_row_df = events.sparkSession.range(0, 1, 1, 1)

    def write_preview(name: str, df: DataFrame) -> None:
        write(name, build_preview(name, df))

    def collect_row_level_counts() -> dict[str, int]:
        null_counts = {
            f"null_{name}": F.expr(f"count_if({name} IS NULL)")
            for name in EVENT_COLUMNS
        }
        totals = collect_metrics(events, **null_counts, **_row_level_anomaly_counts())
        non_null_counts = F.lit(
            [totals["rows"] - totals[name] for name in null_counts]
        ).cast("array<bigint>")
        counts_df = single_row_df.select(
            F.lit(totals["rows"]).cast("bigint"), non_null_counts
        )
        write(
            "columns",
            profiling.describe_columns_from_counts(
                counts_df, events.select(*EVENT_COLUMNS).dtypes
            ),
        )
        return {"columns": len(EVENT_COLUMNS), **totals}

    def run_cross_row_check(name: str) -> dict[str, int]:
        anomalies, metrics = materialize_with_metrics(CROSS_ROW_CHECKS[name](events))
        write_preview(name, anomalies)
        return {name: metrics["rows"]}

    preview_inputs = {
        name: events.where(predicate()) for name, predicate in ROW_LEVEL_CHECKS.items()
    }
    preview_inputs |= {
        "first_rows": events,
        "late_events": profiling.late_events(events),
    }
    count_tasks = [
        collect_row_level_counts,
        *(partial(run_cross_row_check, name) for name in CROSS_ROW_CHECKS),
    ]
    results = run_concurrently(
        events.sparkSession,
        *count_tasks,
        lambda: write("sensor_statistics", profiling.sensor_statistics(events)),
        *(partial(write_preview, name, df) for name, df in preview_inputs.items()),
    )
    totals = reduce(dict.__or__, results[: len(count_tasks)])
    stack_args = ", ".join(f"'{name}', {total}L" for name, total in totals.items())
    return single_row_df.selectExpr(
        f"stack({len(totals)}, {stack_args}) AS (measure, total)"
    )


def _row_level_anomaly_counts() -> dict[str, Column]:
    return {
        name: F.count_if(predicate()) for name, predicate in ROW_LEVEL_CHECKS.items()
    }
