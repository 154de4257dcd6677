"""Profile CSV files before loading, computing per-file results in a shared set of Spark jobs."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odograph.operators import profiling
from odograph.operators.feed_summary import (
    CROSS_ROW_CHECKS,
    ROW_LEVEL_CHECKS,
    build_preview,
)
from odograph.operators.parsing import header_widths, infer_csv_types, parse_csv_lines
from odograph.operators.validation import summarise_batches
from odograph.runtime import run_concurrently, materialize
from odograph.schemas import EVENT_COLUMNS, LINE_TYPES, SENSOR_COLUMNS

_FILE_COLUMN = "file_name"
_VALIDATION_COUNT_COLUMNS = ("accepted_records", "rejected_records")
_STATISTIC_COLUMNS = {
    "mean": "mean_value",
    "std": "std_value",
    "min": "min_value",
    **{name: name for name in profiling.QUARTILES},
    "max": "max_value",
}


def profile_files(
    lines: DataFrame, write: Callable[[str, DataFrame], object]
) -> DataFrame:
    """Write each file's inferred schema, malformed lines, and event and anomaly previews via `write`.

    Returns one `value` per `file_name` and `measure`, covering row, column, null and anomaly
    counts, the number of records validation would accept and reject, and sensor statistics.
    Only the sensor statistics can be null.
    """
    parsed = materialize(parse_csv_lines(lines))
    is_event = F.isnull("problem")
    events = parsed.where(is_event).selectExpr(
        _FILE_COLUMN, "line_no AS ingest_seq", *EVENT_COLUMNS
    )

    def write_preview(name: str, df: DataFrame) -> None:
        write(name, build_preview(name, df, [_FILE_COLUMN]))

    def run_cross_row_check(name: str) -> DataFrame:
        anomalies = materialize(CROSS_ROW_CHECKS[name](events, by=[_FILE_COLUMN]))
        write_preview(name, anomalies)
        return _unpivot_measures(
            anomalies.groupBy(_FILE_COLUMN).agg(F.count("*").alias(name))
        )

    results = run_concurrently(
        lines.sparkSession,
        *(partial(run_cross_row_check, name) for name in CROSS_ROW_CHECKS),
        lambda: _compute_file_statistics(events),
        lambda: write("columns", infer_csv_types(lines)),
        lambda: write(
            "unreadable_lines", parsed.where(~is_event).select(*LINE_TYPES, "problem")
        ),
        partial(write_preview, "first_rows", events),
        *(
            partial(write_preview, name, events.where(predicate()))
            for name, predicate in ROW_LEVEL_CHECKS.items()
        ),
    )
    row_level_counts = parsed.groupBy(_FILE_COLUMN).agg(
        F.count_if(is_event).alias("rows"),
        F.count("problem").alias("unreadable_lines"),
        *(
            F.count_if(is_event & F.isnull(name)).alias(f"null_{name}")
            for name in EVENT_COLUMNS
        ),
        *(
            F.count_if(predicate()).alias(name)
            for name, predicate in ROW_LEVEL_CHECKS.items()
        ),
    )
    files = header_widths(lines)
    validation_counts = summarise_batches(events, _FILE_COLUMN).select(
        _FILE_COLUMN, *_VALIDATION_COUNT_COLUMNS
    )
    measure_dfs = [
        *results[: len(CROSS_ROW_CHECKS) + 1],
        *map(_unpivot_measures, (files, row_level_counts, validation_counts)),
    ]

    count_names = [
        "columns",
        *row_level_counts.columns[1:],
        *CROSS_ROW_CHECKS,
        *_VALIDATION_COUNT_COLUMNS,
    ]
    stat_names = [
        f"{stat}_{sensor}" for sensor in SENSOR_COLUMNS for stat in _STATISTIC_COLUMNS
    ]
    expected_measures = files.select(
        _FILE_COLUMN, F.explode(F.lit(count_names + stat_names)).alias("measure")
    )
    measures = expected_measures.join(
        reduce(DataFrame.union, measure_dfs), [_FILE_COLUMN, "measure"], "left"
    )
    default_value = F.when(F.col("measure").isin(count_names), 0.0)
    return measures.withColumn("value", F.coalesce("value", default_value))


def _unpivot_measures(per_file: DataFrame) -> DataFrame:
    unpivoted = per_file.unpivot(_FILE_COLUMN, None, "measure", "value")
    return unpivoted.withColumn("value", F.col("value").cast("double"))


def _compute_file_statistics(events: DataFrame) -> DataFrame:
    stack_args = ", ".join(
        f"'{stat}_' || column_name, {name}" for stat, name in _STATISTIC_COLUMNS.items()
    )
    statistics = profiling.sensor_statistics(events, by=[_FILE_COLUMN])
    return statistics.selectExpr(
        _FILE_COLUMN,
        f"stack({len(_STATISTIC_COLUMNS)}, {stack_args}) AS (measure, value)",
    )
