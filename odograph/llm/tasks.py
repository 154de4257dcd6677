"""Helpers for passing text batches and models from Spark to Python workers."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from odograph.llm.texts import Texts

# Sending a batch to Python creates several off-heap copies of it. Spark's default batch size
# suits narrow rows, so this limit is applied unless the session already configures one.
BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
DEFAULT_BATCH_BYTES = 4 * 2**20


class _PickledValue(NamedTuple):
    content: bytes

    def __reduce__(self):
        return pickle.loads, (self.content,)


def broadcast_value(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a bounded-size value with its class definitions; each worker unpickles it once."""
    return spark.sparkContext.broadcast(_PickledValue(cloudpickle.dumps(value)))


def clean_text(column: str = "text") -> Column:
    """Replace nulls in a text column with empty strings, and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply `func` using `mapInArrow` with a bounded batch size."""
    _set_default_batch_bytes(df.sparkSession)
    return df.mapInArrow(func, schema)


def release_memory() -> None:
    """Return unused memory to the OS; the worker's allocators otherwise retain it across tasks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _set_default_batch_bytes(spark: SparkSession) -> None:
    if spark.conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONF_KEY, DEFAULT_BATCH_BYTES)


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Split batches into chunks and yield each chunk with its `text` column as `Texts`."""
    for batch in batches:
        for row_slice, texts in Texts(batch["text"]).chunks():
            yield batch[row_slice], texts


def with_text_columns(
    df: DataFrame,
    column_types: Mapping[str, str],
    func: Callable[[Texts], Sequence[pa.Array | np.ndarray]],
    column: str = "text",
) -> DataFrame:
    """Add or replace the columns in `column_types` by applying `func` to chunks of `column`.

    Only `column` is sent to the Python workers, and no shuffle is required.
    """
    names = list(column_types)

    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            chunks = Texts(batch).chunks()
            structs = [
                pa.StructArray.from_arrays(func(texts), names) for _, texts in chunks
            ]
            yield pa.concat_arrays(structs)

    _set_default_batch_bytes(df.sparkSession)
    schema = ", ".join(f"{name} {dtype}" for name, dtype in column_types.items())
    result = F.arrow_udf(compute_columns, schema)(clean_text(column))
    return df.withColumns({name: result[name] for name in names})
