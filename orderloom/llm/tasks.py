"""Helpers for running NumPy and Arrow kernels inside Spark tasks with bounded memory."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

Value = TypeVar("Value")

SLICE_BYTES = 1 << 20
BATCH_BYTES = 8 << 20
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


class WorkerCachedValue(Generic[Value]):
    """A value built once per Python worker and cached across tasks. The factory function is broadcast."""

    def __init__(self, spark: SparkSession, factory: Callable[[], Value]):
        self._slot = spark.sparkContext.broadcast(
            {"recipe": cloudpickle.dumps(factory)}
        )

    def get(self) -> Value:
        cache = self._slot.value
        if "value" not in cache:
            cache["value"] = pickle.loads(cache["recipe"])()
        return cache["value"]


def chunk_ranges_by_size(sizes: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive index ranges with a total size of at most ``max_size``. An oversized item gets its own range."""
    ends = np.cumsum(sizes)
    start = 0
    while start < len(ends):
        stop = max(
            start + 1,
            int(np.searchsorted(ends, ends[start] - sizes[start] + max_size, "right")),
        )
        yield start, stop
        start = stop


def text_ranges(texts: pa.Array, slice_bytes: int) -> Iterator[slice]:
    """Yield consecutive row slices of about ``slice_bytes`` bytes each, without splitting any text."""
    for start, stop in chunk_ranges_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, slice_bytes
    ):
        yield slice(start, stop)
    # Arrow's allocator would otherwise retain its peak memory, even while the worker is idle.
    pa.default_memory_pool().release_unused()


def _iter_text_slices(texts: pa.Array, slice_bytes: int) -> Iterator[pa.Array]:
    return (texts[rows] for rows in text_ranges(texts, slice_bytes))


def limit_arrow_batch_bytes(spark: SparkSession) -> None:
    """Cap the Arrow batch size in bytes for long texts, unless the session already configures a limit."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES))


def map_texts(
    spark: SparkSession,
    kernel: Callable[[pa.Array], pa.Array],
    text: Column,
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``kernel`` to slices of whole texts, returning one result per text. Other columns stay in the JVM."""

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(kernel, _iter_text_slices(texts, slice_bytes))

    limit_arrow_batch_bytes(spark)
    # Marking the UDF nondeterministic stops Spark from duplicating the call in every filter on its result.
    return F.arrow_udf(apply_kernel, result_type).asNondeterministic()(text)


def summarize_texts(
    docs_df: DataFrame,
    summarize: Callable[[Iterator[pa.Array]], Iterator[pa.RecordBatch]],
    text: Column,
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``summarize`` to each partition's text slices and return its output rows, such as partial counts."""

    def summarize_partition(batches):
        return summarize(
            texts
            for batch in batches
            for texts in _iter_text_slices(batch.column(0), slice_bytes)
        )

    limit_arrow_batch_bytes(docs_df.sparkSession)
    return docs_df.select(text.alias("text")).mapInArrow(summarize_partition, schema)


def to_struct_array(**fields) -> pa.StructArray:
    """Combine equal-length arrays into one struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(offsets: np.ndarray, values) -> pa.ListArray:
    """Build a list array whose element ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def expand_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the ranges ``[start, start + size)``, returning the range index and value of every element."""
    range_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts - sizes_to_offsets(sizes)[:-1])[range_indices],
    )
