"""Helpers for running NumPy and Python code in Spark tasks on size-bounded Arrow chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# Intermediate arrays use tens of bytes per byte of text, so each chunk needs tens of megabytes of memory.
CHUNK_BYTES = 2**20
CHUNK_ROWS = 1024
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 5 * 2**20

ChunkFunction = Callable[[pa.Array], pa.Array]


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Set a small Arrow batch size unless the session already configures one. Does not affect results.

    Spark's default suits short rows. With whole documents, each task would hold several 64 MB copies off-heap,
    while a chunk needs only a few megabytes.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def iter_chunks[Rows: (pa.Array, pa.RecordBatch)](
    rows: Rows, max_bytes: int = CHUNK_BYTES
) -> Iterator[Rows]:
    """Yield consecutive slices bounded by ``CHUNK_ROWS`` and ``max_bytes``. An oversized row gets its own slice."""
    if len(rows) > CHUNK_ROWS or (len(rows) > 1 and rows.nbytes > max_bytes):
        yield from iter_chunks(rows[: len(rows) // 2], max_bytes)
        yield from iter_chunks(rows[len(rows) // 2 :], max_bytes)
    elif len(rows):
        yield rows


def map_chunks(
    column: Column,
    func_factory: Callable[[], ChunkFunction],
    return_type: pa.DataType,
    max_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply a function to a column chunk by chunk. ``func_factory`` creates the function once per task."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for batch in batches:
            yield from map(func, iter_chunks(batch, max_bytes))
        pa.default_memory_pool().release_unused()

    set_default_arrow_batch_size(SparkSession.active())
    # The UDF is pure. Marking it nondeterministic stops the optimizer from copying it into filters and running it twice.
    return F.arrow_udf(
        process_batches, from_arrow_type(return_type)
    ).asNondeterministic()(column)


def list_array(values: pa.Array | np.ndarray, lengths: Iterable[int]) -> pa.ListArray:
    """Split a flat array into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(np.cumsum([0, *lengths]), pa.int32()), pa.array(values)
    )


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def map_code_points(
    points: np.ndarray, func: Callable[[pa.Array], np.ndarray]
) -> np.ndarray:
    """Map each code point to a value, passing each distinct character to ``func`` only once."""
    distinct_points = np.flatnonzero(np.bincount(points))
    values = func(pa.array(map(chr, distinct_points), pa.string()))
    lookup_table = np.zeros(distinct_points.max(initial=0) + 1, values.dtype)
    lookup_table[distinct_points] = values
    return lookup_table[points]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
