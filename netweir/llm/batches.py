"""Working on Arrow batches inside a task with bounded memory."""

from collections.abc import Callable, Iterator
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

Built = TypeVar("Built")

SLICE_BYTES = 2 * 1024 * 1024
# Spark ends a batch with the row that passes this size, so staying below two slices avoids a tiny third one.
BATCH_BYTES = SLICE_BYTES * 15 // 8
BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


class WorkerCache(Generic[Built]):
    """Something costly, built from broadcast data once in each Python worker and kept from task to task."""

    def __init__(self, spark: SparkSession, build: Callable[..., Built], *plain_data):
        self._build = build
        self._shared = spark.sparkContext.broadcast({"data": plain_data})

    def get(self) -> Built:
        slot = self._shared.value
        if "built" not in slot:
            slot["built"] = self._build(*slot["data"])
        return slot["built"]


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Have the session send Python `BATCH_BYTES` at a time, unless it was given a size. No result depends on it.

    A batch is held twice outside the executor's heap, by the JVM and by Python, though only a slice is worked on.
    """
    if spark.conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONF_KEY, BATCH_BYTES)


def slices(values: pa.Array, most_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Cut texts or id lists into runs of at most `most_bytes`. A larger value is a run of its own, uncut."""
    if pa.types.is_list(values.type):
        sizes = 4 * pc.list_value_length(values).fill_null(0).to_numpy().astype(
            np.int64
        )
    else:
        sizes = pc.binary_length(values).fill_null(0).to_numpy()
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(values):
        stop = max(
            start + 1,
            int(
                np.searchsorted(ends, ends[start] - sizes[start] + most_bytes, "right")
            ),
        )
        yield slice(start, stop)
        # Arrow would keep the run's freed buffers to itself, where numpy cannot use them for the next one.
        pa.default_memory_pool().release_unused()
        start = stop


def apply_in_slices(
    work: Callable[[pa.Array], pa.Array],
    values: Column,
    result_type: str,
    most_bytes: int = SLICE_BYTES,
) -> Column:
    """The column that `work` computes from `values`, one slice at a time."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for part in slices(batch, most_bytes):
                yield work(batch[part])

    apply.__name__ = work.__name__
    return F.arrow_udf(apply, result_type)(values)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all values end to end, and their bounds: value i is `data[bounds[i]:bounds[i + 1]]`."""
    if len(values) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The inverse of `flat_bytes`."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def to_strings(values: pa.Array) -> list[str]:
    """Texts or their UTF-8 bytes as Python strings, faster than `to_pylist` makes them."""
    return values.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """The bounds of consecutive runs of these sizes."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
