"""Arrow and NumPy utilities for batch processing on executors."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from hazecast.llm.columns import sanitize_text

# Kernels use tens of bytes of memory per byte of text, so batches are processed in slices.
SLICE_BYTES = 1 << 20

Kernel = Callable[[pa.Array], pa.Array]


def iter_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of whole texts. A slice may exceed ``max_bytes`` by at most one text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    boundaries = np.append(
        find_run_starts((np.cumsum(sizes) - sizes) // max_bytes), len(texts)
    )
    return (texts[start:end] for start, end in zip(boundaries[:-1], boundaries[1:]))


def make_text_udf(
    kernel_factory: Callable[[], Kernel],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Build an Arrow UDF over whole texts. Each task calls ``kernel_factory`` once to initialize its kernel."""

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = None
        for batch in batches:
            kernel = kernel or kernel_factory()
            yield from map(kernel, iter_slices(batch, slice_bytes))

    text_udf = F.arrow_udf(apply_kernel, return_type)
    return lambda text: text_udf(sanitize_text(text))


def broadcast_model[T](spark: SparkSession, model: T) -> Callable[[], T]:
    """Broadcast a model of bounded size along with its code, and return a loader for tasks to call."""
    pickled = spark.sparkContext.broadcast(cloudpickle.dumps(model))
    return lambda: pickle.loads(pickled.value)


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text."""
    return texts.cast(pa.large_binary()).to_pylist()


def gathered(
    batches: Iterable[pa.RecordBatch], row_threshold: int
) -> Iterator[pa.Table]:
    """Combine record batches into tables of just over ``row_threshold`` rows. The last may be smaller."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += batch.num_rows
        if row_count > row_threshold:
            yield pa.Table.from_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(buffer)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(np.r_[True, values[1:] != values[:-1]][: len(values)])


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into parallel arrays of range indices and positions."""
    sizes = np.maximum(ends - starts, 0)
    range_indices = np.repeat(np.arange(len(sizes)), sizes)
    return range_indices, np.arange(len(range_indices)) + np.repeat(
        starts - (np.cumsum(sizes) - sizes), sizes
    )


def build_list_array(
    row_indices: np.ndarray, values: pa.Array, n_rows: int
) -> pa.ListArray:
    """Group ``values`` into one list per row. ``row_indices`` must be sorted in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(n_rows + 1)).astype(np.int32), values
    )


def records(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Build a struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit integers, using the SplitMix64 multipliers."""
    mixed = values.astype(np.uint64)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0x94D049BB133111EB)
    return mixed
