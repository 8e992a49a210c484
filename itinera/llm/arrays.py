"""Helpers for the Arrow and NumPy code that runs inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

Model, Tool = TypeVar("Model"), TypeVar("Tool")

# Fibonacci hashing multiplier: 2**64 divided by the golden ratio, an odd number with well-mixed bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WorkerLocal(Generic[Tool]):
    """An object that is lazily built from a broadcast model once per Python worker and reused by later tasks."""

    def __init__(
        self, spark: SparkSession, factory: Callable[[Model], Tool], model: Model
    ):
        self._build = factory
        self._slot = spark.sparkContext.broadcast({"model": model})

    def get(self) -> Tool:
        """Return this worker's instance, building it on first use."""
        cache = self._slot.value
        if "tool" not in cache:
            cache["tool"] = self._build(cache["model"])
        return cache["tool"]


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``target_bytes`` bytes in ``column`` to bound memory use per batch."""
    for batch in batches:
        slice_ids = (
            np.cumsum(pc.binary_length(batch[column]).to_numpy(), dtype=np.int64)
            // target_bytes
        )
        for start, stop in pairwise(
            [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(batch)]
        ):
            yield batch.slice(start, stop - start)


def flatten_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array that has no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. This is the zero-copy inverse of ``flatten_binary_array``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_segment_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's segment index and position within that segment, given the segment sizes."""
    segment_ids = np.repeat(np.arange(len(sizes)), sizes)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - sizes_to_offsets(sizes)[segment_ids],
    )


def reduce_sliding_windows(
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
    values: np.ndarray,
    window_size: int,
) -> np.ndarray:
    """Reduce each sliding window by combining overlapping halves, in about log2(window_size) passes."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = combine(values[:-step], values[step:])
        current_size += step
    return values


def hash_windows(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of ``window_size`` values."""
    return reduce_sliding_windows(_hash_pair, values.astype(np.uint64), window_size)


def hash_to_buckets(
    values: np.ndarray, seeds: np.ndarray | int, num_buckets: np.ndarray | int
) -> np.ndarray:
    """Hash each 64-bit value to a bucket index below ``num_buckets``. Each seed gives a different mapping."""
    values, seeds, num_buckets = (
        np.asarray(arg).astype(np.uint64) for arg in (values, seeds, num_buckets)
    )
    return (
        (_hash_pair(_hash_pair(values, seeds), seeds) >> np.uint64(32)) * num_buckets
        >> np.uint64(32)
    ).view(np.int64)


def count_distinct_pairs(
    major_keys: np.ndarray, minor_keys: np.ndarray, minor_limit: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct pairs of non-negative keys and their counts. Minor keys must be below ``minor_limit``."""
    packed, counts = np.unique(
        major_keys * minor_limit + minor_keys, return_counts=True
    )
    major_keys = packed // minor_limit
    return major_keys, packed - major_keys * minor_limit, counts


def _hash_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    mixed += right
    mixed *= _HASH_MULTIPLIER
    return mixed
