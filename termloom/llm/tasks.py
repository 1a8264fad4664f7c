"""Helpers for code that processes Arrow batches inside Spark tasks."""

from collections.abc import Callable, Iterator
from typing import Any, Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

Built = TypeVar("Built")

# Vectorised text processing needs tens of bytes of working memory per input byte, so cap the chunk size.
MAX_CHUNK_BYTES = 2 * 1024 * 1024


class WorkerCache(Generic[Built]):
    """Build an object from broadcast data once per Python worker, and reuse it across that worker's tasks."""

    def __init__(self, spark: SparkSession, factory: Callable[[Any], Built], data: Any):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"data": data})

    def get(self) -> Built:
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = self._build(cache["data"])
        return cache["built"]


def iter_chunk_slices(
    texts: pa.Array, max_bytes: int = MAX_CHUNK_BYTES
) -> Iterator[slice]:
    """Yield consecutive slices of whole texts totalling at most ``max_bytes``. A longer text gets its own slice."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(texts):
        start_byte = ends[start - 1] if start else 0
        stop = max(
            start + 1, int(np.searchsorted(ends, start_byte + max_bytes, side="right"))
        )
        yield slice(start, stop)
        start = stop


def slabs(texts: pa.Array, max_bytes: int = MAX_CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield the chunk of texts for each slice from :func:`iter_chunk_slices`."""
    return (texts[chunk_slice] for chunk_slice in iter_chunk_slices(texts, max_bytes))


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of non-null texts, and the offsets that delimit them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def strings_from_utf8(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from bytes and offsets without copying. The inverse of :func:`utf8_bytes`."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def flatten_non_empty(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the non-empty strings of a list array, and the source row index of each."""
    values = lists.flatten()
    non_empty = pc.binary_length(values).to_numpy() > 0
    return (
        values.filter(non_empty),
        owners(pc.list_value_length(lists).to_numpy())[non_empty],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments of the given lengths, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated index ranges ``start, start + 1, ...`` of all spans."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def segment_sums(values: np.ndarray, offsets: np.ndarray, dtype: type) -> np.ndarray:
    """Sum each segment of ``values`` delimited by ``offsets``. Empty segments sum to 0."""
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=dtype)
    return sums


def flag_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a mask of the first element and every element that differs from its predecessor in any key."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return is_start
