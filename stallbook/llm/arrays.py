"""NumPy and Arrow helpers for use inside Spark tasks."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

MB = 2**20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_text_shards(
    kernel: Callable[[pa.Array], pa.Array], return_type: str, shard_bytes: int = MB
) -> Column:
    """Apply `kernel` to `text` as an Arrow UDF, one shard of whole texts at a time. No other column leaves the JVM.

    Sets a small Arrow batch size unless the session configures one, since the JVM and Python each buffer a full batch.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_BYTES_SETTING, None) is None:
        conf.set(_BATCH_BYTES_SETTING, str(8 * MB))

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return release_memory_after(
            kernel(shard)
            for batch in batches
            for shard in iter_shards(batch, shard_bytes)
        )

    return F.arrow_udf(apply_kernel, return_type)(F.col("text").cast("string"))


def release_memory_after(results: Iterable) -> Iterator:
    """Yield a task's `results`, then release unused memory to the operating system.

    Spark reuses Python workers across tasks, several per core, and each would otherwise retain its peak memory.
    """
    yield from results
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def iter_shards(texts: pa.Array, shard_bytes: int = MB) -> Iterator[pa.Array]:
    """Yield consecutive slices of about `shard_bytes` to bound task memory. Individual texts are never split."""
    return (
        texts[start:stop]
        for start, stop in chunk_ranges(
            pc.binary_length(texts).fill_null(0), shard_bytes
        )
    )


def chunk_ranges(sizes: pa.Array | np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive index ranges whose `sizes`, excluding each range's first item, sum to less than `limit`."""
    return pairwise([*run_starts(np.cumsum(sizes) // limit).tolist(), len(sizes)])


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by an integer `key` so that no key spans two batches."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        if last_run_start := int(run_starts(buffer[key].to_numpy())[-1]):
            yield buffer[:last_run_start]
            buffer = buffer[last_run_start:]
    if buffer is not None:
        yield buffer


def to_bytes_and_offsets(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes and n + 1 offsets of a string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    offsets = lengths_to_offsets(pc.binary_length(values).to_numpy())
    if not offsets[-1]:
        return b"", offsets
    start = int(np.frombuffer(values.buffers()[1], np.int64)[values.offset])
    return values.buffers()[2][start : start + int(offsets[-1])].to_pybytes(), offsets


def to_binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from the segments of `data` between consecutive byte `offsets`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Combine equal-length columns into a struct array."""
    return pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], list(fields)
    )


def lists(values: pa.Array, parent_indices: np.ndarray, num_lists: int) -> pa.ListArray:
    """Group `values` into `num_lists` lists by `parent_indices`, which must be in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_indices, np.arange(num_lists + 1)).astype(np.int32),
        values,
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of n contiguous segments to n + 1 offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each position, given the segment `offsets`."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the rows in each segment. `offsets` must cover all rows; empty segments sum to 0."""
    is_nonempty = offsets[:-1] < offsets[1:]
    sums = np.zeros((len(is_nonempty), *values.shape[1:]), values.dtype)
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty])
    return sums


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit integers with the SplitMix64 finaliser."""
    mixed = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed
