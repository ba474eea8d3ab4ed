"""NumPy and Arrow helpers for code that runs inside Spark tasks."""

import math
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterable[pa.RecordBatch]

# The odd multipliers of the SplitMix64 generator.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_SCRAMBLERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_PAIRS_AT_ONCE = 2**18
# Small enough that the arrays derived from the text fit in the CPU cache.
_TEXT_BYTES_AT_ONCE = 2**18
# Chunk size for operations that deduplicate words or build a lookup table once per chunk.
LARGE_PORTION = 2**20


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix uint64 values bijectively, so that every output bit depends on all input bits."""
    mixed = values ^ (values >> 30)
    mixed *= _SCRAMBLERS[0]
    mixed ^= mixed >> 27
    mixed *= _SCRAMBLERS[1]
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def count_unique(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique values and their counts."""
    sorted_values = np.sort(values)
    run_offsets = find_run_offsets(sorted_values)
    return sorted_values[run_offsets[:-1]], np.diff(run_offsets)


def count_unique_per_segment(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each segment's sorted unique values and counts, plus the new segment offsets."""
    sorted_values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        sorted_values[start:end].sort()
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    is_boundary[1:-1] = sorted_values[1:] != sorted_values[:-1]
    is_boundary[offsets] = True
    run_offsets = np.flatnonzero(is_boundary)
    return (
        sorted_values[run_offsets[:-1]],
        np.diff(run_offsets),
        np.searchsorted(run_offsets, offsets),
    )


def reduce_segments(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Reduce each segment with `ufunc`. Segments must cover `values`; empty ones reduce to zero."""
    result = np.zeros(
        len(offsets) - 1, np.int64 if values.dtype == bool else values.dtype
    )
    is_nonempty = offsets[1:] > offsets[:-1]
    result[is_nonempty] = ufunc.reduceat(
        values, offsets[:-1][is_nonempty], dtype=result.dtype
    )
    return result


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def portions(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split a sequence into slices whose weight, excluding the last element, is at most `limit`."""
    offsets = find_run_offsets(lengths_to_offsets(weights)[:-1] // limit).tolist()
    return map(slice, offsets[:-1], offsets[1:])


def iter_range_pairs(
    starts: np.ndarray, ends: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the pairs (i, j) for each j in `range(starts[i], ends[i])`, in bounded-size chunks."""
    lengths = np.maximum(ends - starts, 0)
    for chunk in portions(lengths, _PAIRS_AT_ONCE):
        indices = np.repeat(np.arange(chunk.start, chunk.stop), lengths[chunk])
        yield indices, concat_ranges(starts[chunk], lengths[chunk])


def column_to_numpy(batch: pa.RecordBatch, name: str) -> np.ndarray:
    """Convert a numeric column that contains no nulls to a NumPy array."""
    return batch[name].to_numpy(zero_copy_only=False)


def lookup_indices(known: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in `known`, or -1 if it is missing."""
    return pc.index_in(values, pa.array(known)).fill_null(-1).to_numpy()


def to_list_column(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list column with one list per segment of `values`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def pack_binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack each numeric segment into a binary value, which Spark transfers far faster than a list."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffer = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, buffer]
    )


def unpack_binary_column(
    column: pa.Array, dtype: np.typing.DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary or string column into a flat array of `dtype` and its row offsets."""
    byte_offsets = lengths_to_offsets(pc.binary_length(column).to_numpy())
    rows = to_list_column(column.cast(pa.binary()), np.array([0, len(column)]))
    buffer = pc.binary_join(rows, b"")[0].as_buffer()
    return np.frombuffer(buffer, dtype), byte_offsets // np.dtype(dtype).itemsize


def split_text_batches(
    batches: Batches, limit: int = _TEXT_BYTES_AT_ONCE
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about `limit` bytes of `text`. Rows are never split."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for chunk in portions(sizes + 1, limit):
            yield batch[chunk]


def rebatch_by_key(
    batches: Batches, key: str, max_bytes: float = math.inf
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by `key` so that rows with the same key are in the same batch.

    A group larger than `max_bytes` is split across several batches.
    """
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_run_start = int(find_run_offsets(column_to_numpy(batch, key))[-2])
        key_changed = last_run_start or (
            pending and pending[-1][key][-1] != batch[key][0]
        )
        if key_changed or sum(chunk.nbytes for chunk in pending) > max_bytes:
            yield pa.concat_batches([*pending, batch[:last_run_start]])
            pending = []
        pending.append(batch[last_run_start:])
    if pending:
        yield pa.concat_batches(pending)
