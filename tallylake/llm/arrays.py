"""NumPy helpers for ragged arrays: many short segments stored in one flat array.

``offsets`` holds the segment boundaries. Segment ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_MATRIX_CELLS = 1 << 22


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def sizes_to_segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment id of each value."""
    return np.repeat(np.arange(len(sizes)), sizes)


def ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each segment."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def count_per_segment(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values of ``mask`` in each segment."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values and each value's index into them. Uses hashing to avoid a sort."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def find_sorted(keys: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in the sorted ``keys``, or -1 if it is missing."""
    if not len(keys):
        return np.full(len(targets), -1)
    indices = np.minimum(np.searchsorted(keys, targets), len(keys) - 1)
    return np.where(keys[indices] == targets, indices, -1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit values bijectively with the SplitMix64 finalizer."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_partition(
    keys: np.ndarray, buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash-partition keys. Return a stable order by bucket, non-empty buckets and their offsets."""
    bucket_ids = (mix64(keys) % np.uint64(buckets)).astype(np.min_scalar_type(buckets))
    order = np.argsort(bucket_ids, kind="stable")
    bucket_ids = bucket_ids[order]
    starts = np.flatnonzero(mark_run_starts(bucket_ids))
    return order, bucket_ids[starts].astype(np.int64), np.append(starts, len(keys))


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of an Arrow list array. Null lists are treated as empty."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    sizes = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), sizes_to_offsets(sizes)


def count_pairwise_overlaps(
    left: pa.Array | pa.ChunkedArray, right: pa.Array | pa.ChunkedArray
) -> np.ndarray:
    """Count the distinct values shared by each pair of lists from ``left`` and ``right``.

    Multiplies incidence matrices over the values present on both sides, in chunks of a few MB.
    """
    (left_values, left_offsets), (right_values, right_offsets) = map(
        from_list_array, (left, right)
    )
    distinct, column = factorize(np.concatenate([left_values, right_values]))
    row = sizes_to_segment_ids(
        np.concatenate([np.diff(left_offsets), np.diff(right_offsets)])
    )
    sides = np.split(column, [len(left_values)])
    is_shared = np.all(
        [np.bincount(side, minlength=len(distinct)) for side in sides], axis=0
    )
    row = row[is_shared[column]]
    column = sizes_to_offsets(is_shared)[column[is_shared[column]]]

    num_lists = len(left) + len(right)
    num_columns = int(is_shared.sum())
    chunk_size = _MATRIX_CELLS // (num_lists + 1) + 1
    overlaps = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, num_columns, chunk_size):
        incidence = np.zeros(
            (num_lists, min(chunk_size, num_columns - start)), np.float32
        )
        in_chunk = (column >= start) & (column < start + chunk_size)
        incidence[row[in_chunk], column[in_chunk] - start] = 1
        overlaps += (incidence[: len(left)] @ incidence[len(left) :].T).astype(np.int32)
    return overlaps


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Wrap byte segments in an Arrow binary array without copying."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def from_binary_array(
    cells: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of an Arrow string or binary array, treating nulls as empty."""
    cells = cells.cast(pa.large_binary()).fill_null(b"")
    if isinstance(cells, pa.ChunkedArray):
        cells = cells.combine_chunks()
    _, offsets_buffer, data = cells.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(cells) + 1, 8 * cells.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_varints(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Encode each segment of non-negative integers as one binary value of base-128 varints."""
    sizes = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        sizes += values >= 1 << bits
    byte_offsets = sizes_to_offsets(sizes)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(values):
        has_more = values > 127
        data[positions] = values.astype(np.uint8) | (has_more.view(np.uint8) << 7)
        remaining = np.flatnonzero(has_more)
        values = values[remaining] >> 7
        positions = positions[remaining] + 1
    return to_binary_array(data, byte_offsets[offsets]).cast(pa.binary())


def from_varints(cells: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``to_varints`` into the original values and offsets."""
    data, byte_offsets = from_binary_array(cells)
    end_positions = np.flatnonzero(data < 128)
    values = data[end_positions].astype(np.int64)
    remaining = np.flatnonzero(data[end_positions - 1] > 127)
    positions = end_positions[remaining] - 1
    while len(remaining):
        values[remaining] = values[remaining] << 7 | data[positions] & 127
        continuing = np.flatnonzero(data[positions - 1] > 127)
        remaining = remaining[continuing]
        positions = positions[continuing] - 1
    return values, np.searchsorted(end_positions, byte_offsets)
