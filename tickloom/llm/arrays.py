"""NumPy helpers for ragged data and 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of SplitMix64 (Steele, Lea and Flood, 2014).
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit integers."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> np.uint64(30)
    mixed *= _MIX_MULTIPLIER_1
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MIX_MULTIPLIER_2
    mixed ^= mixed >> np.uint64(31)
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `start ... start + length - 1`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of `values`. Empty segments sum to zero."""
    totals = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = np.flatnonzero(np.diff(offsets))
    totals[non_empty] = np.add.reduceat(
        values[: offsets[-1]], offsets[non_empty], dtype=totals.dtype
    )
    return totals


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(values))


class HashGroups:
    """Groups uniformly distributed 64-bit hashes by value. `order` is a stable argsort of the hashes."""

    def __init__(self, hashes: np.ndarray) -> None:
        # Sorting values is several times faster than argsort, so pack each index into the low bits of its hash.
        index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
        sort_keys = hashes & ~index_mask
        sort_keys |= np.arange(len(hashes), dtype=np.uint64)
        sort_keys.sort()
        self._hashes = hashes
        self.order = (sort_keys & index_mask).view(np.int64)
        sort_keys |= index_mask
        self._opens = np.ones(len(hashes), bool)
        np.not_equal(sort_keys[1:], sort_keys[:-1], out=self._opens[1:])
        ties = np.flatnonzero(~self._opens)
        if (
            hashes.take(self.order.take(ties)) != hashes.take(self.order.take(ties - 1))
        ).any():
            self.order = self.order[np.argsort(hashes.take(self.order), kind="stable")]
            self._opens[1:] = np.diff(hashes.take(self.order)) != 0

    @cached_property
    def firsts(self) -> np.ndarray:
        """The index of the first occurrence of each distinct hash."""
        return self.order.compress(self._opens)

    @cached_property
    def keys(self) -> np.ndarray:
        """The distinct hashes in ascending order."""
        return self._hashes.take(self.firsts)

    @cached_property
    def sizes(self) -> np.ndarray:
        return np.diff(np.flatnonzero(self._opens), append=len(self._opens))

    @cached_property
    def numbers(self) -> np.ndarray:
        """The group id of each input hash."""
        group_ids = np.empty(len(self.order), np.int32)
        group_ids[self.order] = np.cumsum(self._opens, dtype=np.int32) - 1
        return group_ids

    def sums(self, count_arrays: Iterable[np.ndarray]) -> np.ndarray:
        """Sum each array by group. Each array holds one count per input hash."""
        last_indices = np.cumsum(self.sizes) - 1
        return np.diff(
            [
                np.cumsum(counts.take(self.order), dtype=np.int64).take(last_indices)
                for counts in count_arrays
            ],
            prepend=0,
        )


def narrowed(values: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest unsigned dtype that holds them."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


def pack_arrays(*arrays: np.ndarray) -> bytes:
    """Serialise equal-length arrays of non-negative integers as zstd-compressed byte planes."""
    arrays = list(map(narrowed, arrays))
    planes = b"".join(
        array.view(np.uint8).reshape(-1, array.itemsize).T.copy() for array in arrays
    )
    header = len(arrays[0]).to_bytes(4, "little") + bytes(
        [len(arrays), *[array.itemsize for array in arrays]]
    )
    return header + pa.compress(planes, "zstd", asbytes=True)


def unpack_arrays(*payloads: bytes) -> list[np.ndarray]:
    """Decode one or more `pack_arrays` payloads and concatenate corresponding arrays, keeping the downcast dtypes."""
    return [np.concatenate(chunks) for chunks in zip(*map(_rows, payloads))]


def pack_records(*columns: np.ndarray) -> bytes:
    """Like `pack_arrays`, but dictionary-encode repeated records. The 255 most frequent take one byte each."""
    hashes = reduce(
        lambda acc, column: acc * GOLDEN_GAMMA + column,
        columns[1:],
        columns[0].astype(np.uint64),
    )
    record_ids = pa.array(hashes).dictionary_encode().indices.to_numpy().astype(np.intp)
    counts = np.bincount(record_ids)
    top_ids = np.argsort(-counts)[:255]
    codes = np.zeros(len(counts), np.uint8)
    row_by_id = np.empty_like(counts)
    codes[top_ids], row_by_id[record_ids] = 1 + np.arange(len(top_ids)), np.arange(
        len(record_ids)
    )
    codes = codes.take(record_ids)
    literal_rows = np.append(row_by_id[top_ids], np.flatnonzero(codes == 0))
    # Sorting by the first column clusters similar values in the other columns, which compresses better.
    sorted_rows = literal_rows.take(
        np.argsort(columns[0].take(literal_rows), kind="stable")
    )
    packed_codes = pack_arrays(codes)
    return (
        len(packed_codes).to_bytes(4, "little")
        + packed_codes
        + pack_arrays(
            columns[0][literal_rows], *[column[sorted_rows] for column in columns[1:]]
        )
    )


def unpack_records(*payloads: bytes) -> list[np.ndarray]:
    """Decode one or more `pack_records` payloads and concatenate corresponding columns, keeping the downcast dtypes."""
    return [np.concatenate(chunks) for chunks in zip(*map(_decode_records, payloads))]


def _decode_records(piece: bytes) -> list[np.ndarray]:
    codes_end = 4 + int.from_bytes(piece[:4], "little")
    (codes,), (first_column, *other_columns) = _rows(piece[4:codes_end]), _rows(
        piece[codes_end:]
    )
    indices = codes.astype(np.intp) - 1
    ranks = np.empty(len(first_column), np.intp)
    indices[np.flatnonzero(codes == 0)] = np.arange(int(codes.max()), len(first_column))
    ranks[np.argsort(first_column, kind="stable")] = np.arange(len(first_column))
    record_ranks = ranks.take(indices)
    return [
        first_column.take(indices),
        *[column.take(record_ranks) for column in other_columns],
    ]


def _rows(piece: bytes) -> Iterator[np.ndarray]:
    length = int.from_bytes(piece[:4], "little")
    widths = piece[5 : 5 + piece[4]]
    planes = pa.decompress(
        memoryview(piece)[5 + len(widths) :], length * sum(widths), "zstd"
    )
    planes = iter(np.frombuffer(planes, np.uint8).reshape(sum(widths), length))
    for width in widths:
        array_bytes = np.empty((length, width), np.uint8)
        for byte_index in range(width):
            array_bytes[:, byte_index] = next(planes)
        yield array_bytes.reshape(-1).view(f"<u{width}")


def window_coverage_mask(starts: np.ndarray, width: int, size: int) -> np.ndarray:
    """Return a mask of length `size` marking the positions covered by windows of `width` beginning at `starts`."""
    mask = np.zeros(size, bool)
    for shift in range(width):
        mask[starts + shift] = True
    return mask


def find(sorted_values: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in `sorted_values`, or -1 if it is missing."""
    if not len(sorted_values):
        return np.full(keys.shape, -1)
    indices = np.minimum(np.searchsorted(sorted_values, keys), len(sorted_values) - 1)
    return np.where(sorted_values[indices] == keys, indices, -1)


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array by splitting `values` at `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def flatten_list_column(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten a list column that contains no nulls into a NumPy array."""
    array = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return array.flatten().to_numpy(zero_copy_only=False)


def to_buffer(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of a string or binary array."""
    if not len(strings):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(
        offsets, np.int32, len(strings) + 1, 4 * strings.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_buffer(
    data_type: pa.DataType, data: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Build a string or binary array from a data buffer and offsets. The inverse of `to_buffer`."""
    buffers = [
        None,
        pa.array(offsets, pa.int32()).buffers()[1],
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)
