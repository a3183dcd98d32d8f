"""NumPy and Arrow helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash each integer with the SplitMix64 finalizer, a bijection on 64-bit values."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def pair_hash(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each ordered pair of integers."""
    return mix64(
        (first.astype(np.uint64, copy=False) + 1) * GOLDEN_GAMMA
        + second.astype(np.uint64, copy=False)
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive rows that are equal in all columns."""
    size = len(columns[0])
    is_boundary = np.zeros(size + 1, bool)
    is_boundary[0] = is_boundary[size] = True
    for column in columns:
        is_boundary[1:size] |= column[1:] != column[:-1]
    boundaries = is_boundary.nonzero()[0]
    return boundaries[:-1], boundaries[1:] - boundaries[:-1]


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Sorting is several times faster than ``np.unique``."""
    values = np.sort(values)
    return values[runs(values)[0]]


def unique_with_inverse(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and the inverse indices that reconstruct the input."""
    order, values = (
        _sorted_hashes(values)
        if values.dtype == np.uint64
        else (np.argsort(values), np.sort(values))
    )
    starts, lengths = runs(values)
    inverse = np.empty(len(values), np.int32)
    inverse[order] = parent_indices(lengths)
    return values[starts], inverse


def _sorted_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort 64-bit hashes and return the sort indices and the sorted hashes.

    Each hash's low bits are replaced with its index, because ``sort`` is several times faster than ``argsort``.
    """
    index_mask = np.uint64(2 ** len(hashes).bit_length() - 1)
    order = (
        np.sort(hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64))
        & index_mask
    ).view(np.int64)
    hashes = hashes.take(order)
    if (hashes[1:] < hashes[:-1]).any():
        # Re-sort because some hashes differ only in the masked low bits.
        corrected_order = np.argsort(hashes, kind="stable")
        order = order[corrected_order]
        hashes = hashes[corrected_order]
    return order, hashes


def search_sorted(
    sorted_values: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's index in a sorted array and a mask of the keys that were found."""
    indices = np.searchsorted(sorted_values, keys)
    if not len(sorted_values):
        return indices, np.zeros(len(keys), bool)
    np.minimum(indices, len(sorted_values) - 1, out=indices)
    return indices, sorted_values[indices] == keys


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals and return them in ascending order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    return starts[is_gap[:-1]], ends[is_gap[1:]]


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``limit``. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def pack(values: np.ndarray) -> bytes:
    """Compress integers by byte plane, so each takes roughly as much space as its significant bits."""
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T
    is_nonzero = (
        np.bitwise_or.reduce(values.astype("<u8", copy=False), keepdims=True).view(
            np.uint8
        )
        > 0
    )
    codec = pa.Codec("zstd", 1)
    frames = (
        codec.compress(planes[plane].tobytes(), asbytes=True)
        for plane in np.flatnonzero(is_nonzero)
    )
    return b"".join(
        [len(values).to_bytes(4, "little"), np.packbits(is_nonzero).tobytes(), *frames]
    )


def unpack(packed: bytes, dtype: type = np.int64) -> np.ndarray:
    """Decompress the output of :func:`pack` into signed or unsigned 64-bit integers."""
    size = int.from_bytes(packed[:4], "little")
    plane_indices = np.flatnonzero(np.unpackbits(np.uint8(packed[4])))
    values = np.zeros((size, 8), np.uint8)
    if len(plane_indices):
        planes = np.frombuffer(
            pa.decompress(packed[5:], size * len(plane_indices), "zstd"), np.uint8
        )
        for plane, plane_bytes in zip(
            plane_indices, planes.reshape(len(plane_indices), size)
        ):
            values[:, plane] = plane_bytes
    return values.reshape(-1).view(dtype)


def encode_varints(values: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Encode non-negative integers as LEB128 varints (seven bits per byte), returning the bytes and value offsets."""
    sizes = np.ones(len(values), np.int64)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        sizes += values >= 1 << bits
    offsets = lengths_to_offsets(sizes)
    encoded = (values.repeat(sizes) >> 7 * concat_ranges(0, sizes)).astype(
        np.uint8
    ) | 128
    encoded[offsets[1:] - 1] &= 127
    return encoded.tobytes(), offsets


def decode_varints(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of :func:`encode_varints`, returning the integers and their byte offsets."""
    encoded = np.frombuffer(data, np.uint8)
    offsets = np.append(0, np.flatnonzero(encoded < 128) + 1)
    return (
        np.diff(
            lengths_to_offsets(
                (encoded & 127) << 7 * concat_ranges(0, np.diff(offsets))
            )[offsets]
        ),
        offsets,
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a byte buffer and offsets without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow list array by splitting the values into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )
