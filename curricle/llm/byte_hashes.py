"""Hashes of many byte strings at once, with numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

U = np.uint64


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole number."""
    x = (x ^ (x >> U(32))) * U(0xD6E8FEB86659FD93)
    x = (x ^ (x >> U(32))) * U(0xD6E8FEB86659FD93)
    return x ^ (x >> U(32))


def joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hash of a string from the hashes of its parts; their order matters."""
    x = (a ^ (a >> U(29))) * U(0x9E3779B97F4A7C15) + b
    return (x ^ (x >> U(32))) * U(0xBF58476D1CE4E5B9)


def eight_bytes(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on, as numbers that sort like the bytes; the end is padded."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray((len(data),), ">u8", padded.data, strides=(1,)).astype(U)


def signed(x: np.ndarray) -> np.ndarray:
    """As signed numbers in the same order."""
    return (x ^ U(1 << 63)).view(np.int64)


def byte_blocks(column: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Consecutive values of a binary column, taken together up to about ``size`` bytes.

    Yields the first value's number, the joined bytes, and where each value starts, with
    the end. A longer value comes alone.
    """
    offsets = np.frombuffer(column.buffers()[1], np.int64 if pa.types.is_large_binary(column.type) else np.int32)
    offsets = offsets[column.offset: column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, data[offsets[first]: offsets[last]], offsets[first: last + 1] - offsets[first]
        first = last
