"""Text columns as flat byte arrays, and hashes of all their substrings at once.

Python workers receive Arrow columns. The helpers here view the values of a
text column as one array of UTF-8 bytes with offsets, cut it into pieces of
bounded size, and hash every word or fixed-length substring of a piece with a
few array operations instead of a loop over documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes handled at a time; a longer document is a piece of its own.
PIECE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1
_INVERSE = pow(_BASE, -1, 1 << 64)

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def utf8_values(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and its value offsets; null values are empty."""
    if column.null_count:
        column = column.fill_null("")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[ends[0]:ends[-1]], ends - ends[0]


def pieces(offsets: np.ndarray, size: int = PIECE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of values that hold about ``size`` bytes, each value whole."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        last = min(max(last, first + 1), n)
        yield first, last
        first = last


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values, so that all bits depend on all bits."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class Powers:
    """Powers of the hash base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self) -> None:
        self._up = self._down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self._up) < n:
            self._up, self._down = (self._table(base, n) for base in (_BASE, _INVERSE))
        return self._up[:n], self._down[:n]

    @staticmethod
    def _table(base: int, n: int) -> np.ndarray:
        table = np.full(n, base, np.uint64)
        table[0] = 1
        return np.multiply.accumulate(table)


def prefix_sums(data: np.ndarray, powers: Powers, salt: int = 1) -> np.ndarray:
    """Running polynomial sums; any substring's hash follows from two of them."""
    up, _ = powers.upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(salt)) * up[:-1], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray, powers: Powers) -> np.ndarray:
    """Hashes of the substrings from ``starts`` to ``ends``, equal for equal bytes."""
    _, down = powers.upto(len(sums))
    return mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every run of non-space bytes, and the value that holds it.

    Words end at the ends of values, also where no space stands.
    """
    inner = np.ones(len(data) + 1, bool)
    inner[:-1] = _SPACE[data]
    inside = ~inner[:-1]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.ones(len(data), bool)
    before[1:] = inner[:-2]
    starts = np.flatnonzero(inside & (before | edge[:-1]))
    ends = np.flatnonzero(inside & (inner[1:] | edge[1:])) + 1
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def per_value(counts: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of a per-byte array over each value."""
    sums = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=sums[1:])
    return sums[offsets[1:]] - sums[offsets[:-1]]
