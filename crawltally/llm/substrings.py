"""Hashes of many substrings at once.

An Arrow text column is one buffer of UTF-8 bytes. With prefix sums of a
polynomial over that buffer, the hash of any substring is a subtraction and
a multiplication, so numpy hashes all words, shingles or windows of a batch
of documents together.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
#: Bytes of text worked on at once; one longer text is worked on alone.
SLICE = 500_000
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
#: All ASCII characters but letters and digits.
NO_WORD = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    return np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


_powers: dict[str, np.ndarray] = {}


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers.get("up", ())) < n:
        n = max(n, SLICE + 1)
        _powers["up"] = np.cumprod(np.full(n, BASE, np.uint64), dtype=np.uint64)
        _powers["down"] = np.cumprod(np.full(n, pow(BASE, -1, 1 << 64), np.uint64), dtype=np.uint64)
    return _powers["up"], _powers["down"]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread a polynomial's value over all 64 bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class Substrings:
    """Hashes of the substrings ``[start, end)`` of a byte buffer."""

    def __init__(self, data: np.ndarray):
        up, self._down = _power(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_byte_values()[data] * up[: len(data)], out=self._sums[1:], dtype=np.uint64)

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._down[start])

    def windows(self, size: int) -> np.ndarray:
        """The hash of the ``size`` bytes from each position."""
        if len(self._sums) <= size:
            return np.zeros(0, np.uint64)
        return mix((self._sums[size:] - self._sums[:-size]) * self._down[: len(self._sums) - size])


def text_slices(column: pa.Array, most: int = SLICE) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``first row, bytes, offsets`` for runs of rows of a text column, each of
    at most ``most`` bytes or one row. Null texts are empty."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset: column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    i = 0
    while i < len(column):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + most, "right")) - 1)
        yield i, data[offsets[i]: offsets[j]], offsets[i: j + 1] - offsets[i]
        i = j


def word_spans(data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words between ``gaps`` (by default ASCII white
    space), and the row of each; words end where their row ends."""
    gap = gaps[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    inside = ~gap
    before = np.concatenate(([False], inside[:-1])) if len(data) else inside
    starts = np.flatnonzero(inside & (~before | first[:-1]))
    after = np.concatenate((inside[1:], [False])) if len(data) else inside
    ends = np.flatnonzero(inside & (~after | first[1:])) + 1
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return data + np.where((data >= 65) & (data <= 90), 32, 0).astype(np.uint8)
