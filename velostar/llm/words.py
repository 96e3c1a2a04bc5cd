"""Word hashes of whole text columns, computed on the bytes of an Arrow batch.

Tasks get their texts in Arrow batches, whose bytes lie one after another.
Finding and hashing the words of a whole batch with a few array operations
costs a small fraction of a loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

WHITE_SPACE = b" \t\n\v\f\r"
# Every ASCII character other than a letter or a digit.
NOT_ALPHANUMERIC = bytes(b for b in range(128) if not chr(b).isalnum())

_FACTOR = 0x9E3779B97F4A7C15


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and where each text begins (one more offset ends the last); null is empty."""
    if column.null_count:
        column = column.fill_null("")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    at = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return (np.zeros(0, np.uint8) if data is None else np.frombuffer(data, np.uint8)), at


def parts_of(batch: pa.RecordBatch, text: int, most: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """``batch`` in parts with at most ``most`` bytes in its column number ``text``, or one longer text.

    What is worked out for a part at once then follows its bytes, however
    many rows a batch has.
    """
    _, at = text_bytes(batch.column(text))
    start = 0
    while start < len(batch):
        stop = max(start + 1, int(np.searchsorted(at, at[start] + most, "right")) - 1)
        yield batch.slice(start, stop - start)
        start = stop


class Words(NamedTuple):
    """``hashes[bounds[i]:bounds[i + 1]]`` are the words of text ``i``; ``starts`` and ``ends`` are byte positions."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


class WordHasher:
    """Splits texts at ``separators`` and hashes each word, A-Z as a-z, to 64 bits.

    A word's hash is a polynomial in its bytes, each replaced by a random
    number, so running sums over a window of bytes give all hashes of the
    window at once.  Windows end between words; memory follows the window,
    not the longest text.
    """

    def __init__(self, separators: bytes, window: int = 1 << 19) -> None:
        self.window = window
        self.inside = np.ones(256, bool)
        self.inside[list(separators)] = False
        values = np.random.Generator(np.random.PCG64(20)).integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
        values[65:91] = values[97:123]
        self.values = np.where(self.inside, values, np.uint64(0))
        self._grow(window)

    def _grow(self, n: int) -> None:
        self.powers = np.cumprod(np.full(n, _FACTOR, np.uint64))
        self.inverse = np.cumprod(np.full(n, pow(_FACTOR, -1, 2**64), np.uint64))

    def _end(self, data: np.ndarray, offsets: np.ndarray, lo: int) -> int:
        width, last = self.window, int(offsets[-1])
        while lo + width < last:
            gaps = np.flatnonzero(~self.inside[data[lo : lo + width]])
            text = int(offsets[np.searchsorted(offsets, lo + width, "right") - 1])
            hi = max(text, lo + int(gaps[-1]) + 1 if gaps.size else lo)
            if hi > lo:
                return hi
            width *= 2
        return last

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> Words:
        found, lo = [], int(offsets[0])
        while lo < offsets[-1]:
            hi = self._end(data, offsets, lo)
            if hi - lo > len(self.powers):
                self._grow(hi - lo)
            block = data[lo:hi]
            inside = self.inside[block]
            texts = offsets[np.searchsorted(offsets, lo, "right") : np.searchsorted(offsets, hi, "left")] - lo
            before = np.concatenate(([False], inside[:-1]))
            before[texts] = False
            after = np.concatenate((inside[1:], [False]))
            after[texts - 1] = False
            starts = np.flatnonzero(inside & ~before)
            ends = np.flatnonzero(inside & ~after) + 1
            sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(self.values[block] * self.powers[: hi - lo])))
            hashes = (sums[ends] - sums[starts]) * self.inverse[starts]
            found.append((hashes ^ (hashes >> np.uint64(32)), starts + lo, ends + lo))
            lo = hi
        if not found:
            none = np.zeros(0, np.int64)
            return Words(np.zeros(0, np.uint64), none, none, np.zeros(len(offsets), np.int64))
        hashes, starts, ends = (np.concatenate(x) for x in zip(*found, strict=True))
        return Words(hashes, starts, ends, np.searchsorted(starts, offsets).astype(np.int64))


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """The hash of each run of ``length`` consecutive hashes; order counts."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(length):
        total = total * np.uint64(0xD6E8FEB86659FD93) + hashes[i : i + n]
    return total ^ (total >> np.uint64(29))
