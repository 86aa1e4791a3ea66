"""Words of many texts at once, as numpy arrays.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  Arrow keeps the strings of a column in one buffer, so
a slice of a column is split and hashed with a few array operations instead of
one Python call per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: True for the bytes that separate words.
SEPARATOR = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_BASE = 0x9E3779B97F4A7C15 | 1


def slices(batch: pa.RecordBatch, column: str = "text", max_bytes: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows whose texts hold about ``max_bytes`` (one row at least)."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // max_bytes
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        yield batch.slice(a, b - a)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the offset at which each row begins (null: empty)."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values (the finaliser of SplitMix64)."""
    x = x + np.uint64((seed * _BASE + _BASE) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(exponent: int, base: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2^64 below 2**exponent, and their inverses."""
    out = []
    for b in (base, pow(base, -1, 2**64)):
        steps = np.full(2**exponent, b, np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def span_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of each ``values[start:end]``; equal spans have equal hashes wherever they stand."""
    power, inverse = _powers(max(12, int(len(values)).bit_length()), (_BASE * (2 * seed + 1)) % 2**64)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[: len(values)], out=total[1:])
    return mix((total[end] - total[start]) * inverse[start] + (end - start).astype(np.uint64), seed)


@dataclass
class Words:
    """``start`` and ``end`` of each word in ``data``.

    Row r has the bytes ``offsets[r]:offsets[r + 1]`` and the words ``first[r]:first[r + 1]``.
    """

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def row(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        return span_hashes(mix(np.arange(256, dtype=np.uint64))[self.data], self.start, self.end)


def split_words(texts: pa.Array, lower: bool = False, separator: np.ndarray = SEPARATOR) -> Words:
    """The words of each text; ``lower`` turns A-Z, and no other letters, into a-z."""
    data, offsets = text_bytes(texts)
    if lower:
        data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~separator[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[offsets] = inside[offsets]
    start = np.flatnonzero(begins)
    stops = ~inside
    stops[offsets] = True
    stops = np.flatnonzero(stops)
    end = stops[np.searchsorted(stops, start, side="right")] if len(start) else start
    return Words(data, start, end, np.searchsorted(start, offsets), offsets)
