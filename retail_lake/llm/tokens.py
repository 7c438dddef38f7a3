"""Words of Arrow text columns as 64-bit hashes, computed on whole columns at once.

A text column is one buffer of UTF-8 bytes.  Words are runs of bytes that are not
delimiters, and a word's hash is taken from running sums over that buffer, so no
Python object is made per word.  Two different words share a hash with a chance
of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed at a time; bounds the working memory on very long texts.
CHUNK_BYTES = 1 << 21

_rng = np.random.default_rng(20240229)
_BYTE_VALUES = _rng.integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_VALUES_LOWER = _BYTE_VALUES.copy()
_BYTE_VALUES_LOWER[ord("A"):ord("Z") + 1] = _BYTE_VALUES[ord("a"):ord("z") + 1]
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

_codes = np.arange(256)
#: Space, tab, line feed, vertical tab, form feed and carriage return part words.
SPACED = ~((_codes == 0x20) | ((_codes >= 0x09) & (_codes <= 0x0D)))
#: Only digits, ASCII letters and everything beyond ASCII belong to words.
ALPHANUMERIC = ((_codes >= 0x80) | ((_codes >= 0x30) & (_codes <= 0x39))
                | ((_codes | 0x20 >= 0x61) & (_codes | 0x20 <= 0x7A) & (_codes >= 0x41)))
#: As ALPHANUMERIC, without digits.
LETTERS = ALPHANUMERIC & ~((_codes >= 0x30) & (_codes <= 0x39))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers, one to one."""
    x = np.asarray(x, dtype=np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _chunk_powers(base: int) -> np.ndarray:
    return _powers(base, CHUNK_BYTES + 2)


def _powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64."""
    if n <= CHUNK_BYTES + 1:
        return _chunk_powers(base)[:n]
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each run ``values[start:end]``: equal runs have equal hashes."""
    n = len(values)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(values * _powers(_BASE, n), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers(_INVERSE, n + 1)[starts])


@dataclass
class Words:
    """Words of a column: ``hashes``, byte ranges in ``data``, and ``offsets`` of each row's words."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray

    def rows(self) -> np.ndarray:
        """The row that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def text_buffer(column) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the offsets of its rows; nulls count as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, dtype=np.uint8) if buffer is not None else np.zeros(0, np.uint8)
    if not len(column):
        return data[:0], np.zeros(1, np.int64)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def split_words(column, inside: np.ndarray = SPACED, lower: bool = False, hashed: bool = True) -> Words:
    """Find the words of a text column; ``inside`` marks the bytes that belong to words."""
    data, text_offsets = text_buffer(column)
    within = inside[data]
    first, last = within.copy(), within.copy()
    first[1:] &= ~within[:-1]
    last[:-1] &= ~within[1:]
    filled = text_offsets[:-1][np.diff(text_offsets) > 0]
    first[filled] = within[filled]
    inner = filled[filled > 0] - 1
    last[inner] = within[inner]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    offsets = np.searchsorted(starts, text_offsets)
    hashes = np.zeros(len(starts) if hashed else 0, dtype=np.uint64)
    table = _BYTE_VALUES_LOWER if lower else _BYTE_VALUES
    at = 0
    while hashed and at < len(starts):
        upto = max(at + 1, int(np.searchsorted(ends, starts[at] + CHUNK_BYTES, "right")))
        begin = starts[at]
        hashes[at:upto] = run_hashes(table[data[begin:ends[upto - 1]]], starts[at:upto] - begin, ends[at:upto] - begin)
        at = upto
    return Words(data, text_offsets, starts, ends, offsets, hashes)


def windows(hashes: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` consecutive words of one row, and each run's first word."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    row_end = np.repeat(offsets[1:], np.diff(offsets))
    starts = np.flatnonzero(np.arange(n) + width <= row_end[:n])
    out = np.zeros(n, dtype=np.uint64)
    for i in range(width):
        out = out * np.uint64(_BASE) + hashes[i:i + n]
    return mix(out[starts]), starts


def lists(values: np.ndarray, offsets: np.ndarray, kind: pa.DataType | None = None) -> pa.ListArray:
    """An Arrow list column from flat values and row offsets."""
    flat = pa.array(values.view(np.int64) if values.dtype == np.uint64 else values, type=kind)
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), flat)


def slices(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that the texts of each take about ``most_bytes``; one row at least."""
    for batch in batches:
        _, offsets = text_buffer(batch[column])
        at = 0
        while at < len(batch):
            upto = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most_bytes, "right")) - 1)
            yield batch.slice(at, upto - at)
            at = upto
