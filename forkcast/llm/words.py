"""Words and word shingles of whole Arrow string columns as 64-bit hashes, computed with numpy.

A word is a maximal run of bytes other than space and 0x09-0x0D, with A-Z
lower-cased.  All work is array arithmetic over the column's UTF-8 buffer, so
a task handles any number of texts without a Python step per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20)).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]
_ORDER = np.random.Generator(np.random.PCG64(21)).integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit scramble; the result may be summed or compared by its high bits."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    if base not in _powers or len(_powers[base]) < n:
        steps = np.full(max(n, SLICE_BYTES * 2), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column, one text after another, and the n + 1 row offsets.  NULL is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def row_pieces(batch: pa.RecordBatch, column: str, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The batch in consecutive runs of rows that hold about ``limit`` bytes of text, or one longer text."""
    sizes = np.cumsum(np.asarray(pc.binary_length(batch[column].fill_null("")), np.int64))
    start = 0
    while start < batch.num_rows:
        done = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, done + limit, "right")))
        yield batch.slice(start, end - start)
        start = end


def word_spans(raw: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every word; words never reach across a row offset."""
    if not len(raw):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    inside = ~np.take(_SPACE, raw)
    cut = np.zeros(len(raw) + 1, bool)
    cut[rows] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | cut[1:-1]
    ends = inside
    ends[:-1] &= ~ends[1:] | cut[1:-1]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of every row in order, and the n + 1 offsets of the rows' words."""
    raw, rows = text_bytes(texts)
    starts, ends = word_spans(raw, rows)
    out = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        low = int(starts[first])
        last = max(first + 1, int(np.searchsorted(ends, low + SLICE_BYTES, "right")))
        high = int(ends[last - 1])
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(np.take(_BYTE_VALUES, raw[low:high]) * _power(_BASE, high - low)[:high - low], out=sums[1:])
        begin = starts[first:last] - low
        out[first:last] = (sums[ends[first:last] - low] - sums[begin]) * _power(_BASE_INVERSE, high - low)[begin]
        first = last
    return mix(out), np.searchsorted(starts, rows)


def shingles(words: np.ndarray, rows: np.ndarray, n: int, short: bool) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every run of ``n`` words within a row, and the rows' offsets into them.

    With ``short``, a row of one to n - 1 words has its whole sequence as its only shingle.
    """
    size = np.diff(rows)
    runs = np.maximum(size - n + 1, 0)
    padded = np.concatenate([words, np.zeros(n, np.uint64)])
    whole = np.zeros(len(words), np.uint64)
    for i in range(n):
        whole += padded[i:i + len(words)] * _ORDER[i]
    if short:
        runs = np.where((size > 0) & (size < n), 1, runs)
        for k in range(1, n):
            at = rows[:-1][size == k]
            whole[at] = np.uint64(k)
            for i in range(k):
                whole[at] += words[at + i] * _ORDER[i]
    out = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(out[-1]) + np.repeat(rows[:-1] - out[:-1], runs)
    return mix(whole[at]), out


def distinct(values: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct values in ascending order, and the rows' offsets into them."""
    values, keep = values.copy(), np.ones(len(values), bool)
    for a, b in zip(rows[:-1].tolist(), rows[1:].tolist()):
        values[a:b].sort()
    keep[1:] = values[1:] != values[:-1]
    keep[rows[:-1][np.diff(rows) > 0]] = True
    counts = np.concatenate([[0], np.cumsum(keep)])
    return values[keep], counts[rows]
