"""Hashed words and word n-grams of Arrow text columns, computed with NumPy.

Words are the runs between the ASCII white-space characters; they are compared
byte for byte.  Every function works on a slice of an Arrow batch of limited
size, so memory does not depend on the number of documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
SLICE_BYTES = 1 << 21

_U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = np.array([pow(0xD1342543DE82EF95, j + 1, 1 << 64) for j in range(64)], _U64)

SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_powers = np.ones(1, _U64), np.ones(1, _U64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers, so that any of them can serve as a hash."""
    h = h ^ (h >> _U64(32))
    h *= _U64(0xD6E8FEB86659FD93)
    h ^= h >> _U64(32)
    h *= _U64(0xD6E8FEB86659FD93)
    h ^= h >> _U64(32)
    return h


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and each row's offset in them; null counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], kind)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.zeros(0, np.uint8) if data is None else np.frombuffer(data, np.uint8)
    return data[offsets[0]:offsets[-1]], (offsets - offsets[0]).astype(np.int64)


def slices(batch: pa.RecordBatch, column: str = "text",
           max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Row slices of a batch whose texts take at most ``max_bytes``, or a single row each."""
    offsets = text_bytes(batch.column(column))[1]
    start = 0
    while start < batch.num_rows:
        end = int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        end = min(max(end, start + 1), batch.num_rows)
        yield batch.slice(start, end - start)
        start = end


def gathered(batches: Iterable[pa.RecordBatch], max_bytes: int, column: str = "text") -> Iterator[pa.RecordBatch]:
    """The rows of all batches in batches whose texts take about ``max_bytes``, or a single row that takes more."""
    held, size = [], 0
    for batch in batches:
        for part in slices(batch, column, max_bytes):
            if held and size + part.column(column).nbytes > max_bytes:
                yield pa.concat_batches(held)
                held, size = [], 0
            held.append(part)
            size += part.column(column).nbytes
    if held:
        yield pa.concat_batches(held)


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between consecutive offsets."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        up, down = np.full(n, _BASE, _U64), np.full(n, _BASE_INVERSE, _U64)
        up[0] = down[0] = 1
        _powers = np.cumprod(up, dtype=_U64), np.cumprod(down, dtype=_U64)
    return _powers


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the number of words before each row."""
    full = ~SPACE[data]
    first = full.copy()
    first[1:] &= ~full[:-1]
    last = full.copy()
    last[:-1] &= ~full[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    first[edges] = full[edges]
    last[edges - 1] = full[edges - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def word_hashes(column: pa.Array, piece: int = SLICE_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and the number of words before each row.

    A word's hash is its polynomial value, taken from running sums over pieces
    of the data that end between words.
    """
    data, offsets = text_bytes(column)
    starts, ends, counts = word_spans(data, offsets)
    out = np.empty(len(starts), _U64)
    at = 0
    while at < len(starts):
        origin = starts[at]
        to = max(int(np.searchsorted(ends, origin + piece, "right")), at + 1)
        stop = int(ends[to - 1])
        up, down = _power_tables(stop - origin + 1)
        part = data[origin:stop].astype(_U64)
        part += _U64(1)
        part *= up[:len(part)]
        total = np.concatenate([np.zeros(1, _U64), np.cumsum(part, dtype=_U64)])
        s = starts[at:to] - origin
        out[at:to] = (total[ends[at:to] - origin] - total[s]) * down[s]
        at = to
    return mix(out), counts


def ngram_hashes(words: np.ndarray, offsets: np.ndarray, n: int,
                 short: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the n-word windows of every row, and the number of them before each row.

    With ``short``, a row of fewer than ``n`` words, but at least one, has one
    window of all its words.
    """
    total = len(words)
    sizes = np.diff(offsets)
    left = np.repeat(offsets[1:], sizes) - np.arange(total)
    grams = words * _STEP[0]
    for j in range(1, min(n, total + 1)):
        grams[:total - j] += words[j:] * _STEP[j]
    keep = left >= n
    if short:
        for size in range(1, n):
            rows = offsets[:-1][sizes == size]
            keep[rows] = True
            grams[rows] = _STEP[n + size]
            for j in range(size):
                grams[rows] += words[rows + j] * _STEP[j]
    before = np.concatenate([[0], np.cumsum(keep)])[offsets]
    return mix(grams[keep]), before


def shingles(column: pa.Array, n: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the n-word shingles of every text, in text order, and their offsets."""
    return ngram_hashes(*word_hashes(column), n)
