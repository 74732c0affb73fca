"""Array views of text columns, used inside Spark tasks.

A column of strings is handled as one long byte array in which a line feed ends every text.
Words are runs of bytes other than space and ``\\x09``-``\\x0D``; in UTF-8 no other character
contains those bytes. Hashes are 64-bit polynomials over the bytes, so the hash of any word or
window of words comes from two entries of a running sum.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

CHUNK_BYTES = 2_000_000
"""Texts are handled this many bytes at a time; a longer text is handled alone."""

CHUNK_ROWS = 50_000

BATCH_ROWS = 1000
"""Texts that Spark hands to a Python worker at once."""

WHITE = np.zeros(256, bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
"""A-Z to a-z; every other byte stays, so UTF-8 stays whole."""


def use_small_batches(spark: SparkSession) -> SparkSession:
    """Texts can be long: Spark's usual 10,000 rows at once take hundreds of megabytes of an executor."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    return spark


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit affects every output bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_BASE = 0x2545F4914F6CDD1D
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, modulo 2**64."""
    if len(_powers[0]) < n:
        size = max(n, CHUNK_BYTES + 1)
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0][:n], _powers[1][:n]


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``codes[start:end]`` for every span; equal spans get equal hashes."""
    up, down = _power_tables(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive word hashes (across text borders too)."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    at = np.arange(n)
    return span_hashes(hashes, at, at + size)


class Texts:
    """Some consecutive rows of a string column; null counts as empty.

    ``data`` holds all bytes, ``starts``/``ends`` each text's span in it, without the line feed.
    """

    def __init__(self, column: pa.Array):
        joined = pc.binary_join_element_wise(column.cast(pa.large_binary()).fill_null(b""), pa.scalar(b"\n", pa.large_binary()), pa.scalar(b"", pa.large_binary()))
        offsets = np.frombuffer(joined.buffers()[1], np.int64)[joined.offset : joined.offset + len(joined) + 1]
        raw = joined.buffers()[2]
        data = np.frombuffer(raw, np.uint8) if raw else np.zeros(0, np.uint8)
        self.data = data[offsets[0] : offsets[-1]]
        self.starts = offsets[:-1] - offsets[0]
        self.ends = offsets[1:] - offsets[0] - 1

    def __len__(self) -> int:
        return len(self.starts)

    def word_spans(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of every word in ``data``."""
        white = np.ones(len(self.data) + 1, bool)
        np.take(WHITE, self.data, out=white[1:])
        edges = np.flatnonzero(white[1:] != white[:-1])
        return edges[0::2], edges[1::2]

    def words_before(self, word_starts: np.ndarray) -> np.ndarray:
        """Number of words before each text, and of all words at the end."""
        return np.append(np.searchsorted(word_starts, self.starts), len(word_starts))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return span_hashes(_BYTE_CODES[data], starts, ends)


def chunks(column: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[tuple[slice, Texts]]:
    """Consecutive pieces of a string column of about ``max_bytes`` each."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes = pc.binary_length(column).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64) + 1
    total, at = np.cumsum(sizes), 0
    while at < len(column):
        done = total[at - 1] if at else 0
        end = max(at + 1, min(at + CHUNK_ROWS, int(np.searchsorted(total, done + max_bytes, side="right"))))
        yield slice(at, end), Texts(column.slice(at, end - at))
        at = end


def counted(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values in order, and how often each occurs."""
    values = np.sort(values)
    first = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.zeros(0, np.int64)
    return values[first], np.diff(np.append(first, len(values)))


def sums_by_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values[bounds[i]:bounds[i + 1]]`` for every text; 0 where there is none."""
    out = np.zeros(len(bounds) - 1, values.dtype if values.dtype.kind == "f" else np.int64)
    some = np.flatnonzero(bounds[1:] > bounds[:-1])
    if len(some):
        out[some] = np.add.reduceat(values, bounds[some], dtype=out.dtype)
    return out


class HashTable:
    """Looks up many 64-bit keys at once by open addressing."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, missing):
        bits = max(4, (len(keys) * 3 // 2).bit_length())
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.keys = np.zeros(1 << bits, np.uint64)
        self.values = np.full(1 << bits, missing, values.dtype)
        self.used = np.zeros(1 << bits, bool)
        self.missing = missing
        slots, left = self._slots(keys), np.arange(len(keys))
        while len(left):
            at = slots[left]
            free = ~self.used[at]
            self.keys[at[free]], self.values[at[free]] = keys[left[free]], values[left[free]]
            placed = free & (self.keys[at] == keys[left])
            self.values[at[placed]] = values[left[placed]]
            self.used[at] = True
            left = left[~placed]
            slots[left] = (slots[left] + 1) & self.mask

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        slots = self._slots(keys)
        out = self.values[slots]
        left = np.flatnonzero(self.keys[slots] != keys)
        while len(left):
            used = self.used[slots[left]]
            out[left[~used]] = self.missing
            left = left[used]
            slots[left] = (slots[left] + 1) & self.mask
            out[left] = self.values[slots[left]]
            left = left[self.keys[slots[left]] != keys[left]]
        return out
