"""Words and shingles of whole Arrow batches of text, as 64-bit hashes in numpy.

A word is a run of characters other than the space and U+0009 to U+000D. A-Z count as a-z; all
other characters are compared exactly. Two different words share a hash with a chance of about
2^-64, so sets of hashes stand for sets of words. Null texts count as empty ones.

Work goes over the bytes of a batch at once, in pieces of bounded size, so neither many short
texts nor one very long text needs a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

# Bytes of text handled at a time.
PIECE = 1 << 20

# Bytes of an Arrow batch on its way to Python, and the setting's own default.
BATCH, DEFAULT_BATCH = "8m", "67108864b"
_BATCH_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

_GAPS = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)


def limit_batches(spark: SparkSession) -> None:
    """Keep Arrow batches of long texts small, unless the session has its own limit.

    Each task holds a few copies of a batch, in the JVM and in Python.
    """
    if spark.conf.get(_BATCH_KEY) == DEFAULT_BATCH:
        spark.conf.set(_BATCH_KEY, BATCH)


def mix(values: np.ndarray) -> np.ndarray:
    """A fixed bijection that scrambles 64-bit integers."""
    x = values.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_LOWER = np.arange(256)
_LOWER[ord("A"):ord("Z") + 1] += 32
BYTE_CODES = mix(_LOWER.astype(np.uint64) + np.uint64(1))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``size`` powers of the multiplier and of its inverse, modulo 2^64."""
    return tuple(np.cumprod(np.r_[np.uint64(1), np.full(size - 1, base, np.uint64)],
                            dtype=np.uint64) for base in (_MULTIPLIER, _INVERSE))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets where its texts begin and end."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] \
        if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], text: str = "text",
           most: int = 2 * PIECE) -> Iterator[pa.RecordBatch]:
    """The rows again, in batches holding at most ``most`` bytes of text or one row."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(text))
        at = 0
        while at < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[at] + most, "right")) - 1
            end = max(end, at + 1)
            yield batch.slice(at, end - at)
            at = end


def word_spans(data: np.ndarray,
               offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each word starts and ends, in bytes, and each text's first word (with an end)."""
    inside = ~_GAPS[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes; the spans are in order and do not overlap."""
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        end = max(at + 1, int(np.searchsorted(ends, starts[at] + PIECE, "right")))
        low, size = starts[at], ends[end - 1] - starts[at]
        up, down = _powers(max(PIECE, 1 << int(size).bit_length()))
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(BYTE_CODES[data[low:low + size]] * up[:size], out=sums[1:])
        first = starts[at:end] - low
        out[at:end] = (sums[ends[at:end] - low] - sums[first]) * down[first]
        at = end
    return mix(out)


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words of a string column, and each text's first word (with an end)."""
    data, offsets = text_bytes(column)
    starts, ends, first = word_spans(data, offsets)
    return hash_spans(data, starts, ends), first


def shingles(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words, and each text's first run (with an end).

    A text with fewer words gives its whole sequence as one run; one without words gives none.
    """
    counts = np.diff(first)
    place = np.arange(len(words))
    end = np.repeat(first[1:], counts)
    runs = np.zeros(len(words), np.uint64)
    for k in range(size):
        shifted = np.zeros(len(words), np.uint64)
        shifted[:len(words) - k] = words[k:] if k < len(words) else 0
        shifted *= np.uint64(pow(_MULTIPLIER, 2 * k + 1, 1 << 64))
        runs += np.where(place + k < end, shifted, np.uint64(0))
    n_runs = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    kept = place - np.repeat(first[:-1], counts) < np.repeat(n_runs, counts)
    return mix(runs[kept]), np.r_[0, np.cumsum(n_runs)]
