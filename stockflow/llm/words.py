"""Words of whole text columns, found and hashed with numpy inside Arrow batches.

A word is a maximal run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. All separators are single bytes in UTF-8, so the work is
done on the bytes of a batch without decoding them. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

WHITE_SPACE = b" \t\n\v\f\r"
SLICE_BYTES = 4 << 20
_HASH_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15 | 1
_WINDOW_BASE = np.uint64(0xD6E8FEB86659FD93)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = values.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    x ^= x >> np.uint64(31)
    return x


def char_table(chars: bytes) -> np.ndarray:
    """A table over the 256 byte values that is true for ``chars``."""
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return table


def text_slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES
                ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut a batch into runs of rows with about ``most`` bytes of text each.

    Yields the rows, the bytes of their texts and the offsets of each text in them. A
    text longer than ``most`` comes alone, whole.
    """
    texts = batch.column(column).cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + most, "right")) - 1)
        yield batch.slice(at, to - at), raw[ends[at]:ends[to]], ends[at:to + 1] - ends[at]
        at = to


def word_spans(data: np.ndarray, offsets: np.ndarray, separators: bytes = WHITE_SPACE
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts and ends of all words, and where each text's words begin among them."""
    inside = ~char_table(separators)[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:-1]
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


@lru_cache(4)
def _letters(fold: bool) -> np.ndarray:
    table = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    if fold:
        table[65:91] = table[97:123]
    return table


@lru_cache(2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    both = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        both.append(np.cumprod(steps, dtype=np.uint64))
    return both[0], both[1]


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: bool = False
                ) -> np.ndarray:
    """A 64-bit hash of each word; ``fold`` takes A-Z as a-z.

    The hash is a polynomial over the bytes, so all words of a block come from one running
    sum. Equal words get equal hashes wherever they stand.
    """
    out = np.empty(len(starts), np.uint64)
    table, at = _letters(fold), 0
    while at < len(starts):
        first = int(starts[at])
        to = max(at + 1, int(np.searchsorted(ends, first + _HASH_BYTES, "right")))
        size = int(ends[to - 1]) - first
        powers, inverse = _powers(max(_HASH_BYTES, 1 << size.bit_length()))
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(table[data[first:first + size]] * powers[:size], out=sums[1:])
        begin = starts[at:to] - first
        out[at:to] = (sums[ends[at:to] - first] - sums[begin]) * inverse[begin]
        at = to
    return mix(out)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` consecutive word hashes, in order."""
    count = len(hashes) - width + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    out = hashes[:count].copy()
    for k in range(1, width):
        out *= _WINDOW_BASE
        out += hashes[k:k + count]
    return mix(out)


def as_long(values: np.ndarray) -> pa.Array:
    """64-bit hashes as Spark's signed longs."""
    return pa.array(np.ascontiguousarray(values, np.uint64).view(np.int64))
