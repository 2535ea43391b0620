"""Text columns of Arrow batches as numpy arrays, and hashes of slices of them.

Tasks read texts through these helpers, so the work per character is a few
array operations and no Python object is made per word.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
BATCH_BYTES = 4 << 20
HASHED_AT_ONCE = 1 << 20


def slices(batch: pa.RecordBatch, column: str, limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that a part holds about `limit` bytes of text, or one row."""
    lengths = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(lengths, dtype=np.int64) // limit
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
    for a, b in zip(edges, edges[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes in one array and the offsets between them; null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


@functools.lru_cache(4)
def _powers(base: int, log2: int) -> np.ndarray:
    steps = np.full(1 << log2, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def slice_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, spread: Callable[[np.ndarray], np.ndarray] | None = None) -> np.ndarray:
    """64-bit hashes of codes[start:end], from running polynomial sums.

    Neither `starts` nor `ends` may decrease.  `spread` turns codes into 64-bit
    integers with evenly set bits; without it they are such integers already.
    A few megabytes are hashed at a time, so memory does not grow with the text.
    """
    found = np.empty(len(starts), np.uint64)
    edges = np.unique(np.append(np.searchsorted(starts, np.arange(0, len(codes), HASHED_AT_ONCE)), len(starts)))
    for a, b in zip(edges, edges[1:]):
        low, high = starts[a], ends[b - 1]
        part = codes[low:high] if spread is None else spread(codes[low:high])
        log2 = max(12, int(len(part)).bit_length())
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * _powers(int(BASE), log2)[: len(part)], dtype=np.uint64, out=total[1:])
        first, last = starts[a:b] - low, ends[a:b] - low
        found[a:b] = mix((total[last] - total[first]) * _powers(int(BASE_INVERSE), log2)[first] + (last - first).astype(np.uint64))
    return found


#: Bytes that separate words: ASCII characters other than letters and digits.
_SEPARATOR = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and, per text, the offset of its first word.

    Words are lower-cased runs of letters, digits and non-ASCII characters.
    The second array has one entry more than there are texts.
    """
    data, offsets = utf8(pc.utf8_lower(column.cast(pa.large_string())))
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~_SEPARATOR[data]
    edge = np.diff(inside)
    split = np.unique(offsets[1:-1])
    split = split[(split > 0) & (split < len(data))]
    split = split[(inside[split] == 1) & (inside[split + 1] == 1)]  # words that meet where two texts meet
    starts = np.sort(np.concatenate([np.flatnonzero(edge == 1), split]))
    ends = np.sort(np.concatenate([np.flatnonzero(edge == -1), split]))
    return slice_hashes(data, starts, ends, _BYTE_CODES.__getitem__), np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `size` words within a text, and their offsets by text.

    A text with fewer words, but at least one, has one shingle of all its words.
    """
    counts = np.diff(offsets)
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(n)])
    starts = np.repeat(offsets[:-1] - first[:-1], n) + np.arange(first[-1])
    ends = np.minimum(starts + size, np.repeat(offsets[1:], n))
    return slice_hashes(words, starts, ends), first
