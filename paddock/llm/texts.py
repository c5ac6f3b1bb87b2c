"""Whole columns of text as byte arrays, cut and hashed without a Python loop per word.

A batch of texts is one ``uint8`` array plus the offset at which each text
starts.  Words are found and hashed with array arithmetic, so the cost is a
few nanoseconds a byte whatever the words are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.types import StructType

# Bytes handled at once: the arithmetic needs some 40 bytes of memory a byte.
CHUNK = 1 << 19

_SEED = np.random.default_rng(20240607)
BYTE_KEYS = _SEED.integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _inverse(odd: np.uint64) -> np.uint64:
    return np.uint64(pow(int(odd), -1, 1 << 64))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_ROOM = CHUNK + 1024
_POWERS = {"up": _powers(_BASE, _ROOM), "down": _powers(_inverse(_BASE), _ROOM)}


def range_hashes(keys: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hashes of the ranges ``first`` to ``last`` (not included) of a row of 64-bit keys."""
    n = len(keys)
    up, down = ((_POWERS["up"], _POWERS["down"]) if n <= _ROOM else (_powers(_BASE, n), _powers(_inverse(_BASE), n)))
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(keys * up[:n], out=total[1:])
    return mix((total[last] - total[first]) * down[np.minimum(first, n - 1)])

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# White space of ASCII parts words; every other byte belongs to one.
SPACED = np.ones(256, np.uint8)
SPACED[[0x20, *range(0x09, 0x0E)]] = 0


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit hashes so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes in one array, and the n+1 offsets of its texts; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def sliced(batches: Iterator[pa.RecordBatch], column: str, most: int = 8 * CHUNK) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most`` bytes of text at most; one longer text stands alone."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        parts = np.cumsum(sizes.astype(np.int64)) // most
        cuts = [0, *(np.flatnonzero(np.diff(parts)) + 1).tolist(), len(sizes)] if len(sizes) else [0]
        for a, b in zip(cuts, cuts[1:], strict=False):
            yield batch.slice(a, b - a)
    pa.default_memory_pool().release_unused()  # worker processes live on after a task


def _chunks(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of about CHUNK bytes that part no word."""
    start = 0
    while start < len(data):
        end = min(start + CHUNK, len(data))
        if end < len(data):
            cut = int(offsets[np.searchsorted(offsets, end, "right") - 1])
            if cut <= start:
                gap = np.flatnonzero(classes[data[start:end]] == 0)
                cut = start + int(gap[-1]) + 1 if len(gap) else int(offsets[np.searchsorted(offsets, end, "left")])
            end = cut
        yield start, end
        start = end


def hashed_words(data: np.ndarray, offsets: np.ndarray,
                 classes: np.ndarray = SPACED) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words, A-Z lower-cased, and the n+1 word offsets of the texts.

    ``classes`` gives each byte's class: 0 parts words, and a word is a run of
    bytes of one class.
    """
    hashes, starts = [], []
    for low, high in _chunks(data, offsets, classes):
        part = data[low:high]
        kind = classes[part]
        edge = np.ones(len(part) + 1, bool)
        edge[1:-1] = kind[1:] != kind[:-1]
        edge[offsets[np.searchsorted(offsets, low):np.searchsorted(offsets, high)] - low] = True
        at = np.flatnonzero(edge)
        word = kind[at[:-1]] != 0
        first, last = at[:-1][word], at[1:][word]
        hashes.append(range_hashes(BYTE_KEYS[LOWER[part]], first, last))
        starts.append(first + low)
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def hashed_runs(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of each ``size`` consecutive words; the result is shorter by size - 1."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = words[:n].copy()
    for k in range(1, size):
        out *= _BASE
        out += words[k:k + n]
    return mix(out)


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Distinct hashes of ``size`` consecutive words; of all words, where there are fewer; sorted."""
    return np.unique(hashed_runs(words, min(size, len(words)))) if len(words) else np.zeros(0, np.uint64)


def lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """An Arrow list column from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values))


def with_fields(schema: StructType, **added: str) -> StructType:
    """The schema with further columns; ``StructType.add`` would change the given one."""
    new = StructType.fromDDL(", ".join(f"{name} {kind}" for name, kind in added.items()))
    return StructType([*schema.fields, *new.fields])
