"""Words of whole Arrow batches at once: boundaries and 64-bit hashes, without a Python step per word.

A word is a run of bytes outside 0x20 and 0x09-0x0D, with A-Z lower-cased.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

U64 = np.uint64
SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Odd multipliers that tell a word's place in an n-gram, and the end mark's hash.
PLACES = np.random.default_rng(7).integers(1, 2**63, 64, dtype=U64) * U64(2) + U64(1)
END = U64(0x9E3779B97F4A7C15)
_BASE = 0x5851F42D4C957F2D
_BYTES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=U64)
_BYTES[ord("A"):ord("Z") + 1] = _BYTES[ord("a"):ord("z") + 1]
#: Bytes handled in one go, so that the working arrays stay in the processor's cache.
SLICE = 1 << 15


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    up, down = (np.cumprod(np.r_[U64(1), np.full(size, b, U64)]) for b in (_BASE, pow(_BASE, -1, 2**64)))
    return up, down


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A text column's bytes as one array, and where each row begins (one entry more than rows); null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads every bit of a hash over all 64."""
    h = (h ^ (h >> U64(32))) * U64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> U64(32))) * U64(0xD6E8FEB86659FD93)
    return h ^ (h >> U64(32))


def _cut(data: np.ndarray, start: int) -> int:
    """The first place from ``start`` on where no word is cut in two."""
    step = 256
    while start < len(data):
        gap = np.flatnonzero(SPACE[data[start:start + step]])
        if len(gap):
            return start + int(gap[0])
        start, step = start + step, step * 4
    return len(data)


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte of each word, the byte after its last, and its hash; words don't cross row bounds."""
    found, low = [], 0
    while low < len(data):
        high = _cut(data, low + SLICE)
        part = data[low:high]
        inside = ~SPACE[part]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        inner = bounds[np.searchsorted(bounds, low, "right"):np.searchsorted(bounds, high)] - low
        first[inner] = inside[inner]
        last[inner - 1] = inside[inner - 1]
        a, b = np.flatnonzero(first), np.flatnonzero(last) + 1
        up, down = _powers(max(2 * SLICE, 1 << len(part).bit_length()))
        sums = np.zeros(len(part) + 1, U64)
        np.cumsum(_BYTES[part] * up[:len(part)], out=sums[1:])
        found.append((a + low, b + low, mixed((sums[b] - sums[a]) * down[a] + (b - a).astype(U64))))
        low = high
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, U64)
    starts, ends, hashes = map(np.concatenate, zip(*found, strict=True))
    return starts, ends, hashes


def words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a text column, in order, and where each row's words begin."""
    data, bounds = column_bytes(column)
    starts, _, hashes = word_spans(data, bounds)
    return hashes, np.searchsorted(starts, bounds)


def shingles(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every row's word n-grams with repeats, and where each row's begin.

    A row with fewer words than ``size`` has its whole sequence as one n-gram;
    a row without words has none.
    """
    hashes, bounds = words(column)
    counts = np.diff(bounds)
    sums = np.zeros(len(hashes), U64)
    for i in range(min(size, len(hashes))):
        sums[:len(hashes) - i] += hashes[i:] * PLACES[i]
    keep = np.ones(len(hashes), bool)
    for i in range(1, size):  # the last size - 1 words of a row start no full n-gram
        at = (bounds[1:] - i)[counts >= i]
        keep[at] = False
    for row in np.flatnonzero((counts > 0) & (counts < size)):
        own = slice(bounds[row], bounds[row + 1])
        sums[bounds[row]] = (hashes[own] * PLACES[:counts[row]]).sum(dtype=U64) + U64(counts[row])
        keep[bounds[row]] = True
    per_row = np.where(counts >= size, counts - size + 1, (counts > 0).astype(np.int64))
    return mixed(sums[keep]), np.r_[0, np.cumsum(per_row)]
