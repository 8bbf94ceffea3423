"""Words of Arrow text columns as numpy arrays of 64-bit hashes.

A word is a run of ASCII letters and digits and of characters outside ASCII;
case is folded for ASCII and Latin-1. All functions work on the concatenated
UTF-8 bytes of many texts at once, in slices of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE = 1 << 18                       # bytes hashed at once
BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
UNBASE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

_ascii = np.arange(256)
WORD = ((_ascii >= 128) | ((_ascii >= 48) & (_ascii <= 57)) | ((_ascii >= 65) & (_ascii <= 90))
        | ((_ascii >= 97) & (_ascii <= 122)))
SPACE = np.isin(_ascii, [9, 10, 11, 12, 13, 32])
LOWER = np.where((_ascii >= 65) & (_ascii <= 90), _ascii + 32, _ascii).astype(np.uint8)


def text_slices(column: pa.Array, most: int = 1 << 22) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Rows [first, last) with their UTF-8 bytes and offsets, about ``most`` bytes at a time.

    NULL counts as the empty text. A single longer text comes alone.
    """
    texts = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        yield first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def fold_case(data: np.ndarray) -> np.ndarray:
    """The bytes with ASCII and Latin-1 capitals in lower case."""
    low = LOWER[data]
    if len(low) > 1:
        capital = (low[:-1] == 0xC3) & (low[1:] >= 0x80) & (low[1:] <= 0x9E) & (low[1:] != 0x97)
        low[1:][capital] += 0x20
    return low


def runs(kinds: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of equal non-zero values; none crosses from one text to the next."""
    change = np.ones(len(kinds) + 1, bool)
    np.not_equal(kinds[1:], kinds[:-1], out=change[1:-1])
    change[offsets] = True
    inside = kinds != 0
    return np.flatnonzero(change[:-1] & inside), np.flatnonzero(change[1:] & inside) + 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (in place)."""
    x ^= x >> np.uint64(31)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(29)
    return x


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    steps = np.full(n, BASE, np.uint64), np.full(n, UNBASE, np.uint64)
    steps[0][0] = steps[1][0] = 1
    return np.cumprod(steps[0], dtype=np.uint64), np.cumprod(steps[1], dtype=np.uint64)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each span of bytes that depends on its content only."""
    out, i = np.empty(len(starts), np.uint64), 0
    while i < len(starts):
        low = starts[i]
        j = max(i + 1, int(np.searchsorted(starts, low + SLICE)))
        high = ends[j - 1]
        up, down = _powers(SLICE if high - low <= SLICE else int(high - low))
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum((data[low:high].astype(np.uint64) + np.uint64(1)) * up[:high - low], out=sums[1:])
        s, e = starts[i:j] - low, ends[i:j] - low
        out[i:j] = (sums[e] - sums[s]) * down[s]
        i = j
    return mix(out)


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and for each text where its words begin (with a last end)."""
    low = fold_case(data)
    starts, ends = runs(WORD[low], offsets)
    return hash_spans(low, starts, ends), np.searchsorted(starts, offsets)


def shingles(hashes: np.ndarray, bounds: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and for each text where its runs begin.

    A text of fewer words has one shingle of all of them; one without words has none.
    """
    n = np.diff(bounds)
    count = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    out_bounds = np.concatenate([[0], np.cumsum(count)])
    at = np.arange(out_bounds[-1]) + np.repeat(bounds[:-1] - out_bounds[:-1], count)
    length = np.repeat(np.minimum(n, size), count)
    out = hashes[at]
    short = bool((length < size).any())
    for k in range(1, size):
        inside = length > k if short else slice(None)
        out[inside] = out[inside] * BASE + hashes[at[inside] + k]
    return mix(out), out_bounds
