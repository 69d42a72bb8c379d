"""Words of whole Arrow batches as 64-bit hashes, found with array operations.

A word is a run of bytes outside a set of separators, after lower-casing A-Z.
The texts of a batch are taken in slices of about ``SLICE_BYTES`` so that the
temporary arrays stay small whatever the batch holds; a text longer than that
is a slice of its own, and its words are hashed in stretches of that size.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_STEP = np.uint64(0x9E3779B97F4A7C15 | 5)
_STEP_INVERSE = np.uint64(pow(int(_STEP), -1, 1 << 64))

# One random odd 64-bit value for each byte; the seed is fixed so every executor agrees.
_BYTE_VALUES = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _word_bytes(separators: set[int]) -> np.ndarray:
    return np.array([b not in separators for b in range(256)])


#: Words between white space: space, and tab to carriage return.
SPACED = _word_bytes({0x20, *range(0x09, 0x0E)})
#: Words of ASCII letters and digits and all other characters beyond ASCII.
ALPHANUMERIC = _word_bytes({*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)})
#: Words of ASCII letters and all characters beyond ASCII.
LETTERS = _word_bytes({*range(0x00, 0x61), *range(0x7B, 0x80)})

_LOWER = bytes(range(256)).lower()  # bytes.lower() changes A-Z alone


class Words(NamedTuple):
    """The words of rows ``first`` to ``first + rows - 1`` of a batch."""

    first: int
    rows: int
    hashes: np.ndarray  # uint64, one for each word
    bounds: np.ndarray  # rows + 1 positions in ``hashes``: where each row's words start
    starts: np.ndarray  # byte position of each word in ``data``
    ends: np.ndarray
    data: np.ndarray  # the lower-cased bytes of the slice
    offsets: np.ndarray  # rows + 1 byte positions in ``data``: where each row starts


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return x ^ (x >> np.uint64(32))


_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n - 1 of the step and of its inverse, kept between calls up to one slice."""
    if len(_POWERS[0]) >= n:
        return _POWERS[0][:n], _POWERS[1][:n]
    size = max(n, SLICE_BYTES)
    made = []
    for base in (_STEP, _STEP_INVERSE):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        made.append(np.cumprod(steps, dtype=np.uint64))
    if size == SLICE_BYTES:
        _POWERS[:] = made
    return made[0][:n], made[1][:n]


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string array and its row offsets; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "")
    wide = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if len(texts) == 0 or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    rows = np.frombuffer(offsets, wide)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return (np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)), rows


def slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``limit`` bytes, or of one row."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), n)
        yield first, last
        first = last


def _hashes(part: np.ndarray, starts: np.ndarray, ends: np.ndarray, byte_values: np.ndarray) -> np.ndarray:
    """Hash of each word, over stretches of about ``SLICE_BYTES``.  It depends on the word's bytes alone."""
    out, first = np.zeros(len(starts), np.uint64), 0
    while first < len(starts):
        low = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, low + SLICE_BYTES, "right")))
        stretch = part[low : ends[last - 1]]
        up, down = _powers(len(stretch))
        sums = np.zeros(len(stretch) + 1, np.uint64)
        np.multiply(byte_values[stretch], up, out=sums[1:])
        np.cumsum(sums, out=sums)
        begin = starts[first:last] - low
        out[first:last] = mix((sums[ends[first:last] - low] - sums[begin]) * down[begin])
        first = last
    return out


def batch_words(texts: pa.Array, word_bytes: np.ndarray) -> Iterator[Words]:
    """The words of a string array, slice by slice."""
    data, offsets = text_buffers(texts)
    byte_values = np.where(word_bytes, _BYTE_VALUES, np.uint64(0))
    for first, last in slices(offsets):
        rows = offsets[first : last + 1] - offsets[first]
        part = np.frombuffer(data[offsets[first] : offsets[last]].tobytes().translate(_LOWER), np.uint8)
        inside = word_bytes[part]
        before = np.zeros(len(part) + 1, bool)
        before[1:] = inside
        before[rows] = False  # a word never runs from one row into the next
        starts = np.flatnonzero(inside & ~before[:-1])
        after = np.zeros(len(part) + 1, bool)
        after[:-1] = inside
        after[rows] = False
        ends = np.flatnonzero(inside & ~after[1:]) + 1
        hashes = _hashes(part, starts, ends, byte_values)
        yield Words(first, last - first, hashes, np.searchsorted(starts, rows), starts, ends, part, rows)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and where each row's runs start.

    A row with fewer words, but not none, has its whole sequence as one run.
    """
    h, bounds = words.hashes, words.bounds
    counts = np.diff(bounds)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    at = np.zeros(len(runs) + 1, np.int64)
    np.cumsum(runs, out=at[1:])
    first = np.repeat(bounds[:-1] - at[:-1], runs) + np.arange(at[-1])
    out = np.zeros(at[-1], np.uint64)
    full = np.repeat(counts >= size, runs)
    for k in range(size):
        out[full] = out[full] * _STEP + h[first[full] + k]
    for row in np.flatnonzero((counts > 0) & (counts < size)):
        value = np.uint64(counts[row])
        for x in h[bounds[row] : bounds[row + 1]]:
            value = np.uint64((int(value) * int(_STEP) + int(x)) % (1 << 64))
        out[at[row]] = value
    return mix(out), at
