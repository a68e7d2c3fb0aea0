"""Vectorized words of Arrow text columns.

A word is a run of bytes other than space and the control characters 9 to 13;
A-Z count as a-z. Texts are handled as UTF-8 bytes in slices of a few
megabytes, so memory follows the longest single text, not the batch. Words are
named by 64-bit polynomial hashes taken from prefix sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 21

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finalizer)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_KEYS = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, count: int) -> np.ndarray:
    """1, base, base^2, ... modulo 2^64; kept and grown per process."""
    known = _powers.get(base)
    if known is None or len(known) < count:
        factors = np.full(max(count, SLICE_BYTES + 1), base, dtype=np.uint64)
        factors[0] = 1
        known = _powers[base] = np.cumprod(factors)
    return known[:count]


class TextSlice(NamedTuple):
    """Consecutive texts: ``first`` row in the batch, byte offsets per text, and their bytes."""

    first: int
    offsets: np.ndarray
    data: np.ndarray

    @property
    def size(self) -> int:
        return len(self.offsets) - 1


def text_slices(column: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES,
                rows: int = 1 << 30) -> Iterator[TextSlice]:
    """Cut a text column (null counts as empty) into slices of about ``limit`` bytes and at most ``rows`` texts."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        stop = min(stop, len(column), row + rows)
        yield TextSlice(row, offsets[row:stop + 1] - offsets[row], data[offsets[row]:offsets[stop]])
        row = stop


class Words(NamedTuple):
    """Words in text order: text index within the slice, byte span and hash of each."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


class SpanHasher:
    """Hashes any byte spans of one slice in constant time each."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_KEYS[LOWER[data]] * _powers_of(_BASE, len(data)), out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        back = _powers_of(_BASE_INVERSE, len(self.sums))
        return mix((self.sums[end] - self.sums[start]) * back[start])


def word_spans(piece: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text index, start, end) of each word of a slice."""
    inside = ~IS_SPACE[piece.data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = np.unique(piece.offsets[1:-1])
    edges = edges[(edges > 0) & (edges < len(inside))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    return np.searchsorted(piece.offsets, start, "right") - 1, start, end


def words_of(piece: TextSlice) -> Words:
    """The words of a slice with their hashes."""
    text, start, end = word_spans(piece)
    return Words(text, start, end, SpanHasher(piece.data)(start, end))


def shingles(words: Words, texts: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``width``-word shingles as (text index, hash), sorted by text, then hash.

    A text with fewer words gives its whole word sequence as one shingle; a
    text without words gives none.
    """
    counts = np.bincount(words.text, minlength=texts)
    first = np.concatenate([[0], np.cumsum(counts)[:-1]]).astype(np.int64)
    found_text, found_hash = [], []
    for length in range(1, width + 1):
        if length < width:
            start = first[counts == length]
        else:
            start = np.arange(max(0, len(words.text) - width + 1))
            start = start[words.text[start] == words.text[start + width - 1]]
        value = np.full(len(start), length, dtype=np.uint64)
        for step in range(length):
            value = mix(value * np.uint64(_BASE) + words.hash[start + step])
        found_text.append(words.text[start])
        found_hash.append(value)
    text, value = np.concatenate(found_text), np.concatenate(found_hash)
    order = np.lexsort((value, text))
    text, value = text[order], value[order]
    fresh = np.ones(len(text), dtype=bool)
    fresh[1:] = (text[1:] != text[:-1]) | (value[1:] != value[:-1])
    return text[fresh], value[fresh]
