"""Whole columns of text as NumPy arrays: byte access, n-gram and word hashes.

Everything here works on the UTF-8 bytes of an Arrow string column without creating a
Python string per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes handled at once; longer texts are handled alone.
CHUNK_BYTES = 1 << 20
#: Multipliers of the polynomial and mixing hashes (odd 64-bit constants).
BASE, MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)
SPACES = np.zeros(256, bool)
SPACES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row and the offsets where each begins; null is empty."""
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), starts


def chunks(starts: np.ndarray, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about `size` bytes each, one text at least."""
    row = 0
    while row < len(starts) - 1:
        end = max(row + 1, int(np.searchsorted(starts, starts[row] + size, "right")) - 1)
        yield row, end
        row = end


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (in place)."""
    h ^= h >> np.uint64(30)
    h *= MIX
    h ^= h >> np.uint64(27)
    h *= BASE
    h ^= h >> np.uint64(31)
    return h


def ngram_slots(data: np.ndarray, sizes: tuple[int, ...], slots: int) -> Iterator[np.ndarray]:
    """Slot numbers below `slots` (a power of two) of all byte n-grams of one text, in parts.

    Each n-gram comes once per occurrence. Parts keep memory bounded for very long texts.
    """
    shift = np.uint32(33 - int(slots).bit_length())
    for n in sizes:
        for at in range(0, len(data) - n + 1, CHUNK_BYTES):
            wide = data[at : at + CHUNK_BYTES + n - 1].astype(np.uint32)
            h = np.full(len(wide) - n + 1, n, np.uint32)
            for k in range(n):
                h *= np.uint32(0x01000193)
                h += wide[k : len(wide) - n + 1 + k]
            h *= np.uint32(0x9E3779B1)
            yield h >> shift


def word_hashes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the words of some texts, the words' first bytes, and each text's first word.

    `starts` holds the texts' offsets in `data`. Words are runs of bytes other than blank,
    tab, line feed, vertical tab, form feed and carriage return; A to Z count as a to z.
    """
    base = starts[0]
    text = LOWER[data[base : starts[-1]]]
    inside = ~SPACES[text]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cuts = starts[1:-1] - base
    cuts = cuts[cuts < len(text)]
    begins[cuts] = inside[cuts]
    first = np.flatnonzero(begins)
    if not len(first):
        return np.zeros(0, np.uint64), first, np.zeros(len(starts), np.int64)
    which = np.cumsum(begins) - 1
    place = np.arange(len(text)) - first[np.maximum(which, 0)]
    place[~inside] = 0
    with np.errstate(over="ignore"):
        powers = np.cumprod(np.full(int(place.max()) + 1, BASE, np.uint64))
        terms = (text.astype(np.uint64) + np.uint64(1)) * powers[place]
        terms[~inside] = 0
        hashes = mixed(np.add.reduceat(terms, first))
    return hashes, first, np.searchsorted(first, starts - base)


def runs(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of `size` words in their order; a shorter text is one run."""
    n = len(words)
    if not n:
        return words
    take = min(size, n)
    with np.errstate(over="ignore"):
        h = np.full(n - take + 1, take, np.uint64)
        for k in range(take):
            h = h * BASE + words[k : n - take + 1 + k]
            h ^= h >> np.uint64(29)
        return mixed(h)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of `size` words; a shorter text is one run."""
    return np.unique(runs(words, size))
