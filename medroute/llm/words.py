"""Words and word shingles of many texts at once, as 64-bit hashes.

These helpers run inside Spark tasks on Arrow columns.  A column is worked
through in chunks of a few million bytes, so that memory stays bounded
however large a batch is; only a single text longer than that takes more.

A word is a run of characters other than space and the control characters
from tab to carriage return.  Letters A-Z count as a-z where ``fold`` is set.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 21

_BASE = 0x9E3779B97F4A7C13  # odd, so that its powers can be undone modulo 2**64
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
SPACE = np.zeros(256, bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values (a bijection, so different values stay so)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def seeds(name: int, n: int) -> np.ndarray:
    """``n`` fixed pseudo-random 64-bit numbers."""
    with np.errstate(over="ignore"):
        return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(_BASE) + np.uint64(name))


@lru_cache(maxsize=2)
def _letters(fold: bool) -> np.ndarray:
    table = seeds(11, 256)
    if fold:
        table[65:91] = table[97:123]
    return table


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _powers_for(base: int, n: int) -> np.ndarray:
    return _powers(base, max(2 * CHUNK_BYTES, 1 << max(1, n).bit_length()))


@dataclass
class Words:
    """Words of consecutive texts; text i has the words first[i] to first[i + 1]."""

    data: np.ndarray  # bytes of all texts
    offsets: np.ndarray  # where each text begins, and the end
    starts: np.ndarray  # first byte of each word
    ends: np.ndarray  # byte after each word
    first: np.ndarray
    hashes: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each text's offset; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def chunks(offsets: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``limit`` bytes each, one text at least."""
    a, n = 0, len(offsets) - 1
    while a < n:
        b = max(a + 1, int(np.searchsorted(offsets, offsets[a] + limit, "right")) - 1)
        yield a, min(b, n)
        a = min(b, n)


def spans_of(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the 64-bit symbols from each start to its end; equal spans have equal ones wherever they stand."""
    n = len(symbols)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(symbols * _powers_for(_BASE, n)[:n], out=total[1:])
    return mix((total[ends] - total[starts]) * _powers_for(_BASE_INVERSE, n)[starts])


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: bool = False) -> np.ndarray:
    """Hashes of the byte strings from each start to its end."""
    return spans_of(_letters(fold)[data], starts, ends)


def find_words(data: np.ndarray, offsets: np.ndarray, fold: bool = True) -> Words:
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(data, offsets, none, none, np.zeros(len(offsets), np.int64), none.astype(np.uint64))
    space = SPACE[data]
    before = np.concatenate(([True], space[:-1]))
    after = np.concatenate((space[1:], [True]))
    inner = offsets[(offsets > 0) & (offsets < n)]
    before[inner] = True
    after[inner - 1] = True
    starts = np.flatnonzero(~space & before)
    ends = np.flatnonzero(~space & after) + 1
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets), span_hashes(data, starts, ends, fold))


def word_chunks(texts: pa.Array, fold: bool = True) -> Iterator[tuple[int, Words]]:
    """The words of a column, in chunks; with each chunk the number of its first text."""
    data, offsets = text_bytes(texts)
    for a, b in chunks(offsets):
        yield a, find_words(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], fold)


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a text, and where each text's begin.

    A text with fewer words, but one at least, has its whole sequence as its only run.
    """
    factors = seeds(23, size)
    counts = np.diff(words.first)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    first = np.concatenate(([0], np.cumsum(runs)))
    where = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], runs)
    padded = np.concatenate((words.hashes, np.zeros(size, np.uint64)))
    out = np.zeros(first[-1], np.uint64)
    for k in range(size):
        out += padded[where + k] * factors[k]
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        own = words.hashes[words.first[i]:words.first[i + 1]]
        out[first[i]] = (own * factors[:len(own)]).sum(dtype=np.uint64) + np.uint64(len(own))
    return mix(out), first
