"""Document fingerprints by locally consistent parsing.

A text is cut into phrases, the phrases into longer phrases, and so on.  Where
a cut falls depends only on a few symbols around it: deterministic coin tossing
labels each symbol by the lowest bit in which it differs from the one before,
again and again until few labels are left, and a phrase begins at each local
maximum.  A phrase's name is a hash of what it contains.  So equal passages
get the same phrases inside, wherever they stand, and a fingerprint of a text's
phrase names tells how much two texts share.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medroute.llm.words import chunks, mix, seeds, spans_of, text_bytes

#: Levels whose phrases a fingerprint covers; phrases of level 3 have about 30 characters.
LEVELS = (3, 4)
COORDINATES = 64
_DIGITS = 4  # hexadecimal digits of each coordinate


def _tossed(symbols: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """One round of coin tossing: neighbours that differ get labels that differ, far fewer of them."""
    differ = symbols.copy()
    differ[1:] ^= symbols[:-1]
    differ[begins] = 1
    lowest = np.bitwise_count((differ & (~differ + symbols.dtype.type(1))) - symbols.dtype.type(1))
    return (2 * lowest + ((symbols >> lowest.astype(symbols.dtype)) & symbols.dtype.type(1)).astype(np.uint8)).astype(np.uint8)


def next_level(symbols: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the phrases of consecutive texts; text i has the symbols first[i] to first[i + 1]."""
    if not len(symbols):
        return symbols.astype(np.uint64), first
    # A run of one symbol becomes a single one that also names its length.
    new = np.ones(len(symbols), bool)
    new[1:] = symbols[1:] != symbols[:-1]
    new[first[:-1][np.diff(first) > 0]] = True
    at = np.flatnonzero(new)
    lengths = np.diff(np.append(at, len(symbols))).astype(np.uint64)
    plain, first = symbols[at], np.searchsorted(at, first)
    names = mix(plain.astype(np.uint64) + lengths * seeds(41, 1)[0])

    begins = first[:-1][np.diff(first) > 0]
    labels = _tossed(plain, begins)
    for _ in range(3):
        labels = _tossed(labels, begins)
    cut = np.zeros(len(plain), bool)
    cut[1:-1] = (labels[1:-1] > labels[:-2]) & (labels[1:-1] > labels[2:])
    cut[(first[1:] - 1)[np.diff(first) > 0]] = False  # a text's last symbol has no symbol after it to compare with
    cut[begins] = True
    starts = np.flatnonzero(cut)
    return spans_of(names, starts, np.append(starts[1:], len(plain))), np.searchsorted(starts, first)


def fingerprints(data: np.ndarray, offsets: np.ndarray) -> list[str]:
    """Fingerprints of consecutive texts given as bytes; that of an empty text is all zeros."""
    n = len(offsets) - 1
    symbols, first, names, owner = data, offsets, [], []
    for level in range(1, max(LEVELS) + 1):
        symbols, first = next_level(symbols, first)
        if level in LEVELS:
            names.append(symbols)
            owner.append(np.repeat(np.arange(n), np.diff(first)))
    owner = np.concatenate(owner)
    order = np.argsort(owner, kind="stable")
    names, owner = np.concatenate(names)[order], owner[order]
    out = np.zeros((n, COORDINATES), ">u2")
    if len(names):
        begins = np.flatnonzero(np.diff(owner, prepend=-1))
        for k, factor in enumerate(seeds(43, COORDINATES) | np.uint64(1)):
            out[owner[begins], k] = mix(np.minimum.reduceat(names * factor, begins)) >> np.uint64(48)
    return [row.tobytes().hex() for row in out]


def _fingerprint_columns(texts: dict[str, str], others: list[str]):
    def run(batches):
        for batch in batches:
            columns = [batch.column(c) for c in others]
            for name in texts.values():
                data, offsets = text_bytes(batch.column(name))
                found = [x for a, b in chunks(offsets) for x in fingerprints(
                    data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])]
                columns.append(pa.array(found, pa.string()))
            yield pa.RecordBatch.from_arrays(columns, [*others, *texts])
    return run


def with_fingerprints(docs: DataFrame, **texts: str) -> DataFrame:
    """``docs`` with a new column per keyword, the fingerprint of the text column it names.

    The text columns are dropped.  Equal texts have equal fingerprints, and
    null counts as empty.  An old column with a new one's name is replaced.
    """
    others = [c for c in docs.columns if c not in texts.values() and c not in texts]
    kinds = [f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in others] + [f"`{c}` string" for c in texts]
    return docs.select(*others, *dict.fromkeys(texts.values())).mapInArrow(_fingerprint_columns(texts, others), ", ".join(kinds))


def likeness(a: Column, b: Column) -> Column:
    """The share of coordinates in which two fingerprints agree, from 0 to 1: an estimate of the shared phrases."""
    places = F.sequence(F.lit(1), F.lit(COORDINATES * _DIGITS), F.lit(_DIGITS))
    same = F.filter(places, lambda i: F.substring(a, i, F.lit(_DIGITS)) == F.substring(b, i, F.lit(_DIGITS)))
    return F.when(a == b, 1.0).otherwise(F.size(same) / COORDINATES)
