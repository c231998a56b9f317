"""Compresses vectors to a few bytes each, by product quantization.

Vectors are cut into parts, and each part is replaced by the number of the
nearest entry in a codebook of its position.  The codebooks are learned by
k-means on whole numbers, so results are exact and the same in every run.

Most parts keep their entry from one round to the next, and bounds show that
without comparing all entries.  When all entries of a part were last compared,
the distance to the second nearest was stored with the number of that round.
Since then no other entry can have come nearer than by the largest net
displacement of an entry, from its place in that round to its place now.  The
codebooks of all rounds are kept for that: an entry that moves to and fro has a
small net displacement, whatever way it went.  Only parts whose own entry is not
within this bound are compared with the whole codebook again.
"""

from __future__ import annotations

import hashlib
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from medroute.llm.groups import with_totals
from medroute.llm.storage import saved
from medroute.sources.tables import read_table

SCALE = 1024
BLOCK = 4096  # vectors compared at once
STATE = "codes array<int>, error long, bounds array<double>, stamps array<int>"


def _first_ids() -> list[Column]:
    return [F.asc_nulls_last("id"), F.asc("vector")]


def whole_vectors(rows: DataFrame, id_col: str, vector_col: str, label_col: str, parts: int) -> tuple[DataFrame, int]:
    """``(id, label, vector)`` with whole-number components, and the length of a part."""
    x = F.col("vector")
    fine = rows.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"),
                       F.col(vector_col).cast("array<double>").alias("vector")).filter(
        (F.size(x) > 0) & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))))
    first = fine.orderBy(*_first_ids()).select(F.size(x)).first()
    size = first[0] if first else parts
    width = -(-size // parts)
    limit = float(min(isqrt((1 << 60) // width), (1 << 31) - 1))
    scaled = F.transform(x, lambda v: F.floor(F.greatest(F.least(v * SCALE, F.lit(limit)), F.lit(-limit))).cast("int"))
    padded = F.concat(scaled, F.array_repeat(F.lit(0), width * parts - size))
    return fine.filter(F.size(x) == size).select("id", "label", padded.alias("vector")), width


def distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of whole-number points to all entries."""
    peak = max(int(np.abs(points).max(initial=0)), int(np.abs(entries).max(initial=0)))
    if 4 * points.shape[1] * peak * peak < 1 << 53:  # doubles hold all sums exactly, and multiply faster
        points, entries = points.astype(float), entries.astype(float)
    return (points * points).sum(1)[:, None] - 2 * (points @ entries.T) + (entries * entries).sum(1)


def nearest(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per point the nearest entry, ties to the lower number, its squared distance, and the distance of the next one."""
    found = distances(points, entries)
    rows = np.arange(len(points))
    best = found.argmin(1)
    error = found[rows, best].astype(np.int64)
    if len(entries) == 1:
        return best, error, np.full(len(points), np.inf)
    found[rows, best] = found.max() + 1
    return best, error, np.sqrt(found.min(1).astype(float))


def displacements(history: list[np.ndarray], part: int) -> np.ndarray:
    """For each round and entry, how far the *other* entries of a part are from their places in that round, at most."""
    now = history[-1][part].astype(float)
    out = np.zeros((len(history), len(now)))
    for i, then in enumerate(history):
        moved = np.sqrt(((now - then[part]) ** 2).sum(1))
        if len(moved) > 1:
            order = np.argsort(moved)
            out[i] = moved[order[-1]]
            out[i, order[-1]] = moved[order[-2]]
    return out


def reassign(points: np.ndarray, history: list[np.ndarray], part: int, codes: np.ndarray, bounds: np.ndarray,
             stamps: np.ndarray) -> tuple[np.ndarray, int]:
    """Update the entries of one part of many vectors; returns squared distances and the number of full comparisons.

    ``codes``, ``bounds`` and ``stamps`` are changed in place.  A stamp of -1 means never compared.
    """
    entries = history[-1][part]
    error = ((points - entries[codes]) ** 2).sum(1)
    near = bounds - displacements(history, part)[stamps, codes]
    # A relative margin keeps rounding from hiding a tie, which would go to the lower number.
    again = np.flatnonzero((stamps < 0) | ~(np.sqrt(error.astype(float)) < near * (1 - 1e-9) - 1e-6))
    if len(again):
        codes[again], error[again], bounds[again] = nearest(points[again], entries)
        stamps[again] = len(history) - 1
    return error, len(again)


def _matrix(column: pa.Array, width: int, dtype) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype).reshape(-1, width)


def _lists(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    ends = pa.array(np.arange(len(values) + 1) * values.shape[1], pa.int32())
    return pa.ListArray.from_arrays(ends, pa.array(values.ravel(), kind))


def _assign(history: list[np.ndarray]):
    parts, _, width = history[0].shape

    def run(batches):
        for whole in batches:
            for at in range(0, whole.num_rows, BLOCK):
                batch = whole.slice(at, BLOCK)
                points = _matrix(batch.column("vector"), parts * width, np.int64)
                codes = _matrix(batch.column("codes"), parts, np.int64)
                bounds = _matrix(batch.column("bounds"), parts, float)
                stamps = _matrix(batch.column("stamps"), parts, np.int64)
                error = np.zeros(len(points), np.int64)
                for p in range(parts):
                    error += reassign(points[:, p * width:(p + 1) * width], history, p,
                                      codes[:, p], bounds[:, p], stamps[:, p])[0]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), batch.column("label"), batch.column("vector"), _lists(codes, pa.int32()),
                     pa.array(error), _lists(bounds, pa.float64()), _lists(stamps, pa.int32())],
                    ["id", "label", "vector", "codes", "error", "bounds", "stamps"])
    return run


def _entry_sums(parts: int, entries: int, width: int):
    def run(batches):
        sums = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            points = _matrix(batch.column("vector"), parts * width, np.int64)
            codes = _matrix(batch.column("codes"), parts, np.int64)
            for p in range(parts):
                order = np.argsort(codes[:, p], kind="stable")
                used, first = np.unique(codes[order, p], return_index=True)
                own = points[order, p * width:(p + 1) * width]
                sums[p, used, :width] += np.add.reduceat(own, first)
                sums[p, used, width] += np.diff(np.append(first, len(order)))
        p, entry, place = np.nonzero(sums)
        yield pa.RecordBatch.from_arrays([*map(pa.array, (p, entry, place, sums[p, entry, place]))],
                                         ["part", "entry", "place", "total"])
    return run


def moved_entries(assigned: DataFrame, old: np.ndarray) -> np.ndarray:
    """Every entry at the rounded-down mean of its parts; unused entries stay."""
    parts, entries, width = old.shape
    totals = assigned.select("vector", "codes").mapInArrow(
        _entry_sums(parts, entries, width), "part long, entry long, place long, total long")
    sums = np.zeros((parts, entries, width + 1), np.int64)
    for p, entry, place, total in totals.groupBy("part", "entry", "place").agg(F.sum("total")).collect():
        sums[p, entry, place] = total  # as many rows as the codebooks have numbers
    counts = sums[:, :, width:]
    return np.where(counts > 0, sums[:, :, :width] // np.maximum(counts, 1), old)


def learn_codes(vectors: DataFrame, parts: int, width: int, entries: int, rounds: int) -> tuple[DataFrame, list[np.ndarray]]:
    """The vectors with their final codes and errors, and the codebooks of all rounds."""
    first = [r.vector for r in vectors.orderBy(*_first_ids()).select("vector").limit(entries).collect()]
    if not first:
        return vectors.select("id", "label", F.array().cast("array<int>").alias("codes"), F.lit(0).cast("long").alias("error")), []
    history = [np.array(first, np.int64).reshape(-1, parts, width).transpose(1, 0, 2)]
    fresh = {"codes": F.lit(0), "bounds": F.lit(0.0), "stamps": F.lit(-1)}
    state = vectors.select("*", *(F.array_repeat(x, parts).alias(name) for name, x in fresh.items()))
    schema = StructType(vectors.schema.fields + StructType.fromDDL(STATE).fields)
    for _ in range(rounds):
        state = saved(state.mapInArrow(_assign(list(history)), schema))
        history.append(moved_entries(state, history[-1]))
    return state.mapInArrow(_assign(list(history)), schema).select("id", "label", "codes", "error"), history


def codebooks_digest(codebooks: np.ndarray | None) -> str:
    """SHA-256 of all entries' components as decimal numbers, by part, entry and place."""
    numbers = [] if codebooks is None else codebooks.ravel().tolist()
    return hashlib.sha256(",".join(map(str, numbers)).encode()).hexdigest()


def vector_codes(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                 parts: int = 4, entries: int = 256, rounds: int = 4) -> DataFrame:
    """Per vector: ``(id_col, code, error, label_error, codebooks_sha256)``.

    ``code`` has two hexadecimal digits a part (``entries`` is 256 at most),
    ``error`` is the squared distance between the vector and what its code
    stands for, in units of 1/1024, and ``label_error`` its sum over all vectors
    with the same label, nulls together.

    Left out are rows whose vector is null, empty, or holds a null or a
    non-finite component, and rows whose vector is not as long as that with the
    smallest id.  Vectors that don't divide into equal parts are filled up
    with zeros.  Components beyond 2**20 divided by the square root of a part's
    length count as that bound, so that squared distances fit 64 bits.  Rows that
    repeat an id count one by one, and those without an id come last.  With fewer than ``entries`` vectors, the codebooks have as many entries as
    there are vectors.  Other columns are not read.
    """
    vectors, width = whole_vectors(rows, id_col, vector_col, label_col, parts)
    coded, history = learn_codes(vectors, parts, width, entries, rounds)
    code = F.array_join(F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "")
    out = with_totals(saved(coded.select("id", "label", code.alias("code"), "error")), "label", "id",
                      {"label_error": (F.sum("error"), F.sum)})
    return out.select(F.col("id").alias(id_col), "code", "error", "label_error",
                      F.lit(codebooks_digest(history[-1] if history else None)).alias("codebooks_sha256"))


def encode_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four-byte codes of all embeddings."""
    return vector_codes(read_table(spark, tables_dir, "embeddings"))
