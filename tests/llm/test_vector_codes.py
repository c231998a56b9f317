import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest

from medroute.llm.vector_codes import displacements, distances, encode_embeddings, nearest, reassign, vector_codes
from tests.conftest import tables


def plain(rows, parts=4, entries=256, rounds=4):
    """(id, vector, label) rows by comparing every part with every entry in each round."""
    kept = sorted(((i, [math.floor(1024 * x) for x in v], label) for i, v, label in rows
                   if v and all(x is not None and math.isfinite(x) for x in v)), key=lambda r: r[0])
    points = np.array([v for _, v, _ in kept], np.int64).reshape(len(kept), parts, -1)
    books = [points[:entries, p].copy() for p in range(parts)]

    def assign(p):
        squares = ((points[:, p, None] - books[p][None]) ** 2).sum(2)
        return squares.argmin(1), squares.min(1)

    for _ in range(rounds):
        for p in range(parts):
            codes, _ = assign(p)
            for e in set(codes.tolist()):
                own = points[codes == e, p]
                books[p][e] = own.sum(0) // len(own)
    found = [assign(p) for p in range(parts)]
    error = sum(e for _, e in found)
    by_label = Counter()
    for (_, _, label), e in zip(kept, error):
        by_label[label] += int(e)
    digest = hashlib.sha256(",".join(str(x) for b in books for x in b.ravel()).encode()).hexdigest()
    return [(i, "".join(f"{c[n]:02x}" for c, _ in found), int(error[n]), by_label[label], digest)
            for n, (i, _, label) in enumerate(kept)]


def frame(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")


def result(df):
    return sorted(map(tuple, df.collect()))


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_embeddings_equal_full_comparisons(spark, scale):
    rows = spark.read.parquet(tables(scale) + "/embeddings.parquet").select("vec_id", "embedding", "label").collect()
    assert result(encode_embeddings(spark, tables(scale))) == plain(rows)


def test_odd_vectors(spark):
    rng = random.Random(4)
    rows = [(i, [rng.choice([0.0, 0.5, -0.25, 3.0]) for _ in range(8)], rng.choice([None, 1, 2])) for i in range(400)]
    odd = [(500, None, 1), (501, [0.0] * 7 + [None], 1), (502, [0.0] * 7 + [math.nan], None), (503, [math.inf] * 8, 2)]
    assert result(vector_codes(frame(spark, rows + odd))) == plain(rows + odd)
    big = [(i, [x * 60000 for x in v], label) for i, v, label in rows]
    assert result(vector_codes(frame(spark, big), entries=9)) == plain(big, entries=9)
    assert vector_codes(frame(spark, odd)).count() == 0
    assert vector_codes(frame(spark, rows).limit(0)).count() == 0


def test_other_lengths_missing_ids_and_clashing_names(spark):
    # The fourth part of six components in four is filled up with zeros.
    rows = [(1, [1.0] * 6, 1), (2, [2.0] * 6, 1), (3, [1.0] * 8, 1), (4, [], 1), (None, [2.0] * 6, None), (2, [2.0] * 6, 1)]
    clashing = frame(spark, rows).selectExpr("*", "'x' id", "'y' code", "1 vector", "2 error", "3 stamps")
    out = {(r.vec_id, r.code, r.error) for r in vector_codes(clashing).collect()}
    assert out == {(1, "00000000", 0), (2, "01010100", 0), (None, "01010100", 0)}
    huge = frame(spark, [(1, [3e38, -3e38, 0.0, 1.0], 1), (2, [0.0] * 4, 1)])
    assert {r.error for r in vector_codes(huge).collect()} == {0}


def test_bounds_spare_comparisons_and_change_no_code():
    rng = np.random.default_rng(1)
    centres = rng.integers(-3000, 3000, (20, 6))
    points = centres[rng.integers(0, 20, 3000)] + rng.integers(-40, 40, (3000, 6))
    state = np.zeros(3000, np.int64), np.zeros(3000), np.full(3000, -1)
    history, compared = [], []
    for step in range(6):
        # Entries move to and fro, so that their path is long and their net displacement small.
        history.append((centres + (100 if step % 2 else 0))[None])
        error, again = reassign(points, history, 0, *state)
        want, squares, _ = nearest(points, history[-1][0])
        assert (state[0] == want).all() and (error == squares).all()
        compared.append(again)
    assert compared[0] == 3000 and sum(compared[1:]) < 3000
    assert displacements(history[:3], 0)[0].max() == 0


def test_distances_are_exact_beyond_doubles():
    points = np.array([[2 ** 28 - 1, 3], [-(2 ** 28), 1]])
    want = [[sum((int(a) - int(b)) ** 2 for a, b in zip(x, y)) for y in points] for x in points]
    assert distances(points, points).tolist() == want
