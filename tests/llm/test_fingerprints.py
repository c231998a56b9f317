"""Equal passages share phrases wherever they stand, and fingerprints tell how much two texts share."""

import random

import numpy as np
from pyspark.sql import functions as F

from medroute.llm.fingerprints import fingerprints, likeness, next_level, with_fingerprints
from tests.llm.odd_rows import odd_docs


def phrases(text, levels):
    symbols, first = np.frombuffer(text.encode(), np.uint8), np.array([0, len(text.encode())])
    for _ in range(levels):
        symbols, first = next_level(symbols, first)
    return symbols.tolist()


def words(rng, n):
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 9))) for _ in range(n))


def test_a_passage_has_the_same_phrases_at_any_offset():
    rng = random.Random(1)
    passage = words(rng, 400)
    own = phrases(passage, 3)
    for _ in range(20):
        other = set(phrases(words(rng, rng.randint(1, 30)) + passage + words(rng, 20), 3))
        assert len(set(own) - other) <= 8 and len(own) > 60


def test_texts_are_parsed_alike_alone_and_side_by_side():
    rng = random.Random(2)
    texts = ["", "a", "aaaa", "ab", *(words(rng, rng.randint(0, 60)) for _ in range(60)), "", "é" * 50, "x" * 5000]
    data = [t.encode() for t in texts]
    offsets = np.cumsum([0, *map(len, data)])
    together = fingerprints(np.frombuffer(b"".join(data), np.uint8), offsets)
    assert together == [fingerprints(np.frombuffer(d, np.uint8), np.array([0, len(d)]))[0] for d in data]
    assert len(set(together)) == len(set(texts))


def test_likeness_follows_the_share_of_equal_text(spark):
    rng = random.Random(3)
    rows = []
    for i in range(40):
        a, b = words(rng, 600), words(rng, 600)
        rows.append((i, a, a[:len(a) * 2 // 3] + b[:len(a) // 3], b, "x" + a))
    found = with_fingerprints(spark.createDataFrame(rows, "id long, a string, e string, b string, s string"), fa="a", fe="e", fb="b", fs="s")
    assert found.columns == ["id", "fa", "fe", "fb", "fs"]
    near = found.select(*(F.avg(likeness(F.col("fa"), F.col(x))) for x in ("fa", "fe", "fb", "fs"))).first()
    assert near[0] == 1 and 0.4 < near[1] < 0.6 and near[2] < 0.02 and near[3] > 0.9


def test_odd_rows_and_empty_tables(spark, odd_docs):
    found = with_fingerprints(odd_docs, component="text").collect()
    prints = {r.doc_id: r.component for r in found}
    assert len(found) == odd_docs.count() and prints[1] == prints[2] != prints[4] == prints[5]
    assert with_fingerprints(odd_docs.limit(0), f="text").count() == 0
