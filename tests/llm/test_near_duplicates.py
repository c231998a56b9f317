"""Near duplicates against a comparison of all pairs."""

import random
import re

import numpy as np
import pytest

from medroute.llm.near_duplicates import find_links, near_duplicates
from tests.llm.odd_rows import odd_docs


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return set()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or {tuple(words)}


def all_pairs(docs):
    sets = {i: shingles(t) for i, t in docs}
    label = {i: i for i in sets}
    for i in sorted(sets):
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                a, b = sorted((label[i], label[j]))
                label = {k: a if v == b else v for k, v in label.items()}
    return {i: (len(sets[i]), label[i], label[i] == i) for i in sets}


def family(rng, size, words, edits):
    base = [f"w{rng.randrange(3000)}" for _ in range(words)]
    for _ in range(size):
        own = list(base)
        for _ in range(rng.randrange(edits + 1)):
            own[rng.randrange(words)] = f"x{rng.randrange(10**6)}"
        yield " ".join(own)


@pytest.fixture(scope="module")
def documents():
    rng = random.Random(4)
    texts = [t for _ in range(12) for t in family(rng, 8, 120, 5)] + list(family(rng, 90, 100, 6))
    texts += [" ".join(f"w{rng.randrange(3000)}" for _ in range(rng.randrange(1, 90))) for _ in range(60)]
    passage = " ".join(f"p{i}" for i in range(40))
    texts += [f"{' '.join(f'q{rng.randrange(10**6)}' for _ in range(60))} {passage}" for _ in range(60)]
    texts += ["", None, "  ", "one", "One", "one two", "A b C d e", "a B c D e", *texts[:9]]
    rng.shuffle(texts)
    return [(3 * i + 1, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("block", [1_000_000, 3000])
def test_components_equal_those_of_all_pairs(spark, documents, block):
    found = near_duplicates(spark.createDataFrame(documents, "doc_id long, text string").repartition(5), block_shingles=block)
    assert found.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == all_pairs(documents)


def test_a_link_exactly_at_the_threshold_counts():
    at, below = np.arange(1, 8, dtype=np.uint64), np.arange(2, 9, dtype=np.uint64)
    one = np.zeros(2, int)
    assert find_links([at[:3], at[:4]], one, 0.75, 64, 0) == [(0, 1)]
    assert find_links([at, below], one, 0.75, 64, 0) == [(0, 1)]  # 6 of 8
    assert find_links([at[:5], at[:7]], one, 0.75, 64, 0) == []  # 5 of 7


def test_odd_rows_have_defined_results(spark, odd_docs):
    found = sorted(map(tuple, near_duplicates(odd_docs).collect()), key=str)
    assert found == sorted([(1, 0, 1, True), (2, 0, 2, True), (3, 0, 3, True), (4, 1, 4, True), (5, 1, 4, False),
                            (5, 1, 4, False), (6, 1, 6, True), (7, 1, 7, True), (8, 1, 8, True),
                            (None, 1, None, True)], key=str)


def test_an_empty_table_gives_an_empty_result(spark, odd_docs):
    assert near_duplicates(odd_docs.limit(0)).count() == 0
