"""The network beats chance on texts it has not seen, and prefers texts in their order."""

import math
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from medroute.llm.language_model import (
    Network,
    Vocabulary,
    _neighbours,
    _train,
    count_vocabulary,
    group_count,
    score_texts,
    train,
)
from tests.conftest import tables
from tests.llm.odd_rows import odd_docs


def test_gradients_lower_the_loss_and_neighbours_stay_in_their_text():
    around = _neighbours(np.array([1, 2, 3, 4]), np.array([0, 3, 3, 4]), 9)
    assert around.tolist() == [[9, 9, 2, 3], [9, 1, 3, 9], [1, 2, 9, 9], [9, 9, 9, 9]]
    rng = np.random.default_rng(1)
    near = rng.integers(0, 20, (4000, 4))
    words = (near[:, 1] + 1) % 20
    net = Network.fresh(20, 16)
    before = net.log_probability(words, near).mean()
    for _ in range(5):
        net.learn(words, near, [np.zeros_like(x) for x in (net.inputs, net.outputs, net.bias)])
    assert net.log_probability(words, near).mean() > before + 1.5


def test_log_probabilities_equal_a_plain_softmax():
    rng = np.random.default_rng(2)
    for size in (1, 2, 7, 20, 50, 512):
        net, groups = Network.fresh(size, 5), group_count(size)
        net.bias += rng.normal(0, 1, len(net.bias)).astype(np.float32)
        around = rng.integers(0, size + 1, (3, 4))
        for near in around:
            hidden = [math.tanh(sum(float(net.inputs[k, near[k], h]) for k in range(4))) for h in range(5)]
            values = [sum(x * float(w) for x, w in zip(hidden, net.outputs[:, o])) + float(net.bias[o]) for o in range(groups + size)]
            width = -(-size // groups)
            total = sum(map(math.exp, values[:groups]))
            want = []
            for word in range(size):
                group = values[groups + word // width * width:groups + min(size, (word // width + 1) * width)]
                want.append(values[word // width] - math.log(total) + values[groups + word] - math.log(sum(map(math.exp, group))))
            assert abs(sum(map(math.exp, want)) - 1) < 1e-9
            assert np.allclose(net.log_probability(np.arange(size), np.tile(near, (size, 1))), want, atol=1e-4)


def test_every_word_is_learned_in_each_pass(monkeypatch):
    learned = []
    monkeypatch.setattr(Network, "learn", lambda self, words, around, past: learned.extend(words.tolist()))
    vocabulary = Vocabulary(np.zeros(0, np.uint64), 50, np.zeros(50, np.int64))
    batch = pa.RecordBatch.from_pydict({"text": [" ".join(f"w{i}" for i in range(500)), None, "last words"]})
    out = list(_train(vocabulary, Network.fresh(50, 4))(iter([batch])))
    assert len(learned) == 502 and out[0].column(0).to_pylist() == [502]


def test_order_counts_on_texts_that_training_did_not_see(spark):
    rng = random.Random(5)
    follow = {w: rng.sample(range(60), 3) for w in range(60)}

    def text():
        out = [rng.randrange(60)]
        while len(out) < 200:
            out.append(rng.choice(follow[out[-1]]))
        return out

    docs = spark.createDataFrame([(i, " ".join(f"w{x}" for x in text())) for i in range(600)], "doc_id long, text string").repartition(3)
    model = train(docs, rounds=3)
    held = [text() for _ in range(40)]
    rows = [(i, " ".join(f"w{x}" for x in t)) for i, t in enumerate(held)]
    rows += [(100 + i, " ".join(f"w{x}" for x in rng.sample(t, len(t)))) for i, t in enumerate(held)]
    found = {r.doc_id: r.per_word for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()}
    assert all(found[i] > found[100 + i] + 0.3 for i in range(40))


def test_documents_are_scored_far_better_than_by_chance(spark):
    docs = spark.read.parquet(f"{tables('sf0.1')}/documents.parquet")
    vocabulary, network = train(docs.filter("doc_id % 5 > 0"))
    plain = Network(network.inputs * 0, network.outputs * 0, network.bias * 0)
    held = docs.filter("doc_id % 5 = 0 and lang = 'en'")
    good, none = (score_texts(held, (vocabulary, n)).agg(F.sum("log_probability") / F.sum("n_words")).first()[0] for n in (network, plain))
    assert good > none + 1


def test_words_of_one_class_differ_by_their_counts(spark):
    docs = spark.createDataFrame([(1, "often often often twice twice once")], "doc_id long, text string")
    model = train(docs, counted=count_vocabulary(docs, frequent=0, rest=1))
    texts = ["often", "twice", "once", "never", "often never often"]
    found = {r.doc_id: r.log_probability for r in score_texts(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model).collect()}
    for i, counts in enumerate([[3], [2], [1], [1], [3, 1, 3]]):
        assert abs(found[i] - sum(math.log(n / 7) for n in counts)) < 1e-5


def test_odd_rows_and_empty_tables(spark, odd_docs):
    model = train(odd_docs)
    found = score_texts(odd_docs, model).collect()
    assert len(found) == odd_docs.count()
    assert {r.doc_id: (r.n_words, r.log_probability, r.per_word) for r in found}[1] == (0, 0, None)
    assert score_texts(odd_docs.limit(0), train(odd_docs.limit(0))).count() == 0
