"""Scoring texts by masked pseudo-likelihood.

A small network predicts each word from the two words before and the two words
after it.  The sum of the logarithms of these probabilities is a text's score.
The network tells the most frequent words apart and gives all others one of some
shared ids.  Such a word's probability is that of its id, times its share of
the id's occurrences in the corpus.  These counts are a table that grows
with the corpus and is joined to the words of the texts.

Ids are predicted in two steps, first a group of ids and then the id in it, so
that a word takes some fifty outputs instead of one for every id.

Training is data-parallel: in every round each partition of the corpus goes on
from the same weights over all of its texts.  Each word is masked in its turn:
the network learns to tell it from its neighbours alone.  The results are
averaged by the number of words behind them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medroute.llm.storage import saved
from medroute.llm.words import mix, word_chunks
from medroute.sources.tables import read_table

AROUND = (-2, -1, 1, 2)

#: Logarithms of counts are summed as whole numbers of this size, so that their order makes no difference.
UNIT = 2.0 ** -24


@dataclass(frozen=True)
class Vocabulary:
    """The most frequent words have an id each; the others share ``rest`` ids by their hash."""

    hashes: np.ndarray  # sorted
    rest: int
    totals: np.ndarray  # how often the words of each shared id occur

    @property
    def size(self) -> int:
        return len(self.hashes) + self.rest

    def ids(self, words: np.ndarray) -> np.ndarray:
        shared = len(self.hashes) + (mix(words) % np.uint64(self.rest)).astype(np.int64)
        if not len(self.hashes):
            return shared
        at = np.minimum(np.searchsorted(self.hashes, words), len(self.hashes) - 1)
        return np.where(self.hashes[at] == words, at, shared)


@dataclass(frozen=True)
class CountedWords:
    """A vocabulary, and how often every word of its corpus occurs, as a table ``(word, n)``."""

    vocabulary: Vocabulary
    counts: DataFrame


def group_count(vocabulary: int) -> int:
    """Into how many groups ids are put: about as many as a group then has ids."""
    return 1 << (max(1, vocabulary).bit_length() - 1) // 2


@dataclass
class Network:
    """Embeddings per neighbouring place, a hidden layer, a softmax over groups of ids and one in each group."""

    inputs: np.ndarray  # place x (vocabulary and one id for "beyond the text") x hidden
    outputs: np.ndarray  # hidden x (groups, and then the vocabulary group by group)
    bias: np.ndarray

    @classmethod
    def fresh(cls, vocabulary: int, hidden: int) -> Network:
        rng, outputs = np.random.default_rng(0), group_count(vocabulary) + vocabulary
        return cls(rng.normal(0, 0.1, (len(AROUND), vocabulary + 1, hidden)).astype(np.float32),
                   rng.normal(0, 0.1, (hidden, outputs)).astype(np.float32), np.zeros(outputs, np.float32))

    def flat(self) -> np.ndarray:
        return np.concatenate([self.inputs.ravel(), self.outputs.ravel(), self.bias])

    def from_flat(self, values: np.ndarray) -> Network:
        a, b = self.inputs.size, self.inputs.size + self.outputs.size
        return Network(values[:a].reshape(self.inputs.shape).copy(), values[a:b].reshape(self.outputs.shape).copy(), values[b:].copy())

    def _hidden(self, around: np.ndarray) -> np.ndarray:
        return np.tanh(sum(self.inputs[k].take(around[:, k], axis=0) for k in range(len(AROUND))))

    def _choices(self, words: np.ndarray) -> Iterator[tuple[slice, np.ndarray | slice, np.ndarray]]:
        """Each choice the network makes: among which outputs, for which of the words, and the right one for each."""
        size = self.inputs.shape[1] - 1
        groups = group_count(size)
        width = -(-size // groups)
        group = words // width
        yield slice(0, groups), slice(None), group
        order = np.argsort(group, kind="stable")
        ends = np.cumsum(np.bincount(group, minlength=groups))
        for g, (a, b) in enumerate(zip(ends - np.diff(ends, prepend=0), ends)):
            if a < b:
                rows = order[a:b]
                yield slice(groups + g * width, groups + min(size, (g + 1) * width)), rows, words[rows] - g * width

    def _probabilities(self, hidden: np.ndarray, outputs: slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Outputs less their largest, weights in proportion to the probabilities, and the weights' sums."""
        values = hidden @ self.outputs[:, outputs] + self.bias[outputs]
        values -= values.max(1, keepdims=True)
        weights = np.exp(values)
        return values, weights, weights.sum(1)

    def log_probability(self, words: np.ndarray, around: np.ndarray, block: int = 8192) -> np.ndarray:
        out = np.zeros(len(words), np.float32)
        for a in range(0, len(words), block):
            hidden, own = self._hidden(around[a:a + block]), out[a:a + block]
            for outputs, rows, right in self._choices(words[a:a + block]):
                values, _, total = self._probabilities(hidden[rows], outputs)
                own[rows] += values[np.arange(len(right)), right] - np.log(total)
        return out

    def learn(self, words: np.ndarray, around: np.ndarray, past: list[np.ndarray], rate: float = 0.1, batch: int = 4096) -> None:
        """Gradient steps whose size shrinks per weight with the gradients ``past`` has summed up."""
        around = around.astype(np.uint16 if self.inputs.shape[1] < 1 << 16 else np.uint32)  # short numbers sort faster
        for a in range(0, len(words), batch):
            near, targets = around[a:a + batch], words[a:a + batch]
            hidden = self._hidden(near)
            back = np.zeros_like(hidden)
            for outputs, rows, right in self._choices(targets):
                own = hidden[rows]
                _, error, total = self._probabilities(own, outputs)
                error *= (1 / (len(targets) * total))[:, None]
                error[np.arange(len(right)), right] -= np.float32(1 / len(targets))
                back[rows] += error @ self.outputs[:, outputs].T
                for weights, sums, change in ((self.outputs[:, outputs], past[1][:, outputs], own.T @ error),
                                              (self.bias[outputs], past[2][outputs], error.sum(0))):
                    sums += change ** 2
                    weights -= rate * change / np.sqrt(sums + 1e-8)
            back *= 1 - hidden ** 2
            for k in range(len(AROUND)):
                order = np.argsort(near[:, k], kind="stable")
                own = near[order, k]
                first = np.flatnonzero(np.concatenate(([True], own[1:] != own[:-1])))
                own, change = own[first], np.add.reduceat(back.take(order, axis=0), first)
                past[0][k][own] += change ** 2
                self.inputs[k][own] -= rate * change / np.sqrt(past[0][k][own] + 1e-8)


def _neighbours(ids: np.ndarray, first: np.ndarray, beyond: int) -> np.ndarray:
    """The ids around each word, with ``beyond`` outside of its text."""
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    out = np.full((len(ids), len(AROUND)), beyond, np.int64)
    for k, step in enumerate(AROUND):
        at = np.arange(len(ids)) + step
        inside = (at >= 0) & (at < len(ids))
        inside[inside] = text[at[inside]] == text[inside]
        out[inside, k] = ids[at[inside]]
    return out


def _count(batches):
    for batch in batches:
        for _, words in word_chunks(batch.column(0)):
            found, n = np.unique(words.hashes, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["word", "n"])


def _count_shared(vocabulary: Vocabulary):
    def run(batches):
        for batch in batches:
            ids = vocabulary.ids(batch.column(0).to_numpy().view(np.uint64)) - len(vocabulary.hashes)
            shared = ids >= 0
            yield pa.RecordBatch.from_arrays([pa.array(ids[shared]), pa.array(batch.column(1).to_numpy()[shared])], ["id", "n"])
    return run


def count_vocabulary(docs: DataFrame, text_col: str = "text", frequent: int = 384, rest: int = 128) -> CountedWords:
    """All words with their counts; the ``frequent`` most frequent have their own ids.  Ties go by hash."""
    counts = saved(docs.select(text_col).mapInArrow(_count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")))
    top = counts.orderBy(F.desc("n"), "word").limit(frequent).collect()
    vocabulary = Vocabulary(np.sort(np.array([r["word"] for r in top], np.int64).view(np.uint64)), rest, np.zeros(rest, np.int64))
    for r in counts.mapInArrow(_count_shared(vocabulary), "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect():
        vocabulary.totals[r["id"]] = r["n"]
    return CountedWords(vocabulary, counts)


def _train(vocabulary: Vocabulary, network: Network):
    def run(batches):
        own, seen = network.from_flat(network.flat()), 0
        past = [np.zeros_like(x) for x in (own.inputs, own.outputs, own.bias)]
        for batch in batches:
            for _, words in word_chunks(batch.column(0)):
                ids = vocabulary.ids(words.hashes)
                own.learn(ids, _neighbours(ids, words.first, vocabulary.size), past)
                seen += len(ids)
        if seen:
            yield pa.RecordBatch.from_pydict({"words": pa.array([seen], pa.int64()), "weights": pa.array([own.flat().tolist()], pa.list_(pa.float32()))})
    return run


def train(docs: DataFrame, text_col: str = "text", hidden: int = 16, rounds: int = 2,
          counted: CountedWords | None = None) -> tuple[CountedWords, Network]:
    """Word counts and a network trained on all texts.

    What reaches the driver is one set of weights a round, whatever the corpus.
    """
    counted = counted or count_vocabulary(docs, text_col)
    vocabulary = counted.vocabulary
    network = Network.fresh(vocabulary.size, hidden)
    for _ in range(rounds):
        found = docs.select(text_col).mapInArrow(_train(vocabulary, network), "words long, weights array<float>")
        means = found.select("words", F.posexplode("weights").alias("place", "weight")).groupBy("place").agg(
            (F.sum(F.col("weight") * F.col("words")) / F.sum("words")).alias("weight")).toPandas()
        if len(means):
            network = network.from_flat(means.sort_values("place")["weight"].to_numpy(np.float32))
    return counted, network


def _score(vocabulary: Vocabulary, network: Network):
    """One record for each text, and one for each of its words with a shared id, whose count is still to be looked up."""
    names = ["row", "id", "n_words", "log_probability", "word"]

    def run(batches):
        for batch in batches:
            for at, words in word_chunks(batch.column(2)):
                ids = vocabulary.ids(words.hashes)
                found = network.log_probability(ids, _neighbours(ids, words.first, vocabulary.size)).astype(np.float64)
                shared = np.flatnonzero(ids >= len(vocabulary.hashes))
                # One more than the total: all words that the corpus lacks count as one that occurs once.
                found[shared] -= np.log(vocabulary.totals + 1.0)[ids[shared] - len(vocabulary.hashes)]
                total = np.concatenate(([0.0], np.cumsum(found)))
                n = np.diff(words.first)
                rows = batch.column(0).slice(at, len(words)).to_numpy()
                # A text's own record needs no count; a scattered key keeps these records apart in the join.
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows), batch.column(1).slice(at, len(words)), pa.array(n),
                     pa.array(total[words.first[1:]] - total[words.first[:-1]]), pa.array(mix(rows.view(np.uint64)).view(np.int64))], names)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(rows, n)[shared]), pa.nulls(len(shared), batch.column(1).type), pa.nulls(len(shared), pa.int64()),
                     pa.nulls(len(shared), pa.float64()), pa.array(words.hashes[shared].view(np.int64))], names)
    return run


def score_texts(docs: DataFrame, model: tuple[CountedWords, Network], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row ``(id_col, n_words, log_probability, per_word)``.

    Null and empty texts have no words, a sum of 0 and no mean.  Rows that repeat have the same score.
    """
    counted, network = model
    kind = docs.schema[id_col].dataType.simpleString()
    parts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), text_col).mapInArrow(
        _score(counted.vocabulary, network), f"row long, id {kind}, n_words long, log_probability double, word long")
    # The logarithm of 1 is 0, so words that occur once need no entry.
    seen = counted.counts.filter("n > 1").select("word", F.round(F.log("n") / UNIT).cast("long").alias("seen"))
    found = parts.join(seen.hint("shuffle_hash"), "word", "left").groupBy("row").agg(
        F.first("id", ignorenulls=True).alias("id"), F.sum("n_words").alias("n_words"), F.sum("log_probability").alias("rest"),
        F.sum(F.when(F.col("n_words").isNull(), F.col("seen"))).alias("seen"))
    found = found.withColumn("log_probability", F.col("rest") + F.coalesce("seen", F.lit(0)) * UNIT)
    return found.select(F.col("id").alias(id_col), "n_words", "log_probability",
                        F.when(F.col("n_words") > 0, F.col("log_probability") / F.col("n_words")).alias("per_word"))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How probable every document is to a network trained on all of them."""
    docs = read_table(spark, tables_dir, "documents")
    return score_texts(docs, train(docs))
