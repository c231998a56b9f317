"""Draws documents that look like a target set, by importance resampling.

Words and short word runs are hashed to buckets.  A bucket's gain tells how
much more frequent it is in the target texts than in the corpus, and a
document's weight is the sum over its features.  Adding Gumbel noise to the
weights and taking the highest scores draws without replacement, with
probabilities in proportion to exp(weight).

The cut between drawn and other documents is found by counting: exact counts
above some thresholds narrow down the score, and among rows tied there the id.
Only the drawn rows are then sorted, in ranges over many tasks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medroute.llm.storage import saved
from medroute.sources.tables import read_table

# Digits, letters and everything beyond ASCII, in UTF-8 bytes.
WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
GAP = re.compile(rb"[^0-9A-Za-z\x80-\xff]")
SLICE = 1 << 20  # bytes of a text whose words are held at once
THRESHOLDS = 64  # counted in one job
HIGHEST = (1 << 63) - 1


def feature_buckets(text: bytes, longest_run: int, buckets: int) -> Iterator[np.ndarray]:
    """The buckets of all runs of 1 to ``longest_run`` words of a text, slice by slice."""
    at, before = 0, []
    while at < len(text):
        gap = GAP.search(text, at + SLICE)
        end = gap.start() if gap else len(text)
        new = WORD.findall(text[at:end].lower())  # of bytes, this folds A-Z only
        found = [new]
        for size in range(2, longest_run + 1):
            words = before[1 - size:] + new
            found.append([b" ".join(words[i:i + size]) for i in range(len(words) - size + 1)])
        before = (before + new)[-(longest_run - 1):] if longest_run > 1 else []
        at = end
        yield np.fromiter((crc32(x) for runs in found for x in runs), np.int64) % buckets


def _bucket_counts(longest_run: int, buckets: int):
    def run(batches):
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                for found in feature_buckets(text.as_py() or b"", longest_run, buckets):
                    counts += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])
    return run


def bucket_counts(texts: DataFrame, text_col: str, longest_run: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    counts = texts.select(F.col(text_col).cast("binary")).mapInArrow(
        _bucket_counts(longest_run, buckets), "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(buckets, np.int64)
    for bucket, n in counts.collect():  # one row a bucket at most
        out[bucket] = n
    return out


def bucket_gains(target: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares in both sets."""
    t, s, n = target.astype(float), corpus.astype(float), len(target)
    ratio = (t + 1) * (s.sum() + n) / ((s + 1) * (t.sum() + n))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def _weights(gains: np.ndarray, longest_run: int):
    def run(batches):
        for batch in batches:
            sums = np.zeros((3, batch.num_rows), np.int64)
            for i, text in enumerate(batch.column("text")):
                text = text.as_py() or b""
                for found in feature_buckets(text, longest_run, len(gains)):
                    sums[0, i] += len(found)
                    sums[1, i] += gains[found].sum()
                sums[2, i] = sums[0, i] if longest_run == 1 else sum(
                    len(x) for x in feature_buckets(text, 1, len(gains)))
            yield pa.RecordBatch.from_arrays([batch.column("id"), *map(pa.array, sums)],
                                             ["id", "n_features", "weight", "n_words"])
    return run


def gumbel_noise(id_col: Column, seed: int) -> Column:
    """Thousandths of a Gumbel variate that only the seed and the id decide; a missing id counts as empty."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(id_col.cast("string"), F.lit(""))).cast("binary"), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / F.lit(4294967296.0)
    return F.floor(-1000 * F.log(-F.log(share)))


def value_at(rows: DataFrame, key: str, place: int) -> tuple[int, int]:
    """The ``place``-th smallest value of an integer column, and how many rows lie below it.

    Each job counts the rows up to evenly spaced thresholds and keeps the
    interval that holds the place, so no rows are sorted or moved.
    """
    low, high = rows.agg(F.min(key), F.max(key)).first()
    below = 0
    while low < high:
        cuts = sorted({low + (high - low) * i // THRESHOLDS for i in range(THRESHOLDS)})
        counts = rows.filter(F.col(key).between(low, high)).agg(
            *(F.count_if(F.col(key) <= cut) for cut in cuts)).first()
        i = next((i for i, n in enumerate(counts) if below + n >= place), len(cuts))
        if i:
            low, below = cuts[i - 1] + 1, below + counts[i - 1]
        if i < len(cuts):
            high = cuts[i]
    return low, below


def smallest(rows: DataFrame, keys: list[str], wanted: int) -> Column:
    """A condition that holds for the ``wanted`` first rows in the order of integer ``keys``.

    Rows tied in one key are told apart by the next; the last one has no ties.
    """
    if not wanted:
        return F.lit(False)
    chosen, tied = F.lit(False), F.lit(True)
    for key in keys:
        cut, below = value_at(rows.filter(tied), key, wanted)
        chosen = chosen | (tied & (F.col(key) < cut))
        tied = tied & (F.col(key) == cut)
        wanted -= below
    return chosen | tied


def with_ranks(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with their ``rank`` from 1 in the order of ``keys``, sorted in ranges over many tasks."""
    place = F.monotonically_increasing_id()
    ranged = saved(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).select(
        "*", F.shiftright(place, 33).cast("int").alias("range"), place.bitwiseAND(F.lit((1 << 33) - 1)).alias("place")))
    sizes = sorted(ranged.groupBy("range").count().collect())  # one row a task
    if not sizes:
        return ranged.select(*rows.columns, F.lit(None).cast("long").alias("rank"))
    starts = [0, *accumulate(n for _, n in sizes)]
    first = ranged.sparkSession.createDataFrame([(r, at) for (r, _), at in zip(sizes, starts)], "range int, first long")
    return ranged.join(F.broadcast(first), "range").select(*rows.columns, (F.col("first") + F.col("place") + 1).alias("rank"))


def resample(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text", longest_run: int = 1,
             buckets: int = 10000, least_words: int = 20, percent: int = 10, seed: int = 2024) -> DataFrame:
    """Per row of ``docs``: ``(id_col, n_features, weight, score, rank)``.

    Of the rows with at least ``least_words`` words, ``percent`` in a hundred
    are drawn and ranked from 1 by falling score, ties by rising id; the others
    have no rank.  A word is a run of digits, letters and characters beyond
    ASCII, and A-Z count as a-z.  Null and empty texts have no features, weight
    0 and are never drawn.  Rows without an id come last among ties, and rows
    that repeat an id are drawn and ranked one by one.  An empty ``target``
    gives every bucket the gain of one that the target lacks.  Ids are
    integers.  Other columns are not read.
    """
    gains = bucket_gains(bucket_counts(target, text_col, longest_run, buckets),
                         bucket_counts(docs, text_col, longest_run, buckets))
    weighed = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text")).mapInArrow(
        _weights(gains, longest_run), "id long, n_features long, weight long, n_words long")
    scored = saved(weighed.withColumn("score", F.col("weight") + gumbel_noise(F.col("id"), seed)).select(
        "*", (-F.col("score")).alias("order"), F.coalesce("id", F.lit(HIGHEST)).alias("tie"),
        F.monotonically_increasing_id().alias("row")))
    keys = ["order", "tie", "row"]
    able = scored.filter(F.col("n_words") >= least_words)
    drawn = (F.col("n_words") >= least_words) & smallest(able, keys, percent * able.count() // 100)
    ranked = with_ranks(scored.filter(drawn), keys)
    rest = scored.filter(~drawn).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(rest).select(F.col("id").alias(id_col), "n_features", "weight", "score", "rank")


def draw_benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark texts."""
    return resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
