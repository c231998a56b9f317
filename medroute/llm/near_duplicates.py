"""Near-duplicate documents by an inverted join of MinHash signatures.

Two documents are near duplicates when their sets of word shingles have a
Jaccard similarity of at least ``threshold``.  The work goes in four steps:

1. Every text becomes its shingle set, a digest of that set and a MinHash
   signature.  Documents with equal sets form one class from here on.
2. Each class is posted under each of its signature's coordinate-value pairs.
   Two classes that agree in at least ``matches`` of the coordinates must
   also meet in the rarest ``coordinates - matches + 1`` postings of each, so
   only this prefix is merged and the long postings (common passages) are
   skipped.  Classes whose prefixes meet, directly or through others, form a
   candidate group.
3. Inside a group, collisions of whole signatures are counted, and pairs with
   at least ``matches`` of them are compared on their full shingle sets, unless
   they are linked through others already.  A group beyond ``block_shingles``
   is dealt out as pairs of blocks to many tasks.
4. The links found give the connected components.

A pair exactly at the default threshold of 0.75 agrees in fewer than half of
64 coordinates with a probability of about one in 200,000.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medroute.llm.components import connected_components
from medroute.llm.storage import saved
from medroute.llm.words import mix, seeds, windows, word_chunks
from medroute.sources.tables import read_table

PARTS = 64  # into so many parts the copies of one text are dealt when they learn their component


def signatures(sets: np.ndarray, first: np.ndarray, coordinates: int) -> np.ndarray:
    """MinHash signatures of non-empty sets stored one after another."""
    out = np.empty((len(first), coordinates), np.uint64)
    for k, factor in enumerate(seeds(5, coordinates) | np.uint64(1)):
        out[:, k] = np.minimum.reduceat(sets * factor, first)
    return out


def _shingle_sets(texts: pa.Array, words: int):
    """Chunks of (number of the first text, one sorted shingle set per text)."""
    for at, found in word_chunks(texts):
        hashes, first = windows(found, words)
        yield at, [np.unique(hashes[a:b]) for a, b in zip(first[:-1], first[1:])]


def _sketch(words: int, coordinates: int):
    def run(batches):
        for batch in batches:
            for at, sets in _shingle_sets(batch.column(1), words):
                sizes = np.array([len(x) for x in sets])
                full = np.flatnonzero(sizes)
                postings = np.zeros((0, coordinates), np.uint64)
                if len(full):
                    first = np.cumsum(sizes[full]) - sizes[full]
                    postings = mix(signatures(np.concatenate(sets), first, coordinates) + seeds(7, coordinates))
                ends = np.cumsum(sizes > 0) * coordinates
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(at, len(sets)),
                    pa.array(sizes, pa.int64()),
                    pa.array([_digest(x) for x in sets], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(np.concatenate(([0], ends)), pa.int32()),
                                             pa.array(postings.ravel().view(np.int64))),
                ], ["id", "n_shingles", "set_key", "postings"])
    return run


def _digest(shingles: np.ndarray) -> bytes | None:
    return hashlib.blake2b(shingles, digest_size=16).digest() if len(shingles) else None


def _full_sets(words: int):
    def run(batches):
        for batch in batches:
            keys = batch.column("set_key").to_pylist()
            for at, sets in _shingle_sets(batch.column("text"), words):
                # An id may stand on several rows; the digest tells which of their texts is meant.
                own = [i for i, x in enumerate(sets) if _digest(x) == keys[at + i]]
                yield pa.RecordBatch.from_arrays(
                    [*batch.select(["set_key", "component", "blocks"]).slice(at, len(sets)).take(pa.array(own, pa.int64())).columns,
                     pa.array([sets[i].tobytes() for i in own], pa.binary())],
                    ["set_key", "component", "blocks", "shingles"])
    return run


def find_links(sets: list[np.ndarray], side: np.ndarray, threshold: float, coordinates: int,
               matches: int) -> list[tuple[int, int]]:
    """Links that connect all similar pairs of ``sets``, without those that others imply.

    ``side`` tells the two blocks of a comparison apart: only pairs across
    them count, unless all sets are on one side.
    """
    sizes = np.array([len(x) for x in sets])
    first = np.cumsum(sizes) - sizes
    _, items = np.unique(np.concatenate(sets), return_inverse=True)
    own = signatures(np.concatenate(sets), first, coordinates)
    seen = np.zeros(items.max() + 1, bool)
    label, links, across = np.arange(len(sets)), [], side.min() != side.max()
    for i in range(len(sets) - 1):
        # Of the others only those that are not yet connected with this set.
        others = i + 1 + np.flatnonzero(label[i + 1:] != label[i])
        if across:
            others = others[side[others] != side[i]]
        others = others[(own[others] == own[i]).sum(1) >= matches]
        if not len(others):
            continue
        seen[items[first[i]:first[i] + sizes[i]]] = True
        ends = np.cumsum(sizes[others])
        where = np.arange(ends[-1]) + np.repeat(first[others] - ends + sizes[others], sizes[others])
        common = np.add.reduceat(seen[items[where]], ends - sizes[others], dtype=np.int64)
        seen[items[first[i]:first[i] + sizes[i]]] = False
        # Integers keep the comparison exact at the threshold.
        similar = 100 * common >= round(100 * threshold) * (sizes[i] + sizes[others] - common)
        for j in others[similar]:
            if label[i] != label[j]:
                label[label == label[j]] = label[i]
                links.append((i, int(j)))
    return links


def _group_links(threshold: float, coordinates: int, matches: int):
    def run(group: pa.Table) -> pa.Table:
        group = group.sort_by("set_key")
        sets = [np.frombuffer(x.as_py(), np.uint64) for x in group["shingles"]]
        found = find_links(sets, group["block"].to_numpy(), threshold, coordinates, matches)
        return pa.table({name: group["set_key"].take(pa.array([x[k] for x in found], pa.int64()))
                         for k, name in enumerate(("a", "b"))})
    return run


def _candidate_groups(classes: DataFrame, matches: int) -> DataFrame:
    """``(node, component)`` of the classes whose posting prefixes meet."""
    posted = classes.select("set_key", F.explode("postings").alias("posting"))
    shared = posted.groupBy("posting").agg(F.count("*").alias("n"), F.min("set_key").alias("least")).filter("n > 1")
    # Postings that only one class has come first in its prefix, though they join nothing.
    merged = (posted.join(shared, "posting").groupBy("set_key")
              .agg(F.sort_array(F.collect_list(F.struct("n", "posting", "least"))).alias("found"))
              .select("set_key", F.explode(F.expr(
                  f"slice(found, 1, greatest(0, size(found) - {matches - 1}))")).alias("met")))
    return connected_components(merged.select(F.col("set_key").alias("a"), F.col("met.least").alias("b")))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                    threshold: float = 0.75, coordinates: int = 64, matches: int = 32,
                    block_shingles: int = 1_000_000) -> DataFrame:
    """Per row of ``docs``: ``(id_col, n_shingles, component_id, kept)``.

    ``component_id`` is the smallest id that links lead to, the document's own
    included, and ``kept`` marks that document.  Texts with fewer than
    ``words`` words have their whole sequence as one shingle.  Null and empty
    texts, or texts of white space, have no shingles and no links, so each is
    kept.  Ids are integers.  Rows that repeat an id each follow their own
    text.  Rows without an id are kept and have no component, and no other row
    is dropped for them.  Other columns are not read.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = saved(docs.mapInArrow(_sketch(words, coordinates),
                                     "id long, n_shingles long, set_key binary, postings array<long>")
                     .withColumn("part", F.pmod(F.xxhash64("id"), F.lit(PARTS)).cast("int")))
    classes = saved(sketches.filter("id is not null and set_key is not null").groupBy("set_key").agg(
        F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("postings").alias("postings"),
        F.collect_set("part").alias("parts")))
    groups = saved(_candidate_groups(classes, matches).withColumnRenamed("node", "set_key"))

    # A group too large for one task is dealt to blocks, and each pair of blocks is a task.
    members = groups.join(classes.select("set_key", "id", "n_shingles"), "set_key")
    blocks = members.groupBy("component").agg(F.ceil(F.sum("n_shingles") / block_shingles).cast("int").alias("blocks"))
    wanted = members.join(blocks, "component").select("id", "set_key", "component", "blocks")
    sets = docs.join(wanted, "id").mapInArrow(
        _full_sets(words), "set_key binary, component binary, blocks int, shingles binary")
    dealt = (sets.withColumn("block", F.pmod(F.xxhash64("set_key"), "blocks").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")))
    links = dealt.groupBy("component", "low", "high").applyInArrow(
        _group_links(threshold, coordinates, matches), "a binary, b binary")

    # A component is named by the smallest id in it.
    linked = saved(connected_components(links).withColumnRenamed("node", "set_key"))
    ids = linked.join(classes.select("set_key", "id"), "set_key").groupBy("component").agg(F.min("id").alias("component_id"))
    named = classes.select("set_key", "id", "parts").join(linked.join(ids, "component"), "set_key", "left").select(
        "set_key", F.explode("parts").alias("part"), F.coalesce("component_id", "id").alias("component_id"))
    out = sketches.select("id", "n_shingles", "set_key", "part").join(named, ["set_key", "part"], "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return out.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                      F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
