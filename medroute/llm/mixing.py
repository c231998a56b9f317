"""Mixing overlapping sources to target weights by min-cost flow.

A document may belong to several sources.  Documents are added up by the set
of sources they belong to, their pattern.  Each source has a quota of words,
which flows to it from the patterns that contain it.  A pattern's words may be
used several times, and each further repetition costs more than the one
before, so the cheapest flow repeats as little as possible and spreads what it
must repeat.  Whole documents are then chosen in a seeded random order.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from medroute.llm.storage import saved
from medroute.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
BUCKETS = 4096


def share_targets(sizes: dict[str | None, int], weights: tuple[float, ...] = (5, 2, 1), total_share: float = 1.5,
                  most: float = 2.0) -> dict[str | None, float]:
    """Words wanted of each source.

    The sources, in the order of their names with null last, have the given
    weights in turn and share ``total_share`` times all words.  None gets more
    than ``most`` times its own words; what it can't take, the others share.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets: dict[str | None, float] = {}
    left = total_share * sum(sizes.values())
    while len(targets) < len(order):
        open_sources = [s for s in order if s not in targets]
        unit = left / sum(weight[s] for s in open_sources)
        full = [s for s in open_sources if unit * weight[s] > most * sizes[s]]
        for s in full or open_sources:
            targets[s] = most * sizes[s] if full else unit * weight[s]
            left -= targets[s]
    return targets


class _Network:
    """Arcs with capacity and cost; cheapest augmenting paths until no more flows."""

    def __init__(self, nodes: int):
        self.out: list[list[int]] = [[] for _ in range(nodes)]
        self.to: list[int] = []
        self.room: list[int] = []
        self.cost: list[int] = []

    def arc(self, a: int, b: int, room: int, cost: int = 0) -> int:
        for x, y, r, c in ((a, b, room, cost), (b, a, 0, -cost)):
            self.out[x].append(len(self.to))
            self.to.append(y)
            self.room.append(r)
            self.cost.append(c)
        return len(self.to) - 2

    def run(self, source: int, sink: int) -> None:
        height = [0] * len(self.out)  # keeps the remaining costs from being negative
        while True:
            far, via, queue = {source: 0}, {}, [(0, source)]
            while queue:
                d, x = heapq.heappop(queue)
                if d > far[x]:
                    continue
                for e in self.out[x]:
                    y, new = self.to[e], d + self.cost[e] + height[x] - height[self.to[e]]
                    if self.room[e] > 0 and new < far.get(y, 1 << 62):
                        far[y], via[y] = new, e
                        heapq.heappush(queue, (new, y))
            if sink not in far:
                return
            for x in range(len(height)):
                height[x] += min(far.get(x, far[sink]), far[sink])
            path, x = [], sink
            while x != source:
                path.append(via[x])
                x = self.to[via[x] ^ 1]
            flow = min(self.room[e] for e in path)
            for e in path:
                self.room[e] -= flow
                self.room[e ^ 1] += flow


def route_words(patterns: dict[tuple, int], quotas: dict, most: int = 2) -> dict[tuple, int]:
    """Words to take of each pattern, at most ``most`` times its own, so that each source gets its quota if it can."""
    names, sources = list(patterns), list(quotas)
    start, end = len(names) + len(sources), len(names) + len(sources) + 1
    net, used = _Network(end + 1), {}
    for i, pattern in enumerate(names):
        # The k-th use of a word costs k times k: marginal costs rise, which is what keeps the flow even.
        used[pattern] = [net.arc(start, i, patterns[pattern], k * k) for k in range(most)]
        for source in set(pattern) & set(sources):
            net.arc(i, len(names) + sources.index(source), patterns[pattern] * most)
    for j, source in enumerate(sources):
        net.arc(len(names) + j, end, round(quotas[source]))
    net.run(start, end)
    return {p: sum(net.room[e ^ 1] for e in arcs) for p, arcs in used.items()}


def mix_sources(docs: DataFrame, sources: Column, size: Column, targets, most: int = 2, seed: int = 0) -> DataFrame:
    """``docs`` with ``size``, ``pattern`` and ``repeats``, how often the mix takes the document, from 0 to ``most``.

    ``sources`` is an array of source names; names may be null.  ``targets``
    is a function from the words of each source to its quota.  A pattern
    misses its flow by half a document at most.  One row per pattern reaches
    the driver, and only what was planned there from them is broadcast.  Documents of no words are taken as often as others at their
    place in the order.  Equal rows count separately and may differ in
    ``repeats`` only by one.  Columns named as the new ones are replaced.
    """
    new = ("size", "pattern", "repeats")
    rows = docs.select(F.struct(*(c for c in docs.columns if c not in new)).alias("row"),
                       F.coalesce(size, F.lit(0)).cast("long").alias("size"),
                       F.array_sort(F.array_distinct(sources)).alias("pattern"))
    # Names become JSON text, which tells null from a source called null, as join keys must.
    rows = rows.withColumn("key", F.to_json("pattern")).withColumn(
        "place", F.xxhash64(F.lit(seed), "row")).withColumn("bucket", F.pmod("place", F.lit(BUCKETS)))
    sums = rows.groupBy("key", "bucket").agg(F.first("pattern").alias("pattern"), F.sum("size").alias("words"))
    totals = {tuple(r["pattern"]): r["words"] for r in
              sums.groupBy("key").agg(F.first("pattern").alias("pattern"), F.sum("words").alias("words")).collect()}
    by_source: dict = {}
    for pattern, words in totals.items():
        for source in pattern:
            by_source[source] = by_source.get(source, 0) + words
    flow = route_words(totals, targets(by_source) if by_source else {}, most)
    plan = rows.sparkSession.createDataFrame(
        [(list(p), min(most, f // totals[p]) if totals[p] else 0, f % totals[p] if totals[p] else 0) for p, f in flow.items()],
        "pattern array<string>, whole int, rest long").select(F.to_json("pattern").alias("key"), "whole", "rest")
    # A running sum in two steps, over buckets and inside them, so that a large source is many small sorts.
    before = sums.withColumn("before", F.sum("words").over(Window.partitionBy("key").orderBy("bucket")) - F.col("words"))
    inside = F.sum("size").over(Window.partitionBy("key", "bucket").orderBy("place", "row").rowsBetween(
        Window.unboundedPreceding, 0))
    middle = F.col("before") + F.col("inside") - F.col("size") / 2
    return (rows.withColumn("inside", inside).join(before.select("key", "bucket", "before"), ["key", "bucket"])
            .join(F.broadcast(plan), "key").select("row.*", "size", "pattern",
                                      (F.col("whole") + (middle < F.col("rest")).cast("int")).alias("repeats")))


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    docs = saved(read_table(spark, tables_dir, "documents").select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("words")))
    sizes = {r["source"]: r["words"] for r in docs.groupBy("source").agg(F.sum("words").alias("words")).collect()}
    targets = share_targets(sizes) if sizes else {}
    per_source = spark.createDataFrame([(s, sizes[s], t) for s, t in targets.items()],
                                       "source string, source_size long, target double")
    mixed = mix_sources(docs, F.array("source"), F.col("words"), lambda _: targets).alias("m")
    return mixed.join(F.broadcast(per_source).alias("s"), F.col("m.source").eqNullSafe(F.col("s.source"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"))
