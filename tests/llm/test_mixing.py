"""Source targets, flows over overlapping sources and the documents taken."""

from collections import Counter

from pyspark.sql import functions as F

from medroute.llm.mixing import mix_documents, mix_sources, route_words, share_targets
from tests.conftest import tables
from tests.llm.odd_rows import odd_docs


def test_targets_share_what_small_sources_cannot_take():
    assert share_targets({"a": 100, "b": 100, "c": 100}) == {"a": 200.0, "b": 500 / 3, "c": 250 / 3}
    found = share_targets({"b": 10, None: 5, "a": 1000})
    assert list(found) != [] and found["a"] == 1522.5 - found["b"] - found[None]
    assert share_targets({"a": 0, "b": 4}) == {"a": 0.0, "b": 6.0}


def test_flow_repeats_shared_documents_only_where_it_must():
    patterns = {("a",): 100, ("a", "b"): 50, ("b",): 30}
    assert route_words(patterns, {"a": 100, "b": 80}) == {("a",): 100, ("a", "b"): 50, ("b",): 30}
    repeated = route_words(patterns, {"a": 150, "b": 60})
    assert sum(repeated.values()) == 210 and repeated[("a",)] <= 200
    assert route_words({("a",): 10}, {"a": 1000}) == {("a",): 20}
    assert route_words({("a",): 10, ("b",): 5}, {"a": 0, "b": 5}) == {("a",): 0, ("b",): 5}


def test_overlapping_sources_reach_their_quotas(spark):
    docs = spark.range(3000).select("id", F.expr("case when id % 3 = 0 then array('a') when id % 3 = 1 then array('b', 'a') else array('c', null) end").alias("of"))
    quotas = {"a": 20_000, "b": 6_000, "c": 3_000, None: 3_000}
    found = mix_sources(docs, F.col("of"), F.lit(10), lambda sizes: quotas).collect()
    taken = Counter()
    for r in found:
        taken[tuple(r.pattern)] += r.repeats * r["size"]
    assert len(found) == 3000 and {r.repeats for r in found} <= {0, 1, 2}
    assert taken[("a",)] + taken[("a", "b")] == 26_000 and taken[("c", None)] == 6_000


def test_sources_of_documents_come_near_their_targets(spark):
    found = mix_documents(spark, tables("sf0.1")).cache()
    docs = spark.read.parquet(f"{tables('sf0.1')}/documents.parquet")
    assert found.count() == docs.count() and found.filter("taken > 2 * size").count() == 0
    near = found.join(docs, "doc_id").groupBy("source").agg(F.sum("taken").alias("t"), F.first("target").alias("want"), F.max("size").alias("m"))
    assert near.filter("abs(t - want) > m").count() == 0
    assert sorted(found.collect()) == sorted(mix_documents(spark, tables("sf0.1")).collect())


def test_odd_rows_and_empty_tables(spark, odd_docs):
    def mixed(docs):
        return mix_sources(docs.withColumn("repeats", F.lit("old")), F.array("source"), F.length("text"), lambda s: share_targets(s) if s else {})
    found = mixed(odd_docs)
    assert found.count() == odd_docs.count() and found.filter("repeats is null").count() == 0
    assert mixed(odd_docs.limit(0)).count() == 0
