"""Shards are balanced, gapless and move few rows when one is added."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from medroute.llm.sharding import assign_shards, shard_documents
from tests.conftest import tables
from tests.llm.odd_rows import odd_docs


@pytest.mark.parametrize("shards,rows", [(8, 1003), (3, 2), (1, 10), (5, 0)])
def test_shards_hold_equally_many_rows_in_gapless_slots(spark, shards, rows):
    found = assign_shards(spark.range(rows), F.col("id"), shards).collect()
    assert sorted(r.id for r in found) == list(range(rows))
    sizes = Counter(r.shard for r in found)
    assert not rows or max(sizes.values()) - min(sizes.get(s, 0) for s in range(shards)) <= 1
    for s, n in sizes.items():
        assert sorted(r.slot for r in found if r.shard == s) == list(range(n))


def test_with_slack_a_new_shard_takes_little_more_than_its_share(spark):
    rows = spark.range(20_000)
    before, after = ({r.id: r.shard for r in assign_shards(rows, F.col("id"), n, slack=0.25).collect()} for n in (8, 9))
    sizes = Counter(after.values())
    assert max(sizes.values()) <= 1.25 * 20_000 / 9 + 1
    moved = [i for i in before if before[i] != after[i]]
    assert len(moved) < 0.2 * len(before) and sum(after[i] == 8 for i in moved) > 0.6 * len(moved)


def test_odd_rows_all_get_a_slot(spark, odd_docs):
    clash = odd_docs.withColumn("shard", F.lit("old")).withColumn("cell", F.lit(1))
    found = assign_shards(clash, F.col("doc_id"), 4)
    assert found.columns == [*odd_docs.columns, "cell", "shard", "slot"]
    assert found.select("shard", "slot").distinct().count() == odd_docs.count()


def test_documents_keep_size_and_checksum(spark):
    found = shard_documents(spark, tables("sf0.001"))
    assert found.groupBy("shard").count().agg(F.max("count") - F.min("count")).first()[0] <= 1
    docs = spark.read.parquet(f"{tables('sf0.001')}/documents.parquet")
    same = found.join(docs, "doc_id").filter("size = octet_length(text) + 1 and text_crc32 = crc32(text)")
    assert same.count() == docs.count() == found.count()
