"""Sinks write whole results and add nothing when run again."""

import glob
import os

from conftest import tables
from pyspark.sql import functions as F

from medroute.operators import routing as R
from medroute.plans import prime_jobs as prj
from medroute.plans import routing_jobs as rj
from medroute.plans import write_jobs as wj
from medroute.settings import FlowSettings
from medroute.sources.tables import read_table

AS_OF = "2026-02-15 00:00:00"
KEY = ["source_topic", "partition", "offset"]


def rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_destinations_whole_and_idempotent(spark, scratch):
    folder = tables("sf0.001")
    path = f"{scratch}/destinations"
    first = wj.write_facility_destinations(spark, folder, path)
    n = first.count()
    again = wj.write_facility_destinations(spark, folder, path)
    assert again.count() == n
    routed = rj.route_feeds(spark, folder).where(F.col("reason").isNull())
    cols = ["source_topic", "partition", "offset", "key", "value"]
    assert rows(again, cols) == rows(routed, cols)
    assert again.where(F.col("destination") != F.col("key")).count() == 0


def test_an_append_opens_no_destination_files(spark, scratch):
    """Files that can't be read stand in the folders, and an append that opened one would fail."""
    source, target, path = tables("sf0.001"), f"{scratch}/in", f"{scratch}/destinations"
    feed = read_table(spark, source, "routing_feed")
    read_table(spark, source, "subscriptions").write.parquet(f"{target}/subscriptions.parquet")
    parts = [F.col("timestamp") < "2026-02-10", F.col("timestamp") >= "2026-02-09"]  # one day is in both
    feed.where(parts[0]).write.parquet(f"{target}/routing_feed.parquet")
    n = wj.write_facility_destinations(spark, target, path).count()
    broken = [f"{folder}/broken.parquet" for folder in glob.glob(f"{path}/topic=h-*")]
    broken.append(f"{path}/topic=_written-2026-02-03/broken.parquet")
    for file in broken:
        with open(file, "w") as f:
            f.write("not a Parquet file")  # made up for the test
    feed.where(parts[1]).write.mode("overwrite").parquet(f"{target}/routing_feed.parquet")
    wj.write_facility_destinations(spark, target, path)
    for file in broken:
        os.remove(file)
    out = wj.write_facility_destinations(spark, source, path)
    routed = rj.route_feeds(spark, source).where(F.col("reason").isNull())
    assert 0 < n < out.count() and rows(out, [*KEY, "destination", "value"]) == rows(routed, [*KEY, "topic", "value"])


def test_dead_letters_whole_and_idempotent(spark, scratch):
    folder = tables("sf0.001")
    path = f"{scratch}/dead"
    wj.write_dead_letter_table(spark, folder, path)
    table = wj.write_dead_letter_table(spark, folder, path)
    rejected = rj.route_feeds(spark, folder).where(F.col("reason").isNotNull())
    cols = KEY + ["topic", "key", "value", "reason"]
    assert rows(table, cols) == rows(rejected, cols)
    assert table.where(F.col("error").isNull()).count() == 0


def test_prime_table_idempotent(spark, scratch):
    folder = tables("sf0.001")
    path = f"{scratch}/prime"
    wj.write_prime_table(spark, folder, AS_OF, path)
    table = wj.write_prime_table(spark, folder, AS_OF, path)
    expected = prj.prime_output(spark, folder, AS_OF)
    cols = ["partition", "offset", "topic", "key", "value"]
    assert table.count() > 0
    assert rows(table, cols) == rows(expected, cols)


def test_replay_returns_old_reasons(spark, scratch):
    folder = tables("sf0.001")
    out = wj.replay_dead_letters(spark, folder, f"{scratch}/replay")
    dead = rj.classify_routing_records(spark, folder).where(F.col("reason").isNotNull())
    texts = rj.decode_feed_records(spark, folder).select("topic", "partition", "offset", "value_text")
    expected = dead.join(texts, ["topic", "partition", "offset"]).select(
        F.col("topic").alias("source_topic"), "partition", "offset",
        F.when(F.col("value_text") == "null", "empty_message").otherwise(F.col("reason")).alias("reason"))
    assert rows(out, KEY + ["reason"]) == rows(expected, KEY + ["reason"])
    assert out.where(F.col("topic") != "dead-letters").count() == 0


def test_delivery_once(spark, scratch):
    folder = tables("sf0.001")
    path = f"{scratch}/delivery"
    first = wj.exactly_once_broker_delivery(spark, folder, path, AS_OF).count()
    table = wj.exactly_once_broker_delivery(spark, folder, path, AS_OF)
    assert table.count() == first
    assert table.select("delivery_id").distinct().count() == first
    routed = rj.route_feeds(spark, folder).count()
    prime = prj.prime_output(spark, folder, AS_OF).count()
    assert first == routed + prime
    ids = table.select(F.expr("filter(headers, h -> h.key = 'delivery-id')").alias("h"))
    assert ids.where(F.size("h") != 1).count() == 0


def test_replays_under_changing_rules_keep_the_text(spark):
    text = '{"msh": {"hmisCode": "AB 12"}, "note": "made up for this test"}'
    originals = spark.createDataFrame([("prescriptions", 0, 1, text)], "topic string, partition int, offset long, value_text string")
    strict, wrong, right = FlowSettings(max_topic_length=3), FlowSettings(template="no good {code}"), FlowSettings()
    rejected = R.route(R.classify(originals, strict), "dead", with_error=True)
    again = wj.replay(rejected, "dead", wrong)
    assert again.first()["reason"] is not None and again.first()["error"] != rejected.first()["error"]
    out = wj.replay(again, "dead", right).first()
    assert (out["reason"], out["value"]) == (None, text)
    damaged = again.withColumn("value", F.lit("not an envelope"))
    assert wj.replay(damaged, "dead", right).first()["value"] == "not an envelope"
