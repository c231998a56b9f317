"""The run log adds up to what was routed, whatever the stops and failures."""

from collections import Counter

import pytest
from conftest import tables
from pyspark.sql import functions as F

from medroute.plans import routing_jobs as rj
from medroute.sources.tables import read_table
from medroute.streaming import run_log
from medroute.streaming.run_log import routing_run_log

KEY = ["batch", "source_topic", "partition"]


def copy_tables(spark, source, target):
    """An empty routing dump beside the subscriptions; returns the records and a function that adds some of them."""
    feed = read_table(spark, source, "routing_feed")
    read_table(spark, source, "subscriptions").write.parquet(f"{target}/subscriptions.parquet")
    return feed, lambda part: part.coalesce(1).write.mode("append").parquet(f"{target}/routing_feed.parquet")


def figures(spark, feed, topics):
    """Plain counts per batch, of records listed with the batch that first had them."""
    reasons = {(r.topic, r.partition, r.offset): r.reason for r in rj.classify_routing_records(spark, tables("sf0.001")).collect()}
    seen, out, latest = set(), {}, None
    for batch, rows in enumerate(feed):
        times = []
        for topic, partition, offset, at in rows.select("topic", "partition", "offset", F.unix_micros("timestamp")).collect():
            if topic not in topics or (topic, partition, offset) in seen:
                continue
            seen.add((topic, partition, offset))
            times.append(at)
            e = out.setdefault((batch, topic, partition), [offset, offset, 0, 0, 0])
            e[0], e[1] = min(e[0], offset), max(e[1], offset)
            e[2] += 1
            e[3] += reasons[topic, partition, offset] is not None
            e[4] += latest is not None and at < latest - 86_400_000_000
        latest = max([*times, *([latest] if latest is not None else [])], default=None)
    return sorted((*k, *v) for k, v in out.items())


def test_log_equals_plain_counts_across_restarts(spark, scratch):
    feed, add = copy_tables(spark, tables("sf0.001"), f"{scratch}/in")
    low, high = feed.approxQuantile("offset", [0.3, 0.6], 0)
    # The second batch repeats some records of the first; the third has none that are new.
    parts = [feed.where(F.col("offset") <= low), feed.where(F.col("offset").between(low - 20, high)),
             feed.where(F.col("offset") <= low), feed.where(F.col("offset") > high)]
    for part in parts:
        add(part)
        out = routing_run_log(spark, f"{scratch}/in", f"{scratch}/run")
    topics = {r.topic for r in read_table(spark, tables("sf0.001"), "subscriptions").where("flow = 'routing'").collect()}
    assert sorted(map(tuple, out.collect())) == figures(spark, parts, topics)
    outcome = Counter(r.reason is not None for r in rj.route_feeds(spark, tables("sf0.001")).select("reason").collect())
    assert tuple(out.agg(F.sum("records"), F.sum("rejected")).first()) == (sum(outcome.values()), outcome[True])
    assert spark.read.parquet(f"{scratch}/run/output").count() == sum(outcome.values())


@pytest.mark.parametrize("fails", ["_log", "_write"])
def test_a_failed_batch_is_logged_once(spark, scratch, monkeypatch, fails):
    real = getattr(run_log.LoggedWriter, fails)

    def broken(self, *args):
        if fails == "_write":  # stop after half of the rows have been written
            real(self, args[0].where("offset % 2 = 0"), *args[1:])
        raise RuntimeError("stopped for the test")

    monkeypatch.setattr(run_log.LoggedWriter, fails, broken)
    with pytest.raises(Exception, match="stopped for the test"):
        routing_run_log(spark, tables("sf0.001"), f"{scratch}/run")
    monkeypatch.setattr(run_log.LoggedWriter, fails, real)
    again = routing_run_log(spark, tables("sf0.001"), f"{scratch}/run")
    whole = routing_run_log(spark, tables("sf0.001"), f"{scratch}/whole")
    assert sorted(again.collect()) == sorted(whole.collect())
    assert again.count() == again.select(*KEY).distinct().count() > 0
