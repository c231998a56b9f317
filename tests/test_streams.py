"""Streams equal their batch counterparts, also across a stop and restart."""

import datetime as dt

import plain_rules as rules
from conftest import tables
from pyspark.sql import functions as F
from medroute.operators import reports
from medroute.plans import routing_jobs as rj
from medroute.sources.tables import read_table

AS_OF = "2026-02-15 00:00:00"
ROUTED = ["source_topic", "partition", "offset", "topic", "key", "value", "reason"]


def rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def split_tables(spark, source, target, table, column="offset"):
    """Copy ``table`` into ``target`` as a folder, first its lower half of
    offsets; returns a function that adds the upper half."""
    df = read_table(spark, source, table)
    mid = df.approxQuantile(column, [0.5], 0.0)[0]
    path = f"{target}/{table}.parquet"
    df.where(F.col(column) < mid).coalesce(1).write.parquet(path)
    read_table(spark, source, "subscriptions").coalesce(1).write.mode("ignore").parquet(
        f"{target}/subscriptions.parquet")

    def add_rest():
        df.where(F.col(column) >= mid).coalesce(1).write.mode("append").parquet(path)

    return add_rest


def test_daily_volume_sums_to_routed(spark):
    source = tables("sf0.001")
    routed = rj.route_feeds(spark, source).where(F.col("reason").isNull()).count()
    cls = rj.classify_routing_records(spark, source)
    ts = rj.decode_feed_records(spark, source).select("topic", "partition", "offset", "timestamp")
    daily = reports.daily_volume(cls.join(ts, ["topic", "partition", "offset"]).where(F.col("reason").isNull()))
    assert daily.agg(F.sum("records")).first()[0] == routed
