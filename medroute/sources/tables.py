"""Reading the broker dumps and control tables from a folder of Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ROUTING_FEED = "routing_feed"
DISPENSATION_FEED = "dispensation_feed"
OFFSET_COMMITS = "offset_commits"
SUBSCRIPTIONS = "subscriptions"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of ``tables_dir``: ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Give a scan at least one task per core.

    Message parsing is CPU-heavy per byte, so a dump that arrives as a few
    large row groups would otherwise be parsed by a few cores.  A scan that
    already has as many splits as the cluster has cores (any large dump) is
    returned unchanged, so big inputs pay no extra shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def read_feed(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A broker dump of ``tables_dir``, spread over the cluster's cores."""
    return spread(read_table(spark, tables_dir, name))


def read_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both broker dumps as one frame of raw records (same columns)."""
    routing = read_table(spark, tables_dir, ROUTING_FEED)
    prime = read_table(spark, tables_dir, DISPENSATION_FEED)
    return routing.unionByName(prime)
