"""Delivery and consumer-position jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medroute.operators import delivery as V
from medroute.operators.dispensations import with_dispensation
from medroute.operators.headers import with_headers
from medroute.plans import flows
from medroute.sources.tables import OFFSET_COMMITS, SUBSCRIPTIONS, read_feeds, read_table


def redelivered_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record positions a dump holds more than once."""
    return V.redelivered(read_feeds(spark, tables_dir))


def _flow_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routing and dispensation records with their parsed message id."""
    routing, _ = flows.routing_records(spark, tables_dir)
    r = with_headers(routing).select(
        F.lit("routing").alias("flow"), "topic", "partition", "offset", "timestamp",
        "message_id", F.col("value_text").alias("text"))
    prime, _ = flows.prime_records(spark, tables_dir)
    p = with_dispensation(prime).select(
        F.lit("prime").alias("flow"), "topic", "partition", "offset", "timestamp",
        "message_id", F.col("value_text").alias("text"))
    return r.unionByName(p)


def duplicate_message_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message ids carried by more than one record of a flow."""
    return V.duplicate_ids(_flow_messages(spark, tables_dir))


def first_delivery_per_message(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first-arriving record of each (topic, message id)."""
    return V.first_deliveries(_flow_messages(spark, tables_dir).drop("text", "flow"))


def offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing offset ranges inside each topic partition of the dumps."""
    return V.offset_gaps(read_feeds(spark, tables_dir))


def commit_regressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commits that moved a consumer group's position backwards."""
    return V.commit_regressions(read_table(spark, tables_dir, OFFSET_COMMITS))


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Committed position, end offset and unread records per group and partition."""
    return V.consumer_lag(read_feeds(spark, tables_dir), read_table(spark, tables_dir, SUBSCRIPTIONS),
                          read_table(spark, tables_dir, OFFSET_COMMITS))


def header_key_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record header keys per topic."""
    return V.header_keys(read_feeds(spark, tables_dir))


def invalid_utf8_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record keys and values whose bytes are not valid UTF-8."""
    return V.invalid_utf8(read_feeds(spark, tables_dir))


def oversized_records(spark: SparkSession, tables_dir: str, max_bytes: int = 1_048_576) -> DataFrame:
    """Records too large for a broker's default maximum message size."""
    return V.oversized(read_feeds(spark, tables_dir), max_bytes)


# Expected-result SQL (DuckDB dialect) for the jobs above, over the tables
# registered as views under their own names.  The tests run each one and
# compare it with the Spark job.

_BOTH_FEEDS = "(SELECT * FROM routing_feed UNION ALL SELECT * FROM dispensation_feed)"

DEDUPED_RECORDS_SQL = f"""
SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp", timestamp_type
FROM {_BOTH_FEEDS}
"""

SUBSCRIBED_ROUTING_RECORDS_SQL = f"""
SELECT DISTINCT topic, "partition", "offset", "timestamp", key, value
FROM {_BOTH_FEEDS}
WHERE topic IN (SELECT topic FROM subscriptions WHERE flow = 'routing')
"""

REDELIVERED_RECORDS_SQL = f"""
SELECT topic, "partition", "offset", count(*) AS copies,
       count(DISTINCT {{'k': key, 'v': value, 't': "timestamp", 'y': timestamp_type, 'h': headers}}) = 1
         AS identical
FROM {_BOTH_FEEDS}
GROUP BY topic, "partition", "offset"
HAVING count(*) >= 2
"""

OFFSET_GAPS_SQL = f"""
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM {_BOTH_FEEDS}),
n AS (SELECT *, lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS nxt FROM o)
SELECT topic, "partition", "offset" + 1 AS gap_start, nxt - 1 AS gap_end, nxt - "offset" - 1 AS size
FROM n WHERE nxt > "offset" + 1
"""

COMMIT_REGRESSIONS_SQL = """
WITH c AS (SELECT DISTINCT group_id, topic, "partition", committed_at, committed_offset FROM offset_commits),
l AS (SELECT *, lag(committed_offset) OVER (PARTITION BY group_id, topic, "partition"
                                            ORDER BY committed_at, committed_offset) AS previous_offset
      FROM c)
SELECT group_id, topic, "partition", committed_at, committed_offset, previous_offset,
       previous_offset - committed_offset AS reread
FROM l WHERE committed_offset < previous_offset
"""

CONSUMER_LAG_SQL = f"""
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM {_BOTH_FEEDS}),
s AS (SELECT DISTINCT topic, group_id FROM subscriptions),
r AS (SELECT group_id, topic, "partition", committed_offset,
             row_number() OVER (PARTITION BY group_id, topic, "partition"
                                ORDER BY committed_at DESC, committed_offset DESC) AS rn
      FROM offset_commits),
p AS (SELECT group_id, topic, "partition", committed_offset AS position FROM r WHERE rn = 1)
SELECT s.group_id, o.topic, o."partition", max(p.position) AS position, max(o."offset") + 1 AS end_offset,
       count(*) FILTER (WHERE p.position IS NULL OR o."offset" >= p.position) AS behind
FROM o JOIN s ON s.topic = o.topic
LEFT JOIN p ON p.group_id = s.group_id AND p.topic = o.topic AND p."partition" = o."partition"
GROUP BY s.group_id, o.topic, o."partition"
"""

HEADER_KEY_USAGE_SQL = f"""
WITH r AS (SELECT topic, "partition", "offset", any_value(headers) AS headers
           FROM {_BOTH_FEEDS} GROUP BY topic, "partition", "offset"),
e AS (SELECT topic, "partition", "offset", unnest(headers) AS h FROM r)
SELECT topic, h.key AS header_key, count(DISTINCT ("partition", "offset")) AS records,
       count(*) AS entries, count(*) FILTER (WHERE h.value IS NULL) AS null_values
FROM e GROUP BY topic, h.key
"""

OVERSIZED_RECORDS_SQL = f"""
SELECT DISTINCT topic, "partition", "offset", octet_length(value) AS value_bytes
FROM {_BOTH_FEEDS} WHERE octet_length(value) > 1048576
"""
