"""Shared inputs of the jobs: the records each flow reads, decoded, parsed
and classified.

Nothing here de-duplicates: parsing and classifying are per-record, copies
of a record classify alike, so jobs project to the columns they need and
de-duplicate last, keeping the shuffle narrow.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medroute.functions.times import as_of_literal, utc_wall_clock
from medroute.operators import prime, routing
from medroute.operators.dispensations import with_dispensation
from medroute.settings import FlowSettings
from medroute.sources.records import (
    Subscription,
    decode_records,
    read_subscription,
    select_subscribed,
)
from medroute.sources.tables import DISPENSATION_FEED, ROUTING_FEED, SUBSCRIPTIONS, read_feed, read_table, spread


def subscription(spark: SparkSession, tables_dir: str, flow: str) -> Subscription:
    """One flow's subscription as the table has it now."""
    return read_subscription(read_table(spark, tables_dir, SUBSCRIPTIONS), flow)


def routing_records(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, Subscription]:
    """Decoded records of the routing subscriptions (copies not removed)."""
    sub = subscription(spark, tables_dir, "routing")
    raw = select_subscribed(read_table(spark, tables_dir, ROUTING_FEED), sub.topics)
    return decode_records(spread(raw)), sub


def classified_routing(spark: SparkSession, tables_dir: str,
                       settings: FlowSettings = FlowSettings()) -> tuple[DataFrame, Subscription]:
    recs, sub = routing_records(spark, tables_dir)
    return routing.classify(recs, settings), sub


def dead_letter_topic(sub: Subscription, settings: FlowSettings = FlowSettings()) -> str:
    return sub.dead_letter_topic or settings.dead_letter_topic


def prime_topic(sub: Subscription, settings: FlowSettings = FlowSettings()) -> str:
    return sub.output_topic or settings.prime_topic


def prime_records(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, Subscription]:
    """Decoded records of the prime subscription (copies not removed)."""
    sub = subscription(spark, tables_dir, "prime")
    raw = select_subscribed(read_table(spark, tables_dir, DISPENSATION_FEED), sub.topics)
    return decode_records(spread(raw)), sub


def all_dispensation_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every decoded record of the dispensation dump, whatever its topic."""
    return decode_records(read_feed(spark, tables_dir, DISPENSATION_FEED))


def parsed_dispensations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_dispensation(all_dispensation_records(spark, tables_dir))


def classified_prime(parsed: DataFrame, as_of: str | _dt.datetime | None,
                     settings: FlowSettings = FlowSettings()) -> DataFrame:
    return prime.classify(parsed, as_of_literal(as_of), settings.prime_max_age_hours)


def arrival_clock() -> F.Column:
    """Each record's own arrival time as a zone-less UTC clock."""
    return utc_wall_clock(F.col("timestamp"))
