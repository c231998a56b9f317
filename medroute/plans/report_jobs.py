"""Routing-traffic reports over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medroute.functions import times
from medroute.functions.text import blank
from medroute.operators import reports as RP
from medroute.operators.change_points import rate_periods
from medroute.operators.code_neighbours import mistyped_codes
from medroute.operators.headers import with_headers
from medroute.plans import flows
from medroute.session import saved
from medroute.sources.records import distinct_records


def _classified(spark: SparkSession, tables_dir: str, *extra) -> DataFrame:
    """One row per distinct routing record with its outcome and timestamp."""
    classified, _ = flows.classified_routing(spark, tables_dir)
    cols = ["topic", "partition", "offset", "timestamp", "destination", "raw_code", "reason", *extra]
    return distinct_records(classified.select(*cols))


def _routed(spark: SparkSession, tables_dir: str, *extra) -> DataFrame:
    return RP.routed(_classified(spark, tables_dir, *extra))


def destination_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every facility destination with volume, first and last arrival."""
    return RP.destination_catalog(_routed(spark, tables_dir))


def destination_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Destinations ranked by routed volume and share."""
    return RP.destination_skew(_routed(spark, tables_dir))


def dfz_twin_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routed volume per destination from each base feed and its twin."""
    return RP.twin_comparison(_routed(spark, tables_dir))


def facility_daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routed messages per destination, feed and UTC day of arrival."""
    return RP.daily_volume(_routed(spark, tables_dir))


def facility_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Destinations receiving their first routed message, per day."""
    return RP.first_seen(_routed(spark, tables_dir))


def feed_hourly_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, rejects and bytes per routed feed and UTC hour."""
    classified, _ = flows.classified_routing(spark, tables_dir)
    rows = distinct_records(classified.select(
        "topic", "partition", "offset", "timestamp", "reason",
        F.octet_length("value").alias("value_bytes")))
    return RP.hourly_health(rows)


def sender_application_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routing messages by feed, sending application and message type."""
    classified, _ = flows.classified_routing(spark, tables_dir)
    rows = distinct_records(classified.select(
        "topic", "partition", "offset", "has_header", "sending_application", "message_type", "reason"))
    return RP.sender_mix(rows)


def code_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Destinations that several distinct raw facility codes collapse into."""
    return RP.code_collisions(_routed(spark, tables_dir))


def arrival_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50/p90/p99 of header-to-arrival lag per routed feed."""
    recs, _ = flows.routing_records(spark, tables_dir)
    h = with_headers(recs).where(F.col("has_header") & ~blank(F.col("msh_timestamp")))
    timed = times.with_lenient_time(h, "msh_timestamp", "_mt")
    lags = distinct_records(timed.select(
        "topic", "partition", "offset",
        times.lag_seconds(F.col("timestamp"), F.col("_mt")).alias("lag"))).where(F.col("lag").isNotNull())
    return RP.lag_quantiles(lags.withColumnRenamed("topic", "source_topic"))


def hot_destination_detection(spark: SparkSession, tables_dir: str, min_share: float = 0.05) -> DataFrame:
    """Destinations that take at least ``min_share`` of routed traffic."""
    return RP.hot_destinations(_routed(spark, tables_dir), min_share)


def sample_messages_per_destination(spark: SparkSession, tables_dir: str, k: int = 5, seed: int = 0) -> DataFrame:
    """A seeded random sample of up to ``k`` routed messages per destination."""
    classified, _ = flows.classified_routing(spark, tables_dir)
    rows = RP.routed(classified).select(
        "topic", "partition", "offset", "destination", F.col("value_text").alias("value"))
    return RP.sample_per_destination(rows, k, seed)


def facility_volume_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facility-days whose routed volume departs from the facility's history."""
    return RP.volume_anomalies(RP.daily_volume(_routed(spark, tables_dir)))


def dead_letter_reason_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected routing records per UTC day, feed and reason."""
    return RP.reject_trend(_classified(spark, tables_dir))


def reject_rate_periods(spark: SparkSession, tables_dir: str, penalty: float = 10.0) -> DataFrame:
    """The stretches of days in which each feed's reject rate was steady.

    A higher ``penalty`` reports only stronger changes.
    """
    daily = _classified(spark, tables_dir).groupBy(
        F.col("topic").alias("source_topic"), times.utc_date(F.col("timestamp")).alias("day")).agg(
        F.count("*").alias("records"), F.count("reason").alias("rejected"))
    return rate_periods(daily, "source_topic", penalty)


def mistyped_facility_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facility codes one typing error away from a busier one."""
    routed = _routed(spark, tables_dir, "clean_code")
    codes = routed.groupBy(F.col("clean_code").alias("code")).agg(F.count("*").alias("records"))
    return mistyped_codes(saved(codes, "facility_codes"))
