"""Routing jobs over a folder of tables.

Each job takes ``(spark, tables_dir)``, reads ``routing_feed`` and
``subscriptions`` (and for some ``dispensation_feed``) from that folder and
returns a DataFrame; nothing is collected except the small subscriptions
table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medroute.functions.codes import clean_code, destination, valid_topic_name
from medroute.functions.text import blank, preview
from medroute.operators import headers as H
from medroute.operators import routing as R
from medroute.plans import flows
from medroute.settings import FlowSettings
from medroute.sources.records import decode_records, distinct_records, select_subscribed
from medroute.sources.tables import SUBSCRIPTIONS, read_feeds, read_table


def decode_feed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of both dumps once, with key and value decoded as UTF-8."""
    recs = decode_records(read_feeds(spark, tables_dir))
    return distinct_records(
        recs.select("topic", "partition", "offset", "timestamp", "key_text", "value_text",
                    "is_valid_utf8")
    )


def dedupe_feed_redeliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both dumps reduced to one row per record position; retries at new
    offsets stay."""
    raw = read_feeds(spark, tables_dir)
    return distinct_records(
        raw.select("key", "value", "topic", "partition", "offset", "timestamp", "timestamp_type")
    )


def select_subscribed_feeds(spark: SparkSession, tables_dir: str, flow: str = "routing") -> DataFrame:
    """The distinct records of the topics one flow subscribes to."""
    sub = flows.subscription(spark, tables_dir, flow)
    raw = select_subscribed(read_feeds(spark, tables_dir), sub.topics)
    return distinct_records(raw.select("topic", "partition", "offset", "timestamp", "key", "value"))


def parse_routing_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strict header parse of every routing record."""
    recs, _ = flows.routing_records(spark, tables_dir)
    return distinct_records(H.parse_headers(recs))


def routing_extra_properties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level properties other than ``msh`` of routing messages that bind
    as objects."""
    recs, _ = flows.routing_records(spark, tables_dir)
    props = H.extra_properties(H.with_headers(recs))
    return distinct_records(props.select("topic", "partition", "offset", "props"))


def sanitize_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw facility code with its cleaned form and the number
    of routing records that carry it."""
    recs, _ = flows.routing_records(spark, tables_dir)
    h = H.with_headers(recs).where(F.col("has_header") & ~blank(F.col("hmis_code")))
    per_record = distinct_records(h.select("topic", "partition", "offset", "hmis_code"))
    counts = per_record.groupBy(F.col("hmis_code").alias("raw_code")).agg(
        F.count(F.lit(1)).alias("message_count")
    )
    return counts.select("raw_code", clean_code(F.col("raw_code")).alias("clean_code"), "message_count")


def topic_names(spark: SparkSession, tables_dir: str, settings: FlowSettings = FlowSettings()) -> DataFrame:
    """Destination name and legality for each distinct cleaned code."""
    codes = sanitize_codes(spark, tables_dir).where(F.col("clean_code").isNotNull())
    names = codes.select("clean_code").distinct()
    dest = destination(F.col("clean_code"), settings.template)
    return names.select(
        "clean_code", dest.alias("destination"), F.length(dest).alias("length"),
        valid_topic_name(dest, settings.max_topic_length).alias("is_valid"),
    )


def validate_names(spark: SparkSession, tables_dir: str, settings: FlowSettings = FlowSettings()) -> DataFrame:
    """Every topic name the jobs read or write, by role, with its legality."""
    subs = read_table(spark, tables_dir, SUBSCRIPTIONS)
    roles = subs.select(F.explode(F.array(
        F.struct(F.col("topic").alias("name"), F.lit("input").alias("role")),
        F.struct(F.col("output_topic").alias("name"), F.lit("output").alias("role")),
        F.struct(F.col("dead_letter_topic").alias("name"), F.lit("dead_letter").alias("role")),
    )).alias("r")).select("r.name", "r.role").where(F.col("name").isNotNull())
    dests = topic_names(spark, tables_dir, settings).select(
        F.col("destination").alias("name"), F.lit("destination").alias("role"))
    names = roles.unionByName(dests).distinct()
    return names.withColumn("is_valid", valid_topic_name(F.col("name"), settings.max_topic_length))


def classify_routing_records(spark: SparkSession, tables_dir: str,
                             settings: FlowSettings = FlowSettings()) -> DataFrame:
    """The first routing check each record fails, with its code, cleaned code
    and destination."""
    classified, _ = flows.classified_routing(spark, tables_dir, settings)
    return distinct_records(R.classified_view(classified))


def routed_feeds(spark: SparkSession, tables_dir: str, settings: FlowSettings = FlowSettings(),
                 carry: tuple[str, ...] = ()) -> DataFrame:
    """Every routing record's single output: its facility destination with
    the text unchanged, or the dead-letter topic with an envelope.  ``carry``
    names columns to keep besides: ``headers``, ``timestamp``."""
    classified, sub = flows.classified_routing(spark, tables_dir, settings)
    out = R.route(classified, flows.dead_letter_topic(sub, settings))
    cols = [*R.ROUTED_COLUMNS, *carry]
    return distinct_records(out.select(*cols), keys=("source_topic", "partition", "offset"))


def route_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route the six feeds with the default destination template."""
    return routed_feeds(spark, tables_dir)


def route_with_template(spark: SparkSession, tables_dir: str, template: str = "h-{code}_m-PR") -> DataFrame:
    """Route the six feeds with a configurable destination template."""
    return routed_feeds(spark, tables_dir, FlowSettings(template=template))


def dead_letter_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected routing records wrapped in the byte-compatible envelope."""
    classified, sub = flows.classified_routing(spark, tables_dir)
    return distinct_records(R.dead_letters(classified, flows.dead_letter_topic(sub)))


def json_dead_letter_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected routing records wrapped in an always-valid JSON envelope."""
    classified, _ = flows.classified_routing(spark, tables_dir)
    return distinct_records(R.json_dead_letters(classified))


def rekey_by_destination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routed records in output form: destination as topic and key."""
    classified, _ = flows.classified_routing(spark, tables_dir)
    return distinct_records(R.rekey(classified), keys=("source_topic", "partition", "offset"))


def audit_sanitized_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routing messages whose facility code was changed by cleaning."""
    classified, _ = flows.classified_routing(spark, tables_dir)
    changed = classified.where(
        F.col("clean_code").isNotNull() & (F.col("clean_code") != F.col("raw_code"))
    )
    return distinct_records(
        changed.select("topic", "partition", "offset", "message_id", "raw_code", "clean_code")
    )


def audit_routing_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected routing records with reason, error, message id and, for
    unparseable text, a 200-character preview."""
    classified, _ = flows.classified_routing(spark, tables_dir)
    rejected = classified.where(F.col("reason").isNotNull())
    pv = F.when(F.col("reason") == "parse_error", preview(F.col("value_text")))
    return distinct_records(
        rejected.select("topic", "partition", "offset", "message_id", "reason", "error",
                        pv.alias("preview"))
    )


def routing_outcome_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routing records per input topic and outcome."""
    classified, _ = flows.classified_routing(spark, tables_dir)
    outcome = F.coalesce(F.col("reason"), F.lit("routed"))
    per_record = distinct_records(
        classified.select("topic", "partition", "offset", outcome.alias("outcome"))
    )
    return per_record.groupBy(F.col("topic").alias("source_topic"), "outcome").agg(
        F.count(F.lit(1)).alias("records")
    )
