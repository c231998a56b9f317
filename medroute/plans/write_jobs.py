"""Jobs that write their outputs and return what reading them back gives.

Each job writes under a folder of the shared checkpoint location (see
:mod:`medroute.session`), or under ``path`` when one is given.  All writes
are idempotent appends, so rerunning a job on the same folder adds nothing.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medroute.functions.envelopes import is_envelope, legacy_envelope, recover_original
from medroute.operators import prime as P
from medroute.operators import routing as R
from medroute.operators import sinks as K
from medroute.plans import flows
from medroute.plans.prime_jobs import prime_output
from medroute.plans.routing_jobs import routed_feeds
from medroute.session import run_dir
from medroute.settings import FlowSettings
from medroute.sources.records import distinct_records
from medroute.sources.tables import DISPENSATION_FEED, ROUTING_FEED, read_table

KEPT = ("headers", "timestamp")


def _days(spark: SparkSession, tables_dir: str, feed: str) -> list[_dt.date]:
    return K.days_of(read_table(spark, tables_dir, feed))


def write_facility_destinations(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write routed records into one folder per destination; read them back."""
    path = path or run_dir(spark, "facility_destinations")
    routed = routed_feeds(spark, tables_dir, carry=KEPT).where(F.col("reason").isNull())
    K.write_destinations(routed, path, _days(spark, tables_dir, ROUTING_FEED))
    return K.read_destinations(spark, path)


def dead_letter_rows(spark: SparkSession, tables_dir: str, settings: FlowSettings = FlowSettings()) -> DataFrame:
    """Rejected routing records as dead-letter rows: envelope, reason, error."""
    classified, sub = flows.classified_routing(spark, tables_dir, settings)
    dlt = flows.dead_letter_topic(sub, settings)
    rejected = classified.where(F.col("reason").isNotNull())
    rows = rejected.select(
        F.col("topic").alias("source_topic"), "partition", "offset",
        F.lit(dlt).alias("topic"), F.lit(dlt).alias("key"),
        legacy_envelope(F.col("error"), F.col("value_text")).alias("value"),
        "reason", "error", *KEPT)
    return distinct_records(rows, keys=K.RECORD)


def write_dead_letter_table(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write rejected routing records as a dead-letter table; read it back."""
    path = path or run_dir(spark, "dead_letters")
    return _dead_letter_table(spark, tables_dir, path).drop("headers", "day")


def _dead_letter_table(spark: SparkSession, tables_dir: str, path: str) -> DataFrame:
    rows = dead_letter_rows(spark, tables_dir)
    K.write_records(rows, path, K.DEAD_LETTER_SCHEMA, _days(spark, tables_dir, ROUTING_FEED))
    return K.read_table(spark, path, K.DEAD_LETTER_SCHEMA)


def write_prime_table(spark: SparkSession, tables_dir: str, as_of: str | _dt.datetime | None = None,
                      path: str | None = None) -> DataFrame:
    """Append eligible dispensations to the prime table; read it back."""
    path = path or run_dir(spark, "prime")
    rows = prime_output(spark, tables_dir, as_of, carry=("source_topic", *KEPT))
    K.write_records(rows, path, K.PRIME_SCHEMA, _days(spark, tables_dir, DISPENSATION_FEED))
    return K.read_table(spark, path, K.PRIME_SCHEMA).select(*P.PRIME_COLUMNS)


def replay(dead_letters: DataFrame, dead_letter_topic: str, settings: FlowSettings = FlowSettings()) -> DataFrame:
    """Route the originals recovered from dead-letter rows again.

    The original text is the envelope without its frame; the four letters
    null in it stand for a null value.  Each result that is rejected again
    comes with its new error, which its new envelope holds, so it can be
    replayed in turn.  A row whose value isn't the envelope of its error
    stays as it is, so no text is lost.
    """
    framed = is_envelope(F.col("value"), F.col("error"))
    kept = [c for c in ("headers", "day") if c in dead_letters.columns]
    originals = dead_letters.where(framed).select(
        F.col("source_topic").alias("topic"), "partition", "offset",
        recover_original(F.col("value"), F.col("error")).alias("value_text"), *kept)
    out = R.route(R.classify(originals, settings), dead_letter_topic, with_error=True, carry=("headers", "day"))
    columns = [*R.ROUTED_COLUMNS, "error", *kept]
    return out.select(*columns).unionByName(dead_letters.where(~framed).select(*columns))


def replay_dead_letters(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the dead-letter table, route its originals again, write the new
    outcomes (destinations and dead letters) and return them."""
    path = path or run_dir(spark, "replay")
    dead = _dead_letter_table(spark, tables_dir, f"{path}/dead_letters")
    days = _days(spark, tables_dir, ROUTING_FEED)
    sub = flows.subscription(spark, tables_dir, "routing")
    outcomes = replay(dead, flows.dead_letter_topic(sub))
    K.write_destinations(outcomes.where(F.col("reason").isNull()), f"{path}/destinations", days)
    K.write_records(outcomes.where(F.col("reason").isNotNull()), f"{path}/dead_letters_again", K.DEAD_LETTER_SCHEMA, days)
    return outcomes.select(*R.ROUTED_COLUMNS)


def exactly_once_broker_delivery(spark: SparkSession, tables_dir: str, path: str | None = None,
                                 as_of: str | _dt.datetime | None = None) -> DataFrame:
    """Deliver routed, dead-letter and prime records once each.

    Every output record gets a deterministic delivery id (flow, input topic,
    partition, offset), sent along as a record header; the delivery table
    accepts each id once, so retried or rerun deliveries add nothing.
    Returns the delivered records read back.
    """
    path = path or run_dir(spark, "delivery")
    routed = routed_feeds(spark, tables_dir, carry=KEPT).withColumn("delivery_id", K.delivery_id("routing"))
    prime = prime_output(spark, tables_dir, as_of, carry=("source_topic", *KEPT)).withColumn(
        "delivery_id", K.delivery_id("prime"))
    cols = ["delivery_id", "topic", "key", "value", *KEPT]
    outputs = K.with_delivery_header(routed.select(*cols).unionByName(prime.select(*cols)))
    K.deliver_once(outputs, path, sorted({*_days(spark, tables_dir, ROUTING_FEED), *_days(spark, tables_dir, DISPENSATION_FEED)}))
    return K.read_table(spark, path, K.DELIVERY_SCHEMA).drop("day")
