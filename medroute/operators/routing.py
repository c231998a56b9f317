"""The routing flow: classify each message, then route it to its facility
destination or to the dead-letter topic.

Classification is one ``when`` chain over columns of the same row, so
routing is a narrow transformation: no shuffle, one output per input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medroute import settings as S
from medroute.functions.codes import clean_code, destination, valid_topic_name
from medroute.functions.envelopes import json_envelope, legacy_envelope
from medroute.functions.text import blank
from medroute.operators.headers import with_headers

CLASSIFIED_COLUMNS = [
    "topic", "partition", "offset", "message_id", "raw_code", "clean_code",
    "destination", "reason", "error",
]
ROUTED_COLUMNS = ["source_topic", "partition", "offset", "topic", "key", "value", "reason"]


def routing_reason(parse_ok: Column, has_header: Column, is_blank: Column, raw: Column,
                   clean: Column, dest_ok: Column) -> Column:
    """The first routing check a message fails, or null when it is routed."""
    return (
        F.when(is_blank, "empty_message")
        .when(~parse_ok, "parse_error")
        .when(~has_header, "missing_header")
        .when(blank(raw), "missing_code")
        .when(clean.isNull(), "invalid_code")
        .when(~dest_ok, "invalid_topic")
    )


def routing_error(reason: Column, raw: Column, dest: Column) -> Column:
    """The error text that goes with a reason; null when routed."""
    return (
        F.when(reason == "empty_message", S.ERROR_EMPTY)
        .when(reason == "parse_error", S.ERROR_PARSE)
        .when(reason == "missing_header", S.ERROR_MISSING_HEADER)
        .when(reason == "missing_code", S.ERROR_MISSING_CODE)
        .when(reason == "invalid_code", F.concat(F.lit(S.ERROR_INVALID_CODE_PREFIX), raw))
        .when(reason == "invalid_topic", F.concat(F.lit(S.ERROR_INVALID_TOPIC_PREFIX), dest))
    )


def classify(records: DataFrame, settings: S.FlowSettings = S.FlowSettings(),
             text: str = "value_text") -> DataFrame:
    """Add the routing outcome to decoded records.

    Adds the header columns of :func:`with_headers` and ``raw_code``,
    ``clean_code``, ``destination``, ``reason`` and ``error``, each filled as
    far as the checks got.  Every row gets exactly one outcome and no text
    can raise: the expressions are null-safe and ANSI-safe.
    """
    h = with_headers(records, text)
    raw = F.when(F.col("has_header"), F.col("hmis_code"))
    clean = F.when(~blank(raw), clean_code(raw))
    dest = destination(clean, settings.template)
    h = h.withColumns({"raw_code": raw, "clean_code": clean, "destination": dest})
    reason = routing_reason(
        F.col("parse_ok"), F.col("has_header"), F.col("is_blank"), F.col("raw_code"),
        F.col("clean_code"), valid_topic_name(F.col("destination"), settings.max_topic_length),
    )
    h = h.withColumn("reason", reason)
    return h.withColumn("error", routing_error(F.col("reason"), F.col("raw_code"), F.col("destination")))


def classified_view(classified: DataFrame) -> DataFrame:
    return classified.select(*CLASSIFIED_COLUMNS)


def route(classified: DataFrame, dead_letter_topic: str, text: str = "value_text",
          json_envelopes: bool = False, with_error: bool = False,
          carry: tuple[str, ...] = ("headers", "timestamp")) -> DataFrame:
    """The output record of each classified message.

    Routed: topic and key are the destination, value is the text unchanged.
    Rejected: topic and key are the dead-letter topic and value is the
    envelope.  The input key is discarded.  The columns of ``carry``
    are kept when present so sinks can use them, and ``with_error``
    adds the error that the envelope holds.
    """
    routed = F.col("reason").isNull()
    out_topic = F.when(routed, F.col("destination")).otherwise(F.lit(dead_letter_topic))
    envelope = (json_envelope if json_envelopes else legacy_envelope)(F.col("error"), F.col(text))
    value = F.when(routed, F.col(text)).otherwise(envelope)
    cols = [
        F.col("topic").alias("source_topic"), "partition", "offset",
        out_topic.alias("topic"), out_topic.alias("key"), value.alias("value"), "reason",
    ]
    cols += [c for c in carry if c in classified.columns]
    if with_error:
        cols.append("error")
    return classified.select(*cols)


def dead_letters(classified: DataFrame, dead_letter_topic: str, text: str = "value_text") -> DataFrame:
    """Rejected messages with their reason, error and envelope."""
    rejected = classified.where(F.col("reason").isNotNull())
    return rejected.select(
        "topic", "partition", "offset", F.lit(dead_letter_topic).alias("dead_letter_topic"),
        "reason", "error", legacy_envelope(F.col("error"), F.col(text)).alias("envelope"),
    )


def json_dead_letters(classified: DataFrame, text: str = "value_text") -> DataFrame:
    """Rejected messages with an always-valid JSON envelope."""
    rejected = classified.where(F.col("reason").isNotNull())
    return rejected.select(
        "topic", "partition", "offset", "reason",
        json_envelope(F.col("error"), F.col(text)).alias("envelope_json"),
    )


def rekey(classified: DataFrame, text: str = "value_text") -> DataFrame:
    """Routed messages in output form: the destination as topic and key, the
    original text unchanged as value."""
    routed = classified.where(F.col("reason").isNull())
    return routed.select(
        F.col("topic").alias("source_topic"), "partition", "offset",
        F.col("destination").alias("topic"), F.col("destination").alias("key"),
        F.col(text).alias("value"),
    )
