"""The prime flow: copy fresh dispensations that name a medication, unchanged,
to the prime topic; drop the rest without dead letters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medroute.functions.text import blank
from medroute.operators.dispensations import with_message_time

CLASSIFIED_COLUMNS = ["partition", "offset", "message_id", "message_time", "reason"]
PRIME_COLUMNS = ["partition", "offset", "topic", "key", "value"]


def medication_reason(drugs: Column) -> Column:
    """Scan the drug list in order up to the first element that is null or
    names a medication: a null element gives 'null_drug', a named one passes
    (null), and a scan that finds neither gives 'no_medication'."""
    stops = F.filter(drugs, lambda d: d.isNull() | ~blank(d["medication_id"]))
    return (
        F.when(F.size(stops) == 0, "no_medication")
        .when(F.get(stops, 0).isNull(), "null_drug")
    )


def prime_reason(stale: Column) -> Column:
    """The first prime check a parsed dispensation fails; null when eligible.

    ``stale`` is the freshness test for the row's ``message_time``.
    """
    drugs = F.col("drugs")
    return (
        F.when(~F.col("parse_ok"), "parse_error")
        .when(~F.col("has_header"), "missing_header")
        .when(blank(F.col("msh_timestamp")), "missing_timestamp")
        .when(F.col("message_time").isNull(), "invalid_timestamp")
        .when(stale, "stale")
        .when(F.coalesce(F.size(drugs), F.lit(0)) <= 0, "no_drugs")
        .otherwise(medication_reason(drugs))
    )


def stale_against(as_of: Column, max_age_hours: int = 24) -> Column:
    """Older than ``as_of`` minus the age limit; the boundary and future
    times pass."""
    limit = F.timestamp_add("HOUR", F.lit(-max_age_hours), as_of)
    return F.col("message_time") < limit


def classify(parsed: DataFrame, as_of: Column, max_age_hours: int = 24) -> DataFrame:
    """Add ``message_time`` and ``reason`` to parsed dispensations.

    ``as_of`` is a zone-less clock column: a literal for a run, or a
    per-record column (such as the arrival time) for backfills.
    """
    timed = with_message_time(parsed)
    return timed.withColumn("reason", prime_reason(stale_against(as_of, max_age_hours)))


def eligible(classified: DataFrame, prime_topic: str, text: str = "value_text") -> DataFrame:
    """Eligible dispensations as prime records: key and value unchanged.
    ``source_topic`` names the input topic; ``headers`` and ``timestamp`` are
    carried along when present."""
    rows = classified.where(F.col("reason").isNull())
    cols = ["partition", "offset", F.lit(prime_topic).alias("topic"),
            F.col("key_text").alias("key"), F.col(text).alias("value")]
    cols.append(F.col("topic").alias("source_topic"))
    cols += [c for c in ("headers", "timestamp") if c in classified.columns]
    return rows.select(*cols)
