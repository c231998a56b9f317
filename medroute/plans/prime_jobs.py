"""Prime-flow and dispensation-parsing jobs over a folder of tables.

``as_of`` is a zone-less UTC clock time (text 'yyyy-MM-dd HH:mm:ss' or a
naive datetime); ``None`` means the moment the job is planned.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medroute.functions.codes import clean_code
from medroute.operators import dispensations as D
from medroute.operators import prime as P
from medroute.plans import flows
from medroute.settings import FlowSettings
from medroute.sources.records import distinct_records

AsOf = str | _dt.datetime | None
PRIME_KEY = ("partition", "offset")


def parse_dispensation_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, strictly bound dispensations, one row per record."""
    parsed = flows.parsed_dispensations(spark, tables_dir)
    return distinct_records(parsed.select(*D.PARSED_COLUMNS), keys=PRIME_KEY)


def explode_drugs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per drug element of bound dispensations, with its position."""
    lines = D.drug_lines(flows.parsed_dispensations(spark, tables_dir))
    return distinct_records(lines, keys=("partition", "offset", "position"))


def parse_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header times of dispensations, read leniently as zone-less times."""
    times = D.message_times(flows.parsed_dispensations(spark, tables_dir))
    return distinct_records(times, keys=PRIME_KEY)


def lenient_time_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header times accepted only through trimming, clamping or 24:00."""
    adjusted = D.lenient_times(flows.parsed_dispensations(spark, tables_dir))
    return distinct_records(adjusted, keys=PRIME_KEY)


def quantity_coercion_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drug number fields accepted only after coercion from text or fractions."""
    audit = D.coercions(flows.parsed_dispensations(spark, tables_dir))
    return distinct_records(audit, keys=("partition", "offset", "position", "field"))


def classified(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Every dispensation record with its prime reason at ``as_of`` (copies
    not removed)."""
    return flows.classified_prime(flows.parsed_dispensations(spark, tables_dir), as_of)


def classify_prime(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """The first prime check each dispensation fails at ``as_of``."""
    return distinct_records(classified(spark, tables_dir, as_of).select(*P.CLASSIFIED_COLUMNS),
                            keys=PRIME_KEY)


def prime_output(spark: SparkSession, tables_dir: str, as_of: AsOf = None,
                 settings: FlowSettings = FlowSettings(), carry: tuple[str, ...] = ()) -> DataFrame:
    """Eligible dispensations of the prime subscription, key and value
    unchanged, addressed to the prime topic.  ``carry`` names columns to keep
    besides: ``source_topic``, ``headers``, ``timestamp``."""
    recs, sub = flows.prime_records(spark, tables_dir)
    parsed = D.with_dispensation(recs)
    cls = flows.classified_prime(parsed, as_of, settings)
    out = P.eligible(cls, flows.prime_topic(sub, settings))
    cols = [*P.PRIME_COLUMNS, *carry]
    return distinct_records(out.select(*cols), keys=PRIME_KEY)


def prime_dispensations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prime records at the moment the job is planned."""
    return prime_output(spark, tables_dir)


def prime_at_arrival(spark: SparkSession, tables_dir: str, settings: FlowSettings = FlowSettings()) -> DataFrame:
    """Prime records judged against each record's own arrival time: a
    repeatable backfill of what the live filter kept."""
    recs, sub = flows.prime_records(spark, tables_dir)
    cls = P.classify(D.with_dispensation(recs), flows.arrival_clock(), settings.prime_max_age_hours)
    out = P.eligible(cls, flows.prime_topic(sub, settings))
    return distinct_records(out.select(*P.PRIME_COLUMNS), keys=PRIME_KEY)


def audit_prime_skips(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Dispensations the prime filter drops at ``as_of``, with the reason."""
    skipped = classified(spark, tables_dir, as_of).where(F.col("reason").isNotNull())
    return distinct_records(skipped.select(*P.CLASSIFIED_COLUMNS), keys=PRIME_KEY)


def prime_outcome_counts(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Dispensation records per prime outcome at ``as_of``."""
    outcome = F.coalesce(F.col("reason"), F.lit("eligible")).alias("outcome")
    per_record = distinct_records(
        classified(spark, tables_dir, as_of).select("partition", "offset", outcome), keys=PRIME_KEY)
    return per_record.groupBy("outcome").agg(F.count(F.lit(1)).alias("records"))


def prime_skips_by_facility(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Dropped dispensations per cleaned facility code and reason."""
    skipped = classified(spark, tables_dir, as_of).where(F.col("reason").isNotNull())
    per_record = distinct_records(
        skipped.select("partition", "offset", clean_code(F.col("msh_hmis_code")).alias("facility"),
                       "reason"), keys=PRIME_KEY)
    return per_record.groupBy("facility", "reason").agg(F.count(F.lit(1)).alias("records"))
