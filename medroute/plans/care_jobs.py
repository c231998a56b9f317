"""Jobs that follow prescriptions, profiles and supplies over a folder of tables."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medroute.operators import care
from medroute.operators.dispensations import with_message_time
from medroute.operators.headers import with_headers
from medroute.operators.patients import first_dispensations
from medroute.plans import flows
from medroute.plans.patient_jobs import patient_identity_links
from medroute.settings import TWIN_PREFIX
from medroute.sources.records import distinct_records


def _feed_headers(spark: SparkSession, tables_dir: str, feed: str) -> DataFrame:
    """Parsed messages of one subscribed feed and its twin."""
    records, _ = flows.routing_records(spark, tables_dir)
    return with_headers(records.where(F.col("topic").isin(feed, TWIN_PREFIX + feed)))


def reconcile_prescriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prescriptions never filled, and dispensations without a known prescription."""
    prescriptions = care.prescription_messages(_feed_headers(spark, tables_dir, "prescriptions"))
    dispensed = with_message_time(flows.parsed_dispensations(spark, tables_dir).where(F.col("parse_ok") & F.col("has_header")))
    return care.reconcile(prescriptions, dispensed)


def patient_profile_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each patient's profile with the time it was valid."""
    return care.profile_versions(_feed_headers(spark, tables_dir, "patient-profiles"))


def dispensations_with_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every dispensation with the patient details that were valid at its time."""
    disp = first_dispensations(with_message_time(flows.parsed_dispensations(spark, tables_dir)))
    return care.with_profiles(disp, patient_profile_history(spark, tables_dir))


def overlapping_supplies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People who collected a medication again elsewhere while a supply still lasted."""
    disp = first_dispensations(with_message_time(flows.parsed_dispensations(spark, tables_dir)))
    return care.overlapping_supplies(disp, patient_identity_links(spark, tables_dir))


def pseudonymised_dispensations(spark: SparkSession, tables_dir: str, secret: str | None = None) -> DataFrame:
    """All dispensations without patient or staff identities.

    The same ``secret`` gives the same refs in every run.  Without one a new
    secret is drawn, and the refs can't be matched with any other run's.
    """
    parsed = with_message_time(flows.parsed_dispensations(spark, tables_dir))
    return distinct_records(care.pseudonymised(parsed, secret or secrets.token_hex(32)), keys=("partition", "offset"))
