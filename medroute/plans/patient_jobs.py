"""Patient, clinician and medication jobs over a folder of tables."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medroute.functions import times
from medroute.functions.text import blank
from medroute.operators import patient_days as PD
from medroute.operators import patients as PT
from medroute.operators.dispensations import with_message_time
from medroute.operators.headers import extra_properties, with_headers
from medroute.plans import flows
from medroute.session import checkpoint_dir, run_dir
from medroute.sources.records import distinct_records
from medroute.sources.tables import DISPENSATION_FEED, read_table


def _dispensations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bound dispensations with a header, one per message id."""
    parsed = with_message_time(flows.parsed_dispensations(spark, tables_dir))
    return PT.first_dispensations(parsed)


def distinct_patients_per_facility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct patients and ART numbers per facility."""
    return PT.patients_per_facility(_dispensations(spark, tables_dir))


def approx_distinct_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct patients per facility, in fixed memory."""
    return PT.approx_patients_per_facility(_dispensations(spark, tables_dir))


def latest_dispensation_per_patient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each patient's most recent dispensation."""
    return PT.latest_per_patient(_dispensations(spark, tables_dir))


def dispensation_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days between consecutive dispensations of each patient."""
    return PT.intervals(_dispensations(spark, tables_dir))


def patient_facility_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dispensations at a different facility than the patient's previous one."""
    return PT.facility_moves(_dispensations(spark, tables_dir))


def overdue_next_visits(spark: SparkSession, tables_dir: str,
                        as_of_date: str | _dt.date | None = None) -> DataFrame:
    """Patients whose latest dispensation set a next visit that has passed."""
    if as_of_date is None:
        as_of_date = _dt.datetime.now(_dt.timezone.utc).date()
    day = F.lit(str(as_of_date)).cast("date")
    return PT.overdue(PT.latest_per_patient(_dispensations(spark, tables_dir)), day)


def _recorded_days(spark: SparkSession, tables_dir: str) -> tuple[_dt.date | None, _dt.date | None]:
    """The UTC dates of the first and the last dispensation record."""
    day = times.utc_date(F.col("timestamp"))
    return tuple(read_table(spark, tables_dir, DISPENSATION_FEED).agg(F.min(day), F.max(day)).first())


def patients_on_treatment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per facility and day, the patients whose supply from there still lasts."""
    first, last = _recorded_days(spark, tables_dir)
    return PD.patients_on_treatment(_dispensations(spark, tables_dir), first or _dt.date.max, last or _dt.date.min)


def store_daily_patients(spark: SparkSession, tables_dir: str, store: str) -> None:
    """Add the patients of all dispensations in ``tables_dir`` to the daily summaries in the folder ``store``.

    Messages that come late add to the summary of their day, and those that
    were added before change nothing.
    """
    parsed = with_message_time(flows.parsed_dispensations(spark, tables_dir))
    PD.patient_sketches(parsed).write.mode("append").parquet(store)


def patients_in_period(spark: SparkSession, tables_dir: str, periods: Sequence[tuple[_dt.date, _dt.date]] | None = None,
                       store: str | None = None) -> DataFrame:
    """About how many different patients each facility served in each period.

    ``periods`` are pairs of a first and a last day; by default the seven days
    up to each day of the dispensation feed.  With a ``store`` that
    :func:`store_daily_patients` has filled, only its summaries are read;
    without one, the summaries are made first.
    """
    if periods is None:
        first, last = _recorded_days(spark, tables_dir)
        days = [] if first is None else [first + _dt.timedelta(days=i) for i in range((last - first).days + 1)]
        periods = [(day - _dt.timedelta(days=6), day) for day in days]
    if store is None:
        store = run_dir(spark, "daily_patients")
        store_daily_patients(spark, tables_dir, store)
    sketches = spark.read.schema(PD.SKETCH_SCHEMA).parquet(store)
    return PD.patients_served(sketches, spark.createDataFrame(list(periods), "first_day date, last_day date"))


def clinician_dispensing_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dispensations, patients and drug lines per facility and clinician."""
    return PT.clinician_counts(_dispensations(spark, tables_dir))


def medication_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dispensed quantity and drug lines per facility, medication and day."""
    return PT.daily_totals(PT.medication_lines(_dispensations(spark, tables_dir)))


def top_medications_per_facility(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Each facility's most dispensed medications over the whole period."""
    return PT.top_medications(PT.medication_lines(_dispensations(spark, tables_dir)), k)


def medication_demand_forecast(spark: SparkSession, tables_dir: str, horizon_weeks: int = 4) -> DataFrame:
    """Weekly quantity forecast per facility and medication."""
    return PT.weekly_forecast(PT.medication_lines(_dispensations(spark, tables_dir)), horizon_weeks)


def arrival_lag_by_facility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header-to-arrival lag of dispensations per facility."""
    parsed = with_message_time(flows.parsed_dispensations(spark, tables_dir))
    timed = distinct_records(
        parsed.select("topic", "partition", "offset", "timestamp", "message_time", "msh_hmis_code"))
    return PT.arrival_lags(timed)


def patient_identity_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One person id per patient guid, linking guids that share ART numbers."""
    parsed = flows.parsed_dispensations(spark, tables_dir).where(F.col("parse_ok"))
    disp = parsed.select(F.col("patient_guid").alias("guid"), F.col("art_number").alias("art"))
    recs, _ = flows.routing_records(spark, tables_dir)
    profiles = recs.where(F.regexp_replace("topic", "^dfz-", "") == "patient-profiles")
    props = extra_properties(with_headers(profiles))
    prof = props.select(F.col("props")["patientGuid"].alias("guid"), F.col("props")["artNumber"].alias("art"))
    checkpoint_dir(spark)
    pairs = disp.unionByName(prof).where(~blank(F.col("guid"))).distinct().checkpoint()
    guids = pairs.select("guid")
    edges = pairs.where(~blank(F.col("art")))
    return PT.identity_links(spark, guids, edges)
