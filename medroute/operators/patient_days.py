"""Patients per facility and day: how many were served in a period, and how many have a supply."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from medroute.functions.codes import clean_code
from medroute.functions.text import blank
from medroute.operators.patients import strict_date

SKETCH_SCHEMA = "facility string, day date, patients binary"
LOG2_BUCKETS = 14  # an error of about 0.8%, so that 5% is beyond six standard deviations


def patient_sketches(parsed: DataFrame) -> DataFrame:
    """A HyperLogLog sketch of the patients served, per facility and day of the header time.

    Input: parsed dispensations with ``message_time``.  Sketches of a day can be
    merged in any order, and a patient who is added again changes nothing.
    """
    served = parsed.where(F.col("parse_ok") & F.col("has_header") & ~blank(F.col("patient_guid")) & F.col("message_time").isNotNull())
    return served.groupBy(clean_code(F.col("msh_hmis_code")).alias("facility"), F.to_date("message_time").alias("day")).agg(
        F.hll_sketch_agg("patient_guid", F.lit(LOG2_BUCKETS)).alias("patients"))


def patients_served(sketches: DataFrame, periods: DataFrame) -> DataFrame:
    """The estimated number of different patients per period and facility.

    ``periods``: ``first_day`` and ``last_day``, both included.
    """
    days = periods.distinct().where("first_day <= last_day").select(
        "first_day", "last_day", F.explode(F.sequence("first_day", "last_day")).alias("day"))
    return sketches.join(days, "day").groupBy("first_day", "last_day", "facility").agg(
        F.hll_sketch_estimate(F.hll_union_agg("patients")).cast("double").alias("patients_estimate"))


def patients_on_treatment(disp: DataFrame, first_day: _dt.date, last_day: _dt.date) -> DataFrame:
    """Per facility and day, the patients with a supply from there that still lasts.

    ``disp``: one row per dispensation.  A supply lasts from the day of the
    header time to the day before the next visit.  A patient's supplies from one
    facility are merged, so that each stretch adds one patient on its first day
    and takes one away after its last; the running sum counts them.
    """
    start = F.greatest(F.to_date("message_time"), F.lit(first_day))
    visit = strict_date(F.col("next_visit_date"))
    end = F.when(visit.isNotNull(), F.least(visit, F.date_add(F.lit(last_day), 1)))
    # Of supplies that start on one day only the longest counts, so a patient has one row a day at most.
    supplies = disp.where(~blank(F.col("patient_guid")) & F.col("message_time").isNotNull()).select(
        "facility", "patient_guid", start.alias("start"), end.alias("end")).where(
        "start < end").groupBy("facility", "patient_guid", "start").agg(F.max("end").alias("end"))
    patient = Window.partitionBy("facility", "patient_guid").orderBy("start")
    covered = F.max("end").over(patient.rowsBetween(Window.unboundedPreceding, -1))
    # What an earlier supply covers already is taken off a supply; the pieces left don't overlap.
    pieces = supplies.select("facility", F.greatest("start", covered).alias("start"), "end").where("start < end")

    def step(day: str, change: int) -> Column:
        return F.struct(F.col(day).alias("day"), F.lit(change).alias("change"))

    steps = pieces.select("facility", F.inline(F.array(step("start", 1), step("end", -1)))).groupBy("facility", "day").agg(
        F.sum("change").alias("change"))
    days = Window.partitionBy("facility").orderBy("day")
    until = F.date_sub(F.lead("day").over(days), 1)
    levels = steps.select("facility", "day", until.alias("until"), F.sum("change").over(days).alias("patients")).where("patients > 0")
    return levels.select("facility", F.explode(F.sequence("day", "until")).alias("day"), "patients")
