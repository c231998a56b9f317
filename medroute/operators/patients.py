"""Patient and medication analytics over parsed dispensations.

Most reports count each dispensation once per message id: the first
delivery of an id wins (earliest record timestamp, then partition, then
offset) and records without an id count individually.  The choice is a
partial ``min_by`` aggregate rather than a window, so producer retries are
folded map-side and no task sorts a hot id's records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from medroute.functions import times
from medroute.functions.codes import clean_code
from medroute.functions.text import blank
from medroute.operators.ordering import with_previous
from medroute.session import checkpoint_dir

DISPENSATION_FIELDS = [
    "message_id", "message_time", "facility", "patient_guid", "art_number", "clinician_id",
    "next_visit_date", "drugs",
]


def first_dispensations(parsed: DataFrame) -> DataFrame:
    """Bound dispensations with a header, one per (topic, message id).

    Input: parsed dispensations with ``message_time`` (see
    :func:`medroute.operators.dispensations.with_message_time`) and the
    record columns.  Adds ``facility``, the cleaned header facility code.
    One aggregate keyed by the message id, or by the record position when
    there is none, so the input is read once.
    """
    rows = parsed.where(F.col("parse_ok") & F.col("has_header")).select(
        "topic", "partition", "offset", "timestamp", "message_id", "message_time",
        clean_code(F.col("msh_hmis_code")).alias("facility"), "patient_guid", "art_number",
        "clinician_id", "next_visit_date", "drugs")
    order = F.struct("timestamp", "partition", "offset")
    payload = F.struct("timestamp", "partition", "offset", *DISPENSATION_FIELDS)
    by_id = F.col("message_id").isNotNull()
    key = F.when(by_id, F.col("message_id")).otherwise(
        F.concat_ws(":", F.col("partition").cast("string"), F.col("offset").cast("string")))
    return (rows.groupBy("topic", by_id.alias("_by_id"), key.alias("_key"))
            .agg(F.min_by(payload, order).alias("d"))
            .select("topic", "d.*"))


def _non_blank(c: str) -> Column:
    return F.when(~blank(F.col(c)), F.col(c))


def patients_per_facility(disp: DataFrame) -> DataFrame:
    return disp.groupBy("facility").agg(
        F.count_distinct(_non_blank("patient_guid")).alias("patients"),
        F.count_distinct(_non_blank("art_number")).alias("art_numbers"),
        F.count(F.lit(1)).alias("dispensations"),
    )


def approx_patients_per_facility(disp: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate: fixed memory per facility whatever the history."""
    return disp.groupBy("facility").agg(
        F.approx_count_distinct(_non_blank("patient_guid"), rsd).cast("double").alias("patients_estimate"))


def _dated(disp: DataFrame) -> DataFrame:
    return disp.where(~blank(F.col("patient_guid")) & F.col("message_time").isNotNull())


def latest_per_patient(disp: DataFrame) -> DataFrame:
    order = F.struct("message_time", "timestamp", "partition", "offset")
    latest = F.max_by(F.struct("message_id", "message_time", "facility", "next_visit_date"), order)
    return (_dated(disp).groupBy("patient_guid").agg(latest.alias("d"))
            .select("patient_guid", "d.message_id", "d.message_time", "d.facility", "d.next_visit_date"))


_PATIENT_ORDER = ["message_time", "timestamp", "partition", "offset"]


def _with_previous_dispensation(disp: DataFrame, carry) -> DataFrame:
    """Each dated dispensation with its patient's previous one (see
    :func:`medroute.operators.ordering.with_previous`, bucketed by day)."""
    rows = _dated(disp).select("patient_guid", *_PATIENT_ORDER, "message_id", "facility")
    return with_previous(rows, ["patient_guid"], _PATIENT_ORDER, F.to_date("message_time"), carry)


def intervals(disp: DataFrame) -> DataFrame:
    """Days between consecutive dispensations of each patient."""
    prev = _with_previous_dispensation(disp, ["message_id", "message_time"]).where(
        F.col("previous_message_time").isNotNull())
    micros = F.timestamp_diff("MICROSECOND", F.col("previous_message_time"), F.col("message_time"))
    return prev.select("patient_guid", "message_id", "previous_message_id",
                       (micros / 86_400_000_000).alias("gap_days"))


def strict_date(text: Column) -> Column:
    """A 'yyyy-MM-dd' text as a date, null unless it is a real calendar date."""
    d = F.try_to_date(text, "yyyy-MM-dd")
    shaped = F.coalesce(text.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.lit(False))
    return F.when(shaped & (F.date_format(d, "yyyy-MM-dd") == text), d)


def overdue(latest: DataFrame, as_of_date: Column) -> DataFrame:
    nv = strict_date(F.col("next_visit_date"))
    return (latest.select("patient_guid", "facility", nv.alias("next_visit"))
            .where(F.col("next_visit") < as_of_date)
            .withColumn("days_overdue", F.datediff(as_of_date, F.col("next_visit"))))


def clinician_counts(disp: DataFrame) -> DataFrame:
    lines = F.coalesce(F.size(F.filter("drugs", lambda d: d.isNotNull())), F.lit(0))
    return disp.groupBy("facility", "clinician_id").agg(
        F.count(F.lit(1)).alias("dispensations"),
        F.count_distinct(_non_blank("patient_guid")).alias("patients"),
        F.sum(lines).cast("bigint").alias("lines"),
    )


def medication_lines(disp: DataFrame) -> DataFrame:
    """Drug elements naming a medication, with the dispensation's facility
    and message time."""
    return (disp.select("facility", "message_time", F.explode("drugs").alias("d"))
            .where(F.col("d").isNotNull() & ~blank(F.col("d.medication_id")))
            .select("facility", "message_time", F.col("d.medication_id").alias("medication_id"),
                    F.col("d.quantity_dispensed").alias("quantity")))


def daily_totals(lines: DataFrame) -> DataFrame:
    return (lines.where(F.col("message_time").isNotNull())
            .groupBy("facility", "medication_id", F.to_date("message_time").alias("day"))
            .agg(F.sum("quantity").cast("bigint").alias("quantity"), F.count(F.lit(1)).alias("lines")))


def top_medications(lines: DataFrame, k: int = 10) -> DataFrame:
    """Each facility's k medications with the largest total quantity.

    The window ranks the small (facility, medication) totals table, never
    the drug lines themselves.
    """
    totals = lines.groupBy("facility", "medication_id").agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("total_quantity"))
    w = Window.partitionBy("facility").orderBy(F.desc("total_quantity"), F.asc("medication_id"))
    return (totals.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("facility", "rank", "medication_id", "total_quantity"))


def arrival_lags(timed: DataFrame) -> DataFrame:
    """Header-to-arrival lag per facility.  Input: one row per record with
    ``timestamp``, ``message_time`` and ``msh_hmis_code``."""
    lag = times.lag_seconds(F.col("timestamp"), F.col("message_time"))
    rows = timed.where(F.col("message_time").isNotNull()).select(
        clean_code(F.col("msh_hmis_code")).alias("facility"), lag.alias("lag"))
    return rows.groupBy("facility").agg(
        F.count(F.lit(1)).alias("records"), F.min("lag").alias("min_lag"), F.max("lag").alias("max_lag"),
        F.avg("lag").alias("avg_lag"), F.count(F.when(F.col("lag") > 86_400, True)).alias("late"))


def weekly_forecast(lines: DataFrame, horizon_weeks: int = 4) -> DataFrame:
    """Forecast weekly dispensed quantity per facility and medication.

    Weekly totals (weeks start on Monday, by header time) from a pair's first
    week to the last week of the whole period, missing weeks counting as
    zero, are fitted with a least-squares line; the forecast for each of the
    next ``horizon_weeks`` weeks is that line extended, never below zero.  A
    pair with a single week keeps its quantity.  Dispensations without a
    facility are a group of their own.

    The line follows from sums per pair, so missing weeks need no rows.
    """
    checkpoint_dir(lines.sparkSession)
    weekly = (lines.where(F.col("message_time").isNotNull())
              .groupBy("facility", "medication_id",
                       F.date_trunc("week", F.col("message_time")).cast("date").alias("week"))
              .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("double").alias("quantity"))
              .checkpoint())
    last = F.lit(weekly.agg(F.max("week")).first()[0]).cast("date")
    age = F.datediff(last, F.col("week")) / 7  # 0 in the last week
    sums = weekly.groupBy("facility", "medication_id").agg(
        (F.max(age) + 1).alias("n"), F.sum("quantity").alias("y"), F.sum(-age * F.col("quantity")).alias("xy"))
    # Weeks are numbered from 1 - n to 0, so the sums over the numbers have closed forms.
    n, y = F.col("n"), F.col("y")
    x, xx = -n * (n - 1) / 2, n * (n - 1) * (2 * n - 1) / 6
    slope = F.when(n > 1, (n * F.col("xy") - x * y) / F.nullif(n * xx - x * x, F.lit(0.0))).otherwise(0.0)
    fit = sums.select("facility", "medication_id", slope.alias("slope"), ((y - slope * x) / n).alias("level"))
    ahead = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon_weeks))).alias("h"))
    return ahead.select(
        "facility", "medication_id", F.date_add(last, F.col("h") * 7).alias("week_start"),
        F.greatest(F.col("level") + F.col("slope") * F.col("h"), F.lit(0.0)).alias("forecast_quantity"))


def identity_links(spark: SparkSession, guids: DataFrame, edges: DataFrame) -> DataFrame:
    """Connected components of the guid / ART-number graph.

    ``guids``: one column ``guid`` (every guid seen); ``edges``: ``guid``,
    ``art``.  Only ART numbers with several guids link anything, and only
    their edges are iterated; every other ART number is counted for its guid.
    Each linked guid's label starts as itself; every round an ART number takes
    the smallest label of its guids and a guid the smallest label of its ART
    numbers, and then the label of the guid that this label names, until no
    label changes.  Following labels so makes long chains shrink by a factor
    in every round.  Each round's labels are checkpointed to cut lineage.
    All tables here grow with the number of patients, so the joins are hinted
    to shuffle both sides and never to broadcast one.
    Output: guid, person_id (smallest guid of the component), guids,
    art_numbers.
    """
    checkpoint_dir(spark)
    arts = edges.groupBy("art").agg(F.min("guid").alias("guid"), (F.min("guid") < F.max("guid")).alias("shared"))
    shared = arts.where("shared").select("art").hint("merge")
    linked = edges.select("guid", "art").join(shared, "art").distinct().checkpoint()

    labels = linked.select("guid").distinct().withColumn("label", F.col("guid")).checkpoint()
    while True:
        art_labels = linked.join(labels.hint("merge"), "guid").groupBy("art").agg(F.min("label").alias("label"))
        via_art = linked.join(art_labels.hint("merge"), "art").groupBy("guid").agg(F.min("label").alias("via"))
        near = (labels.join(via_art.hint("merge"), "guid", "left")
                .select("guid", F.col("label").alias("old"), F.least("label", F.coalesce("via", "label")).alias("label"))
                .checkpoint())
        named = near.select(F.col("guid").alias("label"), F.col("label").alias("next"))
        new = (near.join(named.hint("merge"), "label")
               .select("guid", F.col("next").alias("label"), (F.col("next") < F.col("old")).alias("changed"))
               .checkpoint())
        labels = new.select("guid", "label")
        if new.where(F.col("changed")).limit(1).count() == 0:
            break

    # Each ART number counts at one of its guids, and so once in its component.
    none = F.lit(None).cast("string")
    everyone = (guids.select("guid", none.alias("label"), F.lit(0).alias("arts"))
                .unionByName(arts.select("guid", none.alias("label"), F.lit(1).alias("arts")))
                .unionByName(labels.select("guid", "label", F.lit(0).alias("arts")))
                .groupBy("guid").agg(F.max("label").alias("label"), F.sum("arts").alias("arts")).checkpoint())
    alone = everyone.where(F.col("label").isNull()).select(
        F.col("guid").alias("patient_guid"), F.col("guid").alias("person_id"), F.lit(1).cast("bigint").alias("guids"),
        F.col("arts").alias("art_numbers"))
    together = everyone.where(F.col("label").isNotNull())
    sizes = together.groupBy("label").agg(F.count(F.lit(1)).alias("guids"), F.sum("arts").alias("art_numbers"))
    return alone.unionByName(together.join(sizes.hint("merge"), "label").select(
        F.col("guid").alias("patient_guid"), F.col("label").alias("person_id"), "guids", "art_numbers"))


def facility_moves(disp: DataFrame) -> DataFrame:
    """Dispensations whose facility differs from the same patient's previous
    one (ordered as in :func:`intervals`): transfers to follow up."""
    prev = _with_previous_dispensation(disp, ["message_id", "facility"])
    return (prev.where(F.col("previous_message_id").isNotNull()
                       & ~F.col("facility").eqNullSafe(F.col("previous_facility")))
            .select("patient_guid", "message_id", "message_time", "previous_facility", "facility"))
