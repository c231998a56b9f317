"""Following prescriptions, patient profiles and supplies over time, and a
copy of dispensations without identities."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from medroute.functions import times
from medroute.functions.codes import clean_code
from medroute.functions.json import (
    is_container,
    leaf_text,
    numbers_as_text,
    parse_once,
    variant_kind,
)
from medroute.functions.text import blank
from medroute.operators.ordering import with_latest, with_previous
from medroute.operators.patients import strict_date
from medroute.session import checkpoint_dir

PROFILE_DETAILS = (
    ("artNumber", "art_number"),
    ("firstName", "first_name"),
    ("lastName", "last_name"),
    ("sex", "sex"),
    ("dateOfBirth", "date_of_birth"),
    ("phone", "phone"),
)


def _header_time(headers: DataFrame, out: str) -> DataFrame:
    timed = F.col("has_header") & ~blank(F.col("msh_timestamp"))
    return times.with_lenient_time(headers, "msh_timestamp", out, when=timed)


def prescription_messages(headers: DataFrame, text: str = "value_text") -> DataFrame:
    """Prescriptions with a header and the ``prescription_uuid`` they carry
    as a JSON string.  Input: rows of ``with_headers``."""
    rows = parse_once(headers.where(F.col("has_header")), F.col(text), "prescriptionUuid variant", "_body")
    uuid = F.col("_body.prescriptionUuid")
    rows = rows.withColumn("prescription_uuid", F.when(variant_kind(uuid) == "STRING", leaf_text(uuid)))
    return _header_time(rows.drop("_body"), "message_time")


def prescribed_patients(headers: DataFrame, text: str = "value_text") -> DataFrame:
    """Prescription messages with a uuid: whom and which facility each names, and when it arrived."""
    rows = parse_once(headers.where(F.col("has_header")), numbers_as_text(F.col(text), ["patientGuid"]),
                      "prescriptionUuid variant, patientGuid variant", "_body")
    uuid, patient = F.col("_body.prescriptionUuid"), F.col("_body.patientGuid")
    return rows.select(
        F.when(variant_kind(uuid) == "STRING", leaf_text(uuid)).alias("prescription_uuid"), F.col("timestamp").alias("prescribed_at"),
        F.when(~is_container(patient), leaf_text(patient)).alias("patient_guid"),
        clean_code(F.col("hmis_code")).alias("facility"), "topic", "partition", "offset").where(~blank(F.col("prescription_uuid")))


def dispensed_prescriptions(parsed: DataFrame) -> DataFrame:
    """The prescription each bound dispensation names, and when the dispensation arrived."""
    return parsed.where(F.col("parse_ok") & F.col("has_header") & ~blank(F.col("prescription_uuid"))).select(
        F.col("prescription_uuid").alias("dispensed_uuid"), F.col("timestamp").alias("dispensed_at"))


def unfilled_messages(prescribed: DataFrame, dispensed: DataFrame, wait_days: int) -> DataFrame:
    """Prescription messages that no dispensation names within ``wait_days`` of their arrival, or before it.

    Works on tables and on streams with watermarks, where a message comes out
    once its time has passed.
    """
    in_time = (F.col("prescription_uuid") == F.col("dispensed_uuid")) & (
        F.col("dispensed_at") <= F.col("prescribed_at") + F.expr(f"INTERVAL {wait_days * 24} HOURS"))
    return prescribed.join(dispensed, in_time, "left_outer").where(F.col("dispensed_uuid").isNull()).select(*prescribed.columns)


def first_messages(prescribed: DataFrame, wait_days: int) -> DataFrame:
    """The earliest message of each prescription, with the ``deadline`` it sets."""
    order = F.struct("prescribed_at", "topic", "partition", "offset")
    return prescribed.groupBy("prescription_uuid").agg(
        F.min_by(F.struct("prescribed_at", "patient_guid", "facility"), order).alias("m")).select(
        "prescription_uuid", "m.prescribed_at", (F.col("m.prescribed_at") + F.expr(f"INTERVAL {wait_days * 24} HOURS")).alias("deadline"),
        "m.patient_guid", "m.facility")


def reconcile(prescriptions: DataFrame, dispensations: DataFrame) -> DataFrame:
    """Per prescription uuid how many prescriptions and dispensations name it,
    and the earliest header time of each.

    Both inputs have ``prescription_uuid``, ``message_id``, ``message_time``
    and the record position.  Messages that share an id count once per uuid;
    records without an id count each.  The first aggregate folds copies and
    retries, so the second sees one row per message.
    """
    key = F.when(F.col("message_id").isNotNull(), F.concat(F.lit("id:"), F.col("message_id"))).otherwise(
        F.concat_ws("/", F.lit("at"), "topic", F.col("partition").cast("string"), F.col("offset").cast("string")))

    def side(df: DataFrame, filled: bool) -> DataFrame:
        return df.where(~blank(F.col("prescription_uuid"))).select(
            "prescription_uuid", F.lit(filled).alias("filled"), key.alias("key"), "message_time")

    messages = side(prescriptions, False).unionByName(side(dispensations, True)).groupBy(
        "prescription_uuid", "filled", "key").agg(F.min("message_time").alias("first"))
    filled = F.col("filled")
    return messages.groupBy("prescription_uuid").agg(
        F.count(F.when(~filled, 1)).alias("prescriptions"), F.count(F.when(filled, 1)).alias("dispensations"),
        F.min(F.when(~filled, F.col("first"))).alias("prescribed_at"),
        F.min(F.when(filled, F.col("first"))).alias("dispensed_at"))


def profile_versions(headers: DataFrame, text: str = "value_text") -> DataFrame:
    """Each patient's profile versions with the time they were valid.

    Input: profile messages as rows of ``with_headers``.  A message takes its
    place by header time, however late it arrives; of several with one time
    the last to arrive counts, and one that repeats the details before it
    opens no version.  The latest version has no ``valid_to``.
    """
    keys = ["patientGuid", *(k for k, _ in PROFILE_DETAILS)]
    rows = _header_time(headers.where(F.col("has_header")), "valid_from").where(F.col("valid_from").isNotNull())
    rows = parse_once(rows, numbers_as_text(F.col(text), keys), ", ".join(f"`{k}` variant" for k in keys), "_p")

    def detail(k: str) -> Column:
        leaf = F.col("_p")[k]
        return F.when(~is_container(leaf), leaf_text(leaf))

    rows = rows.select("topic", "partition", "offset", "timestamp", "valid_from", detail("patientGuid").alias("patient_guid"),
                       F.struct(*(detail(k).alias(c) for k, c in PROFILE_DETAILS)).alias("details"))
    states = rows.where(~blank(F.col("patient_guid"))).groupBy("patient_guid", "valid_from").agg(
        F.max_by("details", F.struct("timestamp", "topic", "partition", "offset")).alias("details"))
    # Several steps below read the states; the checkpoint keeps them from parsing the messages again.
    checkpoint_dir(headers.sparkSession)
    states = states.checkpoint()
    day = F.to_date("valid_from")
    before = with_previous(states, ["patient_guid"], ["valid_from"], day, ["valid_from", "details"])
    versions = before.where(F.col("previous_valid_from").isNull() | ~F.col("details").eqNullSafe(F.col("previous_details")))
    # The next version is the previous one in reversed time.
    back = versions.select("patient_guid", "valid_from", "details", (-times.ntz_epoch_micros(F.col("valid_from"))).alias("back"))
    ended = with_previous(back, ["patient_guid"], ["back"], -F.unix_date(F.to_date("valid_from")), ["valid_from"])
    return ended.select("patient_guid", "valid_from", F.col("previous_valid_from").alias("valid_to"), "details.*")


def with_profiles(disp: DataFrame, versions: DataFrame) -> DataFrame:
    """Every dispensation with the profile version that was valid at its header time.

    ``disp``: one row per dispensation; ``versions``: as :func:`profile_versions`
    gives them.  Both are put in one order of time, in which each dispensation
    takes the last version before it.  Dispensations without a patient or a
    time are dealt out by their position, as no version can fit them.
    """
    details = [c for _, c in PROFILE_DETAILS]
    known = ~blank(F.col("patient_guid")) & F.col("message_time").isNotNull()
    own = ["partition", "offset", "message_id", "patient_guid", "facility", "message_time"]
    served = disp.select(
        F.when(known, F.col("patient_guid")).alias("patient"), F.when(~known, F.xxhash64("partition", "offset")).alias("alone"),
        F.col("message_time").alias("at"), F.struct(*own).alias("dispensation"))
    profile = F.struct(F.col("valid_from").alias("profile_from"), *details)
    timeline = versions.select(F.col("patient_guid").alias("patient"), F.col("valid_from").alias("at"), profile.alias("profile"))
    rows = timeline.unionByName(served, allowMissingColumns=True).withColumn("is_dispensation", F.col("dispensation").isNotNull())
    found = with_latest(rows, ["patient", "alone"], ["at", "is_dispensation"], F.to_date("at"), "profile")
    return found.where("is_dispensation").select("dispensation.*", "profile.*")


def _best_before(rows: DataFrame, keys: list[str], order: str, ties: list[str]) -> DataFrame:
    """Add ``best`` and ``second``: of the rows with a smaller ``order``, the
    largest ``supply`` and the largest from another facility than that.

    A supply that meets a larger one of another facility, or is overtaken by
    it, is the loser of the two; the largest loser is the second best.
    """
    supply, led = F.col("supply"), F.col("led")
    so_far = Window.partitionBy(*keys).orderBy(order, *ties).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*keys).orderBy(order).rangeBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("led", F.max("supply").over(so_far))
    rows = rows.withColumn("lost", F.when(led["facility"] != supply["facility"], F.least(supply, led)))
    return rows.withColumns({"best": F.max("supply").over(earlier), "second": F.max("lost").over(earlier)}).drop("led", "lost")


def overlapping_supplies(disp: DataFrame, persons: DataFrame) -> DataFrame:
    """Medications collected while a supply from another facility still lasted.

    ``disp``: dispensations, one per message id; ``persons``: ``patient_guid``
    and ``person_id``.  A supply lasts until the next visit date.  Each day is
    looked at by itself and compared with a summary of the days before, so a
    person with very many dispensations is many small sorts.  Persons and days
    grow with the dispensations, so both joins are hinted to shuffle them and
    never to broadcast them.
    """
    person = ["person_id", "medication_id"]
    lines = disp.where(~blank(F.col("patient_guid")) & F.col("facility").isNotNull() & F.col("message_time").isNotNull()).select(
        "partition", "offset", "patient_guid", "message_id", "facility", "message_time", "next_visit_date",
        F.explode(F.array_distinct(F.transform("drugs", lambda d: d["medication_id"]))).alias("medication_id")
    ).where(~blank(F.col("medication_id")))
    until = strict_date(F.col("next_visit_date"))
    rows = lines.join(persons.select("patient_guid", "person_id").hint("merge"), "patient_guid").select(
        "partition", "offset", *person, "message_id", "facility", "message_time",
        F.unix_date(F.to_date("message_time")).cast("long").alias("day"),
        times.ntz_epoch_micros(F.col("message_time")).alias("micros"),
        F.when(until.isNotNull(), F.struct(until.alias("until"), "facility")).alias("supply"))
    within = _best_before(rows, [*person, "day"], "micros", ["partition", "offset"])
    daily = rows.groupBy(*person, "day", "facility").agg(F.max("supply").alias("supply"))
    before = _best_before(daily, person, "day", ["facility"]).select(
        *person, "day", "facility", F.col("best").alias("best_day"), F.col("second").alias("second_day"))
    found = within.join(before.hint("merge"), [*person, "day", "facility"])
    others = [F.when(F.col(c)["facility"] != F.col("facility"), F.col(c)["until"]) for c in ("best", "second", "best_day", "second_day")]
    date = F.to_date("message_time")
    return found.withColumn("covered_until", F.greatest(*others)).where(F.col("covered_until") > date).select(
        "partition", "offset", "medication_id", "person_id", "message_id", "facility", "message_time", "covered_until",
        F.datediff("covered_until", date).alias("overlap_days"))


def keyed_ref(column: str, secret: str) -> Column:
    """A stand-in for a column's text: its HMAC-SHA-256 under ``secret``, null when blank.

    The column's name is part of what is hashed, so refs of different columns
    can't be compared.  Query plans hold what is derived from the secret;
    keep plans and event logs of such jobs as safe as the secret.
    """
    block = hashlib.sha256(secret.encode()).digest().ljust(64, b"\0")
    inner, outer = (F.lit(bytearray(b ^ pad for b in block)) for pad in (0x36, 0x5C))
    message = F.concat(F.lit(column + "\0"), F.col(column)).cast("binary")
    digest = F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, message), 256))), 256)
    return F.when(~blank(F.col(column)), digest)


def pseudonymised(parsed: DataFrame, secret: str) -> DataFrame:
    """Bound dispensations with refs in place of patient and staff ids.

    Names, message and prescription ids, keys and texts are left out.
    """
    return parsed.where(F.col("parse_ok") & F.col("has_header")).select(
        "partition", "offset", keyed_ref("patient_guid", secret).alias("patient_ref"),
        keyed_ref("art_number", secret).alias("art_ref"), keyed_ref("clinician_id", secret).alias("clinician_ref"),
        clean_code(F.col("msh_hmis_code")).alias("facility"), "message_time", "next_visit_date", "drugs")
