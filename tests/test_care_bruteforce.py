"""Care reports agree with plain-Python recomputations over whole tables."""

import datetime as dt
import hashlib
import hmac
import os
from collections import defaultdict

import plain_rules as rules
import pytest
from conftest import DATA_ROOT, tables
from pyspark.sql import functions as F

from medroute.operators.care import overlapping_supplies
from medroute.operators.patients import first_dispensations
from medroute.operators.dispensations import with_message_time
from medroute.plans import care_jobs as cj
from medroute.plans import flows
from medroute.plans import patient_jobs as pj
from medroute.plans import prime_jobs as prj
from medroute.plans import routing_jobs as rj

FOLDERS = [tables("sf0.001")] + [f for f in [os.path.join(DATA_ROOT, "odd")] if os.path.isdir(f)]


def feed_messages(spark, folder, feed):
    """(record, header, document) of a feed's and its twin's messages with a header."""
    for r in rj.decode_feed_records(spark, folder).collect():
        if r["topic"] not in (feed, "dfz-" + feed):
            continue
        try:
            doc = rules.bind_root(r["value_text"])
            msh = None if doc is rules.NULL else rules.bind_header(doc)
        except rules.BindError:
            continue
        if msh is not None:
            yield r, msh, doc


def time_of(msh):
    text = rules.scalar_text(msh.get("timestamp"))
    return None if rules.blank(text) else rules.header_time(text)


def least(values):
    return min((v for v in values if v is not None), default=None)


@pytest.mark.parametrize("folder", FOLDERS)
def test_reconciled_prescriptions(spark, folder):
    sides = [defaultdict(lambda: defaultdict(list)), defaultdict(lambda: defaultdict(list))]
    for r, msh, doc in feed_messages(spark, folder, "prescriptions"):
        uuid = doc.get("prescriptionUuid")
        if isinstance(uuid, str) and not rules.blank(uuid):
            mid = rules.scalar_text(msh.get("messageId"))
            sides[0][uuid][mid or (r["topic"], r["partition"], r["offset"])].append(time_of(msh))
    for r in prj.parse_dispensation_records(spark, folder).where("parse_ok and has_header").collect():
        if not rules.blank(r["prescription_uuid"]):
            when = None if rules.blank(r["msh_timestamp"]) else rules.header_time(r["msh_timestamp"])
            sides[1][r["prescription_uuid"]][r["message_id"] or (r["partition"], r["offset"])].append(when)
    expected = {(u, len(sides[0][u]), len(sides[1][u]), *(least(t for v in s[u].values() for t in v) for s in sides))
                for u in {*sides[0], *sides[1]}}
    out = [tuple(r) for r in cj.reconcile_prescriptions(spark, folder).collect()]
    assert len(out) == len(expected) and set(out) == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_profile_versions(spark, folder):
    keys = ["artNumber", "firstName", "lastName", "sex", "dateOfBirth", "phone"]

    def text(v):
        return None if isinstance(v, (dict, list)) else rules.scalar_text(v)

    times = {(r["topic"], r["partition"], r["offset"]): r["timestamp"] for r in
             rj.decode_feed_records(spark, folder).select("topic", "partition", "offset", "timestamp").collect()}
    states = defaultdict(dict)
    for r, msh, doc in feed_messages(spark, folder, "patient-profiles"):
        guid, when, at = text(doc.get("patientGuid")), time_of(msh), (r["topic"], r["partition"], r["offset"])
        if when is not None and not rules.blank(guid):
            states[guid][when] = max(states[guid].get(when, ((dt.datetime.min,), ())), (
                (times[at], *at), tuple(text(doc.get(k)) for k in keys)), key=lambda s: s[0])
    expected = []
    for guid, by_time in states.items():
        versions = []
        for when, (_, details) in sorted(by_time.items()):
            if not versions or versions[-1][1] != details:
                versions.append((when, details))
        ends = [v[0] for v in versions[1:]] + [None]
        expected += [(guid, v[0], end, *v[1]) for v, end in zip(versions, ends)]
    out = [tuple(r) for r in cj.patient_profile_history(spark, folder).collect()]
    assert sorted(out, key=repr) == sorted(expected, key=repr) and out


def plain_overlaps(rows):
    """``rows``: (partition, offset, person, message id, facility, time, next visit, medications)."""
    out = []
    for p, o, person, mid, facility, when, _, meds in rows:
        for med in meds:
            covers = [r[6] for r in rows if r[2] == person and med in r[7] and r[4] != facility and r[5] < when
                      and r[6] is not None and r[6] > when.date()]
            if covers:
                out.append((p, o, med, person, mid, facility, when, max(covers), (max(covers) - when.date()).days))
    return sorted(out, key=repr)


def visit(text):
    try:
        return dt.date.fromisoformat(text) if text and len(text) == 10 else None
    except ValueError:
        return None


def check_overlaps(disp, persons, out):
    person = {r["patient_guid"]: r["person_id"] for r in persons.collect()}
    rows = [(r["partition"], r["offset"], person[r["patient_guid"]], r["message_id"], r["facility"], r["message_time"],
             visit(r["next_visit_date"]), {d["medication_id"] for d in r["drugs"] or [] if d and not rules.blank(d["medication_id"])})
            for r in disp.collect() if not rules.blank(r["patient_guid"]) and r["facility"] is not None and r["message_time"]]
    expected = plain_overlaps(rows)
    assert sorted((tuple(r) for r in out.collect()), key=repr) == expected
    return expected


def test_overlapping_supplies_of_the_tables(spark):
    folder = tables("sf0.001")
    disp = first_dispensations(with_message_time(flows.parsed_dispensations(spark, folder)))
    check_overlaps(disp, pj.patient_identity_links(spark, folder), cj.overlapping_supplies(spark, folder))


def test_overlapping_supplies_of_many_facilities(spark):
    # Made-up dispensations of few people, places and times, so that ties and overtaken supplies are common.
    n = F.col("id")

    def pick(name, k):
        return F.pmod(F.xxhash64(F.lit(name), n), F.lit(k))

    disp = spark.range(600).select(
        F.lit(0).alias("partition"), n.alias("offset"), F.concat(F.lit("g"), pick("guid", 4)).alias("patient_guid"),
        F.concat(F.lit("m"), n).alias("message_id"), F.concat(F.lit("f"), pick("facility", 4)).alias("facility"),
        F.timestamp_add("HOUR", pick("hour", 240), F.lit("2026-02-01 00:00:00").cast("timestamp_ntz")).alias("message_time"),
        F.when(pick("blank", 5) > 0, F.date_add(F.lit("2026-01-28").cast("date"), pick("days", 20).cast("int")).cast("string"))
        .alias("next_visit_date"),
        F.array(F.struct(F.concat(F.lit("x"), pick("a", 3)).alias("medication_id")),
                F.struct(F.concat(F.lit("x"), pick("b", 3)).alias("medication_id"))).alias("drugs"))
    persons = spark.createDataFrame([("g0", "g0"), ("g1", "g0"), ("g2", "g2"), ("g3", "g3")], "patient_guid string, person_id string")
    assert len(check_overlaps(disp, persons, overlapping_supplies(disp, persons))) > 100


def test_pseudonyms(spark):
    folder = tables("sf0.001")
    parsed = {(r["partition"], r["offset"]): r for r in
              prj.parse_dispensation_records(spark, folder).where("parse_ok and has_header").collect()}
    out = cj.pseudonymised_dispensations(spark, folder, "made up for this test").collect()
    assert {(r["partition"], r["offset"]) for r in out} == set(parsed) and len(out) == len(parsed)
    key = hashlib.sha256(b"made up for this test").digest()
    for r in out:
        p = parsed[r["partition"], r["offset"]]
        for ref, column in (("patient_ref", "patient_guid"), ("art_ref", "art_number"), ("clinician_ref", "clinician_id")):
            value = p[column]
            assert r[ref] == (None if rules.blank(value) else hmac.new(
                key, f"{column}\0{value}".encode(), "sha256").hexdigest())
        assert r["drugs"] == p["drugs"] and r["next_visit_date"] == p["next_visit_date"]
    fresh = [cj.pseudonymised_dispensations(spark, folder).where("patient_ref is not null").first() for _ in range(2)]
    assert fresh[0]["patient_ref"] != fresh[1]["patient_ref"]
