"""Counts and audits agree with brute-force recomputation and their laws."""

import hashlib
from collections import defaultdict

import plain_rules as rules
from conftest import tables
from pyspark.sql import functions as F

from medroute.operators.headers import with_headers
from medroute.plans import delivery_jobs as dj
from medroute.plans import flows
from medroute.plans import prime_jobs as prj
from medroute.plans import report_jobs as rpj
from medroute.plans import routing_jobs as rj

FOLDER = tables("sf0.01")
AS_OF = "2026-02-15 00:00:00"


def as_set(df):
    return {tuple(r) for r in df.collect()}


def test_routing_counts_and_health(spark):
    cls = rj.classify_routing_records(spark, FOLDER).collect()
    raw = {(r["topic"], r["partition"], r["offset"]): r for r in
           rj.decode_feed_records(spark, FOLDER).select("topic", "partition", "offset", "timestamp").collect()}
    sizes = {}
    for r in rj.select_subscribed_feeds(spark, FOLDER).collect():
        sizes[(r["topic"], r["partition"], r["offset"])] = len(r["value"]) if r["value"] is not None else 0
    outcomes = defaultdict(int)
    health = defaultdict(lambda: [0, 0, 0])
    for r in cls:
        pos = (r["topic"], r["partition"], r["offset"])
        outcomes[(r["topic"], r["reason"] or "routed")] += 1
        ts = raw[pos]["timestamp"]
        h = health[(r["topic"], ts.replace(minute=0, second=0, microsecond=0))]
        h[0] += 1
        h[1] += r["reason"] is not None
        h[2] += sizes[pos]
    assert as_set(rj.routing_outcome_counts(spark, FOLDER)) == {(t, o, n) for (t, o), n in outcomes.items()}
    assert sum(outcomes.values()) == len(sizes)
    assert as_set(rpj.feed_hourly_health(spark, FOLDER)) == {(t, h, a, b, c) for (t, h), (a, b, c) in health.items()}


def test_sender_mix(spark):
    heads = rj.parse_routing_headers(spark, FOLDER).collect()
    reasons = {(r["topic"], r["partition"], r["offset"]): r["reason"]
               for r in rj.classify_routing_records(spark, FOLDER).collect()}
    acc = defaultdict(lambda: [0, 0])
    for r in heads:
        if r["has_header"]:
            a = acc[(r["topic"], r["sending_application"], r["message_type"])]
            a[0] += 1
            a[1] += reasons[(r["topic"], r["partition"], r["offset"])] is not None
    assert as_set(rpj.sender_application_mix(spark, FOLDER)) == {(t, s, m, a, b) for (t, s, m), (a, b) in acc.items()}


def test_prime_laws(spark):
    cls = prj.classify_prime(spark, FOLDER, AS_OF)
    n = cls.count()
    eligible = prj.prime_output(spark, FOLDER, AS_OF)
    skips = prj.audit_prime_skips(spark, FOLDER, AS_OF)
    assert eligible.count() + skips.count() == n
    assert eligible.join(skips, ["partition", "offset"]).count() == 0
    counts = dict(prj.prime_outcome_counts(spark, FOLDER, AS_OF).collect())
    assert sum(counts.values()) == n and counts["eligible"] == eligible.count()
    parsed = {(r["partition"], r["offset"]): r["msh_hmis_code"]
              for r in prj.parse_dispensation_records(spark, FOLDER).collect()}
    by_fac = defaultdict(int)
    for r in skips.collect():
        code = parsed[(r["partition"], r["offset"])]
        by_fac[(rules.clean_code(code) if code is not None else None, r["reason"])] += 1
    assert as_set(prj.prime_skips_by_facility(spark, FOLDER, AS_OF)) == {(f, w, c) for (f, w), c in by_fac.items()}


def test_prime_at_arrival(spark):
    rows = flows.prime_records(spark, FOLDER)[0].select(
        "partition", "offset", "timestamp", "value_text").dropDuplicates(["partition", "offset"]).collect()
    expected = set()
    for r in rows:
        if rules.prime_reason(r["value_text"], r["timestamp"].replace(tzinfo=None)) is None:
            expected.add((r["partition"], r["offset"]))
    got = {(r["partition"], r["offset"]) for r in prj.prime_at_arrival(spark, FOLDER).collect()}
    assert got == expected


def test_message_id_jobs(spark):
    routing, _ = flows.routing_records(spark, FOLDER)
    prime, _ = flows.prime_records(spark, FOLDER)
    from medroute.operators.dispensations import with_dispensation

    rows = [("routing", r) for r in with_headers(routing).select(
        "topic", "partition", "offset", "timestamp", "message_id", "value_text").collect()]
    rows += [("prime", r) for r in with_dispensation(prime).select(
        "topic", "partition", "offset", "timestamp", "message_id", "value_text").collect()]
    seen = {}
    for flow, r in rows:
        seen[(flow, r["topic"], r["partition"], r["offset"])] = r
    ids = defaultdict(list)
    first = {}
    for (flow, topic, part, off), r in seen.items():
        if r["message_id"] is None:
            first[(topic, "pos", part, off)] = (None, topic, part, off)
            continue
        ids[(flow, r["message_id"])].append(r)
        k = (topic, r["message_id"])
        cand = (r["timestamp"], part, off)
        if k not in first or cand < first[k][0]:
            first[k] = (cand, topic, part, off)
    dup = set()
    for (flow, mid), rs in ids.items():
        if len(rs) >= 2:
            texts = {hashlib.sha256(r["value_text"].encode()).hexdigest() for r in rs}
            dup.add((flow, mid, len(rs), len(texts), len({r["topic"] for r in rs})))
    assert as_set(dj.duplicate_message_ids(spark, FOLDER)) == dup
    expected_first = set()
    for k, (cand, topic, part, off) in first.items():
        mid = None if k[1] == "pos" else k[1]
        expected_first.add((topic, part, off, mid))
    assert as_set(dj.first_delivery_per_message(spark, FOLDER)) == expected_first
    assert dj.first_delivery_per_message(spark, FOLDER).where(F.col("message_id").isNull()).count() == sum(
        1 for r in seen.values() if r["message_id"] is None)
