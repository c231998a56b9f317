"""Registered jobs agree with the plain-Python rules, record by record."""

import json
from collections import Counter, defaultdict

import plain_rules as rules
import pytest
from conftest import tables

from medroute.plans import prime_jobs as prj
from medroute.plans import report_jobs as rpj
from medroute.plans import routing_jobs as rj
from medroute.sources.tables import read_table


@pytest.fixture(scope="module")
def judged(spark):
    """Per routing record its text and (reason, raw code, destination)."""
    folder = tables("sf0.01")
    topics = [r["topic"] for r in read_table(spark, folder, "subscriptions").where("flow = 'routing'").collect()]
    texts = rj.decode_feed_records(spark, folder).select("topic", "partition", "offset", "value_text").collect()
    return {tuple(r)[:3]: (r["value_text"], *rules.route(r["value_text"])) for r in texts if r["topic"] in topics}


def test_rekeyed_records(spark, judged):
    out = [tuple(r) for r in rj.rekey_by_destination(spark, tables("sf0.01")).collect()]
    assert sorted(out) == sorted((*at, dest, dest, text) for at, (text, reason, _, dest) in judged.items() if reason is None)


def test_codes_changed_by_cleaning(spark, judged):
    out = {(r["topic"], r["partition"], r["offset"]): (r["raw_code"], r["clean_code"])
           for r in rj.audit_sanitized_codes(spark, tables("sf0.01")).collect()}
    codes = {at: rules.scalar_text(raw) for at, (_, _, raw, _) in judged.items() if not rules.blank(rules.scalar_text(raw))}
    assert out == {at: (raw, rules.clean_code(raw)) for at, raw in codes.items() if rules.clean_code(raw) not in (None, raw)}
    assert out


def test_distinct_codes_with_their_messages(spark, judged):
    counts = Counter(rules.scalar_text(raw) for _, _, raw, _ in judged.values() if not rules.blank(rules.scalar_text(raw)))
    out = rj.sanitize_codes(spark, tables("sf0.01")).collect()
    assert {r["raw_code"]: (r["clean_code"], r["message_count"]) for r in out if not rules.blank(r["raw_code"])} == {
        raw: (rules.clean_code(raw), n) for raw, n in counts.items()}


def test_other_template(spark, judged):
    out = {(r["source_topic"], r["partition"], r["offset"]): (r["topic"], r["reason"]) for r in
           rj.route_with_template(spark, tables("sf0.01"), "x.{code}.in").collect()}
    for at, (_, reason, raw, _) in judged.items():
        name = None if reason not in (None, "invalid_topic") else f"x.{rules.clean_code(rules.scalar_text(raw))}.in"
        if name and rules.valid_topic(name):
            assert out[at] == (name, None)
        else:
            assert out[at] == ("dead-letters", "invalid_topic" if name else reason)
    assert len(out) == len(judged)


def test_json_envelopes(spark, judged):
    out = {(r["topic"], r["partition"], r["offset"]): r for r in rj.json_dead_letter_envelopes(spark, tables("sf0.01")).collect()}
    assert set(out) == {at for at, (_, reason, _, _) in judged.items() if reason}
    for at, r in out.items():
        assert r["reason"] == judged[at][1] and json.loads(r["envelope_json"])["originalMessage"] == judged[at][0]


def test_header_times_and_their_adjustments(spark):
    folder = tables("sf0.01")
    parsed = prj.parse_dispensation_records(spark, folder).where("has_header").collect()
    raw = {(r["partition"], r["offset"]): r["msh_timestamp"] for r in parsed if not rules.blank(r["msh_timestamp"])}
    out = {(r["partition"], r["offset"]): (r["raw_time"], r["message_time"]) for r in prj.parse_times(spark, folder).collect()}
    assert out == {at: (text, rules.header_time(text)) for at, text in raw.items()}
    expected = {}
    for at, text in raw.items():
        when, trimmed = rules.header_time(text), text.strip(rules.CONTROL)
        if when is not None and when.strftime("%Y-%m-%d %H:%M:%S") != text:
            expected[at] = "midnight" if trimmed[11:13] == "24" else "trimmed" if when.day == int(trimmed[8:10]) else "month_end"
    got = {(r["partition"], r["offset"]): r["adjustment"] for r in prj.lenient_time_audit(spark, folder).collect()}
    assert got == expected and got


def test_coerced_quantities(spark):
    folder, expected = tables("sf0.01"), {}
    for r in prj.parse_dispensation_records(spark, folder).where("parse_ok").join(
            rj.decode_feed_records(spark, folder).where("topic = 'dispensations'").select("partition", "offset", "value_text"),
            ["partition", "offset"]).collect():
        doc = rules.bind_root(r["value_text"])
        for i, drug in enumerate([] if doc is rules.NULL else doc.get("dispensedDrugs") or []):
            for field, bind in (("quantityDispensed", rules.bind_int), ("unitQuantityPerDose", rules.bind_double)):
                value = (drug or {}).get(field)
                if isinstance(value, str) or (field == "quantityDispensed" and isinstance(value, float)):
                    expected[r["partition"], r["offset"], i, field] = (json.dumps(value), bind(value))
    out = {tuple(r)[:4]: tuple(r)[4:] for r in prj.quantity_coercion_audit(spark, folder).collect()}
    assert out == expected and out


def test_ranks_and_samples(spark, judged):
    folder, members = tables("sf0.01"), defaultdict(set)
    for at, (text, reason, _, dest) in judged.items():
        if reason is None:
            members[dest].add((*at, text))
    order = sorted(members, key=lambda d: (-len(members[d]), d))
    total = sum(map(len, members.values()))
    out = sorted((tuple(r) for r in rpj.destination_skew(spark, folder).collect()), key=lambda r: r[3])
    assert out == [(d, len(members[d]), len(members[d]) / total, i) for i, d in enumerate(order, 1)]
    picked = defaultdict(list)
    for r in rpj.sample_messages_per_destination(spark, folder).collect():
        picked[r["destination"]].append((r["source_topic"], r["partition"], r["offset"], r["value"]))
    assert set(picked) == set(members)
    for dest, rows in picked.items():
        assert len(rows) == len(set(rows)) == min(5, len(members[dest])) and set(rows) <= members[dest]
