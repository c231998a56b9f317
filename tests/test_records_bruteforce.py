"""Record-level jobs agree with a brute-force recomputation in plain Python."""

import datetime as dt
import json
import os
from collections import defaultdict

import plain_rules as rules
import pytest
from conftest import DATA_ROOT, tables

from medroute.plans import delivery_jobs as dj
from medroute.plans import patient_jobs as pj
from medroute.plans import prime_jobs as prj
from medroute.plans import resume_jobs as rsj
from medroute.plans import routing_jobs as rj
from medroute.sources.tables import read_feeds, read_table


def folders():
    out = [tables("sf0.01")]
    if os.path.isdir(os.path.join(DATA_ROOT, "odd")):
        out.append(os.path.join(DATA_ROOT, "odd"))
    return out


def raw_records(spark, folder):
    """Distinct raw records of both dumps, keyed by position."""
    rows = read_feeds(spark, folder).collect()
    return {(r["topic"], r["partition"], r["offset"]): r for r in rows}


def decode(b):
    return None if b is None else bytes(b).decode("utf-8", errors="replace")


@pytest.mark.parametrize("folder", folders())
def test_decode_and_invalid_utf8(spark, folder):
    raw = raw_records(spark, folder)
    got = {(r["topic"], r["partition"], r["offset"]): r for r in rj.decode_feed_records(spark, folder).collect()}
    assert set(got) == set(raw)
    bad = {}
    for pos, r in raw.items():
        valid = True
        for field in ("key", "value"):
            b = r[field]
            if b is None:
                continue
            try:
                bytes(b).decode("utf-8")
            except UnicodeDecodeError as err:
                valid = False
                bad[(*pos, field)] = (len(b), err.start)
        g = got[pos]
        assert g["is_valid_utf8"] == valid
        if valid:
            assert g["key_text"] == decode(r["key"]) and g["value_text"] == decode(r["value"])
        else:
            assert "�" in (g["key_text"] or "") + (g["value_text"] or "")
    mine = {(r["topic"], r["partition"], r["offset"], r["field"]): (r["byte_length"], r["first_bad_byte"])
            for r in dj.invalid_utf8_records(spark, folder).collect()}
    assert mine == bad


@pytest.mark.parametrize("folder", folders())
def test_extra_properties(spark, folder):
    texts = {(r["topic"], r["partition"], r["offset"]): r["value_text"]
             for r in rj.decode_feed_records(spark, folder).collect()}
    got = {(r["topic"], r["partition"], r["offset"]): r["props"]
           for r in rj.routing_extra_properties(spark, folder).collect()}
    expected = {}
    for r in rj.parse_routing_headers(spark, folder).where("parse_ok").collect():
        pos = (r["topic"], r["partition"], r["offset"])
        doc = rules.bind_root(texts[pos])
        if doc is rules.NULL:
            continue
        expected[pos] = {k: v for k, v in doc.items() if k != "msh"}
    assert set(got) == set(expected)
    for pos, props in got.items():
        want = expected[pos]
        assert set(props) == set(want)
        for k, v in want.items():
            if isinstance(v, str):
                assert props[k] == v
            elif v is None:
                assert props[k] is None
            else:
                assert json.loads(props[k]) == v


@pytest.mark.parametrize("folder", folders())
def test_envelopes_and_previews(spark, folder):
    texts = {(r["topic"], r["partition"], r["offset"]): r["value_text"]
             for r in rj.decode_feed_records(spark, folder).collect()}
    cls = {(r["topic"], r["partition"], r["offset"]): r for r in rj.classify_routing_records(spark, folder).collect()}
    for r in rj.dead_letter_envelopes(spark, folder).collect():
        pos = (r["topic"], r["partition"], r["offset"])
        err = cls[pos]["error"].replace('"', "'")
        t = texts[pos]
        assert r["envelope"] == '{"error":"' + err + '","originalMessage":' + ("null" if t is None else t) + "}"
        assert r["dead_letter_topic"] == "dead-letters"
    for r in rj.audit_routing_rejects(spark, folder).collect():
        pos = (r["topic"], r["partition"], r["offset"])
        assert r["preview"] == (texts[pos][:200] if r["reason"] == "parse_error" else None)


def test_resume_routing_from_commits(spark):
    folder = tables("sf0.01")
    commits = read_table(spark, folder, "offset_commits").where("group_id = 'message-router'").collect()
    pos = {}
    for c in commits:
        k = (c["topic"], c["partition"])
        order = (c["committed_at"], c["committed_offset"])
        if k not in pos or order > pos[k][0]:
            pos[k] = (order, c["committed_offset"])
    routed = rj.route_feeds(spark, folder).collect()
    expected = {tuple(r) for r in routed
                if (r["source_topic"], r["partition"]) not in pos
                or r["offset"] >= pos[(r["source_topic"], r["partition"])][1]}
    assert {tuple(r) for r in rsj.resume_routing(spark, folder).collect()} == expected
    nxt = {(r["topic"], r["partition"]): r["commit_offset"] for r in rsj.next_routing_commits(spark, folder).collect()}
    last = defaultdict(int)
    for r in expected:
        last[(r[0], r[1])] = max(last[(r[0], r[1])], r[2] + 1)
    assert nxt == dict(last)


def test_explode_and_overdue(spark):
    folder = tables("sf0.01")
    parsed = prj.parse_dispensation_records(spark, folder).where("parse_ok").collect()
    assert prj.explode_drugs(spark, folder).count() == sum(len(r["drugs"] or []) for r in parsed)
    as_of = dt.date(2026, 3, 20)
    latest = pj.latest_dispensation_per_patient(spark, folder).collect()
    expected = set()
    for r in latest:
        t = r["next_visit_date"]
        try:
            d = dt.date.fromisoformat(t) if t and len(t) == 10 and t[4] == "-" and t[7] == "-" else None
        except ValueError:
            d = None
        if d is not None and d < as_of:
            expected.add((r["patient_guid"], r["facility"], d, (as_of - d).days))
    got = {tuple(r) for r in pj.overdue_next_visits(spark, folder, as_of).collect()}
    assert got == expected


def test_topic_names(spark):
    folder = tables("sf0.01")
    for r in rj.topic_names(spark, folder).collect():
        name = "h-" + r["clean_code"] + "_m-PR"
        assert r["destination"] == name and r["length"] == len(name)
        assert r["is_valid"] == rules.valid_topic(name)
    roles = {(r["name"], r["role"]): r["is_valid"] for r in rj.validate_names(spark, folder).collect()}
    assert roles[("dead-letters", "dead_letter")] and roles[("dispensations-prime", "output")]
    assert all(v == rules.valid_topic(n) for (n, _), v in roles.items())
