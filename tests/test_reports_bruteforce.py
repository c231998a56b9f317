"""Reports agree with a brute-force recomputation in plain Python from the
parsed records."""

import datetime as dt
from collections import defaultdict

import pytest
import plain_rules as rules
from conftest import tables
from pyspark.sql import functions as F

from medroute.operators.dispensations import with_message_time
from medroute.plans import flows
from medroute.plans import patient_jobs as pj
from medroute.plans import report_jobs as rpj
from medroute.plans import routing_jobs as rj

FOLDER = tables("sf0.01")


def as_set(df):
    return {tuple(r) for r in df.collect()}


def blank(s):
    return rules.blank(s)


@pytest.fixture(scope="module")
def dispensations(spark):
    """First delivery per (topic, message id), computed in Python."""
    parsed = with_message_time(flows.parsed_dispensations(spark, FOLDER)).where("parse_ok and has_header")
    rows = parsed.select("topic", "partition", "offset", "timestamp", "message_id", "message_time",
                         "msh_hmis_code", "patient_guid", "art_number", "clinician_id", "next_visit_date",
                         "drugs").collect()
    best, no_id = {}, {}
    for r in rows:
        d = r.asDict()
        d["facility"] = rules.clean_code(d["msh_hmis_code"]) if d["msh_hmis_code"] is not None else None
        if d["message_id"] is None:
            no_id[(d["topic"], d["partition"], d["offset"])] = d
            continue
        key = (d["topic"], d["message_id"])
        order = (d["timestamp"], d["partition"], d["offset"])
        if key not in best or order < best[key][0]:
            best[key] = (order, d)
    return [d for _, d in best.values()] + list(no_id.values())


def test_patients_per_facility(spark, dispensations):
    acc = defaultdict(lambda: (set(), set(), 0))
    for d in dispensations:
        p, a, n = acc[d["facility"]]
        if not blank(d["patient_guid"]):
            p.add(d["patient_guid"])
        if not blank(d["art_number"]):
            a.add(d["art_number"])
        acc[d["facility"]] = (p, a, n + 1)
    expected = {(f, len(p), len(a), n) for f, (p, a, n) in acc.items()}
    assert as_set(pj.distinct_patients_per_facility(spark, FOLDER)) == expected
    approx = {f: e for f, e in pj.approx_distinct_patients(spark, FOLDER).collect()}
    for f, (p, _, _) in acc.items():
        exact = len(p)
        assert abs(approx[f] - exact) <= (2 if exact < 40 else 0.05 * exact)


def test_latest_and_intervals(spark, dispensations):
    dated = [d for d in dispensations if not blank(d["patient_guid"]) and d["message_time"] is not None]
    by_patient = defaultdict(list)
    for d in dated:
        by_patient[d["patient_guid"]].append(d)
    latest, gaps = set(), set()
    for g, ds in by_patient.items():
        ds.sort(key=lambda d: (d["message_time"], d["timestamp"], d["partition"], d["offset"]))
        last = ds[-1]
        latest.add((g, last["message_id"], last["message_time"], last["facility"], last["next_visit_date"]))
        for prev, cur in zip(ds, ds[1:]):
            days = (cur["message_time"] - prev["message_time"]) / dt.timedelta(days=1)
            gaps.add((g, cur["message_id"], prev["message_id"], round(days, 9)))
    assert as_set(pj.latest_dispensation_per_patient(spark, FOLDER)) == latest
    got = {(a, b, c, round(d, 9)) for a, b, c, d in pj.dispensation_intervals(spark, FOLDER).collect()}
    assert got == gaps


def test_clinicians_and_medications(spark, dispensations):
    clin = defaultdict(lambda: [0, set(), 0])
    daily = defaultdict(lambda: [None, 0])
    totals = defaultdict(int)
    for d in dispensations:
        c = clin[(d["facility"], d["clinician_id"])]
        c[0] += 1
        if not blank(d["patient_guid"]):
            c[1].add(d["patient_guid"])
        drugs = d["drugs"] or []
        c[2] += sum(1 for x in drugs if x is not None)
        for x in drugs:
            if x is None or blank(x["medication_id"]):
                continue
            q = x["quantity_dispensed"]
            totals[(d["facility"], x["medication_id"])] += q or 0
            if d["message_time"] is None:
                continue
            k = (d["facility"], x["medication_id"], d["message_time"].date())
            if q is not None:
                daily[k][0] = (daily[k][0] or 0) + q
            daily[k][1] += 1
    assert as_set(pj.clinician_dispensing_counts(spark, FOLDER)) == {
        (f, c, n, len(p), lines) for (f, c), (n, p, lines) in clin.items()}
    assert as_set(pj.medication_daily_totals(spark, FOLDER)) == {
        (f, m, day, q, n) for (f, m, day), (q, n) in daily.items()}
    per_fac = defaultdict(list)
    for (f, m), q in totals.items():
        per_fac[f].append((m, q))
    top = set()
    for f, meds in per_fac.items():
        meds.sort(key=lambda mq: (-mq[1], mq[0]))
        top |= {(f, i + 1, m, q) for i, (m, q) in enumerate(meds[:10])}
    assert as_set(pj.top_medications_per_facility(spark, FOLDER)) == top


def test_identity_links(spark):
    parsed = flows.parsed_dispensations(spark, FOLDER).where("parse_ok")
    pairs = [(r[0], r[1]) for r in parsed.select("patient_guid", "art_number").collect()]
    recs, _ = flows.routing_records(spark, FOLDER)
    from medroute.operators.headers import extra_properties, with_headers

    prof = recs.where(F.regexp_replace("topic", "^dfz-", "") == "patient-profiles")
    for r in extra_properties(with_headers(prof)).select(
            F.col("props")["patientGuid"], F.col("props")["artNumber"]).collect():
        pairs.append((r[0], r[1]))
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    guids = set()
    for g, a in pairs:
        if blank(g):
            continue
        guids.add(g)
        find(("g", g))
        if not blank(a):
            parent[find(("g", g))] = find(("a", a))
    comp = defaultdict(lambda: (set(), set()))
    for node in list(parent):
        gs, arts = comp[find(node)]
        (gs if node[0] == "g" else arts).add(node[1])
    expected = set()
    for gs, arts in comp.values():
        for g in gs:
            expected.add((g, min(gs), len(gs), len(arts)))
    assert as_set(pj.patient_identity_links(spark, FOLDER)) == expected


@pytest.fixture(scope="module")
def routed(spark):
    cls = rj.classify_routing_records(spark, FOLDER)
    ts = rj.decode_feed_records(spark, FOLDER).select("topic", "partition", "offset", "timestamp", "value_text")
    return [r.asDict() for r in cls.join(ts, ["topic", "partition", "offset"]).collect()]


def test_destination_reports(spark, routed):
    ok = [r for r in routed if r["reason"] is None]
    cat = defaultdict(list)
    for r in ok:
        cat[r["destination"]].append(r)
    expected = {(d, len(rs), min(r["timestamp"] for r in rs), max(r["timestamp"] for r in rs),
                 len({r["raw_code"] for r in rs}), len({r["topic"] for r in rs})) for d, rs in cat.items()}
    assert as_set(rpj.destination_catalog(spark, FOLDER)) == expected
    ranked = sorted(((d, len(rs)) for d, rs in cat.items()), key=lambda x: (-x[1], x[0]))
    skew = {(d, n, i + 1) for i, (d, n) in enumerate(ranked)}
    got = rpj.destination_skew(spark, FOLDER).collect()
    assert {(r["destination"], r["records"], r["rank"]) for r in got} == skew
    assert sum(r["share"] for r in got) == pytest.approx(1.0)
    twins = defaultdict(lambda: [0, 0])
    for r in ok:
        twins[(r["topic"].removeprefix("dfz-"), r["destination"])][r["topic"].startswith("dfz-")] += 1
    assert as_set(rpj.dfz_twin_comparison(spark, FOLDER)) == {(f, d, b, z) for (f, d), (b, z) in twins.items()}
    codes = defaultdict(lambda: defaultdict(int))
    for r in ok:
        codes[r["destination"]][r["raw_code"]] += 1
    coll = {(d, c, n) for d, cs in codes.items() if len(cs) >= 2 for c, n in cs.items()}
    assert as_set(rpj.code_collisions(spark, FOLDER)) == coll
    hot = {(d, n) for d, n in ranked if n >= 0.05 * len(ok)}
    assert as_set(rpj.hot_destination_detection(spark, FOLDER)) == hot


def test_volume_reports(spark, routed):
    ok = [r for r in routed if r["reason"] is None]
    daily = defaultdict(int)
    first = {}
    for r in ok:
        day = r["timestamp"].date()
        daily[(r["destination"], r["topic"].removeprefix("dfz-"), day)] += 1
        first[r["destination"]] = min(first.get(r["destination"], r["timestamp"]), r["timestamp"])
    assert as_set(rpj.facility_daily_volume(spark, FOLDER)) == {(d, f, day, n) for (d, f, day), n in daily.items()}
    new = defaultdict(int)
    for ts in first.values():
        new[ts.date()] += 1
    running, expected = 0, set()
    for day in sorted(new):
        running += new[day]
        expected.add((day, new[day], running))
    assert as_set(rpj.facility_first_seen(spark, FOLDER)) == expected


def test_sample_is_whole_and_seeded(spark, routed):
    ok = defaultdict(set)
    for r in routed:
        if r["reason"] is None:
            ok[r["destination"]].add((r["topic"], r["partition"], r["offset"]))
    s1 = rpj.sample_messages_per_destination(spark, FOLDER, k=3, seed=7).collect()
    s2 = rpj.sample_messages_per_destination(spark, FOLDER, k=3, seed=7).collect()
    assert sorted(map(tuple, s1)) == sorted(map(tuple, s2))
    got = defaultdict(set)
    for r in s1:
        got[r["destination"]].add((r["source_topic"], r["partition"], r["offset"]))
    assert set(got) == set(ok)
    for d, picked in got.items():
        assert len(picked) == min(3, len(ok[d]))
        assert picked <= ok[d]


def test_reject_trend(spark, routed):
    acc = defaultdict(int)
    for r in routed:
        if r["reason"] is not None:
            acc[(r["timestamp"].date(), r["topic"], r["reason"])] += 1
    assert as_set(rpj.dead_letter_reason_trend(spark, FOLDER)) == {(d, t, why, n) for (d, t, why), n in acc.items()}


def test_facility_moves(spark, dispensations):
    by_patient = defaultdict(list)
    for d in dispensations:
        if not blank(d["patient_guid"]) and d["message_time"] is not None:
            by_patient[d["patient_guid"]].append(d)
    expected = set()
    for g, ds in by_patient.items():
        ds.sort(key=lambda d: (d["message_time"], d["timestamp"], d["partition"], d["offset"]))
        for prev, cur in zip(ds, ds[1:]):
            if prev["facility"] != cur["facility"]:
                expected.add((g, cur["message_id"], cur["message_time"], prev["facility"], cur["facility"]))
    assert as_set(pj.patient_facility_moves(spark, FOLDER)) == expected


def test_forecast_equals_a_plain_fit(spark, dispensations):
    weekly = defaultdict(lambda: defaultdict(int))
    for d in dispensations:
        for drug in d["drugs"] or [] if d["message_time"] is not None else []:
            if drug is not None and not blank(drug["medication_id"]):
                day = d["message_time"].date()
                weekly[d["facility"], drug["medication_id"]][day - dt.timedelta(day.weekday())] += drug["quantity_dispensed"] or 0
    last = max(w for q in weekly.values() for w in q)
    found = {(r.facility, r.medication_id, r.week_start): r.forecast_quantity for r in pj.medication_demand_forecast(spark, FOLDER).collect()}
    assert len(found) == 4 * len(weekly) and any(f is None for f, _ in weekly)
    for (facility, medication), q in weekly.items():
        n = (last - min(q)).days // 7 + 1
        xs, ys = list(range(1 - n, 1)), [q.get(last + dt.timedelta(7 * x), 0) for x in range(1 - n, 1)]
        mx, my = sum(xs) / n, sum(ys) / n
        slope = sum((x - mx) * (y - my) for x, y in zip(xs, ys)) / sum((x - mx) ** 2 for x in xs) if n > 1 else 0
        for h in range(1, 5):
            want = max(0, my + slope * (h - mx))
            assert found[facility, medication, last + dt.timedelta(7 * h)] == pytest.approx(want, abs=1e-6)


def test_anomalies_are_far_from_their_history(spark):
    from statistics import fmean, pstdev

    volume = defaultdict(lambda: defaultdict(int))
    for r in rpj.facility_daily_volume(spark, FOLDER).collect():
        volume[r["destination"]][r["day"]] += r["records"]
    want = {}
    for destination, days in volume.items():
        first = min(days)
        series = [days.get(first + dt.timedelta(i), 0) for i in range((max(days) - first).days + 1)]
        for i, n in enumerate(series):
            history = series[max(0, i - 14):i]
            if i < 5:
                want[destination, first + dt.timedelta(i)] = (n, None)
            elif abs(score := (n - fmean(history)) / max(1, pstdev(history))) > 3:
                want[destination, first + dt.timedelta(i)] = (n, pytest.approx(score))
    rows = rpj.facility_volume_anomalies(spark, FOLDER).collect()
    assert {(r["destination"], r["day"]): (r["records"], r["z_score"]) for r in rows} == want
    assert all((r["status"] == "anomaly") == (r["z_score"] is not None) for r in rows)
    assert len(rows) == len(want) and any(z is not None for _, z in want.values())


def test_lag_quantiles_within_rank_bounds(spark):
    import math

    recs, _ = flows.routing_records(spark, FOLDER)
    from medroute.operators.headers import with_headers

    rows = rj.decode_feed_records(spark, FOLDER).select("topic", "partition", "offset", "timestamp").join(
        with_headers(recs).select("topic", "partition", "offset", "has_header", "msh_timestamp"),
        ["topic", "partition", "offset"]).dropDuplicates(["topic", "partition", "offset"]).collect()
    lags = defaultdict(list)
    for r in rows:
        if not r["has_header"] or blank(r["msh_timestamp"]):
            continue
        mt = rules.header_time(r["msh_timestamp"])
        if mt is None:
            continue
        ts = r["timestamp"].replace(tzinfo=None)
        lags[r["topic"]].append((ts - mt).total_seconds())
    got = {r["source_topic"]: r for r in rpj.arrival_lag_quantiles(spark, FOLDER).collect()}
    assert set(got) == set(lags)
    for topic, values in lags.items():
        values.sort()
        n = len(values)
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            lo = values[max(0, math.floor((q - 0.01) * n) - 1)]
            hi = values[min(n - 1, math.ceil((q + 0.01) * n))]
            assert lo <= got[topic][col] <= hi


def test_arrival_lag_by_facility(spark):
    parsed = with_message_time(flows.parsed_dispensations(spark, FOLDER))
    rows = parsed.select("topic", "partition", "offset", "timestamp", "message_time", "msh_hmis_code").dropDuplicates(
        ["topic", "partition", "offset"]).collect()
    acc = defaultdict(list)
    for r in rows:
        if r["message_time"] is None:
            continue
        fac = rules.clean_code(r["msh_hmis_code"]) if r["msh_hmis_code"] is not None else None
        acc[fac].append((r["timestamp"].replace(tzinfo=None) - r["message_time"]).total_seconds())
    got = {r["facility"]: r for r in pj.arrival_lag_by_facility(spark, FOLDER).collect()}
    assert set(got) == set(acc)
    for fac, lags in acc.items():
        g = got[fac]
        assert g["records"] == len(lags) and g["late"] == sum(1 for x in lags if x > 86_400)
        assert g["min_lag"] == pytest.approx(min(lags)) and g["max_lag"] == pytest.approx(max(lags))
        assert g["avg_lag"] == pytest.approx(sum(lags) / len(lags))


def test_with_previous_crosses_buckets(spark):
    from medroute.operators.ordering import with_previous

    # Made-up rows: one hot key spread over several days, gaps of empty days, ties broken by offset.
    rows = [("hot", dt.datetime(2026, 2, d, h), o, f"m{d}-{h}-{o}") for d, h, o in
            [(1, 5, 1), (1, 5, 0), (1, 9, 2), (3, 1, 3), (3, 23, 4), (7, 0, 5)]]
    rows += [("cold", dt.datetime(2026, 2, 2, 8), 9, "c1")]
    df = spark.createDataFrame(rows, "k string, t timestamp, offset bigint, id string")
    got = {r["id"]: r["previous_id"] for r in
           with_previous(df, ["k"], ["t", "offset"], F.to_date("t"), ["id"]).collect()}
    ordered = sorted((r for r in rows if r[0] == "hot"), key=lambda r: (r[1], r[2]))
    expected = {"c1": None, ordered[0][3]: None}
    expected.update({cur[3]: prev[3] for prev, cur in zip(ordered, ordered[1:])})
    assert got == expected
