"""Daily patient reports against plain recomputation, day by day."""

import datetime as dt
from collections import Counter, defaultdict

import plain_rules as rules
from conftest import tables
from pyspark.sql import functions as F

from medroute.operators import patient_days
from medroute.plans import patient_jobs as pj
from medroute.plans import prime_jobs as prj

DAY = dt.timedelta(days=1)


def dispensations(spark, source):
    """Facility, patient, header time and next visit of every bound dispensation with a patient and a time."""
    out = []
    for r in prj.parse_dispensation_records(spark, source).where("parse_ok and has_header").collect():
        sent = None if rules.blank(r.msh_timestamp) else rules.header_time(r.msh_timestamp)
        if sent is not None and not rules.blank(r.patient_guid):
            out.append((rules.clean_code(r.msh_hmis_code or ""), r.patient_guid, sent, r.next_visit_date))
    return out


def feed_days(spark, source):
    low, high = spark.read.parquet(f"{source}/dispensation_feed.parquet").agg(
        F.unix_micros(F.min("timestamp")), F.unix_micros(F.max("timestamp"))).first()
    first, last = (dt.date(1970, 1, 1) + DAY * (t // 86_400_000_000) for t in (low, high))
    return [first + DAY * i for i in range((last - first).days + 1)]


def test_patients_in_period_are_close_to_exact_counts(spark, scratch):
    source = tables("sf0.01")
    served = defaultdict(set)
    for facility, patient, sent, _ in dispensations(spark, source):
        served[facility, sent.date()].add(patient)
    want = {}
    for last in feed_days(spark, source):
        period = {last - DAY * i for i in range(7)}
        for facility in {f for f, day in served if day in period}:
            want[last - DAY * 6, last, facility] = len(set().union(*(served.get((facility, d), ()) for d in period)))
    got = pj.patients_in_period(spark, source).collect()
    assert {tuple(r[:3]) for r in got} == set(want) and len(got) == len(want)
    assert all(abs(r.patients_estimate - want[tuple(r[:3])]) <= 0.05 * want[tuple(r[:3])] for r in got)

    # Adding the same messages again, as after a failed run, changes no answer.
    for _ in range(2):
        pj.store_daily_patients(spark, source, f"{scratch}/store")
    again = pj.patients_in_period(spark, source, store=f"{scratch}/store")
    assert sorted(again.collect(), key=str) == sorted(got, key=str)


def test_large_periods_and_late_additions(spark, scratch):
    day = dt.date(2026, 2, 1)
    for part in range(3):  # 40,000 patients a part, half of them known from the part before
        ids = spark.range(part * 20000, part * 20000 + 40000)
        parsed = ids.selectExpr("true parse_ok", "true has_header", "concat('p', id) patient_guid", "'A' msh_hmis_code",
                                f"timestamp_ntz'2026-02-0{part + 1} 10:00:00' message_time")
        patient_days.patient_sketches(parsed).write.mode("append").parquet(f"{scratch}/store")
    periods = [(day, day), (day, day + DAY * 2), (day + DAY, day + DAY * 30), (day + DAY * 2, day)]
    got = {(r.first_day, r.last_day): r.patients_estimate for r in pj.patients_in_period(
        spark, scratch, periods, store=f"{scratch}/store").collect()}
    for period, n in zip(periods[:3], (40000, 80000, 60000)):
        assert abs(got.pop(period) - n) <= 0.05 * n
    assert not got


def plain_coverage(rows, days):
    covered = defaultdict(set)
    for facility, patient, sent, until in rows:
        try:
            end = dt.date.fromisoformat(until) if until and len(until) == 10 else None
        except ValueError:
            end = None
        for day in days:
            if end is not None and sent.date() <= day < end:
                covered[facility, day].add(patient)
    return Counter({k: len(v) for k, v in covered.items()})


def test_patients_on_treatment_equal_a_count_day_by_day(spark):
    source = tables("sf0.01")
    want = plain_coverage(dispensations(spark, source), feed_days(spark, source))
    got = pj.patients_on_treatment(spark, source).collect()
    assert {(r.facility, r.day): r.patients for r in got} == want and len(got) == len(want) > 100


def test_overlapping_supplies_count_once(spark):
    at = dt.datetime(2026, 2, 3, 9)
    rows = [("A", "p", at, "2026-02-10"), ("A", "p", at, "2026-02-06"), ("A", "p", at + DAY * 2, "2026-02-07"),
            ("A", "p", at + DAY * 12, "2026-02-20"), ("A", "q", at - DAY * 30, "2026-02-05"), ("B", "p", at, "2026-02-04"),
            (None, "p", at, "9999-12-31"), ("A", "r", at, "2026-02-03"), ("A", "r", at, "2026-02-30"), ("A", "r", at, None)]
    schema = "facility string, patient_guid string, message_time timestamp_ntz, next_visit_date string"
    df, no_time = spark.createDataFrame(rows, schema), spark.createDataFrame([("A", "s", None, "2026-02-20")], schema)
    days = [dt.date(2026, 2, 1) + DAY * i for i in range(28)]
    got = {(r.facility, r.day): r.patients for r in patient_days.patients_on_treatment(df.union(no_time), days[0], days[-1]).collect()}
    assert got == plain_coverage(rows, days)
