"""Streams with state of their own: across stops, with late and repeated records."""

import datetime as dt
import json
from collections import defaultdict

import plain_rules as rules
from conftest import tables
from pyspark.sql import functions as F

from medroute.plans import prime_jobs as prj
from medroute.plans import routing_jobs as rj
from medroute.sources.tables import read_table
from medroute.streaming.prescriptions import stream_unfilled_prescriptions

START = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
HOUR, DAY = dt.timedelta(hours=1), dt.timedelta(days=1)
RAW = ("key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestamp_type int, "
       "headers array<struct<key string, value binary>>")


class Feeds:
    """Dumps in a folder to which a test adds made-up messages, between runs of a stream."""

    def __init__(self, spark, folder):
        self.spark, self.folder, self.offset = spark, folder, 0
        read_table(spark, tables("sf0.001"), "subscriptions").write.parquet(f"{folder}/subscriptions.parquet")

    def add(self, table, rows, topic="prescriptions"):
        data = []
        for at, doc in rows:
            self.offset += 1
            data.append((None, bytearray(json.dumps(doc), "utf-8"), topic, 0, self.offset, at, 0, None))
        self.spark.createDataFrame(data, RAW).coalesce(1).write.mode("append").parquet(f"{self.folder}/{table}.parquet")


def at_hours(*hours, message_id="m"):
    return [(START + HOUR * h, {"msh": {"messageId": message_id, "hmisCode": "A"}}) for h in hours]


# Per message id, the hours at which it arrives in each run of the stream, and those that pass.
ARRIVALS = {
    "in one run": ([(23, 46, 47.5)], {23, 47.5}),
    "across a stop": ([(23,), (46, 47.5)], {23, 47.5}),
    "across two stops": ([(23,), (46,), (47.5,)], {23, 47.5}),
    "late by more than a week": ([(23, 300), (22.9, 46, 47.5, 299)], {23, 47.5, 300}),
    "late and repeated": ([(300,), (23,), (46, 47.5, 23.5)], {300, 23, 47.5}),
    "between others": ([(300, 324), (290, 310, 330, 340)], {300, 324}),
    None: ([(1, 1, 2), (1, 300), (2,)], [1, 1, 2, 1, 300, 2]),
}


def prescription(uuid, patient="p"):
    return {"msh": {"hmisCode": "A 1"}, "prescriptionUuid": uuid, "patientGuid": patient}


def test_each_unfilled_prescription_alerts_once(spark, scratch):
    feeds, days = Feeds(spark, f"{scratch}/in"), lambda *rows: [(START + DAY * d, doc) for d, doc in rows]
    feeds.add("routing_feed", days((1, prescription("never", 7)), (1, prescription("late")), (2, prescription("in time")),
                                   (2, prescription("before")), (3, prescription("never", "other")), (5, prescription("waits"))))
    feeds.add("dispensation_feed", days((1, prescription("before")), (9, prescription("in time"))), "dispensations")
    seen = []
    for end in (6, 9.5, 30):
        for table, topic in (("routing_feed", "prescriptions"), ("dispensation_feed", "dispensations")):
            feeds.add(table, days((end, {"msh": {}})), topic)
        if end == 9.5:
            feeds.add("dispensation_feed", days((8.5, prescription("late"))), "dispensations")
            feeds.add("dispensation_feed", days((11, prescription("waits"))), "dispensations")
        out = stream_unfilled_prescriptions(spark, f"{scratch}/in", folder=f"{scratch}/run").collect()
        assert len({r.prescription_uuid for r in out}) == len(out)
        seen.append({r.prescription_uuid for r in out})
    assert seen == [set(), {"never", "late"}, {"never", "late"}]
    never = next(r for r in out if r.prescription_uuid == "never")
    assert (never.patient_guid, never.facility) == ("7", "A_1")
    assert never.deadline - never.prescribed_at == DAY * 7
    alerts = spark.read.parquet(f"{scratch}/run/alerts")
    assert alerts.count() == 2


def halves(spark, source, target):
    """Both feeds in two parts, by time; yields after each is there."""
    read_table(spark, source, "subscriptions").write.parquet(f"{target}/subscriptions.parquet")
    for part in (F.col("timestamp") < "2026-02-15", F.col("timestamp") >= "2026-02-15"):
        for table in ("routing_feed", "dispensation_feed"):
            read_table(spark, source, table).where(part).coalesce(1).write.mode("append").parquet(f"{target}/{table}.parquet")
        yield


def micros(spark, folder):
    df = rj.decode_feed_records(spark, folder).select("topic", "partition", "offset", F.unix_micros("timestamp").alias("at"), "value_text")
    return {tuple(r[:3]): r for r in df.collect()}


def test_unfilled_prescriptions_equal_judging_whole_tables(spark, scratch):
    source = tables("sf0.01")
    records = micros(spark, source)
    ends = [max(r["at"] for r in records.values() if (r["topic"] == "dispensations") is side) for side in (True, False)]
    first, dispensed = {}, defaultdict(list)
    for (topic, partition, offset), r in sorted(records.items()):
        if topic not in ("prescriptions", "dfz-prescriptions"):
            continue
        try:
            doc = rules.bind_root(r["value_text"])
            msh = None if doc is rules.NULL else rules.bind_header(doc)
        except rules.BindError:
            continue
        uuid = None if msh is None else doc.get("prescriptionUuid")
        if isinstance(uuid, str) and not rules.blank(uuid):
            first[uuid] = min(first.get(uuid, (r["at"],)), (r["at"],))
    for r in prj.parse_dispensation_records(spark, source).where("parse_ok and has_header").collect():
        dispensed[r.prescription_uuid].append(records["dispensations", r.partition, r.offset]["at"])
    week = 7 * 86_400_000_000
    want = {(u, at) for u, (at,) in first.items() if at + week < min(ends) and not any(t <= at + week for t in dispensed[u])}
    for _ in halves(spark, source, f"{scratch}/in"):
        out = stream_unfilled_prescriptions(spark, f"{scratch}/in", folder=f"{scratch}/run")
    got = out.select("prescription_uuid", F.unix_micros("prescribed_at")).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want) > 100
