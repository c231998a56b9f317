"""Physical plans have the shape that scales: one parse per message, no
Python in the routing path, filters at the scan, one shuffle."""

import datetime as dt
import re

from conftest import tables

from medroute.operators.care import PROFILE_DETAILS, overlapping_supplies, with_profiles
from medroute.operators.patients import facility_moves, intervals
from medroute.plans import prime_jobs as prj
from medroute.plans import routing_jobs as rj

SERVED = ("partition int, offset long, timestamp timestamp, message_id string, patient_guid string, facility string, "
          "message_time timestamp_ntz, next_visit_date string, drugs array<struct<medication_id string>>")
TIME = dt.datetime(2026, 2, 1)


def stored(spark, folder, rows, schema):
    """Rows read from a file so small that Spark would broadcast them."""
    path = f"{folder}/{len(schema)}"
    spark.createDataFrame(rows, schema).write.parquet(path)
    return spark.read.parquet(path)


def served(spark, folder):
    """Dispensations that are made up for the tests."""
    return stored(spark, folder, [(0, i, TIME, f"m{i}", "p", f"F{i}", TIME + dt.timedelta(days=i), "2026-03-01", [("d",)])
                                   for i in range(3)], SERVED)


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_route_feeds_plan(spark):
    df = rj.route_feeds(spark, tables("sf0.01"))
    df.count()
    text = plan_text(df)
    assert len(re.findall(r"from_json", text)) == 1
    assert "EvalPython" not in text
    assert "PushedFilters: [In(topic," in text or "PushedFilters: [IsNotNull(topic), In(topic," in text
    assert len(re.findall(r"Exchange hashpartitioning", text)) == 1


def test_dispensation_parse_plan(spark):
    df = prj.classify_prime(spark, tables("sf0.01"), "2026-02-15 00:00:00")
    df.count()
    text = plan_text(df)
    assert len(re.findall(r"from_json", text)) == 1
    assert "EvalPython" not in text


def test_aggregates_are_partial(spark):
    df = rj.routing_outcome_counts(spark, tables("sf0.01"))
    df.count()
    text = plan_text(df)
    assert "partial_count" in text


def test_profiles_are_found_without_a_broadcast(spark, scratch):
    details = ", ".join(f"{c} string" for _, c in PROFILE_DETAILS)
    versions = stored(spark, scratch, [("p", TIME, None, *"abcdef")], f"patient_guid string, valid_from timestamp_ntz, valid_to timestamp_ntz, {details}")
    df = with_profiles(served(spark, scratch), versions)
    assert "Broadcast" not in plan_text(df)


def test_supplies_are_compared_without_a_broadcast(spark, scratch):
    persons = stored(spark, scratch, [("p", "p")], "patient_guid string, person_id string")
    df = overlapping_supplies(served(spark, scratch), persons)
    assert "Broadcast" not in plan_text(df)


def test_intervals_need_no_join(spark, scratch):
    assert "Join" not in plan_text(intervals(served(spark, scratch)))


def test_facility_moves_need_no_join(spark, scratch):
    assert "Join" not in plan_text(facility_moves(served(spark, scratch)))
