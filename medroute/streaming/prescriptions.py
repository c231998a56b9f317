"""Alerts on prescriptions that nobody has filled in time.

Prescriptions and dispensations are read as two streams and joined.  A
prescription waits in the join's state, which the checkpoint keeps, until a
dispensation names it or its time has passed on both feeds; then it comes out
without a partner.  A dispensation stays known, since a prescription may arrive
after it.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medroute.operators import care
from medroute.operators.dispensations import with_dispensation
from medroute.operators.headers import with_headers
from medroute.operators.sinks import read_existing
from medroute.plans import flows
from medroute.session import run_dir, stream_state_in_rocksdb
from medroute.settings import TWIN_PREFIX
from medroute.sources.records import decode_records
from medroute.sources.tables import DISPENSATION_FEED, ROUTING_FEED, read_table
from medroute.streaming.jobs import table_stream

PRESCRIPTIONS = "prescriptions"


def _prescribed(records: DataFrame, topics) -> DataFrame:
    own = [t for t in (PRESCRIPTIONS, TWIN_PREFIX + PRESCRIPTIONS) if t in topics]
    return care.prescribed_patients(with_headers(decode_records(records.where(F.col("topic").isin(own)))))


def _dispensed(records: DataFrame) -> DataFrame:
    return care.dispensed_prescriptions(with_dispensation(decode_records(records)))


def alert_writer(path: str, wait_days: int):
    """A ``foreachBatch`` function that appends one alert for each prescription that has none yet.

    The earliest message of a prescription sets its deadline, and comes out first.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        new = care.first_messages(batch, wait_days)
        old = read_existing(batch.sparkSession, path, new.schema)
        if old is not None:
            new = new.join(old.select("prescription_uuid"), "prescription_uuid", "left_anti")
        new.write.mode("append").parquet(path)

    return write


def stream_unfilled_prescriptions(spark: SparkSession, tables_dir: str, wait_days: int = 7,
                                  folder: str | None = None) -> DataFrame:
    """Each prescription that no dispensation named within ``wait_days``, once.

    The stream alerts when the deadline is a day old on both feeds, the time
    allowed to late records.  Deadlines of that last day are judged on the
    tables' last prescriptions and returned with the alerts.
    """
    folder = folder or run_dir(spark, "stream_unfilled_prescriptions")
    topics = flows.subscription(spark, tables_dir, "routing").topics
    lateness = _dt.timedelta(days=1)
    feeds = [table_stream(spark, tables_dir, t).withWatermark("timestamp", f"{lateness.days} days")
             for t in (ROUTING_FEED, DISPENSATION_FEED)]
    stream = care.unfilled_messages(_prescribed(feeds[0], topics), _dispensed(feeds[1]), wait_days)
    with stream_state_in_rocksdb(spark):
        stream.writeStream.option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).foreachBatch(
            alert_writer(f"{folder}/alerts", wait_days)).start().awaitTermination()

    routing, dispensations = (read_table(spark, tables_dir, t) for t in (ROUTING_FEED, DISPENSATION_FEED))
    ends = [feed.agg(F.unix_micros(F.max("timestamp"))).first()[0] for feed in (routing, dispensations)]
    empty = care.first_messages(_prescribed(routing.limit(0), topics), wait_days)
    alerts = read_existing(spark, f"{folder}/alerts", empty.schema)
    alerts = empty if alerts is None else alerts
    if None in ends:
        return alerts
    # A day more than needed does no harm: prescriptions with an alert are left out again.
    since = min(ends) - (2 * lateness + _dt.timedelta(days=wait_days)) // _dt.timedelta(microseconds=1)
    last = _prescribed(routing.where(F.col("timestamp") >= F.timestamp_micros(F.lit(since))), topics)
    due = care.first_messages(care.unfilled_messages(last, _dispensed(dispensations), wait_days), wait_days).where(
        F.col("deadline") < F.timestamp_micros(F.lit(min(ends))))
    return alerts.unionByName(due.join(alerts.select("prescription_uuid"), "prescription_uuid", "left_anti"))
