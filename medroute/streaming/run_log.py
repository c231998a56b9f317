"""The routing stream with a log of what each batch did.

The outputs are written once per record position, as in
:func:`medroute.streaming.jobs.run_records`, and the figures of the log are
observed on the rows while they are written, so no batch is read a second time.

An output row carries the number of its batch.  A batch that is repeated
after a failure therefore finds which of its rows are there already, counts
them as its own, and writes only the missing ones.  Its log entries come last:
they are missing exactly when the batch has to be repeated.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from medroute.operators.sinks import RECORD, earlier_rows, read_existing
from medroute.plans import flows
from medroute.session import run_dir
from medroute.sources.tables import ROUTING_FEED
from medroute.streaming.jobs import routing_stream, table_stream

LOG_SCHEMA = ("batch long, source_topic string, partition int, first_offset long, last_offset long, "
              "records long, rejected long, late long, latest_micros long")


def partition_figures(parts: list[tuple[str, int]], latest: int | None, late_after: _dt.timedelta) -> dict[str, Column]:
    """Per topic partition, numbered, the aggregates that make up its log entry."""
    at = F.unix_micros("timestamp")
    is_late = F.lit(False) if latest is None else at < latest - late_after // _dt.timedelta(microseconds=1)
    figures = {}
    for i, (topic, partition) in enumerate(parts):
        own = (F.col("source_topic") == topic) & (F.col("partition") == partition)
        figures |= {
            f"first_offset_{i}": F.min(F.when(own, F.col("offset"))), f"last_offset_{i}": F.max(F.when(own, F.col("offset"))),
            f"records_{i}": F.count_if(own), f"rejected_{i}": F.count_if(own & F.col("reason").isNotNull()),
            f"late_{i}": F.count_if(own & is_late), f"latest_micros_{i}": F.max(F.when(own, at))}
    return figures


class LoggedWriter:
    """A ``foreachBatch`` function that writes routed records to ``output`` and a log to ``log``.

    A record counts as late when its time is more than ``late_after`` before
    the latest one of earlier batches.  The log is read when the stream
    starts; from then on the writer knows what it has logged.
    """

    def __init__(self, spark: SparkSession, output: str, log: str, late_after: _dt.timedelta = _dt.timedelta(days=1)):
        self.spark, self.output, self.log, self.late_after = spark, output, log, late_after
        self.schema = StructType.fromDDL(LOG_SCHEMA)
        logged = read_existing(spark, log, self.schema)
        self.latest, self.last = (None, -1) if logged is None else logged.agg(
            F.max("latest_micros"), F.coalesce(F.max("batch"), F.lit(-1))).first()

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id <= self.last:
            return  # logged, so its outputs are complete
        rows = batch.dropDuplicates(RECORD).withColumn("batch", F.lit(batch_id).cast("long")).persist()
        try:
            held = rows.select("day", "source_topic", "partition").distinct().collect()
            if held:
                entries = self._write(rows, sorted({r["day"] for r in held}), sorted({tuple(r[1:]) for r in held}))
                self._log([{"batch": batch_id, **entry} for entry in entries])
        finally:
            rows.unpersist()
        self.last = batch_id

    def _write(self, rows: DataFrame, days: list[_dt.date], parts: list[tuple[str, int]]) -> list[dict]:
        """Write the rows that no batch has written yet; returns the log entries of all that belong to this one."""
        written = earlier_rows(rows.sparkSession, self.output, rows.schema, days)
        if written is None:
            own = rows.withColumn("written_by", F.lit(None).cast("long"))
        else:
            own = rows.join(written.select(*RECORD, F.col("batch").alias("written_by")), RECORD, "left").where(
                F.col("written_by").isNull() | (F.col("written_by") == F.col("batch")))
        seen = Observation()
        # Observed behind the last shuffle: adaptive execution drops what lies before an empty one.
        observed = own.hint("rebalance", "day").observe(
            seen, *(f.alias(name) for name, f in partition_figures(parts, self.latest, self.late_after).items()))
        observed.where(F.col("written_by").isNull()).select(*rows.columns).write.mode("append").partitionBy(
            "day").parquet(self.output)
        names, got = [f.name for f in self.schema.fields[3:]], seen.get
        return [{"source_topic": topic, "partition": partition, **{n: got[f"{n}_{i}"] for n in names}}
                for i, (topic, partition) in enumerate(parts) if got[f"records_{i}"]]

    def _log(self, entries: list[dict]) -> None:
        if entries:
            self.spark.createDataFrame(entries, self.schema).coalesce(1).write.mode("append").parquet(self.log)
            self.latest = max(t for t in (self.latest, *(e["latest_micros"] for e in entries)) if t is not None)


def routing_run_log(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Run the routing stream and return its log: a row per batch and topic partition that it had records of.

    Outputs, log and checkpoint lie in ``folder``; a later run with the same
    folder goes on from there.
    """
    folder = folder or run_dir(spark, "routing_run_log")
    sub = flows.subscription(spark, tables_dir, "routing")
    stream = routing_stream(table_stream(spark, tables_dir, ROUTING_FEED), sub.topics, flows.dead_letter_topic(sub),
                            carry=("timestamp",))
    log = f"{folder}/log"
    writer = LoggedWriter(spark, f"{folder}/output", log)
    stream.writeStream.option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).foreachBatch(
        writer).start().awaitTermination()
    found = read_existing(spark, log, writer.schema)
    return (spark.createDataFrame([], writer.schema) if found is None else found).drop("latest_micros")
