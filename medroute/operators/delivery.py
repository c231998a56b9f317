"""Delivery bookkeeping over raw broker records: copies, retries, gaps,
consumer positions, record headers and byte-level checks.

Every operator filters or projects before it shuffles, so the wide payload
columns (``value``) cross the network only for the few rows that need them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from medroute.functions import utf8
from medroute.operators.ordering import with_previous
from medroute.sources.commits import committed_positions
from medroute.sources.records import POSITION, distinct_records


def _fingerprint() -> F.Column:
    """All columns of a raw record, with key and value reduced to SHA-256
    digests and lengths so that comparing copies does not move their bytes."""
    return F.struct(
        F.sha2(F.col("key"), 256), F.octet_length("key"),
        F.sha2(F.col("value"), 256), F.octet_length("value"),
        F.col("timestamp"), F.col("timestamp_type"), F.col("headers"),
    )


def redelivered(raw: DataFrame) -> DataFrame:
    """Positions held by two or more rows, with the number of copies and
    whether all copies agree in every column (null equal to null)."""
    fp = _fingerprint()
    return (
        raw.groupBy(*POSITION)
        .agg(F.count(F.lit(1)).alias("copies"), F.min(fp).alias("_lo"), F.max(fp).alias("_hi"))
        .where(F.col("copies") >= 2)
        .select(*POSITION, "copies", F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical"))
    )


def duplicate_ids(messages: DataFrame) -> DataFrame:
    """Message ids held by two or more distinct records of a flow.

    Input columns: flow, topic, partition, offset, message_id, text.
    """
    per_record = distinct_records(
        messages.where(F.col("message_id").isNotNull()).select(
            "flow", *POSITION, "message_id", F.sha2(F.col("text"), 256).alias("text_digest")),
        keys=("flow", *POSITION),
    )
    return (
        per_record.groupBy("flow", "message_id")
        .agg(F.count(F.lit(1)).alias("records"),
             F.count_distinct("text_digest").alias("texts"),
             F.count_distinct("topic").cast("int").alias("topics"))
        .where(F.col("records") >= 2)
    )


def first_deliveries(messages: DataFrame) -> DataFrame:
    """One record per (topic, message_id): the earliest by timestamp, ties to
    the smaller partition, then offset.  Records without a message id are all
    kept (once per position).

    Input columns: topic, partition, offset, timestamp, message_id.  One
    partial ``min`` aggregate does both cases: its key is the message id, or
    the record position when there is none, so the input is read once, each
    task reduces its own records before the shuffle, and a hot id costs no
    more than a cold one.
    """
    by_id = F.col("message_id").isNotNull()
    key = F.when(by_id, F.col("message_id")).otherwise(
        F.concat_ws(":", F.col("partition").cast("string"), F.col("offset").cast("string")))
    first = messages.groupBy("topic", by_id.alias("_by_id"), key.alias("_key")).agg(
        F.min(F.struct("timestamp", "partition", "offset", "message_id")).alias("first"))
    return first.select("topic", F.col("first.partition").alias("partition"),
                        F.col("first.offset").alias("offset"), F.col("first.message_id").alias("message_id"))


def offset_gaps(raw: DataFrame, bucket_size: int = 1 << 20) -> DataFrame:
    """Maximal runs of missing offsets strictly inside each partition.

    Offsets are grouped in fixed buckets of ``bucket_size`` per topic
    partition.  Gaps between neighbours inside a bucket come from a window
    over that bucket only, so no task sorts more than one bucket however
    large a partition grows; gaps that cross buckets come from the small
    table of each bucket's lowest and highest offset.
    """
    offs = raw.select("topic", "partition", "offset").distinct().withColumn(
        "bucket", F.floor(F.col("offset") / bucket_size))
    inside = Window.partitionBy("topic", "partition", "bucket").orderBy("offset")
    within = (offs.withColumn("next", F.lead("offset").over(inside))
              .where(F.col("next") > F.col("offset") + 1)
              .select("topic", "partition", (F.col("offset") + 1).alias("gap_start"),
                      (F.col("next") - 1).alias("gap_end")))
    spans = offs.groupBy("topic", "partition", "bucket").agg(
        F.min("offset").alias("lo"), F.max("offset").alias("hi"))
    after = Window.partitionBy("topic", "partition").orderBy("bucket")
    across = (spans.withColumn("next_lo", F.lead("lo").over(after))
              .where(F.col("next_lo") > F.col("hi") + 1)
              .select("topic", "partition", (F.col("hi") + 1).alias("gap_start"),
                      (F.col("next_lo") - 1).alias("gap_end")))
    return within.unionByName(across).withColumn("size", F.col("gap_end") - F.col("gap_start") + 1)


def commit_regressions(commits: DataFrame) -> DataFrame:
    """Commits that moved a group's position in a partition backwards.

    Commits are ordered by time, ties by offset.  Each commit's predecessor
    comes from :func:`medroute.operators.ordering.with_previous`, bucketed by
    UTC day, so no task holds a partition's whole commit history.
    """
    keys = ["group_id", "topic", "partition", "committed_at", "committed_offset"]
    uniq = commits.select(*keys).dropDuplicates(keys)
    day = F.floor(F.unix_micros("committed_at") / 86_400_000_000)
    prev = with_previous(uniq, ["group_id", "topic", "partition"], ["committed_at", "committed_offset"], day,
                         ["committed_offset"])
    return prev.where(F.col("committed_offset") < F.col("previous_committed_offset")).select(
        *keys, F.col("previous_committed_offset").alias("previous_offset"),
        (F.col("previous_committed_offset") - F.col("committed_offset")).alias("reread"))


def consumer_lag(raw: DataFrame, subscriptions: DataFrame, commits: DataFrame) -> DataFrame:
    """Per (group, topic, partition) with records: the committed position,
    the end offset and the number of distinct records not yet read.

    ``subscriptions`` and the positions hold one row per topic and per
    partition, so both joins are against small tables.
    """
    subs = subscriptions.select("topic", "group_id").distinct()
    recs = raw.select("topic", "partition", "offset").distinct().join(subs, "topic")
    pos = committed_positions(commits)
    joined = recs.join(pos, ["group_id", "topic", "partition"], "left")
    unread = F.col("position").isNull() | (F.col("offset") >= F.col("position"))
    return joined.groupBy("group_id", "topic", "partition").agg(
        F.max("position").alias("position"),
        (F.max("offset") + 1).alias("end_offset"),
        F.count(F.when(unread, True)).alias("behind"),
    )


def header_keys(raw: DataFrame) -> DataFrame:
    """Per (topic, header key): records carrying it, entries, null values."""
    recs = distinct_records(raw.select(*POSITION, "headers"))
    entries = recs.select(*POSITION, F.explode("headers").alias("h")).select(
        *POSITION, F.col("h.key").alias("header_key"), F.col("h.value").isNull().alias("is_null"))
    per_record = entries.groupBy("topic", "header_key", "partition", "offset").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("is_null"), True)).alias("nulls"))
    return per_record.groupBy("topic", "header_key").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("n").cast("bigint").alias("entries"),
        F.sum("nulls").cast("bigint").alias("null_values"),
    )


def invalid_utf8(raw: DataFrame) -> DataFrame:
    """Record fields whose bytes are not valid UTF-8, with the length and the
    position of the first malformed byte.  The check runs before the
    de-duplication, so only invalid fields are shuffled."""
    fields = raw.select(*POSITION, F.explode(F.array(
        F.struct(F.lit("key").alias("field"), F.col("key").alias("bytes")),
        F.struct(F.lit("value").alias("field"), F.col("value").alias("bytes")),
    )).alias("f")).select(*POSITION, "f.field", "f.bytes")
    bad = fields.where(F.col("bytes").isNotNull() & ~utf8.is_valid(F.col("bytes")))
    uniq = distinct_records(bad, keys=(*POSITION, "field"))
    return uniq.select(*POSITION, "field", F.octet_length("bytes").cast("bigint").alias("byte_length"),
                       utf8.first_bad_byte(F.col("bytes")).alias("first_bad_byte"))


def oversized(raw: DataFrame, max_bytes: int = 1_048_576) -> DataFrame:
    """Records whose value has more than ``max_bytes`` bytes."""
    big = raw.where(F.octet_length("value") > max_bytes).select(
        *POSITION, F.octet_length("value").cast("bigint").alias("value_bytes"))
    return distinct_records(big)
