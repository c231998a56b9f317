"""Broker records: subscriptions, decoding and de-duplication.

A raw record has the columns a Kafka source hands over: ``key`` and
``value`` (binary), ``topic``, ``partition``, ``offset``, ``timestamp``,
``timestamp_type`` and ``headers``.  A dump may hold the same position
(topic, partition, offset) more than once when it was read twice; such rows
are identical copies of one record.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from medroute.functions import utf8

POSITION = ("topic", "partition", "offset")


@dataclass(frozen=True)
class Subscription:
    """What one flow reads and where it writes, from the subscriptions table."""

    flow: str
    topics: tuple[str, ...]
    group_id: str | None
    output_topic: str | None
    dead_letter_topic: str | None


def read_subscription(subscriptions: DataFrame, flow: str) -> Subscription:
    """One flow's rows of the subscriptions table, which is configuration: a row per topic.

    A flow has one group, one output and one dead-letter topic at most.
    """
    rows = (
        subscriptions.where(F.col("flow") == flow)
        .select("topic", "group_id", "output_topic", "dead_letter_topic")
        .collect()
    )

    def single(field: str) -> str | None:
        values = sorted({r[field] for r in rows if r[field] is not None})
        if len(values) > 1:
            raise ValueError(f"flow {flow!r} has several values of {field}: {', '.join(values)}")
        return values[0] if values else None

    return Subscription(
        flow=flow,
        topics=tuple(sorted({r["topic"] for r in rows})),
        group_id=single("group_id"),
        output_topic=single("output_topic"),
        dead_letter_topic=single("dead_letter_topic"),
    )


def select_subscribed(records: DataFrame, topics: tuple[str, ...]) -> DataFrame:
    """Records of exactly these topics (case-sensitive).

    A literal ``IN`` list, so the filter reaches the Parquet scan and, for a
    Kafka source, becomes the subscription itself.
    """
    return records.where(F.col("topic").isin(list(topics)))


def decode_records(records: DataFrame) -> DataFrame:
    """Add ``key_text``, ``value_text`` and ``is_valid_utf8``.

    Valid UTF-8 is kept exactly; malformed runs become U+FFFD.  Null stays
    null and empty bytes give ''.
    """
    valid = F.coalesce(utf8.is_valid(F.col("key")), F.lit(True)) & F.coalesce(
        utf8.is_valid(F.col("value")), F.lit(True)
    )
    return records.withColumns(
        {
            "key_text": utf8.decode(F.col("key")),
            "value_text": utf8.decode(F.col("value")),
            "is_valid_utf8": valid,
        }
    )


def distinct_records(records: DataFrame, keys=POSITION) -> DataFrame:
    """One row per record position.

    Copies at one position are identical, so which copy survives does not
    matter.  Call this after projecting to the columns a job needs and after
    any per-record parsing: the shuffle then carries only those columns.

    A keyed running count rather than ``dropDuplicates``: with text columns
    the latter becomes a sort-based aggregate that sorts every map task's
    rows for a partial step that removes almost nothing.  The window shuffles
    once and sorts only on the reduce side (a ``row_number`` filter would be
    rewritten into a map-side group limit, with its own sort).
    """
    keys = list(keys)
    so_far = Window.partitionBy(*keys).orderBy(*keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = records.withColumn("_copy", F.count(F.lit(1)).over(so_far))
    return counted.where(F.col("_copy") == 1).drop("_copy")
