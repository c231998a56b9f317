"""Totals of a group on each of its rows, however large one group is."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTS = 64  # so many tasks at most share the rows of one group


def with_totals(rows: DataFrame, key: str, by: str, totals: dict[str, tuple[Column, Callable[[str], Column]]]) -> DataFrame:
    """``rows`` with a column per total of the rows with an equal ``key``; nulls are one group.

    Each total is an aggregate of rows and the function that merges its partial
    results.  ``by`` tells the rows of a group apart and deals them to
    ``PARTS`` parts, so that no task gets a whole large group.  ``rows`` is read
    twice.
    """
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(by), F.lit(PARTS)).cast("int"))
    partial = dealt.groupBy(key, "_part").agg(*(first.alias(name) for name, (first, _) in totals.items()))
    whole = partial.groupBy(F.col(key).alias("_key")).agg(
        *(merge(name).alias(name) for name, (_, merge) in totals.items()), F.collect_list("_part").alias("_parts"))
    whole = whole.select("_key", *totals, F.explode("_parts").alias("_dealt"))
    same = dealt[key].eqNullSafe(whole["_key"]) & (dealt["_part"] == whole["_dealt"])
    return dealt.join(whole, same).drop("_part", "_key", "_dealt")
