"""Facility codes one typing error apart, found by equal forms instead of comparing all pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _without(code: Column, i: Column) -> Column:
    return F.concat(F.substring(code, F.lit(1), i - 1), F.substring(code, i + 1, F.length(code)))


def _swapped(code: Column, i: Column) -> Column:
    return F.concat(F.substring(code, F.lit(1), i - 1), F.substring(code, i + 1, F.lit(1)), F.substring(code, i, F.lit(1)),
                    F.substring(code, i + 2, F.length(code)))


def mistyped_codes(codes: DataFrame) -> DataFrame:
    """Pairs of codes that one typing error turns into each other, the rarer one as ``code``.

    ``codes``: ``code`` and ``records``, a row per code.  An error inserts,
    removes or replaces a character or swaps two neighbours.  Each kind leaves a
    trace that is equal in both codes: a replaced character, what is left
    without it and its place; an extra one, the longer code without it; a swap,
    one code with the swap undone.  Codes are joined on these traces.
    """
    code, size = F.col("code"), F.length("code")
    places = F.sequence(F.lit(1), size)
    replaced = F.transform(places, lambda i: F.concat(F.lit("r"), i.cast("string"), F.lit(":"), _without(code, i)))
    shorter = F.transform(places, lambda i: F.concat(F.lit("d:"), _without(code, i)))
    swaps = F.when(size > 1, F.transform(F.sequence(F.lit(1), size - 1), lambda i: F.concat(F.lit("s:"), _swapped(code, i))))
    rows = codes.where(size > 0)
    left = rows.select("code", "records", F.explode(F.array_distinct(F.concat(
        replaced, shorter, F.coalesce(swaps, F.array().cast("array<string>"))))).alias("trace"))
    right = rows.select(F.col("code").alias("other"), F.col("records").alias("other_records"), F.explode(F.concat(
        replaced, F.array(F.concat(F.lit("d:"), code), F.concat(F.lit("s:"), code)))).alias("trace"))
    ahead = (F.col("records") > F.col("other_records")) | ((F.col("records") == F.col("other_records")) & (code < F.col("other")))
    pairs = left.join(right, "trace").where(code != F.col("other"))
    return pairs.select(
        F.when(ahead, F.col("other")).otherwise(code).alias("code"), F.when(ahead, code).otherwise(F.col("other")).alias("likely_code"),
        F.least("records", "other_records").alias("records"), F.greatest("records", "other_records").alias("likely_records")).distinct()
