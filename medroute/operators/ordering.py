"""The previous row of each row in a per-key order, without sorting a hot
key's rows in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_previous(df: DataFrame, keys, order, bucket: F.Column, carry) -> DataFrame:
    """Add ``previous_<c>`` for each column ``c`` of ``carry``: the values of
    the row just before, among rows with equal ``keys``, in ``order``.

    ``bucket`` must never decrease along ``order`` (for example the day of
    the first order column).  Rows are windowed per key and bucket, so no
    task holds more than one bucket of a key; a copy of each bucket's last row
    stands before the first row of the key's next non-empty bucket.  It is
    shuffled there like any other row: without a join, no table of all keys can
    be broadcast.  Adds nothing else.
    """
    keys, order, carry = list(keys), list(order), list(carry)
    staged = df.withColumn("_bucket", bucket)
    summary = staged.groupBy(*keys, "_bucket").agg(
        F.max(F.struct(*order, *[F.col(c).alias(f"_c_{c}") for c in carry])).alias("_last"))
    by_bucket = Window.partitionBy(*keys).orderBy("_bucket")
    handed = summary.select(
        *keys, F.lead("_bucket").over(by_bucket).alias("_bucket"), *[F.col("_last")[f"_c_{c}"].alias(c) for c in carry],
        F.lit(True).alias("_handed")).where(F.col("_bucket").isNotNull())
    rows = staged.withColumn("_handed", F.lit(False)).unionByName(handed, allowMissingColumns=True)
    in_bucket = Window.partitionBy(*keys, "_bucket").orderBy(F.desc("_handed"), *order)
    return rows.select("*", *[F.lag(c).over(in_bucket).alias(f"previous_{c}") for c in carry]).where(
        ~F.col("_handed")).drop("_bucket", "_handed")


def with_latest(df: DataFrame, keys, order, bucket: F.Column, value: str) -> DataFrame:
    """Replace ``value`` by the last one that is not null, up to each row in ``order`` among equal ``keys``.

    ``bucket`` is as in :func:`with_previous`, and so no task holds more than
    one bucket of a key; the last value of each is handed on by a summary with
    one row per key and bucket, as a row that stands before those of the bucket.
    """
    keys, order = list(keys), list(order)
    staged = df.withColumn("_bucket", bucket)
    summary = staged.groupBy(*keys, "_bucket").agg(
        F.max_by(value, F.when(F.col(value).isNotNull(), F.struct(*order))).alias("_last"))
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    handed = summary.select(*keys, "_bucket", F.last("_last", ignorenulls=True).over(earlier).alias(value),
                            F.lit(True).alias("_handed")).where(F.col(value).isNotNull())
    rows = staged.withColumn("_handed", F.lit(False)).unionByName(handed, allowMissingColumns=True)
    so_far = Window.partitionBy(*keys, "_bucket").orderBy(F.desc("_handed"), *order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return rows.withColumn(value, F.last(value, ignorenulls=True).over(so_far)).where(~F.col("_handed")).select(*df.columns)
