"""Reports over classified routing records: destinations, feeds, volumes,
lags and samples.

Inputs are one row per distinct record with at least ``topic`` (the input
feed), ``timestamp``, ``destination``, ``raw_code`` and ``reason``.  Every
report aggregates with partial (map-side) aggregation first, so a hot
destination costs one row per task before the shuffle; windows run only
over the small aggregated tables (one row per destination or per day).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from medroute.functions import times
from medroute.session import saved
from medroute.settings import TWIN_PREFIX
from medroute.sources.records import distinct_records


def base_feed(topic: F.Column) -> F.Column:
    """The feed name with a leading twin prefix removed."""
    return F.regexp_replace(topic, f"^{TWIN_PREFIX}", "")


def routed(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNull())


def destination_catalog(routed_rows: DataFrame) -> DataFrame:
    return routed_rows.groupBy("destination").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.count_distinct("raw_code").alias("raw_codes"),
        F.count_distinct("topic").cast("int").alias("feeds"),
    )


def destination_counts(routed_rows: DataFrame) -> DataFrame:
    return routed_rows.groupBy("destination").agg(F.count(F.lit(1)).alias("records"))


def destination_skew(routed_rows: DataFrame) -> DataFrame:
    """Destinations ranked by routed volume, with their share of it.

    A rank is the number of destinations in earlier groups plus the place in
    the own one.  Groups share a volume and the first letters of the name, so
    no task sorts all destinations; only the table of volumes, which has far
    fewer rows, is summed up in one.
    """
    # The counts are read several times below, and the messages behind them only once.
    counts = saved(destination_counts(routed_rows), "destination_counts").withColumn("_start", F.substring("destination", 1, 6))
    groups = counts.groupBy("records", "_start").agg(F.count(F.lit(1)).alias("_n"))
    volumes = groups.groupBy("records").agg(F.sum("_n").alias("_n"))
    larger = Window.orderBy(F.desc("records")).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("records").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    above = volumes.select("records", F.coalesce(F.sum("_n").over(larger), F.lit(0)).alias("_above"))
    before = groups.select("records", "_start", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("records", "_start").orderBy("destination"))
    return counts.withColumn("_place", place).join(before, ["records", "_start"]).join(above, "records").select(
        "destination", "records", (F.col("records") / _total(counts)).alias("share"),
        (F.col("_above") + F.col("_before") + F.col("_place")).cast("int").alias("rank"))


def _total(counts: DataFrame) -> Column:
    return counts.agg(F.sum("records")).scalar()


def twin_comparison(routed_rows: DataFrame) -> DataFrame:
    twin = F.col("topic").startswith(TWIN_PREFIX)
    return routed_rows.groupBy(base_feed(F.col("topic")).alias("feed"), "destination").agg(
        F.count(F.when(~twin, True)).alias("base_records"),
        F.count(F.when(twin, True)).alias("dfz_records"),
    )


def daily_volume(routed_rows: DataFrame) -> DataFrame:
    return routed_rows.groupBy(
        "destination", base_feed(F.col("topic")).alias("feed"),
        times.utc_date(F.col("timestamp")).alias("day"),
    ).agg(F.count(F.lit(1)).alias("records"))


def first_seen(routed_rows: DataFrame) -> DataFrame:
    firsts = routed_rows.groupBy("destination").agg(F.min("timestamp").alias("first_ts"))
    per_day = firsts.groupBy(times.utc_date(F.col("first_ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("new_destinations"))
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.withColumn("total_destinations", F.sum("new_destinations").over(running).cast("bigint"))


def hourly_health(classified: DataFrame) -> DataFrame:
    """Per feed and UTC hour: records, rejects and value bytes.  Input needs
    ``value_bytes`` (the raw value length, null for a null value)."""
    return classified.groupBy(
        F.col("topic").alias("source_topic"), times.utc_hour_start(F.col("timestamp")).alias("hour"),
    ).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("reason").isNotNull(), True)).alias("rejected"),
        F.sum(F.coalesce(F.col("value_bytes"), F.lit(0))).cast("bigint").alias("bytes"),
    )


def sender_mix(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("has_header")).groupBy(
        F.col("topic").alias("source_topic"), "sending_application", "message_type",
    ).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("reason").isNotNull(), True)).alias("rejected"),
    )


def code_collisions(routed_rows: DataFrame) -> DataFrame:
    pairs = routed_rows.groupBy("destination", "raw_code").agg(F.count(F.lit(1)).alias("records"))
    codes = Window.partitionBy("destination")
    return (pairs.withColumn("_codes", F.count(F.lit(1)).over(codes))
            .where(F.col("_codes") >= 2).drop("_codes"))


def lag_quantiles(lags: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """p50, p90 and p99 of ``lag`` per ``source_topic``; rank error at most
    1/accuracy of each topic's count."""
    q = F.percentile_approx("lag", [0.5, 0.9, 0.99], accuracy)
    return lags.groupBy("source_topic").agg(q.alias("q")).select(
        "source_topic", F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p90"), F.col("q")[2].cast("double").alias("p99"))


def hot_destinations(routed_rows: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Destinations with at least ``min_share`` of routed records.

    One pass: a partial count per destination, then a comparison with the
    total over the small per-destination table.  The counts are exact, which
    is within any approximation bound.
    """
    counts = destination_counts(routed_rows)
    return (counts.where(F.col("records") >= F.lit(min_share) * _total(counts))
            .select("destination", F.col("records").alias("estimated_records")))


def volume_anomalies(daily: DataFrame, history_days: int = 14, min_history: int = 5,
                     threshold: float = 3.0) -> DataFrame:
    """Facility-days whose volume departs from the facility's recent history.

    ``daily``: destination, day, records.  Days without traffic count as
    zero only between a facility's first and last active day.  The expected
    volume is the mean of the previous ``history_days`` days; a day is an
    ``anomaly`` when it lies more than ``threshold`` standard deviations (at
    least one record) from it.  Days with fewer than ``min_history`` days
    before them can't be judged; they are listed too, with the status
    ``insufficient history`` and no score.
    """
    per_day = daily.groupBy("destination", "day").agg(F.sum("records").alias("records"))
    span = per_day.groupBy("destination").agg(F.min("day").alias("d0"), F.max("day").alias("d1"))
    grid = span.select("destination", F.explode(F.sequence("d0", "d1")).alias("day"))
    full = grid.join(per_day, ["destination", "day"], "left").fillna(0, ["records"])
    hist = (Window.partitionBy("destination").orderBy(F.unix_date("day"))
            .rangeBetween(-history_days, -1))
    stats = full.select(
        "destination", "day", "records",
        F.avg("records").over(hist).alias("expected"),
        F.stddev_pop("records").over(hist).alias("spread"),
        F.count(F.lit(1)).over(hist).alias("history"),
    )
    scale = F.greatest(F.col("spread"), F.lit(1.0))
    z = (F.col("records") - F.col("expected")) / scale
    judged = F.col("history") >= min_history
    return (stats.withColumn("z_score", F.when(judged, z))
            .where(~judged | (F.abs(F.col("z_score")) > threshold))
            .select("destination", "day", F.col("records").cast("bigint").alias("records"), "expected", "z_score",
                    F.when(judged, "anomaly").otherwise("insufficient history").alias("status")))


def sample_per_destination(routed_rows: DataFrame, k: int = 5, seed: int = 0) -> DataFrame:
    """min(k, n) distinct records per destination, chosen at random.

    Input: routed rows with topic, partition, offset, destination and value;
    copies of a record may repeat.  Each record gets a seeded hash score of
    its position, so copies score and rank alike, and the k smallest scores
    win.  Spark applies the limit inside each task before it shuffles, so a
    hot destination sends k records per task at most.
    """
    scored = routed_rows.select("destination", F.col("topic").alias("source_topic"), "partition", "offset", "value",
                                F.xxhash64(F.lit(seed), "topic", "partition", "offset").alias("_score"))
    smallest = Window.partitionBy("destination").orderBy("_score", "source_topic", "partition", "offset")
    picked = scored.withColumn("_rank", F.dense_rank().over(smallest)).where(F.col("_rank") <= k)
    return distinct_records(picked.drop("_score", "_rank"), keys=("source_topic", "partition", "offset"))


def reject_trend(classified: DataFrame) -> DataFrame:
    """Rejected records per UTC day, feed and reason: whether a sender's fix
    took effect shows as its reason disappearing from one day on."""
    rejected = classified.where(F.col("reason").isNotNull())
    return rejected.groupBy(
        times.utc_date(F.col("timestamp")).alias("day"), F.col("topic").alias("source_topic"), "reason",
    ).agg(F.count(F.lit(1)).alias("records"))
