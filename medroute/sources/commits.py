"""Consumer-group positions from a commit log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def committed_positions(commits: DataFrame, group_id: str | None = None) -> DataFrame:
    """One row per (group_id, topic, partition) with its ``position``.

    The position is the offset of the commit with the latest
    ``committed_at``, ties to the larger offset; so a latest reset to a lower
    offset counts, and repeated commit rows change nothing.  ``max_by`` is a
    partial aggregate: each task reduces its commits before the shuffle.
    """
    if group_id is not None:
        commits = commits.where(F.col("group_id") == group_id)
    return commits.groupBy("group_id", "topic", "partition").agg(
        F.max_by("committed_offset", F.struct("committed_at", "committed_offset")).alias("position")
    )


def with_stored(positions: DataFrame, stored: DataFrame | None) -> DataFrame:
    """``positions``, replaced by what later runs have stored (``run`` and
    ``position_after`` per partition), whatever the commit log says."""
    if stored is None:
        return positions
    keys = ["group_id", "topic", "partition"]
    last = stored.groupBy(*keys).agg(F.max_by("position_after", "run").alias("_stored"))
    return positions.join(last, keys, "full").select(*keys, F.coalesce("_stored", "position").alias("position"))


def progress(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Per (topic, partition) of ``records`` the position before a run that
    processes all unread records, how many those are, and the position after."""
    pos = positions.select("topic", "partition", F.col("position").alias("position_before"))
    todo = F.col("position_before").isNull() | (F.col("offset") >= F.col("position_before"))
    rows = records.select("topic", "partition", "offset").distinct().join(F.broadcast(pos), ["topic", "partition"], "left")
    return rows.groupBy("topic", "partition", "position_before").agg(
        F.count(F.when(todo, 1)).alias("processed"), (F.max(F.when(todo, F.col("offset"))) + 1).alias("_next")).select(
        "topic", "partition", "position_before", "processed", F.coalesce("_next", "position_before").alias("position_after"))


def unread(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Records at or after their partition's position; all records of a
    partition without a position.  ``positions`` holds one group only."""
    pos = positions.select("topic", "partition", "position")
    return (
        records.join(pos, ["topic", "partition"], "left")
        .where(F.col("position").isNull() | (F.col("offset") >= F.col("position")))
        .drop("position")
    )


def next_commits(processed: DataFrame) -> DataFrame:
    """Per (topic, partition), the offset to commit after a run: one past the
    last record processed."""
    return processed.groupBy("topic", "partition").agg(
        (F.max("offset") + 1).alias("commit_offset")
    )
