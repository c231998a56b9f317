"""Sharding by a consistent-hash ring with virtual nodes and bounded loads.

Each shard owns many points of a ring, and a row goes to the shard that owns
the next point clockwise of its own hash.  No shard takes more than its
capacity: rows that find a shard full go on clockwise to the next one with
room.  So the balance is guaranteed, while most rows stay where they are when
the number of shards changes.

The ring is cut into a fixed number of cells.  Rows are counted per cell, the
cells are dealt to the shards, and each row finds its shard by its rank in its
cell.  What is planned on the driver and broadcast has at most one entry per
cell and shard, whatever the number of rows.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from medroute.sources.tables import read_table

CELLS = 1 << 13
VIRTUAL_NODES = 128


def _point(name: str) -> int:
    return int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest(), "big")


def clockwise(shards: int) -> list[list[int]]:
    """For each cell, all shards in the order in which their points follow it."""
    points = sorted((_point(f"shard {s} point {v}"), s) for s in range(shards) for v in range(VIRTUAL_NODES))
    out: list[list[int]] = []
    at = 0
    for cell in range(CELLS):
        while at < len(points) and points[at][0] < cell * (1 << 64) // CELLS:
            at += 1
        order: dict[int, None] = {}
        for k in range(len(points)):
            order.setdefault(points[(at + k) % len(points)][1])
            if len(order) == shards:
                break
        out.append(list(order))
    return out


def capacities(rows: int, shards: int, slack: float) -> list[int]:
    """Rows that each shard may take; without slack they add up to ``rows`` and differ by one at most."""
    if slack:
        return [-int(-rows * (1 + slack) // shards)] * shards
    return [rows // shards + (s < rows % shards) for s in range(shards)]


def deal_cells(counts: dict[int, int], shards: int, slack: float) -> list[tuple[int, int, int, int, int]]:
    """``(cell, first rank, end rank, shard, first slot)`` for all rows of all cells."""
    room = capacities(sum(counts.values()), shards, slack)
    filled, order, plan = [0] * shards, clockwise(shards), []
    # Cells come in a fixed random order, so that no part of the ring is served last as a whole.
    for cell in sorted(counts, key=lambda c: _point(f"cell {c}")):
        at = 0
        for shard in order[cell]:
            take = min(counts[cell] - at, room[shard] - filled[shard])
            if take > 0:
                plan.append((cell, at, at + take, shard, filled[shard]))
                filled[shard] += take
                at += take
    return plan


def assign_shards(rows: DataFrame, key: Column, shards: int, slack: float = 0.0) -> DataFrame:
    """``rows`` with the columns ``shard`` and ``slot``, a gapless number from 0 within the shard.

    ``slack`` is the share by which a shard may exceed the mean; with 0 the
    shards' counts differ by one at most, and more slack moves fewer rows when
    shards are added.  Rows with equal keys are ordered by their other
    columns; a null key counts as a key.  Existing columns named ``shard`` or
    ``slot`` are replaced.
    """
    names = [c for c in rows.columns if c not in ("shard", "slot")]
    placed = rows.select(F.struct(*names).alias("row"), F.xxhash64(key).alias("point"))
    placed = placed.withColumn("cell", F.shiftrightunsigned("point", 64 - CELLS.bit_length() + 1).cast("int"))
    counts = {r["cell"]: r["count"] for r in placed.groupBy("cell").count().collect()}
    plan = rows.sparkSession.createDataFrame(
        deal_cells(counts, shards, slack), "at_cell int, first long, end long, shard int, first_slot long")
    ranked = placed.withColumn("rank", F.row_number().over(Window.partitionBy("cell").orderBy("point", "row")) - 1)
    found = ranked.join(F.broadcast(plan), (F.col("cell") == F.col("at_cell"))
                        & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("end")))
    return found.select("row.*", "shard", (F.col("first_slot") + F.col("rank") - F.col("first")).alias("slot"))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document in one of eight shards that hold equally many."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return assign_shards(docs, F.col("doc_id"), 8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
