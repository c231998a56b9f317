"""Exact duplicates by two passes over a Bloom filter.

The first pass counts, for every bit of the filter, whether two rows or more
set it.  The second pass looks up each row: a text that occurs twice finds
all its bits set twice, and so do a few others by chance.  Only these rows are
shuffled and compared by the digest of their text; all others pass straight
through.

The filter is sent to every task, so its size is bounded.  Up to
``filter_bytes`` it has 16 bits a row, and about one unique row in 200 is
shuffled for nothing.  For more rows than that this share rises, which costs
time but changes no result.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medroute.llm.groups import with_totals
from medroute.llm.storage import saved
from medroute.sources.tables import read_table

PROBES = 3
BITS_PER_ROW = 16
BLOCK_BITS = 32768  # what one value of bitmap_construct_agg holds


def text_digest(text: Column) -> Column:
    """SHA-256 of a text with A-Z lower-cased; null counts as empty."""
    folded = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.unhex(F.sha2(folded.cast("binary"), 256))


def _bits(size: int) -> list[Column]:
    """The bits of a row's digest in a filter of ``size`` bits, a power of two."""
    return [F.xxhash64("digest", F.lit(i)).bitwiseAND(F.lit(size - 1)) for i in range(PROBES)]


def repeated_bits(rows: DataFrame, size: int) -> np.ndarray:
    """The filter of ``size`` bits, as bytes, in which a bit is set when two rows or more have it."""
    bit = F.col("bit") + 1  # the bitmap functions count from 1
    blocks = (rows.select(F.explode(F.array(*_bits(size))).alias("bit")).groupBy("bit").count().filter("count > 1")
              .groupBy(F.bitmap_bucket_number(bit).alias("block"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")))
    out = np.zeros(max(size, BLOCK_BITS) // 8, np.uint8)
    for block, bits in blocks.toLocalIterator():
        at = (block - 1) * BLOCK_BITS // 8
        out[at:at + BLOCK_BITS // 8] = np.frombuffer(bits, np.uint8)
    return out


def _look_up(filter_bits):
    def run(batches):
        found = filter_bits.value
        for batch in batches:
            again = np.ones(batch.num_rows, bool)
            for i in range(PROBES):
                bit = batch.column(f"bit_{i}").to_numpy()
                again &= (found[bit >> 3] >> (bit & 7).astype(np.uint8) & 1).astype(bool)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-PROBES], pa.array(again)],
                                             [*batch.schema.names[:-PROBES], "again"])
    return run


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     filter_bytes: int = 1 << 26) -> DataFrame:
    """Per row of ``docs``: ``(id_col, keep_id, group_size, kept, text_sha256)``.

    Texts are equal when they are identical after lower-casing A-Z.  Of equal
    texts the row with the largest id, ``keep_id``, is kept; of rows that
    repeat this id as well, one is.  Null texts count as empty, so they equal
    each other and empty ones.  A row without an id is kept only when no row of
    its group has one.  Other columns are not read.
    """
    rows = saved(docs.select(F.col(id_col).alias("id"), text_digest(F.col(text_col)).alias("digest"),
                             F.monotonically_increasing_id().alias("row")))
    size = 1 << min((rows.count() * BITS_PER_ROW).bit_length(), (8 * filter_bytes).bit_length() - 1)
    found = docs.sparkSession.sparkContext.broadcast(repeated_bits(rows, size))
    probes = [bit.alias(f"bit_{i}") for i, bit in enumerate(_bits(size))]
    marked = saved(rows.select("*", *probes).mapInArrow(_look_up(found), rows.schema.add("again", "boolean")))

    groups = with_totals(marked.filter("again"), "digest", "row", {
        "group_size": (F.count("*"), F.sum), "keep": (F.max(F.struct("id", "row")), F.max)})
    alone = marked.filter("not again").select(
        "*", F.lit(1).cast("long").alias("group_size"), F.struct("id", "row").alias("keep"))
    return groups.unionByName(alone).select(
        F.col("id").alias(id_col), F.col("keep.id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which row stays for the text of every document."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))
