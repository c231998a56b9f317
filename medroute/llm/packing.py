"""Packing tokenised documents into training sequences of one length.

A document longer than a sequence fills whole sequences with its first pieces.
The rests are packed by first-fit decreasing: longest first, each into the
first sequence with room, which a tournament tree over the sequences' free
space finds in logarithmic time.  Documents are dealt to random groups that
are packed independently, each in one task of bounded size.
"""

from __future__ import annotations

import base64
import os
import re
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from medroute.sources.tables import read_table

#: How the byte-level vocabulary splits text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


#: A run of white space that the fast encoder's pattern can't take.
LONG_SPACE = re.compile(r"\s{10000}")


@dataclass(frozen=True)
class Vocabulary:
    """One vocabulary in two forms: a rank file (a base64 token and its id per line) and a tokenizer file."""

    ranks: bytes
    tokenizer: bytes


class Encoder:
    """Token ids of texts, as the tokenizer file gives them.

    Most texts go through the rank file, several times as fast.  Texts that
    hold a special token or a very long run of white space go through the
    tokenizer itself.
    """

    def __init__(self, vocabulary: Vocabulary):
        pairs = (line.split() for line in vocabulary.ranks.splitlines() if line)
        self.fast = tiktoken.Encoding("corpus", pat_str=SPLIT, special_tokens={},
                                      mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})
        self.whole = Tokenizer.from_buffer(vocabulary.tokenizer)
        self.special = [token.content for token in self.whole.get_added_tokens_decoder().values()]

    def ids(self, text: str) -> list[int]:
        if any(token in text for token in self.special) or (len(text) >= 10000 and LONG_SPACE.search(text)):
            return self.whole.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)


@lru_cache(maxsize=1)
def _encoder(vocabulary: Vocabulary) -> Encoder:
    return Encoder(vocabulary)


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each item and its offset there; ties go by position."""
    leaves = 1 << max(0, len(lengths) - 1).bit_length()
    free = [capacity] * (2 * leaves)  # free[1] is the root; each inner node has the larger of its two
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for item in np.argsort(-lengths, kind="stable"):
        need, node = int(lengths[item]), 1
        while node < leaves:
            node *= 2
            if free[node] < need:
                node += 1
        bins[item], offsets[item] = node - leaves, capacity - free[node]
        free[node] -= need
        while node > 1:
            node //= 2
            free[node] = max(free[2 * node], free[2 * node + 1])
    return bins, offsets


def _pieces(vocabulary: Vocabulary, length: int, end_token: int):
    def run(batches):
        encoder = _encoder(vocabulary)
        for batch in batches:
            for a in range(0, len(batch), 256):
                part = batch.slice(a, 256)
                ids = [np.array([*encoder.ids(x.as_py() or ""), end_token], "<u4") for x in part.column(1)]
                at = np.array([(i, k) for i, x in enumerate(ids) for k in range(0, len(x), length)])
                rows, starts = at[:, 0], at[:, 1]
                yield pa.RecordBatch.from_arrays([
                    part.column(0).take(pa.array(rows)), pa.array([len(ids[i]) for i in rows], pa.int64()),
                    pa.array(starts, pa.int64()), pa.array([ids[i][k:k + length].tobytes() for i, k in at], pa.binary()),
                ], ["id", "doc_tokens", "start", "ids"])
    return run


def _pack(length: int):
    def run(group: pa.Table) -> pa.Table:
        group = group.sort_by([("id", "ascending"), ("start", "ascending"), ("ids", "ascending")])
        lengths = pa.compute.binary_length(group["ids"]).to_numpy().astype(np.int64) // 4
        bins, offsets = first_fit_decreasing(lengths, length)
        first = group["place"].to_numpy() << 32  # a group has far fewer sequences than that
        return group.drop_columns("place").append_column("length", pa.array(lengths)).append_column(
            "sequence_id", pa.array(first + bins)).append_column("offset", pa.array(offsets))
    return run


def pack_documents(docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text", length: int = 1024,
                   end_token: int = 0, group_bytes: int = 16 << 20) -> DataFrame:
    """Per piece ``(id_col, doc_tokens, start, ids, length, sequence_id, offset)``.

    ``ids`` holds little-endian unsigned 32-bit token ids; every document ends in ``end_token``, which also stands alone for null and empty
    texts.  Groups hold about ``group_bytes`` of text.  Rows that repeat are
    packed each for itself, rows without an id too.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = 1 + total // group_bytes
    pieces = rows.mapInArrow(_pieces(vocabulary, length, end_token), f"id {kind}, doc_tokens long, start long, ids binary")
    packed = pieces.withColumn("place", F.pmod(F.xxhash64("id", "start", "ids"), F.lit(groups))).groupBy("place").applyInArrow(
        _pack(length), f"id {kind}, doc_tokens long, start long, ids binary, length long, sequence_id long, offset long")
    return packed.withColumnRenamed("id", id_col)


def read_vocabulary(folder: str | None = None) -> Vocabulary:
    """The byte-level vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    content = []
    for name in ("byte_bpe_50k.tiktoken", "byte_bpe_50k.json"):
        with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
            content.append(file.read())
    return Vocabulary(*content)


def pack_all_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of every document with its place in a sequence of 1024 tokens, and a checksum of its ids."""
    packed = pack_documents(read_table(spark, tables_dir, "documents"), read_vocabulary())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
