"""From raw documents to packed training sequences.

Each stage works on all that the one before it kept, and its result is written
to Parquet before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medroute.llm.mixing import WORD, mix_sources, share_targets
from medroute.llm.near_duplicates import near_duplicates
from medroute.llm.packing import pack_documents, read_vocabulary
from medroute.llm.personal_data import fit, redacted, select_spans, with_candidates
from medroute.llm.quality_rules import keep_good_texts
from medroute.llm.storage import saved
from medroute.sources.tables import read_table


def drop_bad_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the learned quality rules keep; null and empty texts go."""
    return keep_good_texts(docs, read_table(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest id.

    An id names one document: rows that repeat an id and its text count once,
    and rows that share an id go together.  Rows without an id stay.
    """
    again = near_duplicates(docs).filter("not kept").select("doc_id").distinct()
    return docs.join(again, "doc_id", "left_anti").select(docs.columns).dropDuplicates(["doc_id", "text"])


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and ``n_chars`` counted anew."""
    found = with_candidates(docs.select(F.struct(*docs.columns).alias("row"), "text"))
    clean = select_spans(found, fit(found)).select("row", redacted(F.col("text"), F.col("spans")).alias("text"))
    new = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return clean.select(*(new[c].alias(c) if c in new else F.col(f"row.`{c}`") for c in docs.columns))


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them: not at all, once or twice."""
    size = F.regexp_count("text", F.lit(WORD))
    mixed = mix_sources(docs, F.array("source"), size, lambda sizes: share_targets(sizes) if sizes else {})
    return mixed.filter("repeats > 0").withColumn("repeats", F.explode(F.sequence(F.lit(1), "repeats"))).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents in pieces, with their places in sequences of 1024 tokens."""
    return pack_documents(docs, read_vocabulary())


STAGES = [
    ("quality rules", drop_bad_texts),
    ("near duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("source mix", mix_to_targets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Packed sequences of the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir))
    return docs
