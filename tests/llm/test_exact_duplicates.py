import hashlib
import string
from collections import defaultdict

import numpy as np

from medroute.llm.exact_duplicates import _bits, exact_duplicate_documents, exact_duplicates, repeated_bits, text_digest
from tests.conftest import tables
from tests.llm.odd_rows import odd_docs

FOLD = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def plain(rows):
    """(id, text) rows by comparing whole texts."""
    groups = defaultdict(list)
    for i, text in rows:
        groups[(text or "").translate(FOLD)].append(i)
    out = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        stays = [i == keep for i in ids]
        for n, i in enumerate(ids):
            first = stays[n] and not any(stays[:n])
            out.append((i, keep, len(ids), first, hashlib.sha256(text.encode()).hexdigest()))
    return sorted(out, key=str)


def result(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_documents_equal_a_plain_comparison(spark):
    docs = spark.read.parquet(tables("sf0.01") + "/documents.parquet").select("doc_id", "text")
    assert result(exact_duplicate_documents(spark, tables("sf0.01"))) == plain(docs.collect())


def test_case_folds_only_a_to_z(spark):
    rows = [(1, "ÉCOLE A"), (2, "école a"), (3, "École A"), (4, "ÉCOLE a"), (5, "K"), (6, "K"), (7, " k"), (8, "k")]
    assert result(exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))) == plain(rows)


def test_odd_rows(spark, odd_docs):
    assert result(exact_duplicates(odd_docs)) == plain(odd_docs.select("doc_id", "text").collect())
    assert exact_duplicates(odd_docs.limit(0)).count() == 0


def test_one_text_on_most_rows_and_a_full_filter(spark):
    rows = [(i, "same" if i % 3 else f"text {i // 2}") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert result(exact_duplicates(docs)) == plain(rows)
    assert result(exact_duplicates(docs, filter_bytes=64)) == plain(rows)


def test_filter_finds_every_repeated_text_and_few_others(spark):
    docs = spark.range(20000).selectExpr("cast(case when id < 200 then id div 2 else id end as string) text")
    rows = docs.select(text_digest(docs.text).alias("digest"))
    bits = np.unpackbits(repeated_bits(rows, 1 << 19), bitorder="little")
    hits = [all(bits[list(r[1:])]) for r in rows.select("digest", *_bits(1 << 19)).collect()]
    assert all(hits[:200])
    assert sum(hits[200:]) < 300
