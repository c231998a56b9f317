"""Every token lies in one piece, sequences don't overflow, and little is padded."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from medroute.llm.packing import first_fit_decreasing, pack_all_documents, pack_documents, read_vocabulary
from tests.conftest import tables
from tests.llm.odd_rows import odd_docs


def test_first_fit_decreasing_equals_a_plain_search():
    rng = random.Random(2)
    for n in (0, 1, 2, 50, 300):
        lengths = np.array([rng.randint(1, 100) for _ in range(n)], np.int64)
        bins, offsets = first_fit_decreasing(lengths, 100)
        free, want = [], {}
        for i in sorted(range(n), key=lambda i: -lengths[i]):
            at = next((b for b, f in enumerate(free) if f >= lengths[i]), len(free))
            free += [100] * (at == len(free))
            want[i] = (at, 100 - free[at])
            free[at] -= lengths[i]
        assert dict(enumerate(zip(bins.tolist(), offsets.tolist()))) == want


def check(pieces, texts, length):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    places, by_doc = defaultdict(list), defaultdict(list)
    for r in pieces:
        places[r.sequence_id].append((r.offset, r.length))
        by_doc[r.doc_id].append(r)
    for own in places.values():
        at = 0
        for offset, n in sorted(own):
            assert offset == at
            at += n
        assert at <= length
    assert set(by_doc) == set(texts)
    for i, text in texts.items():
        ids, at = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"), 0
        for r in sorted(by_doc[i], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            crc = r.ids_crc32 if "ids_crc32" in r else zlib.crc32(r.ids)
            assert crc == zlib.crc32(ids[at:at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    return sum(r.length for r in pieces) / (length * len(places))


def test_documents_fill_their_sequences(spark):
    docs = spark.read.parquet(f"{tables('sf0.01')}/documents.parquet").select("doc_id", "text").collect()
    assert check(pack_all_documents(spark, tables("sf0.01")).collect(), dict(map(tuple, docs)), 1024) > 0.97


def test_odd_rows_small_groups_and_empty_tables(spark, odd_docs):
    unique = odd_docs.dropDuplicates(["doc_id"])
    texts = dict(map(tuple, unique.select("doc_id", "text").collect()))
    check(pack_documents(unique, read_vocabulary(), length=16, group_bytes=1000).collect(), texts, 16)
    assert pack_documents(odd_docs, read_vocabulary()).filter("doc_id = 5").count() == 2
    assert pack_documents(odd_docs.limit(0), read_vocabulary()).count() == 0


def test_special_tokens_and_long_white_space_get_the_ids_of_the_tokenizer(spark):
    texts = {1: " " * 3_000_000, 2: "\n" * 3_000_000 + "x", 3: "a<|endoftext|>b <|endoftext|>", 4: "<|endoftext", 5: "a" + " \t" * 200_000 + "b c",
             6: "word " * 5000 + " " * 9_999 + "end"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    check(pack_documents(docs, read_vocabulary()).collect(), texts, 1024)
