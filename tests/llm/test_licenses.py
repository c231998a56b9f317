"""License names against a plain search, and quotations with changed words."""

import random
import re
from collections import defaultdict
from importlib.resources import files

from medroute.llm import licenses
from medroute.llm.licenses import TEMPLATES, document_licenses, license_spans, scan_licenses
from tests.conftest import tables
from tests.llm.odd_rows import odd_docs

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


def plain(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    places = sorted((i, label) for phrase, label in PHRASES.items() for i in range(len(words))
                    if words[i:i + len(phrase.split())] == phrase.split())
    return (len(words), len(places), places[0][0] if places else None, places[-1][0] if places else None,
            ",".join(sorted({x for _, x in places})))


def test_named_licenses_equal_a_plain_search(spark):
    docs = spark.read.parquet(f"{tables('sf0.01')}/documents.parquet")
    texts = {r.doc_id: r.text for r in docs.select("doc_id", "text").collect()}
    found = document_licenses(spark, tables("sf0.01")).collect()
    assert {r.doc_id: tuple(r)[1:6] for r in found} == {i: plain(t) for i, t in texts.items()}
    for r in found:
        assert set(r.base_labels.split(",")) - {""} <= set(r.labels.split(",")) and 0 <= r.score <= 1
        assert ("cc" in r.labels.split(",")) == ("Licensed under CC BY-NC" in texts[r.doc_id])


def test_quotations_with_changed_words_are_found_where_they_stand(spark):
    grant = TEMPLATES[1][1].replace("free of charge", "free of any charge").replace("copy", "COPY")
    rows = [(1, f"intro words here {grant} and more"), (2, "Permission is hereby granted"), (3, grant + " " + "x " * 50 + grant)]
    found = license_spans(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id").collect()
    assert {(r.doc_id, r.label) for r in found} == {(1, "mit"), (3, "mit")}
    assert next(r.first_word for r in found if r.doc_id == 1) == 3
    assert len([r for r in found if r.doc_id == 3]) == 2


def test_other_wordings_and_passages_from_within_a_license_are_found(spark):
    texts = {
        "Photo: Licensed under CC BY 4.0": "cc", "text is CC BY-SA 3.0, enjoy": "cc", "(CC BY-NC-ND 2.5)": "cc",
        "a Creative Commons Attribution-ShareAlike 4.0 International License": "cc",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "mpl",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.": "isc",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, "
        "use, compile, sell, or distribute this software": "unlicense",
        # Both licenses have these words.
        "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE "
        "WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS": "mit,unlicense",
        "please cc by mail, version 4.0 follows": "",
    }
    found = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.labels for r in found} == dict(enumerate(texts.values()))


def test_each_license_text_gets_its_own_label_only(spark):
    rng = random.Random(8)
    folder = files("medroute.llm").joinpath("license_texts")
    texts = {f.name: f.read_text("utf-8") for f in folder.iterdir()}
    rows = []
    for name, text in texts.items():
        changed = re.sub(r"\w+", lambda m: "changed" if rng.random() < 0.05 else m[0], text)
        rows += [(name, text), (name + " changed", changed)]
    labels = defaultdict(set)
    for r in license_spans(spark.createDataFrame(rows, "name string, text string"), "name").collect():
        labels[r.name].add(r.label)
    assert labels == {name: {re.split("[-. ]", name)[0]} for name, _ in rows}


def test_votes_equal_a_plain_count(spark, monkeypatch):
    body = TEMPLATES[1][1].lower().replace(",", "").split()
    monkeypatch.setattr(licenses, "TEMPLATES", [("mit", " ".join(body))])
    monkeypatch.setattr(licenses, "passages", list)
    rng, rows, want = random.Random(10), [], {}
    for i in range(80):
        text = ["other"] * rng.randrange(9)
        for _ in range(rng.randrange(3)):
            text += [w for w in body if rng.random() > 0.08] + ["between"] * rng.choice([1, 50])
        rows.append((i, " ".join(text)))
        hits = sorted((at - t, t) for at in range(len(text) - 2) for t in range(len(body) - 2) if text[at:at + 3] == body[t:t + 3])
        spans = []
        for n, (diagonal, t) in enumerate(hits):
            if not n or diagonal - hits[n - 1][0] > 3:
                spans.append(set())
            spans[-1].add(t)
        scores = [len(x) / (len(body) - 2) for x in spans]
        want[i] = max((x for x in scores if x >= 0.5), default=0)
    found = license_spans(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id", share=0.5).collect()
    assert {i: max((r.score for r in found if r.doc_id == i), default=0) for i in want} == want


def test_odd_rows_and_empty_tables(spark, odd_docs):
    found = scan_licenses(odd_docs.withColumnRenamed("component", "label")).collect()
    assert len(found) == odd_docs.count() and {r.labels for r in found} == {""}
    assert {r.doc_id: r.n_words for r in found}[7] == 30000
    assert scan_licenses(odd_docs.limit(0)).count() == 0
