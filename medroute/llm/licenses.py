"""License scan by diagonal voting.

All runs of ``GRAM`` consecutive words of every text are joined by their hash
to the positions where license templates have the same run.  A text that
quotes a template from some place on meets it on one diagonal: the difference
of the two positions stays the same.  Votes are counted per diagonal, and
diagonals close to each other, as inserted or missing words leave them, are
merged.  A span is verified when it holds enough of the template's words.

Templates are short notices and names, and whole license texts cut into
passages that overlap by half, so that a quotation from any part of a license
holds some passage in full.  What passages find side by side is one quotation.
Words that several licenses share support each of them, but a quotation that
lies inside a longer one of another license is part of that and gives no label.
"""

from __future__ import annotations

import re
from functools import lru_cache
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from medroute.sources.tables import read_table

#: Notices, names and opening passages of common licenses, with the label each stands for.
TEMPLATES = [
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files, to deal in the Software without restriction"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
            "the Free Software Foundation"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("cc", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    *(("cc", f"CC {rights} {version}") for rights in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")
      for version in ("1.0", "2.0", "2.5", "3.0", "4.0")),
    ("cc", "Creative Commons Attribution"),
    ("cc", "CC0 1.0"),
    ("mpl", "Mozilla Public License"),
    ("isc", "under the ISC License"),
    ("unlicense", "released under the Unlicense"),
]
#: Words of a passage of a whole license text; a new one begins after half of them.
PASSAGE = 24
#: Phrases that name a license, whatever stands around them.
PHRASES = [("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl")]

GRAM = 3
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Lower-case words of letters, digits and characters beyond ASCII.

    ``lower`` also changes letters beyond A-Z, but none of those becomes or
    ceases to be part of a word, nor a letter that a license name has.
    """
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))


@lru_cache(maxsize=1)
def passages() -> list[tuple[str, str]]:
    """``(label, passage)`` of all license texts; a file's name begins with its label."""
    out = []
    for file in sorted(files("medroute.llm").joinpath("license_texts").iterdir(), key=lambda f: f.name):
        found = re.findall(WORD, file.read_text("utf-8").lower())
        last = max(0, len(found) - PASSAGE)
        out += [(file.name.split("-")[0].removesuffix(".txt"), " ".join(found[i:i + PASSAGE]))
                for i in sorted({*range(0, last, PASSAGE // 2), last})]
    return out


def _grams(found: Column) -> Column:
    """Hashes of all runs of ``GRAM`` words, in order."""
    last = F.size(found) - GRAM
    return F.when(last >= 0, F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))),
                                         lambda i: F.xxhash64(*(F.get(found, i + k) for k in range(GRAM)))))


def phrase_places(found: Column) -> Column:
    """``(start, label)`` of every place where the words of a phrase stand one after another."""
    def at(i: Column) -> Column:
        out = F.lit(None).cast("string")
        for phrase, label in PHRASES:
            here = F.lit(True)
            for k, word in enumerate(phrase.split()):
                here &= F.get(found, i + k) == word
            out = F.when(here, label).otherwise(out)
        return F.struct(i.cast("long").alias("start"), out.alias("label"))

    # All phrases end in the same word, which few texts have at all.
    none = F.array().cast("array<struct<start:bigint,label:string>>")
    return F.when(F.array_contains(found, "license"), F.filter(
        F.transform(F.sequence(F.lit(0), F.size(found)), at), lambda x: x["label"].isNotNull())).otherwise(none)


def license_spans(docs: DataFrame, key: str, text_col: str = "text", near: int = 3, share: float = 0.7) -> DataFrame:
    """``(key, label, first_word, last_word, score)`` of each verified quotation of a license.

    ``score`` is the largest share of a template's word runs that the span has,
    at least ``share``.  Diagonals up to ``near`` words apart count as one, and
    so do spans of one label that overlap or are as near to each other.  Rows
    that repeat a key with the same text give the spans once.  Null, empty and
    short texts have none.
    """
    spark = docs.sparkSession
    templates = spark.createDataFrame([(i, label, text) for i, (label, text) in enumerate(TEMPLATES + passages())],
                                      "template int, label string, body string")
    templates = templates.withColumn("grams", _grams(words(F.col("body")))).select(
        "template", "label", F.size("grams").alias("length"), F.posexplode("grams").alias("template_at", "gram"))
    grams = docs.select(F.col(key).alias("key"), words(F.col(text_col)).alias("found")).select(
        "key", F.posexplode(_grams(F.col("found"))).alias("at", "gram"))
    # The templates are a constant of this module, so their size is known.
    hits = grams.join(F.broadcast(templates), "gram")
    votes = hits.withColumn("diagonal", F.col("at") - F.col("template_at")).groupBy(
        "key", "template", "label", "length", "diagonal").agg(
            F.min("at").alias("first_word"), F.max("at").alias("last_word"), F.collect_set("template_at").alias("met"))
    # A new span begins where the gap to the diagonal before is too wide.
    order = Window.partitionBy("key", "template").orderBy("diagonal")
    merged = votes.withColumn("new", (F.col("diagonal") - F.lag("diagonal", 1, -10**9).over(order) > near).cast("int"))
    merged = merged.withColumn("span", F.sum("new").over(order)).groupBy("key", "template", "label", "length", "span").agg(
        F.min("first_word").alias("first_word"), (F.max("last_word") + GRAM - 1).alias("last_word"),
        F.size(F.array_distinct(F.flatten(F.collect_list("met")))).alias("met"))
    verified = merged.withColumn("score", F.col("met") / F.col("length")).filter(F.col("score") >= share)
    order = Window.partitionBy("key", "label").orderBy("first_word", "last_word", "template")
    end = F.max("last_word").over(order.rowsBetween(Window.unboundedPreceding, -1))
    joined = verified.withColumn("new", F.coalesce(F.col("first_word") - end > near, F.lit(True)).cast("int"))
    quoted = joined.withColumn("quotation", F.sum("new").over(order)).groupBy("key", "label", "quotation").agg(
        F.min("first_word").alias("first_word"), F.max("last_word").alias("last_word"), F.max("score").alias("score"))
    return best_explained(quoted).withColumnRenamed("key", key)


def best_explained(quoted: DataFrame, longer: float = 1.5) -> DataFrame:
    """Quotations without those inside a much longer one, whose license explains the same words better.

    Much longer is ``longer`` times as long.  Licenses that explain about the
    same words all stay.  Quotations of one label never lie inside each other.
    """
    length = F.col("last_word") - F.col("first_word") + 1
    order = Window.partitionBy("key").orderBy("first_word", F.desc("last_word"))
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    # Of the quotations that begin no later, the one that reaches farthest is the one to compare with.
    outer = F.max(F.struct("last_word", length.alias("length"))).over(earlier)
    inside = (F.col("outer.last_word") >= F.col("last_word")) & (F.col("outer.length") >= longer * length)
    return quoted.withColumn("outer", outer).filter(~F.coalesce(inside, F.lit(False))).drop("outer", "quotation").select(
        "key", "label", "first_word", "last_word", "score")


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row the number of words, the places that name a license, and all labels with the best score.

    ``score`` is 1 where a phrase names a license, else that of the best
    quotation, else 0.  Null and empty texts have no words and no labels.
    Rows that repeat an id each have their own result.
    """
    key = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"))
    spans = license_spans(docs.select(key.alias("key"), text_col), "key", text_col).groupBy("key").agg(
        F.collect_set("label").alias("found"), F.max("score").alias("best"))
    named = docs.select(key.alias("key"), words(F.col(text_col)).alias("words")).select(
        "key", F.size("words").cast("long").alias("n_words"), phrase_places(F.col("words")).alias("places")).select(
            "key", "n_words", F.size("places").cast("long").alias("n_base"),
            F.get("places", F.lit(0))["start"].alias("first_word"),
            F.get("places", F.size("places") - 1)["start"].alias("last_word"),
            F.array_sort(F.array_distinct(F.col("places.label"))).alias("base"))
    both, other = named.alias("n"), spans.alias("s")
    joined = both.join(other, F.col("n.key").eqNullSafe(F.col("s.key")), "left")
    labels = F.array_sort(F.array_union("base", F.coalesce("found", F.array().cast("array<string>"))))
    return joined.select(
        F.col("n.key.id").alias(id_col), "n_words", "n_base", "first_word", "last_word",
        F.array_join("base", ",").alias("base_labels"), F.array_join(labels, ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("best", F.lit(0.0))).alias("score"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licenses that every document names or quotes."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))
