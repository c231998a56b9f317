"""Parsing routing messages: the seven header fields and the other top-level
properties."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medroute.functions.json import (
    CORRUPT,
    HEADER_FIELDS,
    STRICT_JSON,
    fence,
    header_ddl,
    is_container,
    leaf_text,
    numbers_as_text,
    parse_once,
    root_is_null,
)
from medroute.functions.text import blank
from medroute.session import built_once

HEADER_COLUMNS = [name for _, name in HEADER_FIELDS]


def with_headers(records: DataFrame, text: str = "value_text") -> DataFrame:
    """Add the strict parse of a message's header.

    New columns: ``is_blank``, ``is_null_payload``, ``parse_ok``,
    ``has_header`` and the seven header fields as text (null unless
    ``has_header``).  ``parse_ok`` is false for blank text, broken syntax, a
    root that is neither object nor null, an ``msh`` that is neither object
    nor null, or an object or array in an ``msh`` field.  Text after the
    first JSON value is ignored, and a repeated key keeps its last value.
    Numbers keep their spelling.
    """
    spelled = numbers_as_text(F.col(text), [k for k, _ in HEADER_FIELDS])
    parsed = parse_once(records, spelled, f"msh {header_ddl()}, {CORRUPT} string", "_msg")
    e = built_once(records.sparkSession, ("headers", text), lambda: _binding(text))
    flags = parsed.select("*", *e["flags"])
    return fence(flags, [F.col(c) for c in records.columns], e["final"])


def _binding(text: str) -> dict:
    """The expressions of :func:`with_headers`, by stage."""
    t = F.col(text)
    msh = F.col("_msg.msh")
    is_blank = blank(t)
    null_root = root_is_null(t)
    corrupt = F.col(f"_msg.{CORRUPT}").isNotNull()
    bad_leaf = reduce(lambda a, b: a | b, [is_container(msh[k]) for k, _ in HEADER_FIELDS])
    parse_ok = ~is_blank & (null_root | (~corrupt & ~bad_leaf))
    has_header = F.col("parse_ok") & ~F.col("_null_root") & msh.isNotNull()
    fields = [F.when(has_header, leaf_text(msh[k])).alias(name) for k, name in HEADER_FIELDS]
    return {
        "flags": [is_blank.alias("is_blank"), (~is_blank & null_root).alias("_null_root"),
                  parse_ok.alias("parse_ok")],
        "final": [
            F.col("is_blank").alias("is_blank"),
            F.col("_null_root").alias("is_null_payload"),
            F.col("parse_ok").alias("parse_ok"),
            has_header.alias("has_header"),
            *fields,
        ],
    }


def parse_headers(records: DataFrame) -> DataFrame:
    """Result view of :func:`with_headers`: one row per input row with
    topic, partition, offset, parse_ok, has_header and the header fields."""
    return with_headers(records).select(
        "topic", "partition", "offset", "parse_ok", "has_header", *HEADER_COLUMNS
    )


def _keep_last_per_key(entries):
    """Of map entries with repeated keys, keep each key's last entry."""
    return F.filter(
        entries,
        lambda e, i: ~F.exists(
            F.slice(entries, i + 2, F.greatest(F.size(entries), F.lit(1))),
            lambda x: x["key"] == e["key"],
        ),
    )


def extra_properties(headers: DataFrame, text: str = "value_text") -> DataFrame:
    """Every top-level property other than ``msh`` as a map of text.

    Input: rows of :func:`with_headers`.  Only messages that bind and whose
    JSON value is an object give a row.  Strings are unescaped; numbers,
    booleans, objects and arrays are JSON text; JSON null is a null value.
    A repeated key keeps its last value.
    """
    options = {k: v for k, v in STRICT_JSON.items() if k not in ("columnNameOfCorruptRecord", "mode")}
    objects = headers.where(F.col("parse_ok") & ~F.col("is_null_payload"))
    as_map = F.from_json(F.col(text), "map<string,string>", options)
    entries = _keep_last_per_key(F.map_entries(as_map))
    props = F.map_from_entries(F.filter(entries, lambda e: e["key"] != "msh"))
    return objects.withColumn("props", props)
