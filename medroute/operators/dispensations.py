"""Parsing dispensation messages into typed fields and drug lines."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medroute.functions import times
from medroute.functions.json import (
    CORRUPT,
    HEADER_FIELDS,
    STRICT_JSON,
    bind_double,
    fence,
    bind_int,
    bind_string,
    header_ddl,
    is_container,
    leaf_facts,
    leaf_json,
    leaf_text,
    numbers_as_text,
    parse_once,
    root_is_null,
    struct_ddl,
    variant_kind,
)
from medroute.functions.text import blank
from medroute.session import built_once

# Top-level text fields: JSON key and result column.
BODY_FIELDS = (
    ("patientGuid", "patient_guid"),
    ("artNumber", "art_number"),
    ("hmisCode", "facility_code"),
    ("nextVisitDate", "next_visit_date"),
    ("transactionTime", "transaction_time"),
    ("dispensationDate", "dispensation_date"),
    ("clinician", "clinician"),
    ("clinicianId", "clinician_id"),
    ("prescriptionUuid", "prescription_uuid"),
)

# Drug fields: JSON key, result column and binding kind.
DRUG_FIELDS = (
    ("mslDrugId", "msl_drug_id", "string"),
    ("quantityDispensed", "quantity_dispensed", "int"),
    ("doseStrength", "dose_strength", "string"),
    ("unitQuantityPerDose", "unit_quantity_per_dose", "double"),
    ("frequency", "frequency", "string"),
    ("unitOfMeasurement", "unit_of_measurement", "string"),
    ("medicationId", "medication_id", "string"),
)

_SQL_TYPE = {"string": "string", "int": "int", "double": "double"}
DRUG_TYPE = "struct<" + ", ".join(f"{c}: {_SQL_TYPE[k]}" for _, c, k in DRUG_FIELDS) + ">"

PARSED_COLUMNS = [
    "partition", "offset", "parse_ok", "is_null_payload", "message_id", "msh_timestamp",
    "msh_hmis_code", "has_header", *[c for _, c in BODY_FIELDS], "drugs",
]

_BINDERS = {"string": bind_string, "int": bind_int, "double": bind_double}


def _schema() -> str:
    body = ", ".join(f"`{k}` variant" for k, _ in BODY_FIELDS)
    drug = struct_ddl(k for k, _, _ in DRUG_FIELDS)
    return f"msh {header_ddl()}, {body}, dispensedDrugs array<{drug}>, {CORRUPT} string"


def _any(cols):
    return reduce(lambda a, b: a | b, cols)


def _all(cols):
    return reduce(lambda a, b: a & b, cols)


def with_dispensation(records: DataFrame, text: str = "value_text") -> DataFrame:
    """Add the strict, typed parse of a dispensation.

    Binding fails (``parse_ok`` false) for blank text, broken syntax, a root
    that is neither object nor null, an ``msh`` that is not an object or
    null, ``dispensedDrugs`` that is not an array or null, a drug that is not
    an object or null, an object or array in a text field, or a number field
    that cannot be coerced (see :func:`medroute.functions.json.bind_int` and
    ``bind_double``).  Fields are null unless the message binds as an object.

    Adds: is_blank, is_null_payload, parse_ok, has_header, message_id,
    msh_timestamp, msh_hmis_code, the body fields, ``drugs`` and
    ``_raw_drugs`` (the unbound drug leaves, for the coercion audit).

    The work is staged in projections that each compute a fact once; later
    stages refer to it by name, which keeps the plan small.  The expressions
    are built once per application (see :func:`medroute.session.built_once`).
    """
    keep = [F.col(c) for c in records.columns]
    parsed = parse_once(records, F.col(text), _schema(), "_disp")
    e = built_once(records.sparkSession, ("dispensation", text), lambda: _binding(text))
    facts = parsed.select(*keep, *e["facts"])
    bound_df = facts.withColumn("_drugs_bound", e["bound"])
    flags = bound_df.withColumn("parse_ok", e["parse_ok"]).withColumn("_is_object", e["is_object"])
    return fence(flags, keep, e["final"])


def _binding(text: str) -> dict:
    """The expressions of :func:`with_dispensation`, by stage."""
    t = F.col(text)
    d = F.col("_disp")
    msh = d["msh"]

    def drug_facts(x):
        facts = [leaf_facts(x[k], numeric=(kind != "string")).alias(c) for k, c, kind in DRUG_FIELDS]
        return F.when(x.isNotNull(), F.struct(*facts))

    facts = [
        blank(t).alias("is_blank"),
        root_is_null(t).alias("_null_root"),
        d[CORRUPT].isNotNull().alias("_corrupt"),
        msh.isNull().alias("_no_msh"),
        _any([is_container(msh[k]) for k, _ in HEADER_FIELDS]
             + [is_container(d[k]) for k, _ in BODY_FIELDS]).alias("_bad_text"),
        *[leaf_text(msh[k]).alias(f"_h_{c}") for k, c in HEADER_FIELDS],
        *[leaf_text(d[k]).alias(f"_b_{c}") for k, c in BODY_FIELDS],
        F.transform(d["dispensedDrugs"], drug_facts).alias("_drug_facts"),
        d["dispensedDrugs"].alias("_raw_drugs"),
    ]

    def bound(f):
        pairs = [(_BINDERS[kind](f[c]), c) for _, c, kind in DRUG_FIELDS]
        return F.when(f.isNotNull(), F.struct(
            _all([ok for (ok, _), _ in pairs]).alias("ok"),
            F.struct(*[value.alias(c) for (_, value), c in pairs]).alias("drug"),
        ))

    drugs_ok = F.coalesce(F.forall("_drugs_bound", lambda b: b.isNull() | b["ok"]), F.lit(True))
    parse_ok = ~F.col("is_blank") & (F.col("_null_root") | (~F.col("_corrupt") & ~F.col("_bad_text") & drugs_ok))
    is_object = F.col("_is_object")
    has_header = is_object & ~F.col("_no_msh")
    header = {c: F.when(has_header, F.col(f"_h_{c}")) for _, c in HEADER_FIELDS}
    drugs = F.when(is_object, F.transform("_drugs_bound", lambda b: b["drug"])).cast(f"array<{DRUG_TYPE}>")
    final = [
        F.col("is_blank").alias("is_blank"),
        (~F.col("is_blank") & F.col("_null_root")).alias("is_null_payload"),
        F.col("parse_ok").alias("parse_ok"),
        has_header.alias("has_header"),
        header["message_id"].alias("message_id"),
        header["msh_timestamp"].alias("msh_timestamp"),
        header["hmis_code"].alias("msh_hmis_code"),
        *[F.when(is_object, F.col(f"_b_{c}")).alias(c) for _, c in BODY_FIELDS],
        drugs.alias("drugs"),
        F.when(is_object, F.col("_raw_drugs")).alias("_raw_drugs"),
    ]
    return {
        "facts": facts,
        "bound": F.transform("_drug_facts", bound),
        "parse_ok": parse_ok,
        "is_object": F.col("parse_ok") & ~F.col("_null_root"),
        "final": final,
    }


def parse_dispensations(records: DataFrame) -> DataFrame:
    """Result view of :func:`with_dispensation` (no variant columns)."""
    return with_dispensation(records).select(*PARSED_COLUMNS)


def with_message_time(parsed: DataFrame) -> DataFrame:
    """Add ``message_time``: the lenient parse of ``msh_timestamp`` (null when
    there is no header or the text does not parse)."""
    timed = F.col("has_header") & ~blank(F.col("msh_timestamp"))
    return times.with_lenient_time(parsed, "msh_timestamp", "message_time", when=timed)


def message_times(parsed: DataFrame) -> DataFrame:
    """Header times of dispensations with a header and a non-blank time."""
    rows = parsed.where(F.col("has_header") & ~blank(F.col("msh_timestamp")))
    timed = times.with_lenient_time(rows, "msh_timestamp", "message_time")
    return timed.select("partition", "offset", F.col("msh_timestamp").alias("raw_time"), "message_time")


def lenient_times(parsed: DataFrame) -> DataFrame:
    """Header times accepted only through trimming, month-end clamping or
    the 24:00 rule, with the adjustment that applied."""
    t = message_times(parsed)
    adj = times.time_adjustment(F.col("raw_time"))
    return (
        t.where(F.col("message_time").isNotNull())
        .withColumn("adjustment", adj)
        .where(F.col("adjustment").isNotNull())
        .select("partition", "offset", "raw_time", "message_time", "adjustment")
    )


def drug_lines(parsed: DataFrame, extra=()) -> DataFrame:
    """One row per drug element of bound dispensations, null elements
    included, with its 0-based ``position``.  An empty or null list gives
    no rows."""
    rows = parsed.where(F.col("parse_ok"))
    return rows.select(
        "partition", "offset", *extra, "message_id", "patient_guid",
        F.col("msh_hmis_code").alias("facility"),
        F.posexplode("drugs").alias("position", "drug"),
    ).select(
        "partition", "offset", F.col("position").cast("int").alias("position"), *extra,
        "message_id", "patient_guid", "facility",
        F.col("drug").isNull().alias("is_null"),
        *[F.col("drug")[c].alias(c) for _, c, _ in DRUG_FIELDS],
    )


def coercions(parsed: DataFrame, text: str = "value_text") -> DataFrame:
    """Drug number fields accepted only after coercion: text, or for the
    quantity a number with a fraction or exponent.  ``written`` is the JSON
    value's text as the message spells it (quotes included); ``value`` the
    coerced number."""
    fractions = F.exists("_raw_drugs", lambda d: variant_kind(d["quantityDispensed"]).isin("DECIMAL", "DOUBLE"))
    spelled = F.from_json(numbers_as_text(F.col(text), ["quantityDispensed"]),
                          "dispensedDrugs array<struct<quantityDispensed: variant>>", STRICT_JSON)["dispensedDrugs"]
    rows = parsed.where(F.col("parse_ok")).select(
        "partition", "offset", "_raw_drugs", F.when(fractions, spelled).alias("_spelled")
    ).select(
        "partition", "offset", "_spelled", F.posexplode("_raw_drugs").alias("position", "drug")
    ).where(F.col("drug").isNotNull())
    quantity = F.col("drug")["quantityDispensed"]
    as_spelled = leaf_text(F.get("_spelled", F.col("position"))["quantityDispensed"])
    leaves = rows.select(
        "partition", "offset", F.col("position").cast("int").alias("position"),
        F.explode(F.array(
            F.struct(F.lit("quantityDispensed").alias("field"),
                     F.when(variant_kind(quantity).isin("DECIMAL", "DOUBLE"), as_spelled)
                     .otherwise(leaf_json(quantity)).alias("written"),
                     leaf_facts(quantity, numeric=True).alias("f")),
            F.struct(F.lit("unitQuantityPerDose").alias("field"),
                     leaf_json(F.col("drug")["unitQuantityPerDose"]).alias("written"),
                     leaf_facts(F.col("drug")["unitQuantityPerDose"], numeric=True).alias("f")),
        )).alias("leaf"),
    ).select("partition", "offset", "position", "leaf.field", "leaf.written", "leaf.f")
    kind = F.col("f")["kind"]
    coerced = (kind == "STRING") | ((F.col("field") == "quantityDispensed") & kind.isin("DECIMAL", "DOUBLE"))
    value = (F.when(F.col("field") == "quantityDispensed", bind_int(F.col("f"))[1].cast("double"))
             .otherwise(bind_double(F.col("f"))[1]))
    return (
        leaves.where(F.coalesce(coerced, F.lit(False)))
        .select("partition", "offset", "position", "field", "written", value.alias("value"))
    )
