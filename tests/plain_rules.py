"""Plain-Python restatement of the binding and classification rules.

Used as a brute-force oracle: the tests run it record by record on the
decoded texts and compare with what the Spark operators computed.
"""

from __future__ import annotations

import calendar
import datetime as dt
import json
import re

JSON_SPACE = " \t\n\r"
CONTROL = "".join(chr(i) for i in range(0x21))
INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1


class BindError(Exception):
    pass


def _no_constants(name):
    raise BindError(name)


_DECODER = json.JSONDecoder(parse_constant=_no_constants, strict=True)
NULL = object()


def blank(s):
    return s is None or all(ord(c) <= 0x20 for c in s)


def bind_root(text):
    """The first JSON value of the text: a dict, NULL, or BindError."""
    if blank(text):
        raise BindError("blank")
    s = text.lstrip(JSON_SPACE)
    try:
        value, end = _DECODER.raw_decode(s)
    except (ValueError, BindError) as err:
        raise BindError(str(err)) from err
    if value is None:
        nxt = s[end:end + 1]
        if nxt and (nxt.isidentifier() or nxt.isdigit() or nxt == "$"):
            raise BindError("token")
        return NULL
    if not isinstance(value, dict):
        raise BindError("root")
    return value


def scalar_text(v):
    """Text of a scalar leaf; objects and arrays raise."""
    if isinstance(v, (dict, list)):
        raise BindError("container")
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    return str(v) if not isinstance(v, str) else v


def comparable(v):
    """Whether Spark's text of this leaf is expected to equal Python's."""
    return v is None or isinstance(v, (str, bool, int))


HEADER_KEYS = ["timestamp", "sendingApplication", "receivingApplication", "messageId", "hmisCode",
               "mflCode", "messageType"]


def bind_header(doc):
    msh = doc.get("msh")
    if msh is None:
        return None
    if not isinstance(msh, dict):
        raise BindError("msh")
    for k in HEADER_KEYS:
        scalar_text(msh.get(k))
    return msh


def clean_code(raw):
    """Illegal characters become '_', runs of '_' one, and '.' and '_' go from both ends."""
    legal = set("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._-")
    out = "".join(c if c in legal else "_" for c in raw)
    while "__" in out:
        out = out.replace("__", "_")
    return out.strip("._") or None


def valid_topic(name):
    return (0 < len(name) <= 249 and re.fullmatch(r"[a-zA-Z0-9._-]+", name) is not None
            and name[0] not in "._")


def route(text):
    """(reason, raw_code, destination) for one routing text."""
    if blank(text):
        return "empty_message", None, None
    try:
        doc = bind_root(text)
        msh = None if doc is NULL else bind_header(doc)
    except BindError:
        return "parse_error", None, None
    if msh is None:
        return "missing_header", None, None
    raw = msh.get("hmisCode")
    raw_text = scalar_text(raw)
    if blank(raw_text):
        return "missing_code", raw, None
    clean = clean_code(raw_text)
    if clean is None:
        return "invalid_code", raw, None
    dest = f"h-{clean}_m-PR"
    return (None if valid_topic(dest) else "invalid_topic"), raw, dest


def header_time(raw):
    """Lenient header time, or None."""
    t = raw.strip(CONTROL)
    m = re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})", t)
    if not m:
        return None
    y, mo, d, h, mi, s = map(int, m.groups())
    if not (1 <= y and 1 <= mo <= 12 and 1 <= d <= 31 and mi <= 59 and s <= 59):
        return None
    if h > 24 or (h == 24 and (mi or s)):
        return None
    last = calendar.monthrange(y, mo)[1]
    return dt.datetime(y, mo, min(d, last)) + dt.timedelta(hours=h, minutes=mi, seconds=s)


def bind_int(v):
    if v is None:
        return None
    if isinstance(v, bool) or isinstance(v, (dict, list)):
        raise BindError("int")
    if isinstance(v, int):
        if INT_MIN <= v <= INT_MAX:
            return v
        raise BindError("range")
    if isinstance(v, float):
        if INT_MIN <= v <= INT_MAX:
            return int(v)
        raise BindError("range")
    if v == "":
        return None
    t = v.strip(CONTROL)
    if re.fullmatch(r"[+-]?[0-9]+", t) and INT_MIN <= int(t) <= INT_MAX:
        return int(t)
    raise BindError("int text")


def bind_double(v):
    if v is None:
        return None
    if isinstance(v, bool) or isinstance(v, (dict, list)):
        raise BindError("double")
    if isinstance(v, (int, float)):
        return float(v)
    if v == "":
        return None
    try:
        return float(v.strip(CONTROL))
    except ValueError as err:
        raise BindError("double text") from err


BODY_KEYS = ["patientGuid", "artNumber", "hmisCode", "nextVisitDate", "transactionTime",
             "dispensationDate", "clinician", "clinicianId", "prescriptionUuid"]
DRUG_TEXT_KEYS = ["mslDrugId", "doseStrength", "frequency", "unitOfMeasurement", "medicationId"]


def bind_dispensation(text):
    """NULL or (msh, drugs) with drugs bound; raises BindError."""
    doc = bind_root(text)
    if doc is NULL:
        return NULL
    msh = bind_header(doc)
    for k in BODY_KEYS:
        scalar_text(doc.get(k))
    drugs = doc.get("dispensedDrugs")
    if drugs is not None and not isinstance(drugs, list):
        raise BindError("drugs")
    bound = None
    if drugs is not None:
        bound = []
        for d in drugs:
            if d is None:
                bound.append(None)
                continue
            if not isinstance(d, dict):
                raise BindError("drug")
            texts = {k: scalar_text(d.get(k)) for k in DRUG_TEXT_KEYS}
            bound.append({**texts, "quantityDispensed": bind_int(d.get("quantityDispensed")),
                          "unitQuantityPerDose": bind_double(d.get("unitQuantityPerDose"))})
    return msh, bound


def prime_reason(text, as_of):
    try:
        bound = bind_dispensation(text)
    except BindError:
        return "parse_error"
    if bound is NULL or bound[0] is None:
        return "missing_header"
    msh, drugs = bound
    ts = scalar_text(msh.get("timestamp"))
    if blank(ts):
        return "missing_timestamp"
    mt = header_time(ts)
    if mt is None:
        return "invalid_timestamp"
    if mt < as_of - dt.timedelta(hours=24):
        return "stale"
    if not drugs:
        return "no_drugs"
    for d in drugs:
        if d is None:
            return "null_drug"
        if not blank(d["medicationId"]):
            return None
    return "no_medication"
