"""Strict JSON binding built on ``from_json``.

Messages are bound the way the senders' strict JSON mapper binds them:
double quotes only, no trailing commas, no NaN, no comments, no unquoted
keys, no leading zeros; unknown keys are ignored, a repeated key keeps its
last value and text after the first JSON value is ignored.

``from_json`` gives that syntax with the options below and a corrupt-record
field.  Every leaf the schemas declare is a ``variant``, so a leaf can be
typed after parsing: an object where text is expected is told apart from a
string that contains JSON, and numbers written as text can be coerced the
way the mapper coerces them.  Variants never leave this module's callers'
results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medroute.functions.text import strip_control

CORRUPT = "_corrupt_record"

# Options that make Spark's JSON reader as strict as the senders' mapper.
STRICT_JSON = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
}

# The message header: JSON key and the column name used in results.
HEADER_FIELDS = (
    ("timestamp", "msh_timestamp"),
    ("sendingApplication", "sending_application"),
    ("receivingApplication", "receiving_application"),
    ("messageId", "message_id"),
    ("hmisCode", "hmis_code"),
    ("mflCode", "mfl_code"),
    ("messageType", "message_type"),
)

_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"

_INT_MIN = -2147483648
_INT_MAX = 2147483647

# A JSON null at the root, followed by nothing that would extend the token.
_ROOT_NULL = "^[ \\t\\n\\r]*null(?![\\p{javaJavaIdentifierPart}])"


def struct_ddl(fields) -> str:
    """``struct<...>`` DDL with every named JSON key declared as variant."""
    return "struct<" + ", ".join(f"`{k}`: variant" for k in fields) + ">"


def header_ddl() -> str:
    return struct_ddl(k for k, _ in HEADER_FIELDS)


def parse_once(df: DataFrame, text: Column, schema_ddl: str, alias: str) -> DataFrame:
    """Add ``alias``, the strict parse of ``text`` under ``schema_ddl``.

    The parse sits in a generator so that filters on columns derived from it
    cannot be pushed below it and re-run ``from_json`` once per use.
    """
    parsed = F.from_json(text, schema_ddl, STRICT_JSON)
    return df.select("*", F.explode(F.array(parsed)).alias(alias))


def fence(df: DataFrame, keep, computed) -> DataFrame:
    """Select ``keep`` and the ``computed`` columns, the latter behind a
    one-row generator.

    Later filters then refer to the computed columns by name; without the
    fence the optimizer pushes filters below the projection by inlining the
    (large) binding expressions into them, once per use.
    """
    return df.select(*keep, F.inline(F.array(F.struct(*computed))))


def root_is_null(text: Column) -> Column:
    """True when the text's first JSON value is the literal null."""
    return F.coalesce(text.rlike(_ROOT_NULL), F.lit(False))


def variant_kind(v: Column) -> Column:
    """'OBJECT', 'ARRAY', 'STRING', 'BIGINT', 'DECIMAL', 'DOUBLE', 'BOOLEAN',
    'VOID' (JSON null), or null when the key was absent.

    Prefix tests on the type name; only containers and decimals carry a
    suffix ('OBJECT<...>', 'DECIMAL(p,s)').
    """
    t = F.schema_of_variant(v)
    return (F.when(t.startswith("OBJECT"), "OBJECT")
            .when(t.startswith("ARRAY"), "ARRAY")
            .when(t.startswith("DECIMAL"), "DECIMAL")
            .otherwise(t))


def is_container(v: Column) -> Column:
    """True when the leaf holds an object or an array; never null."""
    return F.coalesce(variant_kind(v).isin("OBJECT", "ARRAY"), F.lit(False))


def numbers_as_text(text: Column, keys) -> Column:
    """``text`` with quotes around the numbers that stand under ``keys``.

    Parsed as text, such a number keeps its spelling (``12.50``, ``1e2``, ``-0``
    or more digits than a decimal holds), which a variant normalises.  Only
    well-formed numbers get quotes, so broken text stays broken.
    """
    names = "|".join(keys)
    return F.regexp_replace(
        text, rf'("(?:{names})"[ \t\n\r]*:[ \t\n\r]*)({_NUMBER})(?=[ \t\n\r,}}])', '$1"$2"')


def leaf_text(v: Column) -> Column:
    """A scalar leaf as text: strings unescaped, numbers and booleans as JSON
    text, JSON null as null."""
    return F.try_variant_get(v, "$", "string")


def leaf_json(v: Column) -> Column:
    """A leaf as JSON text, quotes included for strings."""
    return F.to_json(v)


def leaf_facts(v: Column, numeric: bool = False) -> Column:
    """What binding needs to know about one leaf, computed once.

    A struct of ``kind`` (see :func:`variant_kind`) and ``text``; with
    ``numeric`` also ``num`` (the value as double) and ``whole`` (as bigint).
    Binders read these fields instead of re-deriving them, which keeps the
    expression trees of wide schemas small.
    """
    fields = [variant_kind(v).alias("kind"), leaf_text(v).alias("text")]
    if numeric:
        fields += [F.try_variant_get(v, "$", "double").alias("num"),
                   F.try_variant_get(v, "$", "bigint").alias("whole")]
    return F.struct(*fields)


def bind_int(f: Column) -> tuple[Column, Column]:
    """Bind numeric leaf facts to a 32-bit integer the way the senders'
    mapper does.  Returns ``(ok, value)``.

    Accepted: an integer in range; a fraction or exponent number in range,
    truncated toward zero; a string holding a signed integer in range (white
    space around it is ignored); the empty string and null, both giving
    null.  Booleans, objects, arrays and other strings are binding errors.
    """
    kind, text = f["kind"], f["text"]
    trimmed = strip_control(text)
    text_long = F.when(trimmed.rlike("^[+-]?[0-9]+$"), trimmed.try_cast("bigint"))
    ok = (
        F.when(kind.isNull() | (kind == "VOID"), True)
        .when(kind == "BIGINT", F.coalesce(f["whole"].between(_INT_MIN, _INT_MAX), F.lit(False)))
        .when(kind.isin("DECIMAL", "DOUBLE"),
              F.coalesce(f["num"].between(float(_INT_MIN), float(_INT_MAX)), F.lit(False)))
        .when(kind == "STRING",
              (text == "") | F.coalesce(text_long.between(_INT_MIN, _INT_MAX), F.lit(False)))
        .otherwise(False)
    )
    value = (
        F.when(kind == "BIGINT", f["whole"].try_cast("int"))
        .when(kind.isin("DECIMAL", "DOUBLE"), f["num"].try_cast("int"))
        .when(kind == "STRING", text_long.try_cast("int"))
    )
    return ok, value


def bind_double(f: Column) -> tuple[Column, Column]:
    """Bind numeric leaf facts to a double: any number, a numeric string, the
    empty string or null.  Returns ``(ok, value)``; booleans, objects,
    arrays and other strings are binding errors."""
    kind, text = f["kind"], f["text"]
    text_double = F.when(text != "", strip_control(text).try_cast("double"))
    ok = (
        F.when(kind.isNull() | (kind == "VOID"), True)
        .when(kind.isin("BIGINT", "DECIMAL", "DOUBLE"), f["num"].isNotNull())
        .when(kind == "STRING", (text == "") | text_double.isNotNull())
        .otherwise(False)
    )
    value = (
        F.when(kind.isin("BIGINT", "DECIMAL", "DOUBLE"), f["num"])
        .when(kind == "STRING", text_double)
    )
    return ok, value


def bind_string(f: Column) -> tuple[Column, Column]:
    """Bind leaf facts to text: any scalar; objects and arrays are errors."""
    ok = ~F.coalesce(f["kind"].isin("OBJECT", "ARRAY"), F.lit(False))
    return ok, f["text"]
