"""Dead-letter envelopes around rejected messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_HEAD = '{"error":"'
_MIDDLE = '","originalMessage":'
_TAIL = "}"


def legacy_envelope(error: Column, text: Column) -> Column:
    """The envelope existing dead-letter consumers read, byte for byte.

    '{"error":"<E>","originalMessage":<T>}' where E is the error with every
    double quote turned into a single quote and nothing else escaped, and T
    is the original text pasted in raw, or the four letters null for a null
    value.  It is deliberately not always valid JSON (empty or broken
    originals, backslashes in codes).
    """
    return F.concat(
        F.lit(_HEAD),
        F.replace(error, F.lit('"'), F.lit("'")),
        F.lit(_MIDDLE),
        F.coalesce(text, F.lit("null")),
        F.lit(_TAIL),
    )


def json_envelope(error: Column, text: Column) -> Column:
    """An always-valid JSON envelope: {"error": <error>, "originalMessage":
    <text as a JSON string, or null>}."""
    return F.to_json(
        F.struct(error.alias("error"), text.alias("originalMessage")),
        {"ignoreNullFields": "false"},
    )


def _head(error: Column) -> Column:
    return F.concat(F.lit(_HEAD), F.replace(error, F.lit('"'), F.lit("'")), F.lit(_MIDDLE))


def is_envelope(envelope: Column, error: Column) -> Column:
    """Whether the text is :func:`legacy_envelope` of some message with this error."""
    return F.coalesce(envelope.startswith(_head(error)) & envelope.endswith(F.lit(_TAIL)), F.lit(False))


def recover_original(envelope: Column, error: Column) -> Column:
    """Invert :func:`legacy_envelope` given the stored error.

    Returns the original text, or null when the envelope carried the literal
    null; null as well when the envelope does not have the expected frame
    (see :func:`is_envelope`).
    """
    head_len = F.length(_head(error))
    body = F.substring(envelope, head_len + 1, F.length(envelope) - head_len - 1)
    return F.when(is_envelope(envelope, error) & (body != "null"), body)
