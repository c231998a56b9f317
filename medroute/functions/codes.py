"""Facility-code cleaning and destination topic names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from medroute.settings import DEFAULT_TEMPLATE, MAX_TOPIC_LENGTH

# One regex does the cleaning in a single pass: every run of characters that
# are not letters, digits, '.' or '-' (so '_' itself and anything illegal)
# becomes one '_'.  That equals replacing each illegal code point by '_' and
# then collapsing runs of '_'.
_ILLEGAL_RUN = "[^a-zA-Z0-9.-]+"


def clean_code(raw: Column) -> Column:
    """Cleaned facility code, or null when nothing usable remains.

    Illegal characters become '_', runs of '_' collapse to one, and leading
    and trailing '.' and '_' are stripped.  Idempotent; case, digits, '-' and
    inner dots survive, so 'A B', 'A/B' and 'A__B' all give 'A_B'.
    """
    cleaned = F.btrim(F.regexp_replace(raw, _ILLEGAL_RUN, "_"), F.lit("._"))
    return F.nullif(cleaned, F.lit(""))


def destination(code: Column, template: str = DEFAULT_TEMPLATE) -> Column:
    """Destination topic for a cleaned code; null when the code is null.

    ``template`` holds '{code}' once, e.g. the default 'h-{code}_m-PR'.
    ``concat`` keeps a null code null instead of printing 'null'.
    """
    prefix, suffix = template.split("{code}")
    return F.concat(F.lit(prefix), code, F.lit(suffix))


def valid_topic_name(name: Column, max_length: int = MAX_TOPIC_LENGTH) -> Column:
    """True when ``name`` is a legal topic name; never null.

    1 to ``max_length`` characters, all from A-Z, a-z, 0-9, '.', '_', '-',
    and not starting with '.' or '_'.  ``\\z`` (not ``$``) so a trailing
    newline does not slip through.
    """
    ok = (
        (F.length(name) <= max_length)
        & name.rlike("\\A[a-zA-Z0-9-][a-zA-Z0-9._-]*\\z")
    )
    return F.coalesce(ok, F.lit(False))
