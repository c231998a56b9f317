"""Decoding record bytes as UTF-8."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import LongType


def decode(raw: Column) -> Column:
    """Bytes as text: valid UTF-8 is kept exactly; each malformed run is
    replaced by U+FFFD.  Null stays null, empty bytes give ''."""
    return F.make_valid_utf8(raw.cast("string"))


def is_valid(raw: Column) -> Column:
    """True when the bytes are valid UTF-8 (overlong forms and encoded
    surrogates are not); null for null bytes."""
    return F.is_valid_utf8(raw.cast("string"))


@F.pandas_udf(LongType())
def first_bad_byte(raw: pd.Series) -> pd.Series:
    """0-based position of the first byte of the first malformed sequence,
    or null for valid or null bytes.

    Runs in Arrow batches; callers apply it only to rows already known to
    be invalid, a tiny share of any feed.
    """

    def position(b):
        if b is None:
            return None
        try:
            bytes(b).decode("utf-8")
            return None
        except UnicodeDecodeError as err:
            return err.start

    return raw.map(position).astype("Int64")
