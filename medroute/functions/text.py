"""Column expressions for text tests shared by both flows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020: what the senders' platform strips when it
# trims a string.  Spark's own trim removes only spaces.
_CONTROL_OR_SPACE = "[\\x00-\\x20]"


def blank(c: Column) -> Column:
    """True when ``c`` is null or holds only characters U+0000-U+0020.

    Never null, so it can sit inside a ``when`` chain without a guard.
    """
    return ~F.coalesce(c.rlike("[^\\x00-\\x20]"), F.lit(False))


def strip_control(c: Column) -> Column:
    """Remove characters U+0000-U+0020 from both ends of ``c``."""
    return F.regexp_replace(c, f"^{_CONTROL_OR_SPACE}+|{_CONTROL_OR_SPACE}+$", "")


def preview(c: Column, n: int = 200) -> Column:
    """The first ``n`` characters of ``c``, or all of it when shorter."""
    return F.substring(c, 1, n)
