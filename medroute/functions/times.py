"""Header times and record times.

Header times are zone-less text 'yyyy-MM-dd HH:mm:ss' read leniently: a day
past the month's end means the month's last day, and '24:00:00' means
midnight of the next day.  Record times are instants; everything that
compares them with header times does so on UTC wall-clock values, computed
without looking at the session time zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medroute.functions.text import strip_control

_LAYOUT = "^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$"

_MICROS_PER_SECOND = 1_000_000
_MICROS_PER_HOUR = 3_600 * _MICROS_PER_SECOND
_MICROS_PER_DAY = 24 * _MICROS_PER_HOUR


# Start and length of each field in a well-shaped time.
_FIELDS = (("year", 1, 4), ("month", 6, 2), ("day", 9, 2), ("hour", 12, 2), ("minute", 15, 2),
           ("second", 18, 2))


def time_parts(trimmed: Column) -> dict[str, Column]:
    """Fields of an already trimmed header time; null where the layout fails.

    One regex checks the layout; the fields are then read by position.
    """
    shaped = F.coalesce(trimmed.rlike(_LAYOUT), F.lit(False))
    return {name: F.when(shaped, F.substring(trimmed, start, length).cast("int"))
            for name, start, length in _FIELDS}


def lenient_time_of_trimmed(trimmed: Column) -> Column:
    """A header time as a zone-less timestamp; null when invalid.

    The text, stripped of U+0000-U+0020 at both ends, must be exactly
    'yyyy-MM-dd HH:mm:ss' with year 0001-9999, month 01-12, day 01-31, hour
    00-24 (24 only as 24:00:00), minute and second 00-59.  A day past the
    month's end means the month's last day; 24:00:00 means midnight of the
    next day.
    """
    p = time_parts(trimmed)
    valid = (
        p["year"].between(1, 9999)
        & p["month"].between(1, 12)
        & p["day"].between(1, 31)
        & p["minute"].between(0, 59)
        & p["second"].between(0, 59)
        & (p["hour"].between(0, 23) | ((p["hour"] == 24) & (p["minute"] == 0) & (p["second"] == 0)))
    )
    month_start = F.try_make_timestamp_ntz(
        p["year"], p["month"], F.lit(1), F.lit(0), F.lit(0), F.lit(0)
    )
    last_day = F.dayofmonth(F.last_day(month_start.cast("date")))
    seconds = (
        (F.least(p["day"], last_day) - 1) * 86_400
        + p["hour"] * 3_600
        + p["minute"] * 60
        + p["second"]
    )
    return F.when(valid, F.timestamp_add("SECOND", seconds, month_start))


def with_lenient_time(df: DataFrame, raw: str, out: str, when: Column | None = None) -> DataFrame:
    """Add column ``out``, the lenient parse of column ``raw``.

    The trim is computed once in its own projection, so the fields read the
    trimmed text instead of trimming again for each field.  ``when`` limits
    the parse to rows where it holds.
    """
    trimmed = strip_control(F.col(raw))
    if when is not None:
        trimmed = F.when(when, trimmed)
    staged = df.withColumn("_trimmed_time", trimmed)
    return staged.withColumn(out, lenient_time_of_trimmed(F.col("_trimmed_time"))).drop("_trimmed_time")


def time_adjustment(raw: Column) -> Column:
    """Why a parseable header time needed leniency: 'midnight' for hour 24,
    else 'month_end' for a day past the month's end, else 'trimmed' when
    characters were removed from the ends; null when none applied."""
    trimmed = strip_control(raw)
    p = time_parts(trimmed)
    month_start = F.try_make_timestamp_ntz(
        p["year"], p["month"], F.lit(1), F.lit(0), F.lit(0), F.lit(0)
    )
    last_day = F.dayofmonth(F.last_day(month_start.cast("date")))
    return (
        F.when(p["hour"] == 24, "midnight")
        .when(p["day"] > last_day, "month_end")
        .when(trimmed != raw, "trimmed")
    )


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def utc_wall_clock(ts: Column) -> Column:
    """An instant as the zone-less UTC wall-clock time, exact to the
    microsecond and independent of the session time zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), _epoch_ntz())


def ntz_epoch_micros(t: Column) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a zone-less time, read as UTC."""
    return F.timestamp_diff("MICROSECOND", _epoch_ntz(), t)


def lag_seconds(ts: Column, header_time: Column) -> Column:
    """Seconds from a zone-less header time (read as UTC) to instant ``ts``;
    negative when the header is ahead."""
    return (F.unix_micros(ts) - ntz_epoch_micros(header_time)) / _MICROS_PER_SECOND


def utc_hour_start(ts: Column) -> Column:
    """The instant ``ts`` truncated to its UTC hour."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR)))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of instant ``ts``."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / _MICROS_PER_DAY).cast("int"))


def as_of_literal(as_of: str | _dt.datetime | None) -> Column:
    """A zone-less clock time as a literal; ``None`` means now in UTC.

    Now is read once, when the plan is built, so every record of a run is
    judged against the same clock.
    """
    if as_of is None:
        as_of = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    if isinstance(as_of, _dt.datetime):
        as_of = as_of.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(str(as_of)).cast("timestamp_ntz")
